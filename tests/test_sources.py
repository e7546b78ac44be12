import os
import tempfile
import tracemalloc
import zipfile
from itertools import chain, islice

import pytest
from pyspark.sql import functions as F

from landledger.sources.metadata import apply_field_aliases, domain_usage, values_outside_domains, with_field_metadata
from landledger.sources.tables import TableNotFound, read_table, scan_table
from landledger.sources.workbooks import elements, ingest_workbooks, read_workbook_cells


def _sheet(rows):
    cells = "".join(
        f'<row r="{i + 1}">' + "".join(f'<c r="{c}{i + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in zip("AB", r)) + "</row>"
        for i, r in enumerate(rows)
    )
    return f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{cells}</sheetData></worksheet>'


def _workbook(path, sheets, shared=False):
    with zipfile.ZipFile(path, "w") as zf:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        zf.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>" + "".join(f'<sheet name="{n}" sheetId="{i+1}" r:id="rId{i+1}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(f'<Relationship Id="rId{i+1}" Target="worksheets/s{i+1}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            if rows is not None:
                zf.writestr(f"xl/worksheets/s{i+1}.xml", _sheet(rows))
        if shared:
            zf.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>shared</t></si></sst>')
            zf.writestr("xl/worksheets/s1.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><v>7</v></c></row></sheetData></worksheet>')


def test_workbooks_every_sheet_and_file(spark):
    # made-up code lists for the test
    folder = tempfile.mkdtemp(prefix="wb-", dir="/tmp")
    _workbook(os.path.join(folder, "a.xlsx"), {"Kullanim": [("code", "description"), ("K1", "Konut"), ("S1", "Sanayi")], "Durum": [("code", "description"), ("D", "Devam")]})
    _workbook(os.path.join(folder, "b.xlsx"), {"Kullanim": [("code", "description"), ("T1", "Tarım")]})
    out = ingest_workbooks(spark, folder, os.path.join(folder, "out"))
    got = sorted((r.sheet, r.code, r.description) for r in out.collect())
    assert got == [("Durum", "D", "Devam"), ("Kullanim", "K1", "Konut"), ("Kullanim", "S1", "Sanayi"), ("Kullanim", "T1", "Tarım")]


def test_workbook_shared_strings_and_gaps(spark):
    folder = tempfile.mkdtemp(prefix="wb-", dir="/tmp")
    _workbook(os.path.join(folder, "c.xlsx"), {"X": None}, shared=True)
    rows = sorted((r.row_no, r.cells) for r in read_workbook_cells(spark, folder).collect())
    assert rows == [(1, ["shared"]), (2, ["shared", None, "7"])]


def test_a_long_sheet_is_parsed_a_row_at_a_time(tmp_path):
    class Endless:
        """The text of a sheet that nobody could hold: it is made up while it is read."""

        def __init__(self, rows):
            self.parts = chain(
                [b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'],
                (b"<row><c><v>%d</v></c></row>" % n for n in range(rows)), [b"</sheetData></worksheet>"],
            )

        def read(self, _=-1):
            return b"".join(islice(self.parts, 1_000))

    tracemalloc.start()
    total = sum(int(row[0][0].text) for row in elements(Endless(200_000), "row"))
    assert total == sum(range(200_000)) and tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()


def test_each_sheet_is_a_partition_and_an_empty_folder_a_table(spark, tmp_path):
    assert read_workbook_cells(spark, str(tmp_path)).collect() == []
    (tmp_path / "deep").mkdir()
    _workbook(tmp_path / "deep" / "a.xlsx", {"One": [("x", "1")], "Two": [("y", "2")], "None": []})
    _workbook(tmp_path / "b.xlsx", {"One": [("z", "3")]})
    cells = read_workbook_cells(spark, str(tmp_path))
    assert cells.rdd.getNumPartitions() == 4
    assert sorted(r.cells for r in cells.collect()) == [["x", "1"], ["y", "2"], ["z", "3"]]


def test_aliases_fall_back_on_collision(spark):
    df = spark.createDataFrame([(1, "a", "b")], "row_id long, x string, y string")
    ok = apply_field_aliases(with_field_metadata(df, "alias", {"x": "Ada", "y": "Parsel"}))
    assert ok.columns == ["row_id", "Ada", "Parsel"]
    clash = apply_field_aliases(with_field_metadata(df, "alias", {"x": "Ada", "y": "ada"}))
    assert clash.columns == ["row_id", "x", "y"]


def test_domain_usage_reads_footers(spark):
    folder = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    df = spark.createDataFrame([(1, "K", "x")], "row_id long, use string, note string")
    with_field_metadata(df, "domain", {"use": "KullanimDomain"}).write.parquet(f"{folder}/t1")
    df.write.parquet(f"{folder}/t2")
    datasets = spark.createDataFrame([("t1", "table", f"{folder}/t1"), ("t2", "feature_class", f"{folder}/t2")], "dataset string, kind string, path string")
    assert [tuple(r) for r in domain_usage(datasets).collect()] == [("t1", "table", "use", "KullanimDomain")]


def test_only_doubtful_row_groups_are_read(spark, tmp_path):
    values = [["K"] * 5, [None] * 5, ["K", "X", None, "L", "X"], ["X"] * 5, ["K", "L", "K", "L", "K"]]
    for i, part in enumerate(values):  # one file and row group each
        df = spark.createDataFrame([(v, "n") for v in part], "use string, note string").coalesce(1)
        with_field_metadata(df, "domain", {"use": "Uses", "note": "Notes"}).write.mode("append").parquet(f"{tmp_path}/t/part={i}")
    datasets = spark.createDataFrame([("t", "table", f"{tmp_path}/t")], "dataset string, kind string, path string")
    codes = spark.createDataFrame([("Uses", "K"), ("Uses", "L")], "domain string, code string")
    found = {tuple(r) for r in values_outside_domains(datasets, codes).collect()}
    assert found == {("t", "table", "use", "Uses", 7, 5, 3), ("t", "table", "note", "Notes", None, None, None)}


def test_missing_table_raises(spark):
    with pytest.raises(TableNotFound):
        read_table(spark, "/tmp/no-such-folder-for-tables", "parcels")


def test_scan_keeps_key_and_pushes_filter(spark, sf001):
    df = read_table(spark, sf001, "parcels", columns=["area"], where=F.col("area") > 1000)
    assert df.columns == ["row_id", "area"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(area" in plan
    with pytest.raises(ValueError):
        scan_table(df, columns=["nope"])
