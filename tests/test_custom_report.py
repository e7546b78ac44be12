"""The configurable report's lines against plain Python, and the files it writes."""

import os
import re

import duckdb
import pytest

from landledger.plans.custom_report import BUILDING_LAWSUITS, custom_report, custom_report_job
from landledger.sinks.report_lines import write_report
from landledger.sources.tables import read_table

STATUSES = ["Devam Ediyor", "Temyizde"]


def plain_report(rows):
    """All lines for ``rows`` of district, case_status, subject, filed_on, building_no, claim_value and row_id."""
    keys = [tuple(k or "Kayit Yok" for k in row[:3]) for row in rows]
    subjects = sorted({k[2] for k in keys})
    columns = [(status, subject) for status in STATUSES for subject in subjects]
    lines = [("matrix", "header", ["İlçe Adı", *[" / ".join(c) for c in columns], "Yatay Toplam"])]
    counts = {d: [sum(k == (d, *c) for k in keys) for c in columns] for d in sorted({k[0] for k in keys})}
    lines += [("matrix", "data", [d, *map(str, n), str(sum(n))]) for d, n in counts.items()]
    totals = [sum(n) for n in zip(*counts.values(), strict=True)] if counts else []
    lines.append(("matrix", "total", ["Dikey Toplam", *map(str, totals), str(sum(totals))]))
    lines.append(("list", "header", ["Sıra No", "Yapı No", "Dava Açılış Tarihi", "claim_value"]))
    ordered = sorted(rows, key=lambda r: (r[3] is None, r[3] and r[3].isoformat(), r[6]))
    for number, (*_, filed, building, claim, _) in enumerate(ordered, 1):
        texts = [building, filed and filed.strftime("%d-%m-%Y"), None if claim is None else f"{claim:,.2f}"]
        lines.append(("list", "data", [str(number), *["" if t is None else str(t) for t in texts]]))
    return [(position, *line) for position, line in enumerate(lines, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_match_a_plain_report(spark, tmp_path, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(r) for r in custom_report_job(spark, data, str(tmp_path)).collect())
    columns = "district, case_status, subject, filed_on, building_no, claim_value, row_id"
    assert got == plain_report(duckdb.sql(f"select {columns} from '{data}/building_lawsuits.parquet'").fetchall())


def test_the_report_is_written_as_tables_and_html(spark, tmp_path, sf0001):
    suits = read_table(spark, sf0001, "building_lawsuits").limit(3).withColumnRenamed("subject", "_s").selectExpr("*", "'<b> & co' as subject")
    report = custom_report(suits, BUILDING_LAWSUITS, f"{tmp_path}/run")
    assert [spark.read.parquet(f"{tmp_path}/run/{part}").count() for part in ("matrix", "list")] == [report.where(f"part = '{part}'").count() for part in ("matrix", "list")]
    text = (tmp_path / "run/html/report.html").read_text(encoding="utf-8")
    assert "Records: 3" in text and "İlçe Adı" in text and "Devam Ediyor / &lt;b&gt; &amp; co" in text and "<b>" not in text
    assert text.count('<tr class="section-header">') == 2 and text.count('<tr class="grand-total">') == 1
    assert text.count("<tr ") == report.count()


def test_an_empty_table_still_has_headings_and_totals(spark, tmp_path, sf0001):
    none = read_table(spark, sf0001, "building_lawsuits").limit(0)
    assert sorted(tuple(r) for r in custom_report(none, BUILDING_LAWSUITS, f"{tmp_path}/run").collect()) == plain_report([])


def test_long_reports_are_linked_files(spark, tmp_path):
    lines = spark.range(1, 26).selectExpr("id as position", "'data' as row_class", "array(cast(id as string)) as cells")
    files = write_report(lines, str(tmp_path / "out"), "Numbers", 25, lines_per_file=10)
    assert sorted(tuple(r) for r in files.collect()) == [("report-2.html", 10), ("report-3.html", 5), ("report.html", 10)]
    texts = [(tmp_path / "out" / name).read_text() for name in ("report.html", "report-2.html", "report-3.html")]
    assert [int(n) for t in texts for n in re.findall(r"<td>(\d+)</td>", t)] == list(range(1, 26))
    assert [sorted(set(re.findall(r'href="([^"]+)"', t))) for t in texts] == [["report-2.html"], ["report-3.html", "report.html"], ["report-2.html"]]
