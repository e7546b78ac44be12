"""Corrected codes against plain Python, and the corrected tables run through the job again."""

import os
import unicodedata
from collections import Counter

import duckdb
import pytest

from landledger.plans.code_cleanup import CODE_LISTS, clean_coded_values, coded_value_cleanup_job
from landledger.sources.tables import read_table


def plain(value):
    letters = value.strip(" ").replace("İ", "i").replace("I", "i").replace("ı", "i").lower()
    return "".join(c for c in unicodedata.normalize("NFD", letters) if not unicodedata.combining(c))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_values_match_a_plain_search(spark, tmp_path, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for table, fields in CODE_LISTS.items():
        for name, codes in fields.items():
            found = Counter(v for (v,) in duckdb.sql(f"select {name} from '{data}/{table}.parquet'").fetchall() if v is not None and v not in codes)
            matching = {plain(code): code for code in codes}
            expected |= {(table, name, value): (n, matching.get(plain(value))) for value, n in found.items()}
    got = coded_value_cleanup_job(spark, data, str(tmp_path)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_corrected_tables_hold_only_codes_and_unknown_values(spark, tmp_path, sf001):
    values = ["Kira", " KİRA", "kıra", "Ki̇ra ", "on izin", "ÖN İZİN", "Ön  İzin", "tahsıs", "Kiralık", "", None, "Kira"]
    leases = spark.createDataFrame(list(enumerate(values)), "row_id long, right_type string")
    lists = {"leases": CODE_LISTS["leases"]}
    before = clean_coded_values({"leases": leases}, lists, f"{tmp_path}/a")
    assert {r.value: r.code for r in before.collect()} == {
        " KİRA": "Kira", "kıra": "Kira", "Ki̇ra ": "Kira", "on izin": "Ön İzin", "ÖN İZİN": "Ön İzin", "Ön  İzin": None,
        "tahsıs": "Tahsis", "Kiralık": None, "": None,
    }
    mended = spark.read.parquet(f"{tmp_path}/a/leases")
    assert mended.schema == leases.schema
    assert [r.right_type for r in mended.orderBy("row_id").collect()] == [
        "Kira", "Kira", "Kira", "Kira", "Ön İzin", "Ön İzin", "Ön  İzin", "Tahsis", "Kiralık", "", None, "Kira",
    ]
    after = clean_coded_values({"leases": mended}, lists, f"{tmp_path}/b").collect()
    assert {r.value for r in after} == {"Ön  İzin", "Kiralık", ""} and all(r.code is None for r in after)


def test_other_columns_stay(spark, tmp_path, sf0001):
    coded_value_cleanup_job(spark, sf0001, str(tmp_path))
    (run,) = (tmp_path / "coded_value_cleanup").iterdir()
    buildings = read_table(spark, sf0001, "buildings")
    assert spark.read.parquet(f"{run}/buildings").drop("zone").exceptAll(buildings.drop("zone")).count() == 0
