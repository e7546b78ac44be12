"""Plan checks: report queries run without Python workers and never move detail rows into one task."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from landledger.plans import building_tax, buildings, custom, lawsuits, leases, parcel_tax, parcels, registry, settlement

LISTS = {
    "parcel_list": parcels.parcel_list_job,
    "building_list": buildings.building_list_job,
    "building_tax_list": building_tax.building_tax_list_job,
    "parcel_tax_list": parcel_tax.parcel_tax_list_job,
    "building_lawsuit_list": lawsuits.building_lawsuit_list_job,
    "parcel_lawsuit_list": lawsuits.parcel_lawsuit_list_job,
    "lease_last_payment": leases.lease_last_payment_job,
    "custom_list": custom.custom_list_job,
}

SUMMARIES = {
    "parcel_owner_summary": parcels.parcel_owner_summary_job,
    "building_status_matrix": buildings.building_status_matrix_job,
    "building_tax_summary": building_tax.building_tax_summary_job,
    "parcel_tax_matrix": parcel_tax.parcel_tax_matrix_job,
    "latest_payment_per_lease": leases.latest_payment_per_lease_job,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted({**LISTS, **SUMMARIES}))
def test_no_python_in_report_plans(spark, sf0001, name):
    plan = _plan({**LISTS, **SUMMARIES}[name](spark, sf0001))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF)", plan)


@pytest.mark.parametrize("name", sorted(LISTS))
def test_detail_rows_are_numbered_per_bucket(spark, sf0001, name):
    plan = _plan(LISTS[name](spark, sf0001))
    # Numbers come from each row's staged bucket position plus a per-bucket offset; the
    # only window runs over the one-row-per-bucket counts, never over detail rows.
    assert "_pos" in plan and "_bucket_offset" in plan
    assert not re.search(r"Window \[row_number\(\)", plan)
    for window in re.findall(r"Window \[[^\n]*", plan):
        assert "_bucket_rows" in window, window


def test_spellings_of_an_owner_share_one_normal_form(spark):
    spellings = ["LİMAN", "LIMAN", "liman", "li̇man", " Lıman ", "Lİ̇man"]
    parcels = spark.createDataFrame([(s,) for s in [*spellings, "LİMAN", "Iğdır", None]], "owner_group string")
    buildings = spark.createDataFrame([("ığdır",), ("Liman AŞ",)], "owner string")
    found = {r.spelling: (r.normal_form, r.row_count) for r in registry.owner_name_variants(parcels, buildings).collect()}
    assert found == {s: ("liman", 1 + (s == "LİMAN")) for s in spellings} | {"Iğdır": ("iğdir", 1), "ığdır": ("iğdir", 1)}


def test_payments_settle_the_oldest_dues_and_corrections_reopen_them(spark):
    leases = spark.createDataFrame(
        [(1, "{A}", "TL", date(2020, 2, 29), date(2024, 2, 29), Decimal(100)), (2, "b", "TL", date(2026, 1, 1), None, Decimal(50)), (3, None, None, None, None, None)],
        "row_id long, contract_guid string, currency string, starts_on date, ends_on date, annual_amount decimal(18,2)",
    )
    paid = [("a", 2020, 150), ("{a}", 2021, -60), (" A ", 2022, 170), ("{A}", 2027, 999), ("B", 2025, 80), (None, 2025, 5)]
    payments = spark.createDataFrame(
        [(guid, datetime(year, 6, 1), None, Decimal(amount)) for guid, year, amount in paid],
        "related_guid string, paid_on timestamp_ntz, recorded_at timestamp_ntz, amount decimal(18,2)",
    )
    accounts = settlement.lease_accounts(leases, payments)
    dues = {(r.lease_row_id, r.due_on): (int(r.open_amount), r.settled_on) for r in settlement.settled_dues(accounts).collect()}
    assert dues == {
        (1, date(2020, 2, 29)): (0, date(2022, 6, 1)),
        (1, date(2021, 2, 28)): (0, date(2022, 6, 1)),
        (1, date(2022, 2, 28)): (40, None),
        (1, date(2023, 2, 28)): (100, None),
        (2, date(2026, 1, 1)): (0, date(2025, 6, 1)),
    }
    assert [(r.lease_row_id, int(r.credit)) for r in settlement.credits(accounts).collect()] == [(2, 30)]
