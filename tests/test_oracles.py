"""Each query against its DuckDB statement, on the small tables and on the odd tables."""

import pytest

from landledger.plans import (
    accounts,
    building_tax,
    buildings,
    custom,
    dossiers,
    lawsuits,
    leases,
    letting,
    parcel_tax,
    parcels,
    registry,
    settlement,
)
from tests.oracle import assert_same_rows

CASES = {
    "parcel_owner_summary": (parcels.parcel_owner_summary_job, parcels.PARCEL_OWNER_SUMMARY_SQL),
    "parcel_list": (parcels.parcel_list_job, parcels.PARCEL_LIST_SQL),
    "home_owner_parcels": (parcels.home_owner_parcels_job, parcels.HOME_OWNER_PARCELS_SQL),
    "building_list": (buildings.building_list_job, buildings.BUILDING_LIST_SQL),
    "buildings_typed_load": (buildings.buildings_typed_load_job, buildings.BUILDINGS_TYPED_LOAD_SQL),
    "permit_date_quality": (buildings.permit_date_quality_job, buildings.PERMIT_DATE_QUALITY_SQL),
    "building_status_matrix": (buildings.building_status_matrix_job, buildings.BUILDING_STATUS_MATRIX_SQL),
    "building_tax_status_totals": (building_tax.building_tax_status_totals_job, building_tax.BUILDING_TAX_STATUS_TOTALS_SQL),
    "building_tax_summary": (building_tax.building_tax_summary_job, building_tax.BUILDING_TAX_SUMMARY_SQL),
    "building_tax_list": (building_tax.building_tax_list_job, building_tax.BUILDING_TAX_LIST_SQL),
    "parcel_tax_matrix": (parcel_tax.parcel_tax_matrix_job, parcel_tax.PARCEL_TAX_MATRIX_SQL),
    "parcel_tax_list": (parcel_tax.parcel_tax_list_job, parcel_tax.PARCEL_TAX_LIST_SQL),
    "building_lawsuit_list": (lawsuits.building_lawsuit_list_job, lawsuits.BUILDING_LAWSUIT_LIST_SQL),
    "parcel_lawsuit_list": (lawsuits.parcel_lawsuit_list_job, lawsuits.PARCEL_LAWSUIT_LIST_SQL),
    "lawsuit_claims_by_block": (lawsuits.lawsuit_claims_by_block_job, lawsuits.LAWSUIT_CLAIMS_BY_BLOCK_SQL),
    "latest_payment_per_lease": (leases.latest_payment_per_lease_job, leases.LATEST_PAYMENT_PER_LEASE_SQL),
    "lease_last_payment": (leases.lease_last_payment_job, leases.LEASE_LAST_PAYMENT_SQL),
    "lease_year_accounts": (accounts.lease_year_accounts_job, accounts.LEASE_YEAR_ACCOUNTS_SQL),
    "lease_due_settlement": (settlement.lease_due_settlement_job, settlement.LEASE_DUE_SETTLEMENT_SQL),
    "parcel_letting_calendar": (letting.parcel_letting_calendar_job, letting.PARCEL_LETTING_CALENDAR_SQL),
    "parcel_dossier": (dossiers.parcel_dossier_job, dossiers.PARCEL_DOSSIER_SQL),
    "unpaid_leases": (leases.unpaid_leases_job, leases.UNPAID_LEASES_SQL),
    "orphan_payments": (leases.orphan_payments_job, leases.ORPHAN_PAYMENTS_SQL),
    "duplicate_payments": (leases.duplicate_payments_job, leases.DUPLICATE_PAYMENTS_SQL),
    "lease_payment_totals": (leases.lease_payment_totals_job, leases.LEASE_PAYMENT_TOTALS_SQL),
    "late_recorded_payments": (leases.late_recorded_payments_job, leases.LATE_RECORDED_PAYMENTS_SQL),
    "lease_expiry_by_year": (leases.lease_expiry_by_year_job, leases.LEASE_EXPIRY_BY_YEAR_SQL),
    "grouped_amount_round_trip": (leases.grouped_amount_round_trip_job, leases.GROUPED_AMOUNT_ROUND_TRIP_SQL),
    "inserted_leases_missing": (leases.inserted_leases_missing_job, leases.INSERTED_LEASES_MISSING_SQL),
    "custom_matrix": (custom.custom_matrix_job, custom.CUSTOM_MATRIX_SQL),
    "custom_list": (custom.custom_list_job, custom.CUSTOM_LIST_SQL),
    "owner_land_use_matrix": (custom.owner_land_use_matrix_job, custom.OWNER_LAND_USE_MATRIX_SQL),
    "block_summary": (registry.block_summary_job, registry.BLOCK_SUMMARY_SQL),
    "untaxed_parcels": (registry.untaxed_parcels_job, registry.UNTAXED_PARCELS_SQL),
    "building_tax_coverage": (registry.building_tax_coverage_job, registry.BUILDING_TAX_COVERAGE_SQL),
    "parcel_tax_with_owner": (registry.parcel_tax_with_owner_job, registry.PARCEL_TAX_WITH_OWNER_SQL),
    "owner_name_variants": (registry.owner_name_variants_job, registry.OWNER_NAME_VARIANTS_SQL),
    "special_area_load": (registry.special_area_load_job, registry.SPECIAL_AREA_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, d), d, sql)


def test_cards_and_links(spark, sf001, odd):
    from landledger.plans import cards

    for d in (sf001, odd):
        assert_same_rows(cards.parcel_record_cards_job(spark, d), d, cards.PARCEL_RECORD_CARDS_SQL)
        assert_same_rows(cards.attachment_links_job(spark, d), d, cards.ATTACHMENT_LINKS_SQL)


def test_card_slots_are_checked_and_escaped(spark):
    from landledger.functions.cards import render_record_cards

    df = spark.createDataFrame([(1, "a<b & 'c'", None)], "row_id long, owner_group string, land_use string")
    card = df.select(render_record_cards(df, "{ Owner_Group }|{land_use}|{owner_group}").alias("c")).first().c
    assert card == "a&lt;b &amp; &#x27;c&#x27;||a&lt;b &amp; &#x27;c&#x27;"
    with pytest.raises(KeyError):
        render_record_cards(df, "{nope}")


def test_first_link_forms(spark):
    from landledger.functions.cards import first_link

    # made-up markup for the test
    rows = [(1, '<a HREF = "x.pdf">a</a><a href="y">'), (2, "<img href='z.png'>"), (3, "<p>none</p>"), (4, None), (5, '<a href="">e</a>'), (6, '<a data-href="no" href="yes">')]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.l for r in df.select("page_id", first_link(df["html"]).alias("l")).collect()}
    assert got == {1: "x.pdf", 2: "z.png", 3: None, 4: None, 5: None, 6: "yes"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_checks(spark, request, folder):
    from landledger.plans import quality

    d = request.getfixturevalue(folder)
    assert_same_rows(quality.parcel_share_anomalies_job(spark, d), d, quality.PARCEL_SHARE_ANOMALIES_SQL)
    assert_same_rows(quality.permit_occupancy_conflicts_job(spark, d), d, quality.PERMIT_OCCUPANCY_CONFLICTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lists_numbered_in_many_buckets(spark, request, folder):
    from landledger.sources.tables import read_table

    d = request.getfixturevalue(folder)
    small = {"rows_per_bucket": 37}
    leases_df = read_table(spark, d, "leases")
    pays = read_table(spark, d, "payments", columns=["related_guid", "paid_on", "amount"])
    assert_same_rows(leases.lease_last_payment(leases_df, pays, **small), d, leases.LEASE_LAST_PAYMENT_SQL)
    assert_same_rows(custom.custom_list(leases_df, custom.LEASE_SPEC, **small), d, custom.CUSTOM_LIST_SQL)
    assert_same_rows(buildings.building_list(read_table(spark, d, "buildings"), **small), d, buildings.BUILDING_LIST_SQL)
    assert_same_rows(building_tax.building_tax_list(read_table(spark, d, "building_tax"), **small), d, building_tax.BUILDING_TAX_LIST_SQL)
