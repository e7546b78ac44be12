import pytest
from pyspark.sql import functions as F

from landledger.plans import parcels as P
from landledger.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_owner_summary_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(P.parcel_owner_summary_job(spark, d), d, P.PARCEL_OWNER_SUMMARY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parcel_list_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = P.parcel_list(read_table(spark, d, "parcels"), rows_per_bucket=97)
    assert_same_rows(df, d, P.PARCEL_LIST_SQL)


def test_home_owner_parcels_matches_sql(spark, sf001):
    df = P.home_owner_parcels(read_table(spark, sf001, "parcels"), rows_per_bucket=50)
    assert_same_rows(df, sf001, P.HOME_OWNER_PARCELS_SQL)


def test_null_owner_selects_nothing(spark, sf0001):
    assert P.home_owner_parcels(read_table(spark, sf0001, "parcels"), None).count() == 0


def _golden(spark):
    # made-up parcels for the test
    rows = [
        (1, "g1", "TREASURY", "port", "100.00", "10.00"),
        (2, "g2", "HOME", "plant", "1000.00", "500.25"),
        (3, "g3", "HOME", "housing", "300.00", None),
        (4, None, "HOME", "plant", "2000.00", "1000.50"),
        (5, "g5", None, "port", "70.00", "7.00"),
        (6, "g6", "TREASURY", None, "40.00", "4.00"),
    ]
    df = spark.createDataFrame(rows, "row_id long, global_id string, owner_group string, land_use string, area string, share_area string")
    return df.withColumn("area", F.col("area").cast("decimal(18,2)")).withColumn("share_area", F.col("share_area").cast("decimal(18,2)"))


def test_owner_summary_golden(spark):
    out = P.parcel_owner_summary(_golden(spark), "HOME").orderBy("position").collect()
    got = [(r.position, r.row_kind, r.section, r.label, r.parcel_count, None if r.area_total is None else str(r.area_total)) for r in out]
    assert got == [
        (1, "header", "A", "A.) TREASURY", None, None),
        (2, "data", "A", "port", 1, "100.00"),
        (3, "subtotal", "A", "Subtotal", 1, "100.00"),
        (4, "header", "B", "B.) HOME", None, None),
        (5, "data", "B", "housing", 1, "0.00"),
        (6, "data", "B", "plant", 1, "1500.75"),
        (7, "subtotal", "B", "Subtotal", 2, "1500.75"),
        (8, "total", None, "Total", 3, "1600.75"),
    ]


def test_area_balance_golden(spark):
    specials = spark.createDataFrame([(1, "a", 100), (2, "b", 200), (3, "c", 300)], "row_id long, area_name string, area int").withColumn(
        "area", F.col("area").cast("decimal(18,2)")
    )
    out = P.parcel_area_balance(_golden(spark), specials, "HOME").orderBy("position").collect()
    assert [str(r.area) for r in out] == ["100.00", "200.00", "300.00", "600.00", "1600.75", "1000.75"]
    assert [r.row_kind for r in out][-3:] == ["special_total", "owners_total", "remainder"]


def test_owner_with_only_null_uses_keeps_zero_subtotal(spark):
    df = spark.createDataFrame([(1, "g", "X", None, 5, 1)], "row_id long, global_id string, owner_group string, land_use string, area int, share_area int")
    df = df.withColumn("area", F.col("area").cast("decimal(18,2)")).withColumn("share_area", F.col("share_area").cast("decimal(18,2)"))
    out = P.parcel_owner_summary(df, "HOME").orderBy("position").collect()
    assert [(r.row_kind, r.parcel_count) for r in out] == [("header", None), ("subtotal", 0), ("total", 0)]


def test_empty_input_gives_zero_total(spark):
    df = _golden(spark).where("false")
    out = P.parcel_owner_summary(df, "HOME").collect()
    assert [(r.row_kind, r.parcel_count, str(r.area_total)) for r in out] == [("total", 0, "0.00")]
