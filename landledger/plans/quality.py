"""Data-upkeep checks of the register that the reports depend on.

* Parcels whose owned share is larger than the parcel, or whose areas are negative: the
  owner summary counts the home owner by share area, so these rows distort it.
* Buildings whose occupancy permit is recorded as obtained while the building permit is
  not, or whose occupancy date precedes the permit date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.plans.buildings import BUILDINGS_TYPED_LOAD_SQL, typed_buildings
from landledger.sources.tables import read_table

OBTAINED = "Alındı"


def parcel_share_anomalies(parcels: DataFrame) -> DataFrame:
    """One row per parcel and issue: share above area, negative share, negative area."""
    issues = F.filter(
        F.array(
            F.when(F.col("share_area") > F.col("area"), F.lit("share_exceeds_area")),
            F.when(F.col("share_area") < 0, F.lit("negative_share")),
            F.when(F.col("area") < 0, F.lit("negative_area")),
        ),
        lambda v: v.isNotNull(),
    )
    return parcels.select("row_id", "owner_group", "area", "share_area", F.explode(issues).alias("issue"))


def permit_occupancy_conflicts(buildings: DataFrame) -> DataFrame:
    """One row per building and issue: occupancy without a permit, occupancy before the permit."""
    typed = typed_buildings(buildings)
    issues = F.filter(
        F.array(
            F.when(
                (F.col("occupancy_status") == F.lit(OBTAINED))
                & (F.col("permit_status").isNull() | (F.col("permit_status") != F.lit(OBTAINED))),
                F.lit("occupancy_without_permit"),
            ),
            F.when(F.col("occupancy_date") < F.col("permit_on"), F.lit("occupancy_before_permit")),
        ),
        lambda v: v.isNotNull(),
    )
    return typed.select(
        "row_id", "building_id", "permit_status", "occupancy_status", "permit_on", "occupancy_date",
        F.explode(issues).alias("issue"),
    )


def parcel_share_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_share_anomalies(read_table(spark, data_dir, "parcels", columns=["owner_group", "area", "share_area"]))


def permit_occupancy_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_occupancy_conflicts(
        read_table(
            spark, data_dir, "buildings",
            columns=["building_id", "permit_status", "occupancy_status", "permit_date", "occupancy_date"],
        )
    )


# DuckDB statement of the parcel area anomalies, for tests.
PARCEL_SHARE_ANOMALIES_SQL = """
SELECT row_id, owner_group, area, share_area, 'share_exceeds_area' AS issue FROM parcels WHERE share_area > area
UNION ALL SELECT row_id, owner_group, area, share_area, 'negative_share' FROM parcels WHERE share_area < 0
UNION ALL SELECT row_id, owner_group, area, share_area, 'negative_area' FROM parcels WHERE area < 0
"""

_TYPED_SQL = f"SELECT t.permit_on, b.* FROM ({BUILDINGS_TYPED_LOAD_SQL}) t JOIN buildings b USING (row_id)"

# DuckDB statement of the permit and occupancy conflicts, for tests.
PERMIT_OCCUPANCY_CONFLICTS_SQL = f"""
SELECT row_id, building_id, permit_status, occupancy_status, permit_on, occupancy_date, 'occupancy_without_permit' AS issue
FROM ({_TYPED_SQL}) WHERE occupancy_status = 'Alındı' AND (permit_status IS NULL OR permit_status <> 'Alındı')
UNION ALL
SELECT row_id, building_id, permit_status, occupancy_status, permit_on, occupancy_date, 'occupancy_before_permit'
FROM ({_TYPED_SQL}) WHERE occupancy_date < permit_on
"""
