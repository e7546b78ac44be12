"""When each parcel was let, to how many leases at once and how much of it.

The days on which a lease of a parcel begins or ends cut its time into periods.  A parcel has at
most one such day per calendar day, however many leases it has, and the leases of each period are
gathered by parcel and period, so a crowded parcel is spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.sources.tables import read_table

PARCEL = ["block_no", "parcel_no"]


def _located(df: DataFrame) -> DataFrame:
    """Rows that name a parcel, its number without outer spaces."""
    return df.withColumn("parcel_no", F.trim("parcel_no")).where(F.col("block_no").isNotNull() & (F.col("parcel_no") != ""))


def letting_periods(leases: DataFrame) -> DataFrame:
    """``valid_from`` and ``valid_to`` of each stretch between two changes; the last may be open or unlet."""
    changes = leases.select(*PARCEL, F.explode(F.array("starts_on", "ends_on")).alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*PARCEL).orderBy("valid_from"))
    return changes.where(F.col("valid_from").isNotNull()).distinct().withColumn("valid_to", following)


def parcel_letting_calendar(leases: DataFrame, parcels: DataFrame) -> DataFrame:
    """One row per parcel and longest period in which the same leases, at least one, are in force."""
    in_force = (
        _located(leases)
        .where(F.col("starts_on").isNotNull() & (F.col("ends_on").isNull() | (F.col("ends_on") > F.col("starts_on"))))
        .select(*PARCEL, "row_id", "starts_on", "ends_on", F.coalesce("area", F.lit(0)).alias("area"))
    )
    # Dealt out anew: joined straight after the window, a crowded parcel's periods could not be split.
    periods = letting_periods(in_force).repartition(F.xxhash64(*PARCEL, "valid_from"))
    holds = (F.col("starts_on") <= F.col("valid_from")) & (F.col("ends_on").isNull() | (F.col("ends_on") > F.col("valid_from")))
    let = (
        in_force.join(periods, PARCEL)
        .where(holds)
        .groupBy(*PARCEL, "valid_from", "valid_to")
        .agg(F.array_sort(F.collect_list("row_id")).alias("lease_row_ids"), F.sum("area").cast("decimal(38,2)").alias("leased_area"))
    )
    areas = _located(parcels).groupBy(*PARCEL).agg(F.max("area").alias("parcel_area"))
    return let.join(areas, PARCEL, "left")


def parcel_letting_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_letting_calendar(
        read_table(spark, data_dir, "leases", columns=[*PARCEL, "starts_on", "ends_on", "area"]),
        read_table(spark, data_dir, "parcels", columns=[*PARCEL, "area"]),
    )


# DuckDB statement of the letting periods, for tests.
PARCEL_LETTING_CALENDAR_SQL = """
WITH l AS (
  SELECT block_no, trim(parcel_no) AS parcel_no, row_id, starts_on, ends_on, coalesce(area, 0) AS area FROM leases
  WHERE block_no IS NOT NULL AND trim(parcel_no) <> '' AND starts_on IS NOT NULL AND (ends_on IS NULL OR ends_on > starts_on)),
cuts AS (
  SELECT block_no, parcel_no, starts_on AS valid_from FROM l UNION
  SELECT block_no, parcel_no, ends_on FROM l WHERE ends_on IS NOT NULL),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY block_no, parcel_no ORDER BY valid_from) AS valid_to FROM cuts)
SELECT p.block_no, p.parcel_no, p.valid_from, p.valid_to, list(l.row_id ORDER BY l.row_id) AS lease_row_ids,
       sum(l.area)::DECIMAL(38,2) AS leased_area,
       (SELECT max(area) FROM parcels q WHERE q.block_no = p.block_no AND trim(q.parcel_no) = p.parcel_no) AS parcel_area
FROM periods p JOIN l USING (block_no, parcel_no)
WHERE l.starts_on <= p.valid_from AND (l.ends_on IS NULL OR l.ends_on > p.valid_from) GROUP BY ALL
"""
