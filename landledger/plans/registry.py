"""Cross-table checks of the register: per-block counts, coverage gaps, joins, name variants.

Every check that compares two tables first reduces the lookup side to its distinct keys
(a partial aggregate), so skewed keys cannot multiply rows; joins that must keep all
matches (:func:`parcel_tax_with_owner`) rely on adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions.formats import plain_name
from landledger.sources.tables import MONEY, read_table


def block_summary(
    parcels: DataFrame, buildings: DataFrame, leases: DataFrame, building_lawsuits: DataFrame,
    parcel_lawsuits: DataFrame,
) -> DataFrame:
    """Per block: rows in parcels, buildings, leases and both lawsuit tables, and parcel area."""
    zero = F.lit(0).cast("long")

    def tagged(df: DataFrame, tag: str, with_area: bool = False) -> DataFrame:
        return df.select(
            "block_no", F.lit(tag).alias("tag"),
            (F.col("area") if with_area else F.lit(None)).cast(MONEY).alias("area"),
        )

    rows = (
        tagged(parcels, "parcels", True)
        .unionByName(tagged(buildings, "buildings"))
        .unionByName(tagged(leases, "leases"))
        .unionByName(tagged(building_lawsuits, "lawsuits"))
        .unionByName(tagged(parcel_lawsuits, "lawsuits"))
    )
    counts = [
        F.coalesce(F.sum(F.when(F.col("tag") == t, 1)), zero).cast("long").alias(t)
        for t in ["parcels", "buildings", "leases", "lawsuits"]
    ]
    return (
        rows.where(F.col("block_no").isNotNull())
        .groupBy("block_no")
        .agg(*counts, F.coalesce(F.sum("area"), F.lit(0)).cast("decimal(38,2)").alias("parcel_area"))
    )


def untaxed_parcels(parcels: DataFrame, parcel_tax: DataFrame) -> DataFrame:
    """Located parcels with no tax record on the same block and (exact) parcel number."""
    located = parcels.where(F.col("block_no").isNotNull() & F.col("parcel_no").isNotNull())
    taxed = parcel_tax.select(F.col("block_no").alias("_b"), F.col("parcel_no").alias("_p")).where(
        F.col("_b").isNotNull() & F.col("_p").isNotNull()
    ).distinct()
    return located.join(
        taxed, (located["block_no"] == taxed["_b"]) & (located["parcel_no"] == taxed["_p"]), "left_anti"
    ).select("row_id", "block_no", "parcel_no", "owner_group", "area")


def building_tax_coverage(buildings: DataFrame, building_tax: DataFrame) -> DataFrame:
    """Buildings without a tax record and tax records without a building, by building number."""

    def missing(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
        keys = right.where(F.col("building_no").isNotNull()).select(F.col("building_no").alias("_k")).distinct()
        return (
            left.where(F.col("building_no").isNotNull())
            .join(keys, F.col("building_no") == F.col("_k"), "left_anti")
            .select(F.lit(side).alias("side"), "row_id", "building_no")
        )

    return missing(buildings, building_tax, "building_without_tax").unionByName(
        missing(building_tax, buildings, "tax_without_building")
    )


def parcel_tax_with_owner(parcel_tax: DataFrame, parcels: DataFrame) -> DataFrame:
    """Each tax row with the owner, land use and share area of every matching parcel.

    Name clashes are kept apart by suffixing (``share_area_tax``, ``share_area_parcel``).
    """
    t = parcel_tax.select(
        F.col("row_id").alias("tax_row_id"), "block_no", "parcel_no", "tax_status",
        F.col("share_area").alias("share_area_tax"),
    )
    p = parcels.select(
        F.col("row_id").alias("parcel_row_id"), F.col("block_no").alias("_pb"), F.col("parcel_no").alias("_pp"),
        "owner_group", "land_use", F.col("share_area").alias("share_area_parcel"),
    )
    joined = t.join(p, (t["block_no"] == p["_pb"]) & (t["parcel_no"] == p["_pp"]), "left")
    return joined.select(
        "tax_row_id", "parcel_row_id", "block_no", "parcel_no", "tax_status", "share_area_tax",
        "owner_group", "land_use", "share_area_parcel",
    )


def owner_name_variants(parcels: DataFrame, buildings: DataFrame) -> DataFrame:
    """Owner spellings that differ only in case or surrounding blanks from another spelling."""
    names = parcels.select(F.col("owner_group").alias("spelling")).unionByName(
        buildings.select(F.col("owner").alias("spelling"))
    )
    spellings = (
        names.where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("normal_form", plain_name("spelling"))
    )
    shared = spellings.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("normal_form")))
    return shared.where(F.col("_n") >= 2).select("normal_form", "spelling", "row_count")


def special_area_load(special_areas: DataFrame) -> DataFrame:
    """Special areas with a validity flag: a non-blank name and a non-negative area."""
    valid = (
        F.col("area_name").isNotNull()
        & (F.trim(F.col("area_name")) != "")
        & F.col("area").isNotNull()
        & (F.col("area") >= 0)
    )
    return special_areas.select("row_id", "area_name", "area", F.coalesce(valid, F.lit(False)).alias("valid"))


def block_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_summary(
        read_table(spark, data_dir, "parcels", columns=["block_no", "area"]),
        read_table(spark, data_dir, "buildings", columns=["block_no"]),
        read_table(spark, data_dir, "leases", columns=["block_no"]),
        read_table(spark, data_dir, "building_lawsuits", columns=["block_no"]),
        read_table(spark, data_dir, "parcel_lawsuits", columns=["block_no"]),
    )


def untaxed_parcels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return untaxed_parcels(
        read_table(spark, data_dir, "parcels", columns=["block_no", "parcel_no", "owner_group", "area"]),
        read_table(spark, data_dir, "parcel_tax", columns=["block_no", "parcel_no"]),
    )


def building_tax_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_tax_coverage(
        read_table(spark, data_dir, "buildings", columns=["building_no"]),
        read_table(spark, data_dir, "building_tax", columns=["building_no"]),
    )


def parcel_tax_with_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_tax_with_owner(
        read_table(spark, data_dir, "parcel_tax", columns=["block_no", "parcel_no", "tax_status", "share_area"]),
        read_table(spark, data_dir, "parcels", columns=["block_no", "parcel_no", "owner_group", "land_use", "share_area"]),
    )


def owner_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_name_variants(
        read_table(spark, data_dir, "parcels", columns=["owner_group"]),
        read_table(spark, data_dir, "buildings", columns=["owner"]),
    )


def special_area_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return special_area_load(read_table(spark, data_dir, "special_areas"))


# DuckDB statement of per-block counts over the five located views, for tests.
BLOCK_SUMMARY_SQL = """
WITH r AS (
  SELECT block_no, 'p' AS t, area FROM parcels UNION ALL SELECT block_no, 'b', NULL FROM buildings
  UNION ALL SELECT block_no, 'l', NULL FROM leases UNION ALL SELECT block_no, 's', NULL FROM building_lawsuits
  UNION ALL SELECT block_no, 's', NULL FROM parcel_lawsuits)
SELECT block_no, count(*) FILTER (WHERE t = 'p') AS parcels, count(*) FILTER (WHERE t = 'b') AS buildings,
       count(*) FILTER (WHERE t = 'l') AS leases, count(*) FILTER (WHERE t = 's') AS lawsuits,
       coalesce(sum(area), 0)::DECIMAL(38,2) AS parcel_area
FROM r WHERE block_no IS NOT NULL GROUP BY block_no
"""

# DuckDB statement of parcels without a tax record, for tests.
UNTAXED_PARCELS_SQL = """
SELECT row_id, block_no, parcel_no, owner_group, area FROM parcels p
WHERE block_no IS NOT NULL AND parcel_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parcel_tax t WHERE t.block_no = p.block_no AND t.parcel_no = p.parcel_no)
"""

# DuckDB statement of the building and tax coverage gaps, for tests.
BUILDING_TAX_COVERAGE_SQL = """
SELECT 'building_without_tax' AS side, row_id, building_no FROM buildings b
WHERE building_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM building_tax t WHERE t.building_no = b.building_no)
UNION ALL
SELECT 'tax_without_building', row_id, building_no FROM building_tax t
WHERE building_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_no = t.building_no)
"""

# DuckDB statement of tax rows joined to their parcels, for tests.
PARCEL_TAX_WITH_OWNER_SQL = """
SELECT t.row_id AS tax_row_id, p.row_id AS parcel_row_id, t.block_no, t.parcel_no, t.tax_status, t.share_area AS share_area_tax,
       p.owner_group, p.land_use, p.share_area AS share_area_parcel
FROM parcel_tax t LEFT JOIN parcels p ON t.block_no = p.block_no AND t.parcel_no = p.parcel_no
"""

# DuckDB statement of owner spellings sharing a normal form, for tests.
OWNER_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT spelling, count(*) AS row_count,
         lower(regexp_replace(trim(spelling), '[Iİıi]\u0307?', 'i', 'g')) AS normal_form
  FROM (SELECT owner_group AS spelling FROM parcels UNION ALL SELECT owner AS spelling FROM buildings)
  WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT normal_form, spelling, row_count FROM s
WHERE normal_form IN (SELECT normal_form FROM s GROUP BY normal_form HAVING count(*) >= 2)
"""

# DuckDB statement of the checked special areas, for tests.
SPECIAL_AREA_LOAD_SQL = """
SELECT row_id, area_name, area,
       coalesce(area_name IS NOT NULL AND trim(area_name) <> '' AND area IS NOT NULL AND area >= 0, false) AS valid
FROM special_areas
"""
