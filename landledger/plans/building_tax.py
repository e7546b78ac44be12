"""Building tax report: count and area per tax status in a fixed order, and the tax list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import block_parcel_key, format_grouped, year_of
from landledger.operators.numbering import OrderKey, number_rows
from landledger.sources.tables import MONEY, read_table

# The tax statuses shown in the summary, in display order: filed, to be filed,
# under construction, exempt, unrelated.
TAX_STATUS_ORDER = ["Verilen", "Verilecek", "İnşaatı Devam Ediyor", "Muaf", "İlişkisiz"]
# A status typed without Turkish letters, and its display spelling.
UNACCENTED_STATUS, DISPLAYED_STATUS = "Iliskisiz", "İlişkisiz"
GRAND_TOTAL = "Genel Toplam"


def building_tax_status_totals(building_tax: DataFrame) -> DataFrame:
    """Building count and construction area per tax status as given (null is a group)."""
    return building_tax.groupBy("tax_status").agg(
        F.count(F.lit(1)).alias("building_count"),
        F.coalesce(F.sum("construction_area"), F.lit(0)).cast(MONEY).alias("construction_area"),
    )


def building_tax_summary(building_tax: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Exactly six rows: the five listed statuses in order, then the total over all statuses.

    Takes either the tax table or its pre-aggregated status totals.  A listed status with
    no rows shows nulls; unlisted and null statuses count only in the total.
    """
    if totals is None:
        totals = building_tax_status_totals(building_tax)
    respelled = totals.select(
        F.when(F.col("tax_status") == F.lit(UNACCENTED_STATUS), F.lit(DISPLAYED_STATUS)).otherwise(F.col("tax_status")).alias("tax_status"),
        "building_count", "construction_area",
    )
    per_status = respelled.groupBy("tax_status").agg(
        F.sum("building_count").alias("building_count"), F.sum("construction_area").alias("construction_area")
    )
    spark = totals.sparkSession
    order = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(TAX_STATUS_ORDER)], "position long, tax_status string"
    )
    listed = order.join(per_status, "tax_status", "left").select(
        "position", F.lit("status").alias("row_kind"), "tax_status",
        F.col("building_count").cast("long").alias("building_count"),
        F.col("construction_area").cast(MONEY).alias("construction_area"),
    )
    total = totals.agg(
        F.coalesce(F.sum("building_count"), F.lit(0)).cast("long").alias("building_count"),
        F.coalesce(F.sum("construction_area"), F.lit(0)).cast(MONEY).alias("construction_area"),
    ).select(
        F.lit(len(TAX_STATUS_ORDER) + 1).cast("long").alias("position"), F.lit("total").alias("row_kind"),
        F.lit(GRAND_TOTAL).alias("tax_status"), "building_count", "construction_area",
    )
    return listed.unionByName(total)


BUILDING_TAX_LIST_COLUMNS = [
    "seq_no", "building_name", "building_no", "block_parcel", "district", "floors", "built_year",
    "tax_class", "construction_area", "tax_status", "elevator", "heating", "usage_form",
    "ownership_kind",
]


def building_tax_list(building_tax: DataFrame, **numbering) -> DataFrame:
    """Tax records by building number (nulls last, then scan order), owner removed."""
    numbered = number_rows(building_tax.drop("owner"), [OrderKey("building_no"), OrderKey("row_id")], **numbering)
    return numbered.select(
        "seq_no", "building_name", "building_no",
        block_parcel_key("block_no", "parcel_no").alias("block_parcel"),
        "district", "floors", year_of("built_on").alias("built_year"), "tax_class",
        format_grouped("construction_area").alias("construction_area"), "tax_status",
        "elevator", "heating", "usage_form", "ownership_kind",
    )


def building_tax_status_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_tax_status_totals(
        read_table(spark, data_dir, "building_tax", columns=["tax_status", "construction_area"])
    )


def building_tax_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_tax_summary(read_table(spark, data_dir, "building_tax", columns=["tax_status", "construction_area"]))


def building_tax_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_tax_list(read_table(spark, data_dir, "building_tax"))


# DuckDB statement of the per-status totals over a `building_tax` view, for tests.
BUILDING_TAX_STATUS_TOTALS_SQL = """
SELECT tax_status, count(*) AS building_count, coalesce(sum(construction_area), 0)::DECIMAL(18,2) AS construction_area
FROM building_tax GROUP BY tax_status
"""

# DuckDB statement of the six-row tax summary over a `building_tax` view, for tests.
BUILDING_TAX_SUMMARY_SQL = """
WITH s AS (
  SELECT CASE WHEN tax_status = 'Iliskisiz' THEN 'İlişkisiz' ELSE tax_status END AS tax_status,
         count(*) AS n, coalesce(sum(construction_area), 0) AS a
  FROM building_tax GROUP BY 1),
o(position, tax_status) AS (VALUES (1, 'Verilen'), (2, 'Verilecek'), (3, 'İnşaatı Devam Ediyor'), (4, 'Muaf'), (5, 'İlişkisiz'))
SELECT position::BIGINT AS position, 'status' AS row_kind, o.tax_status, n::BIGINT AS building_count, a::DECIMAL(18,2) AS construction_area
FROM o LEFT JOIN s USING (tax_status)
UNION ALL
SELECT 6, 'total', 'Genel Toplam', count(*)::BIGINT, coalesce(sum(construction_area), 0)::DECIMAL(18,2) FROM building_tax
"""

# DuckDB statement of the numbered tax list over a `building_tax` view, for tests.
BUILDING_TAX_LIST_SQL = """
SELECT row_number() OVER (ORDER BY building_no NULLS LAST, row_id) AS seq_no, building_name, building_no,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel, district, floors,
       CAST(year(built_on) AS INTEGER) AS built_year, tax_class,
       CASE WHEN construction_area IS NULL THEN NULL ELSE format('{:,.2f}', construction_area) END AS construction_area,
       tax_status, elevator, heating, usage_form, ownership_kind
FROM building_tax
"""
