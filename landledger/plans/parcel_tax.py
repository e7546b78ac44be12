"""Parcel tax report: district by tax-status matrix of count and share area, and the list.

The matrix is one partial aggregate per (district, status) computing both measures at
once; densifying and totals run over that small result, in long form (one row per
district, measure and status), with one total per measure: counts and square metres are
never added together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import block_parcel_key, format_grouped, year_of
from landledger.operators.numbering import number_rows
from landledger.session import staged
from landledger.sources.tables import MONEY, read_table

TOTAL = "Total"


def parcel_tax_matrix(parcel_tax: DataFrame, count_nulls: bool = True) -> DataFrame:
    """Long-form matrix: (district, measure, tax_status, value) with "Total" margins.

    ``count_nulls=False`` counts only rows with a share area.
    """
    kept = parcel_tax.where(F.col("district").isNotNull() & F.col("tax_status").isNotNull())
    counted = F.count(F.lit(1)) if count_nulls else F.count("share_area")
    cells = staged(
        kept.groupBy("district", "tax_status").agg(
            counted.cast(MONEY).alias("count"),
            F.coalesce(F.sum("share_area"), F.lit(0)).cast(MONEY).alias("area"),
        ),
        "parcel_tax_matrix",
    )
    # The matrix has a line for each district and status, whether or not they meet.
    product = cells.select("district").distinct().crossJoin(cells.select("tax_status").distinct())
    zero = F.lit(0).cast(MONEY)
    dense = product.join(cells, ["district", "tax_status"], "left").select(
        "district", "tax_status", F.coalesce("count", zero).alias("count"), F.coalesce("area", zero).alias("area")
    )
    sums = [F.sum("count").cast(MONEY).alias("count"), F.sum("area").cast(MONEY).alias("area")]
    with_margins = (
        dense.unionByName(dense.groupBy("district").agg(*sums).withColumn("tax_status", F.lit(TOTAL)))
        .unionByName(dense.groupBy("tax_status").agg(*sums).withColumn("district", F.lit(TOTAL)))
        .unionByName(dense.agg(*sums).withColumn("district", F.lit(TOTAL)).withColumn("tax_status", F.lit(TOTAL)))
    )
    return with_margins.select(
        "district", "tax_status", F.expr("stack(2, 'count', `count`, 'area', area) as (measure, value)")
    ).select("district", "measure", "tax_status", F.coalesce("value", zero).cast(MONEY).alias("value"))


PARCEL_TAX_LIST_COLUMNS = [
    "seq_no", "block_parcel", "district", "tax_status", "tax_year", "unit_price", "share_area",
    "tax_neighbourhood", "tax_street", "remark", "parcel_nature", "land_value",
]


def parcel_tax_list(parcel_tax: DataFrame, **numbering) -> DataFrame:
    """Tax records in scan order, numbered, with tax year and formatted price and area."""
    numbered = number_rows(parcel_tax, ["row_id"], **numbering)
    return numbered.select(
        "seq_no", block_parcel_key("block_no", "parcel_no").alias("block_parcel"), "district",
        "tax_status", year_of("tax_date").alias("tax_year"),
        format_grouped("unit_price").alias("unit_price"), format_grouped("share_area").alias("share_area"),
        "tax_neighbourhood", "tax_street", "remark", "parcel_nature", "land_value",
    )


def parcel_tax_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_tax_matrix(read_table(spark, data_dir, "parcel_tax", columns=["district", "tax_status", "share_area"]))


def parcel_tax_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_tax_list(read_table(spark, data_dir, "parcel_tax"))


# DuckDB statement of the long-form tax matrix over a `parcel_tax` view, for tests.
PARCEL_TAX_MATRIX_SQL = """
WITH k AS (SELECT * FROM parcel_tax WHERE district IS NOT NULL AND tax_status IS NOT NULL),
c AS (SELECT district, tax_status, count(*) AS n, coalesce(sum(share_area), 0) AS a FROM k GROUP BY ALL),
d AS (SELECT DISTINCT district FROM k), s AS (SELECT DISTINCT tax_status FROM k),
dense AS (SELECT d.district, s.tax_status, coalesce(c.n, 0) AS n, coalesce(c.a, 0) AS a
          FROM d CROSS JOIN s LEFT JOIN c ON c.district = d.district AND c.tax_status = s.tax_status),
m AS (
  SELECT district, tax_status, n, a FROM dense
  UNION ALL SELECT district, 'Total', sum(n), sum(a) FROM dense GROUP BY district
  UNION ALL SELECT 'Total', tax_status, sum(n), sum(a) FROM dense GROUP BY tax_status
  UNION ALL SELECT 'Total', 'Total', coalesce(sum(n), 0), coalesce(sum(a), 0) FROM dense)
SELECT district, 'count' AS measure, tax_status, n::DECIMAL(18,2) AS value FROM m
UNION ALL SELECT district, 'area', tax_status, a::DECIMAL(18,2) FROM m
"""

# DuckDB statement of the numbered parcel tax list over a `parcel_tax` view, for tests.
PARCEL_TAX_LIST_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq_no,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel, district, tax_status,
       CAST(year(tax_date) AS INTEGER) AS tax_year,
       CASE WHEN unit_price IS NULL THEN NULL ELSE format('{:,.2f}', unit_price) END AS unit_price,
       CASE WHEN share_area IS NULL THEN NULL ELSE format('{:,.2f}', share_area) END AS share_area,
       tax_neighbourhood, tax_street, remark, parcel_nature, land_value
FROM parcel_tax
"""
