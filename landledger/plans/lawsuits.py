"""Lawsuit reports for buildings and parcels, and lawsuit claims per block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import block_parcel_key, format_date, format_grouped, year_of
from landledger.operators.numbering import number_rows
from landledger.sources.tables import read_table

OPEN_CASE = "Devam Ediyor"

BUILDING_LAWSUIT_LIST_COLUMNS = [
    "seq_no", "building_no", "subject", "filed_year", "case_status", "claim_value", "claim_currency",
    "plaintiff", "defendant", "court", "docket_no", "decided_on", "remark", "district", "block_parcel",
]


def building_lawsuit_list(lawsuits: DataFrame, **numbering) -> DataFrame:
    """Building lawsuits in scan order with filing year, grouped claim value, key last."""
    numbered = number_rows(lawsuits, ["row_id"], **numbering)
    return numbered.select(
        "seq_no", "building_no", "subject", year_of("filed_on").alias("filed_year"), "case_status",
        format_grouped("claim_value").alias("claim_value"), "claim_currency", "plaintiff", "defendant",
        "court", "docket_no", "decided_on", "remark", "district",
        block_parcel_key("block_no", "parcel_no").alias("block_parcel"),
    )


PARCEL_LAWSUIT_LIST_COLUMNS = [
    "seq_no", "block_parcel", "case_no", "district", "subject", "filed_on", "case_status",
    "claim_value", "claim_currency", "plaintiff", "defendant", "court", "docket_no", "decided_on",
    "remark",
]


def parcel_lawsuit_list(lawsuits: DataFrame, **numbering) -> DataFrame:
    """Parcel lawsuits in scan order, key second, full filing date, claim value as a number."""
    numbered = number_rows(lawsuits, ["row_id"], **numbering)
    return numbered.select(
        "seq_no", block_parcel_key("block_no", "parcel_no").alias("block_parcel"), "case_no", "district",
        "subject", format_date("filed_on").alias("filed_on"), "case_status", "claim_value",
        "claim_currency", "plaintiff", "defendant", "court", "docket_no", "decided_on", "remark",
    )


def lawsuit_claims_by_block(building_lawsuits: DataFrame, parcel_lawsuits: DataFrame) -> DataFrame:
    """Lawsuits, open lawsuits and claimed value per block and currency, both tables together."""
    cols = ["block_no", "claim_currency", "case_status", "claim_value"]
    both = building_lawsuits.select(*cols).unionByName(parcel_lawsuits.select(*cols))
    return (
        both.where(F.col("block_no").isNotNull())
        .groupBy("block_no", "claim_currency")
        .agg(
            F.count(F.lit(1)).alias("lawsuits"),
            F.count(F.when(F.col("case_status") == F.lit(OPEN_CASE), F.lit(1))).alias("open_lawsuits"),
            F.coalesce(F.sum("claim_value"), F.lit(0)).cast("decimal(38,2)").alias("claim_total"),
        )
    )


def building_lawsuit_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_lawsuit_list(read_table(spark, data_dir, "building_lawsuits"))


def parcel_lawsuit_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_lawsuit_list(read_table(spark, data_dir, "parcel_lawsuits"))


def lawsuit_claims_by_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["block_no", "claim_currency", "case_status", "claim_value"]
    return lawsuit_claims_by_block(
        read_table(spark, data_dir, "building_lawsuits", columns=cols),
        read_table(spark, data_dir, "parcel_lawsuits", columns=cols),
    )


# DuckDB statement of the building lawsuit list over a `building_lawsuits` view, for tests.
BUILDING_LAWSUIT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq_no, building_no, subject, CAST(year(filed_on) AS INTEGER) AS filed_year,
       case_status, CASE WHEN claim_value IS NULL THEN NULL ELSE format('{:,.2f}', claim_value) END AS claim_value,
       claim_currency, plaintiff, defendant, court, docket_no, decided_on, remark, district,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel
FROM building_lawsuits
"""

# DuckDB statement of the parcel lawsuit list over a `parcel_lawsuits` view, for tests.
PARCEL_LAWSUIT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq_no,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel, case_no, district, subject,
       strftime(CAST(filed_on AS DATE), '%d-%m-%Y') AS filed_on, case_status, claim_value, claim_currency, plaintiff,
       defendant, court, docket_no, decided_on, remark
FROM parcel_lawsuits
"""

# DuckDB statement of claims per block and currency over both lawsuit views, for tests.
LAWSUIT_CLAIMS_BY_BLOCK_SQL = """
SELECT block_no, claim_currency, count(*) AS lawsuits,
       count(*) FILTER (WHERE case_status = 'Devam Ediyor') AS open_lawsuits,
       coalesce(sum(claim_value), 0)::DECIMAL(38,2) AS claim_total
FROM (SELECT block_no, claim_currency, case_status, claim_value FROM building_lawsuits
      UNION ALL SELECT block_no, claim_currency, case_status, claim_value FROM parcel_lawsuits)
WHERE block_no IS NOT NULL GROUP BY block_no, claim_currency
"""
