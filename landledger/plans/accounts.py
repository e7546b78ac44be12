"""Lease accounts: what each lease owed and paid in each calendar year, and its running balance.

Payments are summed per contract and year before they meet the leases, so a contract that
draws a large share of all payments arrives as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.plans.leases import normalised_guid
from landledger.session import new_run_dir
from landledger.sources.tables import MONEY, read_table

LAST_YEAR = 2026
TOTAL = "decimal(38,2)"


def amounts_due(leases: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """The annual amount in each calendar year in which a contract year of the lease begins.

    Contract years begin on ``starts_on`` and its anniversaries before ``ends_on``.
    """
    first = F.year("starts_on")
    last = F.least(F.coalesce(F.year("ends_on"), F.lit(last_year)), F.lit(last_year))
    years = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    begins = F.add_months("starts_on", (F.col("year") - first) * 12)
    return (
        leases.withColumn("year", F.explode(years))
        .where(F.col("ends_on").isNull() | (begins < F.col("ends_on")))
        .select("row_id", "currency", "year", F.coalesce("annual_amount", F.lit(0)).cast(MONEY).alias("due"))
    )


def amounts_paid(leases: DataFrame, payments: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """The sum of a lease's payments in each calendar year with any."""
    per_contract = (
        payments.select(
            normalised_guid(F.col("related_guid")).alias("guid"), F.year(F.coalesce("paid_on", "recorded_at")).alias("year"), "amount"
        )
        .where(F.col("guid").isNotNull() & (F.col("year") <= last_year))
        .groupBy("guid", "year")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("paid"))
    )
    contracts = leases.select("row_id", "currency", normalised_guid(F.col("contract_guid")).alias("guid"))
    return contracts.join(per_contract, "guid").select("row_id", "currency", "year", "paid")


def lease_year_accounts(leases: DataFrame, payments: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """One row per lease and year with something due or paid, and the balance up to then."""
    entries = amounts_due(leases, last_year).unionByName(amounts_paid(leases, payments, last_year), allowMissingColumns=True)
    zero = F.lit(0)
    yearly = (
        entries.repartition("row_id")  # serves the sums and the running balance
        .groupBy("row_id", "currency", "year")
        .agg(F.coalesce(F.sum("due"), zero).cast(MONEY).alias("due"), F.coalesce(F.sum("paid"), zero).cast(TOTAL).alias("paid"))
    )
    so_far = Window.partitionBy("row_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = (F.sum("due").over(so_far) - F.sum("paid").over(so_far)).cast(TOTAL)
    return yearly.select(F.col("row_id").alias("lease_row_id"), "year", "currency", "due", "paid", balance.alias("balance"))


def payments_without_lease(payments: DataFrame, leases: DataFrame) -> DataFrame:
    """Payments whose contract no lease has, those that name none included."""
    # Dealt out anew: joined straight after distinct(), a hot contract's payments could not be split.
    known = leases.select(normalised_guid(F.col("contract_guid")).alias("guid")).distinct().repartition(F.xxhash64("guid"))
    return payments.join(known, normalised_guid(payments["related_guid"]) == known["guid"], "left_anti")


def lease_year_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts, and beside them the payments that belong to no lease; return the accounts."""
    run = new_run_dir(spark, "lease_year_accounts")
    leases, payments = read_table(spark, data_dir, "leases"), read_table(spark, data_dir, "payments")
    payments_without_lease(payments, leases).write.parquet(f"{run}/payments_without_lease")
    lease_year_accounts(leases, payments).write.parquet(f"{run}/accounts")
    return spark.read.parquet(f"{run}/accounts")


# DuckDB statement of the accounts, for tests.
LEASE_YEAR_ACCOUNTS_SQL = r"""
WITH spans AS (
  SELECT *, unnest(range(year(starts_on), least(2026, coalesce(year(ends_on), 2026)) + 1)) AS y
  FROM leases WHERE starts_on IS NOT NULL),
entries AS (
  SELECT row_id, y AS year, coalesce(annual_amount, 0) AS due, 0 AS paid FROM spans
  WHERE ends_on IS NULL OR starts_on + to_years((y - year(starts_on))::INTEGER) < ends_on
  UNION ALL
  SELECT l.row_id, year(coalesce(p.paid_on, p.recorded_at)), 0, coalesce(p.amount, 0)
  FROM leases l JOIN payments p
    ON upper(regexp_replace(trim(l.contract_guid), '^\{|\}$', '', 'g')) = upper(regexp_replace(trim(p.related_guid), '^\{|\}$', '', 'g'))
  WHERE year(coalesce(p.paid_on, p.recorded_at)) <= 2026),
yearly AS (SELECT row_id, year, sum(due) AS due, sum(paid) AS paid FROM entries GROUP BY ALL)
SELECT row_id AS lease_row_id, year::INTEGER AS year, currency, due::DECIMAL(18,2) AS due, paid::DECIMAL(38,2) AS paid,
       (sum(due - paid) OVER (PARTITION BY row_id ORDER BY year))::DECIMAL(38,2) AS balance
FROM yearly JOIN leases USING (row_id)
"""
