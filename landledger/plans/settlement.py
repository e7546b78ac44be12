"""Settlement of yearly lease dues: payments cover the oldest dues first.

Payments are summed per contract and day before they meet the leases.  However many payments a
contract draws, it arrives as one row with at most one entry for each calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.plans.leases import normalised_guid
from landledger.session import new_run_dir, staged
from landledger.sources.tables import MONEY, read_table

KEY_DATE = date(2026, 12, 31)
TOTAL = "decimal(38,2)"


def due_dates(key_date: date = KEY_DATE) -> Column:
    """The days up to ``key_date`` on which a lease owes its annual amount, oldest first."""
    starts, last = F.col("starts_on"), F.lit(key_date)
    owes = (starts <= last) & (F.col("annual_amount") > 0)
    years = F.sequence(F.lit(0), F.greatest(F.year(last) - F.year(starts), F.lit(0)))
    days = F.transform(years, lambda n: F.add_months(starts, n * 12))
    within = F.filter(days, lambda day: (day <= last) & F.coalesce(day < F.col("ends_on"), F.col("ends_on").isNull()))
    return F.when(owes, within).otherwise(F.array().cast("array<date>"))


def lasting_payments(payments: DataFrame, key_date: date = KEY_DATE) -> DataFrame:
    """Per contract ``guid`` the sum ``paid``, and for each day with payments the sum that was never undercut again.

    A negative correction lowers the sum of earlier days too, since dues covered then came open again.
    """
    day = F.coalesce("paid_on", "recorded_at").cast("date")
    daily = (
        payments.select(normalised_guid(F.col("related_guid")).alias("guid"), day.alias("day"), "amount")
        .where(F.col("guid").isNotNull() & (F.col("day") <= F.lit(key_date)))
        .groupBy("guid", "day")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("amount"))
    )
    contract = Window.partitionBy("guid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = daily.withColumn("so_far", F.sum("amount").over(contract.orderBy("day")).cast(TOTAL))
    lasting = summed.withColumn("lasting", F.min("so_far").over(contract.orderBy(F.desc("day"))))
    return lasting.groupBy("guid").agg(
        F.max_by("so_far", "day").alias("paid"), F.array_sort(F.collect_list(F.struct("day", "lasting"))).alias("days")
    )


def lease_accounts(leases: DataFrame, payments: DataFrame, key_date: date = KEY_DATE) -> DataFrame:
    """One row per lease: its due dates, the sum paid by the key date and the sums that lasted."""
    owed = leases.select(
        "row_id", "currency", "annual_amount", due_dates(key_date).alias("dues"), normalised_guid(F.col("contract_guid")).alias("guid")
    )
    return owed.join(lasting_payments(payments, key_date), "guid", "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast(TOTAL))


def settled_dues(accounts: DataFrame) -> DataFrame:
    """One row per lease and due with the part still open, or the day since which it has been covered."""
    each = accounts.select("*", F.posexplode("dues").alias("place", "due_on"))
    owed = ((F.col("place") + 1) * F.col("annual_amount")).cast(TOTAL)
    covering = F.filter("days", lambda d: d["lasting"] >= F.col("owed"))
    still_open = F.greatest(F.least("annual_amount", F.col("owed") - F.col("paid")), F.lit(0))
    return each.withColumn("owed", owed).select(
        F.col("row_id").alias("lease_row_id"),
        "due_on",
        F.col("annual_amount").cast(MONEY).alias("due"),
        still_open.cast(MONEY).alias("open_amount"),
        F.get(covering, F.lit(0))["day"].alias("settled_on"),
    )


def credits(accounts: DataFrame) -> DataFrame:
    """What leases have paid beyond all their dues."""
    owed = F.size("dues") * F.coalesce("annual_amount", F.lit(0))
    credit = (F.col("paid") - owed).cast(TOTAL)
    return accounts.select(F.col("row_id").alias("lease_row_id"), "currency", credit.alias("credit")).where("credit > 0")


def lease_due_settlement_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all dues, the arrears among them and the credit of each lease; return the dues."""
    run = new_run_dir(spark, "lease_due_settlement", out_root)
    accounts = staged(
        lease_accounts(read_table(spark, data_dir, "leases"), read_table(spark, data_dir, "payments")), "lease_due_settlement"
    )
    settled_dues(accounts).write.parquet(f"{run}/dues")
    dues = spark.read.parquet(f"{run}/dues")
    dues.where("open_amount > 0").drop("settled_on").write.parquet(f"{run}/arrears")
    credits(accounts).write.parquet(f"{run}/credits")
    return dues


# DuckDB statement of the settled dues, for tests: every due is compared with the sum paid by each day.
LEASE_DUE_SETTLEMENT_SQL = r"""
WITH daily AS (
  SELECT upper(regexp_replace(trim(related_guid), '^\{|\}$', '', 'g')) AS guid,
         coalesce(paid_on, recorded_at)::DATE AS day, sum(coalesce(amount, 0)) AS amount
  FROM payments WHERE related_guid IS NOT NULL AND coalesce(paid_on, recorded_at)::DATE <= DATE '2026-12-31' GROUP BY ALL),
paid AS (SELECT *, sum(amount) OVER (PARTITION BY guid ORDER BY day) AS so_far FROM daily),
dues AS (
  SELECT row_id, annual_amount AS due, ends_on, (starts_on + to_years(n::INTEGER))::DATE AS due_on, (n + 1) * annual_amount AS owed,
         upper(regexp_replace(trim(contract_guid), '^\{|\}$', '', 'g')) AS guid
  FROM (SELECT *, unnest(range(0, 2027 - year(starts_on))) AS n FROM leases WHERE starts_on IS NOT NULL AND annual_amount > 0)),
owing AS (SELECT * FROM dues WHERE due_on <= DATE '2026-12-31' AND (ends_on IS NULL OR due_on < ends_on)),
states AS (
  SELECT o.row_id, o.due_on, o.due, o.owed, coalesce(max_by(p.so_far, p.day), 0) AS total,
         max(p.day) FILTER (WHERE p.so_far < o.owed) AS last_short
  FROM owing o LEFT JOIN paid p USING (guid) GROUP BY ALL)
SELECT s.row_id AS lease_row_id, s.due_on, s.due::DECIMAL(18,2) AS due,
       greatest(least(s.due, s.owed - s.total), 0)::DECIMAL(18,2) AS open_amount,
       CASE WHEN s.total >= s.owed THEN (
         SELECT min(p.day) FROM paid p JOIN leases l ON upper(regexp_replace(trim(l.contract_guid), '^\{|\}$', '', 'g')) = p.guid
         WHERE l.row_id = s.row_id AND p.day > coalesce(s.last_short, DATE '0001-01-01')) END AS settled_on
FROM states s
"""
