"""Lease report and the payment-ledger checks around it.

Payments are always reduced per contract GUID (a partial aggregate) before they meet the
leases, so the contract that draws a tenth of all payments never lands in one join or
window task.  GUIDs match exactly: case, braces and blanks count, and null matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import (
    amount_with_unit,
    block_parcel_key,
    format_date,
    format_grouped,
    parse_grouped_number,
)
from landledger.operators.latest import latest_per_key
from landledger.operators.numbering import OrderKey, number_rows
from landledger.session import staged
from landledger.sources.tables import MONEY, read_table

LATE_AFTER_DAYS = 90
PAYMENTS_PER_PART = 100_000


def latest_payment_per_lease(payments: DataFrame, nulls_win: bool = False) -> DataFrame:
    """Per non-null related GUID: the latest payment (dated first, then highest row_id)."""
    return latest_per_key(
        payments, "related_guid", "paid_on", "row_id", ["row_id", "paid_on", "amount"],
        nulls_win=nulls_win, count_name="payment_count",
    )


LEASE_LAST_PAYMENT_COLUMNS = [
    "seq_no", "block_parcel", "lease_no", "right_type", "contract_guid", "counterparty", "starts_on",
    "ends_on", "area", "annual_amount", "unit_price", "payment_amount", "paid_on", "payment_formula",
    "subject", "current_status",
]


def lease_last_payment(leases: DataFrame, payments: DataFrame, nulls_win: bool = False, **numbering) -> DataFrame:
    """Every lease with its latest payment, numbered by lease number and right type.

    The leases are numbered before the join (the order uses lease columns only) and the
    join adds at most one payment per lease, so the row count equals that of the leases.
    """
    latest = latest_payment_per_lease(payments, nulls_win).select(
        F.col("related_guid").alias("_guid"), F.col("paid_on").alias("_paid_on"), F.col("amount").alias("_amount")
    )
    numbered = number_rows(
        leases, [OrderKey("lease_no"), OrderKey("right_type"), OrderKey("row_id")], **numbering
    )
    joined = numbered.join(latest, numbered["contract_guid"] == latest["_guid"], "left")
    return joined.select(
        "seq_no", block_parcel_key("block_no", "parcel_no").alias("block_parcel"), "lease_no", "right_type",
        "contract_guid", "counterparty", format_date("starts_on").alias("starts_on"),
        format_date("ends_on").alias("ends_on"), format_grouped("area").alias("area"),
        format_grouped("annual_amount").alias("annual_amount"),
        amount_with_unit("unit_price", "currency").alias("unit_price"),
        format_grouped("_amount").alias("payment_amount"), format_date("_paid_on").alias("paid_on"),
        "payment_formula", "subject", "current_status",
    )


def _paid_guids(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("related_guid").isNotNull()).select("related_guid").distinct()


def unpaid_leases(leases: DataFrame, payments: DataFrame) -> DataFrame:
    """Leases whose contract GUID no payment names (a null GUID matches nothing)."""
    guids = _paid_guids(payments)
    return leases.join(guids, leases["contract_guid"] == guids["related_guid"], "left_anti").select(
        "row_id", "contract_guid", "lease_no", "counterparty"
    )


def normalised_guid(c):
    """Trim blanks, drop surrounding braces, upper-case."""
    return F.upper(F.regexp_replace(F.trim(c), r"^\{|\}$", ""))


def orphan_payments(payments: DataFrame, leases: DataFrame, payments_per_part: int = PAYMENTS_PER_PART) -> DataFrame:
    """Payments naming a GUID no lease has, flagged when a normalised spelling would match.

    One lookup answers both: the spellings that leases use for a normalised GUID.  Payments
    stream past a hash table of these and are never sorted.  Those of a busy contract are
    dealt out in parts, each with its own copy of the spellings, so no task gets them all.
    """
    named = payments.where(F.col("related_guid").isNotNull())
    # At most one contract for every ``payments_per_part`` payments.
    busy = staged(
        named.groupBy(F.col("related_guid").alias("_guid"))
        .agg(F.ceil(F.count(F.lit(1)) / payments_per_part).cast("int").alias("_parts"))
        .where(F.col("_parts") > 1),
        "orphan_payments",
    )
    copies = busy.groupBy(normalised_guid(F.col("_guid")).alias("_norm")).agg(F.max("_parts").alias("_copies"))
    spellings = (
        leases.where(F.col("contract_guid").isNotNull())
        .groupBy(normalised_guid(F.col("contract_guid")).alias("_norm"))
        .agg(F.collect_set("contract_guid").alias("_spellings"))
        .join(F.broadcast(copies), "_norm", "left")
        .select("_norm", "_spellings", F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1)).alias("_part"))
    )
    dealt = named.join(F.broadcast(busy), F.col("related_guid") == F.col("_guid"), "left").select(
        "row_id", "global_id", "related_guid", "amount", normalised_guid(F.col("related_guid")).alias("_norm"),
        F.pmod(F.xxhash64("row_id"), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part"),
    )
    near_match = F.col("_spellings").isNotNull()
    return (
        dealt.join(spellings.hint("shuffle_hash"), ["_norm", "_part"], "left")
        .where(~near_match | ~F.array_contains("_spellings", F.col("related_guid")))
        .select("row_id", "global_id", "related_guid", "amount", near_match.alias("near_match"))
    )


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Groups of two or more payments with the same contract, time and amount."""
    keys = ["related_guid", "paid_on", "amount"]
    complete = payments.where(F.col("related_guid").isNotNull() & F.col("paid_on").isNotNull() & F.col("amount").isNotNull())
    return (
        complete.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_row_id"))
        .where(F.col("copies") >= 2)
    )


def lease_payment_totals(leases: DataFrame, payments: DataFrame) -> DataFrame:
    """Per lease: payment count, total paid, first and last payment date."""
    per_guid = (
        payments.where(F.col("related_guid").isNotNull())
        .groupBy("related_guid")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("amount").alias("paid_total"),
            F.min("paid_on").alias("first_paid_on"),
            F.max("paid_on").alias("last_paid_on"),
        )
    )
    joined = leases.join(per_guid, leases["contract_guid"] == per_guid["related_guid"], "left")
    return joined.select(
        "row_id", "contract_guid",
        F.coalesce("payment_count", F.lit(0).cast("long")).alias("payment_count"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(38,2)").alias("paid_total"),
        "first_paid_on", "last_paid_on",
    )


def late_recorded_payments(payments: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Payments recorded more than ``lag_days`` days after they were paid."""
    late = payments.where(
        F.col("paid_on").isNotNull()
        & (F.col("recorded_at") > F.col("paid_on") + F.expr(f"INTERVAL {int(lag_days)} DAYS"))
    )
    return late.select(
        "row_id", "related_guid", "paid_on", "recorded_at",
        F.expr("timestampdiff(DAY, paid_on, recorded_at)").cast("long").alias("lag_days"), "amount",
    )


def lease_expiry_by_year(leases: DataFrame) -> DataFrame:
    """Leases and annual amounts ending each year, per currency (never summed across)."""
    return (
        leases.where(F.col("ends_on").isNotNull())
        .groupBy(F.year("ends_on").alias("end_year"), "currency")
        .agg(
            F.count(F.lit(1)).alias("leases"),
            F.coalesce(F.sum("annual_amount"), F.lit(0)).cast("decimal(38,2)").alias("annual_total"),
        )
    )


def payment_amount_quantiles(payments: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate p50, p90 and p99 payment amount per contract GUID (mergeable sketches)."""
    kept = payments.where(F.col("related_guid").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy("related_guid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "related_guid", "n", *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def counterparty_count_approx(leases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Leases per right type and an estimate (HyperLogLog++) of distinct counterparties."""
    return leases.groupBy("right_type").agg(
        F.count(F.lit(1)).alias("leases"),
        F.approx_count_distinct("counterparty", rsd).cast("long").alias("counterparties"),
    )


def grouped_amount_round_trip(payments: DataFrame) -> DataFrame:
    """Amounts formatted with separators and read back; the parsed value equals the amount."""
    text = payments.select("row_id", format_grouped("amount").alias("amount_text"))
    return text.select("row_id", "amount_text", parse_grouped_number("amount_text").alias("amount_parsed"))


def inserted_leases_missing(lease_inserts: DataFrame, leases: DataFrame) -> DataFrame:
    """GUIDs registered through the insert stream that have no lease record yet."""
    per_guid = lease_inserts.groupBy("global_id").agg(
        F.count(F.lit(1)).alias("inserts"), F.min("inserted_at").alias("first_inserted_at")
    )
    guids = leases.where(F.col("contract_guid").isNotNull()).select("contract_guid").distinct()
    return per_guid.join(guids, per_guid["global_id"] == guids["contract_guid"], "left_anti").select(
        F.col("global_id").alias("lease_guid"), "inserts", "first_inserted_at"
    )


def _payments(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "payments", columns=columns)


def latest_payment_per_lease_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_payment_per_lease(_payments(spark, data_dir, ["related_guid", "paid_on", "amount"]))


def lease_last_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lease_last_payment(
        read_table(spark, data_dir, "leases"), _payments(spark, data_dir, ["related_guid", "paid_on", "amount"])
    )


def unpaid_leases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaid_leases(read_table(spark, data_dir, "leases"), _payments(spark, data_dir, ["related_guid"]))


def orphan_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_payments(
        _payments(spark, data_dir, ["global_id", "related_guid", "amount"]),
        read_table(spark, data_dir, "leases", columns=["contract_guid"]),
    )


def duplicate_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_payments(_payments(spark, data_dir, ["related_guid", "paid_on", "amount"]))


def lease_payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lease_payment_totals(
        read_table(spark, data_dir, "leases", columns=["contract_guid"]),
        _payments(spark, data_dir, ["related_guid", "paid_on", "amount"]),
    )


def late_recorded_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_recorded_payments(_payments(spark, data_dir, ["related_guid", "paid_on", "recorded_at", "amount"]))


def lease_expiry_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lease_expiry_by_year(read_table(spark, data_dir, "leases", columns=["ends_on", "currency", "annual_amount"]))


def payment_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_amount_quantiles(_payments(spark, data_dir, ["related_guid", "amount"]))


def counterparty_count_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counterparty_count_approx(read_table(spark, data_dir, "leases", columns=["right_type", "counterparty"]))


def grouped_amount_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped_amount_round_trip(_payments(spark, data_dir, ["amount"]))


def inserted_leases_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inserted_leases_missing(
        read_table(spark, data_dir, "lease_inserts", columns=["global_id", "inserted_at"]),
        read_table(spark, data_dir, "leases", columns=["contract_guid"]),
    )


_LATEST_SQL = """
SELECT related_guid, arg_max(row_id, (paid_on IS NOT NULL, coalesce(paid_on, TIMESTAMP '0001-01-01'), row_id)) AS row_id,
       count(*) AS payment_count
FROM payments WHERE related_guid IS NOT NULL GROUP BY related_guid
"""

# DuckDB statement of the latest payment per contract GUID over a `payments` view, for tests.
LATEST_PAYMENT_PER_LEASE_SQL = f"""
SELECT l.related_guid, l.row_id, p.paid_on, p.amount, l.payment_count
FROM ({_LATEST_SQL}) l JOIN payments p USING (row_id)
"""

# DuckDB statement of the numbered lease list with latest payments, for tests.
LEASE_LAST_PAYMENT_SQL = f"""
WITH latest AS (SELECT l.related_guid, p.paid_on, p.amount FROM ({_LATEST_SQL}) l JOIN payments p USING (row_id))
SELECT row_number() OVER (ORDER BY lease_no NULLS LAST, right_type NULLS LAST, s.row_id) AS seq_no,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel, lease_no, right_type,
       contract_guid, counterparty, strftime(starts_on, '%d-%m-%Y') AS starts_on, strftime(ends_on, '%d-%m-%Y') AS ends_on,
       CASE WHEN area IS NULL THEN NULL ELSE format('{{:,.2f}}', area) END AS area,
       CASE WHEN annual_amount IS NULL THEN NULL ELSE format('{{:,.2f}}', annual_amount) END AS annual_amount,
       CASE WHEN unit_price IS NULL OR currency IS NULL THEN NULL ELSE format('{{:,.2f}}', unit_price) || ' ' || currency END AS unit_price,
       CASE WHEN amount IS NULL THEN NULL ELSE format('{{:,.2f}}', amount) END AS payment_amount,
       strftime(CAST(latest.paid_on AS DATE), '%d-%m-%Y') AS paid_on, payment_formula, subject, current_status
FROM leases s LEFT JOIN latest ON s.contract_guid = latest.related_guid
"""

# DuckDB statement of leases without payments, for tests.
UNPAID_LEASES_SQL = """
SELECT row_id, contract_guid, lease_no, counterparty FROM leases l
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.related_guid = l.contract_guid)
"""

# DuckDB statement of payments naming no lease, with the near-match flag, for tests.
ORPHAN_PAYMENTS_SQL = """
SELECT row_id, global_id, related_guid, amount,
       EXISTS (SELECT 1 FROM leases l WHERE upper(regexp_replace(trim(l.contract_guid), '^\\{|\\}$', '', 'g'))
                                     = upper(regexp_replace(trim(p.related_guid), '^\\{|\\}$', '', 'g'))) AS near_match
FROM payments p
WHERE related_guid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM leases l WHERE l.contract_guid = p.related_guid)
"""

# DuckDB statement of repeated payments, for tests.
DUPLICATE_PAYMENTS_SQL = """
SELECT related_guid, paid_on, amount, count(*) AS copies, min(row_id) AS first_row_id FROM payments
WHERE related_guid IS NOT NULL AND paid_on IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

# DuckDB statement of per-lease payment totals, for tests.
LEASE_PAYMENT_TOTALS_SQL = """
SELECT l.row_id, l.contract_guid, count(p.row_id) AS payment_count, coalesce(sum(p.amount), 0)::DECIMAL(38,2) AS paid_total,
       min(p.paid_on) AS first_paid_on, max(p.paid_on) AS last_paid_on
FROM leases l LEFT JOIN payments p ON p.related_guid = l.contract_guid GROUP BY l.row_id, l.contract_guid
"""

# DuckDB statement of payments recorded more than 90 days late, for tests.
LATE_RECORDED_PAYMENTS_SQL = """
SELECT row_id, related_guid, paid_on, recorded_at,
       CAST(floor((epoch_us(recorded_at) - epoch_us(paid_on)) / 86400000000) AS BIGINT) AS lag_days, amount
FROM payments WHERE paid_on IS NOT NULL AND recorded_at > paid_on + INTERVAL 90 DAY
"""

# DuckDB statement of lease expiries per year and currency, for tests.
LEASE_EXPIRY_BY_YEAR_SQL = """
SELECT CAST(year(ends_on) AS INTEGER) AS end_year, currency, count(*) AS leases,
       coalesce(sum(annual_amount), 0)::DECIMAL(38,2) AS annual_total
FROM leases WHERE ends_on IS NOT NULL GROUP BY ALL
"""

# DuckDB statement of the amount round trip, for tests.
GROUPED_AMOUNT_ROUND_TRIP_SQL = """
SELECT row_id, CASE WHEN amount IS NULL THEN NULL ELSE format('{:,.2f}', amount) END AS amount_text, amount AS amount_parsed
FROM payments
"""

# DuckDB statement of inserted GUIDs without a lease, for tests.
INSERTED_LEASES_MISSING_SQL = """
SELECT global_id AS lease_guid, count(*) AS inserts, min(inserted_at) AS first_inserted_at FROM lease_inserts i
WHERE NOT EXISTS (SELECT 1 FROM leases l WHERE l.contract_guid = i.global_id) GROUP BY global_id
"""
