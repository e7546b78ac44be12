"""Streaming aggregates over the insert stream and the payment ledger.

Both are plain Structured Streaming aggregations in complete mode, keyed by a day or a
month, so their result tables stay small whatever the stream's size.  Late and
out-of-order rows count in the day or month of their own event time: there is no
watermark, because dropping late rows would change closed figures.  Each epoch's result
is written into a new folder; the latest epoch in the log is the current result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landledger.session import new_checkpoint_dir, new_run_dir
from landledger.sources.tables import SCHEMAS
from landledger.streaming.register import consume, read_if_there

LATE_AFTER_DAYS = 90


EPOCH_LOG = "epoch long, attempt string"


def _epochs(spark: SparkSession, path: str) -> DataFrame:
    log = read_if_there(spark, f"{path}/log")
    return log if log is not None else spark.createDataFrame([], EPOCH_LOG)


def _epoch_sink(path: str):
    """Writes each epoch's result as an attempt that counts once the log names it.

    What a crash leaves half-written is never named, so the epoch can be written again.
    """

    def write(result: DataFrame, epoch_id: int) -> None:
        spark = result.sparkSession
        if _epochs(spark, path).where(F.col("epoch") == epoch_id).count():
            consume(result)
            return
        attempt = uuid.uuid4().hex
        result.write.parquet(f"{path}/results/{attempt}")
        spark.createDataFrame([(epoch_id, attempt)], EPOCH_LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")

    return write


def latest_epoch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The result of the latest committed epoch (a small table)."""
    last = _epochs(spark, path).agg(F.max_by("attempt", "epoch").alias("attempt")).first()["attempt"]
    return spark.read.schema(schema).parquet(f"{path}/results/{last}") if last else spark.createDataFrame([], schema)


def _source(spark: SparkSession, source_dir: str, table: str, file_filter: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def insert_daily_counts_streams(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregates: distinct rows per (day, type) and distinct statements per (day, type)."""
    distinct_rows = inserts.dropDuplicates(["statement_id", "inserted_at", "global_id", "right_type"])
    day = F.to_date("inserted_at").alias("insert_day")
    rows = distinct_rows.groupBy(day, "right_type").agg(F.count(F.lit(1)).alias("inserts"))
    statements = (
        inserts.select(F.to_date("inserted_at").alias("insert_day"), "right_type", "statement_id")
        .dropDuplicates(["insert_day", "right_type", "statement_id"])
        .groupBy("insert_day", "right_type")
        .agg(F.count(F.lit(1)).alias("statements"))
    )
    return rows, statements


def _run(query: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (
        query.writeStream.outputMode("complete")
        .foreachBatch(_epoch_sink(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def lease_insert_daily_counts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    file_filter: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run both streams to the end of the available input and join their small results."""
    inserts = _source(spark, source_dir, "lease_inserts", file_filter, max_files_per_trigger)
    rows, statements = insert_daily_counts_streams(inserts)
    q1 = _run(rows, f"{out_dir}/inserts", f"{checkpoint_dir}/inserts")
    q2 = _run(statements, f"{out_dir}/statements", f"{checkpoint_dir}/statements")
    q1.awaitTermination()
    q2.awaitTermination()
    a = latest_epoch(spark, f"{out_dir}/inserts", "insert_day date, right_type string, inserts long")
    b = latest_epoch(spark, f"{out_dir}/statements", "insert_day date, right_type string, statements long")
    joined = a.join(b, (a["insert_day"] == b["insert_day"]) & a["right_type"].eqNullSafe(b["right_type"]), "left")
    return joined.select(a["insert_day"], a["right_type"], a["inserts"], F.coalesce(b["statements"], F.lit(0)).alias("statements"))


def payment_monthly_stream(payments: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    dated = payments.where(F.col("paid_on").isNotNull())
    late = F.col("recorded_at") > F.col("paid_on") + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    return dated.groupBy(F.trunc(F.col("paid_on").cast("date"), "month").alias("paid_month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount_total"),
        F.count(F.when(late, 1)).alias("late_payments"),
    )


def payment_monthly_totals(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    file_filter: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    payments = _source(spark, source_dir, "payments", file_filter, max_files_per_trigger)
    _run(payment_monthly_stream(payments), f"{out_dir}/monthly", checkpoint_dir).awaitTermination()
    return latest_epoch(
        spark, f"{out_dir}/monthly", "paid_month date, payments long, amount_total decimal(38,2), late_payments long"
    )


def lease_insert_daily_counts_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    run = new_run_dir(spark, "lease_insert_daily_counts", out_root)
    return lease_insert_daily_counts(
        spark, data_dir, run, new_checkpoint_dir(spark, "lease_insert_daily_counts"), file_filter="lease_inserts.parquet"
    )


def payment_monthly_totals_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    run = new_run_dir(spark, "payment_monthly_totals", out_root)
    return payment_monthly_totals(
        spark, data_dir, run, new_checkpoint_dir(spark, "payment_monthly_totals"), file_filter="payments.parquet"
    )


# DuckDB statement of the daily insert counts over a `lease_inserts` view, for tests.
LEASE_INSERT_DAILY_COUNTS_SQL = """
SELECT CAST(inserted_at AS DATE) AS insert_day, right_type, count(*) AS inserts, count(DISTINCT statement_id) AS statements
FROM (SELECT DISTINCT statement_id, inserted_at, global_id, right_type FROM lease_inserts) GROUP BY ALL
"""

# DuckDB statement of the monthly payment totals over a `payments` view, for tests.
PAYMENT_MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', paid_on) AS DATE) AS paid_month, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS amount_total,
       count(*) FILTER (WHERE recorded_at > paid_on + INTERVAL 90 DAY) AS late_payments
FROM payments WHERE paid_on IS NOT NULL GROUP BY ALL
"""

# DuckDB statement of the final lease register over a `lease_inserts` view, for tests.
LEASE_REGISTER_SQL = """
SELECT row_number() OVER (ORDER BY statement_id, global_id, right_type NULLS LAST, inserted_at) AS object_id,
       global_id AS lease_guid, right_type
FROM (SELECT DISTINCT statement_id, inserted_at, global_id, right_type FROM lease_inserts)
"""
