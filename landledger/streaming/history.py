"""The right type that each lease had over time, from the stream of inserts.

Each batch appends what it says about a lease at an instant to one table.  The history is read
from that table by rules that neither the order of rows nor repeats change.  So a late row
corrects the periods around it, and a batch written twice after a crash does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landledger.functions.formats import plain_name
from landledger.session import new_checkpoint_dir, new_run_dir
from landledger.sources.tables import SCHEMAS
from landledger.streaming.register import read_if_there

STATEMENTS = "global_id string, inserted_at timestamp_ntz, said struct<statement_id:bigint,right_type:string>"


def latest_statements(statements: DataFrame) -> DataFrame:
    """Per lease and instant the statement that counts: the highest number, then the last right type."""
    return statements.groupBy("global_id", "inserted_at").agg(F.max("said").alias("said"))


def start_history_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    file_filter: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the inserts found in ``source_dir`` to ``table_dir``; a stopped stream resumes from its checkpoint.

    Inserts without a lease or an instant say nothing about the history and are left out.
    """
    reader = spark.readStream.schema(SCHEMAS["lease_inserts"])
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    said = F.struct("statement_id", plain_name("right_type").alias("right_type"))
    statements = reader.parquet(source_dir).where("global_id IS NOT NULL AND inserted_at IS NOT NULL").select(
        "global_id", "inserted_at", said.alias("said")
    )

    def append(batch: DataFrame, _: int) -> None:
        latest_statements(batch).write.mode("append").parquet(table_dir)

    return (
        statements.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _changes(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows whose right type differs from the one before, and the first of each group."""
    before = F.lag(F.struct("right_type")).over(Window.partitionBy(*keys).orderBy("inserted_at"))
    same = F.col("_before").isNotNull() & F.col("_before.right_type").eqNullSafe(F.col("right_type"))
    return rows.withColumn("_before", before).where(~same).drop("_before")


def lease_right_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per lease and period without change; ``valid_to`` is null for the current one."""
    found = read_if_there(spark, table_dir)
    statements = found if found is not None else spark.createDataFrame([], STATEMENTS)
    rows = latest_statements(statements).select("global_id", "inserted_at", "said.right_type")
    # Month by month first: mere confirmations of a much-stated lease go in many tasks.
    monthly = _changes(rows, "global_id", F.trunc(F.col("inserted_at").cast("date"), "month"))
    ends = F.lead("inserted_at").over(Window.partitionBy("global_id").orderBy("inserted_at"))
    return _changes(monthly, "global_id").select(
        F.col("global_id").alias("lease_guid"), "right_type", F.col("inserted_at").alias("valid_from"), ends.alias("valid_to")
    )


def lease_right_history_job(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Bring the history up to date with the insert table; name both folders to resume an earlier run."""
    table_dir = table_dir or f"{new_run_dir(spark, 'lease_right_history')}/statements"
    checkpoint_dir = checkpoint_dir or new_checkpoint_dir(spark, "lease_right_history")
    start_history_stream(spark, data_dir, table_dir, checkpoint_dir, file_filter="lease_inserts.parquet").awaitTermination()
    return lease_right_history(spark, table_dir)


# DuckDB statement of the history over a `lease_inserts` view, for tests.
LEASE_RIGHT_HISTORY_SQL = """
WITH plain AS (
  SELECT global_id, inserted_at, statement_id,
         lower(regexp_replace(trim(right_type), '[Iİıi]\\x{307}?', 'i', 'g')) AS right_type
  FROM lease_inserts WHERE global_id IS NOT NULL AND inserted_at IS NOT NULL),
chosen AS (
  SELECT * FROM plain QUALIFY row_number() OVER (
    PARTITION BY global_id, inserted_at ORDER BY statement_id DESC NULLS LAST, right_type DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(right_type) OVER w IS DISTINCT FROM right_type OR row_number() OVER w = 1 AS begins
  FROM chosen WINDOW w AS (PARTITION BY global_id ORDER BY inserted_at))
SELECT global_id AS lease_guid, right_type, inserted_at AS valid_from,
       lead(inserted_at) OVER (PARTITION BY global_id ORDER BY inserted_at) AS valid_to
FROM marked WHERE begins
"""
