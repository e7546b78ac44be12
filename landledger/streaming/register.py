"""The lease register fed from a stream of insert statements.

Each inserted lease row gets its GUID and right type into the register with a new object
id, as an instead-of-insert rule would: the insert table itself is only read.

* Exactly repeated rows (a statement delivered twice) are dropped by the stream's own
  deduplication state, so a micro-batch never has to read the register.
* Ids are gap-free across the whole stream: each micro-batch is numbered above the largest
  id of the batches with a **smaller** batch id, taken from a small batch log (one row per
  batch), so the work per batch is proportional to the batch.
* A batch writes its rows into ``batch_id=<n>/attempt=<uuid>`` and then one log row; only
  attempts named in the log count.  A replayed batch that is already logged is only read, and an unlogged attempt left by a crash is ignored, so nothing is deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landledger.operators.numbering import OrderKey, number_rows
from landledger.session import new_checkpoint_dir, new_run_dir, staged
from landledger.sources.tables import SCHEMAS

ROW_KEYS = ["statement_id", "inserted_at", "global_id", "right_type"]
LOG_SCHEMA = "batch_id long, attempt string, rows long, max_id long"


def consume(batch: DataFrame) -> None:
    """Read a batch to its end without using it, so that the stream commits its state for it."""
    batch.write.format("noop").mode("overwrite").save()


def _log_path(register_path: str) -> str:
    return f"{register_path}/_batch_log"


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def batch_log(spark: SparkSession, register_path: str) -> DataFrame:
    log = read_if_there(spark, _log_path(register_path))
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def read_register(spark: SparkSession, register_path: str) -> DataFrame | None:
    """The committed register: for each logged batch, the attempt its log row names."""
    raw = read_if_there(spark, register_path)
    if raw is None:
        return None
    committed = batch_log(spark, register_path).select("batch_id", "attempt")
    return raw.join(committed, ["batch_id", "attempt"], "left_semi")


def register_batch(spark: SparkSession, batch: DataFrame, batch_id: int, register_path: str) -> None:
    """Append one micro-batch of new distinct rows; calling it again for a logged batch does nothing."""
    seen = batch_log(spark, register_path).agg(
        F.count_if(F.col("batch_id") == batch_id).alias("logged"),
        F.coalesce(F.max(F.when(F.col("batch_id") < batch_id, F.col("max_id"))), F.lit(0)).alias("last_id"),
    ).first()
    if seen["logged"]:
        consume(batch)
        return
    last_id = seen["last_id"]
    # Written once: numbering reads its input several times, which would recompute the stream's state.
    rows = staged(batch.select(*ROW_KEYS).dropDuplicates(ROW_KEYS), "lease_register_batch")
    numbered = number_rows(
        rows,
        [OrderKey("statement_id"), OrderKey("global_id"), OrderKey("right_type"), OrderKey("inserted_at")],
        name="object_id",
        start=last_id + 1,
    )
    attempt = uuid.uuid4().hex
    out = numbered.select(
        "object_id", F.col("global_id").alias("lease_guid"), *ROW_KEYS,
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"),
    )
    out.write.mode("append").partitionBy("batch_id", "attempt").parquet(register_path)
    written = read_if_there(spark, f"{register_path}/batch_id={batch_id}/attempt={attempt}")
    n = written.count() if written is not None else 0
    entry = spark.createDataFrame([(batch_id, attempt, n, last_id + n)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(register_path))


def start_register_stream(
    spark: SparkSession,
    source_dir: str,
    register_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the register stream over the insert files in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["lease_inserts"])
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    inserts = reader.parquet(source_dir).dropDuplicates(ROW_KEYS)
    writer = inserts.writeStream.foreachBatch(
        lambda batch, batch_id: register_batch(spark, batch, batch_id, register_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def lease_register(spark: SparkSession, register_path: str) -> DataFrame:
    reg = read_register(spark, register_path)
    if reg is None:
        return spark.createDataFrame([], "object_id long, lease_guid string, right_type string")
    return reg.select("object_id", "lease_guid", "right_type")


def lease_register_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Feed the whole insert table through the register stream and return the register."""
    run = new_run_dir(spark, "lease_register_stream", out_root)
    query = start_register_stream(
        spark, data_dir, f"{run}/register", new_checkpoint_dir(spark, "lease_register_stream"),
        file_filter="lease_inserts.parquet",
    )
    query.awaitTermination()
    return lease_register(spark, f"{run}/register")
