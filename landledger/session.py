"""Where jobs write: output and checkpoint folders taken from the session.

On a cluster these must be shared folders.  Output goes under ``spark.landledger.outputDir``
when set, else under the session's warehouse folder; streaming and lineage checkpoints go
under ``spark.checkpoint.dir``.  Each job run writes into its own new run folder, so a run
never removes or rewrites anything an earlier run produced.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.landledger.outputDir"


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    if explicit:
        return explicit.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/landledger"


def new_run_dir(spark: SparkSession, job: str, explicit_root: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``<root>/<job>/<utc time>-<random>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark, explicit_root)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none keeps checkpoints beside its output.  On a cluster that
    folder may lie on each machine's own disk, so there the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        return output_root(spark) + "/_checkpoints"
    return path.rstrip("/")


def new_checkpoint_dir(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write a bounded intermediate once under the checkpoint folder and read it back.

    For small aggregates that several branches of a plan read: column pruning makes the
    branches differ, so Spark cannot share one exchange and would recompute the aggregate
    from the full table in every branch.  Written once, the table is scanned once, and the
    lineage is cut there.
    """
    spark = df.sparkSession
    path = new_checkpoint_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark would read it by, for readers that know no default file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
