"""Layer exports and offline snapshots, each run writing into a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.session import new_run_dir
from landledger.sinks.layers import export_dxf, export_kml
from landledger.sources.tables import read_table

ATTACHMENT_SCHEMA = "global_id string, name string, content binary"


def snapshot_layers(
    spark: SparkSession,
    features: DataFrame,
    layers: list[str] | None,
    out_dir: str,
    attachments: DataFrame | None = None,
) -> DataFrame:
    """One-way copy of the chosen layers with the attachments of their features.

    ``layers`` in the new folder holds the features and ``attachments`` their files, one row each with the feature's
    ``global_id``, both partitioned by layer; so a feature may have any number of files.  The copy is written once and
    never synchronised back.  Returns per layer the features and attachments copied.
    """
    chosen = features if layers is None else features.where(F.col("layer").isin(layers))
    if attachments is None:
        attachments = spark.createDataFrame([], ATTACHMENT_SCHEMA)
    files = attachments.select("global_id", "name", "content").join(chosen.select("global_id", "layer"), "global_id")
    counts = None
    for name, rows in (("layers", chosen), ("attachments", files)):
        rows.write.mode("errorifexists").partitionBy("layer").parquet(f"{out_dir}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}").select(
            "layer", *[F.lit(int(name == kind)).alias(kind) for kind in ("layers", "attachments")]
        )
        counts = written if counts is None else counts.unionByName(written)
    return counts.groupBy("layer").agg(F.sum("layers").alias("features"), F.sum("attachments").alias("attachments"))


def kml_export_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_dir = new_run_dir(spark, "kml_export", out_root)
    return export_kml(spark, read_table(spark, data_dir, "layer_features"), out_dir)


def dxf_export_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_dir = new_run_dir(spark, "dxf_export", out_root)
    return export_dxf(spark, read_table(spark, data_dir, "layer_features"), out_dir)


def layer_snapshot_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_dir = new_run_dir(spark, "layer_snapshot", out_root)
    features, attachments = read_table(spark, data_dir, "layer_features"), read_table(spark, data_dir, "attachments")
    return snapshot_layers(spark, features, None, out_dir, attachments)
