"""Geometry upkeep of the map layers: reprojection, restore from backup, checks and stats.

All per-feature work is a projection over the shape struct (no explode, no shuffle);
the only shuffles are the per-layer statistics and the backup lookups, both reduced by
partial aggregation first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.functions import geometry as G
from landledger.functions.formats import folder_name
from landledger.session import new_run_dir
from landledger.sources.tables import SHAPE, read_table

POINT, POLYGON = "point", "polygon"


def define_crs(df: DataFrame, column: str, crs: G.TransverseMercator) -> DataFrame:
    """Label a geometry column with its coordinate system (kept in Parquet field metadata)."""
    meta = {
        "crs": crs.name,
        "crs_params": {
            "projection": "transverse_mercator", "a": crs.a, "inv_f": crs.inv_f, "lon0": crs.lon0_deg,
            "lat0": crs.lat0_deg, "k0": crs.k0, "false_easting": crs.false_easting,
            "false_northing": crs.false_northing,
        },
    }
    return df.withMetadata(column, meta)


def reprojected(df: DataFrame, src: G.TransverseMercator = G.ED50_TM36_SOURCE, dst: G.TransverseMercator = G.ED50_TM36) -> DataFrame:
    return df.withColumn("shape", G.reproject(F.col("shape"), src, dst).cast(SHAPE))


def reproject_point_features(features: DataFrame) -> DataFrame:
    """Point features moved to the target system: one row per point, easting then northing."""
    points = reprojected(features.where(F.col("shape.kind") == F.lit(POINT)))
    vertex = F.try_element_at(F.try_element_at(F.try_element_at(F.col("shape.parts"), F.lit(1)), F.lit(1)), F.lit(1))
    return points.select("row_id", "global_id", vertex["x"].alias("x"), vertex["y"].alias("y"))


def _not_point(shape: Column) -> Column:
    return shape.isNull() | shape["kind"].isNull() | (shape["kind"] != F.lit(POINT))


def reproject_polygon_features(features: DataFrame) -> DataFrame:
    """Non-point features moved vertex by vertex, every part, ring and hole kept."""
    return reprojected(features.where(_not_point(F.col("shape")))).select("row_id", "layer", "shape")


def multipart_features(features: DataFrame) -> DataFrame:
    """Features whose shape has two or more parts (holes are not parts)."""
    return features.where(G.part_count(F.col("shape")) >= 2).select(
        "row_id", "global_id", "layer", G.part_count(F.col("shape")).cast("int").alias("part_count")
    )


def latest_backup(backup: DataFrame) -> DataFrame:
    """One backup per GUID: the one with the highest row_id (its shape may be null)."""
    best = F.max(F.struct(F.col("row_id").alias("r"), F.col("shape").alias("s"))).alias("_b")
    return backup.groupBy("global_id_backup").agg(best).select(
        F.col("global_id_backup").alias("_key"), F.col("_b.s").alias("_backup_shape")
    )


def restored_features(features: DataFrame, backup: DataFrame) -> DataFrame:
    """``features`` with the shapes that have a backup overwritten, and ``restored``; no rows added.

    A match flag, not ``coalesce``, decides, so a null backup shape does overwrite.
    """
    chosen = latest_backup(backup).withColumn("_matched", F.lit(True))
    joined = features.join(chosen, features["global_id"] == chosen["_key"], "left")
    restored = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        *[features[c] for c in features.columns if c != "shape"],
        F.when(restored, F.col("_backup_shape")).otherwise(F.col("shape")).cast(SHAPE).alias("shape"),
        restored.alias("restored"),
    )


def geometry_restore_from_backup(features: DataFrame, backup: DataFrame) -> DataFrame:
    return restored_features(features, backup).select("row_id", "global_id", "shape", "restored")


def write_restored_features(features: DataFrame, backup: DataFrame, path: str) -> dict:
    """Write the restored feature table and report restored features and unmatched backups."""
    restored_features(features, backup).write.mode("errorifexists").parquet(path)
    written = features.sparkSession.read.parquet(path)
    stats = written.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("restored"), 1)).alias("restored")).first()
    unmatched = backup_coverage(features, backup).where(F.col("category") == "backups_unmatched").first()["count"]
    return {"path": path, "rows": stats["rows"], "features_restored": stats["restored"], "backups_unmatched": unmatched}


def features_to_lon_lat(features: DataFrame) -> DataFrame:
    """Every feature's shape in WGS84 degrees (x longitude, y latitude)."""
    return features.select("row_id", G.to_lon_lat(F.col("shape")).cast(SHAPE).alias("shape"))


def feature_area_perimeter(features: DataFrame) -> DataFrame:
    """Planar area (holes subtracted) and perimeter (all rings) per feature."""
    shape = F.col("shape")
    return features.select(
        "row_id",
        F.when(shape.isNull(), F.lit(None)).otherwise(G.shape_area(shape)).cast("double").alias("area"),
        F.when(shape.isNull(), F.lit(None)).otherwise(G.shape_perimeter(shape)).cast("double").alias("perimeter"),
    )


def layer_geometry_stats(features: DataFrame) -> DataFrame:
    """Per layer: features, null shapes, multipart features, parts, holes and vertices."""
    shape = F.col("shape")
    z = F.lit(0).cast("long")
    return features.groupBy("layer").agg(
        F.count(F.lit(1)).alias("features"),
        F.count(F.when(shape.isNull(), 1)).alias("null_shapes"),
        F.count(F.when(G.part_count(shape) >= 2, 1)).alias("multipart"),
        F.coalesce(F.sum(G.part_count(shape)), z).cast("long").alias("parts"),
        F.coalesce(F.sum(G.hole_count(shape)), z).cast("long").alias("holes"),
        F.coalesce(F.sum(G.vertex_count(shape)), z).cast("long").alias("vertices"),
    )


def ring_validation(features: DataFrame, backup: DataFrame, min_vertices: int = 4) -> DataFrame:
    """Polygon shapes of both tables with a bad ring (too short or open) or a ringless part."""

    def check(df: DataFrame, source: str) -> DataFrame:
        polys = df.where(F.col("shape.kind") == F.lit(POLYGON))
        return polys.select(
            F.lit(source).alias("source"), "row_id",
            G.bad_ring_count(F.col("shape"), min_vertices).cast("long").alias("bad_rings"),
        ).where(F.col("bad_rings") > 0)

    return check(features, "layer_features").unionByName(check(backup, "feature_backup"))


def backup_coverage(features: DataFrame, backup: DataFrame) -> DataFrame:
    """Features with and without a backup, and backup rows that match no feature.

    One full outer join of the feature rows against one row per backed-up GUID (with its
    backup count, combined map-side), so each table is read once.
    """
    per_key = backup.groupBy(F.col("global_id_backup").alias("_key")).agg(F.count(F.lit(1)).alias("_backups"))
    rows = features.select(F.col("global_id").alias("_id"), F.lit(True).alias("_feature"))
    joined = rows.join(per_key, rows["_id"] == per_key["_key"], "full_outer")
    is_feature = F.coalesce(F.col("_feature"), F.lit(False))
    totals = joined.agg(
        F.count(F.when(is_feature & F.col("_key").isNotNull(), 1)).alias("features_with_backup"),
        F.count(F.when(is_feature & F.col("_key").isNull(), 1)).alias("features_without_backup"),
        F.coalesce(F.sum(F.when(~is_feature, F.col("_backups"))), F.lit(0)).cast("long").alias("backups_unmatched"),
    )
    return totals.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("category"), F.col(c).alias("count"))
                for c in ("features_with_backup", "features_without_backup", "backups_unmatched")
            ])
        ).alias("c")
    ).select("c.category", "c.count")


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def reproject_workspace(
    spark: SparkSession,
    features: DataFrame,
    out_dir: str,
    src: G.TransverseMercator = G.ED50_TM36_SOURCE,
    dst: G.TransverseMercator = G.ED50_TM36,
    parallelism: int = 4,
) -> DataFrame:
    """Reproject every layer into its own table under ``out_dir`` and return a status table.

    Each layer is one Spark job (run concurrently); Spark's commit protocol publishes a
    layer's folder only when its job succeeds, so a failed layer publishes nothing and the
    others go on.  Each written layer is labelled with the target system.
    """
    layers = [r["layer"] for r in features.select("layer").distinct().collect()]
    moved = define_crs(reprojected(features, src, dst), "shape", dst)

    def one(layer: str) -> tuple:
        try:
            part = moved.where(F.col("layer") == F.lit(layer))
            path = f"{out_dir}/layers/{folder_name(layer)}"
            part.write.mode("errorifexists").parquet(path)
            rows = spark.read.parquet(path).count()
            return (layer, rows, "ok", None)
        except Exception as exc:
            return (layer, 0, "failed", str(exc))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, layers))
    status = spark.createDataFrame(results, STATUS_SCHEMA)
    status.write.mode("errorifexists").parquet(f"{out_dir}/status")
    return spark.read.parquet(f"{out_dir}/status")


def migrated_features(features: DataFrame, backup: DataFrame) -> DataFrame:
    """Every feature in the target system: its latest backup's shape if it has one, else its own moved.

    ``bad_rings`` counts the open or too short rings and the parts without rings of polygons.
    """
    moved = restored_features(reprojected(features), backup)
    is_polygon = F.coalesce(F.col("shape.kind") == POLYGON, F.lit(False))
    bad_rings = F.when(is_polygon, F.coalesce(G.bad_ring_count(F.col("shape"), 4), F.lit(0))).otherwise(0).cast("long")
    return moved.select(
        "row_id", "global_id", "layer", "shape", F.when(F.col("restored"), "backup").otherwise("moved").alias("origin"),
        bad_rings.alias("bad_rings"),
    )


def migrate_layers(features: DataFrame, backup: DataFrame, out_dir: str) -> DataFrame:
    """Write the migrated features, a table for each layer, with a list of broken shapes and a report.

    One job writes all layers in one pass over the features, and publishes them when it succeeds.
    """
    spark = features.sparkSession
    labelled = define_crs(migrated_features(features, backup), "shape", G.ED50_TM36)
    labelled.withColumn("layer_name", F.col("layer")).write.partitionBy("layer_name").parquet(f"{out_dir}/layers")
    written = spark.read.schema(labelled.schema).parquet(f"{out_dir}/layers")
    written.where("bad_rings > 0").select("row_id", "global_id", "layer", "bad_rings").write.parquet(f"{out_dir}/bad_rings")
    restored = written.where("origin = 'backup'").agg(F.lit("features_restored").alias("category"), F.count(F.lit(1)).alias("count"))
    unmatched = backup_coverage(features, backup).where("category = 'backups_unmatched'")
    restored.unionByName(unmatched).write.parquet(f"{out_dir}/report")
    return written


def _features(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "layer_features", columns=columns)


def reproject_point_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reproject_point_features(_features(spark, data_dir, ["global_id", "shape"]))


def reproject_polygon_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reproject_polygon_features(_features(spark, data_dir, ["layer", "shape"]))


def multipart_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multipart_features(_features(spark, data_dir, ["global_id", "layer", "shape"]))


def geometry_restore_from_backup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the updated feature table and a report beside it, and return every feature's new shape."""
    run = new_run_dir(spark, "geometry_restore")
    report = write_restored_features(_features(spark, data_dir), read_table(spark, data_dir, "feature_backup"), f"{run}/features")
    spark.createDataFrame([report], "path string, rows long, features_restored long, backups_unmatched long").write.parquet(
        f"{run}/report"
    )
    return spark.read.parquet(f"{run}/features").select("row_id", "global_id", "shape", "restored")


def features_to_lon_lat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_to_lon_lat(_features(spark, data_dir, ["shape"]))


def feature_area_perimeter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_area_perimeter(_features(spark, data_dir, ["shape"]))


def layer_geometry_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_geometry_stats(_features(spark, data_dir, ["layer", "shape"]))


def ring_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ring_validation(
        _features(spark, data_dir, ["shape"]), read_table(spark, data_dir, "feature_backup", columns=["shape"])
    )


def backup_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup_coverage(
        _features(spark, data_dir, ["global_id"]),
        read_table(spark, data_dir, "feature_backup", columns=["global_id_backup"]),
    )


def workspace_reprojection_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    run = new_run_dir(spark, "workspace_reprojection", out_root)
    return reproject_workspace(spark, _features(spark, data_dir), run)


def layer_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir, ["global_id", "layer", "shape"])
    backup = read_table(spark, data_dir, "feature_backup", columns=["global_id_backup", "shape"])
    return migrate_layers(features, backup, new_run_dir(spark, "layer_migration"))


# DuckDB statement of the reprojected points, for tests.
REPROJECT_POINT_FEATURES_SQL = """
SELECT row_id, global_id, shape.parts[1][1][1].x - 12000000 AS x, shape.parts[1][1][1].y AS y
FROM layer_features WHERE shape.kind = 'point'
"""

# DuckDB statement of multipart features, for tests.
MULTIPART_FEATURES_SQL = """
SELECT row_id, global_id, layer, CAST(len(shape.parts) AS INTEGER) AS part_count FROM layer_features
WHERE len(shape.parts) >= 2
"""

# DuckDB statement of the per-layer geometry statistics, for tests.
LAYER_GEOMETRY_STATS_SQL = """
SELECT layer, count(*) AS features, count(*) FILTER (WHERE shape IS NULL) AS null_shapes,
       count(*) FILTER (WHERE len(shape.parts) >= 2) AS multipart,
       coalesce(sum(len(shape.parts)), 0)::BIGINT AS parts,
       coalesce(sum(list_sum([greatest(len(p) - 1, 0) for p in shape.parts])), 0)::BIGINT AS holes,
       coalesce(sum(list_sum([list_sum([len(r) for r in p]) for p in shape.parts])), 0)::BIGINT AS vertices
FROM layer_features GROUP BY layer
"""

# DuckDB statement of the backup coverage counts, for tests.
BACKUP_COVERAGE_SQL = """
SELECT 'features_with_backup' AS category, count(*) AS count FROM layer_features f
WHERE EXISTS (SELECT 1 FROM feature_backup b WHERE b.global_id_backup = f.global_id)
UNION ALL
SELECT 'features_without_backup', count(*) FROM layer_features f
WHERE NOT EXISTS (SELECT 1 FROM feature_backup b WHERE b.global_id_backup = f.global_id)
UNION ALL
SELECT 'backups_unmatched', count(*) FROM feature_backup b
WHERE NOT EXISTS (SELECT 1 FROM layer_features f WHERE f.global_id = b.global_id_backup)
"""

# DuckDB statement of the ring checks over both geometry views, for tests.
RING_VALIDATION_SQL = """
WITH s AS (
  SELECT 'layer_features' AS source, row_id, shape FROM layer_features WHERE shape.kind = 'polygon'
  UNION ALL SELECT 'feature_backup', row_id, shape FROM feature_backup WHERE shape.kind = 'polygon'),
c AS (
  SELECT source, row_id,
         list_sum([CASE WHEN len(p) = 0 THEN 1 ELSE
                   list_sum([CASE WHEN len(r) < 4 OR r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y THEN 1 ELSE 0 END
                             for r in p]) END for p in shape.parts]) AS bad_rings
  FROM s)
SELECT source, row_id, bad_rings::BIGINT AS bad_rings FROM c WHERE bad_rings > 0
"""
