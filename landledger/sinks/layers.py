"""Map-layer exports: KML in WGS84 degrees (zipped as KMZ) and ASCII DXF in the projected system.

Each feature's text is built with Column expressions.  Features are spread over shards by
a hash of their row id, with the shard count per layer chosen from the layer's size, so one
shard document holds a bounded number of features.  Spark's text writer puts every
(layer, shard) document in its own folder, which its commit protocol makes safe under task
retries.  Archiving then streams only this run's shards of a layer into that layer's own
folder of archives, in volumes of a bounded number of shards that are zipped in parallel.
Volumes are numbered from 0001 at every size; ``<Layer>.kmz`` links to those of its layer.
"""

from __future__ import annotations

import math
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.functions import geometry as G
from landledger.functions.formats import folder_name, layer_file_name, xml_escape
from landledger.session import qualified

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("features", T.LongType()),
        T.StructField("skipped", T.LongType()),
    ]
)

KML_HEAD = '<?xml version="1.0" encoding="UTF-8"?><kml xmlns="http://www.opengis.net/kml/2.2"><Document>'
KML_TAIL = "</Document></kml>"
DXF_HEAD = "0\nSECTION\n2\nENTITIES\n"
DXF_TAIL = "0\nENDSEC\n0\nEOF"  # the text writer adds the final newline


def _coords(ring: Column, fmt: str = "%.10f,%.10f") -> Column:
    return F.array_join(F.transform(ring, lambda v: F.format_string(fmt, v["x"], v["y"])), " ")


def _kml_polygon(part: Column) -> Column:
    outer = F.concat(
        F.lit("<outerBoundaryIs><LinearRing><coordinates>"),
        F.coalesce(_coords(F.try_element_at(part, F.lit(1))), F.lit("")),
        F.lit("</coordinates></LinearRing></outerBoundaryIs>"),
    )
    holes = F.array_join(
        F.transform(
            F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(1))),
            lambda ring: F.concat(
                F.lit("<innerBoundaryIs><LinearRing><coordinates>"), _coords(ring),
                F.lit("</coordinates></LinearRing></innerBoundaryIs>"),
            ),
        ),
        "",
    )
    return F.concat(F.lit("<Polygon>"), outer, holes, F.lit("</Polygon>"))


def kml_geometry(lonlat: Column) -> Column:
    """KML geometry text of a shape already in degrees."""
    parts = lonlat["parts"]
    point = F.concat(
        F.lit("<Point><coordinates>"),
        _coords(F.try_element_at(F.try_element_at(parts, F.lit(1)), F.lit(1))),
        F.lit("</coordinates></Point>"),
    )
    polygons = F.array_join(F.transform(parts, _kml_polygon), "")
    return (
        F.when(lonlat["kind"] == F.lit("point"), point)
        .when(F.size(parts) > 1, F.concat(F.lit("<MultiGeometry>"), polygons, F.lit("</MultiGeometry>")))
        .otherwise(polygons)
    )


def kml_placemark(df: DataFrame, attributes: list[str]) -> Column:
    data = [
        F.concat(
            F.lit(f'<Data name="{a}"><value>'), F.coalesce(xml_escape(F.col(a)), F.lit("")), F.lit("</value></Data>")
        )
        for a in attributes
    ]
    return F.concat(
        F.lit("<Placemark><name>"), F.coalesce(xml_escape(F.col("global_id")), F.lit("")), F.lit("</name><ExtendedData>"),
        *data, F.lit("</ExtendedData>"), kml_geometry(G.to_lon_lat(F.col("shape"))), F.lit("</Placemark>"),
    )


def dxf_entities(shape: Column, layer: Column) -> Column:
    """DXF entity text: a closed POLYLINE per ring, a POINT for a point; x, y projected."""

    def vertex(v: Column) -> Column:
        return F.format_string("0\nVERTEX\n8\n%s\n10\n%.6f\n20\n%.6f\n30\n0.0\n", layer, v["x"], v["y"])

    def ring_text(ring: Column) -> Column:
        return F.concat(
            F.lit("0\nPOLYLINE\n8\n"), layer, F.lit("\n66\n1\n70\n1\n"),
            F.array_join(F.transform(ring, vertex), ""), F.lit("0\nSEQEND\n8\n"), layer, F.lit("\n"),
        )

    parts = shape["parts"]
    first = F.try_element_at(F.try_element_at(F.try_element_at(parts, F.lit(1)), F.lit(1)), F.lit(1))
    point = F.format_string("0\nPOINT\n8\n%s\n10\n%.6f\n20\n%.6f\n30\n0.0\n", layer, first["x"], first["y"])
    rings = F.array_join(F.transform(parts, lambda part: F.array_join(F.transform(part, ring_text), "")), "")
    return F.when(shape["kind"] == F.lit("point"), point).otherwise(rings)


def _shard_counts(features: DataFrame, per_shard: int) -> dict[str, int]:
    """Shards per layer, from the per-layer feature counts (one row per layer)."""
    rows = features.where(F.col("shape").isNotNull()).groupBy("layer").count().collect()
    return {r["layer"]: max(1, math.ceil(r["count"] / per_shard)) for r in rows}


def _shard_column(shards: dict[str, int]) -> Column:
    n = F.lit(1)
    for layer, count in shards.items():
        n = F.when(F.col("layer") == F.lit(layer), F.lit(count)).otherwise(n)
    return F.pmod(F.xxhash64("row_id"), n)


def _folder_column(shards: dict[str, int]) -> Column:
    folder = F.lit("")
    for layer in shards:
        folder = F.when(F.col("layer") == F.lit(layer), F.lit(folder_name(layer))).otherwise(folder)
    return folder


def write_shards(fragments: DataFrame, path: str, head: str, tail: str, shards: dict[str, int]) -> None:
    """Group feature fragments into (layer, shard) documents and write one file per document."""
    docs = (
        fragments.withColumn("shard", _shard_column(shards))
        .withColumn("folder", _folder_column(shards))
        .groupBy("folder", "shard")
        .agg(F.array_sort(F.collect_list(F.struct("row_id", "text"))).alias("_items"))
        .select(
            "folder", "shard",
            F.concat(F.lit(head), F.array_join(F.transform("_items", lambda r: r["text"]), ""), F.lit(tail)).alias("value"),
        )
    )
    docs.write.mode("errorifexists").partitionBy("folder", "shard").text(path)


def linked_document(names: list[str]) -> str:
    """A KML document that shows the archives ``names`` beside it."""
    return KML_HEAD + "".join(f"<NetworkLink><Link><href>{quote(n)}</href></Link></NetworkLink>" for n in names) + KML_TAIL


def _zip_volumes(shards_root: str, archive_root: str, member_ext: str, archive_ext: str):
    """Archiver run on executors: zip one volume (a bounded range of one layer's shards) per row."""

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = pafs.FileSystem.from_uri(shards_root)
        _, archives = pafs.FileSystem.from_uri(archive_root)

        def files(folder: str) -> list[str]:
            infos = filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
            return sorted(i.path for i in infos if i.type == pafs.FileType.File and not i.base_name.startswith(("_", ".")))

        for batch in batches:
            out = []
            for row in batch.itertuples():
                source, target = f"{root}/folder={row.folder}", f"{archives}/{row.folder}"
                if filesystem.get_file_info(source).type != pafs.FileType.Directory:
                    raise FileNotFoundError(source)
                # The hash may leave a shard of a small layer without features, and so without a file.
                parts = [f for shard in range(row.first_shard, row.last_shard + 1) for f in files(f"{source}/shard={shard}")]
                names = [f"{row.stem}.{v + 1:04d}{archive_ext}" for v in range(row.volumes)]
                filesystem.create_dir(target, recursive=True)
                with filesystem.open_output_stream(f"{target}/{names[row.volume]}") as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED) as zf:
                    for i, part in enumerate(parts):
                        member = "doc.kml" if (member_ext == ".kml" and i == 0) else f"{row.stem}_{row.first_shard + i:05d}{member_ext}"
                        with filesystem.open_input_stream(part) as src, zf.open(member, "w", force_zip64=True) as dst:
                            while chunk := src.read(1 << 20):
                                dst.write(chunk)
                if archive_ext == ".kmz" and row.volume == 0:
                    with filesystem.open_output_stream(f"{target}/{row.stem}.kmz") as sink, zipfile.ZipFile(sink, "w") as zf:
                        zf.writestr("doc.kml", linked_document(names))
                out.append((row.folder, row.volume, f"{target}/{names[row.volume]}", len(parts)))
            yield pd.DataFrame(out, columns=["folder", "volume", "archive", "members"])

    return archive


def archive_layers(
    spark: SparkSession,
    shards: dict[str, int],
    shards_root: str,
    archive_root: str,
    member_ext: str,
    archive_ext: str,
    shards_per_volume: int = 64,
) -> DataFrame:
    """Zip each layer's own shards into its folder, in volumes of at most ``shards_per_volume`` shards.

    Volumes are zipped in parallel tasks, so no task handles more than a bounded number of features.
    """
    rows = []
    for layer, count in shards.items():
        volumes = math.ceil(count / shards_per_volume)
        for v in range(volumes):
            last = min(count, (v + 1) * shards_per_volume) - 1
            rows.append((folder_name(layer), layer.rsplit(".", 1)[-1].replace("/", "_"), v, v * shards_per_volume, last, volumes))
    plan = spark.createDataFrame(rows, "folder string, stem string, volume long, first_shard long, last_shard long, volumes long")
    plan = plan.repartition(max(1, len(rows)), "folder", "volume")
    archiver = _zip_volumes(qualified(spark, shards_root), qualified(spark, archive_root), member_ext, archive_ext)
    return plan.mapInPandas(archiver, "folder string, volume long, archive string, members long")


def layer_manifest(features: DataFrame, extension: str) -> DataFrame:
    return features.groupBy("layer").agg(
        layer_file_name(F.first("layer"), extension).alias("file_name"),
        F.count(F.col("shape")).alias("features"),
        F.count(F.when(F.col("shape").isNull(), 1)).alias("skipped"),
    )


def export_kml(
    spark: SparkSession, features: DataFrame, out_dir: str, attributes: list[str] | None = None,
    archive: bool = True, features_per_shard: int = 5_000, shards_per_volume: int = 64,
) -> DataFrame:
    """Write each layer as KML shards in WGS84 degrees and zip them per layer, with ``<Layer>.kmz`` to open them all."""
    attributes = attributes if attributes is not None else [c for c in features.columns if c not in ("shape",)]
    shards = _shard_counts(features, features_per_shard)
    present = features.where(F.col("shape").isNotNull())
    fragments = present.select(
        "row_id", "layer",
        kml_placemark(present, attributes).alias("text"),
    )
    write_shards(fragments, f"{out_dir}/shards", KML_HEAD, KML_TAIL, shards)
    manifest = layer_manifest(features, ".kmz")
    if archive:
        archive_layers(
            spark, shards, f"{out_dir}/shards", f"{out_dir}/archives", ".kml", ".kmz", shards_per_volume
        ).collect()
    return manifest


def export_dxf(
    spark: SparkSession, features: DataFrame, out_dir: str, src: G.TransverseMercator = G.ED50_TM36_SOURCE,
    dst: G.TransverseMercator = G.ED50_TM36, archive: bool = True, features_per_shard: int = 5_000,
    shards_per_volume: int = 64,
) -> DataFrame:
    """Write each layer as ASCII DXF shards in the target system; optionally zip per layer."""
    shards = _shard_counts(features, features_per_shard)
    present = features.where(F.col("shape").isNotNull())
    layer_name = F.substring_index(F.col("layer"), ".", -1)
    fragments = present.select(
        "row_id", "layer",
        dxf_entities(G.reproject(F.col("shape"), src, dst), layer_name).alias("text"),
    )
    write_shards(fragments, f"{out_dir}/shards", DXF_HEAD, DXF_TAIL, shards)
    manifest = layer_manifest(features, ".dxf")
    if archive:
        archive_layers(
            spark, shards, f"{out_dir}/shards", f"{out_dir}/archives", ".dxf", ".zip", shards_per_volume
        ).collect()
    return manifest
