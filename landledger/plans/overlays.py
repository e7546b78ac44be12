"""Mapped buildings laid over mapped parcels: who stands on whose land, and with how much area.

Finds buildings that cross a parcel's border or stand on no registered land.  The job returns every
pair that shares area; no building is compared with all parcels:

1. Each polygon's edges, bounding box and grid level are written once.  Cells grow fourfold from
   level to level, and a polygon's own level is the first whose cells are as large as the polygon,
   so it covers 2×2 cells there at most, whatever its size.
2. A building and a parcel meet on the larger one's level, in the cell that holds the lower left
   corner of what their boxes share, and so exactly once.  Only identifiers and boxes are dealt out.
3. A cell with more than ``max_cell_rows`` of either kind is split: its buildings and parcels are
   dealt into chunks, and each pair of chunks is a group of its own.
4. Pairs whose boxes share enough fetch their edges, of the parcel only those at the building's
   height, and a sweep gives the exact areas.

Points and null shapes are left out.  An empty layer of parcels leaves every building without land.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.shared_area import Edges, shared_areas
from landledger.session import staged
from landledger.sources.tables import read_table

BUILDINGS = "SITEGIS.DBO.Yapi"
PARCELS = "SITEGIS.DBO.Parsel"
#: Less shared area than this, in square units, is drawing noise.
MIN_SHARED_AREA = 0.1
MAX_CELL_ROWS = 2_000
CELL_FACTOR = 4.0
CELL = ["level", "ix", "iy"]


def shape_edges(shape: Column) -> Column:
    """All edges of a polygon that aren't level, with the numbers of their part and ring; rings are closed."""

    def edge(part: Column, ring: Column, start: Column, end: Column) -> Column:
        return F.struct(
            part.alias("part"), ring.alias("ring"),
            start["x"].alias("x0"), start["y"].alias("y0"), end["x"].alias("x1"), end["y"].alias("y1"),
        )

    def of_part(rings: Column, part: Column) -> Column:
        return F.flatten(F.transform(rings, lambda ring, r: F.transform(
            ring, lambda start, i: edge(part, r, start, F.get(ring, (i + 1) % F.size(ring)))
        )))

    return F.filter(F.flatten(F.transform(shape["parts"], of_part)), lambda e: e["y0"] != e["y1"])


def outlines(features: DataFrame, buildings: str, parcels: str) -> DataFrame:
    """The polygons of both layers with their edges, box and grid level."""
    found = features.where(F.col("layer").isin(buildings, parcels) & (F.col("shape.kind") == "polygon")).select(
        "row_id", (F.col("layer") == buildings).alias("is_building"), shape_edges(F.col("shape")).alias("edges")
    )
    xs, ys = (F.concat(f"edges.{a}0", f"edges.{a}1") for a in "xy")
    boxed = found.withColumns({"x0": F.array_min(xs), "x1": F.array_max(xs), "y0": F.array_min(ys), "y1": F.array_max(ys)})
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    return boxed.withColumn("own_level", F.ceil(F.log(CELL_FACTOR, extent)).cast("int"))


def in_cells(boxes: DataFrame, levels: list[int]) -> DataFrame:
    """One row for each cell that a box covers, on its own level and those above it."""
    level = F.explode(F.filter(F.array(*[F.lit(n) for n in levels]), lambda n: n >= F.col("own_level")))

    def covered(low: str, high: str) -> Column:
        size = F.pow(F.lit(CELL_FACTOR), F.col("level"))
        return F.explode(F.sequence(*[F.floor(F.col(c) / size).cast("long") for c in (low, high)]))

    return boxes.withColumn("level", level).withColumn("ix", covered("x0", "x1")).withColumn("iy", covered("y0", "y1"))


def chunked(cells: DataFrame, crowds: DataFrame, mine: str, other: str) -> DataFrame:
    """Each row in one chunk of its own kind, and once for every chunk of the other kind in its cell."""
    known = cells.join(crowds, CELL, "left").withColumns({n: F.coalesce(n, F.lit(1)) for n in (mine, other)})
    return known.select(
        "*", F.pmod(F.xxhash64("row_id"), mine).alias(f"{mine}_chunk"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_chunk")
    ).drop(mine, other)


def meeting_pairs(shapes: DataFrame, min_area: float, max_cell_rows: int) -> DataFrame:
    """``building`` and ``parcel`` identifiers whose boxes share more than ``min_area``."""
    boxes = shapes.where("own_level is not null").drop("edges")
    levels = sorted(r.own_level for r in boxes.select("own_level").distinct().collect())
    cells = in_cells(boxes, levels)
    n_chunks = {
        name: F.ceil(F.count_if(F.col("is_building") == kind) / max_cell_rows).cast("long") for name, kind in (("buildings", True), ("parcels", False))
    }
    counted = cells.groupBy(*CELL).agg(*[n.alias(name) for name, n in n_chunks.items()])
    # Dealt out anew, so that Spark can split a crowded cell in the joins below.
    crowds = counted.where("buildings > 0 and parcels > 0 and buildings + parcels > 2").repartition(*[F.xxhash64(c) for c in CELL])
    b = chunked(cells.where("is_building"), crowds, "buildings", "parcels").alias("b")
    p = chunked(cells.where("not is_building"), crowds, "parcels", "buildings").alias("p")

    def corner(axis: str) -> Column:
        return F.greatest(F.col(f"b.{axis}0"), F.col(f"p.{axis}0"))

    def overlap(axis: str) -> Column:
        return F.least(F.col(f"b.{axis}1"), F.col(f"p.{axis}1")) - corner(axis)

    size = F.pow(F.lit(CELL_FACTOR), F.col("b.level"))
    met = (
        (F.greatest("b.own_level", "p.own_level") == F.col("b.level"))
        & (F.floor(corner("x") / size) == F.col("b.ix"))
        & (F.floor(corner("y") / size) == F.col("b.iy"))
        & (overlap("x") > 0)
        & (overlap("x") * overlap("y") > min_area)
    )
    same = [F.col(f"b.{c}") == F.col(f"p.{c}") for c in (*CELL, "buildings_chunk", "parcels_chunk")]
    return b.join(p, [*same, met]).select(F.col("b.row_id").alias("building"), F.col("p.row_id").alias("parcel"))


def _edges(column: pa.Array) -> Edges:
    flat = column.flatten()
    values = {name: flat.field(k).to_numpy(zero_copy_only=False) for k, name in enumerate(["part", "ring", "x0", "y0", "x1", "y1"])}
    pair = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return Edges(pair, values["part"], values["ring"], np.column_stack([values[n] for n in ("x0", "y0", "x1", "y1")]))


def _areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        area, shared = shared_areas(_edges(batch["building_edges"]), _edges(batch["parcel_edges"]), len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch["building"], batch["parcel"], pa.array(shared), pa.array(area)],
            names=["building_row_id", "parcel_row_id", "shared_area", "building_area"],
        )


def building_parcel_overlay(
    features: DataFrame,
    buildings: str = BUILDINGS,
    parcels: str = PARCELS,
    min_area: float = MIN_SHARED_AREA,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """One row per building and parcel that share more than ``min_area``; buildings without any have one with a null parcel."""
    shapes = staged(outlines(features, buildings, parcels), "building_parcel_overlay")
    standing = shapes.where("is_building").select(F.col("row_id").alias("building"), F.col("edges").alias("building_edges"), "y0", "y1")
    land = shapes.where("not is_building").select(F.col("row_id").alias("parcel"), "edges")
    beside = F.filter("edges", lambda e: (F.greatest(e["y0"], e["y1"]) > F.col("y0")) & (F.least(e["y0"], e["y1"]) < F.col("y1")))
    pairs = meeting_pairs(shapes, min_area, max_cell_rows).join(standing, "building").join(land, "parcel")
    # One row without a parcel gives the area of buildings that turn out to stand on none.
    alone = standing.select("building", F.lit(None).cast("long").alias("parcel"), "building_edges", F.slice("building_edges", 1, 0).alias("parcel_edges"))
    compared = pairs.select("building", "parcel", "building_edges", beside.alias("parcel_edges")).unionByName(alone)
    measured = staged(
        compared.mapInArrow(_areas, "building_row_id long, parcel_row_id long, shared_area double, building_area double"), "building_parcel_overlay"
    )
    shared = measured.where(F.col("parcel_row_id").isNotNull() & (F.col("shared_area") > min_area))
    landless = measured.where("parcel_row_id is null").join(shared.select("building_row_id").distinct(), "building_row_id", "left_anti")
    return shared.unionByName(landless)


def building_parcel_overlay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_parcel_overlay(read_table(spark, data_dir, "layer_features", columns=["row_id", "layer", "shape"]))
