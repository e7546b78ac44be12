"""Clusters of polygon features that overlap one another, transitively, within each layer.

Duplicated or misplaced geometry shows up as polygons sharing interior area.  The job links
every pair of polygons of one layer that share interior area (touching boundaries do not
count) and reports, for every polygon feature, its cluster: the smallest ``row_id`` of the
connected component it falls in, and the component's size.  Points and null shapes are not
polygons and are left out; a polygon overlapping nothing is a cluster of one.

How pairs are found without comparing everything with everything:

1. Exact copies (same layer, same shape, positive area) collapse onto one representative
   with a ``min`` aggregate, so a geometry copied a million times costs one group, not a
   million squared pairs.
2. A multi-level grid per layer: the base cell is twice the layer's median feature extent,
   and a feature lives on the level whose cells (4× larger per level) are at least its
   own extent, so it covers at most 2×2 cells there.  A pair is looked at on the level
   of its larger feature, where the smaller one visits (only cells holding a native
   feature are visited), and in the one cell holding the lower-left corner of the two
   bounding boxes' overlap, so each pair is looked at once.
3. A cell holding more than ``max_cell_rows`` features is split: its natives and visitors
   are hashed into chunks of that size, and each pair of chunks becomes its own task.  No
   task ever holds more than two chunks, however hot the cell.
4. Rows are hash-partitioned and sorted by group, and one pandas pass per partition takes
   many groups at a time.  It finds the pairs whose bounding boxes overlap, tests them
   together in arrays, skips pairs that are joined already, and emits only a spanning
   forest (fewer edges than rows), never all overlapping pairs.
5. Connected components of those edges, by rounds of aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.functions import geometry as G
from landledger.functions.overlap import MAX_CELLS, all_edges, pairs_overlap, spread
from landledger.operators.components import connected_components
from landledger.session import new_checkpoint_dir
from landledger.sources.tables import read_table

POLYGON = "polygon"
LEVEL_FACTOR = 4
DEFAULT_MAX_CELL_ROWS = 2048
PAIRS_AT_ONCE = 4096

EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
RESULT_COLUMNS = ["layer", "row_id", "global_id", "group_id", "group_size"]


def _vertices(shape: Column) -> Column:
    return F.flatten(F.flatten(shape["parts"]))


def polygon_features(features: DataFrame) -> DataFrame:
    """Polygon features (null shapes and points left out) with their planar area."""
    shape = F.col("shape")
    return features.where(shape.isNotNull() & (shape["kind"] == F.lit(POLYGON))).select(
        "layer", "row_id", "global_id", "shape", G.shape_area(shape).alias("area")
    )


def with_outline(df: DataFrame) -> DataFrame:
    """Add the bounding box, the flattened vertex arrays and each ring's vertex count."""
    shape = F.col("shape")
    verts = _vertices(shape)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return df.select(
        "*",
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
        xs.alias("xs"), ys.alias("ys"),
        F.flatten(F.transform(shape["parts"], lambda part: F.transform(part, lambda r: F.size(r)))).alias("ring_sizes"),
    )


def _exact_copies(polys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One representative per distinct (layer, shape) of positive area, and copy → representative edges.

    The shape's hash leads the group key so that sorting and comparing rarely reach the
    nested arrays; the shape itself keeps the grouping exact.
    """
    solid = polys.where(F.col("area") > 0).withColumn("shape_hash", F.xxhash64("shape"))
    key = ["layer", "shape_hash", "shape"]
    reps = solid.groupBy(*key).agg(F.min("row_id").alias("rep"))
    copies = (
        solid.select(*key, "row_id")
        .join(reps, key)
        .where(F.col("row_id") != F.col("rep"))
        .select(F.col("row_id").alias("src"), F.col("rep").alias("dst"))
    )
    uniques = with_outline(reps.select("layer", F.col("rep").alias("row_id"), "shape")).drop("shape")
    return uniques, copies


def _levelled(uniques: DataFrame) -> DataFrame:
    """Each feature's base cell size (per layer) and its own grid level."""
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    with_extent = uniques.withColumn("extent", extent)
    base = with_extent.groupBy("layer").agg(
        (F.percentile_approx("extent", 0.5) * 2).alias("base_cell")
    ).select("layer", F.when(F.col("base_cell") > 0, F.col("base_cell")).otherwise(F.lit(1.0)).alias("base_cell"))
    level = F.when(F.col("extent") <= F.col("base_cell"), F.lit(0)).otherwise(
        F.ceil(F.log(float(LEVEL_FACTOR), F.col("extent") / F.col("base_cell")))
    ).cast("int")
    return with_extent.join(base, "layer").withColumn("level", level)


def _cell_range(lo: Column, hi: Column, size: Column) -> Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def _assign_cells(levelled: DataFrame) -> DataFrame:
    """One row per (feature, level ≥ own level holding natives in its layer, covered cell)."""
    levels = levelled.select("layer", F.col("level").alias("lvl")).distinct()
    placed = levelled.join(levels, "layer").where(F.col("lvl") >= F.col("level"))
    size = F.col("base_cell") * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("lvl"))
    return (
        placed.withColumn("cell_size", size)
        .withColumn("ix", F.explode(_cell_range(F.col("xmin"), F.col("xmax"), F.col("cell_size"))))
        .withColumn("iy", F.explode(_cell_range(F.col("ymin"), F.col("ymax"), F.col("cell_size"))))
        .withColumn("native", F.col("lvl") == F.col("level"))
    )


def _cell_groups(assigned: DataFrame, max_cell_rows: int) -> DataFrame:
    """Split every cell with natives into chunk-pair groups of bounded size.

    Group kinds: 0 = natives of chunks (a, b), 1 = natives of chunk a with visitors of
    chunk b.  ``side`` tells which chunk a row came for; a task with two sides tests only
    pairs across them.
    """
    cell = ["layer", "lvl", "ix", "iy"]
    stats = (
        assigned.groupBy(*cell)
        .agg(
            F.sum(F.col("native").cast("long")).alias("n_nat"),
            F.sum((~F.col("native")).cast("long")).alias("n_vis"),
        )
        .where(F.col("n_nat") > 0)
        .select(
            *cell,
            F.ceil(F.col("n_nat") / max_cell_rows).cast("int").alias("k_nat"),
            F.ceil(F.col("n_vis") / max_cell_rows).cast("int").alias("k_vis"),
        )
    )
    rows = assigned.join(stats, cell)
    chunk = F.pmod(F.xxhash64("row_id"), F.when(F.col("native"), F.col("k_nat")).otherwise(
        F.greatest(F.col("k_vis"), F.lit(1))
    )).cast("int")
    rows = rows.withColumn("chunk", chunk)
    # A native meets every native chunk (kind 0) and every visitor chunk (kind 1); a
    # visitor meets every native chunk (kind 1).  One explode, so the input is read once.
    def member(kind, a, b, side):
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), side.alias("side"))

    me = F.col("chunk")
    native_chunks = F.sequence(F.lit(0), F.col("k_nat") - 1)
    visitor_chunks = F.when(F.col("k_vis") > 0, F.sequence(F.lit(0), F.col("k_vis") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    as_native = F.concat(
        F.transform(native_chunks, lambda o: member(
            0, F.least(me, o), F.greatest(me, o), F.when(me <= o, F.lit(0)).otherwise(F.lit(1))
        )),
        F.transform(visitor_chunks, lambda v: member(1, me, v, F.lit(0))),
    )
    as_visitor = F.transform(native_chunks, lambda o: member(1, o, me, F.lit(1)))
    memberships = F.explode(F.when(F.col("native"), as_native).otherwise(as_visitor)).alias("g")
    keep = [*cell, "g.kind", "g.a", "g.b", "g.side", "cell_size", "row_id", "xmin", "ymin", "xmax", "ymax", "xs", "ys", "ring_sizes"]
    return rows.select("*", memberships).select(*keep)


GROUP_KEYS = ["layer", "lvl", "ix", "iy", "kind", "a", "b"]


def _candidates(group: np.ndarray, side: np.ndarray, across: np.ndarray, xmin: np.ndarray, xmax: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of rows whose boxes start within a row's box: ``(row, first, count)``, each pair once.

    Rows come sorted by group, side and ``xmin``.  A group of two sides pairs only across them.
    """
    cuts = np.flatnonzero(np.diff(group)) + 1
    found = []
    for s, e in zip(np.append(0, cuts), np.append(cuts, len(group)), strict=True):
        if e - s < 2:
            continue
        if not across[s]:
            rows = np.arange(s, e)
            found.append((rows, rows + 1, s + np.searchsorted(xmin[s:e], xmax[s:e]) - rows - 1))
            continue
        m = s + int(np.searchsorted(side[s:e], 1))
        if s < m < e:
            first = m + np.searchsorted(xmin[m:e], xmin[s:m])
            found.append((np.arange(s, m), first, m + np.searchsorted(xmin[m:e], xmax[s:m]) - first))
            first = s + np.searchsorted(xmin[s:m], xmin[m:e], "right")
            found.append((np.arange(m, e), first, s + np.searchsorted(xmin[s:m], xmax[m:e]) - first))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    row, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
    return row[count > 0], first[count > 0], count[count > 0]


def _turns(ids: np.ndarray) -> np.ndarray:
    """How many equal ids stand before each one."""
    order = np.argsort(ids, kind="stable")
    turns = np.empty(len(ids), dtype=np.int64)
    turns[order] = np.arange(len(ids)) - np.searchsorted(ids[order], ids[order])
    return turns


def _join(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Labels (each node's smallest known fellow) after linking ``u`` with ``v``."""
    while (label[u] != label[v]).any():
        np.minimum.at(label, np.maximum(label[u], label[v]), np.minimum(label[u], label[v]))
        while (label != label[label]).any():
            label = label[label]
    return label


def link_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Edges from each feature to the smallest one that it is linked with by overlaps within these groups.

    A pair is tested only when its bounding boxes overlap with positive area, its lower-left
    overlap corner lies in the group's cell, it crosses sides (in a group of two chunks), and
    no chain of overlaps has joined it yet.
    """
    keys = rows[GROUP_KEYS]
    group = (keys != keys.shift()).any(axis=1).cumsum().to_numpy()
    order = np.lexsort([rows["row_id"], rows["xmin"], rows["side"], group])
    rows, group = rows.iloc[order], group[order]
    ids, node = np.unique(rows["row_id"].to_numpy(), return_inverse=True)
    xmin, ymin, xmax, ymax, size, ix, iy = (rows[c].to_numpy() for c in ("xmin", "ymin", "xmax", "ymax", "cell_size", "ix", "iy"))
    across = ((rows["kind"] == 1) | (rows["a"] != rows["b"])).to_numpy()
    row, first, count = _candidates(group, rows["side"].to_numpy(), across, xmin, xmax)
    edges, starts = all_edges(*(np.concatenate(rows[c].to_list()) for c in ("xs", "ys", "ring_sizes")), rows["ring_sizes"].map(len).to_numpy())
    label = np.arange(len(ids))
    block = np.cumsum(count) // MAX_CELLS
    for n in np.unique(block):
        these = block == n
        owner, j = spread(first[these], count[these])
        i = row[these][owner]
        near = (ymin[j] < ymax[i]) & (ymin[i] < ymax[j])
        i, j = i[near], j[near]
        here = (np.floor(np.maximum(xmin[i], xmin[j]) / size[i]) == ix[i]) & (np.floor(np.maximum(ymin[i], ymin[j]) / size[i]) == iy[i])
        i, j = i[here], j[here]
        # Each feature's first neighbour comes first: that joins most of the others.
        by_turn = np.argsort(np.minimum(_turns(i), _turns(j)), kind="stable")
        i, j = i[by_turn], j[by_turn]
        while len(i):
            apart = label[node[i]] != label[node[j]]
            i, j = i[apart], j[apart]
            u, v = i[:PAIRS_AT_ONCE], j[:PAIRS_AT_ONCE]
            linked = pairs_overlap(edges, starts, u, v)
            label = _join(label, node[u[linked]], node[v[linked]])
            i, j = i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:]
    linked = label != np.arange(len(ids))
    return pd.DataFrame({"src": ids[linked], "dst": ids[label[linked]]})


def link_sorted_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link every group of a partition sorted by group key, one group at a time.

    A group may run across Arrow batches, so the last group of a batch waits for the next
    one; at most one batch and one group (two chunks) are held at a time.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pd.concat([pending, batch], ignore_index=True)
        if batch.empty:
            continue
        keys = batch[GROUP_KEYS]
        last = (keys == keys.iloc[-1]).all(axis=1).to_numpy()
        pending = batch[last]
        if not last.all():
            yield link_groups(batch[~last])
    if pending is not None and len(pending):
        yield link_groups(pending)


def overlapping_feature_groups(features: DataFrame, max_cell_rows: int = DEFAULT_MAX_CELL_ROWS) -> DataFrame:
    """Every polygon feature with its overlap cluster: ``group_id`` (smallest row_id) and size."""
    spark = features.sparkSession
    polys = polygon_features(features)
    uniques, copies = _exact_copies(polys)
    # Written once: the grid statistics and the cell rows both read it, and it cuts the lineage.
    outlines = f"{new_checkpoint_dir(spark, 'overlapping_feature_groups')}/outlines"
    _levelled(uniques).write.parquet(outlines)
    groups = _cell_groups(_assign_cells(spark.read.parquet(outlines)), max_cell_rows)
    # A total order makes a partition's edges a function of its rows, so a task that runs
    # again writes the same ones.
    overlaps = groups.repartition(*GROUP_KEYS).sortWithinPartitions(*GROUP_KEYS, "row_id").mapInPandas(
        link_sorted_partition, EDGE_SCHEMA
    )
    components = connected_components(copies.unionByName(overlaps))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = polys.select("layer", "row_id", "global_id").join(
        components.withColumnRenamed("node", "row_id"), "row_id", "left"
    )
    return (
        members.join(sizes, "component", "left")
        .select(
            "layer", "row_id", "global_id",
            F.coalesce(F.col("component"), F.col("row_id")).alias("group_id"),
            F.coalesce(F.col("size"), F.lit(1)).cast("long").alias("group_size"),
        )
    )


def overlapping_feature_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_table(spark, data_dir, "layer_features", columns=["row_id", "global_id", "layer", "shape"])
    return overlapping_feature_groups(features)
