"""Overlap clusters and connected components, checked against brute force.

The layers below are made up for the tests: squares, rings with holes and multipart
shapes placed to touch, nest, overlap and pile up on one spot.
"""

import random
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from landledger.functions.overlap import all_edges, interiors_overlap, pairs_overlap, ring_edges
from landledger.operators.components import connected_components
from landledger.plans.overlaps import overlapping_feature_groups, overlapping_feature_groups_job
from landledger.sources.tables import SHAPE
from tests.conftest import data_root

FEATURES = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("global_id", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("shape", SHAPE),
    ]
)


def _find(parent, i):
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _brute_components(nodes, pairs):
    parent = {n: n for n in nodes}
    for a, b in pairs:
        ra, rb = _find(parent, a), _find(parent, b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: _find(parent, n) for n in nodes}


@pytest.mark.parametrize("graph", ["random", "chain", "hub", "empty"])
def test_connected_components_match_union_find(spark, graph):
    rng = random.Random(7)
    if graph == "random":
        edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    elif graph == "chain":
        order = list(range(200))
        rng.shuffle(order)
        edges = list(zip(order, order[1:]))
    elif graph == "hub":
        edges = [(5, n) for n in range(6, 400)] + [(n, n + 1) for n in range(400, 420)]
    else:
        edges = []
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    expected = _brute_components(nodes, [e for e in edges if e[0] != e[1]])
    assert got == expected


def _square(x, y, s):
    return [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]


def _shape(*parts, kind="polygon"):
    return {"kind": kind, "parts": [[[{"x": float(px), "y": float(py)} for px, py in ring] for ring in part] for part in parts]}


def _made_up_layers():
    rng = random.Random(11)
    rows = []

    def add(layer, shape):
        rid = len(rows) + 1
        rows.append((rid, "{%08X-0000-0000-0000-000000000000}" % rid, layer, shape))

    base = 12_500_000.0
    # A scattered layer: squares of mixed size, some touching, some overlapping.
    for _ in range(120):
        s = rng.choice([5, 10, 20, 40])
        add("A", _shape([_square(base + rng.uniform(0, 600), 4_064_000 + rng.uniform(0, 600), s)]))
    add("A", _shape([_square(base + 1000, 4_064_000, 10)]))
    add("A", _shape([_square(base + 1010, 4_064_000, 10)]))  # touches the previous one along an edge
    add("A", _shape([_square(base + 1020, 4_064_010, 10)]))  # touches the previous one at a corner
    # One giant polygon with a hole; a square inside the hole, one across its edge.
    add("A", _shape([_square(base + 2000, 4_064_000, 3000), _square(base + 2100, 4_064_100, 200)]))
    add("A", _shape([_square(base + 2150, 4_064_150, 50)]))
    add("A", _shape([_square(base + 2290, 4_064_150, 20)]))
    # A multipart shape whose second part overlaps a square far from the first part.
    add("A", _shape([_square(base + 7000, 4_064_000, 10)], [_square(base + 7100, 4_064_000, 10)]))
    add("A", _shape([_square(base + 7105, 4_064_005, 10)]))
    # A hot spot: a third of the layer piled on one place, with exact copies among them.
    for i in range(70):
        add("A", _shape([_square(base + 9000 + (i % 7) * 0.5, 4_064_000 + (i % 5) * 0.5, 8)]))
    # Another layer over the same ground: overlaps across layers must not link.
    add("B", _shape([_square(base + 1000, 4_064_000, 10)]))
    add("B", _shape([_square(base + 1005, 4_064_005, 10)]))
    add("B", _shape([_square(base + 1003, 4_064_003, 1)]))
    # Not polygons: a point, a null shape, a zero-area polygon.
    add("B", _shape([[(base + 1004, 4_064_004)]], kind="point"))
    add("B", None)
    add("B", _shape([[(base + 1004, 4_064_004), (base + 1004, 4_064_004), (base + 1004, 4_064_004)]]))
    return rows


def _brute_groups(rows):
    polys = [r for r in rows if r[3] is not None and r[3]["kind"] == "polygon"]
    edges = {}
    for rid, _, _, shape in polys:
        rings = [ring for part in shape["parts"] for ring in part]
        xs = np.array([v["x"] for ring in rings for v in ring])
        ys = np.array([v["y"] for ring in rings for v in ring])
        edges[rid] = ring_edges(xs, ys, np.array([len(r) for r in rings]))
    box = {
        rid: (e[:, [0, 2]].min(), e[:, [1, 3]].min(), e[:, [0, 2]].max(), e[:, [1, 3]].max())
        for rid, e in edges.items()
        if len(e)
    }

    def boxes_meet(a, b):
        (ax0, ay0, ax1, ay1), (bx0, by0, bx1, by1) = box[a], box[b]
        return ax0 < bx1 and bx0 < ax1 and ay0 < by1 and by0 < ay1

    pairs = [
        (a[0], b[0])
        for i, a in enumerate(polys)
        for b in polys[i + 1:]
        if a[2] == b[2] and len(edges[a[0]]) and len(edges[b[0]]) and boxes_meet(a[0], b[0])
        and interiors_overlap(edges[a[0]], edges[b[0]])
    ]
    return _brute_components([r[0] for r in polys], pairs)


@pytest.mark.parametrize("max_cell_rows", [2048, 4])
def test_overlap_groups_match_brute_force(spark, max_cell_rows):
    rows = _made_up_layers()
    df = spark.createDataFrame(rows, FEATURES)
    got = overlapping_feature_groups(df, max_cell_rows=max_cell_rows).collect()
    expected = _brute_groups(rows)
    assert {r["row_id"]: r["group_id"] for r in got} == expected
    sizes = {}
    for g in expected.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(r["group_size"] == sizes[r["group_id"]] for r in got)
    by_id = {r["row_id"]: r for r in got}
    assert by_id[121]["group_size"] == 1  # edge contact is no overlap
    assert by_id[125]["group_id"] != by_id[124]["group_id"]  # inside the hole
    assert by_id[126]["group_id"] == by_id[124]["group_id"]  # across the hole's edge
    assert by_id[128]["group_id"] == 127  # reaches the multipart shape's second part


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlap_groups_on_tables(spark, folder):
    path = f"{data_root()}/{folder}"
    got = overlapping_feature_groups_job(spark, path).collect()
    table = pq.read_table(f"{path}/layer_features.parquet", columns=["row_id", "global_id", "layer", "shape"])
    expected = _brute_groups([tuple(r.values()) for r in table.to_pylist()])
    assert {r["row_id"]: r["group_id"] for r in got} == expected
    assert len(got) == len(expected)


def test_overlap_plan_never_pairs_whole_tables(spark):
    from landledger.plans import overlaps as O
    from landledger.sources.tables import read_table

    features = read_table(spark, f"{data_root()}/sf0.001", "layer_features", columns=["row_id", "global_id", "layer", "shape"])
    uniques, copies = O._exact_copies(O.polygon_features(features))
    groups = O._cell_groups(O._assign_cells(O._levelled(uniques)), O.DEFAULT_MAX_CELL_ROWS)
    linked = groups.repartition(*O.GROUP_KEYS).sortWithinPartitions(*O.GROUP_KEYS).mapInPandas(
        O.link_sorted_partition, O.EDGE_SCHEMA
    )
    for df in (linked, copies):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    plan = linked._jdf.queryExecution().executedPlan().toString()
    # Every group key is hashed, so the chunk pairs of one hot cell land in different tasks.
    keys = r", ".join(rf"{k}#\d+L?" for k in O.GROUP_KEYS)
    assert re.search(rf"hashpartitioning\({keys}, \d+\)", plan)
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


def _edges(*rings):
    xs = np.array([x for r in rings for x, _ in r])
    ys = np.array([y for r in rings for _, y in r])
    return ring_edges(xs, ys, np.array([len(r) for r in rings]))


@pytest.mark.parametrize("max_cells", [1 << 20, 7])
def test_interior_overlap_cases(monkeypatch, max_cells):
    from landledger.functions import overlap

    monkeypatch.setattr(overlap, "MAX_CELLS", max_cells)
    a = _edges(_square(0, 0, 2))
    holed = _edges(_square(0, 0, 10), _square(2, 2, 6))
    cases = [
        (a, _edges(_square(3, 0, 1)), False),  # apart
        (a, _edges(_square(2, 0, 1)), False),  # along an edge
        (a, _edges(_square(2, 2, 1)), False),  # at a corner
        (a, _edges(_square(1, 1, 1)), True),
        (_edges(_square(0.5, 0.5, 1)), a, True),  # inside
        (a, _edges(_square(0, 0, 2)), True),  # identical
        (a, _edges([(0, 0), (1, 0), (2, 0), (2, 2), (0, 2), (0, 0)]), True),  # identical, extra vertex
        (a, _edges(_square(0, 0, 1)), True),  # inside, sharing two edges
        (holed, _edges(_square(3, 3, 2)), False),  # in the hole
        (holed, _edges(_square(2, 2, 6)), False),  # fills the hole exactly
        (holed, _edges(_square(1, 3, 2)), True),  # across the hole's edge
        (a, _edges([(1, 1), (3, 1), (3, 3), (1, 3)]), True),  # open ring
    ]
    for ea, eb, expected in cases:
        assert overlap.interiors_overlap(ea, eb) is expected


def test_interior_overlap_of_large_outlines():
    t = np.linspace(0, 2 * np.pi, 20_001)
    circle = ring_edges(np.cos(t) * 100, np.sin(t) * 100, np.array([t.size]))
    near = ring_edges(np.cos(t) * 100 + 150, np.sin(t) * 100, np.array([t.size]))
    far = ring_edges(np.cos(t) * 100 + 250, np.sin(t) * 100, np.array([t.size]))
    assert interiors_overlap(circle, near) and not interiors_overlap(circle, far)


def test_many_pairs_are_judged_like_single_ones():
    rng = random.Random(5)
    shapes = []
    for k in range(150):
        # Whole numbers make outlines touch; the others cross, nest or lie apart.
        x, y, s = (rng.randrange(12), rng.randrange(12), rng.randrange(1, 6)) if k % 2 else (rng.uniform(0, 12), rng.uniform(0, 12), rng.uniform(1, 6))
        shapes.append([_square(x, y, s), *([_square(x + s / 4, y + s / 4, s / 2)] if k % 3 == 0 else [])])
    shapes += [[[(3, 3)]], [[(1, 1), (4, 1), (4, 4)]]]
    rings = [ring for shape in shapes for ring in shape]
    xs, ys = (np.array([float(v[i]) for ring in rings for v in ring]) for i in (0, 1))
    edges, starts = all_edges(xs, ys, np.array([len(r) for r in rings]), np.array([len(s) for s in shapes]))
    a, b = (i.ravel() for i in np.indices((len(shapes), len(shapes))))
    singly = [_edges(*shape) for shape in shapes]
    want = [interiors_overlap(singly[i], singly[j]) for i, j in zip(a, b)]
    assert pairs_overlap(edges, starts, a, b).tolist() == want


def test_a_pile_of_features_is_linked_with_few_pair_tests(monkeypatch):
    from landledger.plans import overlaps as O

    n, tested = 2_000, []
    monkeypatch.setattr(O, "pairs_overlap", lambda e, s, a, b: tested.append(len(a)) or pairs_overlap(e, s, a, b))
    rows = []
    for k in range(n):
        ring = np.array(_square(100 + k / n, 100 + (k * 7 % n) / n, 50.0))
        rows.append(("A", 0, 0, 0, 0, 0, 0, 0, 1000.0, k + 1, *ring.min(axis=0), *ring.max(axis=0), ring[:, 0], ring[:, 1], np.array([5])))
    columns = [*O.GROUP_KEYS, "side", "cell_size", "row_id", "xmin", "ymin", "xmax", "ymax", "xs", "ys", "ring_sizes"]
    links = pd.concat(O.link_sorted_partition(iter([pd.DataFrame(rows, columns=columns)])))
    assert sorted(links["src"]) == list(range(2, n + 1)) and set(links["dst"]) == {1}
    assert sum(tested) < 5 * n
