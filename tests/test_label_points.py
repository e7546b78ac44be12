"""Label points against hand-worked shapes and a fine grid."""

import numpy as np
import pytest

from landledger.functions.inner_points import distances
from landledger.functions.overlap import ring_edges
from landledger.plans.label_points import feature_label_points, feature_label_points_job
from landledger.sources.tables import read_table
from tests.test_overlays import box, covers, polygon, stars

SCHEMA = "row_id long, shape struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def points(spark, shapes):
    return {r.row_id: (r.x, r.y, r.clearance) for r in feature_label_points(spark.createDataFrame(list(enumerate(shapes)), SCHEMA)).collect()}


def test_hand_worked_shapes(spark):
    clearances = [
        (polygon([box(0, 0, 10, 4)]), 2),
        (polygon([box(0, 0, 10, 4, clockwise=True, closed=False)]), 2),
        (polygon([box(0, 0, 2, 2)], [box(50, 0, 8, 8)]), 4),
        (polygon([box(0, 0, 30, 10), box(10, 0, 20, 10)]), 5),
        (polygon([box(500_000, 4_000_000, 3_000, 0.5)]), 0.25),
        (polygon([[(0, 0), (1_000, 1_000), (1_000, 1_001), (0, 1)]]), 0.5 / np.sqrt(2)),
        (("point", [[[(3.0, 4.0)]]]), 0),
        (None, None), (polygon(), None), (polygon([box(0, 0, 5, 0)]), None), (polygon([[(0, 0), (5, 5), (0, 0)]]), None), (("polygon", None), None),
        (polygon([box(0, 0, 7, 7), box(0, 0, 7, 7)]), None),
    ]
    got = points(spark, [shape for shape, _ in clearances])
    for i, (_, best) in enumerate(clearances):
        assert got[i][2] == (best and pytest.approx(best, rel=0.01)), i
    assert got[6][:2] == (3, 4) and got[7] == (None, None, None)
    assert 50 < got[2][0] < 58


def test_no_grid_point_is_farther_inside(spark):
    rng = np.random.default_rng(6)
    shapes = stars(rng, 40, 30, 12)
    got = points(spark, shapes)
    for i, shape in enumerate(shapes):
        x, y, clearance = got[i]
        best, own = 0, 0
        for part in shape[1]:
            edges = np.concatenate([ring_edges(*np.array(ring).T, [len(ring)]) for ring in part])
            low, high = edges[:, :2].min(axis=0), edges[:, :2].max(axis=0)
            gx, gy = (g.ravel() for g in np.meshgrid(*np.linspace(low, high, 150).T))
            within = covers(("polygon", [part]), gx, gy)
            best = max(best, distances(gx[within], gy[within], edges).max(initial=0))
            if covers(("polygon", [part]), np.array([x]), np.array([y]))[0]:
                own = max(own, distances(np.array([x]), np.array([y]), edges)[0])
        assert clearance == pytest.approx(own, rel=1e-6) and clearance >= 0.99 * best, i


def test_every_given_feature_has_a_row(spark, sf0001):
    found = feature_label_points_job(spark, sf0001)
    assert found.count() == read_table(spark, sf0001, "layer_features").count()
    assert found.where("clearance < 0").count() == 0
