"""Shared areas of buildings and parcels against hand-worked shapes and fine grid sampling."""

import numpy as np
import pytest

from landledger.plans import overlays
from landledger.plans.overlays import BUILDINGS, PARCELS, building_parcel_overlay

SCHEMA = "row_id long, layer string, shape struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def box(x, y, width, height, clockwise=False, closed=True):
    ring = [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]
    ring = ring[::-1] if clockwise else ring
    return ring + ring[:1] if closed else ring


def polygon(*parts):
    return ("polygon", [[[(float(x), float(y)) for x, y in ring] for ring in part] for part in parts])


def overlay(spark, buildings, parcels, **options):
    rows = [(i, BUILDINGS, shape) for i, shape in enumerate(buildings)] + [(1000 + i, PARCELS, shape) for i, shape in enumerate(parcels)]
    found = building_parcel_overlay(spark.createDataFrame(rows, SCHEMA), **options).collect()
    areas = {(r.building_row_id, r.parcel_row_id): (r.shared_area, r.building_area) for r in found}
    assert len(areas) == len(found)
    return areas


def test_hand_worked_shapes(spark):
    buildings = [
        polygon([box(0, 0, 10, 10)]),
        polygon([box(5, 5, 10, 10, clockwise=True, closed=False), box(7, 7, 2, 2)]),
        polygon([box(30, 0, 4, 4)], [box(32, 0, 4, 4, clockwise=True)]),  # parts share 8
        polygon([box(100, 100, 5, 5)]),
        polygon([box(60, 0, 1, 1)]),
        None,
        ("point", [[[(1.0, 1.0)]]]),
        ("polygon", None),
        polygon([box(0, 0, 8, 0)]),
    ]
    parcels = [
        polygon([box(0, 0, 20, 20), box(1, 1, 4, 4)]),
        polygon([box(33, 1, 100, 2)]),
        polygon([box(59.95, 0, 0.1, 1)]),  # shares 0.05 with the fifth building
        polygon([box(10, 0, 1, 10)]),  # touches the first building
        None,
        polygon([box(0, 0, 20, 20), box(1, 1, 4, 4)]),
    ]
    expected = {
        (0, 1000): (84, 100), (0, 1005): (84, 100),
        (1, 1000): (96, 96), (1, 1005): (96, 96), (1, 1003): (5, 96),
        (2, 1001): (6, 24),
        (3, None): (0, 25), (4, None): (0, 1), (7, None): (0, 0), (8, None): (0, 0),
    }
    got = overlay(spark, buildings, parcels)
    assert got.keys() == expected.keys()
    for pair, areas in expected.items():
        assert got[pair] == pytest.approx(areas, abs=1e-9), pair


def stars(rng, n, spread, size):
    """Star-shaped polygons with many corners, half of them with a hole, some of two parts; far from the origin, as on maps."""
    made = []
    for _ in range(n):
        parts = []
        for _ in range(rng.integers(1, 3)):
            corners = rng.integers(3, 12)
            angle = np.sort(rng.uniform(0, 2 * np.pi, corners))
            centre, reach = rng.uniform(0, spread, 2) + [500_000, 4_000_000], rng.uniform(0.3, 1, corners) * size
            ring = np.column_stack([np.cos(angle), np.sin(angle)]) * reach[:, None]
            rings = [ring + centre] + ([ring * 0.3 + centre] if rng.random() < 0.5 else [])
            parts.append([[tuple(map(float, v)) for v in r[:: rng.choice([1, -1])]] for r in rings])
        made.append(("polygon", parts))
    return made


def covers(shape, x, y):
    def inside(ring):
        odd = np.zeros(x.shape, dtype=bool)
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
            if ay != by:
                odd ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) / (by - ay) * (bx - ax))
        return odd

    return np.any([inside(part[0]) & ~np.any([inside(hole) for hole in part[1:]] or [np.zeros_like(x, dtype=bool)], axis=0) for part in shape[1]], axis=0)


@pytest.mark.parametrize("max_cell_rows", [3, 2_000])
def test_areas_match_fine_sampling(spark, max_cell_rows):
    rng = np.random.default_rng(4)
    buildings, parcels = stars(rng, 25, 60, 8), stars(rng, 20, 60, 25)
    got = overlay(spark, buildings, parcels, max_cell_rows=max_cell_rows)
    step = 0.05
    x, y = np.meshgrid(np.arange(-30, 90, step) + 500_000, np.arange(-30, 90, step) + 4_000_000)
    land = [covers(p, x, y) for p in parcels]
    for b, building in enumerate(buildings):
        ground = covers(building, x, y)
        for p, covered in enumerate(land):
            sampled = (ground & covered).sum() * step**2
            shared, area = got.get((b, 1000 + p), (0, None))
            assert shared == pytest.approx(sampled, abs=0.6), (b, p)
            assert area is None or area == pytest.approx(ground.sum() * step**2, abs=0.6)


def test_no_parcels_and_no_features(spark):
    assert overlay(spark, [polygon([box(0, 0, 2, 2)])], []) == {(0, None): (0, 4)}
    assert overlay(spark, [], []) == {}


def test_given_features(spark, sf001):
    found = overlays.building_parcel_overlay_job(spark, sf001).collect()
    assert found and all(0 <= r.shared_area <= r.building_area for r in found)
