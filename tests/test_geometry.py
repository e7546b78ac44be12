import math
import tempfile

import pytest
from pyspark.sql import functions as F

from landledger.functions import geometry as G
from landledger.plans import geometry as P
from landledger.sources.tables import SHAPE, read_table
from tests.oracle import assert_same_rows

POLYGON_SQL = """
SELECT row_id, layer, CASE WHEN shape IS NULL THEN NULL ELSE
  {'kind': shape.kind, 'parts': list_transform(shape.parts, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {'x': v.x - 12000000, 'y': v.y})))}
  END AS shape
FROM layer_features WHERE shape IS NULL OR shape.kind IS NULL OR shape.kind <> 'point'
"""

RESTORE_SQL = """
WITH b AS (SELECT global_id_backup, arg_max_null(shape, row_id) AS s FROM feature_backup GROUP BY 1)
SELECT row_id, global_id, CASE WHEN b.global_id_backup IS NULL THEN shape ELSE b.s END AS shape,
       b.global_id_backup IS NOT NULL AS restored
FROM layer_features f LEFT JOIN b ON b.global_id_backup = f.global_id
"""

CASES = {
    "points": (P.reproject_point_features_job, P.REPROJECT_POINT_FEATURES_SQL),
    "multipart": (P.multipart_features_job, P.MULTIPART_FEATURES_SQL),
    "stats": (P.layer_geometry_stats_job, P.LAYER_GEOMETRY_STATS_SQL),
    "coverage": (P.backup_coverage_job, P.BACKUP_COVERAGE_SQL),
    "rings": (P.ring_validation_job, P.RING_VALIDATION_SQL),
}


def _plain(shape):
    if shape is None:
        return None
    return (shape["kind"], [[[(v["x"], v["y"]) for v in r] for r in p] for p in shape["parts"]])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_geometry_queries_match_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_polygon_reprojection_keeps_structure(spark, request, folder):
    from tests.oracle import duck_rows

    d = request.getfixturevalue(folder)
    got = {r["row_id"]: (r["layer"], _plain(r["shape"])) for r in P.reproject_polygon_features_job(spark, d).collect()}
    _, rows = duck_rows(d, POLYGON_SQL)
    want = {r[0]: (r[1], None if r[2] is None else (r[2]["kind"], [[[(v["x"], v["y"]) for v in ring] for ring in p] for p in r[2]["parts"]])) for r in rows}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restore_from_backup(spark, request, folder):
    from tests.oracle import duck_rows

    d = request.getfixturevalue(folder)
    got = {r["row_id"]: (_plain(r["shape"]), r["restored"]) for r in P.geometry_restore_from_backup_job(spark, d).collect()}
    _, rows = duck_rows(d, RESTORE_SQL)
    want = {r[0]: (None if r[2] is None else (r[2]["kind"], [[[(v["x"], v["y"]) for v in ring] for ring in p] for p in r[2]["parts"]]), r[3]) for r in rows}
    assert got == want


def _shape_df(spark, shapes):
    rows = [(i + 1, s) for i, s in enumerate(shapes)]
    return spark.createDataFrame(rows, f"row_id long, shape {SHAPE.simpleString()}")


def _square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def _poly(*parts):
    return {"kind": "polygon", "parts": [[[{"x": float(a), "y": float(b)} for a, b in ring] for ring in part] for part in parts]}


def test_restore_golden_cases(spark):
    # made-up features and backups for the test
    features = spark.createDataFrame(
        [(1, "a", _poly([_square(0, 0, 1)])), (2, "b", _poly([_square(0, 0, 2)])), (3, "c", _poly([_square(0, 0, 3)]))],
        f"row_id long, global_id string, shape {SHAPE.simpleString()}",
    )
    backup = spark.createDataFrame(
        [(1, "a", _poly([_square(5, 5, 1)])), (2, "a", _poly([_square(6, 6, 1)])), (3, "b", None), (4, "z", _poly([_square(9, 9, 9)]))],
        f"row_id long, global_id_backup string, shape {SHAPE.simpleString()}",
    )
    out = {r.global_id: (r.shape, r.restored) for r in P.geometry_restore_from_backup(features, backup).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["a"][0]["parts"][0][0][0]["x"] == 6 and out["a"][1]
    assert out["b"] == (None, True)
    assert out["c"][0]["parts"][0][0][0]["x"] == 0 and not out["c"][1]


def test_area_and_perimeter_brute_force(spark):
    hole = [(2.5, 2.5), (7.5, 2.5), (7.5, 7.5), (2.5, 7.5), (2.5, 2.5)]
    shapes = [
        _poly([_square(0, 0, 10), hole], [_square(110, 0, 10)]),
        {"kind": "point", "parts": [[[{"x": 3.0, "y": 4.0}]]]},
        None,
        _poly([_square(12510000.25, 4060000.5, 7)]),
    ]
    out = {r.row_id: (r.area, r.perimeter) for r in P.feature_area_perimeter(_shape_df(spark, shapes)).collect()}
    assert out[1][0] == pytest.approx(100 - 25 + 100)
    assert out[1][1] == pytest.approx(40 + 20 + 40)
    assert out[2] == (0.0, 0.0)
    assert out[3] == (None, None)
    assert out[4][0] == pytest.approx(49, rel=1e-9)
    assert out[4][1] == pytest.approx(28, rel=1e-9)


def test_area_is_invariant_under_shift(spark, sf001):
    f = read_table(spark, sf001, "layer_features", columns=["shape"])
    before = P.feature_area_perimeter(f)
    after = P.feature_area_perimeter(P.reprojected(f))
    joined = before.alias("b").join(after.alias("a"), "row_id").select(
        F.max(F.abs(F.col("b.area") - F.col("a.area"))).alias("da"),
        F.max(F.abs(F.col("b.perimeter") - F.col("a.perimeter"))).alias("dp"),
    ).first()
    assert joined.da < 1e-3 and joined.dp < 1e-6


def test_sample_point_shift(spark):
    df = _shape_df(spark, [{"kind": "point", "parts": [[[{"x": 12519133.878038634, "y": 4066382.0430306355}]]]}])
    v = P.reprojected(df).first().shape["parts"][0][0][0]
    assert abs(v["x"] - 519133.878038634) < 1e-6 and abs(v["y"] - 4066382.0430306355) < 1e-9


def _kruger_inverse(x, y, a=6378388.0, inv_f=297.0, lon0=36.0, k0=1.0, fe=12_500_000.0):
    """Independent inverse Transverse Mercator by the Krüger n-series (Karney 2011)."""
    f = 1 / inv_f
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    beta = [n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360, n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440, 17 * n**3 / 480 - 37 * n**4 / 840, 4397 * n**4 / 161280]
    xi = y / (k0 * big_a)
    eta = (x - fe) / (k0 * big_a)
    xi1 = xi - sum(b * math.sin(2 * (j + 1) * xi) * math.cosh(2 * (j + 1) * eta) for j, b in enumerate(beta))
    eta1 = eta - sum(b * math.cos(2 * (j + 1) * xi) * math.sinh(2 * (j + 1) * eta) for j, b in enumerate(beta))
    chi = math.asin(math.sin(xi1) / math.cosh(eta1))
    lam = math.atan2(math.sinh(eta1), math.cos(xi1))
    e = math.sqrt(2 * f - f * f)
    phi = chi
    for _ in range(30):
        phi = 2 * math.atan(math.tan(math.pi / 4 + chi / 2) * ((1 + e * math.sin(phi)) / (1 - e * math.sin(phi))) ** (e / 2)) - math.pi / 2
    return phi, math.radians(lon0) + lam


def _to_wgs84(phi, lam):
    a1, f1 = 6378388.0, 1 / 297.0
    es1 = 2 * f1 - f1 * f1
    n = a1 / math.sqrt(1 - es1 * math.sin(phi) ** 2)
    X = n * math.cos(phi) * math.cos(lam) - 87
    Y = n * math.cos(phi) * math.sin(lam) - 98
    Z = n * (1 - es1) * math.sin(phi) - 121
    a2, f2 = 6378137.0, 1 / 298.257223563
    es2 = 2 * f2 - f2 * f2
    p = math.hypot(X, Y)
    lat = math.atan2(Z, p * (1 - es2))
    for _ in range(20):
        nn = a2 / math.sqrt(1 - es2 * math.sin(lat) ** 2)
        h = p / math.cos(lat) - nn
        lat = math.atan2(Z, p * (1 - es2 * nn / (nn + h)))
    return math.degrees(math.atan2(Y, X)), math.degrees(lat)


def test_lon_lat_against_independent_series(spark, sf001):
    f = read_table(spark, sf001, "layer_features", columns=["shape"]).where("shape is not null")
    src = {r.row_id: r.shape for r in f.collect()}
    got = {r.row_id: r.shape for r in P.features_to_lon_lat(f).collect()}
    worst = 0.0
    for rid, shape in src.items():
        for part, gpart in zip(shape["parts"], got[rid]["parts"]):
            for ring, gring in zip(part, gpart):
                assert len(ring) == len(gring)
                for v, g in zip(ring, gring):
                    lon, lat = _to_wgs84(*_kruger_inverse(v["x"], v["y"]))
                    worst = max(worst, abs(lon - g["x"]), abs(lat - g["y"]))
    assert worst < 1e-7, worst


def test_tm_round_trip(spark, sf001):
    f = read_table(spark, sf001, "layer_features", columns=["shape"]).where("shape is not null")
    back = f.select("row_id", G.geographic_to_tm(G.tm_to_geographic(F.col("shape"), G.ED50_TM36_SOURCE), G.ED50_TM36_SOURCE).alias("s"))
    src = {r.row_id: r.shape for r in f.collect()}
    for r in back.collect():
        for part, bpart in zip(src[r.row_id]["parts"], r.s["parts"]):
            for ring, bring in zip(part, bpart):
                for v, b in zip(ring, bring):
                    assert abs(v["x"] - b["x"]) < 1e-3 and abs(v["y"] - b["y"]) < 1e-3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layer_migration(spark, request, folder):
    d = request.getfixturevalue(folder)
    features, backup = read_table(spark, d, "layer_features"), read_table(spark, d, "feature_backup")
    out = tempfile.mkdtemp(prefix="migration-", dir="/tmp")
    got = {r.row_id: r for r in P.migrate_layers(features, backup, out).collect()}
    latest = {}
    for b in backup.orderBy("row_id").collect():
        latest[b.global_id_backup] = b.shape
    rows = features.collect()
    assert len(got) == len(rows)
    for f in rows:
        new = got[f.row_id]
        assert (new.global_id, new.layer) == (f.global_id, f.layer)
        assert new.origin == ("backup" if f.global_id in latest else "moved")
        if f.global_id in latest:
            assert new.shape == latest[f.global_id]
        elif f.shape is None or f.shape.parts is None:
            assert new.shape == f.shape
        else:
            assert new.shape.kind == f.shape.kind
            moved = [[[(v.x - 12_000_000, v.y) for v in ring] for ring in part] for part in f.shape.parts]
            assert [[[(v.x, v.y) for v in ring] for ring in part] for part in new.shape.parts] == moved
        bad = 0
        if new.shape is not None and new.shape.kind == "polygon":
            for part in new.shape.parts or []:
                bad += sum(len(ring) < 4 or ring[0] != ring[-1] for ring in part) if part else 1
        assert new.bad_rings == bad
    report = {r["category"]: r["count"] for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["features_restored"] == sum(r.origin == "backup" for r in got.values())
    assert spark.read.parquet(f"{out}/bad_rings").count() == sum(r.bad_rings > 0 for r in got.values())
