"""Geometry as Column expressions over the shape struct.

A shape is ``struct<kind, parts: array<array<array<struct<x, y>>>>>``: parts, rings,
vertices.  The first ring of a part is its outline and later rings are holes; a point is
one part with one ring of one vertex.  Every function here maps the nested arrays with
``transform``/``aggregate`` inside the row, so nothing is exploded and nothing shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

VertexFn = Callable[[Column], Column]


@dataclass(frozen=True)
class TransverseMercator:
    """A Transverse Mercator system: ellipsoid, central meridian, scale and false origin."""

    name: str
    a: float
    inv_f: float
    lon0_deg: float
    k0: float
    false_easting: float
    false_northing: float = 0.0
    lat0_deg: float = 0.0

    @property
    def es(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    def same_projection(self, other: "TransverseMercator") -> bool:
        """True when the two systems differ at most in their false origin."""
        return (self.a, self.inv_f, self.lon0_deg, self.k0, self.lat0_deg) == (
            other.a, other.inv_f, other.lon0_deg, other.k0, other.lat0_deg
        )


# ED50 Transverse Mercator, central meridian 36 E, International 1924 ellipsoid, in its two
# false eastings: the source system of the map layers and the target system.
ED50_TM36_SOURCE = TransverseMercator("ED50 / TM36 (FE 12500000)", 6378388.0, 297.0, 36.0, 1.0, 12_500_000.0)
ED50_TM36 = TransverseMercator("ED50 / TM36", 6378388.0, 297.0, 36.0, 1.0, 500_000.0)

# WGS84 ellipsoid and the ED50 to WGS84 geocentric translation in metres.
WGS84_A, WGS84_INV_F = 6378137.0, 298.257223563
ED50_TO_WGS84 = (-87.0, -98.0, -121.0)


def map_parts(parts: Column, *fns: VertexFn) -> Column:
    """Apply the vertex functions in turn to every vertex of a parts array.

    Each stage reads the previous stage's array once, so the expression grows linearly
    with the number of stages.
    """
    for fn in fns:
        parts = F.transform(parts, _per_part(fn))
    return parts


def _per_part(fn: VertexFn):
    return lambda part: F.transform(part, lambda ring: F.transform(ring, fn))


def map_vertices(shape: Column, *fns: VertexFn) -> Column:
    """Apply ``fns`` in turn to every vertex of every ring of every part; null stays null."""
    return F.when(shape.isNull(), F.lit(None)).otherwise(
        F.struct(shape["kind"].alias("kind"), map_parts(shape["parts"], *fns).alias("parts"))
    )


def _xy(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def shift(shape: Column, dx: float, dy: float) -> Column:
    """Move every vertex by (dx, dy)."""
    return map_vertices(shape, lambda v: _xy(v["x"] + F.lit(dx), v["y"] + F.lit(dy)))


def reproject(shape: Column, src: TransverseMercator, dst: TransverseMercator) -> Column:
    """Reproject between two Transverse Mercator systems.

    When they differ only in false origin the move is the exact shift; otherwise each
    vertex goes through geographic coordinates on the shared ellipsoid.
    """
    if src.same_projection(dst):
        return shift(shape, dst.false_easting - src.false_easting, dst.false_northing - src.false_northing)
    return map_vertices(shape, *tm_inverse_stages(src), *tm_forward_stages(dst))


def tm_to_geographic(shape: Column, tm: TransverseMercator) -> Column:
    """Inverse Transverse Mercator: x = longitude, y = latitude in radians."""
    return map_vertices(shape, *tm_inverse_stages(tm))


def tm_inverse_stages(tm: TransverseMercator) -> list[VertexFn]:
    """Inverse Transverse Mercator (Snyder 1987, eqs. 8-12 to 8-25) as staged vertex maps."""
    es = tm.es
    ep2 = es / (1 - es)
    a, k0 = tm.a, tm.k0
    e1 = (1 - math.sqrt(1 - es)) / (1 + math.sqrt(1 - es))
    m_den = a * (1 - es / 4 - 3 * es**2 / 64 - 5 * es**3 / 256)
    m0 = _meridian_arc(math.radians(tm.lat0_deg), a, es)
    c2 = 3 * e1 / 2 - 27 * e1**3 / 32
    c4 = 21 * e1**2 / 16 - 55 * e1**4 / 32
    c6 = 151 * e1**3 / 96
    c8 = 1097 * e1**4 / 512

    def stage1(v: Column) -> Column:
        mu = (F.lit(m0) + (v["y"] - F.lit(tm.false_northing)) / F.lit(k0)) / F.lit(m_den)
        phi1 = mu + F.lit(c2) * F.sin(2 * mu) + F.lit(c4) * F.sin(4 * mu) + F.lit(c6) * F.sin(6 * mu) + F.lit(c8) * F.sin(8 * mu)
        return F.struct((v["x"] - F.lit(tm.false_easting)).alias("x"), phi1.alias("phi1"))

    def stage2(v: Column) -> Column:
        phi1 = v["phi1"]
        s = F.sin(phi1)
        w = F.lit(1.0) - F.lit(es) * s * s
        n1 = F.lit(a) / F.sqrt(w)
        return F.struct(
            phi1.alias("phi1"),
            (F.tan(phi1) * F.tan(phi1)).alias("t1"),
            (F.lit(ep2) * F.cos(phi1) * F.cos(phi1)).alias("c1"),
            n1.alias("n1"),
            (F.lit(a * (1 - es)) / F.pow(w, 1.5)).alias("r1"),
            (v["x"] / (n1 * F.lit(k0))).alias("d"),
        )

    def stage3(v: Column) -> Column:
        phi1, t1, c1, n1, r1, d = (v[k] for k in ("phi1", "t1", "c1", "n1", "r1", "d"))
        d2 = d * d
        lat = phi1 - (n1 * F.tan(phi1) / r1) * (
            d2 / 2
            - (F.lit(5) + 3 * t1 + 10 * c1 - 4 * c1 * c1 - F.lit(9 * ep2)) * d2 * d2 / 24
            + (F.lit(61) + 90 * t1 + 298 * c1 + 45 * t1 * t1 - F.lit(252 * ep2) - 3 * c1 * c1) * d2 * d2 * d2 / 720
        )
        lon = F.lit(math.radians(tm.lon0_deg)) + (
            d
            - (F.lit(1) + 2 * t1 + c1) * d2 * d / 6
            + (F.lit(5) - 2 * c1 + 28 * t1 - 3 * c1 * c1 + F.lit(8 * ep2) + 24 * t1 * t1) * d2 * d2 * d / 120
        ) / F.cos(phi1)
        return _xy(lon, lat)

    return [stage1, stage2, stage3]


def _meridian_arc(phi: float, a: float, es: float) -> float:
    return a * (
        (1 - es / 4 - 3 * es**2 / 64 - 5 * es**3 / 256) * phi
        - (3 * es / 8 + 3 * es**2 / 32 + 45 * es**3 / 1024) * math.sin(2 * phi)
        + (15 * es**2 / 256 + 45 * es**3 / 1024) * math.sin(4 * phi)
        - (35 * es**3 / 3072) * math.sin(6 * phi)
    )


def geographic_to_tm(shape: Column, tm: TransverseMercator) -> Column:
    """Forward Transverse Mercator from radians."""
    return map_vertices(shape, *tm_forward_stages(tm))


def tm_forward_stages(tm: TransverseMercator) -> list[VertexFn]:
    """Forward Transverse Mercator (Snyder 1987, eqs. 8-5 to 8-10) as staged vertex maps."""
    es = tm.es
    ep2 = es / (1 - es)
    a, k0 = tm.a, tm.k0
    m0 = _meridian_arc(math.radians(tm.lat0_deg), a, es)
    k1 = 1 - es / 4 - 3 * es**2 / 64 - 5 * es**3 / 256
    k2 = 3 * es / 8 + 3 * es**2 / 32 + 45 * es**3 / 1024
    k3 = 15 * es**2 / 256 + 45 * es**3 / 1024
    k4 = 35 * es**3 / 3072

    def stage1(v: Column) -> Column:
        phi, lam = v["y"], v["x"]
        s, c = F.sin(phi), F.cos(phi)
        return F.struct(
            (F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(es) * s * s)).alias("n"),
            (F.tan(phi) * F.tan(phi)).alias("t"),
            (F.lit(ep2) * c * c).alias("c"),
            (c * (lam - F.lit(math.radians(tm.lon0_deg)))).alias("aa"),
            (F.lit(a) * (F.lit(k1) * phi - F.lit(k2) * F.sin(2 * phi) + F.lit(k3) * F.sin(4 * phi) - F.lit(k4) * F.sin(6 * phi))).alias("m"),
            F.tan(phi).alias("tanphi"),
        )

    def stage2(v: Column) -> Column:
        n, t, c, aa, m, tanphi = (v[k] for k in ("n", "t", "c", "aa", "m", "tanphi"))
        a2 = aa * aa
        x = F.lit(k0) * n * (
            aa + (F.lit(1) - t + c) * a2 * aa / 6 + (F.lit(5) - 18 * t + t * t + 72 * c - F.lit(58 * ep2)) * a2 * a2 * aa / 120
        )
        y = F.lit(k0) * (
            m - F.lit(m0) + n * tanphi * (
                a2 / 2 + (F.lit(5) - t + 9 * c + 4 * c * c) * a2 * a2 / 24
                + (F.lit(61) - 58 * t + t * t + 600 * c - F.lit(330 * ep2)) * a2 * a2 * a2 / 720
            )
        )
        return _xy(x + F.lit(tm.false_easting), y + F.lit(tm.false_northing))

    return [stage1, stage2]


def geographic_datum_shift(shape: Column, *args, **kwargs) -> Column:
    """Geocentric translation between datums, radians in and out, ellipsoidal height 0."""
    return map_vertices(shape, *datum_shift_stages(*args, **kwargs))


def datum_shift_stages(
    src_a: float,
    src_inv_f: float,
    dst_a: float,
    dst_inv_f: float,
    translation: tuple[float, float, float],
    iterations: int = 4,
) -> list[VertexFn]:
    """Geocentric translation as staged vertex maps (ECEF, shift, iterated latitude)."""
    f1 = 1 / src_inv_f
    es1 = 2 * f1 - f1 * f1
    f2 = 1 / dst_inv_f
    es2 = 2 * f2 - f2 * f2
    dx, dy, dz = translation

    def to_ecef(v: Column) -> Column:
        lat, lon = v["y"], v["x"]
        n = F.lit(src_a) / F.sqrt(F.lit(1.0) - F.lit(es1) * F.sin(lat) * F.sin(lat))
        return F.struct(
            (n * F.cos(lat) * F.cos(lon) + F.lit(dx)).alias("X"),
            (n * F.cos(lat) * F.sin(lon) + F.lit(dy)).alias("Y"),
            (n * F.lit(1 - es1) * F.sin(lat) + F.lit(dz)).alias("Z"),
        )

    def start(v: Column) -> Column:
        p = F.sqrt(v["X"] * v["X"] + v["Y"] * v["Y"])
        return F.struct(
            p.alias("p"), v["Z"].alias("Z"), F.atan2(v["Y"], v["X"]).alias("lon"),
            F.atan2(v["Z"], p * F.lit(1 - es2)).alias("lat"),
        )

    def refine(v: Column) -> Column:
        lat = v["lat"]
        n = F.lit(dst_a) / F.sqrt(F.lit(1.0) - F.lit(es2) * F.sin(lat) * F.sin(lat))
        h = v["p"] / F.cos(lat) - n
        new_lat = F.atan2(v["Z"], v["p"] * (F.lit(1.0) - F.lit(es2) * n / (n + h)))
        return F.struct(v["p"].alias("p"), v["Z"].alias("Z"), v["lon"].alias("lon"), new_lat.alias("lat"))

    return [to_ecef, start, *([refine] * iterations), lambda v: _xy(v["lon"], v["lat"])]


def to_lon_lat(
    shape: Column,
    src: TransverseMercator = ED50_TM36_SOURCE,
    translation: tuple[float, float, float] = ED50_TO_WGS84,
) -> Column:
    """Projected ED50 coordinates to WGS84 longitude (x) and latitude (y) in degrees."""
    return map_vertices(
        shape,
        *tm_inverse_stages(src),
        *datum_shift_stages(src.a, src.inv_f, WGS84_A, WGS84_INV_F, translation),
        lambda v: _xy(F.degrees(v["x"]), F.degrees(v["y"])),
    )


def part_count(shape: Column) -> Column:
    return F.size(shape["parts"])


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area; the first vertex is subtracted first to keep precision."""
    first = F.try_element_at(ring, F.lit(1))
    x0, y0 = first["x"], first["y"]
    nxt = F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(1)))
    terms = F.zip_with(
        ring, nxt, lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)
    )
    return F.when(F.size(ring) < 3, F.lit(0.0)).otherwise(F.abs(_sum(terms)) / 2)


def ring_length(ring: Column) -> Column:
    """Length of the ring's edges between consecutive vertices."""
    nxt = F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(1)))
    edges = F.zip_with(ring, nxt, lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))
    return F.when(F.size(ring) < 2, F.lit(0.0)).otherwise(_sum(edges))


def shape_area(shape: Column) -> Column:
    """Planar area: per part, outline minus holes; parts summed.  Points are 0."""
    per_part = F.transform(
        shape["parts"],
        lambda part: F.aggregate(
            F.transform(part, lambda ring, i: F.when(i == 0, ring_area(ring)).otherwise(-ring_area(ring))),
            F.lit(0.0),
            lambda acc, v: acc + v,
        ),
    )
    return F.aggregate(per_part, F.lit(0.0), lambda acc, v: acc + v)


def shape_perimeter(shape: Column) -> Column:
    """Sum of all ring lengths, holes included.  Points are 0."""
    per_part = F.transform(
        shape["parts"],
        lambda part: F.aggregate(F.transform(part, ring_length), F.lit(0.0), lambda acc, v: acc + v),
    )
    return F.aggregate(per_part, F.lit(0.0), lambda acc, v: acc + v)


def hole_count(shape: Column) -> Column:
    return F.aggregate(
        F.transform(shape["parts"], lambda part: F.greatest(F.size(part) - 1, F.lit(0))),
        F.lit(0),
        lambda acc, v: acc + v,
    )


def vertex_count(shape: Column) -> Column:
    return F.aggregate(
        F.transform(
            shape["parts"],
            lambda part: F.aggregate(F.transform(part, lambda ring: F.size(ring)), F.lit(0), lambda acc, v: acc + v),
        ),
        F.lit(0),
        lambda acc, v: acc + v,
    )


def bad_ring_count(shape: Column, min_vertices: int = 4) -> Column:
    """Rings with too few vertices or an open end, plus parts with no ring."""

    def bad(ring: Column) -> Column:
        first, last = F.try_element_at(ring, F.lit(1)), F.try_element_at(ring, F.lit(-1))
        open_end = (first["x"] != last["x"]) | (first["y"] != last["y"])
        return F.when((F.size(ring) < min_vertices) | F.coalesce(open_end, F.lit(True)), 1).otherwise(0)

    per_part = F.transform(
        shape["parts"],
        lambda part: F.when(F.size(part) == 0, F.lit(1)).otherwise(
            F.aggregate(F.transform(part, bad), F.lit(0), lambda acc, v: acc + v)
        ),
    )
    return F.aggregate(per_part, F.lit(0), lambda acc, v: acc + v)
