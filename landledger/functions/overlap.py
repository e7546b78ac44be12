"""Exact test of whether two polygon shapes share interior area (not just a boundary).

A shape arrives flattened, as Spark hands it to a pandas task: every vertex's x and y over
all rings of all parts, and each ring's vertex count.  Holes and parts are told apart by
the even-odd rule, so no ring orientation is assumed.  Open rings are closed.

Two shapes share interior area when (a) an edge of one properly crosses an edge of the
other, or else (b) some piece of one boundary has the other shape's interior on its own
interior side.  For (b) every edge is cut where vertices of the other shape touch it; on
each piece the boundaries neither cross nor touch, so one point just off the piece's middle
on the inner side decides for the whole piece.  Touching at a vertex or along an edge is
therefore not an overlap, and identical shapes are.
"""

from __future__ import annotations

import numpy as np

# Relative tolerance for collinearity, and the relative offset of the probe points.
COLLINEAR_EPS = 1e-12
PROBE_OFFSET = 1e-7
# Largest pairwise matrix (rows × columns) built at once, so large outlines stay in bounds.
MAX_CELLS = 1 << 20


def _blocks(n_rows: int, n_cols: int):
    step = max(1, MAX_CELLS // max(1, n_cols))
    for start in range(0, n_rows, step):
        yield slice(start, min(n_rows, start + step))


def ring_edges(xs: np.ndarray, ys: np.ndarray, ring_sizes: np.ndarray) -> np.ndarray:
    """Edges ``(x0, y0, x1, y1)`` of all rings; each ring is closed, zero-length edges dropped."""
    out = []
    start = 0
    for size in ring_sizes:
        size = int(size)
        if size >= 2:
            rx = np.asarray(xs[start:start + size], dtype=float)
            ry = np.asarray(ys[start:start + size], dtype=float)
            if rx[0] != rx[-1] or ry[0] != ry[-1]:
                rx, ry = np.append(rx, rx[0]), np.append(ry, ry[0])
            out.append(np.column_stack([rx[:-1], ry[:-1], rx[1:], ry[1:]]))
        start += size
    if not out:
        return np.zeros((0, 4))
    edges = np.vstack(out)
    keep = (edges[:, 0] != edges[:, 2]) | (edges[:, 1] != edges[:, 3])
    return edges[keep]


def inside(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd point in polygon over all rings (half-open crossing rule)."""
    if len(edges) == 0 or len(px) == 0:
        return np.zeros(len(px), dtype=bool)
    return np.concatenate([_inside_block(px[b], py[b], edges) for b in _blocks(len(px), len(edges))])


def _inside_block(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    x0, y0, x1, y1 = (edges[:, i][None, :] for i in range(4))
    px, py = px[:, None], py[:, None]
    straddles = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        x_at = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    crossings = straddles & (px < x_at)
    return (crossings.sum(axis=1) % 2) == 1


def _cross(ax, ay, bx, by):
    return ax * by - ay * bx


def _proper_crossing(ea: np.ndarray, eb: np.ndarray) -> bool:
    return any(_proper_crossing_block(ea[b], eb) for b in _blocks(len(ea), len(eb)))


def _proper_crossing_block(ea: np.ndarray, eb: np.ndarray) -> bool:
    ax0, ay0, ax1, ay1 = (ea[:, i][:, None] for i in range(4))
    bx0, by0, bx1, by1 = (eb[:, i][None, :] for i in range(4))
    adx, ady, bdx, bdy = ax1 - ax0, ay1 - ay0, bx1 - bx0, by1 - by0
    alen, blen = np.hypot(adx, ady), np.hypot(bdx, bdy)
    tol = COLLINEAR_EPS * alen * blen
    d1 = _cross(adx, ady, bx0 - ax0, by0 - ay0)
    d2 = _cross(adx, ady, bx1 - ax0, by1 - ay0)
    d3 = _cross(bdx, bdy, ax0 - bx0, ay0 - by0)
    d4 = _cross(bdx, bdy, ax1 - bx0, ay1 - by0)
    a_splits_b = ((d1 > tol) & (d2 < -tol)) | ((d1 < -tol) & (d2 > tol))
    b_splits_a = ((d3 > tol) & (d4 < -tol)) | ((d3 < -tol) & (d4 > tol))
    return bool(np.any(a_splits_b & b_splits_a))


def _probes(edges: np.ndarray, other_vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probe points on both sides of the middle of every boundary piece of ``edges``."""
    pieces = [_probes_block(edges[b], other_vertices) for b in _blocks(len(edges), len(other_vertices))]
    return np.concatenate([p[0] for p in pieces]), np.concatenate([p[1] for p in pieces])


def _probes_block(edges: np.ndarray, other_vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x0, y0, x1, y1 = (edges[:, i] for i in range(4))
    dx, dy = x1 - x0, y1 - y0
    length2 = dx * dx + dy * dy
    vx, vy = other_vertices[:, 0][None, :], other_vertices[:, 1][None, :]
    rel_x, rel_y = vx - x0[:, None], vy - y0[:, None]
    t = (rel_x * dx[:, None] + rel_y * dy[:, None]) / length2[:, None]
    on_line = np.abs(_cross(dx[:, None], dy[:, None], rel_x, rel_y)) <= COLLINEAR_EPS * length2[:, None] * 4
    cuts = on_line & (t > 0) & (t < 1)
    mids_t, owner = [], []
    for i in range(len(edges)):
        ts = np.unique(np.concatenate([[0.0, 1.0], t[i][cuts[i]]]))
        mids_t.append((ts[:-1] + ts[1:]) / 2)
        owner.append(np.full(len(ts) - 1, i))
    mt, ow = np.concatenate(mids_t), np.concatenate(owner)
    length = np.sqrt(length2[ow])
    mx, my = x0[ow] + mt * dx[ow], y0[ow] + mt * dy[ow]
    nx, ny = -dy[ow] / length, dx[ow] / length
    off = PROBE_OFFSET * length
    px = np.concatenate([mx + off * nx, mx - off * nx])
    py = np.concatenate([my + off * ny, my - off * ny])
    return px, py


def _near(edges: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The edges whose bounding box meets the other shape's bounding box."""
    xmin, xmax = other[:, [0, 2]].min(), other[:, [0, 2]].max()
    ymin, ymax = other[:, [1, 3]].min(), other[:, [1, 3]].max()
    ex0, ex1 = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    ey0, ey1 = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    return edges[(ex1 >= xmin) & (ex0 <= xmax) & (ey1 >= ymin) & (ey0 <= ymax)]


def _one_way(ea: np.ndarray, eb: np.ndarray) -> bool:
    """Is the other shape's interior on the inner side of some piece of ``ea``'s boundary?

    Only edges meeting the other shape's bounding box can border its interior, so only
    they get probes; the inner side is still decided against the whole of ``ea``.
    """
    near = _near(ea, eb)
    if len(near) == 0:
        return False
    vertices_b = np.vstack([eb[:, :2], eb[:, 2:]])
    px, py = _probes(near, vertices_b)
    in_a = inside(px, py, ea)
    if not in_a.any():
        return False
    return bool(inside(px[in_a], py[in_a], eb).any())


def interiors_overlap(ea: np.ndarray, eb: np.ndarray) -> bool:
    """True when the shapes with edge arrays ``ea`` and ``eb`` share interior area."""
    if len(ea) < 3 or len(eb) < 3:
        return False
    ox = min(ea[:, [0, 2]].min(), eb[:, [0, 2]].min())
    oy = min(ea[:, [1, 3]].min(), eb[:, [1, 3]].min())
    shift = np.array([ox, oy, ox, oy])
    a, b = ea - shift, eb - shift
    near_a, near_b = _near(a, b), _near(b, a)
    if len(near_a) and len(near_b) and _proper_crossing(near_a, near_b):
        return True
    return _one_way(a, b) or _one_way(b, a)


def all_edges(xs: np.ndarray, ys: np.ndarray, ring_sizes: np.ndarray, rings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ring_edges`` of many shapes at once: their edges one after another, and where each shape's begin.

    ``ring_sizes`` are those of all shapes in turn; ``rings`` is each shape's number of rings.
    """
    ring_sizes = ring_sizes.astype(np.int64)
    ends = np.cumsum(ring_sizes)
    following = np.arange(1, len(xs) + 1)
    filled = ring_sizes > 0
    following[ends[filled] - 1] = (ends - ring_sizes)[filled]
    edges = np.column_stack([xs, ys, xs[following], ys[following]])
    keep = (edges[:, 0] != edges[:, 2]) | (edges[:, 1] != edges[:, 3])
    shape = np.repeat(np.repeat(np.arange(len(rings)), rings), ring_sizes)[keep]
    return edges[keep], np.searchsorted(shape, np.arange(len(rings) + 1))


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range of ``count`` numbers from ``first``: its index and number, range after range."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def pairs_overlap(edges: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``interiors_overlap`` of many pairs of shapes, given by their indices in ``all_edges``.

    Outlines that touch without crossing are left to ``interiors_overlap``; the other pairs
    are decided together by the same rules.
    """
    sizes = np.diff(starts)
    work = np.cumsum((sizes[a] + sizes[b]) ** 2)
    out = np.zeros(len(a), dtype=bool)
    begin = 0
    while begin < len(a):
        end = max(begin + 1, int(np.searchsorted(work, (work[begin - 1] if begin else 0) + MAX_CELLS, "right")))
        if end == begin + 1:
            i, j = a[begin], b[begin]
            out[begin] = interiors_overlap(edges[starts[i]:starts[i + 1]], edges[starts[j]:starts[j + 1]])
        else:
            out[begin:end] = _pairs_block(edges, starts, sizes, a[begin:end], b[begin:end])
        begin = end
    return out


def _pairs_block(edges, starts, sizes, a, b) -> np.ndarray:
    solid = (sizes[a] >= 3) & (sizes[b] >= 3)
    # Every edge of the first shape with every edge of the second, if their boxes meet.
    pair, ea = spread(starts[a], np.where(solid, sizes[a], 0))
    row, eb = spread(starts[b][pair], sizes[b][pair])
    pair, ea = pair[row], ea[row]
    low, high = np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])
    pad = 1e-9 * (1 + (high - low).max(axis=1, initial=0))
    meet = np.ones(len(pair), dtype=bool)
    for axis in (0, 1):
        meet &= (low[ea, axis] - pad[ea] <= high[eb, axis] + pad[eb]) & (low[eb, axis] - pad[eb] <= high[ea, axis] + pad[ea])
    pair, p, q = pair[meet], edges[ea[meet]], edges[eb[meet]]
    pdx, pdy, qdx, qdy = p[:, 2] - p[:, 0], p[:, 3] - p[:, 1], q[:, 2] - q[:, 0], q[:, 3] - q[:, 1]
    tol = COLLINEAR_EPS * np.hypot(pdx, pdy) * np.hypot(qdx, qdy)
    d1 = _cross(pdx, pdy, q[:, 0] - p[:, 0], q[:, 1] - p[:, 1])
    d2 = _cross(pdx, pdy, q[:, 2] - p[:, 0], q[:, 3] - p[:, 1])
    d3 = _cross(qdx, qdy, p[:, 0] - q[:, 0], p[:, 1] - q[:, 1])
    d4 = _cross(qdx, qdy, p[:, 2] - q[:, 0], p[:, 3] - q[:, 1])
    crossing = (np.minimum(d1, d2) < -tol) & (np.maximum(d1, d2) > tol) & (np.minimum(d3, d4) < -tol) & (np.maximum(d3, d4) > tol)
    out = np.zeros(len(a), dtype=bool)
    out[pair[crossing]] = True
    # An end that lies on the other edge, or nearly: the outlines may touch.
    near = 1e-9 * (np.hypot(pdx, pdy) + np.hypot(qdx, qdy)) ** 2
    touching = np.zeros(len(a), dtype=bool)
    touching[pair[np.minimum.reduce([np.abs(d) for d in (d1, d2, d3, d4)]) <= near]] = True
    for k in np.flatnonzero(touching & ~out):
        out[k] = interiors_overlap(edges[starts[a[k]]:starts[a[k] + 1]], edges[starts[b[k]]:starts[b[k] + 1]])
    apart = np.flatnonzero(solid & ~out & ~touching)
    for one, other in ((a, b), (b, a)):
        apart = apart[~out[apart]]
        out[apart[_any_inside(edges, starts, sizes, one[apart], other[apart])]] = True
    return out


def _any_inside(edges, starts, sizes, a, b) -> np.ndarray:
    """Which pairs have a point just inside the first shape's outline that lies in the second."""
    pair, e = spread(starts[a], sizes[a])
    x0, y0, x1, y1 = (edges[e] - np.tile(edges[starts[a], :2], 2)[pair]).T
    dx, dy = x1 - x0, y1 - y0
    px, py = x0 + dx / 2, y0 + dy / 2
    px, py = np.concatenate([px - PROBE_OFFSET * dy, px + PROBE_OFFSET * dy]), np.concatenate([py + PROBE_OFFSET * dx, py - PROBE_OFFSET * dx])
    pair = np.tile(pair, 2)
    for shape in (b, a):
        probe, e = spread(starts[shape][pair], sizes[shape][pair])
        x0, y0, x1, y1 = (edges[e] - np.tile(edges[starts[a], :2], 2)[pair[probe]]).T
        straddles = (y0 > py[probe]) != (y1 > py[probe])
        probe, x0, y0, x1, y1 = probe[straddles], x0[straddles], y0[straddles], x1[straddles], y1[straddles]
        crossed = px[probe] < x0 + (py[probe] - y0) * (x1 - x0) / (y1 - y0)
        within = np.bincount(probe[crossed], minlength=len(pair)) % 2 == 1
        pair, px, py = pair[within], px[within], py[within]
    return np.unique(pair)
