"""The point inside a polygon that lies farthest from its edges, for labels.

Square cells cover the shape.  No point of a cell can be farther from the edges than the cell's
middle by more than half the cell's diagonal.  So the most promising cells are cut into four, again
and again, and those that cannot beat the best middle found so far by the allowed error are dropped.

A gap a million times longer than wide would take ever more cells; there the search ends with the
best point found, and without one the shape counts as having no area.
"""

from __future__ import annotations

import numpy as np

from landledger.functions.overlap import inside, ring_edges
from landledger.functions.shared_area import Edges, shared_areas

#: The clearance found may fall short of the greatest by this share.
TOLERANCE = 0.008
#: Cells along the shorter side of the first grid.
FIRST_CELLS = 8
#: Cells that are cut at a time, and in all.
CUT, MOST_CUT = 1 << 12, 1 << 20
#: The share of its box that a shape with holes must cover to count.
NO_AREA = 1e-12
#: Distances from points to edges that are worked out at once.
BLOCK = 1 << 20


def distances(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """From each point to the nearest of ``edges``."""
    x0, y0, x1, y1 = edges.T
    dx, dy = x1 - x0, y1 - y0
    step = max(1, BLOCK // len(edges))
    found = []
    for k in range(0, len(x), step):
        px, py = x[k : k + step, None] - x0, y[k : k + step, None] - y0
        along = np.clip((px * dx + py * dy) / (dx * dx + dy * dy), 0, 1)
        found.append(np.hypot(px - along * dx, py - along * dy).min(axis=1))
    return np.concatenate(found)


def covered_area(rings: list[np.ndarray]) -> float:
    """The area inside the first ring and outside the others."""
    ring = np.repeat(np.arange(len(rings)), [len(edges) for edges in rings])
    ends = np.concatenate(rings)
    sloping = ends[:, 1] != ends[:, 3]
    same = np.zeros(len(ends), dtype=np.int64)
    part = Edges(same, same, ring, ends)[sloping]
    return shared_areas(part, part[:0], 1)[0][0]


def innermost(rings: list[tuple[np.ndarray, np.ndarray]], at_least: float = 0.0) -> tuple[float, float, float] | None:
    """x, y and clearance of the best point of a part, its outline first, if its clearance exceeds ``at_least``.

    A point is inside where it is in the outline and in no hole.
    """
    edges = [ring_edges(xs, ys, [len(xs)]) for xs, ys in rings]
    if not edges or not len(edges[0]):
        return None
    # Turned along its longest edge and moved to the origin: long shapes then fill their box, half of whose
    # shorter side no clearance exceeds, and coordinates have digits to spare.
    start = edges[0][0, :2]
    directions = edges[0][:, 2:] - edges[0][:, :2]
    along = directions[np.argmax(np.hypot(*directions.T))]
    turn = np.array([[along[0], -along[1]], [along[1], along[0]]]) / np.hypot(*along)
    outline, *holes = [((ring.reshape(-1, 2) - start) @ turn).reshape(-1, 4) for ring in edges]
    low, high = outline[:, :2].min(axis=0), outline[:, :2].max(axis=0)
    outline, *holes = [ring - [*low, *low] for ring in (outline, *holes)]
    every = np.concatenate([outline, *holes])
    if min(high - low) <= NO_AREA * max(high - low):
        return None  # a mere line
    if holes and covered_area([outline, *holes]) <= NO_AREA * np.prod(high - low):
        return None

    def clearance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Negative outside: how far the shape is."""
        within = inside(x, y, outline)
        for hole in holes:
            within &= ~inside(x, y, hole)
        return distances(x, y, every) * np.where(within, 1, -1)

    width, height = high - low
    size = max(min(width, height), max(width, height) / 1_000) / FIRST_CELLS
    x, y = (g.ravel() for g in np.meshgrid(*[(np.arange(np.ceil(side / size)) + 0.5) * size for side in (width, height)]))
    cells = np.column_stack([x, y, np.full(len(x), size), clearance(x, y)])
    new, best = cells, (0.0, 0.0, at_least)
    for _ in range(MOST_CUT // CUT):
        top = new[np.argmax(new[:, 3])]
        if top[3] > best[2]:
            best = (top[0], top[1], top[3])
        reach = np.minimum(cells[:, 3] + cells[:, 2] / np.sqrt(2), min(width, height) / 2)
        hopeful = reach > best[2] * (1 + TOLERANCE)
        cells, reach = cells[hopeful], reach[hopeful]
        if not len(cells):
            break
        order = np.argsort(-reach, kind="stable")
        x, y, size, _ = np.repeat(cells[order[:CUT]], 4, axis=0).T
        corner = np.tile([[-1, 1, -1, 1], [-1, -1, 1, 1]], len(x) // 4) / 4
        x, y = x + corner[0] * size, y + corner[1] * size
        new = np.column_stack([x, y, size / 2, clearance(x, y)])
        cells = np.concatenate([cells[order[CUT:]], new])
    if best[2] <= at_least:
        return None
    x, y = (np.array(best[:2]) + low) @ turn.T + start
    return float(x), float(y), float(best[2])
