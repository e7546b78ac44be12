"""The exact area that two polygon shapes cover together, for many pairs at once.

A shape arrives as its edges, each with the part and ring it belongs to; ring 0 is the part's
outline, the others are holes.  A shape covers what lies inside an outline but in none of that
part's holes, and area under several parts counts once.

The plane is cut into horizontal slabs at every vertex and every crossing of two edges.  Inside a
slab no edges cross, so their order from left to right is fixed, and what lies between two
neighbours is a trapezoid: its width at half height times its height is its area.  Going from left
to right, each edge enters or leaves its ring.  Ring direction and starting vertex play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Pairs of edges, or edges in slabs, that are looked at together.
BLOCK = 1 << 21


@dataclass
class Edges:
    """Edges of many shapes: ``pair``, the number of the pair they belong to, ascending, and ``ends``, x0, y0, x1, y1."""

    pair: np.ndarray
    part: np.ndarray
    ring: np.ndarray
    ends: np.ndarray

    def __getitem__(self, chosen: np.ndarray | slice) -> Edges:
        return Edges(self.pair[chosen], self.part[chosen], self.ring[chosen], self.ends[chosen])


def expanded(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counts[k]`` times k for every k, and 0, 1, 2, ... for each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def blocks(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive stretches that add up to about ``limit``; a larger single one stands alone."""
    number = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(number)) + 1
    return [slice(low, high) for low, high in zip([0, *cuts], [*cuts, len(sizes)], strict=True) if high > low]


def crossings(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Pair and height of every place where two edges of one pair cross."""
    last = np.searchsorted(edges.pair, edges.pair, side="right")
    later = last - np.arange(len(last)) - 1  # each edge meets those after it
    pairs, heights = [np.empty(0, dtype=np.int64)], [np.empty(0)]
    for block in blocks(later, BLOCK):
        i, number = expanded(later[block])
        i = i + block.start
        j = i + number + 1
        (ax, ay, bx, by), (cx, cy, dx, dy) = edges.ends[i].T, edges.ends[j].T
        # With d the edge's direction, ends on either side of the other edge have cross products of either sign.
        c_side = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        d_side = (bx - ax) * (dy - ay) - (by - ay) * (dx - ax)
        a_side = (dx - cx) * (ay - cy) - (dy - cy) * (ax - cx)
        b_side = (dx - cx) * (by - cy) - (dy - cy) * (bx - cx)
        cross = (c_side * d_side < 0) & (a_side * b_side < 0)
        share = a_side[cross] / (a_side[cross] - b_side[cross])
        pairs.append(edges.pair[i[cross]])
        heights.append(ay[cross] + share * (by - ay)[cross])
    return np.concatenate(pairs), np.concatenate(heights)


def in_order(slab: np.ndarray, group: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.lexsort((x, group, slab))


def covered_widths(slab: np.ndarray, x: np.ndarray, side: np.ndarray, part: np.ndarray, ring: np.ndarray) -> tuple[np.ndarray, ...]:
    """For edges in slabs, from left to right: their slab and the width from there that the first shape, and both, cover."""
    # Every other edge of a ring enters it.
    order = in_order(slab, ring, x)
    step = np.empty(len(x), dtype=np.int64)
    new = np.append(True, (np.diff(slab[order]) != 0) | (np.diff(ring[order]) != 0))
    place = np.arange(len(x)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    step[order] = 1 - 2 * (place % 2)
    # All steps of a part in a slab add up to 0, so running sums need no new start.
    order = in_order(slab, part, x)
    outline = ring[order] == part[order]
    covered = (np.cumsum(step[order] * outline) > 0) & (np.cumsum(step[order] * ~outline) == 0)
    change = np.empty(len(x), dtype=np.int64)
    change[order] = np.diff(covered.astype(np.int64), prepend=0)
    order = np.lexsort((x, slab))
    first = np.cumsum(change[order] * (side[order] == 0)) > 0
    second = np.cumsum(change[order] * (side[order] == 1)) > 0
    width = np.diff(x[order], append=0.0)
    return slab[order], np.where(first, width, 0.0), np.where(first & second, width, 0.0)


def shared_areas(first: Edges, second: Edges, n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair the area that its first shape covers, and the area that both cover."""
    area, shared = np.zeros(n_pairs), np.zeros(n_pairs)
    size = np.bincount(first.pair, minlength=n_pairs) + np.bincount(second.pair, minlength=n_pairs)
    for block in blocks(size**2, BLOCK):
        parts = [edges[slice(*np.searchsorted(edges.pair, [block.start, block.stop]))] for edges in (first, second)]
        found = _shared_areas(*parts, block.start, block.stop - block.start)
        area[block], shared[block] = found
    return area, np.minimum(shared, area)


def _shared_areas(first: Edges, second: Edges, start: int, n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    if not len(first.pair):
        return np.zeros(n_pairs), np.zeros(n_pairs)
    pair = np.concatenate([first.pair, second.pair]) - start
    side = np.repeat([0, 1], [len(first.pair), len(second.pair)])
    order = np.lexsort((side, pair))
    part, ring = (np.concatenate([getattr(e, name) for e in (first, second)])[order] for name in ("part", "ring"))
    ends, pair, side = np.concatenate([first.ends, second.ends])[order], pair[order], side[order]
    # Only heights of the first shape count; near the origin, coordinates have digits to spare.
    low, high, left = np.full(n_pairs, np.inf), np.full(n_pairs, -np.inf), np.full(n_pairs, np.inf)
    own = side == 0
    np.minimum.at(low, pair[own], ends[own][:, [1, 3]].min(axis=1))
    np.maximum.at(high, pair[own], ends[own][:, [1, 3]].max(axis=1))
    np.minimum.at(left, pair[own], ends[own][:, [0, 2]].min(axis=1))
    known = np.isfinite(low[pair])
    pair, side, part, ring = pair[known], side[known], part[known], ring[known]
    ends = ends[known] - np.column_stack([left[pair], low[pair]] * 2)
    top = (high - low)[pair]
    at, height = crossings(Edges(pair, part, ring, ends))
    inside = (height > 0) & (height < (high - low)[at])
    bottoms, tops = (np.clip(f(ends[:, 1], ends[:, 3]), 0, top) for f in (np.minimum, np.maximum))
    pairs = np.concatenate([pair, pair, at[inside]])
    heights = np.concatenate([bottoms, tops, height[inside]])
    order = np.lexsort((heights, pairs))
    new = np.append(True, (np.diff(pairs[order]) != 0) | (np.diff(heights[order]) != 0))
    cut = np.empty(len(order), dtype=np.int64)
    cut[order] = np.cumsum(new) - 1  # equal heights of a pair are one cut; slab k lies above cut k
    cuts = heights[order][new]
    slab_height, of = np.diff(cuts, append=0.0), pairs[order][new]
    from_cut, to_cut = cut[: len(pair)], cut[len(pair) : 2 * len(pair)]
    # Numbers that tell parts and rings apart; an outline's is its part's own.
    ring_number = np.unique(np.column_stack([pair, side, part, ring]), axis=0, return_inverse=True)[1].ravel()
    outline_of = np.unique(np.column_stack([pair, side, part]), axis=0, return_inverse=True)[1].ravel()
    first_ring = np.full(outline_of.max() + 1, len(ring_number))
    np.minimum.at(first_ring, outline_of, np.where(ring == 0, ring_number, len(ring_number)))
    part_number = first_ring[outline_of]
    area, shared = np.zeros(n_pairs), np.zeros(n_pairs)
    # Blocks end between slabs, since a slab's edges are needed together.
    counts = np.cumsum(np.bincount(from_cut, minlength=len(cuts)) - np.bincount(to_cut, minlength=len(cuts)))
    for block in blocks(counts, BLOCK):
        begin, end = np.clip(from_cut, block.start, block.stop), np.clip(to_cut, block.start, block.stop)
        edge, number = expanded(end - begin)
        if not len(edge):
            continue
        slab = begin[edge] + number
        x0, y0, x1, y1 = ends[edge].T
        x = x0 + (cuts[slab] + slab_height[slab] / 2 - y0) / (y1 - y0) * (x1 - x0)
        slab, one, both = covered_widths(slab, x, side[edge], part_number[edge], ring_number[edge])
        area += np.bincount(of[slab], one * slab_height[slab], minlength=n_pairs)
        shared += np.bincount(of[slab], both * slab_height[slab], minlength=n_pairs)
    return area, shared
