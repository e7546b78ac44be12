"""Stretches of a text that repeat the same words over and over, and the texts without the repeats.

A run is a stretch of words in which each equals the one a period before it, as long as that
lasts; it counts from three periods and 24 words on.  Runs of one period share long stretches with
themselves a period later, so it is enough to compare places a period apart on a grid whose step
grows with the period: a text of n words has about n log n such pairs.

How far two places agree comes from a difference cover (Burkhardt and Kärkkäinen, "Fast
Lightweight Suffix Array Construction and Checking", 2003).  Only the suffixes at 4 of every 13
places are sorted.  Any two places reach such places together within 12 words, which are compared
one by one; from there the answer is the smallest common prefix between the two in sorted order,
looked up in a table of minima.

Each task works on groups of whole texts, so nothing is shuffled, and a lost task is just run
again.  Memory grows in step with the longest text.  A null or empty text has no runs and collapses
to an empty one.  Repeated rows are treated alike, an empty table gives an empty one, and columns
beside the identifier and the text don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What counts as a run: so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Places i with i % COVER_SIZE in COVER are sampled; the differences of COVER are all remainders.
COVER_SIZE, COVER = 13, np.array([0, 1, 3, 9])
SAMPLED = np.isin(np.arange(COVER_SIZE), COVER)
#: By the remainders of two places: how many words further both are sampled.
TO_SAMPLE = np.array(
    [[next(d for d in range(COVER_SIZE) if SAMPLED[(a + d) % COVER_SIZE] and SAMPLED[(b + d) % COVER_SIZE]) for b in range(COVER_SIZE)] for a in range(COVER_SIZE)]
)
#: Words of texts that are searched together, and pairs of places compared at once.
GROUP_WORDS, PAIRS = 1 << 18, 1 << 21


def ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class Agreement:
    """How many words from two places of a sequence on are the same.

    ``words`` are numbers from 0, the last of which occurs once.
    """

    def __init__(self, words: np.ndarray) -> None:
        end = words.max() + 1
        self.words = np.append(words, np.arange(end, end + 2 * COVER_SIZE))

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of every sampled suffix, and minima of neighbours' common prefixes over 1, 2, 4, ... neighbours."""
        words, width = self.words, len(COVER)
        n_blocks = len(words) // COVER_SIZE - 1
        places = (COVER_SIZE * np.arange(n_blocks)[:, None] + COVER).ravel()
        rank = words[places]
        for k in range(1, COVER_SIZE):
            rank = ranks(rank * (words[-1] + 1) + words[places + k])
        by_length = [rank]  # ranks by the first 1, 2, 4, ... blocks
        while rank.max() < len(rank) - 1:
            ahead = width << (len(by_length) - 1)
            following = np.zeros_like(rank)
            following[:-ahead] = rank[ahead:] + 1
            rank = ranks(rank * (len(rank) + 1) + following)
            by_length.append(rank)
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(by_length) - 1)):
            same = by_length[k][a] == by_length[k][b]
            common += same * (COVER_SIZE << k)
            a += same * (width << k)
            b += same * (width << k)
        same = np.ones(len(a), dtype=bool)
        for k in range(COVER_SIZE - 1):
            same &= words[places[a] + k] == words[places[b] + k]
            common += same
        minima = [common]
        while (half := 1 << (len(minima) - 1)) * 2 <= len(common):
            shorter = minima[-1].copy()
            shorter[:-half] = np.minimum(shorter[:-half], shorter[half:])
            minima.append(shorter)
        return rank, np.array(minima)

    def _between_samples(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        rank, minima = self._sorted
        column = np.cumsum(SAMPLED) - 1
        a, b = (rank[at // COVER_SIZE * len(COVER) + column[at % COVER_SIZE]] for at in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(minima[level, low], minima[level, high - (1 << level)])

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different places ``i`` and ``j``."""
        common = np.zeros(len(i), dtype=np.int64)
        distance = TO_SAMPLE[i % COVER_SIZE, j % COVER_SIZE]
        left = np.flatnonzero(self.words[i] == self.words[j])
        for step in range(COVER_SIZE):
            arrived = distance[left] == step
            there = left[arrived]
            common[there] = step + self._between_samples(i[there] + step, j[there] + step)
            left = left[~arrived]
            left = left[self.words[i[left] + step] == self.words[j[left] + step]]
            common[left] += 1
        return common


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in texts of ``sizes`` words, by start, then period.

    ``words`` holds the texts one after the other, each closed by a number that occurs once.
    """
    agreement = Agreement(words)
    starts = np.cumsum(sizes + 1) - sizes - 1
    n_periods = np.where(sizes >= MIN_WORDS, sizes // MIN_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), n_periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(n_periods) - n_periods, n_periods) + 1
    # A run agrees with itself a period later over at least ``least`` words, so with steps of half of that
    # the first grid place in it still has more than half ahead.
    least = np.maximum((MIN_PERIODS - 1) * period, MIN_WORDS - period)
    step = least // 2
    n_places = -(-(sizes[text] - period) // step)
    found = [np.empty((0, 3), dtype=np.int64)]
    cuts = np.flatnonzero(np.diff(np.cumsum(n_places) // PAIRS, prepend=0))
    for part in np.split(np.arange(len(text)), cuts):
        of = np.repeat(part, n_places[part])
        number = np.arange(len(of)) - np.repeat(np.cumsum(n_places[part]) - n_places[part], n_places[part])
        i = starts[text[of]] + number * step[of]
        ahead = agreement(i, i + period[of])
        reached = (number > 0) & (np.roll(ahead, 1) >= step[of])  # the grid place before lies in the same run
        first = np.flatnonzero((ahead > least[of] - step[of]) & ~reached)
        i, p, ahead = i[first], period[of[first]], ahead[first]
        back, most = np.zeros_like(i), np.where(number[first] > 0, step[of[first]] - 1, 0)
        while (back < most).any():
            middle = (back + most + 1) // 2
            agrees = agreement(i - middle, i - middle + p) >= middle
            back, most = np.where(agrees, middle, back), np.where(agrees, most, middle - 1)
        length = back + ahead + p
        enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * p)
        found.append(np.column_stack([i - back, length, p])[enough])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run is found again with every multiple of its period; the smallest comes first.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _grouped(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for words in texts:
        group.append(words)
        size += len(words)
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text and what is left of it when only the first period of each run stays."""
    sizes = np.array([len(words) for words in texts])
    flat = np.array([word for words in texts for word in words], dtype=object)
    numbers, known = pd.factorize(flat)
    closed = np.insert(numbers, np.cumsum(sizes), len(known) + np.arange(len(sizes)))
    runs = find_runs(closed.astype(np.int64), sizes)
    change = np.zeros(len(closed) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    starts = np.cumsum(sizes + 1) - sizes - 1
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(closed)))
    for words, start, low, high in zip(texts, starts, bounds[:-1], bounds[1:], strict=True):
        left = compress(words, kept[start:]) if high > low else words
        yield runs[low:high] - [start, 0, 0], b" ".join(left)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Splitting bytes cuts at blanks and the control characters 9 to 13, and nowhere else.
        texts = [(text.as_py() or "").encode().split() for text in batch[1]]
        found = [each for group in _grouped(texts) for each in _search(group)]
        runs = np.concatenate([np.empty((0, 3), dtype=np.int64), *[each for each, _ in found]])
        items = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], names=["start", "length", "period"])
        ends = np.cumsum([0, *[len(each) for each, _ in found]])
        lists = pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), items)
        collapsed = pa.array([text.decode() for _, text in found], type=pa.string())
        yield pa.RecordBatch.from_arrays([batch[0], lists, collapsed], names=[batch.schema.names[0], "runs", "collapsed"])


def collapse_runs(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc``, its ``runs`` and its ``collapsed`` text.

    ``runs`` has the start (a word's number from 0), length and period of every run, by start, then
    period.  The collapsed text has the words that no run holds after its first period, joined by
    single blanks.
    """
    rows = docs.select(doc, F.col(text).alias("text"))
    key_type = rows.schema[doc].dataType.simpleString()
    return rows.mapInArrow(
        _collapse, f"`{doc}` {key_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
