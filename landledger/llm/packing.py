"""Packing of tokenised documents into fixed-length training windows.

Each Spark task packs the documents of its own partition as they arrive, by the
sum-of-squares rule (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006):
a document goes to the fill level where it keeps the squared counts of partly filled windows
smallest.  That keeps windows of every level at hand, so the next document finds one that
it fills.  Documents longer than a window are first cut into whole windows and a rest.
Windows still open at the end of a partition, or beyond a fixed number of them, are emptied
into full ones by cutting where a window ends, which leaves one partly filled window.

Nothing is shuffled and a task holds only its open windows, so a lost task is just run again.
A null or empty text is a document of one token, its end mark.  Repeated rows are packed like
any others.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.tokens import encoder
from landledger.sources.tables import table_path

WINDOW = 2048
END_ID = 1
#: Open windows a task may hold; each takes 4 bytes a token.
MAX_OPEN = 8192
PIECES_PER_BATCH = 5_000
SEQUENCES_PER_TASK_BITS = 40


@dataclass
class Piece:
    """Part of a document: its row in the input, the place of its first token and its tokens."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


@dataclass
class Levels:
    """Partly filled windows by fill level."""

    window: int = WINDOW
    windows: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))
    n_open: int = 0

    def __post_init__(self) -> None:
        # The ends make one formula serve new windows (level 0) and filled ones, which don't count.
        self.counts = np.zeros(self.window + 1)
        self.counts[0], self.counts[-1] = 0.5, -0.5

    def level_for(self, size: int) -> int:
        """The level whose windows ``size`` tokens should join; 0 opens a new one."""
        here = self.counts[: self.window - size + 1]
        growth = np.where(here > 0, self.counts[size:] - here, np.inf)
        return len(growth) - 1 - int(np.argmin(growth[::-1]))  # of equals, the fullest

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece smaller than a window; the window's pieces when that fills it."""
        size = len(piece.ids)
        level = self.level_for(size)
        if level:
            pieces = self.windows[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        else:
            pieces = []
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.windows[level + size].append(pieces)
        self.counts[level + size] += 1
        self.n_open += 1
        return None

    def emptied(self) -> Iterator[list[Piece]]:
        """Every open window's pieces, fullest first, cut anew so that all but the last are full."""
        current, room = [], self.window
        for level in sorted(self.windows, reverse=True):
            for piece in (p for pieces in self.windows[level] for p in pieces):
                taken = 0
                while taken < len(piece.ids):
                    part = piece.ids[taken : taken + room]
                    current.append(Piece(piece.doc, piece.start + taken, part, piece.doc_tokens))
                    taken, room = taken + len(part), room - len(part)
                    if not room:
                        yield current
                        current, room = [], self.window
        if current:
            yield current
        self.windows.clear()
        self.n_open = 0
        self.__post_init__()


def sequences(docs: Iterator[tuple[object, np.ndarray]], window: int, max_open: int = MAX_OPEN) -> Iterator[list[Piece]]:
    """The windows, each a list of pieces, that ``docs`` (identifier, token ids) fill."""
    levels = Levels(window)
    for doc, ids in docs:
        whole = len(ids) // window * window
        for start in range(0, whole, window):
            yield [Piece(doc, start, ids[start : start + window], len(ids))]
        if whole < len(ids) and (full := levels.place(Piece(doc, whole, ids[whole:].copy(), len(ids)))):
            yield full
        if levels.n_open > max_open:
            yield from levels.emptied()
    yield from levels.emptied()


def pack(
    docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, end_id: int = END_ID, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document in a training window.

    ``doc``; ``start``, the document's tokens before the piece; ``length``; ``ids``, its token
    ids as little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id`` and ``offset``,
    the window and the piece's place there.
    """
    rows = docs.select(doc, F.coalesce(F.col(text), F.lit("")).alias("text"))
    numbers = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64()}

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            for key, body in zip(batch[0], batch[1], strict=True):
                yield key, np.append(encode.ids(body.as_py()), np.array([end_id], dtype="<u4"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << SEQUENCES_PER_TASK_BITS
        found: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True))
            key = pa.array([k.as_py() for k in columns[0]], type=found[0][0].type)
            types = [*numbers.values(), pa.int64()]
            arrays = [key, *[pa.array(c, type=t) for c, t in zip(columns[1:], types, strict=True)]]
            return pa.RecordBatch.from_arrays(arrays, names=[doc, *numbers, "offset"])

        for number, pieces in enumerate(sequences(tokenised(batches), window)):
            offset = 0
            for p in pieces:
                found.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, first + number, offset))
                offset += len(p.ids)
            if len(found) >= PIECES_PER_BATCH:
                yield batch()
                found.clear()
        if found:
            yield batch()

    key_type = rows.schema[doc].dataType.simpleString()
    return rows.mapInArrow(
        packed,
        f"`{doc}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed training windows, with a checksum in place of the ids."""
    pieces = pack(spark.read.parquet(table_path(sf_dir, "documents")), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
