"""Token counts of the documents in flat token files, which have no index.

A file is a run of fixed-width little-endian token ids in which an end-of-document id closes
each document.  Files of any size are cut into blocks, each searched for that id in one
vectorised comparison.  A document that starts in an earlier block gets its start from a prefix
scan over one row per block, so nothing is read twice.

An empty document (two end marks in a row) counts zero tokens.  Tokens after the last end mark
are a document that is not closed.  An empty file holds no document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.session import staged

BLOCK_TOKENS = 16 << 20


def _ends(end_id: int, width: int, block_tokens: int):
    """A function from blocks to the end marks in them, for Spark tasks."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block in zip(batch["path"], batch["block"], strict=True):
                store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
                with store.open_input_file(name) as file:
                    file.seek(block * block_tokens * width)
                    data = file.read(block_tokens * width)
                ids = np.frombuffer(data[: len(data) // width * width], dtype=f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                starts = pd.Series(np.append(0, ends[:-1] + 1) if len(ends) else [], dtype="Int64")
                starts.iloc[:1] = pd.NA  # known only from the blocks before
                yield pd.DataFrame({"path": path, "block": block, "place": np.arange(len(ends)), "start": starts, "end": ends})

    return search


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``folder``.

    ``path`` and ``document``, its number in the file from 0; ``start``, the file's tokens before
    it; ``n_tokens`` without the end mark; ``closed``, whether it has one.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("tokens"))
    last_block = F.floor((F.col("tokens") - 1) / block_tokens)
    blocks = files.where("tokens > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = staged(
        # One task per few blocks: the listing itself is a handful of rows in one partition.
        blocks.repartition("path", "block").mapInPandas(
            _ends(end_id, width, block_tokens), "path string, block long, place long, start long, end long"
        ),
        "token_counts",
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = found.groupBy("path", "block").agg(F.max("end").alias("last"), F.count(F.lit(1)).alias("n"))
    carried = per_block.select(
        "path",
        "block",
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("carried"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    start = F.coalesce("start", "carried")
    closed = found.join(carried, ["path", "block"]).select(
        "path",
        (F.col("earlier") + F.col("place")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        F.lit(True).alias("closed"),
    )
    totals = per_block.groupBy("path").agg((F.max("last") + 1).alias("start"), F.sum("n").alias("document"))
    rest = files.join(totals, "path", "left").select(
        "path",
        F.coalesce("document", F.lit(0)).alias("document"),
        F.coalesce("start", F.lit(0)).alias("start"),
        (F.col("tokens") - F.coalesce("start", F.lit(0))).alias("n_tokens"),
        F.lit(False).alias("closed"),
    )
    return closed.unionByName(rest.where("n_tokens > 0"))
