"""Column helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Spark inlines a column into every place that names it; inside a lambda that would
    compute it again for every array element.  A lambda variable is computed once.
    """
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """Tells apart rows that share an identifier but not their text."""
    return F.xxhash64(text)


def attach(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """``left`` with the columns of ``right``, a table of at most one row per key; nulls match."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(renamed[f"_{key}"])
    return left.join(renamed, condition, "left").drop(*[f"_{k}" for k in keys])


def sha256_of_list(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def covered(spans: Column) -> Column:
    """How many positions the half-open ``spans`` (array of start, end) cover, overlaps once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], seen["upto"])
        return F.struct(
            (seen["n"] + F.greatest(span["end"] - begin, F.lit(0).cast("long"))).alias("n"),
            F.greatest(span["end"], seen["upto"]).alias("upto"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])
