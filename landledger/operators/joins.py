"""Joins of the register: lookups, suffixed joins, aligned aggregates and keyed updates.

Spark decides the strategy at run time (adaptive execution broadcasts a side only when its
measured size is small, and splits skewed partitions); these helpers only state the
logical join.  Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left equi-join on differently named keys."""
    return left.join(right, left[left_on] == right[right_on], "left")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    left_on: list[str],
    right_on: list[str],
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Left join that suffixes every name both sides share (keys included)."""
    shared = set(left.columns) & set(right.columns)
    ls, rs = suffixes
    lcols = {c: (c + ls if c in shared else c) for c in left.columns}
    rcols = {c: (c + rs if c in shared else c) for c in right.columns}
    l2 = left.select(*[F.col(f"`{c}`").alias(n) for c, n in lcols.items()])
    r2 = right.select(*[F.col(f"`{c}`").alias(n) for c, n in rcols.items()])
    cond = None
    for a, b in zip(left_on, right_on):
        term = l2[lcols[a]] == r2[rcols[b]]
        cond = term if cond is None else cond & term
    return l2.join(r2, cond, "left")


def align_aggregates(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Two aggregates side by side on their group key."""
    return left.join(right, keys, "left")


def update_from(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    columns: list[str],
    order_by: str = "row_id",
) -> DataFrame:
    """Overwrite ``columns`` where the key exists in ``source``; other rows stay, none are added.

    Several source rows per key: the one with the greatest ``order_by`` wins (a map-side
    combined ``max(struct)``).  A match flag decides, so a null source value overwrites.
    """
    best = source.groupBy(source_key).agg(
        F.max(F.struct(F.col(order_by).alias("_o"), *[F.col(c).alias(c) for c in columns])).alias("_b")
    )
    picked = best.select(F.col(source_key).alias("_key"), F.lit(True).alias("_matched"), *[F.col(f"_b.{c}").alias(f"_new_{c}") for c in columns])
    joined = target.join(picked, target[target_key] == picked["_key"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        *[
            F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target.columns
        ]
    )
