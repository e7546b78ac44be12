"""Most recent row per key as an aggregate, not a window.

``max(struct(dated flag, time, tiebreak, payload...))`` is an ordinary aggregate, so Spark
combines it map-side before the shuffle: a key that holds a tenth (or a third) of all rows
is reduced to one row per map task instead of being sorted inside a single window task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: str,
    tiebreak: str,
    payload: list[str],
    nulls_win: bool = False,
    count_name: str | None = None,
) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order_by``.

    Dated rows beat undated ones (``nulls_win=True`` reverses that); equal times and
    all-undated groups go to the greatest ``tiebreak``, which must be unique.
    """
    dtype = dict(df.dtypes)[order_by]
    floor = F.lit(datetime(1, 1, 1)).cast(dtype) if "timestamp" in dtype or dtype == "date" else F.lit(0).cast(dtype)
    dated = F.col(order_by).isNotNull() if not nulls_win else F.col(order_by).isNull()
    best = F.max(
        F.struct(
            dated.alias("_dated"),
            F.coalesce(F.col(order_by), floor).alias("_when"),
            F.col(tiebreak).alias("_tie"),
            *[F.col(c).alias(f"_p_{c}") for c in payload if c not in (order_by, tiebreak)],
            F.col(order_by).alias("_p_order"),
        )
    ).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_name)] if count_name else [])
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    out = [F.col(key)]
    for c in payload:
        if c == order_by:
            out.append(F.col("_best._p_order").alias(c))
        elif c == tiebreak:
            out.append(F.col("_best._tie").alias(c))
        else:
            out.append(F.col(f"_best._p_{c}").alias(c))
    if count_name:
        out.append(F.col(count_name))
    return picked.select(*out)
