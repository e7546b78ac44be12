"""Gap-free sequence numbers (1..N) in a total order, without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.  Instead:

1. The order key is made null-free: each key becomes ``(is_null flag, value)``, so nulls
   sort last (or first) under plain comparison.  The order must end in a unique column
   (``row_id``), which makes the key a total order.
2. Rows are range-partitioned on that key (Spark samples it and binary-searches its bounds)
   into about ``rows / rows_per_bucket`` buckets, sorted within each bucket, and tagged with
   ``monotonically_increasing_id()``, which packs the bucket index and the position inside
   the bucket.  This table is written once under the checkpoint folder, so the buckets are
   fixed: nothing later re-samples, and a lost task rereads the same rows.
3. One count per bucket gives each bucket's offset by a running sum (one small row per
   bucket, broadcast); a row's number is its bucket offset plus its position.

Because the range bounds split the composite key, even a key value shared by a third of
all rows is spread over many buckets by its ``row_id`` tiebreak.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.session import staged


@dataclass(frozen=True)
class OrderKey:
    column: str
    nulls_last: bool = True


def asc_nulls_last(column: str) -> OrderKey:
    return OrderKey(column, True)


def asc_nulls_first(column: str) -> OrderKey:
    return OrderKey(column, False)


_FILL = {
    T.StringType: "",
    T.LongType: 0,
    T.IntegerType: 0,
    T.ShortType: 0,
    T.ByteType: 0,
    T.DoubleType: 0.0,
    T.FloatType: 0.0,
    T.DateType: date(1970, 1, 1),
    T.TimestampNTZType: datetime(1970, 1, 1),
    T.TimestampType: datetime(1970, 1, 1),
    T.BooleanType: False,
}


def _fill_value(dtype: T.DataType):
    if isinstance(dtype, T.DecimalType):
        return Decimal(0)
    for cls, v in _FILL.items():
        if isinstance(dtype, cls):
            return v
    raise TypeError(f"cannot order by {dtype}")


def _normalised(df: DataFrame, keys: list[OrderKey]) -> list[tuple[str, Column]]:
    """Null-free key parts: a flag (0 sorts first) and the value with nulls filled."""
    parts: list[tuple[str, Column]] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, k in enumerate(keys):
        c = F.col(k.column)
        flag = F.when(c.isNull(), F.lit(1 if k.nulls_last else 0)).otherwise(F.lit(0 if k.nulls_last else 1))
        parts.append((f"_nk{i}f", flag))
        parts.append((f"_nk{i}v", F.coalesce(c, F.lit(_fill_value(types[k.column])).cast(types[k.column]))))
    return parts


POSITION_BITS = 33
# A task sorts whole rows, remarks and all, so this bounds its memory: about 70 MB for parcels.
ROWS_PER_BUCKET = 100_000


def positioned(df: DataFrame, order_by: list[OrderKey | str], n_buckets: int) -> tuple[DataFrame, list[str]]:
    """``df`` range-partitioned and sorted on the null-free key, with ``_pos``, written once.

    ``_pos`` holds the bucket index in its high bits and the row's place in the bucket in
    its low ``POSITION_BITS`` bits.  Returns the staged table and the key-part column names.
    """
    keys = [k if isinstance(k, OrderKey) else OrderKey(k) for k in order_by]
    parts = _normalised(df, keys)
    part_names = [n for n, _ in parts]
    order = [F.col(c).asc() for c in part_names]
    placed = (
        df.withColumns(dict(parts))
        .repartitionByRange(n_buckets, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return staged(placed, "numbering"), part_names


def number_rows(
    df: DataFrame,
    order_by: list[OrderKey | str],
    name: str = "seq_no",
    start: int = 1,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = 100_000,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the given order; the last key must be unique.

    ``rows_per_bucket`` sets how many rows one numbering task handles; ``max_buckets``
    bounds the per-bucket counts that are broadcast (one small row each).
    """
    n_rows = df.count()
    n_buckets = max(1, min(max_buckets, math.ceil(n_rows / max(1, rows_per_bucket))))
    fixed, part_names = positioned(df, order_by, n_buckets)
    bucket = F.shiftright(F.col("_pos"), POSITION_BITS)
    place = F.col("_pos").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    counts = fixed.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_bucket_offset"),
    )
    numbered = (
        fixed.withColumn("_bucket", bucket)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_bucket_offset") + place + F.lit(start)).cast("long"))
    )
    return numbered.drop("_bucket", "_bucket_offset", "_pos", *part_names)


def number_small(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Number an already aggregated, bounded table (a summary) in one window."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
