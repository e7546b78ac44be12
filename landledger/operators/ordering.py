"""Row order as data: every ordering operator adds a ``position`` column.

The order is a property of the rows (a number), not of the partition layout, so results
can be compared and written in any order.  Detail lists use :func:`number_rows`; these
helpers order summary tables, which are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.operators.numbering import OrderKey, number_rows


def sort_rows(df: DataFrame, keys: list[str], tiebreak: str = "row_id", name: str = "position", **numbering) -> DataFrame:
    """Ascending on the keys with nulls last, ties broken by a unique column; numbered at scale."""
    return number_rows(df, [OrderKey(k) for k in keys] + [OrderKey(tiebreak)], name=name, **numbering)


def order_by_categories(df: DataFrame, column: str, categories: list[str], name: str = "position") -> DataFrame:
    """Rows follow a fixed category list: unlisted rows vanish, listed but absent ones appear with nulls."""
    spark: SparkSession = df.sparkSession
    order = spark.createDataFrame([(i + 1, c) for i, c in enumerate(categories)], f"{name} long, {column} string")
    return order.join(df, column, "left")


def pin_first(df: DataFrame, column: str, value, total_label: str | None = None, name: str = "position") -> Column:
    """Order key: ``value`` first, the rest ascending, ``total_label`` last (no effect if absent)."""
    c = F.col(column)
    return F.row_number().over(
        Window.orderBy(
            (c == F.lit(total_label)).cast("int") if total_label is not None else F.lit(0),
            F.coalesce((c != F.lit(value)).cast("int"), F.lit(1)),
            c,
        )
    )


def order_matrix_level(cells: DataFrame, level: str, values: list[str], name: str = "level_position") -> DataFrame:
    """Restrict a matrix level to ``values`` and number it in that order."""
    arr = F.array(*[F.lit(v) for v in values])
    return cells.where(F.col(level).isin(values)).withColumn(name, F.array_position(arr, F.col(level)))
