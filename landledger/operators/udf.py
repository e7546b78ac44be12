"""Recomputing a field from other fields with a user function.

``fn`` is either a Column function (stays in the JVM, preferred) or, when a return type is
given, a vectorised pandas function applied batch by batch through Arrow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def calculate_field(
    df: DataFrame,
    target: str,
    fn: Callable,
    inputs: list[str],
    return_type: str | None = None,
) -> DataFrame:
    """Set ``target`` on every row to ``fn(*inputs)``."""
    cols = [F.col(c) for c in inputs]
    if return_type is None:
        value: Column = fn(*cols)
    else:
        value = pandas_udf(fn, return_type)(*cols)
    return df.withColumn(target, value)
