"""Aggregates, totals and reshaping of summary tables.

The grouped operators are single aggregates (partial then final); the reshaping operators
work on summaries, whose size is bounded by their group counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_count(df: DataFrame, column: str | None = None) -> DataFrame:
    """One-row count of rows, or of non-null values of ``column``."""
    return df.agg((F.count(F.lit(1)) if column is None else F.count(column)).alias("record_count"))


def group_count_sum(df: DataFrame, keys: list[str], count_col: str, sum_col: str | Column, names=("count", "sum")) -> DataFrame:
    """Per group (null keys dropped): count of non-null ``count_col`` and a sum that is 0 when all null."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    total = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    return kept.groupBy(*keys).agg(
        F.count(count_col).alias(names[0]), F.coalesce(F.sum(total), F.lit(0)).alias(names[1])
    )


def switched_sum(selector: str, value, when_match: str, otherwise: str) -> Column:
    """Sum of one column for rows whose selector equals ``value`` and of another for the rest."""
    return F.sum(F.when(F.col(selector) == F.lit(value), F.col(when_match)).otherwise(F.col(otherwise)))


def subtotals(df: DataFrame, levels: list[str], measures: dict[str, Column]) -> DataFrame:
    """Rows per full key, a subtotal per leading level prefix and a grand total (``rollup``).

    ``level`` tells the depth (0 = grand total).  The grand total comes from a plain
    one-row aggregate, so an empty input still yields it.
    """
    full = (1 << len(levels)) - 1
    rolled = df.rollup(*levels).agg(*[m.alias(n) for n, m in measures.items()], F.grouping_id().alias("_gid"))
    partial = rolled.where(F.col("_gid") != F.lit(full)).withColumn(
        "level", F.lit(len(levels)) - F.bit_count("_gid")
    ).drop("_gid")
    total = df.agg(*[m.alias(n) for n, m in measures.items()]).select(
        *[F.lit(None).cast(dict(df.dtypes)[lv]).alias(lv) for lv in levels], *measures.keys(), F.lit(0).alias("level")
    )
    return partial.unionByName(total)


def append_total_row(df: DataFrame, label_col: str, label: str, measures: list[str]) -> DataFrame:
    """Append one labelled row holding the sum of each measure column."""
    total = df.agg(*[F.sum(m).alias(m) for m in measures]).withColumn(label_col, F.lit(label))
    return df.unionByName(total, allowMissingColumns=True)


def pivot_sum_count(df: DataFrame, row: str, column: str, value: str, values: list | None = None, count_nulls: bool = True) -> DataFrame:
    """Row by column pivot of the sum and the count of ``value``; null keys dropped, empty cells 0."""
    kept = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    counted = F.count(F.lit(1)) if count_nulls else F.count(value)
    pivoted = kept.groupBy(row).pivot(column, values).agg(
        F.coalesce(F.sum(value), F.lit(0)).alias("sum"), counted.alias("count")
    )
    return pivoted.na.fill(0)


def reshape_matrix(df: DataFrame, ids: list[str], measures: list[str], on_rows: str = "measure", value: str = "value") -> DataFrame:
    """Move measure columns into rows: one row per (ids, measure) with its value."""
    return df.unpivot(ids, measures, on_rows, value)


def reconcile_totals(whole: DataFrame, parts: DataFrame, measure: str) -> DataFrame:
    """Totals of two tables and the remainder (whole minus parts), in one row."""
    zero = F.lit(0).cast(dict(whole.dtypes)[measure])
    both = whole.select(F.col(measure).alias("w"), zero.alias("p")).unionByName(
        parts.select(zero.alias("w"), F.col(measure).alias("p"))
    )
    totals = both.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("whole_total"), F.coalesce(F.sum("p"), F.lit(0)).alias("parts_total"))
    return totals.withColumn("remainder", F.col("whole_total") - F.col("parts_total"))


def stack_tables(frames: list[DataFrame], columns: str = "common", ordinal: str = "source_ordinal") -> DataFrame:
    """Ordered UNION ALL by name over the shared (or all) columns, tagged with the input's ordinal."""
    if columns == "common":
        shared = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
        parts = [f.select(*shared).withColumn(ordinal, F.lit(i)) for i, f in enumerate(frames)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    out = frames[0].withColumn(ordinal, F.lit(0))
    for i, f in enumerate(frames[1:], start=1):
        out = out.unionByName(f.withColumn(ordinal, F.lit(i)), allowMissingColumns=True)
    return out


def insert_section_headers(df: DataFrame, section: str, label_col: str, sections: DataFrame, kind_col: str = "row_kind") -> DataFrame:
    """Put a header row (``A.) value``, null measures) before each section's rows.

    ``sections`` holds ``section`` letters and the section value (as from ``letter_sections``).
    """
    value_col = [c for c in sections.columns if c not in ("section", "section_rank")][0]
    headers = sections.select(
        F.col("section"), F.concat(F.col("section"), F.lit(".) "), F.col(value_col)).alias(label_col),
        F.lit("header").alias(kind_col),
    )
    return headers.unionByName(df.withColumn(kind_col, F.coalesce(F.col(kind_col), F.lit("data")) if kind_col in df.columns else F.lit("data")), allowMissingColumns=True)
