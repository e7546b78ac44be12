"""Sectioned tables: first-appearance order, lettered sections and header rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_in_order(df: DataFrame, column: str, order_by: str = "row_id") -> DataFrame:
    """Distinct non-null values of ``column`` with their first ``order_by`` (partial aggregate)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_by).alias("first_seen"))
    )


def section_letters(n: Column) -> Column:
    """Spreadsheet-style letters for a 1-based rank: A..Z, AA..ZZ, AAA and so on."""
    start = F.struct(n.cast("long").alias("rest"), F.lit("").alias("text"))

    def prepend(done: Column, _: Column) -> Column:
        before = done["rest"] - 1
        letter = F.char(before % 26 + F.ascii(F.lit("A")))
        longer = F.struct(F.floor(before / 26).alias("rest"), F.concat(letter, done["text"]).alias("text"))
        return F.when(done["rest"] > 0, longer).otherwise(done)

    # 14 letters number more sections than a bigint can count.
    return F.aggregate(F.sequence(F.lit(1), F.lit(14)), start, prepend, lambda done: done["text"])


def letter_sections(df: DataFrame, column: str, order_by: str = "row_id") -> DataFrame:
    """One row per section value: ``section_rank`` by first appearance and its ``section`` letters.

    Runs over the distinct section values only, which are few, so one window is enough.
    """
    firsts = distinct_in_order(df, column, order_by)
    ranked = firsts.withColumn(
        "section_rank", F.row_number().over(Window.orderBy("first_seen", column)).cast("long")
    )
    return ranked.withColumn("section", section_letters(F.col("section_rank"))).drop("first_seen")


def header_label(section: Column, value: Column) -> Column:
    """Section header text such as ``A.) owner``."""
    return F.concat(section, F.lit(".) "), value)
