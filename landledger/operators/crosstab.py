"""Zero-filled crosstabs with row and column margins, kept in long form.

The counts are aggregated first (a partial aggregate, so a key holding a third of all rows
is combined map-side) and written once, so the input is scanned once however many
branches read the counts.  Only then is the table densified: the product of the distinct
level values is left-joined to the counts.  Margins are sums over the dense table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import staged

ROW_TOTAL = "Yatay Toplam"
COLUMN_TOTAL = "Dikey Toplam"


def count_cells(df: DataFrame, row: str, levels: list[str], count_name: str) -> DataFrame:
    """Rows per observed cell, written once for the branches that read it."""
    return staged(df.groupBy(row, *levels).agg(F.count(F.lit(1)).alias(count_name)), "crosstab")


def crosstab(
    cells: DataFrame, row: str, levels: list[str], count_name: str, allowed: dict[str, list[str]] | None = None
) -> DataFrame:
    """``cells`` with zeros for every combination of observed values that has no rows.

    ``allowed`` restricts a level's domain (after the domains are observed over all rows),
    so a row label whose rows all fall outside it still gets a row of zeros.
    """
    product = cells.select(row).where(F.col(row).isNotNull()).distinct()
    for level in levels:
        values = cells.select(level).where(F.col(level).isNotNull()).distinct()
        if level in (allowed or {}):
            values = values.where(F.col(level).isin(allowed[level]))
        product = product.crossJoin(values)  # the table that is asked for has a line for each combination
    keys = [row, *levels]
    return product.join(cells, keys, "left").select(
        *keys, F.coalesce(F.col(count_name), F.lit(0).cast("long")).alias(count_name)
    )


def add_margins(
    dense: DataFrame,
    row: str,
    levels: list[str],
    measure: str,
    row_total: str = ROW_TOTAL,
    column_total: str = COLUMN_TOTAL,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Row totals (levels labelled ``row_total``), column totals and their corner.

    ``labels`` are the row labels that get a total; those of ``dense`` when not given, which
    has none when a level has no values at all.
    """
    per_row = dense.groupBy(row).agg(F.sum(measure).alias(measure))
    if labels is not None:
        per_row = labels.join(per_row, row, "left")
    per_cell = dense.groupBy(*levels).agg(F.sum(measure).alias(measure))
    corner = dense.agg(F.sum(measure).alias(measure))
    zero = F.lit(0).cast("long")

    def shaped(frame: DataFrame, row_value: Column | None, level_value: Column | None) -> DataFrame:
        cols = [row_value.alias(row) if row_value is not None else F.col(row)]
        cols += [level_value.alias(lv) if level_value is not None else F.col(lv) for lv in levels]
        return frame.select(*cols, F.coalesce(F.col(measure), zero).cast("long").alias(measure))

    return (
        dense.select(row, *levels, F.col(measure).cast("long").alias(measure))
        .unionByName(shaped(per_row, None, F.lit(row_total)))
        .unionByName(shaped(per_cell, F.lit(column_total), None))
        .unionByName(shaped(corner, F.lit(column_total), F.lit(row_total)))
    )


def row_positions(
    table: DataFrame, row: str, pinned: str | None = None, column_total: str = COLUMN_TOTAL
) -> DataFrame:
    """One position per row label: the pinned label first, others by code point, total last.

    Works over the distinct row labels of a crosstab, a bounded set.
    """
    labels = table.select(row).distinct()
    order = [
        (F.col(row) == F.lit(column_total)).cast("int"),
        F.coalesce((F.col(row) != F.lit(pinned)).cast("int"), F.lit(1)) if pinned is not None else F.lit(0),
        F.col(row),
    ]
    return labels.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def crosstab_report(
    df: DataFrame,
    row: str,
    levels: list[str],
    count_name: str,
    pinned: str | None = None,
    allowed: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Dense crosstab with margins and a ``position`` per row label, in long form."""
    cells = count_cells(df, row, levels, count_name)
    labels = cells.select(row).where(F.col(row).isNotNull()).distinct()
    table = add_margins(crosstab(cells, row, levels, count_name, allowed), row, levels, count_name, labels=labels)
    positions = row_positions(table, row, pinned)
    return table.join(positions, row).select("position", row, *levels, count_name)
