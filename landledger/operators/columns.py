"""Column-level operators: projections, renames, null handling and recodes.

All are single ``select``/``withColumns`` projections; names match exactly (case
included), so a report never drops a column it needs because of a differently cased twin.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns a register view carries for the database rather than the reader: object and
# global ids, geometry and its measures, and edit-tracking fields.
SYSTEM_COLUMNS = (
    "objectid", "OBJECTID", "shape", "SHAPE", "shape_area", "shape_length", "SHAPE.STArea()",
    "SHAPE.STLength()", "created_user", "created_date", "last_edited_user", "last_edited_date",
    "edited_at", "globalid", "GlobalID",
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Select columns by position, keeping their exact names.

    Spark resolves names without case, so ``Malik`` and ``malik`` in one frame cannot be
    told apart by name; positions can.
    """
    names = df.columns
    tmp = [f"_p{i}" for i in range(len(names))]
    return df.toDF(*tmp).select(*[F.col(tmp[i]).alias(names[i]) for i in positions])


def drop_system_columns(df: DataFrame, extra: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """Drop the standing system columns plus ``extra``, except those in ``keep``; absent names are ignored."""
    drop = (set(SYSTEM_COLUMNS) | set(extra)) - set(keep)
    return select_positions(df, [i for i, c in enumerate(df.columns) if c not in drop])


def exclude_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Per-report deny list (exact names)."""
    names = set(names)
    return select_positions(df, [i for i, c in enumerate(df.columns) if c not in names])


def keep_columns(df: DataFrame, names: list[str], order: str = "source") -> DataFrame:
    """Allow list: in source order (absent names ignored) or in the given order."""
    if order == "source":
        wanted = set(names)
        return select_positions(df, [i for i, c in enumerate(df.columns) if c in wanted])
    return select_positions(df, [df.columns.index(c) for c in names if c in df.columns])


def drop_columns_containing(df: DataFrame, fragments: Iterable[str]) -> DataFrame:
    """Drop columns whose name contains any fragment (such as join suffixes)."""
    fragments = list(fragments)
    return select_positions(df, [i for i, c in enumerate(df.columns) if not any(f in c for f in fragments)])


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of several columns with the same name."""
    seen: dict[str, int] = {}
    for i, c in enumerate(df.columns):
        seen.setdefault(c, i)
    return select_positions(df, list(seen.values()))


def label_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename to display labels; unknown keys are ignored."""
    names = [mapping.get(c, c) for c in df.columns]
    return df.toDF(*names)


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to a 0-based position; past the end means last."""
    idx = df.columns.index(name)
    others = [i for i in range(len(df.columns)) if i != idx]
    position = min(max(position, 0), len(others))
    return select_positions(df, others[:position] + [idx] + others[position:])


def filter_group(df: DataFrame, column: str, value) -> DataFrame:
    """Rows of one key value; a null value selects nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def find_rows(df: DataFrame, column: str, labels, position: str = "position") -> DataFrame:
    """Positions of rows whose label equals a text, is in a set, or is in a DataFrame's first column."""
    if isinstance(labels, DataFrame):
        key = labels.columns[0]
        return df.join(labels.select(F.col(key).alias(column)), column, "left_semi").select(position)
    values = [labels] if isinstance(labels, str) else list(labels)
    return df.where(F.col(column).isin(values)).select(position)


def fill_nulls(df: DataFrame, default=None, per_column: dict | None = None) -> DataFrame:
    """Per-column labels first, then one default for the remaining columns of its type."""
    out = df
    if per_column:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in per_column.items() if c in out.columns})
    if default is not None:
        out = out.na.fill(default)
    return out


def sentinel_to_null(df: DataFrame, sentinels: Iterable, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn whole-cell sentinel values back into null."""
    sentinels = list(sentinels)
    cols = list(columns) if columns is not None else df.columns
    return df.withColumns({c: F.when(F.col(c).isin(sentinels), F.lit(None)).otherwise(F.col(c)) for c in cols})


def recode_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Whole-value recode; unmapped values pass through; a ``None`` key recodes nulls."""
    c = F.col(column)
    expr = F.when(c.isNull(), F.lit(mapping[None])) if None in mapping else None
    for old, new in mapping.items():
        if old is None:
            continue
        expr = F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new))
    return df if expr is None else df.withColumn(column, expr.otherwise(c))
