"""Pop-up record cards and attachment links, as Column expressions over whole tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.functions.formats import html_escape

SLOT = re.compile(r"\{([^{}]*)\}")

# First href attribute: the name in any case, optional blanks around "=", a quoted value.
HREF = r"""(?i)(?:^|[^\w:-])href\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def _plain_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("string")
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.format_string("%.2f", c)
    return c.cast("string")


def render_record_cards(df: DataFrame, template: str) -> Column:
    """Fill ``{slot}`` placeholders with the row's values, HTML-escaped; null is empty text.

    Slot names are trimmed and matched to columns ignoring case; a slot may repeat; an
    unknown slot raises before any job runs.  Text outside slots is kept as is.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    pieces: list[Column] = []
    pos = 0
    for m in SLOT.finditer(template):
        pieces.append(F.lit(template[pos : m.start()]))
        key = m.group(1).strip().lower()
        if key not in by_name:
            raise KeyError(f"unknown slot {m.group(0)!r} in card template")
        field = by_name[key]
        value = _plain_text(F.col(field.name), field.dataType)
        pieces.append(F.coalesce(html_escape(value), F.lit("")))
        pos = m.end()
    pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def first_link(html: Column) -> Column:
    """Value of the first href attribute, or null when there is none or it is empty."""
    double = F.regexp_extract(html, HREF, 1)
    single = F.regexp_extract(html, HREF, 2)
    return F.coalesce(F.nullif(double, F.lit("")), F.nullif(single, F.lit("")))
