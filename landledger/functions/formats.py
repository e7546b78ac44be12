"""Scalar Column expressions used by the reports: keys, number and date formats, parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NO_RECORD = "Kayit Yok"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_parcel_key(block: ColumnOrName, parcel: ColumnOrName, sep: str = "/") -> Column:
    """Cadastral key such as ``123/4``; a missing side is empty and the separator stays."""
    return F.concat(
        F.coalesce(format_plain_integer(block), F.lit("")),
        F.lit(sep),
        F.coalesce(_col(parcel).cast("string"), F.lit("")),
    )


def format_grouped(c: ColumnOrName, decimals: int = 2) -> Column:
    """Comma thousands separators and a fixed number of decimals; null stays null."""
    return F.format_number(_col(c), decimals)


def format_plain_integer(c: ColumnOrName) -> Column:
    """A whole number as plain digits, without grouping (ids, years, block numbers)."""
    return _col(c).cast("long").cast("string")


def parse_grouped_number(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Read ``1,234.50`` back as a decimal; unreadable text gives null."""
    return F.replace(_col(c), F.lit(","), F.lit("")).try_cast(f"decimal({precision},{scale})")


def to_numeric(c: ColumnOrName, dtype: str = "double", strict: bool = True) -> Column:
    """Numeric cast; the lenient form gives null for text that does not read."""
    return _col(c).cast(dtype) if strict else _col(c).try_cast(dtype)


def parse_datetime(c: ColumnOrName, strict: bool = False) -> Column:
    """To ``timestamp_ntz``; unparseable values become null, or raise when strict."""
    return _col(c).cast("timestamp_ntz") if strict else _col(c).try_cast("timestamp_ntz")


def format_date(c: ColumnOrName) -> Column:
    """Day-month-year text (``dd-MM-yyyy``) of a date or of a timestamp's date part."""
    return F.date_format(_col(c).cast("date"), "dd-MM-yyyy")


def year_of(c: ColumnOrName) -> Column:
    return F.year(_col(c))


def amount_with_unit(amount: ColumnOrName, unit: ColumnOrName, decimals: int = 2) -> Column:
    """``1,250.00 TL``; null when either the amount or the unit is null."""
    return F.concat(format_grouped(amount, decimals), F.lit(" "), _col(unit))


def replace_text(c: ColumnOrName, pairs: list[tuple[str, str]]) -> Column:
    """Literal substring replacements, applied in order."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def display_null(c: ColumnOrName, text: str = "") -> Column:
    """Show a missing value as blank (or as a label such as "no record")."""
    return F.coalesce(_col(c).cast("string"), F.lit(text))


def html_escape(c: ColumnOrName) -> Column:
    """Escape ``& < > " '`` as HTML entities; ``&`` first so entities are not doubled."""
    return replace_text(
        _col(c).cast("string"),
        [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")],
    )


def xml_escape(c: ColumnOrName) -> Column:
    return replace_text(
        _col(c).cast("string"),
        [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")],
    )


def layer_file_name(c: ColumnOrName, extension: str) -> Column:
    """Last dotted segment of a qualified layer name plus an extension."""
    return F.concat(F.substring_index(_col(c), ".", -1), F.lit(extension))


# Forms a clerk may type a permit date in, after trimming blanks.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
DOTTED_DATE = r"^(\d{2})\.(\d{2})\.(\d{4})$"


def parse_clerk_date(c: ColumnOrName) -> Column:
    """Lenient date parse of clerk-typed text.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time dropped, but it must be a real
    time) and ``dd.MM.yyyy``, each a real calendar date.  Any year from 1 to 9999 is kept.
    Everything else gives null.
    """
    t = F.trim(_col(c))

    def ymd(y: Column, m: Column, d: Column) -> Column:
        return F.try_to_timestamp(F.concat_ws("-", y, m, d), F.lit("yyyy-MM-dd")).cast("date")

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    valid_time = F.try_to_timestamp(
        F.concat_ws(" ", F.lit("2000-01-01"), F.concat_ws(":", g(ISO_DATE_TIME, 4), g(ISO_DATE_TIME, 5), g(ISO_DATE_TIME, 6))),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    ).isNotNull()
    return (
        F.when(t.rlike(ISO_DATE), ymd(g(ISO_DATE, 1), g(ISO_DATE, 2), g(ISO_DATE, 3)))
        .when(t.rlike(ISO_DATE_TIME) & valid_time, ymd(g(ISO_DATE_TIME, 1), g(ISO_DATE_TIME, 2), g(ISO_DATE_TIME, 3)))
        .when(t.rlike(DOTTED_DATE), ymd(g(DOTTED_DATE, 3), g(DOTTED_DATE, 2), g(DOTTED_DATE, 1)))
    )


def clerk_date_state(raw: ColumnOrName, parsed: ColumnOrName) -> Column:
    """``missing`` for null or blank text, ``parsed`` when it read, else ``invalid``."""
    r = _col(raw)
    return (
        F.when(r.isNull() | (F.trim(r) == ""), F.lit("missing"))
        .when(_col(parsed).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("invalid"))
    )


def plain_name(c: ColumnOrName) -> Column:
    """A name for comparing spellings: without outer blanks, in lower case, every dotted or dotless i a plain one."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), "[Iİıi]\u0307?", "i"))


def classify_rows(kind: ColumnOrName, classes: dict[str, str] | None = None, default: str = "") -> Column:
    """A display class per row role (header, subtotal, total ...), for emphasis when rendering."""
    classes = classes or {"header": "section-header", "subtotal": "subtotal", "total": "grand-total"}
    k = _col(kind)
    expr = None
    for role, css in classes.items():
        expr = F.when(k == F.lit(role), F.lit(css)) if expr is None else expr.when(k == F.lit(role), F.lit(css))
    return expr.otherwise(F.lit(default))


def folder_name(layer: str) -> str:
    """A folder name that no other layer shares: ``_`` is doubled, other signs become ``_<hex>_``."""
    signs = {"_": "__", **{ch: f"_{ord(ch):x}_" for ch in layer if not (ch.isalnum() or ch in "._-")}}
    return "".join(signs.get(ch, ch) for ch in layer)
