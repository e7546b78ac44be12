"""HTML report output, rendered on the executors.

A numbered list is cut into pages of a fixed number of rows, and the pages are dealt out to
tasks, so that a longer list takes more tasks, not larger ones.  Each row becomes one
escaped ``<tr>`` fragment, each page collects at most ``rows_per_page`` fragments (a
bounded group), sorts them by ``seq_no`` and is written as its own UTF-8 file under
``page=<n>/``.  Summaries are small tables and are rendered into one index page.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import html_escape

PAGE_HEAD = '<!DOCTYPE html><html><head><meta charset="utf-8"><title>{title}</title></head><body>'
PAGE_TAIL = "</body></html>"
# A task holds and sorts the text of all its pages, so this bounds its memory: about 35 MB of text for parcels.
ROWS_PER_TASK = 50_000


def _escape_text(text: str) -> str:
    return (
        text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;").replace("'", "&#x27;")
    )


def row_html(columns: list[str]) -> Column:
    """One table row with every cell escaped; a null cell is empty text."""
    cells = [F.concat(F.lit("<td>"), F.coalesce(html_escape(F.col(c)), F.lit("")), F.lit("</td>")) for c in columns]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def header_html(columns: list[str]) -> str:
    return "<tr>" + "".join(f"<th>{_escape_text(c)}</th>" for c in columns) + "</tr>"


def html_pages(
    numbered: DataFrame, title: str, rows_per_page: int = 500, seq_col: str = "seq_no", record_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (pages, manifest): one HTML document and one manifest row per page.

    Only one page (at most ``rows_per_page`` rows) is ever gathered into one row, and a task
    renders about ``ROWS_PER_TASK`` rows.  ``record_count`` saves counting the list for that.
    """
    columns = numbered.columns
    n_rows = numbered.count() if record_count is None else record_count
    n_pages = max(1, math.ceil(n_rows / rows_per_page))
    n_tasks = min(n_pages, max(numbered.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)))
    paged = numbered.withColumn("_page", ((F.col(seq_col) - 1) / rows_per_page).cast("long") + 1)
    # Dealt out before they are rendered and gathered: rows are shorter than their HTML.
    rows = paged.repartition(n_tasks, "_page").select("_page", F.col(seq_col).alias("_seq"), row_html(columns).alias("_html"))
    per_page = rows.groupBy(F.col("_page").alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("_seq", "_html"))).alias("_rows")
    )
    extents = paged.groupBy(F.col("_page").alias("page")).agg(
        F.min(seq_col).alias("first_seq"), F.max(seq_col).alias("last_seq"), F.count(F.lit(1)).alias("row_count")
    )
    total = numbered.agg(F.count(F.lit(1)).alias("_total"))
    empty_page = total.where(F.col("_total") == 0).select(
        F.lit(1).cast("long").alias("page"), F.lit(None).cast("long").alias("first_seq"),
        F.lit(None).cast("long").alias("last_seq"), F.lit(0).cast("long").alias("row_count"),
        F.array().cast("array<struct<_seq:bigint,_html:string>>").alias("_rows"),
    )
    head = PAGE_HEAD.format(title=_escape_text(title))
    documents = per_page.unionByName(empty_page.select("page", "_rows")).select(
        "page",
        F.concat(
            F.lit(head + f"<h1>{_escape_text(title)}</h1><p>Page "),
            F.col("page").cast("string"),
            F.lit("</p><table>" + header_html(columns)),
            F.array_join(F.transform("_rows", lambda r: r["_html"]), ""),
            F.lit("</table>" + PAGE_TAIL),
        ).alias("value"),
    )
    manifest = extents.unionByName(empty_page.drop("_rows"))
    return documents, manifest


def write_html_pages(numbered: DataFrame, path: str, title: str, rows_per_page: int = 500, record_count: int | None = None) -> DataFrame:
    """Write one HTML file per page under ``path/page=<n>/`` and return the page manifest."""
    documents, manifest = html_pages(numbered, title, rows_per_page, record_count=record_count)
    if record_count is not None:
        documents = documents.withColumn(
            "value", F.replace(F.col("value"), F.lit("</h1>"), F.lit(f"</h1><p>Records: {record_count}</p>"))
        )
    documents.write.mode("errorifexists").partitionBy("page").text(path)
    return manifest


def summary_table_html(df: DataFrame, caption: str) -> DataFrame:
    """One row holding a small table (a report summary) as escaped HTML, rows in order."""
    columns = df.columns
    order = "position" if "position" in columns else columns[0]
    rows = df.select(F.col(order).alias("_o"), row_html(columns).alias("_html"))
    return rows.agg(
        F.concat(
            F.lit(f"<h2>{_escape_text(caption)}</h2><table>{header_html(columns)}"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_o", "_html"))), lambda r: r["_html"]), ""),
            F.lit("</table>"),
        ).alias("value")
    )


def write_report_index(
    spark: SparkSession, path: str, title: str, summaries: list[tuple[str, DataFrame]], record_count: int, pages_dir: str
) -> None:
    """Write the report's index page: title, each summary table in order, record count."""
    head = PAGE_HEAD.format(title=_escape_text(title)) + f"<h1>{_escape_text(title)}</h1>"
    tail = f"<p>Records: {record_count}</p><p>List pages: {_escape_text(pages_dir)}</p>" + PAGE_TAIL
    fragments = spark.createDataFrame([(-1, "")], "_i int, value string")
    for i, (caption, df) in enumerate(summaries):
        part = summary_table_html(df, caption).select(F.lit(i).alias("_i"), "value")
        fragments = fragments.unionByName(part)
    body = fragments.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_i", "value"))), lambda r: r["value"]), "").alias("b")
    )
    page = body.select(F.concat(F.lit(head), F.col("b"), F.lit(tail)).alias("value"))
    page.coalesce(1).write.mode("errorifexists").text(path)
