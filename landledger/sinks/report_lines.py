"""HTML reports written line by line, so that a report of any length needs no large page in memory.

A report is a table of lines: ``position``, ``row_class`` ("header", "data", "total") and
``cells``, texts.  Lines fill files of a fixed number of lines; the first is ``report.html``, and
each links to its neighbours.  A short report is one file.  Tasks write their own files and give
them the same name and content when they run again.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.formats import classify_rows, html_escape
from landledger.session import qualified

LINES_PER_FILE = 5_000
STYLE = ".section-header, .grand-total { font-weight: bold; background: #eee } td { padding: 0 1em }"
HEAD = '<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>{title}</title><style>' + STYLE.replace("{", "{{").replace("}", "}}") + "</style></head><body>\n"


def file_name(number: int) -> str:
    """The name of a report's file, numbered from 0."""
    return f"report-{number + 1}.html" if number else "report.html"


def line_html(row_class: Column, cells: Column) -> Column:
    """One table row, marked by its class, with every cell escaped; a header opens a new table."""
    header = row_class == "header"
    tag = F.when(header, "th").otherwise("td")
    body = F.array_join(F.transform(cells, lambda c: F.concat(F.lit("<"), tag, F.lit(">"), F.coalesce(html_escape(c), F.lit("")), F.lit("</"), tag, F.lit(">"))), "")
    row = F.concat(F.lit('<tr class="'), classify_rows(row_class, default="record"), F.lit('">'), body, F.lit("</tr>"))
    return F.concat(F.when(header, "</table>\n<table>\n").otherwise(""), row)


def write_report(lines: DataFrame, folder: str, title: str, record_count: int, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Write ``lines`` as UTF-8 HTML files into ``folder``; returns each ``file`` with its number of ``lines``."""
    uri = qualified(lines.sparkSession, folder)
    last = (lines.agg(F.max("position")).first()[0] or 1) - 1
    n_files = last // lines_per_file + 1

    def links(number: int) -> str:
        beside = [(n, word) for n, word in ((number - 1, "Previous"), (number + 1, "Next")) if 0 <= n < n_files]
        return "".join(f'<a href="{file_name(n)}">{word}</a> ' for n, word in beside)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(uri)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(batch["file"], batch["html"], strict=True))
        for number, of_file in groupby(rows, key=lambda row: row[0]):
            written = 0
            with store.open_output_stream(f"{root}/{file_name(number)}") as out:
                top = f"<h1>{html.escape(title)}</h1><p>Records: {record_count}</p>{links(number)}<table>\n"
                out.write((HEAD.format(title=html.escape(title)) + top).encode())
                for _, row in of_file:
                    out.write(f"{row}\n".encode())
                    written += 1
                out.write(f"</table>{links(number)}</body></html>\n".encode())
            yield pd.DataFrame({"file": [file_name(number)], "lines": [written]})

    rows = lines.select(
        F.floor((F.col("position") - 1) / lines_per_file).cast("long").alias("file"), "position", line_html(F.col("row_class"), F.col("cells")).alias("html")
    )
    written = rows.repartition("file").sortWithinPartitions("file", "position").mapInPandas(write, "file string, lines long")
    # Collected, so that the files exist when this returns; one short row each.
    return lines.sparkSession.createDataFrame(written.collect(), "file string, lines long")
