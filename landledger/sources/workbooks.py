"""Spreadsheet workbooks (``.xlsx``) as a Spark data source: one code list per sheet, one table per sheet name.

``spark.read.format("workbook").load(folder)`` reads every sheet of every workbook, one partition
per sheet.  A sheet's XML is parsed as a stream, a row at a time, so its size doesn't matter; only
the texts that a workbook's sheets share are held in memory, as one Arrow array.  Planning reads
each workbook's list of sheets and no cells.  A lost task reads its sheet again.

An empty folder gives an empty table, a sheet without rows has none, and a cell without a value is
null.  Rows and cells that don't say where they stand follow the ones before them.
"""

from __future__ import annotations

import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from landledger.session import qualified

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
SHARED_TEXTS = "xl/sharedStrings.xml"
#: Shared texts that are turned into an Arrow array at a time.
TEXTS_PER_CHUNK = 100_000


@dataclass
class Sheet(InputPartition):
    """A sheet of a workbook: where the file is, the sheet's name and its part of the file."""

    uri: str
    name: str
    part: str


def elements(stream, tag: str) -> Iterator[ET.Element]:
    """The elements called ``tag``, each dropped after use, so that a document of any length can be read."""
    above = []
    for event, element in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == MAIN + tag:
            yield element
            above[-1].clear()


def text_of(element: ET.Element) -> str:
    """A text with its formatted pieces joined; reading aids beside it are left out."""
    return "".join(t.text or "" for t in [*element.findall(f"{MAIN}t"), *element.findall(f"{MAIN}r/{MAIN}t")])


def column_of(reference: str) -> int:
    """The place of a cell's column, from 0: A is 0, Z is 25, AA is 26."""
    place = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def shared_texts(book: zipfile.ZipFile) -> pa.Array:
    chunks, texts = [], []
    if SHARED_TEXTS in book.namelist():
        with book.open(SHARED_TEXTS) as stream:
            for element in elements(stream, "si"):
                texts.append(text_of(element))
                if len(texts) == TEXTS_PER_CHUNK:
                    chunks.append(pa.array(texts, type=pa.large_string()))
                    texts = []
    return pa.concat_arrays([*chunks, pa.array(texts, type=pa.large_string())])


def rows_of(book: zipfile.ZipFile, part: str) -> Iterator[tuple[int, list[str | None]]]:
    """Number and cell texts of each row of a sheet."""
    shared, number = None, 0
    with book.open(part) as stream:
        for row in elements(stream, "row"):
            number = int(row.get("r") or number + 1)
            cells: list[str | None] = []
            for cell in row.findall(f"{MAIN}c"):
                value, kind = cell.find(f"{MAIN}v"), cell.get("t")
                place = column_of(cell.get("r")) if cell.get("r") else len(cells)
                cells += [None] * (place + 1 - len(cells))
                if kind == "inlineStr":
                    cells[place] = text_of(cell.find(f"{MAIN}is"))
                elif value is not None and kind == "s":
                    shared = shared_texts(book) if shared is None else shared
                    cells[place] = shared[int(value.text)].as_py()
                elif value is not None:
                    cells[place] = value.text
            yield number, cells


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, pattern: str) -> None:
        self.folder, self.pattern = folder, pattern

    def partitions(self) -> list[Sheet]:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = []
        for info in sorted(store.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda info: info.path):
            if info.type != fs.FileType.File or not fnmatch(info.base_name, self.pattern):
                continue
            uri = self.folder.rstrip("/") + info.path[len(root.rstrip("/")) :]
            with store.open_input_file(info.path) as file, zipfile.ZipFile(file) as book:
                links = {link.get("Id"): link.get("Target") for link in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
                for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet"):
                    part = posixpath.normpath(posixpath.join("/xl", links[sheet.get(RELATION)])).lstrip("/")
                    found.append(Sheet(uri, sheet.get("name"), part))
        return found

    def read(self, partition: Sheet) -> Iterator[tuple]:
        if partition is None:  # a folder without workbooks
            return
        store, path = fs.FileSystem.from_uri(partition.uri)
        with store.open_input_file(path) as file, zipfile.ZipFile(file) as book:
            for number, cells in rows_of(book, partition.part):
                yield partition.uri, partition.name, number, cells


class WorkbookSource(DataSource):
    """Options: ``path``, a folder with its scheme, and ``pattern`` of file names."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return "file string, sheet string, row_no long, cells array<string>"

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options["path"], self.options.get("pattern", "*.xlsx"))


def read_workbook_cells(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every row of every sheet of the workbooks under ``path``: (file, sheet, row_no, cells)."""
    spark.dataSource.register(WorkbookSource)
    return spark.read.format("workbook").option("pattern", pattern).load(qualified(spark, path))


def code_lists(cells: DataFrame, header_rows: int = 1) -> DataFrame:
    """Code lists from sheets laid out as ``code, description`` under a header row."""
    body = cells.where(F.col("row_no") > header_rows)
    return body.select(
        "sheet", "file", "row_no",
        F.try_element_at("cells", F.lit(1)).alias("code"),
        F.try_element_at("cells", F.lit(2)).alias("description"),
    ).where(F.col("code").isNotNull())


def ingest_workbooks(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of workbooks into one code-list table per sheet name.

    With ``out_dir`` the tables are written as ``sheet=<name>`` partitions of one dataset.
    """
    lists = code_lists(read_workbook_cells(spark, path))
    if out_dir is None:
        return lists
    lists.write.mode("errorifexists").partitionBy("sheet").parquet(out_dir)
    return spark.read.parquet(out_dir)
