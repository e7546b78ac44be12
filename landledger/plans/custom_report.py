"""The whole configurable report: a crosstab and a numbered list, as lines with readers' labels.

A specification names the table's row key, the levels across, which of their values count and in
which order, and the list's columns.  Both parts are written as tables of lines and then as one
HTML report.  Numbering never sorts the list in one task; the crosstab is as large as the report's
reader asks for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.functions.formats import NO_RECORD, display_null, format_date, format_grouped
from landledger.operators.crosstab import COLUMN_TOTAL, ROW_TOTAL, add_margins, count_cells, crosstab, row_positions
from landledger.operators.numbering import OrderKey, number_rows
from landledger.session import new_run_dir
from landledger.sinks.report_lines import write_report
from landledger.sources.tables import read_table

NUMBER_LABEL = "Sıra No"


@dataclass(frozen=True)
class LineReport:
    title: str
    row: str
    levels: list[str]
    sort_key: str
    columns: list[str]
    #: The values of a level that count, in the order of their columns; other levels show all of theirs.
    limited: dict[str, list[str]] = field(default_factory=dict)
    labels: dict[str, str] = field(default_factory=dict)
    #: Shown first among the row keys.
    pinned: str | None = None

    def label(self, column: str) -> str:
        return self.labels.get(column, column)


BUILDING_LAWSUITS = LineReport(
    title="Yapı Davaları",
    row="district",
    levels=["case_status", "subject"],
    limited={"case_status": ["Devam Ediyor", "Temyizde"]},
    sort_key="filed_on",
    columns=["building_no", "filed_on", "claim_value"],
    labels={"district": "İlçe Adı", "building_no": "Yapı No", "filed_on": "Dava Açılış Tarihi"},
)


def shown(df: DataFrame, column: str) -> Column:
    """A cell's text: dates as day-month-year, amounts grouped with two decimals, other values plain, nulls empty."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.DateType | T.TimestampType | T.TimestampNTZType):
        return display_null(format_date(column))
    if isinstance(kind, T.DecimalType):
        return display_null(format_grouped(column))
    return display_null(column)


def lines(df: DataFrame, position: Column, part: str, row_class: Column, cells: Column) -> DataFrame:
    return df.select(position.cast("long").alias("position"), F.lit(part).alias("part"), row_class.alias("row_class"), cells.alias("cells"))


def matrix_lines(df: DataFrame, spec: LineReport) -> DataFrame:
    """The crosstab's lines: headings, one line per row key with zeros shown, and the column totals."""
    keys = [spec.row, *spec.levels]
    counted = count_cells(df.select(*[F.coalesce(k, F.lit(NO_RECORD)).alias(k) for k in keys]), spec.row, spec.levels, "n")
    # A value that counts has its columns even where no row has it.
    asked = [tuple(value if k == level else None for k in keys) for level, values in spec.limited.items() for value in values]
    domain = df.sparkSession.createDataFrame(asked, ", ".join(f"`{k}` string" for k in keys)).withColumn("n", F.lit(0).cast("long"))
    labels = counted.select(spec.row).distinct()
    dense = crosstab(counted.unionByName(domain), spec.row, spec.levels, "n", spec.limited)
    table = add_margins(dense, spec.row, spec.levels, "n", labels=labels)

    def place(level: str) -> Column:
        return F.array_position(F.array(*map(F.lit, spec.limited[level])), F.col(level)) if level in spec.limited else F.lit(0)

    is_total = F.col(spec.levels[0]) == ROW_TOTAL
    heading = F.when(is_total, ROW_TOTAL).otherwise(F.concat_ws(" / ", *spec.levels))
    order = [c.alias(f"_{i}") for i, c in enumerate([is_total, *[c for level in spec.levels for c in (place(level), F.col(level))]])]
    across = F.array_sort(F.collect_list(F.struct(*order, heading.alias("heading"), F.col("n").cast("string").alias("n"))))
    rows = table.groupBy(spec.row).agg(across.alias("across")).join(row_positions(table, spec.row, spec.pinned), spec.row)
    is_last = F.col(spec.row) == COLUMN_TOTAL
    body = lines(
        rows, F.col("position") + 1, "matrix", F.when(is_last, "total").otherwise("data"), F.concat(F.array(spec.row), F.col("across.n"))
    )
    headings = F.concat(F.array(F.lit(spec.label(spec.row))), F.col("across.heading"))
    return body.unionByName(lines(rows.where(is_last), F.lit(1), "matrix", F.lit("header"), headings))


def list_lines(df: DataFrame, spec: LineReport, before: int) -> DataFrame:
    """The list's lines after ``before`` others: headings, then every row by the sort key, nulls last, then ``row_id``."""
    needed = df.select(*dict.fromkeys(["row_id", spec.sort_key, *spec.columns]))
    numbered = number_rows(needed, [OrderKey(spec.sort_key), OrderKey("row_id")], "_number")
    cells = F.array(F.col("_number").cast("string"), *[shown(needed, c) for c in spec.columns])
    body = lines(numbered, F.col("_number") + before + 1, "list", F.lit("data"), cells)
    headings = F.array(F.lit(NUMBER_LABEL), *[F.lit(spec.label(c)) for c in spec.columns])
    return lines(df.sparkSession.range(1), F.lit(before + 1), "list", F.lit("header"), headings).unionByName(body)


def custom_report(df: DataFrame, spec: LineReport, out_dir: str) -> DataFrame:
    """Write the report's tables ``matrix`` and ``list`` and its HTML files below ``out_dir``; returns all lines.

    ``df`` needs a unique ``row_id``.  A line has its ``position`` from 1, its ``part``, its
    ``row_class`` ("header", "data" or "total") and its ``cells``.
    """
    spark = df.sparkSession
    matrix_lines(df, spec).write.parquet(f"{out_dir}/matrix")
    matrix = spark.read.parquet(f"{out_dir}/matrix")
    list_lines(df, spec, matrix.count()).write.parquet(f"{out_dir}/list")
    listed = spark.read.parquet(f"{out_dir}/list")
    report = matrix.unionByName(listed)
    write_report(report, f"{out_dir}/html", spec.title, record_count=listed.count() - 1)
    return report


def custom_report_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The report of all lawsuits about buildings."""
    return custom_report(read_table(spark, data_dir, "building_lawsuits"), BUILDING_LAWSUITS, new_run_dir(spark, "custom_report", out_root))
