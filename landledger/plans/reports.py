"""Whole reports: read the inputs, write every output table and an HTML report, and
return one ``(output, row_count)`` row per written table.

Each report writes into a folder of its own.  The HTML list pages are rendered from the
list table as written, so the list is computed once.  Row counts are read back from the
written tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException

from landledger.plans import building_tax as BT
from landledger.plans import buildings as B
from landledger.plans import lawsuits as LS
from landledger.plans import leases as L
from landledger.plans import parcel_tax as PT
from landledger.plans import parcels as P
from landledger.session import new_run_dir
from landledger.sinks.html import write_html_pages, write_report_index
from landledger.sources.tables import TableNotFound, read_table

OUTPUT_SCHEMA = T.StructType(
    [T.StructField("output", T.StringType()), T.StructField("row_count", T.LongType())]
)

ReportFn = Callable[[SparkSession, str, str], list[tuple[str, int]]]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _publish(
    spark: SparkSession,
    out_dir: str,
    title: str,
    summaries: list[tuple[str, DataFrame]],
    list_name: str,
    listing: DataFrame,
    rows_per_page: int = 500,
) -> list[tuple[str, int]]:
    """Write summaries and list, then the HTML index and list pages; return row counts."""
    counts: list[tuple[str, int]] = []
    written_summaries = []
    for name, df in summaries:
        w = _write(df, f"{out_dir}/{name}")
        written_summaries.append((name, w))
        counts.append((name, w.count()))
    written_list = _write(listing, f"{out_dir}/{list_name}")
    n = written_list.count()
    counts.append((list_name, n))
    pages = f"{out_dir}/html/{list_name}"
    write_html_pages(written_list, pages, title, rows_per_page, record_count=n)
    write_report_index(spark, f"{out_dir}/html/index", title, written_summaries, n, pages)
    return counts


def building_report(spark: SparkSession, data_dir: str, out_dir: str, home_owner: str | None = P.HOME_OWNER) -> list[tuple[str, int]]:
    buildings = read_table(spark, data_dir, "buildings")
    return _publish(
        spark, out_dir, "Yapı İcmali",
        [("building_status_matrix", B.building_status_matrix(buildings, home_owner))],
        "building_list", B.building_list(buildings),
    )


def building_tax_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[str, int]]:
    tax = read_table(spark, data_dir, "building_tax")
    return _publish(
        spark, out_dir, "Yapı Emlak Vergisi İcmali",
        [("building_tax_summary", BT.building_tax_summary(tax))],
        "building_tax_list", BT.building_tax_list(tax),
    )


def parcel_report(spark: SparkSession, data_dir: str, out_dir: str, home_owner: str | None = P.HOME_OWNER) -> list[tuple[str, int]]:
    parcels = read_table(spark, data_dir, "parcels")
    specials = read_table(spark, data_dir, "special_areas")
    return _publish(
        spark, out_dir, "Parsel İcmali",
        [
            ("parcel_owner_summary", P.parcel_owner_summary(parcels, home_owner)),
            ("parcel_area_balance", P.parcel_area_balance(parcels, specials, home_owner)),
        ],
        "parcel_list", P.parcel_list(parcels),
    )


def parcel_tax_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[str, int]]:
    tax = read_table(spark, data_dir, "parcel_tax")
    return _publish(
        spark, out_dir, "Parsel Emlak Vergisi İcmali",
        [("parcel_tax_matrix", PT.parcel_tax_matrix(tax))],
        "parcel_tax_list", PT.parcel_tax_list(tax),
    )


def building_lawsuit_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[str, int]]:
    suits = read_table(spark, data_dir, "building_lawsuits")
    return _publish(spark, out_dir, "Yapı Dava Takip Raporu", [], "building_lawsuit_list", LS.building_lawsuit_list(suits))


def parcel_lawsuit_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[str, int]]:
    suits = read_table(spark, data_dir, "parcel_lawsuits")
    return _publish(spark, out_dir, "Parsel Dava Takip Raporu", [], "parcel_lawsuit_list", LS.parcel_lawsuit_list(suits))


def lease_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[str, int]]:
    leases = read_table(spark, data_dir, "leases")
    payments = read_table(spark, data_dir, "payments", columns=["related_guid", "paid_on", "amount"])
    return _publish(spark, out_dir, "Kiralama İcmali", [], "lease_last_payment", L.lease_last_payment(leases, payments))


REPORTS: dict[str, ReportFn] = {
    "building_report": building_report,
    "building_tax_report": building_tax_report,
    "parcel_report": parcel_report,
    "parcel_tax_report": parcel_tax_report,
    "building_lawsuit_report": building_lawsuit_report,
    "parcel_lawsuit_report": parcel_lawsuit_report,
    "lease_report": lease_report,
}

RUN_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("outputs", T.LongType()),
    ]
)


def run_reports(
    spark: SparkSession, data_dir: str, names: list[str], out_root: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Run named reports; one status row per distinct name, failures do not stop the rest.

    Reports run as concurrent Spark jobs (``parallelism`` at a time), each in its own folder.

    Names match exactly.  ``unknown`` names run nothing; a report whose input table is
    missing or unreadable is ``failed`` and has written nothing.
    """
    run = new_run_dir(spark, "run_reports", out_root)

    def one(name: str) -> tuple[str, str, int]:
        fn = REPORTS.get(name)
        if fn is None:
            return (name, "unknown", 0)
        try:
            return (name, "ok", len(fn(spark, data_dir, f"{run}/{name}")))
        except (TableNotFound, AnalysisException, FileNotFoundError, Py4JError, PySparkException):
            return (name, "failed", 0)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, dict.fromkeys(names)))
    return spark.createDataFrame(results, RUN_SCHEMA)


def _report_job(name: str):
    def job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
        out_dir = new_run_dir(spark, name, out_root)
        return spark.createDataFrame(REPORTS[name](spark, data_dir, out_dir), OUTPUT_SCHEMA)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Run {name} into a new output folder and return its written outputs."
    return job


building_report_job = _report_job("building_report")
building_tax_report_job = _report_job("building_tax_report")
parcel_report_job = _report_job("parcel_report")
parcel_tax_report_job = _report_job("parcel_tax_report")
building_lawsuit_report_job = _report_job("building_lawsuit_report")
parcel_lawsuit_report_job = _report_job("parcel_lawsuit_report")
lease_report_job = _report_job("lease_report")


def run_reports_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run all seven reports in one job."""
    return run_reports(spark, data_dir, list(REPORTS), out_root)


def report_html_pages(spark: SparkSession, buildings: DataFrame, out_dir: str, rows_per_page: int = 500) -> DataFrame:
    """Render the numbered building list into HTML pages; return the page manifest."""
    listing = _write(B.building_list(buildings), f"{out_dir}/building_list")
    return write_html_pages(listing, f"{out_dir}/pages", "Yapı Listesi", rows_per_page, record_count=listing.count())


def report_html_pages_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_dir = new_run_dir(spark, "report_html_pages", out_root)
    return report_html_pages(spark, read_table(spark, data_dir, "buildings"), out_dir)
