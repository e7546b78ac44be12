"""Coded fields against their code lists: misspelt codes are corrected, all others reported.

A value is taken for a code when both are equal without outer spaces, letter case, accents and dots.
For the report, each table's values are counted before they move between machines; the corrected
copies are written row by row, without any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import plain_name
from landledger.session import new_run_dir, staged
from landledger.sources.tables import read_table

RIGHT_TYPES = ["Kira", "İrtifak", "Kullanma İzni", "Ön İzin", "Tahsis"]
#: The codes of each field, by table.
CODE_LISTS = {
    "leases": {"right_type": RIGHT_TYPES},
    "lease_inserts": {"right_type": RIGHT_TYPES},
    "buildings": {"zone": ["icinde", "disinda"]},
    "building_tax": {"tax_status": ["Verilen", "Verilecek", "İnşaatı Devam Ediyor", "Muaf", "İlişkisiz"]},
}
#: Compares texts by their letters alone, without case and accents.
LETTERS_ALONE = "UNICODE_CI_AI"


def plain_code(value: Column) -> Column:
    """``value`` for comparing: dotted and dotless i are different letters to every collation, so they are made one."""
    return F.collate(plain_name(value), LETTERS_ALONE)


def coded(value: Column, codes: list[str]) -> Column:
    """The code that ``value`` matches, null if none."""
    matches = F.when(F.lit(False), F.lit(None))
    for code in codes:
        matches = matches.when(plain_code(value) == plain_code(F.lit(code)), F.lit(code))
    return matches


def values_outside_lists(tables: dict[str, DataFrame], lists: dict[str, dict[str, list[str]]]) -> DataFrame:
    """One row per field and value that isn't exactly a code: ``table_name``, ``field``, ``value``, ``row_count`` and ``code``."""

    def of_field(table: str, name: str, codes: list[str]) -> DataFrame:
        value = F.col(name)
        counted = tables[table].where(value.isNotNull() & ~value.isin(codes)).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(F.lit(table).alias("table_name"), F.lit(name).alias("field"), "value", "row_count", coded(F.col("value"), codes).alias("code"))

    return reduce(DataFrame.unionByName, [of_field(table, name, codes) for table, fields in lists.items() for name, codes in fields.items()])


def corrected(df: DataFrame, fields: dict[str, list[str]]) -> DataFrame:
    """``df`` with each value that matches a code of its field replaced by it; all else stays as it is."""

    def mended(name: str, codes: list[str]) -> Column:
        value = F.col(name)
        return F.when(value.isin(codes), value).otherwise(F.coalesce(coded(value, codes), value))

    return df.withColumns({name: mended(name, codes) for name, codes in fields.items()})


def clean_coded_values(tables: dict[str, DataFrame], lists: dict[str, dict[str, list[str]]], out_dir: str) -> DataFrame:
    """Write every table corrected below ``out_dir`` and return the report of the values as they were."""
    report = staged(values_outside_lists(tables, lists), "coded_value_cleanup")
    for table, fields in lists.items():
        corrected(tables[table], fields).write.parquet(f"{out_dir}/{table}")
    return report


def coded_value_cleanup_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    tables = {table: read_table(spark, data_dir, table) for table in CODE_LISTS}
    return clean_coded_values(tables, CODE_LISTS, new_run_dir(spark, "coded_value_cleanup", out_root))
