"""Alphabetical index of everyone the register names, with the records that name them.

Spellings that differ only in case, outer spaces or the dots of an i are one name.  Rows are counted
per spelling first, so the site's own company, which owns most parcels, moves as a few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import plain_name
from landledger.operators.numbering import number_rows
from landledger.session import new_run_dir, staged
from landledger.sources.tables import read_table

#: Table, column that holds a name, and the column of the index that counts it.
ROLES = [
    ("parcels", "owner_group", "parcels"),
    ("buildings", "owner", "buildings"),
    ("building_tax", "owner", "building_tax"),
    ("leases", "counterparty", "leases"),
    ("building_lawsuits", "plaintiff", "plaintiff_in"),
    ("parcel_lawsuits", "plaintiff", "plaintiff_in"),
    ("building_lawsuits", "defendant", "defendant_in"),
    ("parcel_lawsuits", "defendant", "defendant_in"),
]
COUNTS = list(dict.fromkeys(count for _, _, count in ROLES))
#: Turkish alphabetical order without regard to case.
TURKISH = "tr_CI"


def named_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per name on a record: ``table_name``, ``role``, ``row_id``, ``counted_as``, ``spelling`` and its ``plain`` form."""

    def of_role(table: str, column: str, count: str) -> DataFrame:
        spelling = F.trim(column)
        return tables[table].where(spelling != "").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("role"), "row_id", F.lit(count).alias("counted_as"),
            spelling.alias("spelling"), plain_name(column).alias("plain"),
        )

    return reduce(DataFrame.unionByName, [of_role(*role) for role in ROLES])


def name_counts(records: DataFrame) -> DataFrame:
    """One row per name: its ``plain`` form, its commonest spelling ``name`` and the rows naming it."""
    tallies = [F.count_if(F.col("counted_as") == count).alias(count) for count in COUNTS]
    spellings = records.groupBy("plain", "spelling").agg(F.count(F.lit(1)).alias("n"), *tallies)
    commonest = F.min(F.struct((-F.col("n")).alias("n"), "spelling"))["spelling"]
    return spellings.groupBy("plain").agg(commonest.alias("name"), *[F.sum(c).alias(c) for c in COUNTS])


def in_turkish_order(names: DataFrame) -> DataFrame:
    """``names`` with ``position``, from 1 in Turkish alphabetical order of ``name``; ties go by code point."""
    return number_rows(names.withColumn("_order", F.collate("name", TURKISH)), ["_order", "name"], "position").drop("_order")


def records_by_name(records: DataFrame, names: DataFrame) -> DataFrame:
    """Each record under the name that the index lists it by."""
    # Dealt out anew: joined straight after its aggregate, a frequent name's records could not be split.
    listed = names.select("plain", "name").repartition(F.xxhash64("plain"))
    return records.join(listed, "plain").select("name", "table_name", "role", "row_id")


def register_name_index_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each name's records and the index; return the index."""
    run = new_run_dir(spark, "register_name_index", out_root)
    columns: dict[str, list[str]] = {}
    for table, column, _ in ROLES:
        columns.setdefault(table, []).append(column)
    records = named_records({table: read_table(spark, data_dir, table, columns=names) for table, names in columns.items()})
    names = staged(name_counts(records), "register_name_index")
    records_by_name(records, names).write.parquet(f"{run}/records")
    in_turkish_order(names).select("position", "name", *COUNTS).write.parquet(f"{run}/index")
    return spark.read.parquet(f"{run}/index")
