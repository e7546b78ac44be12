"""Parcel dossiers: everything the register holds on a land parcel.

The seven tables are stacked and sorted by parcel, one row per record, so a parcel with many records
spreads over several tasks.  Only record numbers are gathered per parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.session import new_run_dir
from landledger.sources.tables import read_tables

DOSSIER_TABLES = [
    "parcels", "buildings", "building_tax", "parcel_tax", "building_lawsuits", "parcel_lawsuits", "leases",
]


def dossier_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Every located record: ``block_no``, ``parcel_no``, ``row_id`` and, in the column named after its table, all its fields.

    Blanks around ``parcel_no`` don't matter.  Records without a block or parcel number are left out.
    """
    stacked = None
    for name, table in tables.items():
        located = table.select(
            "block_no", F.trim("parcel_no").alias("parcel_no"), "row_id", F.struct("*").alias(name)
        ).where(F.col("block_no").isNotNull() & (F.col("parcel_no") != ""))
        stacked = located if stacked is None else stacked.unionByName(located, allowMissingColumns=True)
    return stacked


def write_dossiers(tables: dict[str, DataFrame], path: str) -> None:
    """The records in the order of their parcels; the record number splits a parcel that is too large for one task."""
    order = ["block_no", "parcel_no", "row_id"]
    dossier_records(tables).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def parcel_dossier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dossiers with all fields and return each parcel's owner groups and record numbers."""
    path = f"{new_run_dir(spark, 'parcel_dossier')}/dossiers"
    write_dossiers(read_tables(spark, data_dir, DOSSIER_TABLES), path)
    return spark.read.parquet(path).groupBy("block_no", "parcel_no").agg(
        F.array_sort(F.collect_set("parcels.owner_group")).alias("owner_groups"),
        *[F.array_sort(F.collect_list(F.col(f"{name}.row_id"))).alias(name) for name in DOSSIER_TABLES],
    )


# DuckDB statement of the dossiers, for tests.
PARCEL_DOSSIER_SQL = f"""
WITH records AS (
  {" UNION ALL ".join(
      f"SELECT '{t}' AS source, row_id, block_no, trim(parcel_no) AS parcel_no, "
      f"{'owner_group' if t == 'parcels' else 'NULL'} AS owner_group FROM {t}" for t in DOSSIER_TABLES
  )})
SELECT block_no, parcel_no,
       coalesce(list_sort(list(DISTINCT owner_group) FILTER (owner_group IS NOT NULL)), []) AS owner_groups,
       {", ".join(f"coalesce(list(row_id ORDER BY row_id) FILTER (source = '{t}'), []) AS {t}" for t in DOSSIER_TABLES)}
FROM records WHERE block_no IS NOT NULL AND parcel_no <> '' GROUP BY ALL
"""
