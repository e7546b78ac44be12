"""The configurable crosstab report: the building report's shape for any table.

A :class:`ReportSpec` names the row key, the column levels, the date columns to format,
the list's sort key and an optional pinned row label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import NO_RECORD, format_date
from landledger.operators.crosstab import crosstab_report
from landledger.operators.numbering import OrderKey, number_rows
from landledger.plans.parcels import HOME_OWNER
from landledger.sources.tables import read_table


@dataclass(frozen=True)
class ReportSpec:
    row: str
    levels: list[str]
    count_name: str
    sort_key: str
    date_columns: list[str] = field(default_factory=list)
    pinned: str | None = None
    null_label: str = NO_RECORD
    drop: list[str] = field(default_factory=lambda: ["row_id"])


LEASE_SPEC = ReportSpec(
    row="right_type", levels=["currency", "current_status"], count_name="lease_count",
    sort_key="starts_on", date_columns=["starts_on", "ends_on"],
)

PARCEL_SPEC = ReportSpec(
    row="owner_group", levels=["land_use", "district"], count_name="parcels",
    sort_key="row_id", pinned=HOME_OWNER,
)


def custom_matrix(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Zero-filled crosstab of ``spec.row`` against ``spec.levels`` with margins."""
    keys = [spec.row, *spec.levels]
    labelled = df.select(*[F.coalesce(F.col(k), F.lit(spec.null_label)).alias(k) for k in keys])
    return crosstab_report(labelled, spec.row, spec.levels, spec.count_name, pinned=spec.pinned)


def custom_list(df: DataFrame, spec: ReportSpec, **numbering) -> DataFrame:
    """Every row sorted by ``spec.sort_key`` (nulls last, then scan order), numbered."""
    order = [OrderKey(spec.sort_key)] + ([OrderKey("row_id")] if spec.sort_key != "row_id" else [])
    numbered = number_rows(df, order, **numbering)
    cols = [
        format_date(c).alias(c) if c in spec.date_columns else F.col(c)
        for c in df.columns
        if c not in spec.drop
    ]
    return numbered.select("seq_no", *cols)


def custom_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_matrix(read_table(spark, data_dir, "leases"), LEASE_SPEC)


def custom_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_list(read_table(spark, data_dir, "leases"), LEASE_SPEC)


def owner_land_use_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_matrix(
        read_table(spark, data_dir, "parcels", columns=["owner_group", "land_use", "district"]), PARCEL_SPEC
    )


def _matrix_sql(table: str, row: str, levels: list[str], measure: str, pinned: str | None) -> str:
    keys = [row, *levels]
    lab = ", ".join(f"coalesce({k}, 'Kayit Yok') AS {k}" for k in keys)
    doms = ", ".join(f"(SELECT DISTINCT {k} FROM lab) d{i}" for i, k in enumerate(keys))
    sel = ", ".join(f"d{i}.{k}" for i, k in enumerate(keys))
    on = " AND ".join(f"c.{k} = d{i}.{k}" for i, k in enumerate(keys))
    lv = ", ".join(levels)
    tot = ", ".join("'Yatay Toplam'" for _ in levels)
    pin = f"{row} <> '{pinned}', " if pinned else ""
    return f"""
WITH lab AS (SELECT {lab} FROM {table}),
c AS (SELECT {', '.join(keys)}, count(*) AS n FROM lab GROUP BY ALL),
dense AS (SELECT {sel}, coalesce(c.n, 0) AS n FROM {doms} LEFT JOIN c ON {on}),
t AS (
  SELECT {', '.join(keys)}, n FROM dense
  UNION ALL SELECT {row}, {tot}, sum(n) FROM dense GROUP BY {row}
  UNION ALL SELECT 'Dikey Toplam', {lv}, sum(n) FROM dense GROUP BY {lv}
  UNION ALL SELECT 'Dikey Toplam', {tot}, coalesce(sum(n), 0) FROM dense),
pos AS (SELECT {row}, row_number() OVER (ORDER BY {row} = 'Dikey Toplam', {pin}{row}) AS position FROM (SELECT DISTINCT {row} FROM t))
SELECT position, {', '.join(keys)}, n::BIGINT AS {measure} FROM t JOIN pos USING ({row})
"""


# DuckDB statement of the lease crosstab, for tests.
CUSTOM_MATRIX_SQL = _matrix_sql("leases", "right_type", ["currency", "current_status"], "lease_count", None)

# DuckDB statement of the parcel owner by land use and district crosstab, for tests.
OWNER_LAND_USE_MATRIX_SQL = _matrix_sql("parcels", "owner_group", ["land_use", "district"], "parcels", HOME_OWNER)

# DuckDB statement of the numbered lease list, for tests.
CUSTOM_LIST_SQL = """
SELECT row_number() OVER (ORDER BY starts_on NULLS LAST, row_id) AS seq_no, contract_guid, lease_no, right_type,
       counterparty, block_no, parcel_no, strftime(starts_on, '%d-%m-%Y') AS starts_on, strftime(ends_on, '%d-%m-%Y') AS ends_on,
       area, annual_amount, unit_price, currency, payment_formula, subject, current_status
FROM leases
"""
