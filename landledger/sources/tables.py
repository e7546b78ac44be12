"""Declared schemas of the land-register tables and the scans that read them.

Every table is read with its declared ``StructType`` rather than an inferred one, so a
report fails loudly when a table is missing instead of silently computing over the
wrong columns.  ``row_id`` is the object id of a row; "scan order" means ``row_id``
ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SHAPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS, DT = T.StringType(), T.LongType(), MONEY, T.TimestampNTZType(), T.DateType()

_LOCATED = (("block_no", L), ("parcel_no", S), ("district", S))

SCHEMAS: dict[str, T.StructType] = {
    "parcels": _schema(
        ("row_id", L), ("global_id", S), ("parcel_id", L), *_LOCATED, ("owner_group", S),
        ("land_use", S), ("area", D), ("share_area", D), ("usage_form", S), ("zoning_status", S),
        ("ownership_kind", S), ("parcel_nature", S), ("annotation_status", S),
        ("building_state", S), ("remark", S), ("edited_at", TS),
    ),
    "special_areas": _schema(("row_id", L), ("area_name", S), ("area", D)),
    "buildings": _schema(
        ("row_id", L), ("building_id", L), ("building_no", L), *_LOCATED, ("owner", S),
        ("zone", S), ("permit_status", S), ("occupancy_status", S), ("acquisition_method", S),
        ("permit_date", S), ("occupancy_date", DT), ("permit_no", L), ("construction_area", D),
        ("building_name", S), ("usage_form", S), ("construction_type", S),
        ("building_class", S), ("remark", S),
    ),
    "building_tax": _schema(
        ("row_id", L), ("building_no", L), ("building_name", S), *_LOCATED, ("owner", S),
        ("floors", L), ("built_on", DT), ("tax_class", L), ("construction_area", D),
        ("tax_status", S), ("elevator", S), ("heating", S), ("usage_form", S),
        ("ownership_kind", S),
    ),
    "parcel_tax": _schema(
        ("row_id", L), *_LOCATED, ("tax_status", S), ("tax_date", DT), ("unit_price", D),
        ("share_area", D), ("tax_neighbourhood", S), ("tax_street", S), ("remark", S),
        ("parcel_nature", S), ("land_value", D),
    ),
    "building_lawsuits": _schema(
        ("row_id", L), ("building_no", L), *_LOCATED, ("subject", S), ("filed_on", DT),
        ("case_status", S), ("claim_value", D), ("claim_currency", S), ("plaintiff", S),
        ("defendant", S), ("court", S), ("docket_no", S), ("decided_on", DT), ("remark", S),
    ),
    "parcel_lawsuits": _schema(
        ("row_id", L), ("case_no", L), *_LOCATED, ("subject", S), ("filed_on", TS),
        ("case_status", S), ("claim_value", D), ("claim_currency", S), ("plaintiff", S),
        ("defendant", S), ("court", S), ("docket_no", S), ("decided_on", DT), ("remark", S),
    ),
    "leases": _schema(
        ("row_id", L), ("contract_guid", S), ("lease_no", L), ("right_type", S),
        ("counterparty", S), ("block_no", L), ("parcel_no", S), ("starts_on", DT),
        ("ends_on", DT), ("area", D), ("annual_amount", D), ("unit_price", D), ("currency", S),
        ("payment_formula", S), ("subject", S), ("current_status", S),
    ),
    "payments": _schema(
        ("row_id", L), ("global_id", S), ("related_guid", S), ("paid_on", TS), ("amount", D),
        ("recorded_at", TS),
    ),
    "lease_inserts": _schema(
        ("statement_id", L), ("inserted_at", TS), ("global_id", S), ("right_type", S),
    ),
    "layer_features": _schema(
        ("row_id", L), ("global_id", S), ("layer", S), ("shape", SHAPE), ("edited_at", TS),
    ),
    "feature_backup": _schema(
        ("row_id", L), ("global_id_backup", S), ("shape", SHAPE), ("backed_up_at", TS),
    ),
    "attachments": _schema(("row_id", L), ("global_id", S), ("name", S), ("content", T.BinaryType())),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}


class TableNotFound(FileNotFoundError):
    """Raised when a report's input table does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Read one register table with its declared schema.

    ``columns`` prunes the scan (the object id is always kept when the table has one) and
    ``where`` is pushed down to the Parquet reader.  A missing table raises
    :class:`TableNotFound` rather than falling back to anything.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise TableNotFound(path) from exc
        raise
    return scan_table(df, key="row_id" if "row_id" in schema.names else None, columns=columns, where=where)


def scan_table(
    source: DataFrame,
    key: str | None = "row_id",
    columns: list[str] | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Optional predicate and column list over a source, always keeping the object id.

    Unknown column names raise: a projection that silently widened to all columns would
    hide a broken report.
    """
    df = source
    if where is not None:
        df = df.where(where)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns {missing}")
        wanted = list(columns)
        if key is not None and key not in wanted:
            wanted = [key] + wanted
        df = df.select(*wanted)
    return df


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
