"""Building report: owner by permit-status matrix, the numbered building list, typed loads.

Permit dates arrive as clerk-typed text; they are parsed leniently once
(:func:`typed_buildings`) and every consumer reads the parsed date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import (
    NO_RECORD,
    block_parcel_key,
    clerk_date_state,
    format_date,
    format_grouped,
    parse_clerk_date,
)
from landledger.operators.crosstab import crosstab_report
from landledger.operators.numbering import OrderKey, number_rows
from landledger.plans.parcels import HOME_OWNER
from landledger.session import new_run_dir
from landledger.sources.tables import read_table

# Display labels of the matrix levels: permit and occupancy states, and the two site zones.
PERMIT_LABELS = {None: "RUHSAT KAYDI YOK", "Alındı": "RUHSAT ALINDI", "Alınmadı": "RUHSAT ALINMADI"}
OCCUPANCY_LABELS = {None: "YKIB KAYDI YOK", "Alındı": "YKIB ALINDI", "Alınmadı": "YKIB ALINMADI"}
ZONE_LABELS = {"icinde": "İçinde", "disinda": "Dışında"}
MATRIX_ZONES = ["İçinde", "Dışında"]
MATRIX_LEVELS = ["zone", "permit_status", "occupancy_status", "acquisition_method"]


def recode(column: str, mapping: dict, default_null: str | None = None):
    """Whole-value recode; unmapped values pass through, null maps to ``mapping[None]``."""
    c = F.col(column)
    expr = F.when(c.isNull(), F.lit(mapping.get(None, default_null)))
    for old, new in mapping.items():
        if old is not None:
            expr = expr.when(c == F.lit(old), F.lit(new))
    return expr.otherwise(c)


def labelled_buildings(buildings: DataFrame) -> DataFrame:
    return buildings.select(
        F.coalesce("owner", F.lit(NO_RECORD)).alias("owner"),
        recode("zone", ZONE_LABELS, NO_RECORD).alias("zone"),
        recode("permit_status", PERMIT_LABELS).alias("permit_status"),
        recode("occupancy_status", OCCUPANCY_LABELS).alias("occupancy_status"),
        F.coalesce("acquisition_method", F.lit(NO_RECORD)).alias("acquisition_method"),
    )


def building_status_matrix(buildings: DataFrame, home_owner: str | None = HOME_OWNER) -> DataFrame:
    """Buildings per owner against zone, permit, occupancy and acquisition, with margins.

    Level values are observed over all buildings; zones are then restricted to inside and
    outside the site, so an owner with no zoned building keeps a row of zeros.
    """
    return crosstab_report(
        labelled_buildings(buildings), "owner", MATRIX_LEVELS, "building_count",
        pinned=home_owner, allowed={"zone": MATRIX_ZONES},
    )


def typed_buildings(buildings: DataFrame) -> DataFrame:
    """Buildings with ``permit_on`` (parsed date) and ``permit_state``."""
    return buildings.withColumn("permit_on", parse_clerk_date("permit_date")).withColumn(
        "permit_state", clerk_date_state("permit_date", "permit_on")
    )


BUILDING_LIST_COLUMNS = [
    "seq_no", "building_id", "building_no", "owner", "block_parcel", "district", "zone",
    "permit_status", "occupancy_status", "acquisition_method", "permit_date", "occupancy_date",
    "permit_no", "construction_area", "building_name", "usage_form", "construction_type",
    "building_class", "remark",
]


def building_list(buildings: DataFrame, **numbering) -> DataFrame:
    """All buildings by building number (nulls last, then scan order), numbered and formatted."""
    typed = typed_buildings(buildings)
    numbered = number_rows(typed, [OrderKey("building_no"), OrderKey("row_id")], **numbering)
    return numbered.select(
        "seq_no", "building_id", "building_no", "owner",
        block_parcel_key("block_no", "parcel_no").alias("block_parcel"),
        "district", "zone", "permit_status", "occupancy_status", "acquisition_method",
        format_date("permit_on").alias("permit_date"),
        format_date("occupancy_date").alias("occupancy_date"),
        "permit_no", format_grouped("construction_area").alias("construction_area"),
        "building_name", "usage_form", "construction_type", "building_class", "remark",
    )


def buildings_typed_load(buildings: DataFrame) -> DataFrame:
    """Raw permit text beside its parsed date and parse state, one row per building row."""
    return typed_buildings(buildings).select(
        "row_id", F.col("permit_date").alias("permit_date_raw"), "permit_on", "permit_state"
    )


def permit_date_quality(buildings: DataFrame) -> DataFrame:
    """Buildings per district and permit-date state (missing, parsed, invalid)."""
    return (
        typed_buildings(buildings)
        .groupBy("district", "permit_state")
        .agg(F.count(F.lit(1)).alias("buildings"))
    )


def write_typed_buildings(spark: SparkSession, buildings: DataFrame, path: str) -> dict:
    """Write the building table with typed permit dates beside the text, and count the bad ones."""
    typed_buildings(buildings).write.mode("errorifexists").parquet(path)
    bad = F.count_if(F.col("permit_state") == "invalid")
    counts = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"), bad.alias("bad")).first()
    return {"path": path, "rows": counts["rows"], "invalid_permit_dates": counts["bad"]}


def building_status_matrix_job(spark: SparkSession, data_dir: str, home_owner: str | None = HOME_OWNER) -> DataFrame:
    return building_status_matrix(read_table(spark, data_dir, "buildings"), home_owner)


def building_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return building_list(read_table(spark, data_dir, "buildings"))


def buildings_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed building table and a report beside it, and return the parsed permit dates."""
    run = new_run_dir(spark, "buildings_typed_load")
    report = write_typed_buildings(spark, read_table(spark, data_dir, "buildings"), f"{run}/buildings")
    spark.createDataFrame([report], "path string, rows long, invalid_permit_dates long").write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/buildings").select(
        "row_id", F.col("permit_date").alias("permit_date_raw"), "permit_on", "permit_state"
    )


def permit_date_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_date_quality(read_table(spark, data_dir, "buildings", columns=["district", "permit_date"]))


_PARSE_SQL = """CASE
  WHEN regexp_full_match(trim(permit_date), '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(trim(permit_date), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(trim(permit_date), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(trim(permit_date), '%Y-%m-%d %H:%M:%S')::DATE
  WHEN regexp_full_match(trim(permit_date), '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(trim(permit_date), '%d.%m.%Y')::DATE
END"""

# DuckDB statement of the typed permit dates over a `buildings` view, for tests.
BUILDINGS_TYPED_LOAD_SQL = f"""
SELECT row_id, permit_date AS permit_date_raw, permit_on,
       CASE WHEN permit_date IS NULL OR trim(permit_date) = '' THEN 'missing'
            WHEN permit_on IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS permit_state
FROM (SELECT *, {_PARSE_SQL} AS permit_on FROM buildings)
"""

# DuckDB statement of the permit-date quality counts over a `buildings` view, for tests.
PERMIT_DATE_QUALITY_SQL = f"""
SELECT district, permit_state, count(*) AS buildings FROM ({BUILDINGS_TYPED_LOAD_SQL}) t
JOIN buildings USING (row_id) GROUP BY district, permit_state
"""

# DuckDB statement of the building list over a `buildings` view, for tests.
BUILDING_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY building_no NULLS LAST, row_id) AS seq_no, building_id, building_no, owner,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel,
       district, zone, permit_status, occupancy_status, acquisition_method,
       strftime(permit_on, '%d-%m-%Y') AS permit_date, strftime(occupancy_date, '%d-%m-%Y') AS occupancy_date,
       permit_no, CASE WHEN construction_area IS NULL THEN NULL ELSE format('{{:,.2f}}', construction_area) END AS construction_area,
       building_name, usage_form, construction_type, building_class, remark
FROM (SELECT *, {_PARSE_SQL} AS permit_on FROM buildings)
"""

# DuckDB statement of the building status matrix over a `buildings` view, for tests.
BUILDING_STATUS_MATRIX_SQL = """
WITH lab AS (
  SELECT coalesce(owner, 'Kayit Yok') AS owner,
         CASE WHEN zone IS NULL THEN 'Kayit Yok' WHEN zone = 'icinde' THEN 'İçinde' WHEN zone = 'disinda' THEN 'Dışında' ELSE zone END AS zone,
         CASE WHEN permit_status IS NULL THEN 'RUHSAT KAYDI YOK' WHEN permit_status = 'Alındı' THEN 'RUHSAT ALINDI'
              WHEN permit_status = 'Alınmadı' THEN 'RUHSAT ALINMADI' ELSE permit_status END AS permit_status,
         CASE WHEN occupancy_status IS NULL THEN 'YKIB KAYDI YOK' WHEN occupancy_status = 'Alındı' THEN 'YKIB ALINDI'
              WHEN occupancy_status = 'Alınmadı' THEN 'YKIB ALINMADI' ELSE occupancy_status END AS occupancy_status,
         coalesce(acquisition_method, 'Kayit Yok') AS acquisition_method
  FROM buildings),
o AS (SELECT DISTINCT owner FROM lab),
z AS (SELECT DISTINCT zone FROM lab WHERE zone IN ('İçinde', 'Dışında')),
p AS (SELECT DISTINCT permit_status FROM lab),
q AS (SELECT DISTINCT occupancy_status FROM lab),
a AS (SELECT DISTINCT acquisition_method FROM lab),
dense AS (
  SELECT o.owner, z.zone, p.permit_status, q.occupancy_status, a.acquisition_method,
         (SELECT count(*) FROM lab l WHERE l.owner = o.owner AND l.zone = z.zone AND l.permit_status = p.permit_status
            AND l.occupancy_status = q.occupancy_status AND l.acquisition_method = a.acquisition_method) AS n
  FROM o, z, p, q, a),
t AS (
  SELECT owner, zone, permit_status, occupancy_status, acquisition_method, n FROM dense
  UNION ALL SELECT owner, 'Yatay Toplam', 'Yatay Toplam', 'Yatay Toplam', 'Yatay Toplam', sum(n) FROM dense GROUP BY owner
  UNION ALL SELECT 'Dikey Toplam', zone, permit_status, occupancy_status, acquisition_method, sum(n) FROM dense
            GROUP BY zone, permit_status, occupancy_status, acquisition_method
  UNION ALL SELECT 'Dikey Toplam', 'Yatay Toplam', 'Yatay Toplam', 'Yatay Toplam', 'Yatay Toplam', sum(n) FROM dense),
pos AS (
  SELECT owner, row_number() OVER (ORDER BY owner = 'Dikey Toplam', owner <> 'Kuzey Liman İşletmeleri A.Ş.', owner) AS position
  FROM (SELECT DISTINCT owner FROM t))
SELECT position, owner, zone, permit_status, occupancy_status, acquisition_method, coalesce(n, 0)::BIGINT AS building_count
FROM t JOIN pos USING (owner)
"""
