"""Parcel report: lettered owner sections by land use, the area balance and the parcel list.

Answers "how many parcels, and how much land, does each owner hold for each use?".  The
summary is one partial aggregate over (owner, land use); everything after it works on
that small result.  The home owner (the site's own company) is counted by its owned
share area, every other owner by full parcel area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.formats import block_parcel_key, format_grouped
from landledger.operators.numbering import number_rows, number_small
from landledger.operators.sections import header_label, letter_sections
from landledger.session import staged
from landledger.sources.tables import MONEY, read_table

HOME_OWNER = "Kuzey Liman İşletmeleri A.Ş."

SUMMARY_COLUMNS = ["position", "row_kind", "section", "label", "parcel_count", "area_total"]


def switched_area(owner: str, home_owner: str | None):
    """Share area for the home owner, full area for the rest; null counts as 0."""
    picked = F.when(F.col(owner) == F.lit(home_owner), F.col("share_area")).otherwise(F.col("area"))
    return F.coalesce(picked, F.lit(0).cast(MONEY))


def parcel_owner_summary(parcels: DataFrame, home_owner: str | None = HOME_OWNER) -> DataFrame:
    """Header, one row per land use and a subtotal for each owner section, then a total.

    Sections are the non-null owner groups in order of first appearance (smallest
    ``row_id``), lettered A, B, ... Z, AA, AB.  Owners whose parcels all lack a land use
    keep their header and a zero subtotal.
    """
    owned = parcels.where(F.col("owner_group").isNotNull())
    cells = staged(
        owned.groupBy("owner_group", "land_use").agg(
            F.count("global_id").alias("parcel_count"),
            F.sum(switched_area("owner_group", home_owner)).alias("area_total"),
            F.min("row_id").alias("row_id"),
        ),
        "parcel_owner_summary",
    )
    sections = letter_sections(cells, "owner_group")
    data = cells.where(F.col("land_use").isNotNull()).join(sections, "owner_group")
    subtotals = sections.join(
        data.groupBy("owner_group").agg(
            F.sum("parcel_count").alias("parcel_count"), F.sum("area_total").alias("area_total")
        ),
        "owner_group",
        "left",
    )
    zero_count, zero_area = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    rows = (
        sections.select(
            "section_rank", F.lit(0).alias("kind_order"), F.lit(None).cast("string").alias("land_use"),
            F.lit("header").alias("row_kind"), "section",
            header_label(F.col("section"), F.col("owner_group")).alias("label"),
            F.lit(None).cast("long").alias("parcel_count"), F.lit(None).cast(MONEY).alias("area_total"),
        )
        .unionByName(
            data.select(
                "section_rank", F.lit(1).alias("kind_order"), "land_use", F.lit("data").alias("row_kind"),
                "section", F.col("land_use").alias("label"), "parcel_count", "area_total",
            )
        )
        .unionByName(
            subtotals.select(
                "section_rank", F.lit(2).alias("kind_order"), F.lit(None).cast("string").alias("land_use"),
                F.lit("subtotal").alias("row_kind"), "section", F.lit("Subtotal").alias("label"),
                F.coalesce("parcel_count", zero_count).alias("parcel_count"),
                F.coalesce("area_total", zero_area).alias("area_total"),
            )
        )
    )
    total = (
        data.agg(F.sum("parcel_count").alias("parcel_count"), F.sum("area_total").alias("area_total"))
        .select(
            F.lit(None).cast("long").alias("section_rank"), F.lit(3).alias("kind_order"),
            F.lit(None).cast("string").alias("land_use"), F.lit("total").alias("row_kind"),
            F.lit(None).cast("string").alias("section"), F.lit("Total").alias("label"),
            F.coalesce("parcel_count", zero_count).alias("parcel_count"),
            F.coalesce("area_total", zero_area).alias("area_total"),
        )
    )
    ordered = number_small(
        rows.unionByName(total),
        [F.col("section_rank").asc_nulls_last(), "kind_order", F.col("land_use").asc_nulls_first()],
    )
    return ordered.select(
        "position", "row_kind", "section", "label",
        F.col("parcel_count").cast("long").alias("parcel_count"),
        F.col("area_total").cast(MONEY).alias("area_total"),
    )


def parcel_area_balance(
    parcels: DataFrame, special_areas: DataFrame, home_owner: str | None = HOME_OWNER
) -> DataFrame:
    """Special areas, their total, the owners' total and the remainder, as rows."""
    specials = special_areas.select(
        F.lit(1).alias("kind_order"), "row_id", F.lit("special").alias("row_kind"),
        F.col("area_name").alias("label"), F.col("area").cast(MONEY).alias("area"),
    )
    special_total = special_areas.agg(F.coalesce(F.sum("area"), F.lit(0)).alias("v"))
    owners_total = (
        parcel_owner_summary(parcels, home_owner).where(F.col("row_kind") == "total").select(F.col("area_total").alias("v"))
    )
    remainder = owners_total.unionByName(special_total.select((-F.col("v")).alias("v"))).agg(
        F.sum("v").alias("v")
    )

    def one(df: DataFrame, order: int, kind: str, label: str) -> DataFrame:
        return df.select(
            F.lit(order).alias("kind_order"), F.lit(None).cast("long").alias("row_id"),
            F.lit(kind).alias("row_kind"), F.lit(label).alias("label"), F.col("v").cast(MONEY).alias("area"),
        )

    rows = (
        specials.unionByName(one(special_total, 2, "special_total", "Special areas total"))
        .unionByName(one(owners_total, 3, "owners_total", "Owners total"))
        .unionByName(one(remainder, 4, "remainder", "Remainder"))
    )
    return number_small(rows, ["kind_order", "row_id"]).select("position", "row_kind", "label", "area")


PARCEL_LIST_COLUMNS = [
    "seq_no", "global_id", "parcel_id", "block_parcel", "district", "owner_group", "land_use",
    "area", "share_area", "usage_form", "zoning_status", "ownership_kind", "parcel_nature",
    "annotation_status", "building_state", "remark",
]


def parcel_list(parcels: DataFrame, **numbering) -> DataFrame:
    """Every parcel in scan order, numbered, with its block/parcel key and formatted areas."""
    numbered = number_rows(parcels, ["row_id"], **numbering)
    return numbered.select(
        "seq_no", "global_id", "parcel_id",
        block_parcel_key("block_no", "parcel_no").alias("block_parcel"),
        "district", "owner_group", "land_use",
        format_grouped("area").alias("area"), format_grouped("share_area").alias("share_area"),
        "usage_form", "zoning_status", "ownership_kind", "parcel_nature", "annotation_status",
        "building_state", "remark",
    )


def home_owner_parcels(parcels: DataFrame, owner: str | None = HOME_OWNER, **numbering) -> DataFrame:
    """The parcels of one owner group (exact name), numbered in scan order."""
    if owner is None:
        chosen = parcels.where(F.lit(False))
    else:
        chosen = parcels.where(F.col("owner_group") == F.lit(owner))
    numbered = number_rows(chosen.select("row_id", "block_no", "parcel_no", "land_use", "area", "share_area"), ["row_id"], **numbering)
    return numbered.select(
        "seq_no", "row_id", block_parcel_key("block_no", "parcel_no").alias("block_parcel"),
        "land_use", "area", "share_area",
    )


def parcel_owner_summary_job(spark: SparkSession, data_dir: str, home_owner: str | None = HOME_OWNER) -> DataFrame:
    return parcel_owner_summary(read_table(spark, data_dir, "parcels"), home_owner)


def parcel_area_balance_job(spark: SparkSession, data_dir: str, home_owner: str | None = HOME_OWNER) -> DataFrame:
    return parcel_area_balance(
        read_table(spark, data_dir, "parcels"), read_table(spark, data_dir, "special_areas"), home_owner
    )


def parcel_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_list(read_table(spark, data_dir, "parcels"))


def home_owner_parcels_job(spark: SparkSession, data_dir: str, owner: str | None = HOME_OWNER) -> DataFrame:
    return home_owner_parcels(read_table(spark, data_dir, "parcels"), owner)


_LETTERS_SQL = """CASE WHEN k <= 26 THEN chr(CAST(64 + k AS INTEGER))
             WHEN k <= 702 THEN chr(CAST(64 + (k - 1) // 26 AS INTEGER)) || chr(CAST(65 + (k - 1) % 26 AS INTEGER))
             ELSE chr(CAST(65 + (k - 703) // 676 AS INTEGER)) || chr(CAST(65 + ((k - 703) // 26) % 26 AS INTEGER))
                  || chr(CAST(65 + (k - 703) % 26 AS INTEGER)) END"""

# DuckDB statement of the owner summary over a `parcels` view, for tests.
PARCEL_OWNER_SUMMARY_SQL = f"""
WITH owned AS (SELECT * FROM parcels WHERE owner_group IS NOT NULL),
sections AS (
  SELECT owner_group, row_number() OVER (ORDER BY min(row_id), owner_group) AS k
  FROM owned GROUP BY owner_group),
lettered AS (SELECT owner_group, k, {_LETTERS_SQL} AS section FROM sections),
cells AS (
  SELECT owner_group, land_use, count(global_id) AS n,
         sum(coalesce(CASE WHEN owner_group = 'Kuzey Liman İşletmeleri A.Ş.' THEN share_area ELSE area END, 0)) AS a
  FROM owned WHERE land_use IS NOT NULL GROUP BY owner_group, land_use),
rows AS (
  SELECT k, 0 AS o, NULL AS lu, 'header' AS row_kind, section, section || '.) ' || owner_group AS label,
         NULL::BIGINT AS parcel_count, NULL::DECIMAL(18,2) AS area_total FROM lettered
  UNION ALL
  SELECT k, 1, land_use, 'data', section, land_use, n, a FROM cells JOIN lettered USING (owner_group)
  UNION ALL
  SELECT k, 2, NULL, 'subtotal', section, 'Subtotal', coalesce(sum(n), 0), coalesce(sum(a), 0)
  FROM lettered LEFT JOIN cells USING (owner_group) GROUP BY k, section
  UNION ALL
  SELECT NULL, 3, NULL, 'total', NULL, 'Total', coalesce(sum(n), 0), coalesce(sum(a), 0) FROM cells)
SELECT row_number() OVER (ORDER BY k NULLS LAST, o, lu NULLS FIRST) AS position, row_kind, section, label,
       parcel_count::BIGINT AS parcel_count, area_total::DECIMAL(18,2) AS area_total
FROM rows
"""

# DuckDB statement of the parcel list over a `parcels` view, for tests.
PARCEL_LIST_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq_no, global_id, parcel_id,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel,
       district, owner_group, land_use,
       CASE WHEN area IS NULL THEN NULL ELSE format('{:,.2f}', area) END AS area,
       CASE WHEN share_area IS NULL THEN NULL ELSE format('{:,.2f}', share_area) END AS share_area,
       usage_form, zoning_status, ownership_kind, parcel_nature, annotation_status, building_state, remark
FROM parcels
"""

# DuckDB statement of one owner's parcels over a `parcels` view, for tests.
HOME_OWNER_PARCELS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq_no, row_id,
       coalesce(CAST(block_no AS VARCHAR), '') || '/' || coalesce(parcel_no, '') AS block_parcel,
       land_use, area, share_area
FROM parcels WHERE owner_group = 'Kuzey Liman İşletmeleri A.Ş.'
"""
