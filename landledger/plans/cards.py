"""Parcel pop-up cards for every parcel, and attachment links of stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger.functions.cards import first_link, render_record_cards
from landledger.sources.tables import read_table

# The parcel pop-up card: parcel number, block, owner, land use and area.
PARCEL_CARD_TEMPLATE = (
    "<h3>{ parcel_no }</h3><p>Ada: {block_no}</p><p>Malik: {OWNER_GROUP}</p>"
    "<p>Kullanım: {land_use}</p><p>Alan: {area} / {area}</p>"
)


def parcel_record_cards(parcels: DataFrame, template: str = PARCEL_CARD_TEMPLATE) -> DataFrame:
    return parcels.select("row_id", render_record_cards(parcels, template).alias("card"))


def attachment_links(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", first_link(pages["html"]).alias("link"))


def parcel_record_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_record_cards(
        read_table(spark, data_dir, "parcels", columns=["parcel_no", "block_no", "owner_group", "land_use", "area"])
    )


def attachment_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attachment_links(read_table(spark, data_dir, "pages", columns=["page_id", "html"]))


_ESC = "coalesce(replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#x27;'), '')"

# DuckDB statement of the filled parcel cards over a `parcels` view, for tests.
PARCEL_RECORD_CARDS_SQL = f"""
SELECT row_id, '<h3>' || {_ESC.format(x='parcel_no')} || '</h3><p>Ada: ' || {_ESC.format(x='CAST(block_no AS VARCHAR)')}
       || '</p><p>Malik: ' || {_ESC.format(x='owner_group')} || '</p><p>Kullanım: ' || {_ESC.format(x='land_use')}
       || '</p><p>Alan: ' || {_ESC.format(x='CAST(area AS VARCHAR)')} || ' / ' || {_ESC.format(x='CAST(area AS VARCHAR)')} || '</p>' AS card
FROM parcels
"""

# DuckDB statement of the first attachment link per page, for tests.
ATTACHMENT_LINKS_SQL = r"""
SELECT page_id,
       coalesce(nullif(regexp_extract(html, '(?i)(?:^|[^\w:-])href\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1), ''),
                nullif(regexp_extract(html, '(?i)(?:^|[^\w:-])href\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2), '')) AS link
FROM pages
"""
