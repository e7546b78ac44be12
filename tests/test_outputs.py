"""Queries without an SQL statement: approximate aggregates against exact values, and written outputs read back."""

import glob
import math
import os
import zipfile
import xml.etree.ElementTree as ET
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from landledger.functions.formats import folder_name
from landledger.plans import buildings, dossiers, exports, geometry, leases, reports
from landledger.session import OUTPUT_CONF
from landledger.sinks import html
from tests.oracle import assert_same_rows


def _local(spark, sub):
    return spark.conf.get(OUTPUT_CONF) + "/" + sub


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_tolerance(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.related_guid: r for r in leases.payment_amount_quantiles_job(spark, d).collect()}
    rows = duckdb.sql(
        f"SELECT related_guid, list(amount ORDER BY amount) FROM '{d}/payments.parquet' "
        "WHERE related_guid IS NOT NULL AND amount IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {g for g, _ in rows}
    for guid, values in rows:
        n = len(values)
        r = got[guid]
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - exact) <= tol for k in ranks), (guid, q, v, exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_counterparties_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.right_type: (r.leases, r.counterparties) for r in leases.counterparty_count_approx_job(spark, d).collect()}
    rows = duckdb.sql(f"SELECT right_type, count(*), count(DISTINCT counterparty) FROM '{d}/leases.parquet' GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for t, n, k in rows:
        assert got[t][0] == n
        assert abs(got[t][1] - k) <= 0.05 * k


def test_layers_with_similar_names_are_written_apart(spark, sf001, tmp_path):
    features = spark.read.parquet(f"{sf001}/layer_features.parquet").limit(3)
    named = [features.withColumn("layer", F.lit(name)) for name in ("A b", "A_b", "A_b")]
    status = geometry.reproject_workspace(spark, named[0].limit(1).unionByName(named[1].limit(2)), str(tmp_path))
    assert {r["layer"]: r["row_count"] for r in status.collect()} == {"A b": 1, "A_b": 2}


def test_typed_buildings_and_restored_features_are_written_with_a_report(spark, sf001):
    typed = buildings.buildings_typed_load_job(spark, sf001)
    run = sorted(glob.glob(_local(spark, "buildings_typed_load/*")))[-1]
    report = spark.read.parquet(f"{run}/report").first()
    assert report["rows"] == typed.count() == spark.read.parquet(f"{run}/buildings").count()
    assert report["invalid_permit_dates"] == typed.where("permit_state = 'invalid'").count() > 0
    restored = geometry.geometry_restore_from_backup_job(spark, sf001)
    run = sorted(glob.glob(_local(spark, "geometry_restore/*")))[-1]
    report = spark.read.parquet(f"{run}/report").first()
    written = spark.read.parquet(f"{run}/features")
    assert {"layer", "edited_at"} <= set(written.columns)
    assert report["features_restored"] == restored.where("restored").count() > 0
    unknown = duckdb.execute(
        f"SELECT count(*) FROM '{sf001}/feature_backup.parquet' WHERE global_id_backup NOT IN "
        f"(SELECT global_id FROM '{sf001}/layer_features.parquet')"
    ).fetchall()[0][0]
    assert report["backups_unmatched"] == unknown


def test_workspace_reprojection_writes_each_layer(spark, sf001):
    status = {r.layer: r for r in geometry.workspace_reprojection_job(spark, sf001).collect()}
    counts = dict(duckdb.sql(f"SELECT layer, count(*) FROM '{sf001}/layer_features.parquet' GROUP BY 1").fetchall())
    assert {k: (v.row_count, v.status, v.error) for k, v in status.items()} == {k: (n, "ok", None) for k, n in counts.items()}
    run = sorted(glob.glob(_local(spark, "workspace_reprojection/*")))[-1]
    written = spark.read.parquet(f"{run}/layers/SITEGIS.DBO.Yapi")
    assert written.schema["shape"].metadata["crs"] == "ED50 / TM36"
    xs = written.select(F.explode(F.flatten(F.flatten("shape.parts"))).alias("v")).agg(F.min("v.x"), F.max("v.x")).first()
    assert 400_000 < xs[0] < xs[1] < 600_000


def test_kml_and_dxf_exports(spark, sf001):
    manifest = {r.layer: r for r in exports.kml_export_job(spark, sf001).collect()}
    counts = duckdb.sql(
        f"SELECT layer, count(shape), count(*) - count(shape) FROM '{sf001}/layer_features.parquet' GROUP BY 1"
    ).fetchall()
    assert {k: (m.features, m.skipped) for k, m in manifest.items()} == {l: (a, b) for l, a, b in counts}
    run = sorted(glob.glob(_local(spark, "kml_export/*")))[-1]
    for layer, m in manifest.items():
        folder, placemarks = f"{run}/archives/{folder_name(layer)}", 0
        assert m.file_name in os.listdir(folder)
        for archive in os.listdir(folder):
            with zipfile.ZipFile(f"{folder}/{archive}") as zf:
                placemarks += sum(len(ET.fromstring(zf.read(n)).findall(".//{http://www.opengis.net/kml/2.2}Placemark")) for n in zf.namelist())
        assert placemarks == m.features
    dxf = {r.layer: r for r in exports.dxf_export_job(spark, sf001).collect()}
    assert {k: (m.features, m.skipped) for k, m in dxf.items()} == {l: (a, b) for l, a, b in counts}
    drun = sorted(glob.glob(_local(spark, "dxf_export/*")))[-1]
    text = "".join(open(p).read() for p in glob.glob(f"{drun}/shards/folder=SITEGIS.DBO.Direk/*/*.txt"))
    assert text.count("\nPOINT\n") == dxf["SITEGIS.DBO.Direk"].features and text.endswith("EOF\n")


def test_report_html_pages(spark, sf001):
    pages = sorted((r.page, r.first_seq, r.last_seq, r.row_count) for r in reports.report_html_pages_job(spark, sf001).collect())
    n = duckdb.sql(f"SELECT count(*) FROM '{sf001}/buildings.parquet'").fetchall()[0][0]
    assert sum(p[3] for p in pages) == n and pages[0][:2] == (1, 1) and pages[-1][2] == n
    run = sorted(glob.glob(_local(spark, "report_html_pages/*")))[-1]
    html = open(glob.glob(f"{run}/pages/page=1/*.txt")[0], encoding="utf-8").read()
    assert html.startswith("<!DOCTYPE html>") and html.count("<tr>") == 501


def test_long_lists_are_rendered_by_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(html, "ROWS_PER_TASK", 500)
    listing = spark.range(1, 20_001).select(F.col("id").alias("seq_no"), F.concat(F.lit("<"), "id").alias("name"))
    documents, manifest = html.html_pages(listing, "Names", rows_per_page=10)
    pages = documents.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(p.task for p in pages).values()) < 2 * 500 / 10
    assert sorted(tuple(m) for m in manifest.collect()) == [(i + 1, 10 * i + 1, 10 * i + 10, 10) for i in range(2_000)]
    for p in pages:
        rows = "".join(f"<tr><td>{n}</td><td>&lt;{n}</td></tr>" for n in range(10 * p.page - 9, 10 * p.page + 1))
        assert f"<p>Page {p.page}</p>" in p.value and f"</th></tr>{rows}</table>" in p.value


def test_report_on_empty_input_writes_total_rows(spark, tmp_path):
    from landledger.sources.tables import SCHEMAS

    empty = spark.createDataFrame([], SCHEMAS["buildings"])
    empty.write.parquet(str(tmp_path / "buildings.parquet"))
    out = {r.output: r.row_count for r in reports.building_report_job(spark, str(tmp_path)).collect()}
    assert out == {"building_status_matrix": 1, "building_list": 0}


def test_run_reports_statuses(spark, sf0001, tmp_path):
    df = reports.run_reports(spark, sf0001, ["lease_report", "nope", "lease_report", "Lease_Report"])
    assert [tuple(r) for r in df.collect()] == [("lease_report", "ok", 1), ("nope", "unknown", 0), ("Lease_Report", "unknown", 0)]
    missing = reports.run_reports(spark, str(tmp_path), ["parcel_report", "building_report"])
    assert [tuple(r) for r in missing.collect()] == [("parcel_report", "failed", 0), ("building_report", "failed", 0)]


@pytest.mark.parametrize("per_shard", [20, 5_000])
def test_layers_archive_in_linked_volumes(spark, sf001, tmp_path, per_shard):
    from landledger.sinks.layers import export_kml
    from landledger.sources.tables import read_table

    kml = "{http://www.opengis.net/kml/2.2}"
    features = read_table(spark, sf001, "layer_features")
    # a made-up layer whose short name another layer has too
    twin = features.where("layer = 'SITEGIS.DBO.Yapi'").limit(7).withColumn("layer", F.lit("OTHER.DBO.Yapi"))
    manifest = export_kml(spark, features.unionByName(twin), str(tmp_path), features_per_shard=per_shard, shards_per_volume=4)
    for layer in manifest.where("features > 0").collect():
        folder = f"{tmp_path}/archives/{folder_name(layer.layer)}"
        with zipfile.ZipFile(f"{folder}/{layer.file_name}") as zf:
            volumes = [link.text for link in ET.fromstring(zf.read("doc.kml")).iter(f"{kml}href")]
        assert sorted([*volumes, layer.file_name]) == sorted(os.listdir(folder))
        placed = 0
        for volume in volumes:
            with zipfile.ZipFile(f"{folder}/{volume}") as zf:
                placed += sum(len(ET.fromstring(zf.read(m)).findall(f".//{kml}Placemark")) for m in zf.namelist())
        assert placed == layer.features


def test_run_reports_marks_unreadable_input_failed(spark, sf0001, tmp_path):
    import shutil

    for name in ("building_lawsuits", "parcel_lawsuits"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    # deliberately corrupted file for the test
    (tmp_path / "leases.parquet").write_bytes(b"not a parquet file")
    df = reports.run_reports(spark, str(tmp_path), ["lease_report", "building_lawsuit_report", "parcel_lawsuit_report"])
    assert [tuple(r) for r in df.collect()] == [
        ("lease_report", "failed", 0), ("building_lawsuit_report", "ok", 1), ("parcel_lawsuit_report", "ok", 1),
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_layer_snapshot_embeds_attachments(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(exports.layer_snapshot_job(spark, d), d, """
        SELECT layer, count(DISTINCT f.row_id) AS features, count(a.row_id) AS attachments
        FROM layer_features f LEFT JOIN attachments a USING (global_id) GROUP BY layer""")


def test_snapshot_and_dossier_rows_hold_one_record_each(spark, tmp_path):
    features = spark.createDataFrame([("f", "a", 1), ("g", "b", 2)], "global_id string, layer string, row_id long")
    files = spark.createDataFrame([("f", f"n{i}", b"x") for i in range(50)], exports.ATTACHMENT_SCHEMA)
    counts = exports.snapshot_layers(spark, features, None, f"{tmp_path}/snapshot", files)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 1, 50), ("b", 1, 0)]
    written = spark.read.parquet(f"{tmp_path}/snapshot/attachments").collect()
    assert sorted((r.global_id, r.name, bytes(r.content)) for r in written) == sorted(("f", f"n{i}", b"x") for i in range(50))
    alone = exports.snapshot_layers(spark, features, ["b"], f"{tmp_path}/alone")
    assert [tuple(r) for r in alone.collect()] == [("b", 1, 0)]

    parcels = spark.createDataFrame([(i, 7, " 1 ", f"r{i}") for i in range(50)], "row_id long, block_no long, parcel_no string, remark string")
    dossiers.write_dossiers({"parcels": parcels}, f"{tmp_path}/dossiers")
    records = spark.read.parquet(f"{tmp_path}/dossiers").collect()
    assert sorted((r.block_no, r.parcel_no, r.parcels.row_id, r.parcels.remark) for r in records) == [(7, "1", i, f"r{i}") for i in range(50)]
