"""Hot keys: one key holding a third of all rows must not change results or land in one task."""

import re

from pyspark.sql import functions as F

from landledger.operators import numbering as N
from landledger.plans import leases


def _hot_payments(spark, n=30_000):
    # made-up ledger rows for the test: a third of them name one contract
    df = spark.range(n).select(
        (F.col("id") + 1).alias("row_id"),
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("global_id"),
        F.when(F.col("id") % 3 == 0, F.lit("{HOT}")).otherwise(F.concat(F.lit("{G"), (F.col("id") % 997).cast("string"), F.lit("}"))).alias("related_guid"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.timestamp_seconds(F.lit(1_600_000_000) + (F.col("id") * 7919) % 86_400_000)).cast("timestamp_ntz").alias("paid_on"),
        (F.col("id") % 1000).cast("decimal(18,2)").alias("amount"),
    )
    return df.repartition(8)


def test_latest_payment_with_hot_contract(spark):
    pays = _hot_payments(spark)
    got = {r.related_guid: (r.row_id, r.payment_count) for r in leases.latest_payment_per_lease(pays).collect()}
    rows = pays.select("related_guid", "row_id", "paid_on").collect()
    want: dict[str, tuple] = {}
    counts: dict[str, int] = {}
    for r in rows:
        key = (r.paid_on is not None, r.paid_on or 0, r.row_id)
        counts[r.related_guid] = counts.get(r.related_guid, 0) + 1
        if r.related_guid not in want or key > want[r.related_guid][0]:
            want[r.related_guid] = (key, r.row_id)
    assert got == {g: (want[g][1], counts[g]) for g in want}
    plan = leases.latest_payment_per_lease(pays)._jdf.queryExecution().executedPlan().toString()
    partial = re.search(r"(Sort|Hash)Aggregate\(keys?=\[related_guid[^\]]*\], functions=\[partial_max", plan)
    assert partial, plan


def test_orphan_payments_deal_a_hot_contract_to_many_tasks(spark):
    pays = _hot_payments(spark)
    lets = spark.createDataFrame([(1, " {hot}"), (2, "{G5}"), (3, "{g6}"), (4, "{G6}"), (5, None)], "row_id long, contract_guid string")
    one_task_each = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in one_task_each}
    try:
        for k, v in one_task_each.items():
            spark.conf.set(k, v)
        got = leases.orphan_payments(pays, lets, payments_per_part=500).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {r.row_id: r.related_guid == "{HOT}" for r in pays.collect() if r.related_guid not in ("{G5}", "{G6}")}
    assert len(got) == len(want) and {r.row_id: r.near_match for r in got} == want
    assert len({r.task for r in got if r.related_guid == "{HOT}"}) > 4


def test_numbering_splits_a_hot_sort_key(spark):
    df = spark.range(30_000).select(
        (F.col("id") + 1).alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"),
    ).repartition(8)
    out = N.number_rows(df, [N.OrderKey("k"), N.OrderKey("row_id")], rows_per_bucket=1_000)
    assert out.agg(F.min("seq_no"), F.max("seq_no"), F.countDistinct("seq_no")).first() == (1, 30_000, 30_000)
    fixed, _ = N.positioned(df, [N.OrderKey("k"), N.OrderKey("row_id")], 30)
    bucket = F.shiftright(F.col("_pos"), N.POSITION_BITS)
    sizes = [r["count"] for r in fixed.groupBy(bucket.alias("b")).count().collect()]
    assert max(sizes) < 3 * (30_000 / len(sizes)), sizes


def test_numbering_deals_long_tables_to_many_tasks(spark, monkeypatch):
    sizes = []

    def measured(df, job):
        sizes.extend(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        return df.sparkSession.createDataFrame([], df.schema)

    monkeypatch.setattr(N, "staged", measured)
    N.number_rows(spark.range(1_000_000).withColumnRenamed("id", "row_id"), ["row_id"])
    assert sum(sizes) == 1_000_000 and max(sizes) < 200_000, sizes
