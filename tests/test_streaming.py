import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from landledger.streaming import aggregates as A
from landledger.streaming import history as H
from landledger.streaming import register as R
from tests.oracle import assert_same_rows


def _split_inserts(src_dir: str, parts: int = 4) -> str:
    """Write the insert table as files by statement range, then a re-delivered copy of one."""
    table = pq.read_table(os.path.join(src_dir, "lease_inserts.parquet")).sort_by("statement_id")
    inbox = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    step = -(-table.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(inbox, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i * 10, now + i * 10))
    copy = os.path.join(inbox, f"part-{parts:03d}.parquet")
    pq.write_table(table.slice(step, step), copy)
    os.utime(copy, (now + parts * 10, now + parts * 10))
    return inbox


def _ids_ok(df):
    ids = sorted(r.object_id for r in df.select("object_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_register_over_split_and_redelivered_files(spark, sf0001):
    inbox = _split_inserts(sf0001)
    out = tempfile.mkdtemp(prefix="reg-", dir="/tmp")
    q = R.start_register_stream(spark, inbox, f"{out}/register", f"{out}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    reg = R.lease_register(spark, f"{out}/register")
    _ids_ok(reg)
    assert_same_rows(reg, sf0001, A.LEASE_REGISTER_SQL)


def test_register_restart_and_replay(spark, sf0001):
    inbox = _split_inserts(sf0001)
    out = tempfile.mkdtemp(prefix="reg-", dir="/tmp")
    first = R.start_register_stream(spark, inbox, f"{out}/register", f"{out}/ck", max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    first.stop()
    again = R.start_register_stream(spark, inbox, f"{out}/register", f"{out}/ck", max_files_per_trigger=1)
    again.awaitTermination()
    reg = R.lease_register(spark, f"{out}/register")
    _ids_ok(reg)
    assert_same_rows(reg, sf0001, A.LEASE_REGISTER_SQL)
    before = sorted(tuple(r) for r in reg.collect())
    batch = spark.read.parquet(os.path.join(inbox, "part-000.parquet"))
    R.register_batch(spark, batch, 0, f"{out}/register")
    after = sorted(tuple(r) for r in R.lease_register(spark, f"{out}/register").collect())
    assert before == after


def _forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a crash does that comes after a batch's output and before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_register_restarts_after_a_crash_before_the_commit(spark, sf0001):
    inbox = _split_inserts(sf0001)
    out = tempfile.mkdtemp(prefix="reg-", dir="/tmp")
    for _ in range(2):
        R.start_register_stream(spark, inbox, f"{out}/register", f"{out}/ck", max_files_per_trigger=2).awaitTermination()
        reg = R.lease_register(spark, f"{out}/register")
        _ids_ok(reg)
        assert_same_rows(reg, sf0001, A.LEASE_REGISTER_SQL)
        _forget_last_commit(f"{out}/ck")


def test_monthly_totals_restart_after_crashes(spark, sf0001):
    out = tempfile.mkdtemp(prefix="agg-", dir="/tmp")
    os.makedirs(f"{out}/monthly/results/unfinished/_temporary")  # what a task that died leaves
    for _ in range(2):
        totals = A.payment_monthly_totals(spark, sf0001, out, f"{out}/ck", file_filter="payments.parquet")
        assert_same_rows(totals, sf0001, A.PAYMENT_MONTHLY_TOTALS_SQL)
        _forget_last_commit(f"{out}/ck")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streaming_aggregates_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(A.lease_insert_daily_counts_job(spark, d), d, A.LEASE_INSERT_DAILY_COUNTS_SQL)
    assert_same_rows(A.payment_monthly_totals_job(spark, d), d, A.PAYMENT_MONTHLY_TOTALS_SQL)
    assert_same_rows(R.lease_register_stream_job(spark, d), d, A.LEASE_REGISTER_SQL)


def test_daily_counts_over_files_out_of_order(spark, sf0001):
    inbox = _split_inserts(sf0001)
    out = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    df = A.lease_insert_daily_counts(spark, inbox, f"{out}/res", f"{out}/ck", max_files_per_trigger=1)
    assert_same_rows(df, sf0001, A.LEASE_INSERT_DAILY_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_right_history_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(H.lease_right_history_job(spark, d), d, H.LEASE_RIGHT_HISTORY_SQL)


def test_right_history_over_late_and_repeated_files(spark, sf0001):
    inbox = _split_inserts(sf0001)
    out = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    for _ in range(2):
        H.start_history_stream(spark, inbox, f"{out}/said", f"{out}/ck", max_files_per_trigger=1).awaitTermination()
        assert_same_rows(H.lease_right_history(spark, f"{out}/said"), sf0001, H.LEASE_RIGHT_HISTORY_SQL)
        _forget_last_commit(f"{out}/ck")


def test_right_history_periods(spark):
    out = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    # made-up inserts for the test; the last file is late and splits a period
    first = [(1, "2024-01-05", "a", " KİRA"), (2, "2024-01-09", "a", "kira"), (3, "2024-03-01", "a", "Kıra "), (4, "2024-04-01", "a", None), (5, "2024-04-01", "b", "x")]
    late = [(6, "2024-02-01", "a", "sale")]
    got = []
    for rows in (first, late):
        df = spark.createDataFrame(rows, "statement_id long, inserted_at string, global_id string, right_type string")
        df.withColumn("inserted_at", df["inserted_at"].cast("timestamp_ntz")).write.mode("append").parquet(f"{out}/inbox")
        H.start_history_stream(spark, f"{out}/inbox", f"{out}/said", f"{out}/ck").awaitTermination()
        history = H.lease_right_history(spark, f"{out}/said").where("lease_guid = 'a'").orderBy("valid_from").collect()
        got.append([(r.right_type, str(r.valid_from)[5:10], r.valid_to and str(r.valid_to)[5:10]) for r in history])
    assert got[0] == [("kira", "01-05", "04-01"), (None, "04-01", None)]
    assert got[1] == [("kira", "01-05", "02-01"), ("sale", "02-01", "03-01"), ("kira", "03-01", "04-01"), (None, "04-01", None)]
