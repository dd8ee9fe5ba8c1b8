"""Streaming jobs over several files and micro-batches, with a restart and redeliveries.

Each test cuts a table of the small data folder into files in arrival order
(with rising modification times, the order the file source takes them) and
compares the drained stream with the batch result.
"""

import os
import shutil
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from stockflow.operators import customers as cust
from stockflow.operators import orders as ord_ops
from stockflow.operators.store_state import build_store_state
from stockflow.plans.common import Tables
from stockflow.sources.ingest import split_events
from stockflow.streaming import floor_feed, requests
from stockflow.streaming.common import VersionedTable, run_until_drained


def cut_into_files(src, folder, order_by, parts, extra_sql=None):
    """Write ``src`` ordered by ``order_by`` as ``parts`` files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM read_parquet('{src}')").fetchall()[0][0]
    size = -(-n // parts)
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        con.execute(f"""COPY (SELECT * FROM read_parquet('{src}') ORDER BY {order_by}
                        LIMIT {size} OFFSET {k * size}) TO '{path}' (FORMAT parquet)""")
        os.utime(path, (time.time() - 1000 + k, time.time() - 1000 + k))
    if extra_sql:
        path = os.path.join(folder, f"part-{parts:03d}.parquet")
        con.execute(f"COPY ({extra_sql}) TO '{path}' (FORMAT parquet)")
        os.utime(path, (time.time() - 1000 + parts, time.time() - 1000 + parts))


def redeliver(src, folder):
    """A later delivery holding copies of all events, in another order."""
    duckdb.connect().execute(f"COPY (SELECT * FROM read_parquet('{src}') ORDER BY event_id) "
                             f"TO '{os.path.join(folder, 'part-900.parquet')}' (FORMAT parquet)")


@pytest.fixture()
def events_src(small_dir):
    return os.path.join(small_dir, "stock_events.parquet")


def test_store_state_stream_with_restart(spark, events_src, scratch):
    feed = os.path.join(scratch, "feed")
    out = os.path.join(scratch, "out")
    cut_into_files(events_src, feed, "arrived_at, event_id", 3)
    run_until_drained(floor_feed.start_store_state(spark, feed, out, files_per_trigger=1))
    redeliver(events_src, feed)
    run_until_drained(floor_feed.start_store_state(spark, feed, out, files_per_trigger=1))
    saved = floor_feed.saved_store_state(spark, out)
    state = saved.read()
    clean, _ = split_events(spark.read.parquet(events_src))
    expected = build_store_state(clean.select("product_id", "moved_at", "delta"))
    assert spark_rows(state) == spark_rows(expected.select(*state.columns))
    assert len(saved.versions()) == 4
    # The redelivered file moved nothing, so its version is empty.
    assert spark.read.parquet(saved.versions()[3]).count() == 0


def test_clean_events_and_hourly_streams(spark, events_src, scratch):
    feed = os.path.join(scratch, "feed")
    cut_into_files(events_src, feed, "arrived_at, event_id", 4)
    out = os.path.join(scratch, "clean")
    hourly_out = os.path.join(scratch, "hourly")
    for again in (False, True):
        if again:
            redeliver(events_src, feed)
        for q in floor_feed.start_clean_events(spark, feed, out, files_per_trigger=1):
            run_until_drained(q)
        run_until_drained(floor_feed.start_hourly_throughput(spark, feed, hourly_out))
    clean, bad = split_events(spark.read.parquet(events_src))
    got = spark.read.parquet(os.path.join(out, "clean"))
    assert spark_rows(got) == spark_rows(clean.select(*got.columns))
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == bad.count()

    got = VersionedTable(spark, os.path.join(hourly_out, "hourly")).latest()
    expected = clean.groupBy(F.date_trunc("hour", "moved_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.greatest("delta", F.lit(0))).alias("units_in"),
        F.sum(F.greatest(-F.col("delta"), F.lit(0))).alias("units_out"),
        F.count(F.when(F.col("kind") == "pick", 1)).alias("picks"))
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_low_stock_alerts_independent_of_batches(spark, events_src, scratch):
    results = []
    for parts in (1, 3):
        feed = os.path.join(scratch, f"feed{parts}")
        out = os.path.join(scratch, f"alerts{parts}")
        cut_into_files(events_src, feed, "arrived_at, event_id", parts)
        for again in (False, True):
            if again:
                redeliver(events_src, feed)
            run_until_drained(floor_feed.start_low_stock_alerts(spark, feed, out, threshold=10,
                                                                  files_per_trigger=1))
        results.append(spark_rows(VersionedTable(spark, os.path.join(out, "alerts")).all_rows()))
    assert results[0] == results[1]
    assert len(results[0]) > 0


def test_registration_stream_matches_rules(spark, small_dir, scratch):
    src = os.path.join(small_dir, "person_requests.parquet")
    feed = os.path.join(scratch, "signups")
    cut_into_files(src, feed, "requested_at, request_id", 3)
    t = Tables(spark, small_dir)
    out = os.path.join(scratch, "reg")
    arrived = os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    for name in sorted(os.listdir(feed)):
        shutil.copy(os.path.join(feed, name), arrived)
        run_until_drained(requests.start_register_customers(spark, t.persons, arrived, out))
    got = VersionedTable(spark, os.path.join(out, "outcomes")).all_rows()
    bulk = cust.registration_outcomes(t.persons, t.person_requests)
    assert got.count() == bulk.count()
    added = got.filter("outcome = 'added'")
    first = cust.next_customer_id(t.persons)
    ids = sorted(r.customer_id for r in added.collect())
    assert ids == list(range(first, first + len(ids)))
    # Outcomes follow the stream order (requested_at, then request_id).
    rows = sorted(t.person_requests.collect(), key=lambda r: (r.requested_at, r.request_id))
    registered = {(p.name or "").strip(" \t\r\n") for p in t.persons.collect()}
    seen, want = set(), {}
    for r in rows:
        name = None if r.name is None else r.name.strip(" \t\r\n")
        if not name:
            want[r.request_id] = "invalid_name"
        elif name in registered:
            want[r.request_id] = "already_exists"
        elif name in seen:
            want[r.request_id] = "duplicate_request"
        else:
            want[r.request_id] = "added"
            seen.add(name)
    assert {r.request_id: r.outcome for r in got.collect()} == want


def test_purchase_stream_independent_of_batches(spark, small_dir, scratch):
    src = os.path.join(small_dir, "order_requests.parquet")
    t = Tables(spark, small_dir)
    results = []
    for parts in (1, 4):
        feed = os.path.join(scratch, f"req{parts}")
        out = os.path.join(scratch, f"buy{parts}")
        cut_into_files(src, feed, "submitted_at, order_id, line_no", parts)
        job = requests.StreamPurchases(spark, t.placed_orders, t.persons, t.goods, out)
        run_until_drained(requests.start_place_orders(job, feed, out, files_per_trigger=1))
        job.flush()
        results.append(spark_rows(job.results()))
    assert results[0] == results[1]
    verdicts = ord_ops.order_verdicts(t.order_requests, t.placed_orders, t.persons, t.goods)
    assert len(results[0]) == verdicts.count()


def test_purchase_stream_goes_on_after_a_flush(spark, small_dir, scratch):
    src = os.path.join(small_dir, "order_requests.parquet")
    t = Tables(spark, small_dir)
    cut_into_files(src, os.path.join(scratch, "all"), "submitted_at, order_id, line_no", 3)
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed)
    for name in sorted(os.listdir(os.path.join(scratch, "all"))):
        shutil.copy(os.path.join(scratch, "all", name), feed)
        job = requests.StreamPurchases(spark, t.placed_orders, t.persons, t.goods, out)
        run_until_drained(requests.start_place_orders(job, feed, out, files_per_trigger=1))
        job.flush()
        job.flush()
    decided = [r.order_id for r in job.results().collect()]
    assert sorted(decided) == sorted(r.order_id for r in t.order_requests.select("order_id").distinct().collect())
