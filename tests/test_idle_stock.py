"""Idle-stock alerts over a cut-up feed with a restart, and over made-up events."""

import os
from datetime import datetime, timedelta

from helpers import assert_same
from stockflow.plans.streams import IDLE_STOCK_ALERTS_STREAM_SQL
from stockflow.streaming.common import run_until_drained
from stockflow.streaming.idle_stock import IdleStock, start_idle_stock_alerts
from test_streaming import cut_into_files, redeliver

EVENT = "event_id string, product_id long, arrived_at timestamp_ntz, delta long"
START = datetime(2026, 1, 1)


def day(n, **more):
    return START + timedelta(days=n, **more)


def test_alerts_come_when_due_and_once(spark, scratch):
    stock = IdleStock(spark, scratch)

    def after(version, *events):
        batch = spark.createDataFrame(list(events), EVENT)
        stock.apply(batch, version)
        stock.apply(batch, version)  # a replay changes nothing
        return sorted((r.last_event_id, r.balance, r.alert_at) for r in stock.alerts().collect())

    assert after(0, ("a", 1, day(0), 5), ("b", 2, day(0), -5), ("c", 3, day(1), 2)) == []
    # Product 1 moves again just in time; the others' balance is not above 0, or not yet due.
    assert after(1, ("d", 1, day(30), -1)) == []
    first = [("c", 2, day(31))]
    assert after(2, ("e", 4, day(31), 1)) == first
    # The stock of product 1 is alerted on although its next event comes in the same batch.
    second = sorted([*first, ("d", 4, day(60)), ("e", 1, day(61))])
    assert after(3, ("f", 1, day(60, microseconds=1), 1), ("g", 2, day(61), 9)) == second
    assert after(4, ("h", 3, day(62), 1)) == second


def test_stream_with_restart_equals_sql(spark, small_dir, scratch):
    source = os.path.join(small_dir, "stock_events.parquet")
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    cut_into_files(source, feed, "arrived_at, event_id", 3)
    run_until_drained(start_idle_stock_alerts(spark, feed, out, files_per_trigger=1))
    redeliver(source, feed)
    run_until_drained(start_idle_stock_alerts(spark, feed, out, files_per_trigger=1))
    assert_same(IdleStock(spark, out).alerts(), small_dir, IDLE_STOCK_ALERTS_STREAM_SQL)
