"""Scanner sessions over a cut-up feed, and over made-up events that arrive in any order."""

import os
import random
from datetime import datetime, timedelta

from helpers import assert_same
from stockflow.plans.streams import SCANNER_SESSIONS_SQL
from stockflow.streaming.common import run_until_drained
from stockflow.streaming.sessions import ScannerSessions, start_scanner_sessions
from test_streaming import cut_into_files, redeliver

EVENT = "device string, kind string, delta long, moved_at timestamp_ntz"
START = datetime(2026, 5, 1)


def expected(events):
    out = []
    for device in {e[0] for e in events}:
        last = None
        for _, kind, delta, at in sorted((e for e in events if e[0] == device), key=lambda e: e[3]):
            if last is None or at - last > timedelta(minutes=30):
                out.append([device, at, at, 0, 0, 0])
            picked = kind == "pick"
            out[-1][2:] = [at, out[-1][3] + 1, out[-1][4] + picked, out[-1][5] + picked * abs(delta)]
            last = at
    return sorted(map(tuple, out))


def test_late_events_extend_and_join_sessions(spark, scratch):
    rng, events = random.Random(9), []
    sessions = ScannerSessions(spark, scratch)
    for version in range(4):
        batch = [(rng.choice("abc"), rng.choice(["pick", "scrap"]), rng.randrange(-9, 9),
                  START + timedelta(minutes=10 * rng.randrange(300))) for _ in range(60)]
        events += batch
        sessions.apply(spark.createDataFrame(batch, EVENT), version)
        sessions.apply(spark.createDataFrame(batch, EVENT), version)  # a replay changes nothing
        assert sorted(map(tuple, sessions.read().collect())) == expected(events)
    # A pause of exactly half an hour doesn't end a session, and a longer one does.
    edge = [("d", "pick", -1, START), ("d", "pick", -2, START + timedelta(minutes=30)),
            ("d", "pick", -3, START + timedelta(minutes=60, microseconds=1))]
    sessions.apply(spark.createDataFrame(edge, EVENT), 9)
    assert [r.units_picked for r in sessions.read().filter("device = 'd'").orderBy("started_at").collect()] == [3, 3]


def test_stream_with_restart_equals_sql(spark, small_dir, scratch):
    source = os.path.join(small_dir, "stock_events.parquet")
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    cut_into_files(source, feed, "arrived_at, event_id", 2)
    run_until_drained(start_scanner_sessions(spark, feed, out, files_per_trigger=1))
    redeliver(source, feed)
    run_until_drained(start_scanner_sessions(spark, feed, out, files_per_trigger=1))
    assert_same(ScannerSessions(spark, out).read(), small_dir, SCANNER_SESSIONS_SQL)
