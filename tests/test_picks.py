"""Picks and order lines matched in periods, against serving one line after the other."""

import os
import random
from datetime import datetime, timedelta

import pytest

from stockflow.operators.picks import match_picks
from stockflow.plans.common import Tables
from stockflow.plans.floor_reports import pick_to_order_matching
from stockflow.sources.ingest import good_events

LINE = "order_id long, line_no int, product_id long, quantity long, ordered_at timestamp_ntz"
PICK = "event_id string, product_id long, delta long, moved_at timestamp_ntz"
WAIT = timedelta(hours=48)


def served_in_turn(lines, picks):
    picks, out = sorted(picks, key=lambda p: (p[3], p[0])), []
    left = {}
    for pick in picks:
        left.setdefault((pick[1], -pick[2]), []).append(pick)
    for order_id, line_no, product, quantity, at in sorted(lines, key=lambda r: (r[4], r[0], r[1])):
        queue = left.get((product, quantity), [])
        found = next((p for p in queue if at <= p[3] <= at + WAIT), None)
        if found:
            queue.remove(found)
        out.append((order_id, line_no, found and found[0], product, quantity,
                    found and round((found[3] - at) / timedelta(hours=1), 6)))
    return sorted(out + [(None, None, p[0], p[1], -p[2], None) for queue in left.values() for p in queue], key=str)


def as_rows(df):
    return sorted(((*r[:5], r[5] if r[5] is None else round(r[5], 6)) for r in df.collect()), key=str)


def test_busy_products_equal_serving_in_turn(spark):
    rng, start = random.Random(4), datetime(2026, 3, 1)
    # One product is always short of picks, so each period takes picks from the next.
    lines = [(n, 1, product, rng.choice([1, 1, 2]), start + timedelta(hours=rng.randrange(900)))
             for n, product in enumerate([7] * 300 + [8] * 60 + [9] * 3)]
    picks = [(f"e{n}", product, -rng.choice([1, 1, 2]), start + timedelta(hours=rng.randrange(950)))
             for n, product in enumerate([7] * 220 + [8] * 90)]
    edge = datetime(2026, 9, 1)
    lines += [(900, 1, 5, 4, edge), (901, 1, 5, 4, edge), (902, 1, None, 4, edge), (903, 1, 5, None, edge)]
    picks += [("on time", 5, -4, edge + WAIT), ("late", 5, -4, edge + WAIT + timedelta(microseconds=1))]
    found = match_picks(spark.createDataFrame(lines, LINE), spark.createDataFrame(picks, PICK))
    assert as_rows(found) == served_in_turn(lines, picks)


def test_without_lines_or_picks(spark):
    at = datetime(2026, 3, 1)
    lines, picks = [(1, 1, 7, 2, at)], [("e", 7, -2, at)]
    for some_lines, some_picks in ((lines, []), ([], picks), ([], [])):
        found = match_picks(spark.createDataFrame(some_lines, LINE), spark.createDataFrame(some_picks, PICK))
        assert as_rows(found) == served_in_turn(some_lines, some_picks)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_whole_tables(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    t = Tables(spark, folder)
    lines = t.order_lines.join(t.placed_orders, "order_id").select("order_id", "line_no", "product_id", "quantity", "ordered_at")
    picks = good_events(t.stock_events).filter("kind = 'pick'").select("event_id", "product_id", "delta", "moved_at")
    want = served_in_turn([tuple(r) for r in lines.collect()], [tuple(r) for r in picks.collect()])
    assert as_rows(pick_to_order_matching(spark, folder)) == want
    assert sum(row[0] is not None and row[2] is not None for row in want) > 0
