"""StoreState build, refresh, as-of stock and load series on small hand-worked cases."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from stockflow.operators.store_state import (build_store_state, stock_as_of,
                                             update_store_state)

LEDGER = "movement_id string, product_id bigint, moved_at timestamp_ntz, delta bigint"
GOODS = "product_id bigint, category string, unit_price decimal(12,2), unit_volume bigint"


def movements(spark, rows):
    return spark.createDataFrame(
        [(f"m{i}", p, datetime.fromisoformat(t), d) for i, (t, p, d) in enumerate(rows)], LEDGER)


SMALL = [("2024-01-01 09:00", 1, 10), ("2024-01-01 17:00", 1, -3),
         ("2024-01-02 10:00", 2, 4), ("2024-01-04 12:00", 1, -9)]


def state_rows(df):
    return sorted((r.product_id, r.day.isoformat(), r.qty_in, r.qty_out, r.on_hand)
                  for r in df.collect())


def test_build_small_case(spark):
    got = state_rows(build_store_state(movements(spark, SMALL)))
    assert got == [(1, "2024-01-01", 10, 3, 7), (1, "2024-01-04", 0, 9, -2),
                   (2, "2024-01-02", 4, 0, 4)]


def test_build_keeps_equal_movements_and_zero_days(spark):
    rows = [("2024-01-01 09:00", 1, 5), ("2024-01-01 09:00", 1, 5), ("2024-01-02 09:00", 1, 3),
            ("2024-01-02 10:00", 1, -3)]
    got = state_rows(build_store_state(movements(spark, rows)))
    assert got == [(1, "2024-01-01", 10, 0, 10), (1, "2024-01-02", 3, 3, 10)]


def test_build_empty(spark):
    assert build_store_state(movements(spark, [])).count() == 0


def test_stock_as_of(spark):
    state = build_store_state(movements(spark, SMALL))
    got = {r.product_id: r.on_hand for r in stock_as_of(state, date(2024, 1, 3)).collect()}
    assert got == {1: 7, 2: 4}
    assert stock_as_of(state, date(2023, 12, 31)).count() == 0


def test_refresh_small_case(spark):
    state = build_store_state(movements(spark, SMALL))
    late = movements(spark, [("2024-01-02 08:00", 1, 5)])
    got = state_rows(update_store_state(state, late))
    assert (1, "2024-01-02", 5, 0, 12) in got
    assert (1, "2024-01-04", 0, 9, 3) in got
    assert (2, "2024-01-02", 4, 0, 4) in got


def test_refresh_edge_cases(spark):
    base = movements(spark, SMALL)
    empty_state = build_store_state(movements(spark, []))
    assert state_rows(update_store_state(empty_state, base)) == state_rows(build_store_state(base))
    assert state_rows(update_store_state(build_store_state(base), movements(spark, []))) == \
        state_rows(build_store_state(base))
    extra = [("2023-12-30 10:00", 1, 2), ("2024-01-03 10:00", 3, 7)]
    both = movements(spark, SMALL + extra)
    assert state_rows(update_store_state(build_store_state(base), movements(spark, extra))) == \
        state_rows(build_store_state(both))


def test_refresh_equals_rebuild_for_random_splits(spark):
    rng = random.Random(7)
    rows = [(f"2024-0{rng.randint(1, 3)}-{rng.randint(10, 28)} {rng.randint(10, 20)}:00",
             rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(-20, 30)) for _ in range(120)]
    whole = state_rows(build_store_state(movements(spark, rows)))
    for seed in range(3):
        r = random.Random(seed)
        picks = [r.random() < 0.6 for _ in rows]
        a = [x for x, p in zip(rows, picks) if p]
        b = [x for x, p in zip(rows, picks) if not p]
        got = state_rows(update_store_state(build_store_state(movements(spark, a)),
                                            movements(spark, b)))
        assert got == whole


def test_final_balance_is_sum_of_deltas(spark):
    rng = random.Random(3)
    rows = [(f"2024-02-{rng.randint(10, 28)} 10:00", rng.randint(1, 5), rng.randint(-9, 9))
            for _ in range(80)]
    state = build_store_state(movements(spark, rows))
    last = {r.product_id: r.on_hand for r in
            state.groupBy("product_id").agg(F.max_by("on_hand", "day").alias("on_hand")).collect()}
    totals = {}
    for _, p, d in rows:
        totals[p] = totals.get(p, 0) + d
    assert last == totals


def goods(spark):
    return spark.createDataFrame([(1, "a", Decimal("1.00"), 2), (2, "b", Decimal("1.00"), 5)], GOODS)
