"""Balanced ordered scans under a hot key, and FIFO matching against a brute force."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockflow.functions.scan import ordered_scan
from stockflow.operators.fifo import fifo_receipt_allocation, fifo_stock_age

LEDGER = "movement_id string, product_id bigint, moved_at timestamp_ntz, delta bigint"


def test_scan_equals_plain_window_with_hot_key(spark):
    rng = random.Random(11)
    rows = [(i, 1 if rng.random() < 0.4 else rng.randint(2, 30), rng.randint(0, 500),
             rng.choice([None, rng.randint(-9, 9)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, t bigint, v bigint")
    got = ordered_scan(df, ["k"], [F.col("t"), F.col("id")], sums={"s": F.coalesce("v", F.lit(0))},
                       carries={"c": "v"}, previous={"p": "id"}, slices=16)
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = df.select("id", F.sum(F.coalesce("v", F.lit(0))).over(
                        w.rowsBetween(Window.unboundedPreceding, 0)).alias("s2"),
                    F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                    .alias("c2"), F.lag("id").over(w).alias("p2"))
    joined = got.join(ref, "id")
    assert joined.count() == 3000
    bad = joined.filter(~F.col("s").eqNullSafe(F.col("s2")) | ~F.col("c").eqNullSafe(F.col("c2")) |
                        ~F.col("p").eqNullSafe(F.col("p2")))
    assert bad.count() == 0


def random_ledger(seed, n=300):
    rng = random.Random(seed)
    start = datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        p = 1 if rng.random() < 0.5 else rng.randint(2, 4)
        t = start + timedelta(hours=rng.randint(0, 2000))
        if rng.random() < 0.45:
            rows.append((f"R:{i}", p, t, rng.randint(1, 20)))
        else:
            rows.append((f"O:{i}:1", p, t, -rng.randint(1, 15)))
    return rows


def brute_fifo(rows):
    """Unit by unit: each sold unit takes the oldest remaining received unit."""
    by_product = defaultdict(list)
    for r in rows:
        by_product[r[1]].append(r)
    out = defaultdict(int)
    for p, items in by_product.items():
        items.sort(key=lambda r: (r[2], r[0]))
        units = deque()
        for mid, _, _, d in items:
            if d > 0:
                units.extend([mid] * d)
        for mid, _, _, d in items:
            if d < 0:
                for _ in range(-d):
                    out[(mid, units.popleft() if units else None, p)] += 1
    return out


def test_fifo_matches_brute_force(spark):
    for seed in (1, 2):
        rows = random_ledger(seed)
        got = fifo_receipt_allocation(spark.createDataFrame(rows, LEDGER)).collect()
        assert {(r.sale_id, r.receipt_id, r.product_id): r.units for r in got} == brute_fifo(rows)
        assert len(got) == len(brute_fifo(rows))


def test_fifo_stock_age(spark):
    rows = [("R:a", 1, datetime(2025, 1, 1), 5), ("R:b", 1, datetime(2025, 5, 20), 5),
            ("O:1:1", 1, datetime(2025, 5, 25), -7), ("R:c", 2, datetime(2025, 5, 30), 3),
            ("O:2:1", 2, datetime(2025, 5, 30), -3), ("R:d", 3, datetime(2024, 1, 1), 2),
            ("R:e", 1, datetime(2025, 6, 5), 9)]
    got = fifo_stock_age(spark.createDataFrame(rows, LEDGER), datetime(2025, 5, 31).date())
    assert sorted((r.product_id, r.age_bucket, r.units) for r in got.collect()) == \
        [(1, "0-30", 3), (3, "366+", 2)]


def test_fifo_dwell_time(spark):
    from stockflow.operators.fifo import fifo_dwell_time
    rows = [("R:a", 1, datetime(2025, 1, 1), 2), ("R:b", 1, datetime(2025, 1, 3), 2),
            ("O:1:1", 1, datetime(2025, 1, 5), -3)]
    m = spark.createDataFrame(rows, LEDGER)
    r = fifo_dwell_time(fifo_receipt_allocation(m), m).first()
    assert (r.units_matched, r.min_dwell_days, r.max_dwell_days) == (3, 2.0, 4.0)
    assert abs(r.mean_dwell_days - (2 * 4 + 1 * 2) / 3) < 1e-9
