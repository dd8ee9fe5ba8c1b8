"""Calendars, daily running totals and top-k per group against plain Python."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from stockflow.functions.frames import calendar, daily_running_totals, top_k_per_group


def test_calendar(spark):
    days = [r.day for r in calendar(spark, "2024-02-27", "2024-03-02").orderBy("day").collect()]
    assert days == [date(2024, 2, 27) + timedelta(days=i) for i in range(5)]
    assert calendar(spark, "2024-03-02", "2024-03-01").count() == 0


def test_daily_running_totals_with_keys(spark):
    rows = [("a", date(2024, 1, 1), 5), ("a", date(2024, 1, 3), -2), ("a", date(2023, 12, 1), 1),
            ("b", date(2024, 1, 2), 7), ("c", date(2024, 2, 1), 9)]
    daily = spark.createDataFrame(rows, "k string, day date, v bigint")
    got = {(r.k, r.day): r.v for r in
           daily_running_totals(daily, ["v"], "2024-01-01", "2024-01-04", key_cols=["k"]).collect()}
    assert got == {("a", date(2024, 1, 1)): 6, ("a", date(2024, 1, 2)): 6, ("a", date(2024, 1, 3)): 4,
                   ("a", date(2024, 1, 4)): 4, ("b", date(2024, 1, 2)): 7, ("b", date(2024, 1, 3)): 7,
                   ("b", date(2024, 1, 4)): 7}


def test_top_k_with_a_hot_group(spark):
    rng = random.Random(9)
    rows = [(0 if rng.random() < 0.5 else rng.randint(1, 5), i, rng.randint(0, 50)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g bigint, item bigint, score bigint")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("item").asc()], 3,
                          spread_cols=["item"], buckets=8)
    want = {}
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for rank, r in enumerate(best, start=1):
            want[(g, rank)] = r[1]
    assert {(r.g, r.rank): r.item for r in got.collect()} == want
