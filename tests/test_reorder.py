"""The reorder rule replayed by the operator, against one product and one day at a time."""

import math
import tracemalloc
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd

from stockflow.operators import reorder
from stockflow.operators.reorder import simulate_reorder_policy
from stockflow.plans.common import Tables


def replay(movements, year):
    by_day, stocks = defaultdict(int), defaultdict(int)
    for product, at, delta in movements:
        by_day[product, at.date()] += max(-delta, 0)
        if at.year < year:
            stocks[product] += delta
    out = {}
    first = date(year, 1, 1)
    days = [first + timedelta(days=n) for n in range((date(year + 1, 1, 1) - first).days)]
    for product in {m[0] for m in movements}:
        if not sum(by_day[product, d] for d in days):
            continue
        stock, sent, served, ends = max(stocks[product], 0), {}, 0, []
        for today in days:
            stock += sent.get(today - timedelta(days=14), 0)
            sold = min(stock, by_day[product, today])
            stock, served = stock - sold, served + sold
            coming = sum(units for day, units in sent.items() if day > today - timedelta(days=14))
            point = sum(by_day[product, today - timedelta(days=n)] for n in range(28)) / 2
            if stock + coming < point:
                sent[today] = math.ceil(point - stock - coming)
            ends.append(stock)
        out[product] = (sum(by_day[product, d] for d in days), served, sum(sent.values()), ends.count(0),
                        round(sum(ends) / len(days), 6))
    return out


def found(df):
    return {r[0]: (*r[1:5], round(r[5], 6)) for r in df.collect()}


def test_replay_equals_day_by_day(spark, small_dir):
    ledger = Tables(spark, small_dir).ledger.select("product_id", "moved_at", "delta")
    want = replay([tuple(r) for r in ledger.collect()], 2025)
    assert want and found(simulate_reorder_policy(ledger, 2025)) == want


def test_negative_book_stock_and_leap_year(spark):
    moves = [(1, datetime(2023, 12, 30), -7), (1, datetime(2024, 12, 31, 23), -3), (2, datetime(2023, 5, 1), 9),
             (3, datetime(2024, 2, 29), -4), (3, datetime(2023, 1, 1), 2), (3, datetime(2025, 1, 1), -8)]
    df = spark.createDataFrame(moves, "product_id long, moved_at timestamp_ntz, delta long")
    assert found(simulate_reorder_policy(df, 2024)) == replay(moves, 2024)
    assert simulate_reorder_policy(df.limit(0), 2024).count() == 0


def test_memory_does_not_follow_the_number_of_products():
    def peak(products):
        batch = pd.DataFrame({"product_id": np.arange(products), "opening": 5, "places": [np.array([30])] * products,
                              "units": [np.array([4])] * products})
        tracemalloc.start()
        rows = sum(len(out) for out in reorder._replayer(27, 366)(iter([batch])))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == products
        return used

    assert peak(10_000) < 2 * peak(1_000)
