"""Orders checked against the stock of the evening before; all orders and movements are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from stockflow.operators.fulfilment import stock_checked_by_day

START = datetime(2026, 6, 1)


def replay(orders, lines, movements):
    """One order after another, day by day."""
    taken, outcomes, report = defaultdict(int), {}, {}
    stock = lambda product, day: sum(d for p, at, d in movements if p == product and at.date() < day) - taken[product]
    for day in sorted({at.date() for _, at in orders}):
        today = sorted((at, i) for i, at in orders if at.date() == day)
        opening, left, wanted = {}, {}, {}
        for _, i in today:
            wanted[i] = defaultdict(int)
            for o, p, q in lines:
                if o == i:
                    wanted[i][p] += q
                    opening.setdefault(p, stock(p, day))
        left = dict(opening)
        for _, i in today:
            short = sum(q > left[p] for p, q in wanted[i].items())
            outcomes[i] = (not short, short)
            for p, q in wanted[i].items():
                _, asked, shipped = report.get((day, p), (0, 0, 0))
                report[day, p] = (opening[p], asked + q, shipped + (0 if short else q))
                left[p] -= 0 if short else q
                taken[p] += 0 if short else q
    return outcomes, {k: (o, a, s, max(0, a - o)) for k, (o, a, s) in report.items()}


def test_equal_to_a_plain_replay(spark):
    rng = random.Random(6)
    at = lambda: START + timedelta(hours=rng.randrange(24 * 8))
    orders = [(i, at()) for i in range(90)] + [(90, START), (91, START)]
    lines = [(i, rng.randrange(4), rng.randrange(1, 9)) for i, _ in orders for _ in range(rng.randrange(1, 4))]
    movements = [(rng.randrange(4), at() - timedelta(days=rng.randrange(3)), rng.randrange(-5, 40)) for _ in range(40)]
    outcomes, report = stock_checked_by_day(
        spark.createDataFrame(orders, "order_id long, ordered_at timestamp_ntz"),
        spark.createDataFrame(lines, "order_id long, product_id long, quantity long"),
        spark.createDataFrame(movements, "product_id long, moved_at timestamp_ntz, delta long"))
    want_outcomes, want_report = replay(orders, lines, movements)
    assert {r.order_id: (r.fulfilled, r.short_products) for r in outcomes.collect()} == want_outcomes
    assert {(r.day, r.product_id): (r.opening, r.requested, r.shipped, r.shortfall) for r in report.collect()} == want_report
    assert {ok for ok, _ in want_outcomes.values()} == {True, False}
