"""Approximate answers within their error bounds, reproducible sampling, and
forecasts scored on held-out days against their naive baselines."""

import math
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from stockflow.operators import sketches
from stockflow.operators.forecast import forecast_product_demand, forecast_warehouse_load
from stockflow.operators.sales import sold_lines
from stockflow.plans import analytics
from stockflow.plans.common import Tables


def test_heavy_hitters_bounds(spark):
    rng = random.Random(2)
    rows = [(1 if rng.random() < 0.2 else (2 if rng.random() < 0.05 else rng.randint(3, 3000)),
             rng.randint(1, 5)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "item bigint, w bigint").repartition(7)
    total = sum(w for _, w in rows)
    exact = {}
    for i, w in rows:
        exact[i] = exact.get(i, 0) + w
    got = {r.item: r.w_estimate for r in
           sketches.heavy_hitters(df, "item", "w", 0.01, counters=200).collect()}
    bound = total / 201
    for item, w in exact.items():
        if w >= 0.01 * total:
            assert item in got
        if w < 0.01 * total - 2 * bound:
            assert item not in got
    for item, est in got.items():
        assert exact[item] - bound <= est <= exact[item]


def test_bernoulli_sample_is_reproducible(spark):
    df = spark.range(0, 50000).withColumnRenamed("id", "order_id")
    a = {r.order_id for r in sketches.bernoulli_sample(df, ["order_id"], 0.01, 7).collect()}
    b = {r.order_id for r in sketches.bernoulli_sample(df.repartition(13), ["order_id"], 0.01, 7)
         .collect()}
    assert a == b
    n = 50000
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_audit_sample_within_monthly_bounds(spark, mid_dir):
    orders = Tables(spark, mid_dir).placed_orders
    month = F.trunc(F.to_date("ordered_at"), "month")
    sample = analytics.order_audit_sample(spark, mid_dir)
    assert sample.columns == orders.columns
    n = {r.m: r.c for r in orders.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("c")).collect()}
    drawn = {r.m: r.c for r in sample.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("c")).collect()}
    for m, count in n.items():
        assert abs(drawn.get(m, 0) - 0.01 * count) <= 4 * math.sqrt(0.0099 * count)
    again = analytics.order_audit_sample(spark, mid_dir)
    assert sorted(r.order_id for r in again.collect()) == sorted(r.order_id for r in sample.collect())


def test_approx_queries_within_bounds(spark, mid_dir):
    t = Tables(spark, mid_dir)
    sold = sold_lines(t.order_lines, t.placed_orders)
    exact = {r.product_id: r.n for r in
             sold.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.product_id: r.buyers for r in
           analytics.approx_distinct_buyers_per_product(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)

    totals = {}
    for r in t.placed_orders.select(F.trunc(F.to_date("ordered_at"), "month").alias("m"),
                                    F.col("total").cast("double").alias("v")).collect():
        totals.setdefault(r.m, []).append(r.v)
    for r in analytics.approx_order_total_quantiles(spark, mid_dir).collect():
        values = sorted(totals[r.month])
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Equal totals take up a range of ranks, which must reach the quantile.
            below, through = (sum(x < v for x in values) / len(values), sum(x <= v for x in values) / len(values))
            allowed = max(0.01, 1.0 / len(values))
            assert v in values
            assert below <= q + allowed and through >= q - allowed


def test_demand_forecast_beats_recent_mean(spark, mid_dir):
    t = Tables(spark, mid_dir)
    sold = sold_lines(t.order_lines, t.placed_orders)
    fc = forecast_product_demand(sold, date(2026, 3, 31), 28, date(2026, 1, 1), 50, 56)
    daily = sold.groupBy("product_id", F.to_date("ordered_at").alias("day")) \
        .agg(F.sum("quantity").alias("u"))
    actual = fc.join(daily, ["product_id", "day"], "left").fillna({"u": 0})
    base = daily.filter((F.col("day") >= F.lit(date(2026, 3, 4))) &
                        (F.col("day") <= F.lit(date(2026, 3, 31)))) \
        .groupBy("product_id").agg((F.sum("u") / 28.0).alias("b"))
    scored = actual.join(base, "product_id", "left").fillna({"b": 0.0}).agg(
        F.sum(F.abs(F.col("u") - F.col("forecast_units"))).alias("ours"),
        F.sum(F.abs(F.col("u") - F.col("b"))).alias("baseline")).first()
    assert fc.filter(F.col("forecast_units") < 0).count() == 0
    assert scored.ours <= scored.baseline


def test_segments_cover_every_client(spark, small_dir):
    seg = analytics.customer_segments(spark, small_dir)
    persons = Tables(spark, small_dir).persons.select("customer_id").distinct().count()
    buyers = Tables(spark, small_dir).placed_orders.select("customer_id").distinct()
    assert seg.select("customer_id").distinct().count() == seg.count()
    assert seg.count() >= persons
    assert seg.join(buyers, "customer_id", "left_semi").filter("segment = 'no_purchase'").count() == 0


def test_unusual_movements_reasons(spark, small_dir):
    flagged = analytics.unusual_movements(spark, small_dir)
    reasons = {r.reason for r in flagged.select("reason").distinct().collect()}
    assert reasons <= {"quantity", "sign", "timing", "late"}
    wrong_sign = flagged.filter("reason = 'sign'").collect()
    assert all((r.kind in ("receive", "return") and r.delta < 0) or
               (r.kind in ("pick", "scrap") and r.delta > 0) for r in wrong_sign)


def test_planted_unusual_movements_are_found(spark):
    """Events made up for the test: two products, one of them rare, with a few odd events each."""
    from datetime import datetime, timedelta
    from stockflow.operators.anomalies import unusual_movements
    start, rows = datetime(2026, 1, 5), []
    for i in range(400):
        at = start + timedelta(days=i % 60, hours=8 + i % 9)
        rows.append((f"n{i}", 1 if i % 50 else 2, "pick", -(1 + i % 5), at, at))
    noon = start + timedelta(hours=12)
    rows += [("big", 1, "pick", -900, noon, noon), ("rare big", 2, "pick", -900, noon, noon),
             ("night", 1, "pick", -2, start + timedelta(hours=3), start + timedelta(hours=3)),
             ("rare night", 2, "pick", -2, start + timedelta(hours=2), start + timedelta(hours=2)),
             ("adds", 2, "pick", 3, noon, noon), ("late", 1, "pick", -2, noon, noon + timedelta(days=2))]
    events = spark.createDataFrame(rows, "event_id string, product_id long, kind string, delta long, "
                                         "moved_at timestamp_ntz, arrived_at timestamp_ntz")
    found = {(r.event_id, r.reason) for r in unusual_movements(events).collect()}
    assert found == {("big", "quantity"), ("rare big", "quantity"), ("night", "timing"), ("rare night", "timing"),
                     ("adds", "sign"), ("late", "late")}
