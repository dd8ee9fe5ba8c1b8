"""Bulk client registration and bulk purchase decisions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stockflow.operators import customers as cust
from stockflow.operators import orders as ord_ops
from stockflow.sources.schemas import SCHEMAS

T = datetime(2026, 6, 1, 9, 0)


def persons(spark, rows):
    return spark.createDataFrame([(i, n, None, None, T) for i, n in rows], SCHEMAS["persons"])


def requests(spark, rows):
    return spark.createDataFrame([(i, n, None, "web", T) for i, n in rows],
                                 SCHEMAS["person_requests"])


def test_registration_rules(spark):
    # made-up client names for the test
    reg = persons(spark, [(5, "Ann Lee"), (9, "Bo Ek")])
    req = requests(spark, [(1, None), (2, "  \t"), (3, " Ann Lee\n"), (4, "ann lee"),
                           (5, "Cy Do"), (6, "Cy Do "), (7, "Éva"), (8, "Éva"), (9, "Bo Ek")])
    added, rejected = cust.register_customers(reg, req)
    assert sorted((r.customer_id, r.request_id, r.name) for r in added.collect()) == \
        [(10, 4, "ann lee"), (11, 5, "Cy Do"), (12, 7, "Éva")]
    assert dict((r.request_id, r.reason) for r in rejected.collect()) == {
        1: "invalid_name", 2: "invalid_name", 3: "already_exists", 6: "duplicate_request",
        8: "duplicate_request", 9: "already_exists"}


def test_registration_replay_and_empty_registry(spark):
    empty = persons(spark, [])
    req = requests(spark, [(i, f"Name {i % 7}") for i in range(1, 60)])
    added, rejected = cust.register_customers(empty, req)
    ids = sorted(r.customer_id for r in added.collect())
    assert ids == list(range(1, 8))
    assert added.count() + rejected.count() == 59
    after = empty.unionByName(cust.as_registry_rows(added))
    again, _ = cust.register_customers(after, req)
    assert again.count() == 0


def test_ids_follow_request_order_across_slices(spark):
    req = requests(spark, [(1000 - i, f"Client {i}") for i in range(400)])
    added, _ = cust.register_customers(persons(spark, [(41, "x")]), req)
    pairs = sorted((r.request_id, r.customer_id) for r in added.collect())
    assert [c for _, c in pairs] == list(range(42, 442))


def order_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_requests"])


def test_order_decisions(spark):
    placed = spark.createDataFrame([(100, 1, T, Decimal("1.00"))], SCHEMAS["placed_orders"])
    reg = persons(spark, [(1, "a"), (2, "b")])
    goods = spark.createDataFrame(
        [(10, "s", "t", "c", Decimal("2.50"), 1, T), (11, "s2", "t", "c", Decimal("0.10"), 1, T)],
        SCHEMAS["goods"])
    t2 = datetime(2026, 6, 2)
    rows = [
        (100, 1, 1, 10, 1, T, T),                        # already placed
        (101, 1, 1, 10, 1, T, T), (101, 1, 1, 10, 1, T, T),  # exact copy: repeated line_no
        (102, 1, 1, 10, 1, T, T), (102, 2, 1, 10, 1, t2, T),  # lines disagree on time
        (103, 1, 1, 10, 0, T, T),                         # zero quantity
        (104, 1, 3, 10, 1, T, T),                         # unknown client
        (105, 1, 1, 10, 1, T, T), (105, 2, 1, 99, 1, T, T),  # one unknown product
        (106, 1, 2, 10, 3, T, T), (106, 2, 2, 11, 7, T, T),  # accepted
        (107, 1, None, 10, -1, T, T),                     # null and bad quantity: malformed first
    ]
    orders, lines, rejected = ord_ops.place_orders(order_rows(spark, rows), placed, reg, goods)
    assert dict((r.order_id, r.reason) for r in rejected.collect()) == {
        100: "already_exists", 101: "malformed", 102: "malformed", 103: "invalid_quantity",
        104: "unknown_customer", 105: "unknown_product", 107: "malformed"}
    assert [(r.order_id, r.total) for r in orders.collect()] == [(106, Decimal("8.20"))]
    assert sorted((r.line_no, r.amount) for r in lines.collect()) == \
        [(1, Decimal("7.50")), (2, Decimal("0.70"))]
    replay_placed = placed.unionByName(orders)
    _, _, again = ord_ops.place_orders(order_rows(spark, rows), replay_placed, reg, goods)
    assert again.filter(F.col("order_id") == 106).first().reason == "already_exists"


def test_stock_checked_orders_match_sequential(spark):
    import random
    from collections import defaultdict
    from datetime import timedelta

    from stockflow.operators.fulfilment import stock_checked_orders

    rng = random.Random(4)
    base = datetime(2026, 5, 1)
    ledger = [(f"R:{i}", rng.choice([1, 1, 2, 3]), base + timedelta(hours=rng.randint(0, 200)),
               rng.randint(1, 12)) for i in range(40)]
    orders, lines = [], []
    for o in range(60):
        t = base + timedelta(hours=rng.randint(0, 300))
        orders.append((1000 + o, 1, t, Decimal("1.00")))
        for ln, p in enumerate(rng.sample([1, 2, 3], rng.randint(1, 2)), start=1):
            lines.append((1000 + o, ln, p, rng.randint(1, 6), Decimal("1.00")))
    got = stock_checked_orders(
        spark.createDataFrame(orders, SCHEMAS["placed_orders"]),
        spark.createDataFrame(lines, SCHEMAS["order_lines"]),
        spark.createDataFrame(ledger, "movement_id string, product_id bigint, "
                                      "moved_at timestamp_ntz, delta bigint")).collect()
    taken = defaultdict(int)
    want = {}
    for oid, _, t, _ in sorted(orders, key=lambda r: (r[2], r[0])):
        need = defaultdict(int)
        for lo, _, p, q, _ in lines:
            if lo == oid:
                need[p] += q
        short = [p for p, q in need.items()
                 if q > sum(d for _, pp, mt, d in ledger if pp == p and mt <= t) - taken[p]]
        want[oid] = (not short, len(short))
        if not short:
            for p, q in need.items():
                taken[p] += q
    assert {r.order_id: (r.fulfilled, r.short_products) for r in got} == want
    assert any(not f for f, _ in want.values()) and any(f for f, _ in want.values())


def test_chain_of_orders_that_each_depend_on_the_one_before(spark):
    """Order k needs the last unit of products k and k + 1, so every second order is fulfilled."""
    from datetime import datetime, timedelta
    from stockflow.operators.fulfilment import stock_checked_orders
    start, n = datetime(2026, 6, 1), 12
    orders = spark.createDataFrame([(k, 1, start + timedelta(hours=k), None) for k in range(n)],
                                   "order_id long, customer_id long, ordered_at timestamp_ntz, total decimal(18,2)")
    lines = spark.createDataFrame([(k, i, k + i, 1) for k in range(n) for i in (0, 1)],
                                  "order_id long, line_no int, product_id long, quantity long")
    ledger = spark.createDataFrame([(f"R:{p}", p, start - timedelta(days=1), 1) for p in range(n + 1)],
                                   "movement_id string, product_id long, moved_at timestamp_ntz, delta long")
    got = {r.order_id: (r.fulfilled, r.short_products) for r in stock_checked_orders(orders, lines, ledger).collect()}
    assert got == {k: (k % 2 == 0, k % 2) for k in range(n)}
