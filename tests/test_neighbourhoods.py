"""Neighbourhoods of products, over made-up orders with known groups."""

import random

from stockflow.operators.neighbourhoods import product_neighbourhoods


def test_groups_are_found_despite_a_best_seller(spark):
    rng, rows = random.Random(2), []
    for order in range(600):
        group = rng.choice([range(10, 16), range(20, 26), range(30, 36)])
        basket = set(rng.sample(group, 3))
        if rng.random() < 0.1:
            basket.add(rng.choice([12, 22, 32]))
        if rng.random() < 0.8:
            basket.add(1)
        rows += [(order, product) for product in basket]
    rows += [(900, 99), (901, None)]
    found = {r.product_id: r for r in product_neighbourhoods(spark.createDataFrame(rows, "order_id long, product_id long")).collect()}
    assert set(found) == {product for _, product in rows} - {None}
    for first in (10, 20, 30):
        assert {found[p].neighbourhood for p in range(first + 1, first + 6)} == {found[first].neighbourhood}
    assert len({found[p].neighbourhood for p in (10, 20, 30)}) == 3
    assert (found[99].neighbourhood, found[99].products, found[99].inside_share) == (99, 1, None)
    assert all(found[p].inside_share > 0.5 for p in (10, 20, 30))


def test_no_orders(spark):
    assert product_neighbourhoods(spark.createDataFrame([], "order_id long, product_id long")).count() == 0
