"""Stock-checked fulfilment: orders taken one at a time, only while stock covers them.

Orders are taken in ``(ordered_at, order_id)`` order. An order is fulfilled if,
for every product on it, its quantity is at most the product's ledger
balance at the order's time minus what earlier fulfilled orders of the batch
took; an order that is not fulfilled takes nothing.

Each decision depends on the decisions before it. They are found in rounds that close in on
the answer from both sides. An order that is covered even if all open orders before it are
fulfilled is surely fulfilled; one that falls short of what those sure ones leave surely
isn't. Both are final: what they take comes off the stock, and the next round looks only
at the orders still open. The first open order is always decided, and most batches need few
rounds. Products that could cover every order never enter them. A round is two balanced
ordered scans per product (running consumption in order), so no task ever holds a whole
hot product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.scan import ordered_scan

LEDGER, CLAIM = 0, 1


def _claims(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, product_id, ordered_at, qty``: each order's total per product."""
    per_product = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("qty"))
    return per_product.join(orders.select("order_id", "ordered_at"), "order_id")


def _available(claims: DataFrame, movements: DataFrame) -> DataFrame:
    """Claims with the product's ledger balance at the order's time (deltas dated at or before it)."""
    ledger = movements.select("product_id", F.col("moved_at").alias("t"),
                              F.lit(LEDGER).alias("kind"), F.lit(None).cast("bigint").alias("order_id"),
                              F.col("delta").alias("delta"), F.lit(None).cast("bigint").alias("qty"))
    asks = claims.select("product_id", F.col("ordered_at").alias("t"), F.lit(CLAIM).alias("kind"),
                         "order_id", F.lit(0).cast("bigint").alias("delta"), "qty")
    scanned = ordered_scan(ledger.unionByName(asks), ["product_id"],
                           [F.col("t"), F.col("kind"), F.col("order_id")], sums={"_avail": "delta"})
    return scanned.filter(F.col("kind") == CLAIM).select(
        "order_id", "product_id", F.col("t").alias("ordered_at"), "qty",
        F.col("_avail").alias("available"))


def _with_taken(claims: DataFrame, takes: Column) -> DataFrame:
    """Claims with ``left``: what remains when each claim before it for the product took ``takes``."""
    scanned = ordered_scan(claims.withColumn("_take", F.when(takes, F.col("qty")).otherwise(F.lit(0))),
                           ["product_id"], [F.col("ordered_at"), F.col("order_id")], sums={"_taken_through": "_take"})
    return scanned.withColumn("left", F.col("available") - (F.col("_taken_through") - F.col("_take"))) \
        .drop("_take", "_taken_through")


def _per_order(claims: DataFrame, name: str) -> DataFrame:
    """How many products each order falls short of."""
    return claims.groupBy("order_id").agg(F.count(F.when(F.col("qty") > F.col("left"), 1)).alias(name))


def stock_checked_orders(orders: DataFrame, lines: DataFrame, movements: DataFrame) -> DataFrame:
    """``order_id, fulfilled, short_products`` for every accepted order of a batch."""
    claims = _with_taken(_available(_claims(orders, lines), movements), F.lit(True)).checkpoint(eager=True)
    scarce = claims.filter(F.col("qty") > F.col("left")).select("product_id").distinct()
    contested = claims.join(scarce, "product_id", "left_semi").drop("left").checkpoint(eager=True)

    still_open, refused = contested, []
    while still_open.take(1):
        worst = _per_order(_with_taken(still_open, F.lit(True)), "short_at_worst")
        tagged = still_open.join(worst, "order_id")
        best = _with_taken(tagged, F.col("short_at_worst") == 0).checkpoint(eager=True)
        decided = best.join(_per_order(best, "short_at_best"), "order_id").checkpoint(eager=True)
        refused.append(decided.filter("short_at_best > 0").select("order_id").distinct())
        still_open = decided.filter("short_at_worst > 0 AND short_at_best = 0").select(
            "order_id", "product_id", "ordered_at", "qty", F.col("left").alias("available"))

    if not refused:
        return orders.select("order_id", F.lit(True).alias("fulfilled"), F.lit(0).cast("bigint").alias("short_products"))
    failed = reduce(DataFrame.unionByName, refused).withColumn("_failed", F.lit(True)).checkpoint(eager=True)
    known = contested.join(failed, "order_id", "left")
    short = _per_order(_with_taken(known, F.col("_failed").isNull()), "short_products")
    return orders.select("order_id").join(failed, "order_id", "left").join(short, "order_id", "left").select(
        "order_id", F.col("_failed").isNull().alias("fulfilled"),
        F.when(F.col("_failed"), F.col("short_products")).otherwise(F.lit(0)).cast("bigint").alias("short_products"))


def stock_checked_by_day(orders: DataFrame, lines: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, shortfalls)`` when the stock is only refreshed after each day.

    Orders are checked as in :func:`stock_checked_orders`, but a day's ledger movements count from
    the next day on. ``outcomes`` has its columns. ``shortfalls`` has a row for each day
    and product asked for: ``opening`` stock, ``requested`` and ``shipped`` units, and by how many the
    request exceeded the opening stock.
    """
    # What moved on a day is available from the next midnight.
    next_day = lambda day: F.date_add(day, 1)
    available = movements.withColumn("moved_at", next_day(F.to_date("moved_at")).cast("timestamp_ntz"))
    outcomes = stock_checked_orders(orders, lines, available).checkpoint(eager=True)
    asked = _claims(orders, lines).join(outcomes, "order_id").groupBy("product_id", F.to_date("ordered_at").alias("day")).agg(
        F.sum("qty").alias("requested"), F.sum(F.when(F.col("fulfilled"), F.col("qty")).otherwise(0)).alias("shipped"))
    daily = (available.select("product_id", F.to_date("moved_at").alias("day"), F.col("delta").alias("change"))
             .unionByName(asked.select("product_id", next_day("day").alias("day"), (-F.col("shipped")).alias("change")))
             .groupBy("product_id", "day").agg(F.sum("change").alias("change"))
             .unionByName(asked, allowMissingColumns=True)
             .groupBy("product_id", "day").agg(*(F.sum(c).alias(c) for c in ("change", "requested", "shipped"))))
    # At most one row for each day of a product.
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.coalesce(F.sum("change").over(so_far), F.lit(0))
    return outcomes, daily.withColumn("opening", opening).filter("requested IS NOT NULL").select(
        "day", "product_id", "opening", "requested", "shipped",
        F.greatest(F.col("requested") - F.col("opening"), F.lit(0)).alias("shortfall"))
