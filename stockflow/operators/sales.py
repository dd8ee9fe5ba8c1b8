"""Sales analytics over lines of placed orders."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import MICROS_PER_DAY, day_of, micros_between, month_of
from stockflow.functions.frames import top_k_per_group
from stockflow.functions.scan import ordered_scan, running_sum
from stockflow.session import shared_dir


def sold_lines(order_lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """Lines of placed orders with their buyer and order time; header-less lines drop out."""
    return order_lines.join(placed_orders.select("order_id", "customer_id", "ordered_at"),
                            "order_id")


def daily_units_sold(sold: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per product and order day."""
    return sold.groupBy("product_id", day_of("ordered_at").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))


def monthly_sales_by_category(sold: DataFrame, goods: DataFrame) -> DataFrame:
    """Revenue, units, orders and buyers per catalog category and month."""
    lines = sold.join(goods.select("product_id", "category"), "product_id", "left")
    return lines.groupBy(month_of("ordered_at").alias("month"), "category").agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def customer_purchase_summary(placed_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per buyer: orders, spend, units, first and last purchase."""
    units = order_lines.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    orders = placed_orders.join(units, "order_id", "left")
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spend"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.min("ordered_at").alias("first_order_at"), F.max("ordered_at").alias("last_order_at"))


def top_customers_by_spend(placed_orders: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` buyers by total spend, ties to the lower customer_id."""
    spend = placed_orders.groupBy("customer_id").agg(
        F.sum("total").alias("spend"), F.count(F.lit(1)).alias("orders"))
    order = [F.col("spend").desc(), F.col("customer_id").asc()]
    best = spend.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "customer_id", "spend", "orders")


def top_products_monthly(sold: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products of each month by units, ties to the lower product_id."""
    monthly = sold.groupBy(month_of("ordered_at").alias("month"), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    ranked = top_k_per_group(monthly, ["month"], [F.col("units").desc(), F.col("product_id").asc()],
                             top, spread_cols=["product_id"])
    return ranked.select("month", "rank", "product_id", "units", "revenue")


def abc_product_classes(sold: DataFrame, start: date, end: date,
                        a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Classes A, B and C by cumulative share of revenue over ``[start, end]``.

    Products with positive revenue are ranked by revenue, ties to the lower id.
    A product is A while the share of the products before it is below
    ``a_share``, B below ``b_share``, else C. Shares are compared in exact
    decimals; the running revenue is a balanced global scan.
    """
    d = day_of("ordered_at")
    revenue = sold.filter((d >= F.lit(start)) & (d <= F.lit(end))) \
        .groupBy("product_id").agg(F.sum("amount").alias("revenue")) \
        .filter(F.col("revenue") > 0)
    total = revenue.agg(F.sum("revenue")).first()[0]
    if total is None:
        return revenue.select("product_id", "revenue", F.lit(None).cast("double").alias("cum_share"),
                              F.lit(None).cast("string").alias("abc_class")).limit(0)
    ranked = running_sum(revenue, [], [F.col("revenue").desc(), F.col("product_id").asc()],
                         "revenue", "_running")
    return ranked.select("product_id", "revenue",
                         (F.col("_running").cast("double") / F.lit(float(total))).alias("cum_share"),
                         _abc_class(F.lit(total), a_share, b_share).alias("abc_class"))


def _abc_class(total: Column, a_share: str = "0.80", b_share: str = "0.95") -> Column:
    """Class of a product by the share of ``total`` that the products before it have, from ``_running`` and ``revenue``."""
    before = F.col("_running") - F.col("revenue")
    return (F.when(before < total * F.lit(a_share).cast("decimal(3,2)"), F.lit("A"))
            .when(before < total * F.lit(b_share).cast("decimal(3,2)"), F.lit("B"))
            .otherwise(F.lit("C")))


def category_abc_trend(sold: DataFrame, placed_orders: DataFrame, goods: DataFrame) -> DataFrame:
    """Products per category that went from one ABC class to another from year to year.

    ``none`` stands for a year without revenue; products without any in both years are left out. The lines are
    added up once for all years, and the years' products are ranked together.
    """
    first, last = placed_orders.agg(F.min(F.year("ordered_at")), F.max(F.year("ordered_at"))).first()
    if first is None:
        return goods.limit(0).select("category", F.lit(0).alias("year"), F.lit("").alias("class_before"),
                                     F.lit("").alias("class_after"), F.lit(0).cast("bigint").alias("products"))
    shared_dir(sold.sparkSession)
    revenue = sold.groupBy("product_id", F.year("ordered_at").alias("year")).agg(F.sum("amount").alias("revenue")) \
        .filter("revenue > 0 AND year IS NOT NULL").checkpoint()
    totals = revenue.groupBy("year").agg(F.sum("revenue").alias("_total"))
    classes = running_sum(revenue, ["year"], [F.col("revenue").desc(), F.col("product_id").asc()], "revenue", "_running") \
        .join(F.broadcast(totals), "year").select("product_id", "year", _abc_class(F.col("_total")).alias("abc_class"))
    # A class counts as the one after in its own year and as the one before in the next.
    sides = classes.select("product_id", "year", F.lit(None).cast("string").alias("before"), F.col("abc_class").alias("after")) \
        .unionByName(classes.select("product_id", (F.col("year") + 1).alias("year"), F.col("abc_class").alias("before"),
                                    F.lit(None).cast("string").alias("after"))) \
        .filter(F.col("year").between(first + 1, last))
    moves = sides.groupBy("product_id", "year").agg(
        F.coalesce(F.max("before"), F.lit("none")).alias("class_before"),
        F.coalesce(F.max("after"), F.lit("none")).alias("class_after"))
    return moves.join(goods.select("product_id", "category"), "product_id", "left") \
        .groupBy("category", "year", "class_before", "class_after").agg(F.count(F.lit(1)).alias("products"))


def customer_cohort_retention(placed_orders: DataFrame) -> DataFrame:
    """Share of each first-purchase month's buyers active k months later."""
    active = placed_orders.select("customer_id", month_of("ordered_at").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_gaps(placed_orders: DataFrame) -> DataFrame:
    """Count, mean, shortest and longest gap in days between a buyer's consecutive orders.

    The previous order comes from a balanced ordered scan, so a buyer with a
    large share of all orders does not end up in one task.
    """
    prev = ordered_scan(placed_orders.select("customer_id", "order_id", "ordered_at"),
                        ["customer_id"], [F.col("ordered_at"), F.col("order_id")],
                        previous={"_prev_at": "ordered_at"})
    gaps = prev.filter(F.col("_prev_at").isNotNull()).select(
        "customer_id",
        (micros_between("_prev_at", "ordered_at") / F.lit(float(MICROS_PER_DAY))).alias("gap"))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap_days"),
        F.min("gap").alias("min_gap_days"), F.max("gap").alias("max_gap_days"))


def product_pairs_bought_together(sold: DataFrame, min_orders: int = 2,
                                  min_support: float = 0.001) -> DataFrame:
    """Unordered product pairs on at least ``min_orders`` orders and ``min_support`` of them.

    A pair can be no more frequent than either of its products, so only
    products that alone pass both thresholds are paired (the a-priori rule).
    Their number is bounded by ``lines / threshold``, whatever the data size,
    and the pairs are counted by a self-join on the order.
    """
    share = Fraction(str(min_support))
    baskets = sold.select("order_id", "product_id").distinct()
    n = baskets.select("order_id").distinct().count()
    threshold = max(min_orders, -(-share.numerator * n // share.denominator))
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")) \
        .filter(F.col("_orders") >= threshold).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.filter(F.col("orders") >= threshold) \
        .withColumn("support", F.col("orders") / F.lit(float(max(n, 1))))


def rolling_7day_demand(sold: DataFrame) -> DataFrame:
    """Units and distinct orders over the trailing 7 calendar days, on each sale day.

    An order has one day, so distinct orders over a week are the sum of the
    daily distinct counts. The range window sees one row per product and day.
    """
    daily = sold.groupBy("product_id", day_of("ordered_at").alias("day")).agg(
        F.sum("quantity").alias("units_day"), F.count_distinct("order_id").alias("_orders_day"))
    w = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("product_id", "day", "units_day",
                        F.sum("units_day").over(w).alias("units_7d"),
                        F.sum("_orders_day").over(w).alias("orders_7d"))
