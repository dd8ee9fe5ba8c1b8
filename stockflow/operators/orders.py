"""Bulk purchase decisions: accept or reject each requested order as a whole.

All request rows with one ``order_id`` form an order. Checks run as
aggregates per order (partial aggregation before the shuffle) and lookups by
join against the placed orders, the registry and the catalog; accepted orders
are priced from the catalog in exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.sources.schemas import MONEY_AMOUNT

ACCEPTED = "accepted"
ALREADY_EXISTS = "already_exists"
MALFORMED = "malformed"
INVALID_QUANTITY = "invalid_quantity"
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"
REASONS = (ALREADY_EXISTS, MALFORMED, INVALID_QUANTITY, UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT)


def priced_requests(requests: DataFrame, goods: DataFrame) -> DataFrame:
    """Request rows with the catalog price of their product (null if unknown)."""
    return requests.join(goods.select("product_id", "unit_price"), "product_id", "left")


def order_verdicts(requests: DataFrame, placed_orders: DataFrame, persons: DataFrame,
                   goods: DataFrame) -> DataFrame:
    """One row per requested order_id with its outcome and, if accepted, its total.

    Columns: ``order_id, outcome, customer_id, ordered_at, total,
    first_submitted_at, request_rows``. The outcome is ``accepted`` or the first
    reason that applies: already_exists, malformed, invalid_quantity,
    unknown_customer, unknown_product.
    """
    priced = priced_requests(requests, goods)
    any_null = (F.col("customer_id").isNull() | F.col("product_id").isNull() |
                F.col("quantity").isNull() | F.col("ordered_at").isNull())
    per_order = priced.groupBy("order_id").agg(
        F.max(any_null.cast("int")).alias("_has_null"),
        F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("_cust_hi"),
        F.min("ordered_at").alias("ordered_at"), F.max("ordered_at").alias("_time_hi"),
        F.min("quantity").alias("_min_qty"),
        F.max((F.col("product_id").isNotNull() & F.col("unit_price").isNull()).cast("int"))
         .alias("_unknown_product"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_total"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.count(F.lit(1)).alias("request_rows"))
    repeated = requests.groupBy("order_id", "line_no").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("order_id").agg(F.max((F.col("_n") > 1).cast("int")).alias("_repeated_line"))
    placed = placed_orders.select("order_id", F.lit(True).alias("_placed"))
    known = persons.select("customer_id", F.lit(True).alias("_known_customer"))
    joined = per_order.join(repeated, "order_id").join(placed, "order_id", "left") \
        .join(known, "customer_id", "left")
    malformed = ((F.col("_has_null") == 1) | (F.col("_repeated_line") == 1) |
                 (F.col("customer_id") != F.col("_cust_hi")) |
                 (F.col("ordered_at") != F.col("_time_hi")))
    outcome = (F.when(F.col("_placed"), F.lit(ALREADY_EXISTS))
               .when(malformed, F.lit(MALFORMED))
               .when(F.col("_min_qty") <= 0, F.lit(INVALID_QUANTITY))
               .when(F.col("_known_customer").isNull(), F.lit(UNKNOWN_CUSTOMER))
               .when(F.col("_unknown_product") == 1, F.lit(UNKNOWN_PRODUCT))
               .otherwise(F.lit(ACCEPTED)))
    accepted = outcome == F.lit(ACCEPTED)
    return joined.select(
        "order_id", outcome.alias("outcome"), "customer_id", "ordered_at",
        F.when(accepted, F.col("_total").cast(MONEY_AMOUNT)).alias("total"),
        "first_submitted_at", "request_rows")


def accepted_orders(verdicts: DataFrame) -> DataFrame:
    """Order headers of accepted orders, in the shape of placed_orders."""
    return verdicts.filter(F.col("outcome") == F.lit(ACCEPTED)) \
        .select("order_id", "customer_id", "ordered_at", "total")


def accepted_lines(requests: DataFrame, goods: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Priced lines of accepted orders, in the shape of order_lines."""
    ok = verdicts.filter(F.col("outcome") == F.lit(ACCEPTED)).select("order_id")
    return priced_requests(requests, goods).join(ok, "order_id", "left_semi").select(
        "order_id", "line_no", "product_id", "quantity",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY_AMOUNT).alias("amount"))


def rejected_orders(verdicts: DataFrame) -> DataFrame:
    """``order_id, reason`` of every rejected order."""
    return verdicts.filter(F.col("outcome") != F.lit(ACCEPTED)) \
        .select("order_id", F.col("outcome").alias("reason"))


def place_orders(requests: DataFrame, placed_orders: DataFrame, persons: DataFrame,
                 goods: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(orders, lines, rejected)`` for a batch of purchase requests."""
    verdicts = order_verdicts(requests, placed_orders, persons, goods)
    return (accepted_orders(verdicts), accepted_lines(requests, goods, verdicts),
            rejected_orders(verdicts))


def order_rejections_daily(verdicts: DataFrame) -> DataFrame:
    """Orders and request rows per day of first submission and outcome."""
    return verdicts.groupBy(F.to_date("first_submitted_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("request_rows").alias("lines"))
