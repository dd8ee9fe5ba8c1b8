"""The ledger: one signed stock movement per good receipt and per sold line.

Receipts add units at ``received_at``; lines of placed orders remove units at
the order's ``ordered_at``. The ledger is a bag: two movements that agree in
product, time and delta are both real and both kept.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import ntz_literal

RECEIPT_PREFIX = "R:"
ORDER_PREFIX = "O:"
LEDGER_COLUMNS = ("movement_id", "product_id", "moved_at", "delta")


def unique_receipts(receipts: DataFrame) -> DataFrame:
    """Each receipt once: rows sharing a receipt_id are exact copies."""
    return receipts.dropDuplicates(["receipt_id"])


def receipt_problem(receipts: DataFrame) -> Column:
    """First reason a receipt cannot enter the ledger, or null if it can."""
    return (F.when(F.col("product_id").isNull(), F.lit("missing_product"))
            .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity")))


def good_receipts(receipts: DataFrame) -> DataFrame:
    """Unique receipts with a product and a positive quantity."""
    return unique_receipts(receipts).filter(
        F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0))


def receipt_movements(receipts: DataFrame) -> DataFrame:
    return good_receipts(receipts).select(
        F.concat(F.lit(RECEIPT_PREFIX), F.col("receipt_id")).alias("movement_id"),
        "product_id",
        F.col("received_at").alias("moved_at"),
        F.col("quantity").alias("delta"))


def sale_movements(order_lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """Lines of placed orders as negative movements; lines without a header are left out."""
    headers = placed_orders.select("order_id", "ordered_at")
    return order_lines.join(headers, "order_id").select(
        F.concat(F.lit(ORDER_PREFIX), F.col("order_id").cast("string"), F.lit(":"),
                 F.col("line_no").cast("string")).alias("movement_id"),
        "product_id",
        F.col("ordered_at").alias("moved_at"),
        (-F.col("quantity")).alias("delta"))


def dated_movements(receipts: DataFrame, order_lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """The ledger by date, with the date from which each movement was known.

    A receipt is known once it is loaded, a sold line from the day of its order. Returns
    ``product_id, moved_on, known_on, delta``.
    """
    arrived = good_receipts(receipts).select("product_id", F.to_date("received_at").alias("moved_on"),
                                             F.to_date("loaded_at").alias("known_on"), F.col("quantity").alias("delta"))
    sold = sale_movements(order_lines, placed_orders).select(
        "product_id", F.to_date("moved_at").alias("moved_on"), F.to_date("moved_at").alias("known_on"), "delta")
    return arrived.unionByName(sold)


def stock_movements(receipts: DataFrame, order_lines: DataFrame,
                    placed_orders: DataFrame) -> DataFrame:
    """The signed ledger ``(movement_id, product_id, moved_at, delta)``."""
    return receipt_movements(receipts).unionByName(sale_movements(order_lines, placed_orders))


def is_receipt(movement_id: Column | str = "movement_id") -> Column:
    c = F.col(movement_id) if isinstance(movement_id, str) else movement_id
    return c.startswith(RECEIPT_PREFIX)


def is_sale(movement_id: Column | str = "movement_id") -> Column:
    c = F.col(movement_id) if isinstance(movement_id, str) else movement_id
    return c.startswith(ORDER_PREFIX)


def split_by_load_time(receipts: DataFrame, order_lines: DataFrame, placed_orders: DataFrame,
                       cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into what was known before ``cutoff`` and what came after.

    A receipt is known once loaded (``loaded_at``); a sold line once its order
    was placed (``ordered_at``). Receipts received before the cutoff but loaded
    later belong to the later part, as back-dated movements.
    """
    at = ntz_literal(cutoff)
    known_receipts = receipts.filter(F.col("loaded_at") < at)
    late_receipts = receipts.filter(~(F.col("loaded_at") < at))
    early_orders = placed_orders.filter(F.col("ordered_at") < at)
    late_orders = placed_orders.filter(~(F.col("ordered_at") < at))
    prior = receipt_movements(known_receipts).unionByName(sale_movements(order_lines, early_orders))
    batch = receipt_movements(late_receipts).unionByName(sale_movements(order_lines, late_orders))
    return prior, batch


BALANCE_PREFIX = "B:"


def close_ledger(movements: DataFrame, closing_day: date) -> tuple[DataFrame, DataFrame]:
    """``(archived, kept)``: movements before ``closing_day``, and the ledger that goes on without them.

    Each product's balance at the end of the day before is carried forward as one opening movement,
    unless it is zero. So every state from the closing day on stays as it was, and closing
    again at the same day changes nothing. Movements without a time stay.
    """
    first = ntz_literal(datetime.combine(closing_day, time()))
    opening = ntz_literal(datetime.combine(closing_day - timedelta(days=1), time()))
    old = movements.filter(F.col("moved_at") < first)
    balances = old.groupBy("product_id").agg(F.sum("delta").alias("delta")).filter(F.col("delta") != 0).select(
        F.concat(F.lit(BALANCE_PREFIX), F.col("product_id").cast("string")).alias("movement_id"), "product_id",
        opening.alias("moved_at"), "delta")
    kept = movements.filter(F.coalesce(F.col("moved_at") >= first, F.lit(True)))
    return old, kept.select(*balances.columns).unionByName(balances)
