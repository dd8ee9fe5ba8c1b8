"""Data-quality audits and feed-freshness reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND,
                                         day_of, micros_between, month_of)
from stockflow.functions.scan import running_sum
from stockflow.operators.ledger import good_receipts, unique_receipts


def order_total_audit(placed_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Placed orders whose stored total differs from the sum of their line amounts."""
    sums = order_lines.groupBy("order_id").agg(F.sum("amount").alias("_amount"),
                                               F.count(F.lit(1)).alias("_lines"))
    joined = placed_orders.join(sums, "order_id", "left")
    lines_amount = F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(28,2)"))
    return joined.select(
        "order_id", "total", lines_amount.alias("lines_amount"),
        (F.col("total") - lines_amount).alias("diff"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("line_count")) \
        .filter(F.col("total") != F.col("lines_amount"))


def line_amount_audit(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Lines whose stored amount is not quantity times the catalog price."""
    priced = order_lines.join(goods.select("product_id", "unit_price"), "product_id", "left")
    expected = F.col("quantity") * F.col("unit_price")
    return priced.select("order_id", "line_no", "product_id", "quantity", "amount",
                         expected.alias("expected_amount")) \
        .filter(F.col("expected_amount").isNull() | (F.col("amount") != F.col("expected_amount")))


def orphan_order_lines(order_lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """Lines whose order header is missing."""
    return order_lines.join(placed_orders.select("order_id"), "order_id", "left_anti")


def orders_without_lines(placed_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Placed orders with no line at all."""
    return placed_orders.join(order_lines.select("order_id"), "order_id", "left_anti")


def dangling_product_references(goods: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source table, product ids it uses that the catalog lacks, with row counts.

    Each source is counted per product first (a partial aggregation), so only
    one row per distinct id meets the catalog in the anti join.
    """
    known = goods.select("product_id")
    parts = []
    for name, df in sources.items():
        counts = df.filter(F.col("product_id").isNotNull()).groupBy("product_id") \
            .agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.join(known, "product_id", "left_anti")
                     .select(F.lit(name).alias("source"), "product_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_deliveries(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Receipt and event ids delivered in more than one row, with their copy count."""
    def copies(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies")) \
            .filter(F.col("copies") > 1) \
            .select(F.lit(source).alias("source"), F.col(id_col).alias("record_id"), "copies")
    return copies(receipts, "receipts", "receipt_id").unionByName(
        copies(events, "stock_events", "event_id"))


def _is_late_load() -> F.Column:
    return micros_between("received_at", "loaded_at") > F.lit(MICROS_PER_DAY)


def late_receipts_report(receipts: DataFrame) -> DataFrame:
    """Per day of receipt: receipts, those loaded over 24 hours late, worst delay, late units."""
    late = _is_late_load()
    return unique_receipts(receipts).groupBy(day_of("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(micros_between("received_at", "loaded_at") / F.lit(float(MICROS_PER_HOUR)))
         .alias("max_delay_hours"),
        F.coalesce(F.sum(F.when(late, F.coalesce(F.col("quantity"), F.lit(0))).otherwise(F.lit(0))),
                   F.lit(0)).cast("bigint").alias("late_units"))


def supplier_monthly_receipts(receipts: DataFrame) -> DataFrame:
    """Per supplier and month: good receipts, units, products and share loaded late."""
    return good_receipts(receipts).groupBy("supplier", month_of("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.avg(_is_late_load().cast("double")).alias("late_share"))


def event_arrival_lag_daily(unique_events: DataFrame) -> DataFrame:
    """Per day of movement: events, late ones (over an hour), worst and lower-median lag.

    The lower median is the value at position ceil(n/2) in lag order. It is
    found exactly with a balanced ordered scan that numbers each day's events
    by lag, instead of collecting a whole day into one task.
    """
    lagged = unique_events.select(
        "event_id", day_of("moved_at").alias("day"),
        (micros_between("moved_at", "arrived_at") / F.lit(float(MICROS_PER_SECOND))).alias("lag"))
    stats = lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > 3600, F.lit(1))).alias("late_events"),
        F.max("lag").alias("max_lag_seconds"))
    numbered = running_sum(lagged, ["day"], [F.col("lag"), F.col("event_id")], F.lit(1), "_pos")
    medians = numbered.join(stats.select("day", "events"), "day") \
        .filter(F.col("_pos") == F.ceil(F.col("events") / 2)) \
        .select("day", F.col("lag").alias("median_lag_seconds"))
    return stats.join(medians, "day")


def supplier_receipt_quality(receipts: DataFrame) -> DataFrame:
    """Per supplier and month of receipt: receipts (each id once), bad ones (no
    product, or no or non-positive quantity), ones delivered more than once,
    and the share of bad receipts."""
    per_receipt = receipts.groupBy("receipt_id").agg(
        F.first("supplier").alias("supplier"), F.first("received_at").alias("received_at"),
        F.first("product_id", ignorenulls=False).alias("product_id"),
        F.first("quantity", ignorenulls=False).alias("quantity"),
        F.count(F.lit(1)).alias("_copies"))
    bad = F.col("product_id").isNull() | F.col("quantity").isNull() | (F.col("quantity") <= 0)
    return per_receipt.groupBy("supplier", month_of("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(bad, F.lit(1))).alias("bad_receipts"),
        F.count(F.when(F.col("_copies") > 1, F.lit(1))).alias("redelivered"),
        F.avg(bad.cast("double")).alias("bad_share"))
