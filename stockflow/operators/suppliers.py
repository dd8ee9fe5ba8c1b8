"""Orders sent to suppliers: what they delivered, how fast, and what to order next."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import MICROS_PER_DAY, day_of, micros_between, month_of, ntz_literal
from stockflow.functions.spans import extremes_over_spans
from stockflow.operators.ledger import unique_receipts
from stockflow.session import shared_dir


def deliveries(receipts: DataFrame, delivery_notes: DataFrame) -> DataFrame:
    """Receipts, each once, with the ``supplier_order_id`` of their latest delivery note.

    A later note replaces the earlier ones, also if it names no order.
    """
    latest = delivery_notes.groupBy("receipt_id").agg(
        F.max_by("supplier_order_id", "note_id").alias("supplier_order_id"))
    return unique_receipts(receipts).join(latest.filter(F.col("supplier_order_id").isNotNull()), "receipt_id")


def supplier_lead_time(supplier_orders: DataFrame, receipts: DataFrame, delivery_notes: DataFrame) -> DataFrame:
    """Days from an order to its receipts, per supplier and month of the order."""
    days = micros_between("ordered_at", "received_at") / F.lit(float(MICROS_PER_DAY))
    arrived = deliveries(receipts, delivery_notes).select("supplier_order_id", "received_at") \
        .join(supplier_orders.select("supplier_order_id", "ordered_at"), "supplier_order_id") \
        .withColumn("days", days).groupBy("supplier_order_id") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("total"), F.min("days").alias("least"),
             F.max("days").alias("most"))
    receipts_seen = F.coalesce(F.sum("n"), F.lit(0))
    return supplier_orders.join(arrived, "supplier_order_id", "left") \
        .groupBy("supplier", month_of("ordered_at").alias("month")).agg(
            F.count(F.lit(1)).alias("orders"), F.count("n").alias("delivered"), receipts_seen.alias("receipts"),
            (F.sum("total") / F.sum("n")).alias("mean_days"), F.min("least").alias("min_days"),
            F.max("most").alias("max_days"))


def supplier_order_fulfilment(supplier_orders: DataFrame, receipts: DataFrame,
                              delivery_notes: DataFrame) -> DataFrame:
    """What arrived of every order and what is outstanding.

    Only receipts of the ordered product with a positive quantity count.
    """
    arrived = deliveries(receipts, delivery_notes).filter(F.col("quantity") > 0) \
        .groupBy("supplier_order_id", "product_id").agg(
            F.count(F.lit(1)).alias("deliveries"), F.sum("quantity").alias("received"),
            F.max("received_at").alias("last_received_at"))
    counted = supplier_orders.join(arrived, ["supplier_order_id", "product_id"], "left") \
        .withColumn("deliveries", F.coalesce("deliveries", F.lit(0))) \
        .withColumn("received", F.coalesce("received", F.lit(0)))
    outstanding = F.greatest(F.col("quantity") - F.col("received"), F.lit(0))
    return counted.select(
        "supplier_order_id", "supplier", "product_id", F.col("quantity").alias("ordered"), "deliveries", "received",
        "last_received_at", outstanding.alias("outstanding"),
        F.when(outstanding == 0, F.lit("complete")).when(F.col("deliveries") > 0, F.lit("partial"))
        .otherwise(F.lit("open")).alias("status"))


def propose_supplier_orders(alerts: DataFrame, supplier_orders: DataFrame, receipts: DataFrame,
                            delivery_notes: DataFrame, as_of: date, expected_days: int = 90) -> DataFrame:
    """Orders to send now: each alert's shortfall less what is still on order.

    ``alerts`` has ``product_id, shortfall``. Goods ordered within ``expected_days`` are expected to
    arrive, older ones no longer. The supplier is that of the product's latest order.
    """
    known = supplier_orders.filter(day_of("ordered_at") <= F.lit(as_of))
    recent = known.filter(day_of("ordered_at") > F.lit(as_of - timedelta(days=expected_days)))
    night = ntz_literal(datetime.combine(as_of + timedelta(days=1), time()))
    incoming = supplier_order_fulfilment(recent, receipts.filter(F.col("received_at") < night), delivery_notes) \
        .groupBy("product_id").agg(F.sum("outstanding").alias("incoming"))
    latest = known.groupBy("product_id").agg(
        F.max_by("supplier", F.struct("ordered_at", "supplier_order_id")).alias("supplier"))
    return alerts.join(incoming, "product_id", "left").join(latest, "product_id", "left") \
        .withColumn("incoming", F.coalesce("incoming", F.lit(0))) \
        .select("product_id", "supplier", "incoming",
                F.ceil(F.col("shortfall") - F.col("incoming")).alias("quantity")) \
        .filter(F.col("quantity") > 0)


def peak_load_while_waiting(movements: DataFrame, goods: DataFrame, supplier_orders: DataFrame, receipts: DataFrame,
                            delivery_notes: DataFrame) -> DataFrame:
    """How full the warehouse got, and how low the ordered product ran, until each order's first delivery.

    Deliveries count as in :func:`supplier_order_fulfilment`. Orders without one, or delivered no later than they
    were sent, have no row. Returns ``supplier_order_id, arrived_at, peak_volume, lowest_on_hand``.
    """
    shared_dir(movements.sparkSession)
    first = deliveries(receipts, delivery_notes).filter(F.col("quantity") > 0) \
        .groupBy("supplier_order_id", "product_id").agg(F.min("received_at").alias("end"))
    waits = supplier_orders.join(first, ["supplier_order_id", "product_id"]).filter(F.col("end") > F.col("ordered_at")) \
        .select(F.col("supplier_order_id").alias("span_id"), "product_id", F.col("ordered_at").alias("start"), "end").checkpoint()
    volumes = movements.join(goods.select("product_id", "unit_volume"), "product_id") \
        .select(F.col("moved_at").alias("at"), (F.col("delta") * F.col("unit_volume")).alias("change"))
    units = movements.join(waits.select("product_id").distinct(), "product_id", "left_semi") \
        .select("product_id", F.col("moved_at").alias("at"), F.col("delta").alias("change"))
    peak = extremes_over_spans(volumes, waits.drop("product_id"), F.max, "peak_volume")
    lowest = extremes_over_spans(units, waits, F.min, "lowest_on_hand", ["product_id"])
    return waits.join(peak, "span_id").join(lowest, "span_id").select(
        F.col("span_id").alias("supplier_order_id"), F.col("end").alias("arrived_at"), "peak_volume", "lowest_on_hand")
