"""First-in-first-out matching of sold units to the receipts they came from.

Per product, received units form one queue and sold units another, each in
order of ``moved_at`` then ``movement_id``. Unit positions are running sums, so
a receipt covers ``[r_start, r_end)`` and a sale ``[s_start, s_end)`` of the
product's unit line. A sale and a receipt share units exactly when their
intervals overlap, and every overlap begins where the later of the two
begins. So it is enough to look, at each interval start, which interval of
the other queue covers that position: an as-of lookup done by one ordered
scan that carries the last started receipt and sale forward. No pair of
receipts and sales is ever enumerated; the output has at most one row per
receipt and sale start. Both scans are range-partitioned, so a product with a
large share of the movements is spread over many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of
from stockflow.functions.scan import ordered_scan
from stockflow.operators.ledger import is_receipt, is_sale

RECEIPT, SALE = 0, 1


def unit_intervals(movements: DataFrame) -> DataFrame:
    """Receipts and sales with their unit interval ``[start, end)`` per product.

    Columns: ``product_id, movement_id, moved_at, kind, units, start, end``.
    """
    rows = movements.filter(is_receipt() | is_sale()).select(
        "product_id", "movement_id", "moved_at",
        F.when(is_receipt(), F.lit(RECEIPT)).otherwise(F.lit(SALE)).alias("kind"),
        F.abs("delta").alias("units"))
    scanned = ordered_scan(
        rows, ["product_id"], [F.col("moved_at"), F.col("movement_id")],
        sums={"_r_end": F.when(F.col("kind") == RECEIPT, F.col("units")).otherwise(F.lit(0)),
              "_s_end": F.when(F.col("kind") == SALE, F.col("units")).otherwise(F.lit(0))})
    end = F.when(F.col("kind") == RECEIPT, F.col("_r_end")).otherwise(F.col("_s_end"))
    return scanned.select("product_id", "movement_id", "moved_at", "kind", "units",
                          (end - F.col("units")).alias("start"), end.alias("end"))


def fifo_receipt_allocation(movements: DataFrame) -> DataFrame:
    """``sale_id, receipt_id, product_id, units``: sold units matched to receipts.

    Sold units beyond all of a product's receipts give one row per sale with a
    null ``receipt_id``.
    """
    iv = unit_intervals(movements)
    span = F.struct(F.col("movement_id").alias("id"), F.col("start").alias("lo"),
                    F.col("end").alias("hi"))
    points = iv.select("product_id", "kind", "movement_id", "start", "end",
                       F.when(F.col("kind") == RECEIPT, span).alias("_r"),
                       F.when(F.col("kind") == SALE, span).alias("_s"))
    # Receipts sort before sales at one position, so a sale sees a receipt
    # that starts where it starts; the reverse case is found from the sale.
    carried = ordered_scan(points, ["product_id"],
                           [F.col("start"), F.col("kind"), F.col("movement_id")],
                           carries={"_cr": "_r", "_cs": "_s"})
    is_sale_row = F.col("kind") == SALE
    other = F.when(is_sale_row, F.col("_cr")).otherwise(F.col("_cs"))
    matched = carried.withColumn("_o", other).filter(
        F.col("_o").isNotNull() & (F.col("_o.hi") > F.col("start")))
    units = F.least(F.col("end"), F.col("_o.hi")) - F.greatest(F.col("start"), F.col("_o.lo"))
    pairs = matched.select(
        F.when(is_sale_row, F.col("movement_id")).otherwise(F.col("_o.id")).alias("sale_id"),
        F.when(is_sale_row, F.col("_o.id")).otherwise(F.col("movement_id")).alias("receipt_id"),
        "product_id", units.alias("units"))
    received = iv.filter(F.col("kind") == RECEIPT).groupBy("product_id") \
        .agg(F.sum("units").alias("_received"))
    beyond = iv.filter(F.col("kind") == SALE).join(received, "product_id", "left") \
        .withColumn("_received", F.coalesce(F.col("_received"), F.lit(0))) \
        .filter(F.col("end") > F.col("_received")) \
        .select(F.col("movement_id").alias("sale_id"), F.lit(None).cast("string").alias("receipt_id"),
                "product_id",
                (F.col("end") - F.greatest(F.col("start"), F.col("_received"))).alias("units"))
    return pairs.unionByName(beyond)


AGE_BUCKETS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180),
               ("181-365", 181, 365), ("366+", 366, None))


def age_bucket(age: F.Column) -> F.Column:
    expr = None
    for label, lo, hi in AGE_BUCKETS:
        cond = (age >= lo) if hi is None else (age >= lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def fifo_stock_age(movements: DataFrame, as_of: date) -> DataFrame:
    """Units on hand per product and age bucket, oldest units leaving first.

    With ``R`` units received and ``S`` sold by ``as_of``, the units on hand are
    the last ``R - S`` received, i.e. positions ``[S, R)`` of the receipt queue.
    """
    known = movements.filter(day_of("moved_at") <= F.lit(as_of))
    iv = unit_intervals(known)
    sold = iv.filter(F.col("kind") == SALE).groupBy("product_id").agg(F.sum("units").alias("_sold"))
    receipts = iv.filter(F.col("kind") == RECEIPT).join(sold, "product_id", "left") \
        .withColumn("_sold", F.coalesce(F.col("_sold"), F.lit(0)))
    left = F.col("end") - F.greatest(F.col("start"), F.col("_sold"))
    held = receipts.filter(left > 0).select(
        "product_id", left.alias("units"),
        age_bucket(F.datediff(F.lit(as_of), day_of("moved_at"))).alias("age_bucket"))
    return held.groupBy("product_id", "age_bucket").agg(F.sum("units").alias("units"))


def fifo_dwell_time(allocation: DataFrame, movements: DataFrame) -> DataFrame:
    """Per product: sold units matched to a receipt and the mean, shortest and longest
    days they spent in the warehouse (sale time minus receipt time), unit-weighted."""
    times = movements.select("movement_id", "moved_at")
    matched = allocation.filter(F.col("receipt_id").isNotNull()) \
        .join(times.withColumnRenamed("movement_id", "sale_id").withColumnRenamed("moved_at", "_sold"),
              "sale_id") \
        .join(times.withColumnRenamed("movement_id", "receipt_id").withColumnRenamed("moved_at", "_in"),
              "receipt_id")
    days = F.timestamp_diff("MICROSECOND", F.col("_in"), F.col("_sold")) / F.lit(86_400_000_000.0)
    return matched.groupBy("product_id").agg(
        F.sum("units").alias("units_matched"),
        (F.sum(days * F.col("units")) / F.sum("units")).alias("mean_dwell_days"),
        F.min(days).alias("min_dwell_days"), F.max(days).alias("max_dwell_days"))
