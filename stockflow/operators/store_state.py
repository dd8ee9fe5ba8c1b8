"""StoreState: units received, sent out and on hand per product and day.

The state holds one row per product and calendar day with at least one
movement. ``on_hand`` is the product's running balance at the end of the day,
from zero and never clamped, so overselling shows as a negative balance.

Movements are first reduced to one row per product and day (a partial
aggregation before the shuffle), so the running-sum window sorts at most one
row per day and product: a hot product costs no more than a quiet one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of, negative_part, positive_part

STATE_COLUMNS = ("product_id", "day", "qty_in", "qty_out", "on_hand")


def daily_flows(movements: DataFrame) -> DataFrame:
    """``(product_id, day, qty_in, qty_out)`` from signed movements."""
    return movements.groupBy("product_id", day_of("moved_at").alias("day")).agg(
        F.sum(positive_part("delta")).alias("qty_in"),
        F.sum(negative_part("delta")).alias("qty_out"))


def build_store_state(movements: DataFrame) -> DataFrame:
    """Full rebuild of StoreState from a ledger of movements.

    A movement without a time cannot be placed in the day order; it is
    counted after every dated day, so it never shifts a dated balance.
    """
    w = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_flows(movements).select(
        "product_id", "day", "qty_in", "qty_out",
        F.sum(F.col("qty_in") - F.col("qty_out")).over(w).alias("on_hand"))


def update_store_state(state: DataFrame, new_movements: DataFrame) -> DataFrame:
    """Fold a batch of new movements into an existing StoreState.

    Equals ``build_store_state`` over the union of the movements behind
    ``state`` and ``new_movements``, for any split, including back-dated
    movements and products new in the batch. Each new movement must be passed once.

    The state and the batch are read once each: a day's new balance is the last balance
    known before, plus what the batch changed up to that day.
    """
    batch = daily_flows(new_movements).withColumn("on_hand", F.lit(None).cast("bigint")) \
        .withColumn("_change", F.col("qty_in") - F.col("qty_out"))
    # Dealt by product at once, the rows needn't be exchanged again for the balances.
    days = state.select(*STATE_COLUMNS, F.lit(0).cast("bigint").alias("_change")).unionByName(batch) \
        .repartition("product_id").groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in ("qty_in", "qty_out", "on_hand", "_change")])
    w = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.last("on_hand", ignorenulls=True).over(w), F.lit(0))
    return days.select("product_id", "day", "qty_in", "qty_out",
                       (before + F.sum("_change").over(w)).alias("on_hand"))


def state_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of the ``new`` state that ``old`` lacks or has otherwise, with the old balance."""
    before = old.select("product_id", "day", F.struct("qty_in", "qty_out", "on_hand").alias("_old"))
    same_day = F.col("n.product_id").eqNullSafe(F.col("o.product_id")) & F.col("n.day").eqNullSafe(F.col("o.day"))
    return new.alias("n").join(before.alias("o"), same_day, "left") \
        .filter(~F.struct("n.qty_in", "n.qty_out", "n.on_hand").eqNullSafe(F.col("_old"))) \
        .select("n.product_id", "n.day", F.when(F.col("_old").isNull(), F.lit("added")).otherwise(F.lit("changed"))
                .alias("change"), "n.qty_in", "n.qty_out", "n.on_hand", F.col("_old.on_hand").alias("old_on_hand"))


def stock_as_of(state: DataFrame, day: date) -> DataFrame:
    """``(product_id, on_hand)`` at the end of ``day``, from each product's latest
    state row on or before it. Products first moving later are absent."""
    return state.filter(F.col("day") <= F.lit(day)).groupBy("product_id") \
        .agg(F.max_by("on_hand", "day").alias("on_hand"))


def balances_as_of(movements: DataFrame, day: date) -> DataFrame:
    """``(product_id, on_hand)``: sum of each product's deltas dated on or before ``day``."""
    return movements.filter(day_of("moved_at") <= F.lit(day)).groupBy("product_id") \
        .agg(F.sum("delta").alias("on_hand"))
