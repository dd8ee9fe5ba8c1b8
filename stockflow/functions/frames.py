"""Calendars, daily running totals and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


def calendar(spark: SparkSession, start: date | str, end: date | str,
             name: str = "day") -> DataFrame:
    """One row per calendar day of ``[start, end]``; empty if ``start > end``."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def days_between(first: Column, last: Column) -> Column:
    """Array of the days from ``first`` to ``last`` inclusive (empty if first > last)."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))) \
        .otherwise(F.array().cast("array<date>"))


def months_between_firsts(first: Column, last: Column) -> Column:
    """Array of month-first dates from ``first`` to ``last`` (both month firsts)."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))


def daily_running_totals(daily: DataFrame, value_cols: Sequence[str], start: date | str,
                         end: date | str, key_cols: Sequence[str] = ()) -> DataFrame:
    """End-of-day running totals of daily changes, for every day of ``[start, end]``.

    ``daily`` holds one change row per ``key_cols`` and ``day``. History before
    ``start`` is folded into the opening value; days without a change carry
    the running value over. Without keys the scan runs on at most one row per
    calendar day, so its single window partition is bounded by the range.
    Returns ``key_cols``, ``day`` and the running ``value_cols``; with keys, a
    key's rows begin on its first day with a change (or ``start``).
    """
    spark = daily.sparkSession
    start, end = as_date(start), as_date(end)
    before = F.date_sub(F.lit(start), 1)
    in_scope = daily.filter(F.col("day") <= F.lit(end))
    folded = in_scope.withColumn("day", F.greatest(F.col("day"), before))
    if key_cols:
        firsts = folded.groupBy(*key_cols).agg(F.min("day").alias("_first"))
        grid = firsts.select(*key_cols, F.explode(days_between(
            F.greatest(F.col("_first"), F.lit(start)), F.lit(end))).alias("day"))
    else:
        grid = calendar(spark, start, end)
    zeros = grid.select(*key_cols, "day", *[F.lit(0).cast("bigint").alias(c) for c in value_cols])
    changes = folded.groupBy(*key_cols, "day").agg(*[F.sum(c).alias(c) for c in value_cols])
    merged = changes.unionByName(zeros).groupBy(*key_cols, "day") \
        .agg(*[F.sum(c).alias(c) for c in value_cols])
    w = Window.partitionBy(*key_cols).orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = merged.select(*key_cols, "day", *[F.sum(c).over(w).alias(c) for c in value_cols])
    return running.filter(F.col("day") >= F.lit(start))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, rank_col: str = "rank", spread_cols: Sequence[str] = (),
                    buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, with their rank.

    A group is first cut into ``buckets`` by a hash of ``spread_cols``; each
    bucket keeps its own top ``k`` and only those candidates meet in the final
    ranking, so no task ever holds a whole large group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(buckets)) \
        if spread_cols else F.lit(0)
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    cand = df.withColumn("_bucket", bucket).withColumn("_r1", F.row_number().over(w1)) \
        .filter(F.col("_r1") <= k).drop("_r1", "_bucket")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return cand.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)
