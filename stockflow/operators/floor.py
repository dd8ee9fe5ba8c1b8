"""Reports on the warehouse floor's scanner feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of
from stockflow.functions.frames import calendar


def scanner_productivity_daily(events: DataFrame) -> DataFrame:
    """Per device and day: events, picks, units picked, first and last scan."""
    pick = F.col("kind") == F.lit("pick")
    return events.groupBy("device", day_of("moved_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(pick, F.lit(1))).alias("picks"),
        F.coalesce(F.sum(F.when(pick, F.abs("delta"))), F.lit(0)).cast("bigint").alias("units_picked"),
        F.min("moved_at").alias("first_at"), F.max("moved_at").alias("last_at"))


def iso_weekday(d: F.Column) -> F.Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(d) + F.lit(1)


def pick_load_by_weekday_hour(spark: SparkSession, events: DataFrame, start: date,
                              end: date) -> DataFrame:
    """Picks per weekday and hour over ``[start, end]`` and their mean per calendar date.

    All 168 weekday-hour cells are returned, empty ones with zero picks.
    """
    d = day_of("moved_at")
    picks = events.filter((F.col("kind") == F.lit("pick")) & (d >= F.lit(start)) & (d <= F.lit(end))) \
        .groupBy(iso_weekday(d).alias("weekday"), F.hour("moved_at").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("picks"))
    cells = spark.range(0, 7 * 24).select(
        (F.col("id") / 24).cast("int").alias("_w"), (F.col("id") % 24).cast("int").alias("hour")) \
        .select((F.col("_w") + 1).alias("weekday"), "hour")
    dates = calendar(spark, start, end).groupBy(iso_weekday(F.col("day")).alias("weekday")) \
        .agg(F.count(F.lit(1)).alias("_dates"))
    grid = cells.join(dates, "weekday", "left").join(picks, ["weekday", "hour"], "left")
    n = F.coalesce(F.col("picks"), F.lit(0)).cast("bigint")
    return grid.select(F.col("weekday").cast("int"), F.col("hour").cast("int"), n.alias("picks"),
                       F.when(F.col("_dates") > 0, n / F.col("_dates")).alias("avg_picks_per_day"))


def reconcile_floor_vs_ledger(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Product-days on which the floor's scanned net change differs from the book's.

    Both sides are reduced per product and day and stacked, so one
    aggregation lines them up without a full outer join.
    """
    book = ledger.select("product_id", day_of("moved_at").alias("day"),
                         F.col("delta").alias("book"), F.lit(0).cast("bigint").alias("floor"))
    floor = events.select("product_id", day_of("moved_at").alias("day"),
                          F.lit(0).cast("bigint").alias("book"), F.col("delta").alias("floor"))
    nets = book.unionByName(floor).groupBy("product_id", "day").agg(
        F.sum("book").alias("book_net"), F.sum("floor").alias("floor_net"))
    return nets.filter(F.col("book_net") != F.col("floor_net")) \
        .withColumn("difference", F.col("floor_net") - F.col("book_net"))


def returns_rate_monthly(events: DataFrame) -> DataFrame:
    """Per product and month of movement: units picked, units returned, and their ratio."""
    month = F.trunc(day_of("moved_at"), "month")
    monthly = events.filter(F.col("kind").isin("pick", "return")).groupBy("product_id", month.alias("month")) \
        .agg(F.sum(F.when(F.col("kind") == "pick", F.abs("delta")).otherwise(F.lit(0))).alias("units_picked"),
             F.sum(F.when(F.col("kind") == "return", F.abs("delta")).otherwise(F.lit(0)))
             .alias("units_returned"))
    return monthly.withColumn("return_rate", F.when(F.col("units_picked") > 0,
                                                    F.col("units_returned") / F.col("units_picked")))
