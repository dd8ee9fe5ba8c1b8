"""Forecasts of product demand and of warehouse load.

Both are measured by absolute error. For daily product demand, which is
zero-inflated and spiky (bulk lines of hundreds), the median minimizes
absolute error, so each product's forecast is the median of its daily units
over the trailing weeks, quiet days counted as zero. For the warehouse's
occupied volume, a running balance that behaves much like a random walk, the
forecast starts from the last end-of-day volume and follows the past year's trend for a
few weeks only; trends that last did worse on held-out months.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of
from stockflow.functions.frames import as_date, days_between
from stockflow.operators.load import load_series


def daily_product_units(sold: DataFrame, first: date, last: date) -> DataFrame:
    """``product_id, day, units`` per sale day within ``[first, last]``."""
    d = day_of("ordered_at")
    return sold.filter((d >= F.lit(first)) & (d <= F.lit(last))) \
        .groupBy("product_id", d.alias("day")).agg(F.sum("quantity").alias("units"))


def forecast_product_demand(sold: DataFrame, fit_end: date | str, horizon_days: int = 28,
                            busy_from: date | str = "2026-01-01", busy_units: int = 50,
                            history_days: int = 56) -> DataFrame:
    """Daily units forecast for each busy product over the horizon after ``fit_end``.

    Only lines ordered on or before ``fit_end`` are used. A product is busy with
    at least ``busy_units`` units sold from ``busy_from`` through ``fit_end``.
    Each product's grid of trailing days is at most ``history_days`` rows.
    """
    fit_end, busy_from = as_date(fit_end), as_date(busy_from)
    busy = daily_product_units(sold, busy_from, fit_end).groupBy("product_id") \
        .agg(F.sum("units").alias("_units")).filter(F.col("_units") >= busy_units) \
        .select("product_id")
    first = fit_end - timedelta(days=history_days - 1)
    recent = daily_product_units(sold, first, fit_end)
    grid = busy.select("product_id", F.explode(days_between(F.lit(first), F.lit(fit_end))).alias("day"))
    dense = grid.join(recent, ["product_id", "day"], "left") \
        .withColumn("units", F.coalesce(F.col("units"), F.lit(0)))
    level = dense.groupBy("product_id").agg(F.median("units").alias("_level"))
    horizon = days_between(F.lit(fit_end + timedelta(days=1)),
                           F.lit(fit_end + timedelta(days=horizon_days)))
    return level.select(
        "product_id", F.explode(horizon).alias("day"),
        F.greatest(F.col("_level").cast("double"), F.lit(0.0)).alias("forecast_units"))


#: Days over which the warehouse's trend is measured, and how much of it is left each day ahead.
TREND_DAYS, TREND_KEPT = 365, 0.9


def forecast_warehouse_load(movements: DataFrame, goods: DataFrame, fit_end: date | str,
                            first_day: date | str, last_day: date | str) -> DataFrame:
    """Daily occupied-volume forecast for ``[first_day, last_day]``.

    Fitted only on movements dated on or before ``fit_end``. The end-of-day volume of ``fit_end``
    goes on along the past year's average daily change, which fades out within a few weeks: the
    volume wanders, so a lasting trend would overshoot.
    """
    fit_end = as_date(fit_end)
    year_before = fit_end - timedelta(days=TREND_DAYS)
    known = movements.filter(day_of("moved_at") <= F.lit(fit_end))
    volume_on = lambda d: F.max(F.when(F.col("day") == F.lit(d), F.col("volume"))).cast("double")
    ends = load_series(known, goods, year_before, fit_end, capacity=0) \
        .agg(volume_on(fit_end).alias("_last"), volume_on(year_before).alias("_before"))
    ahead = F.datediff("day", F.lit(fit_end))
    faded = (1 - F.pow(F.lit(TREND_KEPT), ahead)) * (TREND_KEPT / (1 - TREND_KEPT))
    return ends.select(F.explode(days_between(F.lit(as_date(first_day)), F.lit(as_date(last_day)))).alias("day"),
                       "_last", "_before") \
        .select("day", (F.col("_last") + faded * (F.col("_last") - F.col("_before")) / TREND_DAYS)
                .alias("forecast_volume"))
