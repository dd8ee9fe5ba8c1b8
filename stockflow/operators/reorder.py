"""A year of demand replayed under the reorder rule."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of, negative_part

DEMAND_DAYS = 28
LEAD_DAYS = 14
#: Products replayed at once; a task holds a few numbers for each of their days.
TOGETHER = 1000


def simulate_reorder_policy(movements: DataFrame, year: int) -> DataFrame:
    """``product_id, demand, served, ordered, empty_days, mean_units`` of products with demand in ``year``.

    Each product starts with its book stock, at least 0, and nothing on order. Each day, what was ordered
    ``LEAD_DAYS`` ago arrives, demand is served as far as stock reaches, and stock plus goods on order is filled up to half
    the demand of the last ``DEMAND_DAYS``. A product enters with one number a day, so any number of movements does;
    ``TOGETHER`` products are replayed at once, day by day.
    """
    first, last = date(year, 1, 1), date(year, 12, 31)
    before, days = DEMAND_DAYS - 1, (last - first).days + 1
    day = day_of("moved_at")
    opening = F.sum(F.when(F.col("day") < F.lit(first), F.col("net")).otherwise(0))
    seen = (F.col("day") >= F.lit(first - timedelta(days=before))) & (F.col("demand") > 0)
    asked = movements.filter(day <= F.lit(last)).groupBy("product_id", day.alias("day")) \
        .agg(F.sum("delta").alias("net"), F.sum(negative_part("delta")).alias("demand")) \
        .groupBy("product_id").agg(
            F.greatest(opening, F.lit(0)).cast("bigint").alias("opening"),
            F.sum(F.when(F.col("day") >= F.lit(first), F.col("demand")).otherwise(0)).alias("in_year"),
            F.collect_list(F.when(seen, F.datediff("day", F.lit(first)) + before)).alias("places"),
            F.collect_list(F.when(seen, F.col("demand"))).alias("units")).filter("in_year > 0")

    return asked.mapInPandas(_replayer(before, days), "product_id bigint, demand bigint, served bigint, ordered bigint, "
                                                      "empty_days bigint, mean_units double")


def _replayer(before: int, days: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Replays ``days`` days, with the demand of ``before`` earlier ones, for up to ``TOGETHER`` products at a time."""
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[at:at + TOGETHER] for whole in batches for at in range(0, len(whole), TOGETHER)):
            demand = np.zeros((before + days, len(batch)), np.int64)
            for number, (places, units) in enumerate(zip(batch["places"], batch["units"])):
                demand[places, number] = units
            recent = np.cumsum(np.vstack([np.zeros((1, len(batch)), np.int64), demand]), axis=0)
            ordered = np.zeros((days, len(batch)), np.int64)
            stock, coming = batch["opening"].to_numpy(np.int64, copy=True), np.zeros(len(batch), np.int64)
            served, empty, held = (np.zeros(len(batch), np.int64) for _ in range(3))
            for today in range(days):
                if today >= LEAD_DAYS:
                    stock += ordered[today - LEAD_DAYS]
                    coming -= ordered[today - LEAD_DAYS]
                sold = np.minimum(stock, demand[before + today])
                stock -= sold
                served += sold
                # Twice the units short of the reorder point keeps the half exact.
                short = recent[today + DEMAND_DAYS] - recent[today] - 2 * (stock + coming)
                ordered[today] = np.maximum((short + 1) // 2, 0)
                coming += ordered[today]
                empty += stock == 0
                held += stock
            yield pd.DataFrame({"product_id": batch["product_id"], "demand": demand[before:].sum(axis=0), "served": served,
                                "ordered": ordered.sum(axis=0), "empty_days": empty, "mean_units": held / days})
    return replay
