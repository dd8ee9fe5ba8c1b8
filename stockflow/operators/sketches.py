"""Approximate answers with bounded memory, and reproducible sampling."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import month_of


#: Registers of a distinct-count sketch, as a power of two: a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def approx_distinct_buyers(sold: DataFrame) -> DataFrame:
    """Estimated distinct buyers per product, from mergeable HyperLogLog sketches."""
    sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_PRECISION))
    return sold.groupBy("product_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("buyers"))


def approx_total_quantiles(placed_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: order count and approximate 50th, 90th and 99th percentile of totals.

    ``percentile_approx`` keeps a mergeable quantile summary per month and returns totals that
    occur, with a rank within ``1 / accuracy`` of the quantile.
    """
    values = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (placed_orders.groupBy(month_of("ordered_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), values.alias("_values"))
            .select("month", "orders", *[F.col("_values")[i].alias(p) for i, p in enumerate(("p50", "p90", "p99"))]))


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``k`` counters by subtracting the
    (k+1)-th largest count from all and dropping those that reach zero."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarize_partition(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            part = batch.groupby("item")["weight"].sum()
            counts = counts.add(part, fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = _reduce_counters(counts, k)
        counts = _reduce_counters(counts, k)
        yield pd.DataFrame({"item": counts.index.astype("int64"),
                            "weight": counts.to_numpy(dtype="int64")})
    return summarize


def heavy_hitters(items: DataFrame, item_col: str, weight_col: str, share: float,
                  counters: int = 4000) -> DataFrame:
    """Items whose weight is at least ``share`` of the total, with estimated weights.

    Each partition keeps a Misra-Gries summary of at most ``counters``
    counters; summaries are merged by adding counters and reducing again.
    The merged estimate undercounts each item by at most
    ``total / (counters + 1)`` (summaries of this kind are mergeable without
    extra error), so items at ``share`` or more are all reported and items
    below ``share - 2 * total / (counters + 1)`` never are. Memory per task is
    ``O(counters)``, whatever the data size.
    """
    rows = items.select(F.col(item_col).cast("bigint").alias("item"),
                        F.col(weight_col).cast("bigint").alias("weight"))
    total = rows.agg(F.sum("weight")).first()[0] or 0
    partials = rows.mapInPandas(_summarize_partition(counters), "item bigint, weight bigint")
    merged = partials.groupBy("item").agg(F.sum("weight").alias("weight"))
    cut_row = merged.orderBy(F.col("weight").desc()).select("weight") \
        .limit(counters + 1).collect()
    cut = cut_row[-1][0] if len(cut_row) > counters else 0
    error = total / (counters + 1)
    threshold = share * total - error
    return merged.select(F.col("item").alias(item_col),
                         (F.col("weight") - F.lit(cut)).alias(f"{weight_col}_estimate")) \
        .filter((F.col(f"{weight_col}_estimate") > 0) &
                (F.col(f"{weight_col}_estimate") >= F.lit(threshold)))


def bernoulli_sample(df: DataFrame, key_cols: list[str], rate: float, seed: int) -> DataFrame:
    """Rows drawn independently with probability ``rate``, by a seeded hash of the key.

    The draw depends only on the key and the seed, so it is the same on every
    run and under any partitioning.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(scale))
    return df.filter(draw < F.lit(int(round(rate * scale))))
