"""Flags for floor events whose quantity or timing is unusual for their product and kind.

One aggregation per product and kind describes what is typical: quartiles of the size
``|delta|`` from ``percentile_approx`` (mergeable, so a hot product costs a partial
aggregation, not a single task) and the number of events at each hour of day. A product
with fewer than ``min_events`` events of a kind is measured by the kind as a whole. An event is
flagged when

* ``quantity``: its size is more than ``z`` robust deviations from the median;
* ``sign``: its delta points the wrong way for its kind (a receipt or return
  that removes units, a pick or scrap that adds them);
* ``timing``: it happened at an hour of day that holds under ``hour_share`` of
  those events;
* ``late``: it reached the feed more than ``late_hours`` after the move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import MICROS_PER_HOUR, micros_between

POSITIVE_KINDS = ("receive", "return")
NEGATIVE_KINDS = ("pick", "scrap")
#: Distance between the quartiles of a normal distribution, in standard deviations.
QUARTILE_DISTANCE = 1.349


def _typical(events: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key: event count, quartiles of the size and events per hour of day, as one struct."""
    hours = F.array(*[F.count(F.when(F.hour("moved_at") == h, 1)) for h in range(24)])
    return events.groupBy(*keys).agg(F.struct(
        F.count(F.lit(1)).alias("n"), hours.alias("hours"),
        F.percentile_approx(F.abs(F.col("delta")).cast("double"), [0.25, 0.5, 0.75], 10_000).alias("size"),
    ).alias(prefix))


def unusual_movements(events: DataFrame, z: float = 6.0, hour_share: float = 0.005,
                      late_hours: float = 24.0, min_events: int = 30) -> DataFrame:
    """``event_id, product_id, kind, delta, moved_at, reason, score``, one row per flag."""
    # Events are joined once, with one small row per product and kind.
    typical = _typical(events, ["product_id", "kind"], "own").join(_typical(events, ["kind"], "all"), "kind") \
        .select("product_id", "kind", F.when(F.col("own.n") >= min_events, F.col("own"))
                .otherwise(F.col("all")).alias("typical"))
    measured = events.join(typical, ["product_id", "kind"])
    low, median, high = (F.col("typical.size")[i] for i in range(3))
    robust_z = F.abs(F.abs(F.col("delta")) - median) / F.greatest((high - low) / QUARTILE_DISTANCE, F.lit(1.0))
    share = F.element_at("typical.hours", F.hour("moved_at") + 1) / F.col("typical.n")
    lag_h = micros_between("moved_at", "arrived_at") / F.lit(float(MICROS_PER_HOUR))
    flags = [
        ("quantity", robust_z > z, robust_z),
        ("sign", (F.col("kind").isin(*POSITIVE_KINDS) & (F.col("delta") < 0)) |
                 (F.col("kind").isin(*NEGATIVE_KINDS) & (F.col("delta") > 0)), F.lit(1.0)),
        ("timing", share < hour_share, share),
        ("late", lag_h > late_hours, lag_h),
    ]
    found = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(reason).alias("reason"), score.cast("double").alias("score")))
        for reason, cond, score in flags]))
    return measured.select("event_id", "product_id", "kind", "delta", "moved_at",
                           F.explode(found).alias("_flag")) \
        .select("event_id", "product_id", "kind", "delta", "moved_at", "_flag.reason", "_flag.score")
