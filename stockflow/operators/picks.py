"""Matching the floor's picks to the order lines that they were made for."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between, ntz_literal
from stockflow.session import shared_dir

LONGEST_WAIT = timedelta(hours=48)

_GROUP = ["product_id", "units", "period"]
_ORDER = ["at", "is_pick", "order_id", "line_no", "event_id"]
_ROW = [*_GROUP, *_ORDER, "own_period", "taken"]
_MATCH = ("product_id bigint, units bigint, period bigint, order_id bigint, line_no int, waited bigint, event_id string, "
          "pick_period bigint")


def _micros(at: str) -> Column:
    return micros_between(ntz_literal(datetime(1970, 1, 1)), at)


def _server(wait: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Gives each pick to the line that has waited longest, over rows sorted by group and time."""
    def serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, waiting, gone = None, deque(), 0
        for batch in batches:
            found = []
            for *key, at, is_pick, order_id, line_no, event_id, own_period, taken in batch[_ROW].itertuples(index=False, name=None):
                if key != group:
                    group, waiting, gone = key, deque(), taken
                if not is_pick:
                    waiting.append((at, order_id, line_no))
                elif gone:
                    gone -= 1
                else:
                    while waiting and waiting[0][0] < at - wait:
                        waiting.popleft()
                    if waiting:
                        asked_at, order, line = waiting.popleft()
                        found.append((*key, order, line, at - asked_at, event_id, own_period))
            yield pd.DataFrame(found, columns=[*_GROUP, "order_id", "line_no", "waited", "event_id", "pick_period"])
    return serve


def match_picks(lines: DataFrame, picks: DataFrame, longest_wait: timedelta = LONGEST_WAIT) -> DataFrame:
    """Order lines with their pick, lines without one, and picks without a line.

    ``lines`` has ``order_id, line_no, product_id, quantity, ordered_at``, ``picks`` has ``event_id, product_id, delta,
    moved_at``. A pick fits a line of its product and quantity that was ordered at most ``longest_wait`` before it. Lines
    are served in order of time, each with the earliest pick left; no other way of matching finds more pairs.

    Time is cut into periods as long as the wait, so a line's pick lies in its own period or the next. All periods
    are served at once, as if none had lost picks to the one before. Those that did are served again without
    these picks, until nothing changes. Even a product with a large share of all picks is thus spread over many tasks,
    and a task holds no more than the lines that wait at one moment.
    """
    shared_dir(lines.sparkSession)
    wait = int(longest_wait.total_seconds() * MICROS_PER_SECOND)
    period = F.floor(F.col("at") / F.lit(wait)).cast("bigint")
    asked = lines.filter("product_id IS NOT NULL AND quantity IS NOT NULL").select(
        "product_id", F.col("quantity").alias("units"), _micros("ordered_at").alias("at"), "order_id", "line_no",
        F.lit("").alias("event_id"), F.lit(False).alias("is_pick")) \
        .withColumn("own_period", period).withColumn("period", F.col("own_period"))
    made = picks.select("product_id", (-F.col("delta")).alias("units"), _micros("moved_at").alias("at"),
                        F.lit(0).cast("bigint").alias("order_id"), F.lit(0).alias("line_no"), "event_id",
                        F.lit(True).alias("is_pick")).withColumn("own_period", period) \
        .withColumn("period", F.explode(F.array(F.col("own_period"), F.col("own_period") - 1)))
    # Lines and picks that have none of the other in their period are left out.
    sides = Window.partitionBy(*_GROUP)
    rows = (asked.unionByName(made).repartition(*_GROUP).sortWithinPartitions(*_GROUP, *_ORDER)
            .withColumns({"_any": F.max("is_pick").over(sides), "_all": F.min("is_pick").over(sides)})
            .filter("_any AND NOT _all").drop("_any", "_all").checkpoint())

    def served(part: DataFrame, step: int) -> DataFrame:
        return (part.repartition(*_GROUP).sortWithinPartitions(*_GROUP, *_ORDER).mapInPandas(_server(wait), _MATCH)
                .withColumn("step", F.lit(step)).checkpoint())

    def taken_from_next(found: DataFrame) -> DataFrame:
        return found.filter("pick_period > period").groupBy("product_id", "units", F.col("pick_period").alias("period")) \
            .agg(F.count(F.lit(1)).alias("taken"))

    def latest(of: list[DataFrame], **columns: Column) -> DataFrame:
        return together(of).groupBy(*_GROUP).agg(*(column.alias(name) for name, column in columns.items()))

    def together(parts: list[DataFrame]) -> DataFrame:
        # Saved tables may each be dealt by group in their own way, so their union is dealt again.
        return reduce(DataFrame.union, parts).repartition(*_GROUP)

    # Each step keeps its own matches, and only what it served anew can change what the next periods lose.
    steps = [served(rows.withColumn("taken", F.lit(0).cast("bigint")), 0)]
    changes = [taken_from_next(steps[0]).withColumn("step", F.lit(1)).checkpoint()]
    while not changes[-1].isEmpty():
        step = len(steps)
        steps.append(served(rows.join(changes[-1].drop("step"), _GROUP), step))
        following = changes[-1].select("product_id", "units", (F.col("period") + 1).alias("period"))
        now = F.coalesce("taken", F.lit(0))
        changes.append(following.join(taken_from_next(steps[-1]), _GROUP, "left")
                       .join(latest(changes, known=F.max_by("taken", "step")), _GROUP, "left")
                       .filter(now != F.coalesce("known", F.lit(0)))
                       .select(*_GROUP, now.alias("taken"), F.lit(step + 1).alias("step")).checkpoint())
    matches = together(steps).join(latest(changes, last=F.max("step")), _GROUP, "left").filter("step = coalesce(last, 0)")

    hours = F.col("waited") / F.lit(float(MICROS_PER_HOUR))
    with_pick = lines.join(matches.select("order_id", "line_no", "event_id", "waited"), ["order_id", "line_no"], "left").select(
        "order_id", "line_no", "event_id", "product_id", F.col("quantity").alias("units"), hours.alias("wait_hours"))
    left_over = picks.join(matches.select("event_id"), "event_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("int").alias("line_no"), "event_id", "product_id",
        (-F.col("delta")).alias("units"), F.lit(None).cast("double").alias("wait_hours"))
    return with_pick.unionByName(left_over)
