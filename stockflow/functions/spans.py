"""Highest or lowest value that a running total had during each of many spans of time.

A span may cover most of history, so comparing every span with every change inside it would take far too many
pairs. Instead the starts and ends of all spans cut the timeline into stretches, of which there are
at most two a span, and one ordered scan finds the extreme of every stretch. Stretches are then put
together in blocks of 2, 4, 8 and so on. Any span is made up of a few whole blocks, found by equality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.scan import ordered_scan
from stockflow.session import shared_dir


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The blocks ``(level, block)`` that together hold the stretches from ``first`` up to, not including, ``end``."""
    found = []
    for level in range(levels):
        left = F.shiftright(first + F.lit((1 << level) - 1), level)
        right = F.shiftright(end, level)
        for odd, block in ((left, left), (right, right - 1)):
            found.append(F.when((left < right) & (odd % 2 == 1),
                                F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def extremes_over_spans(changes: DataFrame, spans: DataFrame, extreme: Callable[[str], Column], out: str,
                        keys: Sequence[str] = ()) -> DataFrame:
    """``span_id`` and, as ``out``, the extreme of a running total during each span.

    ``changes`` has ``keys``, ``at`` and ``change``; ``spans`` has ``keys``, ``span_id``, ``start`` (included) and
    ``end`` (excluded, later than ``start``). The total starts at 0, adds all changes of one moment together,
    and counts from its state at ``start``. ``extreme`` is ``F.max`` or ``F.min``.
    """
    shared_dir(changes.sparkSession)
    keys = list(keys)
    none = F.lit(0).cast("bigint")
    marks = spans.select(*keys, F.explode(F.array("start", "end")).alias("at"), none.alias("change"), F.lit(1).alias("mark"))
    timeline = changes.select(*keys, "at", "change", F.lit(0).alias("mark")).unionByName(marks) \
        .groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.max("mark").alias("mark"))
    scanned = ordered_scan(timeline, keys, ["at"], sums={"total": "change", "stretch": "mark"})
    stretches = scanned.filter("stretch > 0").groupBy(*keys, "stretch") \
        .agg(F.min("at").alias("at"), extreme("total").alias(out)).checkpoint()

    levels = int(stretches.agg(F.max("stretch")).first()[0] or 0).bit_length()
    blocks = stretches.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))) \
        .groupBy(*keys, "level", F.expr("shiftright(stretch, level)").alias("block")).agg(extreme(out).alias(out))
    places = stretches.select(*keys, "at", "stretch")
    found = spans.join(places.withColumnsRenamed({"at": "start", "stretch": "first"}), [*keys, "start"]) \
        .join(places.withColumnsRenamed({"at": "end", "stretch": "last"}), [*keys, "end"])
    parts = found.select(*keys, "span_id", F.explode(_blocks(F.col("first"), F.col("last"), levels + 1)).alias("part")) \
        .select(*keys, "span_id", "part.*")
    return parts.join(blocks, [*keys, "level", "block"]).groupBy("span_id").agg(extreme(out).alias(out))
