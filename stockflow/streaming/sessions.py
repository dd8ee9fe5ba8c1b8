"""Work sessions of the floor's scanners, kept current from the event stream.

A session is a run of one scanner's events with no pause longer than half an hour. No event is
dropped for being late: it may start a session of its own, make one longer, or close the
pause between two, which then become one.

A micro-batch takes its scanners' saved sessions and cuts the timeline anew. Each session enters as
its first and its last moment, between which the scanner was at work, so the events inside are
not needed again. The cut uses balanced ordered scans, so a scanner with a large share of all
events doesn't end up in one task. Only sessions that changed are saved.
"""

from __future__ import annotations

import os
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from stockflow.functions.columns import MICROS_PER_SECOND, micros_between
from stockflow.functions.scan import ordered_scan
from stockflow.sources.changes import ChangeTable
from stockflow.streaming.common import FILES_PER_BATCH, checking_new_files
from stockflow.streaming.floor_feed import deduplicated, good

PAUSE = timedelta(minutes=30)

SESSION = StructType([
    StructField("device", StringType()), StructField("started_at", TimestampNTZType()),
    StructField("ended_at", TimestampNTZType()), StructField("events", LongType()),
    StructField("picks", LongType()), StructField("units_picked", LongType())])
_COUNTS = ("events", "picks", "units_picked")
#: A session is saved under its scanner and start. One that became part of another has no events.
_SAVED = StructType([StructField("session", StringType()), *SESSION.fields])


def single_events(events: DataFrame) -> DataFrame:
    """Each event as a session of its own."""
    is_pick = F.col("kind") == "pick"
    return events.select("device", F.col("moved_at").alias("started_at"), F.col("moved_at").alias("ended_at"),
                         F.lit(1).cast("bigint").alias("events"), is_pick.cast("bigint").alias("picks"),
                         F.when(is_pick, F.abs("delta")).otherwise(0).alias("units_picked"))


def joined_sessions(parts: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """Sessions made of ``parts``: those of one device go together if they overlap or at most ``pause`` lies between."""
    # Equal parts are added up first, which also gives every moment a place of its own.
    parts = parts.groupBy("device", "started_at", "ended_at").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in _COUNTS]
    moments = parts.select("device", F.col("started_at").alias("at"), F.lit(1).alias("step"), "ended_at", *_COUNTS).union(
        parts.select("device", "ended_at", F.lit(-1), "ended_at", *nothing))
    # At one moment beginnings come first, so what touches stays together.
    order = ["at", F.col("step").desc(), "ended_at"]
    scanned = ordered_scan(moments, ["device"], order, sums={"open": "step"}, previous={"before": "at"})
    idle = (F.col("open") == 1) & (F.col("step") == 1)
    long_pause = micros_between("before", "at") > int(pause.total_seconds() * MICROS_PER_SECOND)
    begins = idle & (F.col("before").isNull() | long_pause)
    numbered = ordered_scan(scanned.withColumn("begin", F.when(begins, F.col("at"))), ["device"], order,
                            carries={"started_at": "begin"})
    return numbered.groupBy("device", "started_at").agg(
        F.max("at").alias("ended_at"), *(F.sum(c).alias(c) for c in _COUNTS))


class ScannerSessions:
    """The saved sessions under ``out_root``."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.table = ChangeTable(spark, os.path.join(out_root, "sessions"), _SAVED, "session")

    def read(self, below: int | None = None) -> DataFrame:
        return self.table.read(below).filter("events > 0").select(*SESSION.names)

    def apply(self, events: DataFrame, version: int) -> None:
        """Take in a batch of counting events."""
        if self.table.done(version):
            return
        new = single_events(events)
        saved = self.read(below=version).join(new.select("device").distinct(), "device", "left_semi")
        after = joined_sessions(saved.unionByName(new))
        # New names keep the two sides apart, which come from the same rows.
        old = saved.toDF(*(f"old_{name}" for name in SESSION.names))
        equal = {name: F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in SESSION.names}
        changed = after.join(old, reduce(Column.__and__, equal.values()), "left_anti")
        gone = old.join(after, equal["device"] & equal["started_at"], "left_anti").toDF(*SESSION.names) \
            .withColumn("events", F.lit(0).cast("bigint"))
        name = F.concat_ws("@", F.col("started_at").cast("string"), "device")
        self.table.publish(changed.unionByName(gone).withColumn("session", name), version)


def start_scanner_sessions(spark: SparkSession, source: str, out_root: str, files_per_trigger: int = FILES_PER_BATCH,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the sessions of all scanners current from the floor feed at ``source``.

    Every event counts once, however often and late it is delivered. A batch that is replayed after a
    restart finds its version saved, or saves it then.
    """
    sessions = ScannerSessions(spark, out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sessions.apply(good(batch), batch_id)

    return (deduplicated(spark, source, files_per_trigger).writeStream
            .foreachBatch(checking_new_files(spark, source, "stock_events", apply))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "sessions"))
            .trigger(**(trigger or {"availableNow": True})).start())
