"""Alerts on products that lie in stock and no longer move, raised while floor events keep arriving.

Nothing arrives for a product that doesn't move, so the feed itself serves as the clock: once any event
arrives at or after the moment an alert is due, the alert is raised. For each product its balance, its
last event and whether that event's alert was raised are saved. A micro-batch continues the products it
moves from there, with a balanced ordered scan, and looks through the saved last events for alerts that have come due.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from stockflow.functions.columns import ntz_literal
from stockflow.functions.scan import ordered_scan
from stockflow.sources.changes import ChangeTable
from stockflow.streaming.common import FILES_PER_BATCH, VersionedTable, checking_new_files
from stockflow.streaming.floor_feed import deduplicated, good

IDLE_AFTER = timedelta(days=30)

ALERT = StructType([
    StructField("product_id", LongType()), StructField("last_event_id", StringType()),
    StructField("last_arrived_at", TimestampNTZType()), StructField("alert_at", TimestampNTZType()),
    StructField("balance", LongType())])
_LAST = StructType([
    StructField("product_id", LongType()), StructField("last_event_id", StringType()),
    StructField("last_arrived_at", TimestampNTZType()), StructField("balance", LongType()),
    StructField("alerted", BooleanType())])


class IdleStock:
    """Raised alerts and each product's last event, saved under ``out_root``."""

    def __init__(self, spark: SparkSession, out_root: str, idle_after: timedelta = IDLE_AFTER):
        self.spark = spark
        self.idle_after = idle_after
        self.raised = VersionedTable(spark, os.path.join(out_root, "idle_alerts"))
        self.last = ChangeTable(spark, os.path.join(out_root, "last_events"), _LAST, "product_id")

    def alerts(self) -> DataFrame:
        """All alerts raised so far."""
        found = self.raised.all_rows()
        return self.spark.createDataFrame([], ALERT) if found is None else found

    def _due(self, arrived_at: str) -> Column:
        return F.col(arrived_at) + F.lit(self.idle_after)

    def apply(self, events: DataFrame, version: int) -> None:
        """Take in a batch of counting events. Batches come in arrival order; within one, any order will do."""
        if self.last.done(version) and self.raised.done(version):
            return
        saved = self.last.read(below=version)
        new = events.select("product_id", F.col("event_id").alias("last_event_id"),
                            F.col("arrived_at").alias("last_arrived_at"), F.col("delta").alias("balance"),
                            F.lit(False).alias("alerted"), F.lit(1).alias("step"))
        moved = saved.join(new.select("product_id").distinct(), "product_id", "left_semi").withColumn("step", F.lit(0))
        # A product's saved balance goes first, like an event that brings it all in.
        before = F.struct("last_event_id", "last_arrived_at", "alerted")
        scanned = ordered_scan(moved.unionByName(new), ["product_id"], ["step", "last_arrived_at", "last_event_id"],
                               sums={"after": "balance"}, previous={"before": before})
        silences = scanned.filter(~F.col("before.alerted")).select(
            "product_id", "before.last_event_id", "before.last_arrived_at",
            self._due("before.last_arrived_at").alias("alert_at"),
            (F.col("after") - F.col("balance")).alias("balance"), F.col("last_arrived_at").alias("next_at")) \
            .filter((F.col("balance") > 0) & (F.col("next_at") > F.col("alert_at")))

        newest = scanned.groupBy("product_id").agg(F.max_by(
            F.struct("last_event_id", "last_arrived_at", F.col("after").alias("balance"), "alerted"),
            F.struct("step", "last_arrived_at", "last_event_id")).alias("_last")).select("product_id", "_last.*")
        resting = saved.join(newest.select("product_id"), "product_id", "left_anti")
        clock = newest.select("last_arrived_at").union(saved.select("last_arrived_at")).agg(F.max("last_arrived_at")).first()[0]
        if clock is None:
            has_come = F.lit(False)
        else:
            has_come = ~F.col("alerted") & (F.col("balance") > 0) & (self._due("last_arrived_at") <= ntz_literal(clock))
        newest, resting = (part.withColumn("now", has_come) for part in (newest, resting))
        waiting = newest.unionByName(resting).filter("now").withColumn("alert_at", self._due("last_arrived_at"))
        self.raised.publish(silences.select(*ALERT.names).unionByName(waiting.select(*ALERT.names)), version)
        changed = newest.unionByName(resting.filter("now")).withColumn("alerted", F.col("alerted") | F.col("now"))
        self.last.publish(changed, version)


def start_idle_stock_alerts(spark: SparkSession, source: str, out_root: str, idle_after: timedelta = IDLE_AFTER,
                            files_per_trigger: int = FILES_PER_BATCH, trigger: dict | None = None) -> StreamingQuery:
    """Alert when a product with a balance above 0 had no event for ``idle_after``.

    Every event counts once, in order of ``arrived_at``, then ``event_id``. Alerts and last events of a batch are
    saved under its version, so a batch that is replayed after a restart raises nothing twice.
    """
    stock = IdleStock(spark, out_root, idle_after)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stock.apply(good(batch), batch_id)

    return (deduplicated(spark, source, files_per_trigger).writeStream
            .foreachBatch(checking_new_files(spark, source, "stock_events", apply))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "idle_stock"))
            .trigger(**(trigger or {"availableNow": True})).start())
