"""Streaming jobs over the warehouse floor's scanner feed.

Redelivered events are dropped by ``dropDuplicates("event_id")`` on the
stream. There is no watermark: a copy may arrive arbitrarily late, and a late
movement must still change every later balance, so the set of seen ids is
kept in the state store (RocksDB keeps it on disk, checkpointed with the
query).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.functions.scan import running_sum
from stockflow.operators.store_state import update_store_state
from stockflow.sources.changes import ChangeTable
from stockflow.sources.ingest import normalize_events
from stockflow.sources.schemas import SCHEMAS
from stockflow.streaming.common import FILES_PER_BATCH, VersionedTable, checking_new_files, file_stream

EVENT_COLUMNS = [f.name for f in SCHEMAS["stock_events"].fields]


def deduplicated(spark: SparkSession, source: str, files_per_trigger: int) -> DataFrame:
    """The feed with each event once, its kind normalized and a reason if it is bad."""
    events = file_stream(spark, source, "stock_events", files_per_trigger)
    return normalize_events(events.dropDuplicates(["event_id"]))


def good(events: DataFrame) -> DataFrame:
    """The events that count."""
    return events.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def start_clean_events(spark: SparkSession, source: str, out_root: str,
                       files_per_trigger: int = FILES_PER_BATCH, trigger: dict | None = None
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Deliver each floor event once, normalized; bad events to quarantine.

    Two queries with their own checkpoints share the same deterministic
    de-duplication; Spark's file sink commits each micro-batch's files exactly
    once. Clean events land in ``clean``, bad ones with their reason in
    ``quarantine``.
    """
    trigger = trigger or {"availableNow": True}
    events = deduplicated(spark, source, files_per_trigger)
    clean = (good(events).writeStream.format("parquet").outputMode("append")
             .option("path", os.path.join(out_root, "clean"))
             .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "clean"))
             .trigger(**trigger).start())
    bad = (events.filter(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
           .writeStream.format("parquet").outputMode("append")
           .option("path", os.path.join(out_root, "quarantine"))
           .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "quarantine"))
           .trigger(**trigger).start())
    return clean, bad


def saved_store_state(spark: SparkSession, out_root: str) -> ChangeTable:
    """The StoreState that :func:`start_store_state` keeps."""
    return ChangeTable(spark, os.path.join(out_root, "store_state"), SCHEMAS["store_state"], "product_id")


def start_store_state(spark: SparkSession, source: str, out_root: str,
                      files_per_trigger: int = FILES_PER_BATCH, trigger: dict | None = None) -> StreamingQuery:
    """Keep StoreState current from the floor feed.

    Each micro-batch folds its new movements into the state of the products
    that they move, and publishes the rows of just these products as version
    ``batch_id``. Readers pass over a half-written version.
    """
    trigger = trigger or {"availableNow": True}
    states = saved_store_state(spark, out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if states.done(batch_id):
            return
        movements = good(batch).select("product_id", "moved_at", "delta")
        moved = movements.select("product_id").distinct()
        touched = states.read(below=batch_id).join(moved, "product_id", "left_semi")
        states.publish(update_store_state(touched, movements), batch_id)

    return (deduplicated(spark, source, files_per_trigger).writeStream
            .foreachBatch(checking_new_files(spark, source, "stock_events", apply))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "store_state"))
            .trigger(**trigger).start())


def start_hourly_throughput(spark: SparkSession, source: str, out_root: str,
                            files_per_trigger: int = FILES_PER_BATCH, trigger: dict | None = None
                            ) -> StreamingQuery:
    """Units in and out per hour of movement, updated as events arrive.

    A streaming aggregation over tumbling one-hour windows without watermark,
    so a late event still updates its hour. Every micro-batch publishes the
    complete table (one row per hour, bounded by the time range) as a new
    snapshot, which stays readable while the stream runs.
    """
    trigger = trigger or {"availableNow": True}
    snapshots = VersionedTable(spark, os.path.join(out_root, "hourly"))
    events = good(deduplicated(spark, source, files_per_trigger))
    hourly = events.groupBy(F.window("moved_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0))).alias("units_in"),
        F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0))).alias("units_out"),
        F.count(F.when(F.col("kind") == F.lit("pick"), F.lit(1))).alias("picks"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(batch.select(F.col("w.start").alias("hour_start"), "events",
                                       "units_in", "units_out", "picks"), batch_id)

    return (hourly.writeStream.outputMode("complete").foreachBatch(checking_new_files(spark, source, "stock_events", publish))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "hourly"))
            .trigger(**trigger).start())


def start_low_stock_alerts(spark: SparkSession, source: str, out_root: str,
                           threshold: int = 10, files_per_trigger: int = FILES_PER_BATCH,
                           trigger: dict | None = None) -> StreamingQuery:
    """Alert when a product's running floor balance drops below ``threshold``.

    Events apply in arrival order (``arrived_at``, then ``event_id``). A
    micro-batch continues each product's balance from the previous batch's
    balances, computes running balances with a balanced ordered scan, and
    publishes the alerts and the changed balances as version ``batch_id``.
    """
    trigger = trigger or {"availableNow": True}
    alerts = VersionedTable(spark, os.path.join(out_root, "alerts"))
    schema = StructType([StructField("product_id", LongType()), StructField("balance", LongType())])
    balances = ChangeTable(spark, os.path.join(out_root, "balances"), schema, "product_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if alerts.done(batch_id) and balances.done(batch_id):
            return
        events = good(batch).select("event_id", "product_id", "arrived_at", "delta")
        prior = balances.read(below=batch_id)
        scanned = running_sum(events, ["product_id"], [F.col("arrived_at"), F.col("event_id")],
                              "delta", "_run")
        with_prior = scanned.join(prior.withColumnRenamed("balance", "_start"), "product_id", "left") \
            .withColumn("_start", F.coalesce(F.col("_start"), F.lit(0).cast("bigint")))
        after = F.col("_start") + F.col("_run")
        rows = with_prior.select("event_id", "product_id", "arrived_at",
                                 (after - F.col("delta")).alias("balance_before"),
                                 after.alias("balance_after"))
        alerts.publish(rows.filter((F.col("balance_before") >= threshold) &
                                   (F.col("balance_after") < threshold)), batch_id)
        moved = rows.groupBy("product_id").agg(
            F.max_by("balance_after", F.struct("arrived_at", "event_id")).alias("balance"))
        balances.publish(moved, batch_id)

    return (deduplicated(spark, source, files_per_trigger).writeStream
            .foreachBatch(checking_new_files(spark, source, "stock_events", apply))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "alerts"))
            .trigger(**trigger).start())
