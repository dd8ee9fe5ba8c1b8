"""Streaming jobs that decide client sign-ups and purchase requests as they arrive."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import ntz_literal, trimmed_name
from stockflow.functions.scan import ordered_scan, running_sum
from stockflow.operators import customers as cust
from stockflow.operators import orders as ord_ops
from stockflow.sources.schemas import SCHEMAS
from stockflow.streaming.common import FILES_PER_BATCH, VersionedTable, checking_new_files, file_stream


class StreamRegistration:
    """Register clients from a stream of sign-up requests with the bulk rules.

    A request is ``invalid_name``, ``already_exists`` (its trimmed name is a
    client's name in the registry as it stood before the stream started),
    ``duplicate_request`` (an earlier request, in ``requested_at`` then
    ``request_id`` order, asked for it, in this or an earlier micro-batch), or
    ``added`` with the next free customer id. Each batch publishes, as version
    ``batch_id``: the cumulative set of names asked for so far and the next
    free id (so a batch reads one snapshot, not every earlier batch), the new
    registry rows, and last the outcomes, which mark the batch done.
    """

    def __init__(self, spark: SparkSession, persons: DataFrame, out_root: str):
        self.spark = spark
        self.registered = persons.select(trimmed_name("name").alias("_name")).distinct()
        self.first_id = cust.next_customer_id(persons)
        self.names = VersionedTable(spark, os.path.join(out_root, "requested_names"))
        self.next_ids = VersionedTable(spark, os.path.join(out_root, "next_id"))
        self.added = VersionedTable(spark, os.path.join(out_root, "persons_added"))
        self.outcomes = VersionedTable(spark, os.path.join(out_root, "outcomes"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.outcomes.done(batch_id):
            return
        req = batch.withColumn("_name", trimmed_name("name"))
        invalid = F.col("_name").isNull() | (F.col("_name") == F.lit(""))
        earlier = self.names.latest_before(batch_id)
        registered = self.registered.withColumn("_registered", F.lit(True))
        asked = req.filter(~invalid).join(registered, "_name", "left_anti")
        fresh = asked.join(earlier, "_name", "left_anti") if earlier is not None else asked
        firsts = fresh.groupBy("_name").agg(
            F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")) \
            .select("request_id", F.lit(True).alias("_first"))
        labeled = req.join(registered, "_name", "left").join(firsts, "request_id", "left")
        outcome = (F.when(invalid, F.lit(cust.INVALID_NAME))
                   .when(F.col("_registered"), F.lit(cust.ALREADY_EXISTS))
                   .when(F.col("_first").isNull(), F.lit(cust.DUPLICATE_REQUEST))
                   .otherwise(F.lit(cust.ADDED)))
        labeled = labeled.withColumn("outcome", outcome)
        prior_next = self.next_ids.latest_before(batch_id)
        next_id = prior_next.first()["next_id"] if prior_next is not None else self.first_id
        new = labeled.filter(F.col("outcome") == F.lit(cust.ADDED))
        numbered = running_sum(new, [], [F.col("requested_at"), F.col("request_id")], F.lit(1), "_seq") \
            .withColumn("customer_id", (F.col("_seq") + F.lit(next_id - 1)).cast("bigint"))
        names = asked.select("_name")
        if earlier is not None:
            names = earlier.unionByName(names)
        self.names.publish(names.distinct(), batch_id)
        self.added.publish(numbered.select("customer_id", F.col("_name").alias("name"), "phone",
                                           F.lit(None).cast("string").alias("email"),
                                           F.col("requested_at").alias("registered_at")), batch_id)
        added_now = self.spark.read.parquet(self.added.versions()[batch_id]).count()
        self.next_ids.publish(self.spark.createDataFrame([(next_id + added_now,)], "next_id bigint"),
                              batch_id)
        ids = numbered.select("request_id", "customer_id")
        self.outcomes.publish(labeled.join(ids, "request_id", "left")
                              .select("request_id", "outcome", "customer_id"), batch_id)


def start_register_customers(spark: SparkSession, persons: DataFrame, source: str, out_root: str,
                             files_per_trigger: int = FILES_PER_BATCH, trigger: dict | None = None
                             ) -> StreamingQuery:
    job = StreamRegistration(spark, persons, out_root)
    stream = file_stream(spark, source, "person_requests", files_per_trigger)
    return (stream.writeStream.foreachBatch(checking_new_files(spark, source, "person_requests", job.apply))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "registration"))
            .trigger(**(trigger or {"availableNow": True})).start())


class StreamPurchases:
    """Decide purchase requests as their lines arrive, once each order is complete.

    Requests arrive in ``submitted_at`` order. An order is decided as soon as
    the latest ``submitted_at`` seen is more than ``grace`` past the order's
    own latest row; a row of an order decided before it arrived is late and
    goes to quarantine. Lateness inside a micro-batch is found without
    replaying rows one by one: a new row is late when the latest time seen
    before it (the previous distinct time of the stream, or the end of the
    previous batch) is more than ``grace`` past the order's previous row; so
    the outcome does not depend on how the stream is cut into batches.
    Verdicts follow the bulk rules against the placed orders as they stood
    before the stream. Undecided rows wait in a pending snapshot, which only
    ever holds about one grace period of requests.
    """

    def __init__(self, spark: SparkSession, placed_orders: DataFrame, persons: DataFrame,
                 goods: DataFrame, out_root: str, grace: timedelta = timedelta(days=7)):
        self.spark = spark
        self.placed, self.persons, self.goods = placed_orders, persons, goods
        self.grace = grace
        self.out_root = out_root
        self.pending = self._table("pending")
        self.decided = self._table("decided")
        self.verdicts = self._table("verdicts")
        self.lines = self._table("order_lines_added")
        self.headers = self._table("placed_orders_added")
        self.rejected = self._table("rejected")
        self.late = self._table("late_rows")
        self.progress = self._table("progress")

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.out_root, name))

    def _empty_requests(self) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS["order_requests"])

    def _decide(self, rows: DataFrame, version: int) -> None:
        """Decide the complete orders in ``rows`` and publish every output of ``version``.

        The verdicts are published first and the other outputs derived from
        that copy; each publish is skipped when already done, so a replay
        after a crash finishes the missing outputs only. ``decided`` goes last
        and holds every order decided so far, so a later batch reads one
        snapshot instead of every earlier batch.
        """
        if not self.verdicts.done(version):
            self.verdicts.publish(
                ord_ops.order_verdicts(rows, self.placed, self.persons, self.goods), version)
        verdicts = self.spark.read.parquet(self.verdicts.versions()[version])
        self.lines.publish(ord_ops.accepted_lines(rows, self.goods, verdicts), version)
        self.headers.publish(ord_ops.accepted_orders(verdicts), version)
        self.rejected.publish(ord_ops.rejected_orders(verdicts), version)
        decided = verdicts.select("order_id")
        earlier = self.decided.latest_before(version)
        if earlier is not None:
            decided = earlier.unionByName(decided)
        self.decided.publish(decided, version)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Micro-batches publish even versions, so a flush after any of them has the odd one.
        batch_id *= 2
        if self.progress.done(batch_id):
            return
        grace = F.expr(f"INTERVAL {int(self.grace.total_seconds())} SECONDS")
        prior = self.progress.latest_before(batch_id)
        prev_max = prior.first()["max_seen"] if prior is not None else None
        pending = self.pending.latest_before(batch_id)
        if pending is None:
            pending = self._empty_requests()
        decided = self.decided.latest_before(batch_id)
        rows = batch.select(*[f.name for f in SCHEMAS["order_requests"].fields])
        known_late = rows.join(decided, "order_id", "left_semi") if decided is not None \
            else rows.limit(0)
        fresh = rows.join(decided, "order_id", "left_anti") if decided is not None else rows

        times = ordered_scan(rows.select("submitted_at").distinct(), [], [F.col("submitted_at")],
                             previous={"_before": "submitted_at"})
        seen_before = F.greatest(F.col("_before"), ntz_literal(prev_max)) if prev_max is not None \
            else F.col("_before")
        times = times.select("submitted_at", seen_before.alias("_seen_before"))
        marked = pending.withColumn("_new", F.lit(False)).unionByName(
            fresh.withColumn("_new", F.lit(True)))
        w = Window.partitionBy("order_id").orderBy("submitted_at", "line_no", "_new")
        marked = marked.join(times, "submitted_at", "left") \
            .withColumn("_prev_own", F.lag("submitted_at").over(w))
        trips = F.col("_new") & F.col("_prev_own").isNotNull() & \
            (F.col("_seen_before") > F.col("_prev_own") + grace)
        marked = marked.withColumn("_late", F.max(trips.cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 1)
        late_rows = marked.filter("_late").drop("_new", "_seen_before", "_prev_own", "_late")
        self.late.publish(known_late.unionByName(late_rows), batch_id)

        kept = marked.filter(~F.col("_late")).drop("_new", "_seen_before", "_prev_own", "_late")
        batch_max = rows.agg(F.max("submitted_at")).first()[0]
        max_seen = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        if max_seen is None:
            ready_ids = kept.select("order_id").limit(0)
        else:
            ready_ids = kept.groupBy("order_id").agg(F.max("submitted_at").alias("_latest")) \
                .filter(F.col("_latest") + grace < ntz_literal(max_seen)).select("order_id")
        self._decide(kept.join(ready_ids, "order_id", "left_semi"), batch_id)
        self.pending.publish(kept.join(ready_ids, "order_id", "left_anti"), batch_id)
        self.progress.publish(self.spark.createDataFrame([(max_seen,)], "max_seen timestamp_ntz"),
                              batch_id)

    def flush(self) -> None:
        """At the end of the input, decide every order still pending.

        If more input arrives later, the stream goes on; rows of orders decided here are late.
        """
        versions = self.progress.versions()
        if not versions:
            return
        final = max(versions) + 1
        if self.pending.done(final):
            return
        pending = self.pending.latest_before(final)
        self._decide(pending if pending is not None else self._empty_requests(), final)
        self.pending.publish(self._empty_requests(), final)

    def results(self) -> DataFrame:
        """One row per decided order: its outcome and, if accepted, its total."""
        found = self.verdicts.all_rows()
        if found is None:
            return self.spark.createDataFrame([], "order_id bigint, outcome string, total decimal(18,2)")
        return found.select("order_id", "outcome", "total")


def start_place_orders(job: StreamPurchases, source: str, out_root: str,
                       files_per_trigger: int = FILES_PER_BATCH, trigger: dict | None = None) -> StreamingQuery:
    stream = file_stream(job.spark, source, "order_requests", files_per_trigger)
    return (stream.writeStream.foreachBatch(checking_new_files(job.spark, source, "order_requests", job.apply))
            .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "purchases"))
            .trigger(**(trigger or {"availableNow": True})).start())
