"""The daily end-to-end run: decide the day's purchases, record them, refresh StoreState.

1. The day's requests are decided and priced; accepted lines are appended
   before their order headers, rejections are written with their reason.
2. The new movements are all receipts and purchase batches that the saved StoreState
   doesn't contain yet, whichever day they come from: late receipts and batches that an
   earlier run left unfinished count, too. They are folded into the saved state,
   which is published as the next snapshot.

Running the same batch again after success changes nothing, since the state contains
its orders already.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.ledger import receipt_movements, sale_movements, unique_receipts
from stockflow.operators.store_state import build_store_state, update_store_state
from stockflow.plans.common import LEDGER_CTE, STATE_CTE, Run, Tables
from stockflow.plans.purchasing import _VERDICT_SQL, OrderBook, run_purchases
from stockflow.sources import snapshots
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import write_new


class DailyRefresh:
    """One warehouse's saved state and order book in a lasting folder, refreshed batch by batch.

    ``run`` names the folder; a later run with the same one goes on where this one ended.
    Every state version comes with lists of the receipts and purchase batches that it added.
    They are written before the state itself, under the same attempt name, so only those of
    published versions count, and each movement enters the state exactly once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run: Run):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.run = run
        self.book = OrderBook(spark, data_dir, run)
        self.state_root = run.path("store_state")
        self.contents = run.path("store_state_contents")

    def _contained(self, what: str, schema: str) -> DataFrame:
        """The receipts or purchase batches in the published versions."""
        attempts = [folder.rsplit("-", 1)[1] for folder in
                    snapshots.finished_versions(self.spark, self.state_root).values()]
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.contents}/{a}/{what}" for a in attempts])

    def state(self) -> DataFrame:
        """The newest published StoreState."""
        return snapshots.read_latest(self.spark, self.state_root, "store_state")

    def _publish(self, receipts: DataFrame, batches: list[str], state: DataFrame, version: int) -> None:
        attempt = uuid.uuid4().hex[:8]
        write_new(receipts.select("receipt_id"), f"{self.contents}/{attempt}/receipts")
        write_new(self.spark.createDataFrame([(b,) for b in batches], "batch string"),
                  f"{self.contents}/{attempt}/batches")
        snapshots.publish(state, self.state_root, version, attempt)

    def refresh(self) -> DataFrame:
        """Bring the saved state up to date with all receipts and recorded purchases."""
        recorded = self.book.headers.batches()
        version = snapshots.latest_version(self.spark, self.state_root)
        receipts = unique_receipts(self.t.receipts)
        if version is None:
            ledger = receipt_movements(receipts).unionByName(
                sale_movements(self.book.lines.current(), self.book.headers.current()))
            self._publish(receipts, sorted(recorded), build_store_state(ledger), 0)
            return self.state()
        known = {row["batch"] for row in self._contained("batches", "batch string").collect()}
        batches = sorted(recorded.keys() - known)
        contained = self._contained("receipts", "receipt_id string").toDF("contained_id")
        new = receipts.join(contained, F.col("receipt_id").eqNullSafe(F.col("contained_id")), "left_anti")
        if not batches and not new.take(1):
            return self.state()
        movements = receipt_movements(new)
        if batches:
            headers = self.spark.read.schema(SCHEMAS["placed_orders"]).parquet(*[recorded[b] for b in batches])
            movements = movements.unionByName(sale_movements(self.book.lines.current(), headers))
        self._publish(new, batches, update_store_state(self.state(), movements), version + 1)
        return self.state()

    def apply(self, requests: DataFrame, batch: str) -> DataFrame:
        """Decide and record one batch of purchase requests, then refresh the state."""
        if snapshots.latest_version(self.spark, self.state_root) is None:
            self.refresh()
        run_purchases(self.spark, self.t, self.book, requests, self.run, batch)
        return self.refresh()


def daily_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide the day's purchase requests and bring the saved StoreState up to date."""
    job = DailyRefresh(spark, data_dir, Run(spark, "daily-refresh"))
    return job.apply(job.t.order_requests, "day")


# The state after the run equals a rebuild over the ledger with the accepted
# orders and lines appended.
DAILY_STORE_REFRESH_SQL = _VERDICT_SQL + """,
new_orders AS (SELECT order_id, customer_id, ordered_at, CAST(total AS DECIMAL(18, 2)) AS total
               FROM verdicts WHERE outcome = 'accepted'),
new_lines AS (SELECT r.order_id, r.line_no, r.product_id, r.quantity,
                     CAST(r.quantity * g.unit_price AS DECIMAL(18, 2)) AS amount
              FROM order_requests r JOIN goods g ON g.product_id = r.product_id
              WHERE r.order_id IN (SELECT order_id FROM new_orders)),
all_orders AS (SELECT * FROM placed_orders UNION ALL SELECT * FROM new_orders),
all_lines AS (SELECT * FROM order_lines UNION ALL SELECT * FROM new_lines),""" + (
    LEDGER_CTE.replace("order_lines l JOIN placed_orders o", "all_lines l JOIN all_orders o")
    + "," + STATE_CTE + "\nSELECT * FROM state")
