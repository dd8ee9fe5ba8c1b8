"""Jobs deciding purchase requests in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import fulfilment
from stockflow.operators import orders as ord_ops
from stockflow.operators.ledger import sale_movements
from stockflow.operators.store_state import build_store_state
from stockflow.plans.common import Run, Tables
from stockflow.sources.tables import AppendableTable, BatchStore, claim_batch, table_path, write_new


class OrderBook:
    """Placed orders and their lines, with the rows this run appended."""

    def __init__(self, spark: SparkSession, data_dir: str, run: Run):
        self.headers = AppendableTable(spark, "placed_orders",
                                       table_path(data_dir, "placed_orders"),
                                       run.path("placed_orders_added"))
        self.lines = AppendableTable(spark, "order_lines", table_path(data_dir, "order_lines"),
                                     run.path("order_lines_added"))


def run_purchases(spark: SparkSession, t: Tables, book: OrderBook, requests: DataFrame,
                  run: Run, batch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide a batch and record it: decisions first, then lines, then headers.

    ``batch`` names these requests for good; other requests under a used name are refused.
    Verdicts and priced lines are written together before anything is appended, and a
    rerun goes on from them: an interrupted batch is finished as it was decided, even if
    prices or clients have changed since, and a finished one returns its result again.
    Lines are appended before their headers, so an interrupted run leaves only
    header-less lines, which the ledger's join leaves out; the next run appends what a
    decided batch still lacks before it decides its own. The same requests under a new
    name are all rejected as already existing.
    """
    claim_batch(BatchStore(spark, run.path("purchase_requests")), requests, batch)
    decisions = BatchStore(spark, run.path("purchase_decisions"))
    for earlier in sorted(decisions.batches().keys() - book.headers.batches().keys()):
        _record(decisions.read(earlier), book, earlier)
    if batch not in decisions.batches():
        verdicts = ord_ops.order_verdicts(requests, book.headers.current(), t.persons, t.goods)
        lines = ord_ops.accepted_lines(requests, t.goods, verdicts)
        decisions.write_once(verdicts.select(F.struct(*verdicts.columns).alias("verdict")).unionByName(
            lines.select(F.struct(*lines.columns).alias("line")), allowMissingColumns=True), batch)
    orders, lines, rejected = _record(decisions.read(batch), book, batch)
    return orders, lines, BatchStore(spark, run.path("purchases_rejected")).write_once(rejected, batch)


def _record(decided: DataFrame, book: OrderBook, batch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    verdicts = decided.filter("verdict IS NOT NULL").select("verdict.*")
    lines = decided.filter("line IS NOT NULL").select("line.*")
    orders = ord_ops.accepted_orders(verdicts)
    book.lines.append(lines, batch)
    book.headers.append(orders, batch)
    return orders, lines, ord_ops.rejected_orders(verdicts)


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject a batch of purchase requests and record the accepted ones."""
    t = Tables(spark, data_dir)
    run = Run(spark, "place-orders")
    orders, _, _ = run_purchases(spark, t, OrderBook(spark, data_dir, run), t.order_requests, run, "requests")
    return orders


def _decide(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t, ord_ops.order_verdicts(t.order_requests, t.placed_orders, t.persons, t.goods)


def place_orders_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines of the accepted orders of the batch."""
    t, verdicts = _decide(spark, data_dir)
    return ord_ops.accepted_lines(t.order_requests, t.goods, verdicts)


def place_orders_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected orders of the batch with the first reason that applies."""
    _, verdicts = _decide(spark, data_dir)
    return ord_ops.rejected_orders(verdicts)


def stock_checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders of the batch fulfilled one at a time while stock on hand covers them."""
    t, verdicts = _decide(spark, data_dir)
    return fulfilment.stock_checked_orders(ord_ops.accepted_orders(verdicts),
                                           ord_ops.accepted_lines(t.order_requests, t.goods, verdicts),
                                           t.ledger)


def stock_checked_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders fulfilled against the StoreState of the evening before; what fell short by day and product.

    No movement here is dated before the day that it is added on, so each day's refresh of StoreState
    adds just that day's rows. All of them are written in one pass, in a folder for each day.
    """
    t, verdicts = _decide(spark, data_dir)
    orders, lines = ord_ops.accepted_orders(verdicts), ord_ops.accepted_lines(t.order_requests, t.goods, verdicts)
    outcomes, shortfalls = fulfilment.stock_checked_by_day(orders, lines, t.ledger)
    run = Run(spark, "orders-by-day")
    outcomes = spark.read.parquet(write_new(outcomes, run.path("order_outcomes")))
    shipped = sale_movements(lines, orders.join(outcomes.filter("fulfilled"), "order_id", "left_semi"))
    state = build_store_state(t.ledger.unionByName(shipped))
    state.repartition("day").write.partitionBy("day").parquet(run.path("store_state"))
    return shortfalls


def order_rejections_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected orders per day of submission and outcome."""
    _, verdicts = _decide(spark, data_dir)
    return ord_ops.order_rejections_daily(verdicts)


_VERDICT_SQL = """
WITH per_order AS (
    SELECT r.order_id,
           MAX(CASE WHEN r.customer_id IS NULL OR r.product_id IS NULL OR r.quantity IS NULL
                     OR r.ordered_at IS NULL THEN 1 ELSE 0 END) AS has_null,
           MIN(r.customer_id) AS customer_id, MAX(r.customer_id) AS cust_hi,
           MIN(r.ordered_at) AS ordered_at, MAX(r.ordered_at) AS time_hi,
           MIN(r.quantity) AS min_qty,
           MAX(CASE WHEN r.product_id IS NOT NULL AND g.product_id IS NULL THEN 1 ELSE 0 END) AS unknown_product,
           SUM(r.quantity * g.unit_price) AS total,
           MIN(r.submitted_at) AS first_submitted, COUNT(*) AS n_rows
    FROM order_requests r LEFT JOIN goods g ON g.product_id = r.product_id
    GROUP BY r.order_id
), repeated AS (
    SELECT order_id, MAX(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS rep
    FROM (SELECT order_id, line_no, COUNT(*) AS n FROM order_requests GROUP BY 1, 2) GROUP BY 1
), verdicts AS (
    SELECT p.*, CASE
        WHEN p.order_id IN (SELECT order_id FROM placed_orders) THEN 'already_exists'
        WHEN has_null = 1 OR rep = 1 OR customer_id <> cust_hi OR ordered_at <> time_hi THEN 'malformed'
        WHEN min_qty <= 0 THEN 'invalid_quantity'
        WHEN customer_id NOT IN (SELECT customer_id FROM persons) THEN 'unknown_customer'
        WHEN unknown_product = 1 THEN 'unknown_product'
        ELSE 'accepted' END AS outcome
    FROM per_order p JOIN repeated USING (order_id)
)"""

PLACE_ORDERS_SQL = _VERDICT_SQL + """
SELECT order_id, customer_id, ordered_at, CAST(total AS DECIMAL(18, 2)) AS total
FROM verdicts WHERE outcome = 'accepted'"""

PLACE_ORDERS_LINES_SQL = _VERDICT_SQL + """
SELECT r.order_id, r.line_no, r.product_id, r.quantity,
       CAST(r.quantity * g.unit_price AS DECIMAL(18, 2)) AS amount
FROM order_requests r JOIN goods g ON g.product_id = r.product_id
WHERE r.order_id IN (SELECT order_id FROM verdicts WHERE outcome = 'accepted')"""

PLACE_ORDERS_REJECTED_SQL = _VERDICT_SQL + """
SELECT order_id, outcome AS reason FROM verdicts WHERE outcome <> 'accepted'"""

ORDER_REJECTIONS_DAILY_SQL = _VERDICT_SQL + """
SELECT CAST(first_submitted AS DATE) AS day, outcome, COUNT(*) AS orders,
       CAST(SUM(n_rows) AS BIGINT) AS lines
FROM verdicts GROUP BY 1, 2"""
