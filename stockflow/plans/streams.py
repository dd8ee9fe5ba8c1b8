"""Structured Streaming jobs run to completion over a data folder's tables.

Each job streams its source table (``availableNow``: everything present,
then stop), keeps its checkpoints and outputs under a fresh run folder, and
returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans.common import Run, Tables
from stockflow.plans.floor_reports import _GOOD_EVENTS
from stockflow.plans.purchasing import _VERDICT_SQL
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import table_path
from stockflow.streaming import floor_feed, idle_stock, requests, sessions
from stockflow.streaming.common import VersionedTable, run_until_drained


def stream_clean_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each floor event once, normalized, after streaming the whole feed."""
    run = Run(spark, "stream-clean-events")
    clean, bad = floor_feed.start_clean_events(spark, table_path(data_dir, "stock_events"), run.root)
    run_until_drained(clean)
    run_until_drained(bad)
    return spark.read.schema(SCHEMAS["stock_events"]).parquet(run.path("clean"))


STREAM_CLEAN_STOCK_EVENTS_SQL = _GOOD_EVENTS


def stream_store_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """StoreState kept current from the floor feed, after streaming the whole feed."""
    run = Run(spark, "stream-store-state")
    run_until_drained(floor_feed.start_store_state(spark, table_path(data_dir, "stock_events"),
                                                   run.root))
    return floor_feed.saved_store_state(spark, run.root).read()


STREAM_STORE_STATE_SQL = f"""
WITH events AS ({_GOOD_EVENTS}),
flows AS (SELECT product_id, CAST(moved_at AS DATE) AS day,
                 CAST(SUM(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS qty_in,
                 CAST(SUM(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS qty_out
          FROM events GROUP BY 1, 2)
SELECT product_id, day, qty_in, qty_out,
       CAST(SUM(qty_in - qty_out) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS on_hand
FROM flows"""


def stream_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in and out per hour of movement, after streaming the whole feed."""
    run = Run(spark, "stream-hourly")
    run_until_drained(floor_feed.start_hourly_throughput(
        spark, table_path(data_dir, "stock_events"), run.root))
    table = VersionedTable(spark, run.path("hourly")).latest()
    if table is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, events bigint, units_in bigint, "
                                         "units_out bigint, picks bigint")
    return table


STREAM_HOURLY_THROUGHPUT_SQL = f"""
WITH events AS ({_GOOD_EVENTS})
SELECT date_trunc('hour', moved_at) AS hour_start, COUNT(*) AS events,
       CAST(SUM(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS units_in,
       CAST(SUM(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS units_out,
       COUNT(*) FILTER (WHERE kind = 'pick') AS picks
FROM events GROUP BY 1"""


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event that took its product's floor balance below 10 units."""
    run = Run(spark, "stream-low-stock")
    run_until_drained(floor_feed.start_low_stock_alerts(
        spark, table_path(data_dir, "stock_events"), run.root, threshold=10))
    alerts = VersionedTable(spark, run.path("alerts")).all_rows()
    if alerts is None:
        return spark.createDataFrame([], "event_id string, product_id bigint, arrived_at timestamp_ntz, "
                                         "balance_before bigint, balance_after bigint")
    return alerts


STREAM_LOW_STOCK_ALERTS_SQL = f"""
WITH events AS ({_GOOD_EVENTS}),
run AS (SELECT event_id, product_id, arrived_at, delta,
               SUM(delta) OVER (PARTITION BY product_id ORDER BY arrived_at, event_id
                                ROWS UNBOUNDED PRECEDING) AS after FROM events)
SELECT event_id, product_id, arrived_at, CAST(after - delta AS BIGINT) AS balance_before,
       CAST(after AS BIGINT) AS balance_after
FROM run WHERE after - delta >= 10 AND after < 10"""


def scanner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work sessions of every floor scanner, after streaming the whole feed."""
    run = Run(spark, "scanner-sessions")
    run_until_drained(sessions.start_scanner_sessions(spark, table_path(data_dir, "stock_events"), run.root))
    return sessions.ScannerSessions(spark, run.root).read()


SCANNER_SESSIONS_SQL = f"""
WITH events AS ({_GOOD_EVENTS}),
begins AS (SELECT *, CASE WHEN moved_at <= LAG(moved_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
           FROM events WINDOW w AS (PARTITION BY device ORDER BY moved_at, event_id)),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY device ORDER BY moved_at, event_id ROWS UNBOUNDED PRECEDING) AS no
             FROM begins)
SELECT device, MIN(moved_at) AS started_at, MAX(moved_at) AS ended_at, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE kind = 'pick') AS picks,
       CAST(COALESCE(SUM(ABS(delta)) FILTER (WHERE kind = 'pick'), 0) AS BIGINT) AS units_picked
FROM numbered GROUP BY device, no"""


def idle_stock_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on products in stock that had no event for 30 days, after streaming the whole feed."""
    run = Run(spark, "idle-stock")
    run_until_drained(idle_stock.start_idle_stock_alerts(spark, table_path(data_dir, "stock_events"), run.root))
    return idle_stock.IdleStock(spark, run.root).alerts()


IDLE_STOCK_ALERTS_STREAM_SQL = f"""
WITH events AS ({_GOOD_EVENTS}),
run AS (SELECT product_id, event_id, arrived_at, arrived_at + INTERVAL 720 HOUR AS alert_at,
               SUM(delta) OVER w AS balance, LEAD(arrived_at) OVER w AS next_at
        FROM events WINDOW w AS (PARTITION BY product_id ORDER BY arrived_at, event_id))
SELECT product_id, event_id AS last_event_id, arrived_at AS last_arrived_at, alert_at, CAST(balance AS BIGINT) AS balance
FROM run WHERE balance > 0 AND (next_at IS NULL OR next_at > alert_at) AND alert_at <= (SELECT MAX(arrived_at) FROM events)"""


def stream_register_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every sign-up request, after streaming the whole batch of requests."""
    t = Tables(spark, data_dir)
    run = Run(spark, "stream-register")
    run_until_drained(requests.start_register_customers(
        spark, t.persons, table_path(data_dir, "person_requests"), run.root))
    found = VersionedTable(spark, run.path("outcomes")).all_rows()
    if found is None:
        return spark.createDataFrame([], "request_id bigint, outcome string, customer_id bigint")
    return found


def stream_place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and total of every requested order, after streaming all requests."""
    t = Tables(spark, data_dir)
    run = Run(spark, "stream-purchases")
    job = requests.StreamPurchases(spark, t.placed_orders, t.persons, t.goods, run.root)
    run_until_drained(requests.start_place_orders(job, table_path(data_dir, "order_requests"),
                                                  run.root))
    job.flush()
    return job.results().select("order_id", "outcome", F.col("total").cast("decimal(18,2)"))


# A request row is late when some row of any order arrived more than seven
# days after the order's previous row and before this one; the order was
# decided then, on the rows before it.
STREAM_PLACE_ORDERS_SQL = _VERDICT_SQL.replace("FROM order_requests", "FROM kept").replace(
    "WITH per_order AS (", """WITH times AS (SELECT DISTINCT submitted_at FROM order_requests),
prev AS (SELECT r.*, LAG(submitted_at) OVER (PARTITION BY order_id ORDER BY submitted_at, line_no) AS p
         FROM order_requests r),
tripped AS (SELECT prev.*, CASE WHEN p IS NOT NULL AND EXISTS (
                SELECT 1 FROM times t WHERE t.submitted_at > p + INTERVAL 7 DAY
                                        AND t.submitted_at < prev.submitted_at) THEN 1 ELSE 0 END AS trip
            FROM prev),
marked AS (SELECT *, MAX(trip) OVER (PARTITION BY order_id ORDER BY submitted_at, line_no
                                     ROWS UNBOUNDED PRECEDING) AS late FROM tripped),
kept AS (SELECT order_id, line_no, customer_id, product_id, quantity, ordered_at, submitted_at
         FROM marked WHERE late = 0),
per_order AS (""", 1) + """
SELECT order_id, outcome, CASE WHEN outcome = 'accepted' THEN CAST(total AS DECIMAL(18, 2)) END AS total
FROM verdicts"""
