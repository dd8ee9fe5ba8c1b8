"""Jobs on the floor's scanner feed: ingest, productivity, staffing, reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import floor, picks
from stockflow.plans.common import LEDGER_CTE, Run, Tables, with_ctes
from stockflow.sources import ingest
from stockflow.sources.tables import load_table, save_table, table_path, write_new

FEED_RANGE = (date(2022, 1, 1), date(2026, 6, 30))


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw receipts into a clean table and a quarantine table."""
    raw = ingest.read_receipts(spark, table_path(data_dir, "receipts"))
    clean, bad = ingest.split_receipts(raw)
    run = Run(spark, "ingest-receipts")
    path = save_table(clean, "receipts", run.path("receipts_clean"))
    write_new(bad, run.path("receipts_quarantine"))
    return load_table(spark, path, "receipts")


_GOOD_RECEIPTS = """SELECT DISTINCT * FROM receipts
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0"""

INGEST_RECEIPTS_SQL = _GOOD_RECEIPTS

_KIND = "lower(trim(kind, ' ' || chr(9) || chr(13) || chr(10)))"
_GOOD_EVENTS = f"""SELECT DISTINCT ON (event_id) event_id, product_id, {_KIND} AS kind, delta,
       moved_at, arrived_at, device, note
FROM stock_events
WHERE product_id IS NOT NULL AND delta IS NOT NULL
  AND {_KIND} IN ('receive', 'pick', 'adjust', 'return', 'scrap')"""


def ingest_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw floor events into a clean table and a quarantine table."""
    raw = ingest.read_events(spark, table_path(data_dir, "stock_events"))
    clean, bad = ingest.split_events(raw)
    run = Run(spark, "ingest-stock-events")
    path = save_table(clean, "stock_events", run.path("stock_events_clean"))
    write_new(bad, run.path("stock_events_quarantine"))
    return load_table(spark, path, "stock_events")


INGEST_STOCK_EVENTS_SQL = _GOOD_EVENTS


def load_goods_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of the catalog, saved as a new table and read back."""
    goods = load_table(spark, table_path(data_dir, "goods"), "goods")
    path = save_table(goods, "goods", Run(spark, "goods-catalog").path("goods"))
    return load_table(spark, path, "goods")


LOAD_GOODS_CATALOG_SQL = "SELECT * FROM goods"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.good_events(Tables(spark, data_dir).stock_events)


def scanner_productivity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, picks and units picked per scanner and day."""
    return floor.scanner_productivity_daily(_events(spark, data_dir))


SCANNER_PRODUCTIVITY_DAILY_SQL = f"""
WITH e AS ({_GOOD_EVENTS})
SELECT device, CAST(moved_at AS DATE) AS day, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE kind = 'pick') AS picks,
       CAST(COALESCE(SUM(CASE WHEN kind = 'pick' THEN abs(delta) END), 0) AS BIGINT) AS units_picked,
       MIN(moved_at) AS first_at, MAX(moved_at) AS last_at
FROM e GROUP BY 1, 2"""


def pick_load_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average picks per weekday and hour, for staffing the floor."""
    return floor.pick_load_by_weekday_hour(spark, _events(spark, data_dir), *FEED_RANGE)


PICK_LOAD_BY_WEEKDAY_HOUR_SQL = f"""
WITH e AS ({_GOOD_EVENTS}),
p AS (SELECT isodow(moved_at) AS weekday, hour(moved_at) AS hour, COUNT(*) AS picks FROM e
      WHERE kind = 'pick' AND CAST(moved_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2026-06-30'
      GROUP BY 1, 2),
cal AS (SELECT isodow(d) AS weekday, COUNT(*) AS n
        FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) g(d) GROUP BY 1),
cells AS (SELECT w AS weekday, h AS hour FROM range(1, 8) a(w), range(0, 24) b(h))
SELECT CAST(c.weekday AS INTEGER) AS weekday, CAST(c.hour AS INTEGER) AS hour,
       COALESCE(p.picks, 0) AS picks, COALESCE(p.picks, 0) / cal.n AS avg_picks_per_day
FROM cells c JOIN cal ON cal.weekday = c.weekday
LEFT JOIN p ON p.weekday = c.weekday AND p.hour = c.hour"""


def reconcile_floor_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days where scanned stock changes disagree with the book ledger."""
    t = Tables(spark, data_dir)
    return floor.reconcile_floor_vs_ledger(t.ledger, ingest.good_events(t.stock_events))


RECONCILE_FLOOR_VS_LEDGER_SQL = with_ctes(LEDGER_CTE, f"""
events AS ({_GOOD_EVENTS}),
sides AS (SELECT product_id, CAST(moved_at AS DATE) AS day, delta AS book, 0 AS floor FROM ledger
          UNION ALL
          SELECT product_id, CAST(moved_at AS DATE), 0, delta FROM events),
nets AS (SELECT product_id, day, CAST(SUM(book) AS BIGINT) AS book_net,
                CAST(SUM(floor) AS BIGINT) AS floor_net FROM sides GROUP BY 1, 2)""", body="""
SELECT product_id, day, book_net, floor_net, floor_net - book_net AS difference
FROM nets WHERE book_net <> floor_net""")


def returns_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units picked and returned on the floor per product and month, and the return rate."""
    return floor.returns_rate_monthly(_events(spark, data_dir))


RETURNS_RATE_MONTHLY_SQL = f"""
WITH e AS ({_GOOD_EVENTS})
SELECT product_id, CAST(date_trunc('month', moved_at) AS DATE) AS month,
       CAST(SUM(CASE WHEN kind = 'pick' THEN abs(delta) ELSE 0 END) AS BIGINT) AS units_picked,
       CAST(SUM(CASE WHEN kind = 'return' THEN abs(delta) ELSE 0 END) AS BIGINT) AS units_returned,
       CASE WHEN SUM(CASE WHEN kind = 'pick' THEN abs(delta) ELSE 0 END) > 0
            THEN SUM(CASE WHEN kind = 'return' THEN abs(delta) ELSE 0 END)
                 / SUM(CASE WHEN kind = 'pick' THEN abs(delta) ELSE 0 END) END AS return_rate
FROM e WHERE kind IN ('pick', 'return') GROUP BY 1, 2"""


def pick_to_order_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The floor's picks matched to the lines of placed orders, with what is left over on either side."""
    t = Tables(spark, data_dir)
    lines = t.order_lines.join(t.placed_orders.select("order_id", "ordered_at"), "order_id")
    made = _events(spark, data_dir).filter(F.col("kind") == "pick")
    return picks.match_picks(lines, made).select("order_id", "line_no", "event_id", "product_id", "units", "wait_hours")
