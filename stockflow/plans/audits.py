"""Jobs auditing stored data and monitoring the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import audits
from stockflow.plans.common import Tables
from stockflow.sources.ingest import unique_events


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders whose total disagrees with their lines."""
    t = Tables(spark, data_dir)
    return audits.order_total_audit(t.placed_orders, t.order_lines)


ORDER_TOTAL_AUDIT_SQL = """
WITH s AS (SELECT order_id, SUM(amount) AS amount, COUNT(*) AS n FROM order_lines GROUP BY 1)
SELECT o.order_id, o.total, CAST(COALESCE(s.amount, 0) AS DECIMAL(28, 2)) AS lines_amount,
       CAST(o.total - COALESCE(s.amount, 0) AS DECIMAL(29, 2)) AS diff, COALESCE(s.n, 0) AS line_count
FROM placed_orders o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.total <> COALESCE(s.amount, 0)"""


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount is not quantity times the catalog price."""
    t = Tables(spark, data_dir)
    return audits.line_amount_audit(t.order_lines, t.goods)


LINE_AMOUNT_AUDIT_SQL = """
SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.amount,
       CAST(l.quantity * g.unit_price AS DECIMAL(33, 2)) AS expected_amount
FROM order_lines l LEFT JOIN goods g ON g.product_id = l.product_id
WHERE g.product_id IS NULL OR l.amount <> l.quantity * g.unit_price"""


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines written without their order header."""
    t = Tables(spark, data_dir)
    return audits.orphan_order_lines(t.order_lines, t.placed_orders)


ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM placed_orders)"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders that have no lines."""
    t = Tables(spark, data_dir)
    return audits.orders_without_lines(t.placed_orders, t.order_lines)


ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM placed_orders WHERE order_id NOT IN (SELECT order_id FROM order_lines)"""


def dangling_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids used by other tables but unknown to the catalog."""
    t = Tables(spark, data_dir)
    sources = {name: t.read(name) for name in
               ("order_lines", "order_requests", "receipts", "stock_events")}
    return audits.dangling_product_references(t.goods, sources)


DANGLING_PRODUCT_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, product_id, COUNT(*) AS rows FROM {name}
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM goods)
        GROUP BY product_id"""
    for name in ("order_lines", "order_requests", "receipts", "stock_events"))


def duplicate_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and floor events delivered more than once."""
    t = Tables(spark, data_dir)
    return audits.duplicate_deliveries(t.receipts, t.stock_events)


DUPLICATE_DELIVERIES_REPORT_SQL = """
SELECT 'receipts' AS source, receipt_id AS record_id, COUNT(*) AS copies FROM receipts
GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_events', event_id, COUNT(*) FROM stock_events GROUP BY 2 HAVING COUNT(*) > 1"""


def late_receipts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of receipts that reached the database late."""
    return audits.late_receipts_report(Tables(spark, data_dir).receipts)


LATE_RECEIPTS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts),
d AS (SELECT *, epoch_us(loaded_at) - epoch_us(received_at) AS us FROM r)
SELECT CAST(received_at AS DATE) AS day, COUNT(*) AS receipts,
       COUNT(*) FILTER (WHERE us > 86400000000) AS late,
       MAX(us) / 3600000000.0 AS max_delay_hours,
       CAST(COALESCE(SUM(CASE WHEN us > 86400000000 THEN COALESCE(quantity, 0) ELSE 0 END), 0) AS BIGINT) AS late_units
FROM d GROUP BY 1"""


def supplier_monthly_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly deliveries per supplier."""
    return audits.supplier_monthly_receipts(Tables(spark, data_dir).receipts)


SUPPLIER_MONTHLY_RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts
           WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0)
SELECT supplier, CAST(date_trunc('month', received_at) AS DATE) AS month, COUNT(*) AS receipts,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT product_id) AS products,
       AVG(CASE WHEN epoch_us(loaded_at) - epoch_us(received_at) > 86400000000 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY 1, 2"""


def event_arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late floor events reach the feed, per day of movement."""
    return audits.event_arrival_lag_daily(unique_events(Tables(spark, data_dir).stock_events))


EVENT_ARRIVAL_LAG_DAILY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, moved_at, arrived_at FROM stock_events),
l AS (SELECT event_id, CAST(moved_at AS DATE) AS day,
             (epoch_us(arrived_at) - epoch_us(moved_at)) / 1000000.0 AS lag FROM e),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY lag, event_id) AS pos,
             COUNT(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, COUNT(*) AS events, COUNT(*) FILTER (WHERE lag > 3600) AS late_events,
       MAX(lag) AS max_lag_seconds, MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN lag END) AS median_lag_seconds
FROM r GROUP BY day"""


def supplier_receipt_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad and redelivered receipts per supplier and month, for supplier reviews."""
    return audits.supplier_receipt_quality(Tables(spark, data_dir).receipts)


SUPPLIER_RECEIPT_QUALITY_SQL = """
WITH r AS (SELECT receipt_id, any_value(supplier) AS supplier, any_value(received_at) AS received_at,
                  any_value(product_id) AS product_id, any_value(quantity) AS quantity, COUNT(*) AS copies
           FROM receipts GROUP BY receipt_id),
b AS (SELECT *, product_id IS NULL OR quantity IS NULL OR quantity <= 0 AS bad FROM r)
SELECT supplier, CAST(date_trunc('month', received_at) AS DATE) AS month, COUNT(*) AS receipts,
       COUNT(*) FILTER (WHERE bad) AS bad_receipts, COUNT(*) FILTER (WHERE copies > 1) AS redelivered,
       AVG(CASE WHEN bad THEN 1.0 ELSE 0.0 END) AS bad_share
FROM b GROUP BY 1, 2"""
