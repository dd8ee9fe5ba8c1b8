"""Jobs on the orders sent to suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import fifo, prices, sales
from stockflow.operators import suppliers as sup
from stockflow.plans import stock_reports
from stockflow.plans.analytics import FIFO_RECEIPT_ALLOCATION_SQL
from stockflow.plans.common import LEDGER_CTE, Tables, with_ctes

_DELIVERIES_CTE = """
WITH notes AS (SELECT receipt_id, supplier_order_id FROM delivery_notes
               QUALIFY ROW_NUMBER() OVER (PARTITION BY receipt_id ORDER BY note_id DESC) = 1),
deliveries AS (SELECT r.*, n.supplier_order_id FROM (SELECT DISTINCT * FROM receipts) r
               JOIN notes n ON n.receipt_id = r.receipt_id)"""


def supplier_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a supplier order to its receipts, per supplier and month."""
    t = Tables(spark, data_dir)
    return sup.supplier_lead_time(t.supplier_orders, t.receipts, t.delivery_notes)


SUPPLIER_LEAD_TIME_SQL = _DELIVERIES_CTE + """
, timed AS (SELECT o.supplier, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, o.supplier_order_id,
                   d.receipt_id, (epoch_us(d.received_at) - epoch_us(o.ordered_at)) / 86400e6 AS days
            FROM supplier_orders o LEFT JOIN deliveries d ON d.supplier_order_id = o.supplier_order_id)
SELECT supplier, month, COUNT(DISTINCT supplier_order_id) AS orders,
       COUNT(DISTINCT CASE WHEN receipt_id IS NOT NULL THEN supplier_order_id END) AS delivered,
       COUNT(receipt_id) AS receipts, AVG(days) AS mean_days, MIN(days) AS min_days, MAX(days) AS max_days
FROM timed GROUP BY 1, 2"""


def supplier_order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What has arrived of every supplier order and what is outstanding."""
    t = Tables(spark, data_dir)
    return sup.supplier_order_fulfilment(t.supplier_orders, t.receipts, t.delivery_notes)


_FULFILMENT = """
SELECT o.supplier_order_id, o.supplier, o.product_id, o.quantity AS ordered, COUNT(d.receipt_id) AS deliveries,
       CAST(COALESCE(SUM(d.quantity), 0) AS BIGINT) AS received, MAX(d.received_at) AS last_received_at,
       CAST(GREATEST(o.quantity - COALESCE(SUM(d.quantity), 0), 0) AS BIGINT) AS outstanding,
       CASE WHEN COALESCE(SUM(d.quantity), 0) >= o.quantity THEN 'complete'
            WHEN COUNT(d.receipt_id) > 0 THEN 'partial' ELSE 'open' END AS status
FROM supplier_orders o LEFT JOIN deliveries d
  ON d.supplier_order_id = o.supplier_order_id AND d.product_id = o.product_id AND d.quantity > 0{extra}
GROUP BY 1, 2, 3, 4, o.ordered_at"""

SUPPLIER_ORDER_FULFILMENT_SQL = _DELIVERIES_CTE + _FULFILMENT.format(extra="")


def propose_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to send to suppliers on the as-of day, after counting goods on order."""
    t = Tables(spark, data_dir)
    return sup.propose_supplier_orders(stock_reports.reorder_alerts(spark, data_dir), t.supplier_orders, t.receipts,
                                       t.delivery_notes, stock_reports.AS_OF)


PROPOSE_SUPPLIER_ORDERS_SQL = _DELIVERIES_CTE + f"""
, alerts AS ({stock_reports.REORDER_ALERTS_SQL}),
state AS ({_FULFILMENT.format(extra=" AND d.received_at < TIMESTAMP '2026-06-01'")}),
incoming AS (SELECT s.product_id, SUM(s.outstanding) AS incoming FROM state s
             JOIN supplier_orders o ON o.supplier_order_id = s.supplier_order_id
             WHERE o.ordered_at >= TIMESTAMP '2026-03-03' AND o.ordered_at < TIMESTAMP '2026-06-01' GROUP BY 1),
latest AS (SELECT product_id, supplier FROM supplier_orders WHERE ordered_at < TIMESTAMP '2026-06-01'
           QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY ordered_at DESC, supplier_order_id DESC) = 1)
SELECT a.product_id, l.supplier, CAST(COALESCE(i.incoming, 0) AS BIGINT) AS incoming,
       CAST(CEIL(a.shortfall - COALESCE(i.incoming, 0)) AS BIGINT) AS quantity
FROM alerts a LEFT JOIN incoming i ON i.product_id = a.product_id LEFT JOIN latest l ON l.product_id = a.product_id
WHERE CEIL(a.shortfall - COALESCE(i.incoming, 0)) > 0"""


def peak_load_while_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full the warehouse got and how low the product ran before each supplier order's first delivery."""
    t = Tables(spark, data_dir)
    return sup.peak_load_while_waiting(t.ledger, t.goods, t.supplier_orders, t.receipts, t.delivery_notes)


PEAK_LOAD_WHILE_WAITING_SQL = _DELIVERIES_CTE + "," + with_ctes(LEDGER_CTE, """
waits AS (SELECT o.supplier_order_id, o.product_id, o.ordered_at, MIN(d.received_at) AS arrived_at
          FROM supplier_orders o JOIN deliveries d
            ON d.supplier_order_id = o.supplier_order_id AND d.product_id = o.product_id AND d.quantity > 0
          GROUP BY ALL HAVING MIN(d.received_at) > o.ordered_at),
volumes AS (SELECT moved_at, SUM(SUM(delta * unit_volume)) OVER (ORDER BY moved_at) AS volume
            FROM ledger JOIN goods USING (product_id) GROUP BY 1),
stocks AS (SELECT product_id, moved_at, SUM(SUM(delta)) OVER (PARTITION BY product_id ORDER BY moved_at) AS units
           FROM ledger GROUP BY 1, 2),
full_at AS (SELECT w.supplier_order_id, MAX(v.volume) AS most FROM waits w
            JOIN volumes v ON v.moved_at > w.ordered_at AND v.moved_at < w.arrived_at GROUP BY 1),
low_at AS (SELECT w.supplier_order_id, MIN(s.units) AS least FROM waits w
           JOIN stocks s ON s.product_id = w.product_id AND s.moved_at > w.ordered_at AND s.moved_at < w.arrived_at
           GROUP BY 1),
opened AS (SELECT w.*, COALESCE(v.volume, 0) AS volume FROM waits w ASOF LEFT JOIN volumes v ON w.ordered_at >= v.moved_at),
stocked AS (SELECT w.*, COALESCE(s.units, 0) AS units FROM opened w
            ASOF LEFT JOIN stocks s ON w.product_id = s.product_id AND w.ordered_at >= s.moved_at)""", body="""
SELECT supplier_order_id, arrived_at, CAST(GREATEST(volume, COALESCE(most, volume)) AS BIGINT) AS peak_volume,
       CAST(LEAST(units, COALESCE(least, units)) AS BIGINT) AS lowest_on_hand
FROM stocked LEFT JOIN full_at USING (supplier_order_id) LEFT JOIN low_at USING (supplier_order_id)""").removeprefix("WITH ")


def supplier_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price paid per unit develops per supplier and product, beside that of all suppliers."""
    t = Tables(spark, data_dir)
    return prices.supplier_price_trend(t.supplier_orders, t.supplier_order_prices)


SUPPLIER_PRICE_TREND_SQL = """
WITH paid AS (SELECT o.*, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, p.unit_price
              FROM supplier_orders o JOIN supplier_order_prices p USING (supplier_order_id)
              WHERE o.quantity > 0 AND p.unit_price IS NOT NULL),
market AS (SELECT product_id, month, SUM(unit_price * quantity)::DOUBLE / SUM(quantity) AS market_price FROM paid GROUP BY 1, 2),
monthly AS (SELECT supplier, product_id, month, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
                   SUM(unit_price * quantity)::DOUBLE / SUM(quantity) AS mean_price,
                   MIN(unit_price) AS min_price, MAX(unit_price) AS max_price FROM paid GROUP BY 1, 2, 3),
trend AS (SELECT *, LAG(mean_price) OVER (PARTITION BY supplier, product_id ORDER BY month) AS previous_price FROM monthly)
SELECT t.*, mean_price / NULLIF(previous_price, 0) AS price_ratio, market_price
FROM trend t JOIN market USING (product_id, month)"""


def gross_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of sold goods against what suppliers were paid for the same units, per category and month."""
    t = Tables(spark, data_dir)
    return prices.gross_margin_monthly(
        fifo.fifo_receipt_allocation(t.ledger), sales.sold_lines(t.order_lines, t.placed_orders), t.goods, t.receipts,
        t.delivery_notes, t.supplier_orders, t.supplier_order_prices)


GROSS_MARGIN_MONTHLY_SQL = _DELIVERIES_CTE + f"""
, allocation AS ({FIFO_RECEIPT_ALLOCATION_SQL}),
costs AS (SELECT 'R:' || d.receipt_id AS receipt_id, p.unit_price FROM deliveries d
          JOIN supplier_orders o ON o.supplier_order_id = d.supplier_order_id AND o.product_id = d.product_id AND d.quantity > 0
          JOIN supplier_order_prices p ON p.supplier_order_id = o.supplier_order_id),
lines AS (SELECT 'O:' || l.order_id || ':' || l.line_no AS sale_id, l.amount::DOUBLE / l.quantity AS each,
                 CAST(date_trunc('month', o.ordered_at) AS DATE) AS month
          FROM order_lines l JOIN placed_orders o USING (order_id) WHERE l.quantity > 0),
sums AS (SELECT g.category, l.month, CAST(SUM(a.units) AS BIGINT) AS units,
                CAST(COALESCE(SUM(a.units) FILTER (WHERE c.unit_price IS NOT NULL), 0) AS BIGINT) AS costed_units,
                COALESCE(SUM(a.units * l.each) FILTER (WHERE c.unit_price IS NOT NULL), 0) AS revenue,
                COALESCE(SUM(a.units * c.unit_price), 0) AS cost
         FROM allocation a JOIN lines l ON l.sale_id = a.sale_id LEFT JOIN costs c ON c.receipt_id = a.receipt_id
         LEFT JOIN goods g ON g.product_id = a.product_id GROUP BY 1, 2)
SELECT *, (revenue - cost::DOUBLE) / NULLIF(revenue, 0) AS margin_share FROM sums"""
