"""Jobs reporting per-product stock: balances, values, cover, idle and short stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import inventory as inv
from stockflow.operators import reorder
from stockflow.operators.store_state import build_store_state
from stockflow.operators.ledger import dated_movements
from stockflow.plans.common import LEDGER_CTE, STATE_CTE, Tables, with_ctes

YEAR = (date(2025, 1, 1), date(2025, 12, 31))
AS_OF = date(2026, 5, 31)
DATA_END = date(2026, 6, 30)


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's balance and value at every month end from 2022-01 to 2026-05."""
    t = Tables(spark, data_dir)
    return inv.month_end_stock(t.ledger, t.goods, date(2022, 1, 31), AS_OF)


MONTH_END_STOCK_SQL = with_ctes(LEDGER_CTE, """
monthly AS (SELECT product_id, CAST(date_trunc('month', moved_at) AS DATE) AS m, SUM(delta) AS net
            FROM ledger WHERE moved_at < TIMESTAMP '2026-06-01' GROUP BY 1, 2),
grid AS (SELECT product_id, CAST(unnest(generate_series(CAST(MIN(m) AS TIMESTAMP),
                TIMESTAMP '2026-05-01', INTERVAL 1 MONTH)) AS DATE) AS m
         FROM monthly GROUP BY product_id),
bal AS (SELECT g.product_id, g.m, CAST(SUM(COALESCE(n.net, 0)) OVER (PARTITION BY g.product_id
               ORDER BY g.m) AS BIGINT) AS on_hand
        FROM grid g LEFT JOIN monthly n ON n.product_id = g.product_id AND n.m = g.m)""", body="""
SELECT last_day(b.m) AS month_end, b.product_id, b.on_hand,
       CAST(b.on_hand * g.unit_price AS DECIMAL(33, 2)) AS stock_value
FROM bal b LEFT JOIN goods g ON g.product_id = b.product_id
WHERE b.m >= DATE '2022-01-01'""")


def stock_known_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each month-end stock figure, as receipts loaded late changed it."""
    t = Tables(spark, data_dir)
    return inv.stock_versions(dated_movements(t.receipts, t.order_lines, t.placed_orders), date(2022, 1, 31), AS_OF)


STOCK_KNOWN_AT_THE_TIME_SQL = """
WITH dated AS (
    SELECT product_id, CAST(received_at AS DATE) AS moved_on, CAST(loaded_at AS DATE) AS known_on, quantity AS delta
    FROM (SELECT DISTINCT * FROM receipts) WHERE product_id IS NOT NULL AND quantity > 0
    UNION ALL SELECT l.product_id, CAST(o.ordered_at AS DATE), CAST(o.ordered_at AS DATE), -l.quantity
    FROM order_lines l JOIN placed_orders o ON o.order_id = l.order_id),
ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end
         FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) g(m)),
changes AS (SELECT product_id, month_end, GREATEST(known_on, month_end) AS known_on, delta FROM dated JOIN ends ON moved_on <= month_end
            UNION ALL SELECT DISTINCT product_id, month_end, month_end, 0 FROM dated JOIN ends ON moved_on <= month_end),
daily AS (SELECT product_id, month_end, known_on, SUM(delta) AS change FROM changes GROUP BY 1, 2, 3)
SELECT product_id, month_end, known_on, on_hand FROM (
    SELECT *, CAST(SUM(change) OVER (PARTITION BY product_id, month_end ORDER BY known_on) AS BIGINT) AS on_hand FROM daily)
WHERE known_on = month_end OR change <> 0"""


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, units and litres in stock per category on the as-of day."""
    t = Tables(spark, data_dir)
    return inv.inventory_valuation(t.ledger, t.goods, AS_OF)


INVENTORY_VALUATION_SQL = with_ctes(LEDGER_CTE, """
bal AS (SELECT product_id, SUM(delta) AS on_hand FROM ledger
        WHERE CAST(moved_at AS DATE) <= DATE '2026-05-31' GROUP BY 1)""", body="""
SELECT g.category, COUNT(*) AS products_in_stock, CAST(SUM(b.on_hand) AS BIGINT) AS units,
       CAST(SUM(b.on_hand * g.unit_price) AS DECIMAL(38, 2)) AS stock_value,
       CAST(SUM(b.on_hand * g.unit_volume) AS BIGINT) AS volume
FROM bal b JOIN goods g ON g.product_id = b.product_id
WHERE b.on_hand > 0 GROUP BY 1""")

# Brute force: every product's balance on every day of 2025.
_YEAR_DENSE_CTE = """
daily AS (SELECT product_id, CAST(moved_at AS DATE) AS day, SUM(delta) AS net FROM ledger
          WHERE CAST(moved_at AS DATE) <= DATE '2025-12-31' GROUP BY 1, 2),
opening AS (SELECT product_id, MIN(day) AS first_day,
                   SUM(CASE WHEN day < DATE '2025-01-01' THEN net ELSE 0 END) AS o
            FROM daily GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31',
               INTERVAL 1 DAY)) AS DATE) AS day),
grid AS (SELECT o.product_id, o.first_day, c.day, o.o FROM opening o CROSS JOIN cal c),
bal AS (SELECT g.product_id, g.first_day, g.day,
               g.o + SUM(COALESCE(d.net, 0)) OVER (PARTITION BY g.product_id ORDER BY g.day) AS b
        FROM grid g LEFT JOIN daily d ON d.product_id = g.product_id AND d.day = g.day)"""


def average_daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's mean, lowest and highest end-of-day stock over 2025."""
    return inv.average_daily_inventory(Tables(spark, data_dir).ledger, *YEAR)


AVERAGE_DAILY_INVENTORY_SQL = with_ctes(LEDGER_CTE, _YEAR_DENSE_CTE, body="""
SELECT product_id, AVG(b) AS avg_on_hand, CAST(MIN(b) AS BIGINT) AS min_on_hand,
       CAST(MAX(b) AS BIGINT) AS max_on_hand
FROM bal GROUP BY 1""")


def inventory_turnover_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units sent out against mean stock held, per product, over 2025."""
    return inv.inventory_turnover_monthly(Tables(spark, data_dir).ledger, *YEAR)


INVENTORY_TURNOVER_MONTHLY_SQL = with_ctes(LEDGER_CTE, _YEAR_DENSE_CTE, """
outs AS (SELECT product_id, CAST(date_trunc('month', moved_at) AS DATE) AS m,
                SUM(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS o
         FROM ledger WHERE year(moved_at) = 2025 GROUP BY 1, 2),
per_month AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, product_id,
                     MIN(first_day) AS first_day, AVG(b) AS avg_on_hand
              FROM bal GROUP BY 1, 2)""", body="""
SELECT p.month, p.product_id, CAST(COALESCE(o.o, 0) AS BIGINT) AS units_out, p.avg_on_hand,
       CASE WHEN p.avg_on_hand > 0 THEN COALESCE(o.o, 0) / p.avg_on_hand END AS turnover
FROM per_month p LEFT JOIN outs o ON o.product_id = p.product_id AND o.m = p.month
WHERE p.first_day <= last_day(p.month)""")


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a product had nothing, or less, on hand."""
    state = build_store_state(Tables(spark, data_dir).ledger)
    return inv.stockout_spells(state, DATA_END)


STOCKOUT_SPELLS_SQL = with_ctes(LEDGER_CTE, STATE_CTE, """
product_days AS (
    SELECT product_id, CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP),
           TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM state GROUP BY product_id),
dense AS (
    SELECT p.product_id, p.day, SUM(COALESCE(s.qty_in - s.qty_out, 0)) OVER (
               PARTITION BY p.product_id ORDER BY p.day) AS on_hand
    FROM product_days p LEFT JOIN state s ON s.product_id = p.product_id AND s.day = p.day),
flagged AS (
    SELECT product_id, day, on_hand,
           day - CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS grp
    FROM dense WHERE on_hand <= 0)""", body="""
SELECT product_id, MIN(day) AS start_day, MAX(day) AS end_day, COUNT(*) AS days,
       CAST(MIN(on_hand) AS BIGINT) AS min_on_hand
FROM flagged GROUP BY product_id, grp""")


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each product's stock lasts at its outflow over the last four weeks."""
    return inv.days_of_cover(Tables(spark, data_dir).ledger, AS_OF, 28)


_OUTFLOW_CTE = """
flows AS (SELECT product_id, SUM(delta) AS on_hand,
                 SUM(CASE WHEN delta < 0 AND CAST(moved_at AS DATE) >= DATE '2026-05-04'
                          THEN -delta ELSE 0 END) AS out28
          FROM ledger WHERE CAST(moved_at AS DATE) <= DATE '2026-05-31' GROUP BY 1)"""

DAYS_OF_COVER_SQL = with_ctes(LEDGER_CTE, _OUTFLOW_CTE, body="""
SELECT product_id, CAST(on_hand AS BIGINT) AS on_hand, out28 / 28.0 AS avg_daily_out,
       CASE WHEN out28 > 0 THEN on_hand / (out28 / 28.0) END AS days_of_cover
FROM flows""")


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose stock will not last the 14-day resupply lead time."""
    return inv.reorder_alerts(Tables(spark, data_dir).ledger, AS_OF, 14, 28)


REORDER_ALERTS_SQL = with_ctes(LEDGER_CTE, _OUTFLOW_CTE, body="""
SELECT product_id, CAST(on_hand AS BIGINT) AS on_hand, 14 * out28 / 28.0 AS reorder_point,
       14 * out28 / 28.0 - on_hand AS shortfall
FROM flows WHERE out28 > 0 AND on_hand < 14 * out28 / 28.0""")


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocked goods that have not sold in the 90 days up to the as-of day."""
    t = Tables(spark, data_dir)
    return inv.dead_stock(t.ledger, t.goods, AS_OF, 90)


DEAD_STOCK_SQL = with_ctes(LEDGER_CTE, """
p AS (SELECT product_id, SUM(delta) AS on_hand,
             MAX(CASE WHEN movement_id LIKE 'O:%' THEN CAST(moved_at AS DATE) END) AS last_sale_day
      FROM ledger WHERE CAST(moved_at AS DATE) <= DATE '2026-05-31' GROUP BY 1)""", body="""
SELECT p.product_id, CAST(p.on_hand AS BIGINT) AS on_hand, p.last_sale_day,
       CAST(p.on_hand * g.unit_volume AS BIGINT) AS stock_volume
FROM p LEFT JOIN goods g ON g.product_id = p.product_id
WHERE p.on_hand > 0 AND (p.last_sale_day IS NULL OR p.last_sale_day < DATE '2026-03-03')""")


def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose book stock went below zero."""
    return inv.oversold_products(build_store_state(Tables(spark, data_dir).ledger))


OVERSOLD_PRODUCTS_SQL = with_ctes(LEDGER_CTE, STATE_CTE, body="""
SELECT product_id, MIN(CASE WHEN on_hand < 0 THEN day END) AS first_negative_day,
       MIN(on_hand) AS min_on_hand, COUNT(*) FILTER (WHERE on_hand < 0) AS negative_days
FROM state GROUP BY 1 HAVING COUNT(*) FILTER (WHERE on_hand < 0) > 0""")


def receipts_vs_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods in against goods out per month."""
    return inv.receipts_vs_sales_monthly(Tables(spark, data_dir).ledger)


RECEIPTS_VS_SALES_MONTHLY_SQL = with_ctes(LEDGER_CTE, """
m AS (SELECT CAST(date_trunc('month', moved_at) AS DATE) AS month,
             CAST(SUM(CASE WHEN movement_id LIKE 'R:%' THEN delta ELSE 0 END) AS BIGINT) AS units_received,
             CAST(SUM(CASE WHEN movement_id LIKE 'O:%' THEN -delta ELSE 0 END) AS BIGINT) AS units_sold,
             COUNT(DISTINCT CASE WHEN movement_id LIKE 'R:%' THEN product_id END) AS products_received,
             COUNT(DISTINCT CASE WHEN movement_id LIKE 'O:%' THEN product_id END) AS products_sold
      FROM ledger GROUP BY 1)""", body="""
SELECT month, units_received, units_sold, units_received - units_sold AS net,
       products_received, products_sold FROM m""")


def simulate_reorder_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year 2025 replayed under the reorder rule: what would have run out, and how much stock it needs."""
    return reorder.simulate_reorder_policy(Tables(spark, data_dir).ledger, 2025)
