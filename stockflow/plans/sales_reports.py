"""Jobs reporting sales: per product, category, client, month and basket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import neighbourhoods, sales
from stockflow.plans.common import Tables


def _sold(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, data_dir)
    return t, sales.sold_lines(t.order_lines, t.placed_orders)


_SOLD_CTE = """
WITH sold AS (SELECT l.*, o.customer_id, o.ordered_at
              FROM order_lines l JOIN placed_orders o ON o.order_id = l.order_id)"""


def daily_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and orders per product and day."""
    return sales.daily_units_sold(_sold(spark, data_dir)[1])


DAILY_UNITS_SOLD_SQL = _SOLD_CTE + """
SELECT product_id, CAST(ordered_at AS DATE) AS day, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS revenue, COUNT(DISTINCT order_id) AS orders
FROM sold GROUP BY 1, 2"""


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, orders and buyers per category and month."""
    t, sold = _sold(spark, data_dir)
    return sales.monthly_sales_by_category(sold, t.goods)


MONTHLY_SALES_BY_CATEGORY_SQL = _SOLD_CTE + """
SELECT CAST(date_trunc('month', s.ordered_at) AS DATE) AS month, g.category,
       CAST(SUM(s.amount) AS DECIMAL(28, 2)) AS revenue, CAST(SUM(s.quantity) AS BIGINT) AS units,
       COUNT(DISTINCT s.order_id) AS orders, COUNT(DISTINCT s.customer_id) AS customers
FROM sold s LEFT JOIN goods g ON g.product_id = s.product_id GROUP BY 1, 2"""


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend, units and first and last purchase per client."""
    t = Tables(spark, data_dir)
    return sales.customer_purchase_summary(t.placed_orders, t.order_lines)


CUSTOMER_PURCHASE_SUMMARY_SQL = """
WITH u AS (SELECT order_id, SUM(quantity) AS units FROM order_lines GROUP BY 1)
SELECT o.customer_id, COUNT(*) AS orders, CAST(SUM(o.total) AS DECIMAL(28, 2)) AS spend,
       CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units,
       MIN(o.ordered_at) AS first_order_at, MAX(o.ordered_at) AS last_order_at
FROM placed_orders o LEFT JOIN u ON u.order_id = o.order_id GROUP BY 1"""


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred clients who spent the most."""
    return sales.top_customers_by_spend(Tables(spark, data_dir).placed_orders, 100)


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, spend, orders
FROM (SELECT customer_id, CAST(SUM(total) AS DECIMAL(28, 2)) AS spend, COUNT(*) AS orders
      FROM placed_orders GROUP BY 1)
ORDER BY spend DESC, customer_id LIMIT 100"""


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products of each month."""
    return sales.top_products_monthly(_sold(spark, data_dir)[1], 5)


TOP_PRODUCTS_MONTHLY_SQL = _SOLD_CTE + """
, m AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, product_id,
               CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(28, 2)) AS revenue
        FROM sold GROUP BY 1, 2)
SELECT month, rank, product_id, units, revenue FROM (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY units DESC, product_id) AS INTEGER) AS rank
    FROM m) WHERE rank <= 5"""


def abc_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold in 2025 split into classes A, B and C by share of revenue."""
    return sales.abc_product_classes(_sold(spark, data_dir)[1], date(2025, 1, 1), date(2025, 12, 31))


ABC_PRODUCT_CLASSES_SQL = _SOLD_CTE + """
, r AS (SELECT product_id, SUM(amount) AS revenue FROM sold WHERE year(ordered_at) = 2025
        GROUP BY 1 HAVING SUM(amount) > 0),
c AS (SELECT product_id, revenue,
             SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
             SUM(revenue) OVER () AS total FROM r)
SELECT product_id, CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN run - revenue < 0.80 * total THEN 'A'
            WHEN run - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM c"""


def category_abc_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How products of each category move between ABC classes from year to year."""
    t, sold = _sold(spark, data_dir)
    return sales.category_abc_trend(sold, t.placed_orders, t.goods)


CATEGORY_ABC_TREND_SQL = _SOLD_CTE + """
, r AS (SELECT product_id, year(ordered_at) AS year, SUM(amount) AS revenue FROM sold
        GROUP BY 1, 2 HAVING SUM(amount) > 0),
c AS (SELECT product_id, year, revenue, SUM(revenue) OVER (PARTITION BY year) AS total,
             SUM(revenue) OVER (PARTITION BY year ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS run
      FROM r),
k AS (SELECT product_id, year, CASE WHEN run - revenue < 0.80 * total THEN 'A'
                                    WHEN run - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS cls FROM c),
years AS (SELECT unnest(generate_series(MIN(year(ordered_at)) + 1, MAX(year(ordered_at)))) AS year FROM placed_orders),
moves AS (SELECT p.product_id, y.year, COALESCE(b.cls, 'none') AS class_before, COALESCE(a.cls, 'none') AS class_after
          FROM (SELECT DISTINCT product_id FROM k) p CROSS JOIN years y
          LEFT JOIN k b ON b.product_id = p.product_id AND b.year = y.year - 1
          LEFT JOIN k a ON a.product_id = p.product_id AND a.year = y.year)
SELECT g.category, CAST(m.year AS INTEGER) AS year, class_before, class_after, COUNT(*) AS products
FROM moves m LEFT JOIN goods g ON g.product_id = m.product_id
WHERE class_before <> 'none' OR class_after <> 'none' GROUP BY 1, 2, 3, 4"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort of first-time buyers buying again later."""
    return sales.customer_cohort_retention(Tables(spark, data_dir).placed_orders)


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month
           FROM placed_orders),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
k AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
             COUNT(*) AS active_customers
      FROM a JOIN c ON c.customer_id = a.customer_id GROUP BY 1, 2)
SELECT k.cohort_month, k.month_offset, k.active_customers, s.cohort_size,
       k.active_customers / s.cohort_size AS retention
FROM k JOIN s ON s.cohort_month = k.cohort_month"""


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in days between each client's consecutive purchases."""
    return sales.repeat_purchase_gaps(Tables(spark, data_dir).placed_orders)


REPEAT_PURCHASE_GAPS_SQL = """
WITH g AS (SELECT customer_id,
                  (epoch_us(ordered_at) - epoch_us(LAG(ordered_at) OVER (PARTITION BY customer_id
                       ORDER BY ordered_at, order_id))) / 86400000000.0 AS gap
           FROM placed_orders)
SELECT customer_id, COUNT(*) AS gaps, AVG(gap) AS mean_gap_days, MIN(gap) AS min_gap_days,
       MAX(gap) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1"""


def product_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products that are bought together, to be stored near each other."""
    return neighbourhoods.product_neighbourhoods(_sold(spark, data_dir)[1])


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs often bought in the same order."""
    return sales.product_pairs_bought_together(_sold(spark, data_dir)[1], 2, 0.001)


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _SOLD_CTE + """
, b AS (SELECT DISTINCT order_id, product_id FROM sold),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders,
       COUNT(*) / MAX(n.n) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id, n
GROUP BY 1, 2 HAVING COUNT(*) >= 2 AND COUNT(*) * 1000 >= MAX(n.n)"""


def rolling_7day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's units and orders over the trailing week, on each sale day."""
    return sales.rolling_7day_demand(_sold(spark, data_dir)[1])


ROLLING_7DAY_DEMAND_SQL = _SOLD_CTE + """
, d AS (SELECT product_id, CAST(ordered_at AS DATE) AS day, SUM(quantity) AS units_day FROM sold GROUP BY 1, 2)
SELECT d.product_id, d.day, CAST(d.units_day AS BIGINT) AS units_day,
       CAST((SELECT SUM(quantity) FROM sold s WHERE s.product_id = d.product_id
             AND CAST(s.ordered_at AS DATE) BETWEEN d.day - 6 AND d.day) AS BIGINT) AS units_7d,
       (SELECT COUNT(DISTINCT order_id) FROM sold s WHERE s.product_id = d.product_id
             AND CAST(s.ordered_at AS DATE) BETWEEN d.day - 6 AND d.day) AS orders_7d
FROM d"""
