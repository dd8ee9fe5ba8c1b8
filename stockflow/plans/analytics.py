"""Jobs for FIFO costing, approximate statistics, sampling, forecasts and segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import anomalies, fifo, forecast, segments, sketches
from stockflow.operators.sales import sold_lines
from stockflow.plans.common import LEDGER_CTE, Tables, with_ctes
from stockflow.sources.ingest import good_events

AS_OF = date(2026, 5, 31)
AUDIT_RATE = 0.01
AUDIT_SEED = 20260531


def fifo_receipt_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold unit matched to the receipt it came from, first in first out."""
    return fifo.fifo_receipt_allocation(Tables(spark, data_dir).ledger)


_INTERVALS_CTE = """
typed AS (SELECT *, CASE WHEN movement_id LIKE 'R:%' THEN 0 ELSE 1 END AS kind, abs(delta) AS units
          FROM ledger),
iv AS (SELECT *, SUM(units) OVER (PARTITION BY product_id, kind ORDER BY moved_at, movement_id
                                  ROWS UNBOUNDED PRECEDING) AS e FROM typed),
r AS (SELECT * FROM iv WHERE kind = 0),
s AS (SELECT * FROM iv WHERE kind = 1)"""

FIFO_RECEIPT_ALLOCATION_SQL = with_ctes(LEDGER_CTE, _INTERVALS_CTE, """
tot AS (SELECT product_id, SUM(units) AS rt FROM r GROUP BY 1)""", body="""
SELECT s.movement_id AS sale_id, r.movement_id AS receipt_id, s.product_id,
       CAST(least(s.e, r.e) - greatest(s.e - s.units, r.e - r.units) AS BIGINT) AS units
FROM s JOIN r ON r.product_id = s.product_id AND r.e - r.units < s.e AND s.e - s.units < r.e
UNION ALL
SELECT s.movement_id, NULL, s.product_id,
       CAST(s.e - greatest(s.e - s.units, COALESCE(t.rt, 0)) AS BIGINT)
FROM s LEFT JOIN tot t ON t.product_id = s.product_id WHERE s.e > COALESCE(t.rt, 0)""")


def fifo_stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age profile of the stock on hand on the as-of day, oldest units leaving first."""
    return fifo.fifo_stock_age(Tables(spark, data_dir).ledger, AS_OF)


FIFO_STOCK_AGE_SQL = with_ctes(LEDGER_CTE, """
known AS (SELECT * FROM ledger WHERE CAST(moved_at AS DATE) <= DATE '2026-05-31'),
typed AS (SELECT *, CASE WHEN movement_id LIKE 'R:%' THEN 0 ELSE 1 END AS kind, abs(delta) AS units
          FROM known),
iv AS (SELECT *, SUM(units) OVER (PARTITION BY product_id, kind ORDER BY moved_at, movement_id
                                  ROWS UNBOUNDED PRECEDING) AS e FROM typed),
sold AS (SELECT product_id, SUM(units) AS st FROM iv WHERE kind = 1 GROUP BY 1),
held AS (SELECT r.product_id, r.moved_at, r.e - greatest(r.e - r.units, COALESCE(s.st, 0)) AS left_units
         FROM iv r LEFT JOIN sold s ON s.product_id = r.product_id WHERE r.kind = 0),
aged AS (SELECT product_id, left_units,
                date_diff('day', CAST(moved_at AS DATE), DATE '2026-05-31') AS age FROM held
         WHERE left_units > 0)""", body="""
SELECT product_id, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                        WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '366+' END AS age_bucket,
       CAST(SUM(left_units) AS BIGINT) AS units
FROM aged GROUP BY 1, 2""")


def _sold(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sold_lines(t.order_lines, t.placed_orders)




def approx_distinct_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product, from a HyperLogLog sketch per product."""
    return sketches.approx_distinct_buyers(_sold(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    return sketches.approx_total_quantiles(Tables(spark, data_dir).placed_orders)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of all units sold, from mergeable bounded-memory summaries."""
    return sketches.heavy_hitters(_sold(spark, data_dir), "product_id", "quantity", 0.01,
                                  counters=4000) \
        .withColumnRenamed("quantity_estimate", "units_estimate")


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of placed orders for manual audit."""
    orders = Tables(spark, data_dir).placed_orders
    return sketches.bernoulli_sample(orders, ["order_id"], AUDIT_RATE, AUDIT_SEED)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units forecast for busy products over the four weeks after the fit window."""
    return forecast.forecast_product_demand(_sold(spark, data_dir), date(2026, 3, 31), 28,
                                            date(2026, 1, 1), 50, 56)


def forecast_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupied-volume forecast for the three months after the fit window."""
    t = Tables(spark, data_dir)
    return forecast.forecast_warehouse_load(t.ledger, t.goods, date(2026, 2, 28),
                                            date(2026, 3, 1), date(2026, 5, 31))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients grouped by recency, frequency and value of their purchases."""
    t = Tables(spark, data_dir)
    return segments.customer_segments(t.placed_orders, t.persons)


def unusual_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor events with unusual size, sign, hour or arrival delay for their product and kind."""
    return anomalies.unusual_movements(good_events(Tables(spark, data_dir).stock_events))


def fifo_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days sold units spent in the warehouse per product, by first-in-first-out matching."""
    ledger = Tables(spark, data_dir).ledger
    return fifo.fifo_dwell_time(fifo.fifo_receipt_allocation(ledger), ledger)
