"""What every job needs: the tables of a data folder and the derived ledger."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.ledger import stock_movements
from stockflow.session import new_run_dir
from stockflow.sources.tables import read_table


class Tables:
    """Lazily read, schema-checked tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.data_dir, name)
        return self._read[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    @cached_property
    def ledger(self) -> DataFrame:
        """The signed ledger of receipts and sold lines of placed orders."""
        return stock_movements(self.read("receipts"), self.read("order_lines"),
                               self.read("placed_orders"))

    def capacity(self, litres_per_product: int = 1000) -> int:
        """Warehouse capacity in litres: a fixed allowance per catalog row."""
        rows = self.read("goods").agg(F.count(F.lit(1))).first()[0]
        return litres_per_product * int(rows)


class Run:
    """A fresh output folder for one run of a job."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.root = root or new_run_dir(spark, label)

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)


# Reference SQL fragments over views named like the tables. They restate the
# ledger and StoreState so that each query's SQL is self-contained.
LEDGER_CTE = """
ledger AS (
    SELECT 'R:' || receipt_id AS movement_id, product_id, received_at AS moved_at,
           quantity AS delta
    FROM (SELECT DISTINCT * FROM receipts) r
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0
    UNION ALL
    SELECT 'O:' || CAST(l.order_id AS VARCHAR) || ':' || CAST(l.line_no AS VARCHAR),
           l.product_id, o.ordered_at, -l.quantity
    FROM order_lines l JOIN placed_orders o ON l.order_id = o.order_id
)"""

STATE_CTE = """
daily_flows AS (
    SELECT product_id, CAST(moved_at AS DATE) AS day,
           CAST(SUM(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS qty_in,
           CAST(SUM(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS qty_out
    FROM ledger GROUP BY 1, 2
),
state AS (
    SELECT product_id, day, qty_in, qty_out,
           CAST(SUM(qty_in - qty_out) OVER (PARTITION BY product_id ORDER BY day
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_hand
    FROM daily_flows
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
