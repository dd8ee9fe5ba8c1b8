"""What suppliers are paid, and what that leaves of the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import month_of
from stockflow.operators.ledger import ORDER_PREFIX, RECEIPT_PREFIX
from stockflow.operators.suppliers import deliveries


def supplier_price_trend(supplier_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Price per unit by supplier, product and month, with that of the month before and of all suppliers.

    Orders without a price or with no positive quantity are left out. Means are weighted by quantity. The month before is
    the latest earlier one in which the supplier was sent an order for the product.
    """
    paid = supplier_orders.filter(F.col("quantity") > 0).join(prices.filter(F.col("unit_price").isNotNull()), "supplier_order_id")
    monthly = paid.groupBy("supplier", "product_id", month_of("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_paid"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"))
    market = monthly.groupBy("product_id", "month").agg(
        (F.sum("_paid").cast("double") / F.sum("units")).alias("market_price"))
    mean = F.col("_paid").cast("double") / F.col("units")
    months = Window.partitionBy("supplier", "product_id").orderBy("month")
    return monthly.withColumn("mean_price", mean).withColumn("previous_price", F.lag("mean_price").over(months)) \
        .withColumn("price_ratio", F.when(F.col("previous_price") != 0, F.col("mean_price") / F.col("previous_price"))) \
        .join(market, ["product_id", "month"]).select(
            "supplier", "product_id", "month", "orders", "units", "mean_price", "min_price", "max_price", "previous_price",
            "price_ratio", "market_price")


def gross_margin_monthly(allocation: DataFrame, sold: DataFrame, goods: DataFrame, receipts: DataFrame,
                         delivery_notes: DataFrame, supplier_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue and cost of the units sold, per category and month of the order.

    ``allocation`` says which receipt each sold unit came from, first in first out. A unit's cost is the price of the supplier
    order that its receipt was delivered for. Units whose cost isn't known count in ``units`` only.
    """
    bought = deliveries(receipts, delivery_notes).filter(F.col("quantity") > 0) \
        .join(supplier_orders.select("supplier_order_id", "product_id"), ["supplier_order_id", "product_id"]) \
        .join(prices, "supplier_order_id") \
        .select(F.concat(F.lit(RECEIPT_PREFIX), "receipt_id").alias("receipt_id"), "unit_price")
    lines = sold.filter(F.col("quantity") > 0).select(
        F.concat(F.lit(ORDER_PREFIX), F.col("order_id").cast("string"), F.lit(":"), F.col("line_no").cast("string")).alias("sale_id"),
        month_of("ordered_at").alias("month"), (F.col("amount").cast("double") / F.col("quantity")).alias("_each"))
    known = F.col("unit_price").isNotNull()
    revenue = F.coalesce(F.sum(F.when(known, F.col("units") * F.col("_each"))), F.lit(0.0))
    cost = F.coalesce(F.sum(F.when(known, F.col("units") * F.col("unit_price"))), F.lit(0)).cast("decimal(38,2)")
    return allocation.join(lines, "sale_id").join(bought, "receipt_id", "left") \
        .join(goods.select("product_id", "category"), "product_id", "left").groupBy("category", "month").agg(
            F.sum("units").alias("units"), F.coalesce(F.sum(F.when(known, F.col("units"))), F.lit(0)).alias("costed_units"),
            revenue.alias("revenue"), cost.alias("cost")) \
        .withColumn("margin_share", F.when(F.col("revenue") != 0, (F.col("revenue") - F.col("cost").cast("double")) / F.col("revenue")))
