"""Declared schemas of the warehouse tables.

Every table is read with its declared schema, so types never depend on what a
file happens to contain. Times are timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY_PRICE = DecimalType(12, 2)
MONEY_AMOUNT = DecimalType(18, 2)

SCHEMAS: dict[str, StructType] = {
    # the goods catalog
    "goods": _schema(
        ("product_id", LongType()), ("sku", StringType()), ("title", StringType()),
        ("category", StringType()), ("unit_price", MONEY_PRICE),
        ("unit_volume", LongType()), ("listed_at", TimestampNTZType())),
    # registered clients
    "persons": _schema(
        ("customer_id", LongType()), ("name", StringType()), ("phone", StringType()),
        ("email", StringType()), ("registered_at", TimestampNTZType())),
    # one batch of sign-up requests
    "person_requests": _schema(
        ("request_id", LongType()), ("name", StringType()), ("phone", StringType()),
        ("channel", StringType()), ("requested_at", TimestampNTZType())),
    # accepted purchases (order headers)
    "placed_orders": _schema(
        ("order_id", LongType()), ("customer_id", LongType()),
        ("ordered_at", TimestampNTZType()), ("total", MONEY_AMOUNT)),
    # lines of placed orders
    "order_lines": _schema(
        ("order_id", LongType()), ("line_no", IntegerType()), ("product_id", LongType()),
        ("quantity", LongType()), ("amount", MONEY_AMOUNT)),
    # a batch of purchase requests, one row per requested line
    "order_requests": _schema(
        ("order_id", LongType()), ("line_no", IntegerType()), ("customer_id", LongType()),
        ("product_id", LongType()), ("quantity", LongType()),
        ("ordered_at", TimestampNTZType()), ("submitted_at", TimestampNTZType())),
    # goods arriving at the warehouse
    "receipts": _schema(
        ("receipt_id", StringType()), ("product_id", LongType()), ("quantity", LongType()),
        ("received_at", TimestampNTZType()), ("supplier", StringType()),
        ("dock", StringType()), ("loaded_at", TimestampNTZType())),
    # orders the warehouse sent to its suppliers, one product each
    "supplier_orders": _schema(
        ("supplier_order_id", LongType()), ("supplier", StringType()), ("product_id", LongType()),
        ("quantity", LongType()), ("ordered_at", TimestampNTZType())),
    # the price per unit agreed for a supplier order
    "supplier_order_prices": _schema(("supplier_order_id", LongType()), ("unit_price", MONEY_PRICE)),
    # which supplier order a receipt was delivered for
    "delivery_notes": _schema(
        ("note_id", LongType()), ("receipt_id", StringType()), ("supplier_order_id", LongType())),
    # the warehouse floor's scanner feed
    "stock_events": _schema(
        ("event_id", StringType()), ("product_id", LongType()), ("kind", StringType()),
        ("delta", LongType()), ("moved_at", TimestampNTZType()),
        ("arrived_at", TimestampNTZType()), ("device", StringType()), ("note", StringType())),
    # the signed ledger of stock movements
    "stock_movements": _schema(
        ("movement_id", StringType()), ("product_id", LongType()),
        ("moved_at", TimestampNTZType()), ("delta", LongType())),
    # StoreState: per product and day with a movement
    "store_state": _schema(
        ("product_id", LongType()), ("day", DateType()), ("qty_in", LongType()),
        ("qty_out", LongType()), ("on_hand", LongType())),
    # shared order tables used by the smoke build
    "orders": _schema(
        ("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()),
        ("o_totalprice", DoubleType()), ("o_orderdate", TimestampNTZType()),
        ("o_orderpriority", StringType())),
    "lineitem": _schema(
        ("l_orderkey", LongType()), ("l_partkey", LongType()), ("l_suppkey", LongType()),
        ("l_linenumber", IntegerType()), ("l_quantity", DoubleType()),
        ("l_extendedprice", DoubleType()), ("l_discount", DoubleType()),
        ("l_tax", DoubleType()), ("l_returnflag", StringType()),
        ("l_linestatus", StringType()), ("l_shipdate", TimestampNTZType())),
}

# The five kinds of floor event, as the normalized (trimmed, lower-case) text.
EVENT_KINDS = ("receive", "pick", "adjust", "return", "scrap")
