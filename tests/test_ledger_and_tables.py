"""The ledger, checked table reads and never-overwriting writes."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from stockflow.operators.ledger import stock_movements
from stockflow.sources.ingest import split_events, split_receipts
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import SchemaMismatch, load_table, read_table, save_table

T = datetime(2024, 1, 1, 10, 0, 0, 123456)


def receipts(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["receipts"])


def test_ledger_rules(spark):
    r = receipts(spark, [
        ("A", 1, 5, T, "s", "d", T), ("A", 1, 5, T, "s", "d", T),   # a copy
        ("B", None, 5, T, "s", "d", T), ("C", 2, None, T, "s", "d", T),
        ("D", 2, 0, T, "s", "d", T), ("E", 2, 3, T, "s", "d", T)])
    lines = spark.createDataFrame([(10, 1, 1, 2, Decimal("2.00")), (11, 1, 2, 1, Decimal("1.00"))],
                                  SCHEMAS["order_lines"])
    orders = spark.createDataFrame([(10, 7, T, Decimal("2.00"))], SCHEMAS["placed_orders"])
    got = sorted((m.movement_id, m.product_id, m.delta)
                 for m in stock_movements(r, lines, orders).collect())
    assert got == [("O:10:1", 1, -2), ("R:A", 1, 5), ("R:E", 2, 3)]


def test_receipt_and_event_quarantine(spark):
    r = receipts(spark, [("A", 1, 5, T, "s", "d", T), ("B", None, 0, T, "s", "d", T),
                         ("C", 2, -1, T, "s", "d", T)])
    clean, bad = split_receipts(r)
    assert [x.receipt_id for x in clean.collect()] == ["A"]
    assert sorted((x.receipt_id, x.reason) for x in bad.collect()) == \
        [("B", "missing_product"), ("C", "bad_quantity")]
    long_note = "x" * 5000  # made-up free text for the test
    e = spark.createDataFrame([
        ("e1", 1, " PICK ", -2, T, T, "dev", long_note), ("e1", 1, " PICK ", -2, T, T, "dev", long_note),
        ("e2", None, "pick", -1, T, T, "dev", None), ("e3", 1, "pick", None, T, T, "dev", None),
        ("e4", 1, "borrow", 1, T, T, "dev", None), ("e5", 1, "receive", -3, T, T, "dev", None)],
        SCHEMAS["stock_events"])
    clean, bad = split_events(e)
    kept = {x.event_id: (x.kind, x.delta, len(x.note or "")) for x in clean.collect()}
    assert kept == {"e1": ("pick", -2, 5000), "e5": ("receive", -3, 0)}
    assert sorted((x.event_id, x.reason) for x in bad.collect()) == \
        [("e2", "missing_product"), ("e3", "missing_delta"), ("e4", "unknown_kind")]


def test_load_refuses_missing_column(spark, scratch):
    path = os.path.join(scratch, "goods_missing")
    spark.createDataFrame([(1, "sku")], "product_id bigint, sku string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, "goods")


def test_save_round_trip_and_refuses_existing(spark, small_dir, scratch):
    goods = read_table(spark, small_dir, "goods")
    target = os.path.join(scratch, "goods")
    save_table(goods, "goods", target)
    back = load_table(spark, target, "goods")
    assert sorted(back.collect()) == sorted(goods.collect())
    with pytest.raises(Exception):
        save_table(goods, "goods", target)
