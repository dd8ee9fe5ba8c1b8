"""Jobs that write: replays add nothing, snapshots are published whole."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from stockflow.operators.ledger import stock_movements
from stockflow.operators.store_state import build_store_state
from stockflow.plans.common import Run, Tables
from stockflow.plans.purchasing import OrderBook, run_purchases
from stockflow.plans.refresh import DailyRefresh
from stockflow.plans.registry import registry, run_registration
from stockflow.sources import snapshots
from stockflow.sources.tables import ReusedBatch, SchemaMismatch
from stockflow.streaming.common import file_stream


def test_registration_replay_adds_nothing(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    run = Run(spark, "test", root=os.path.join(scratch, "reg"))
    persons = registry(spark, small_dir, run)
    added, rejected = run_registration(spark, persons, t.person_requests, run, "first")
    assert added.count() + rejected.count() == t.person_requests.count()
    assert persons.current().count() == t.persons.count() + added.count()
    again, again_rejected = run_registration(spark, persons, t.person_requests, run, "second")
    assert again.count() == 0
    assert again_rejected.count() == t.person_requests.count()


def test_purchases_replay_adds_nothing(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    run = Run(spark, "test", root=os.path.join(scratch, "buy"))
    book = OrderBook(spark, small_dir, run)
    orders, lines, rejected = run_purchases(spark, t, book, t.order_requests, run, "first")
    distinct = t.order_requests.select("order_id").distinct().count()
    assert orders.count() + rejected.count() == distinct
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    totals = lines.groupBy("order_id").agg(F.sum("amount").alias("s")).join(orders, "order_id")
    assert totals.filter(F.col("s") != F.col("total")).count() == 0
    again, _, again_rejected = run_purchases(spark, t, book, t.order_requests, run, "second")
    assert again.count() == 0
    assert again_rejected.filter("reason = 'already_exists'").count() >= orders.count()


def test_daily_refresh_equals_rebuild_and_rerun_changes_nothing(spark, small_dir, scratch):
    run = Run(spark, "test", root=os.path.join(scratch, "day"))
    job = DailyRefresh(spark, small_dir, run)
    after = job.apply(job.t.order_requests, "day-1")
    book = job.book
    rebuilt = build_store_state(stock_movements(job.t.receipts, book.lines.current(),
                                                book.headers.current()))
    assert spark_rows(after) == spark_rows(rebuilt.select(*after.columns))
    rerun = job.apply(job.t.order_requests, "day-1-again")
    assert spark_rows(rerun) == spark_rows(after)
    assert snapshots.finished_versions(spark, job.state_root).keys() == {0, 1, 2}


def test_snapshots_never_overwrite(spark, scratch):
    root = os.path.join(scratch, "snap")
    df = spark.range(3)
    snapshots.publish(df, root, 0)
    with pytest.raises(FileExistsError):
        snapshots.publish(df, root, 0)
    os.makedirs(os.path.join(root, "v00000001-deadbeef"))  # an attempt that never finished
    assert snapshots.latest_version(spark, root) == 0
    snapshots.publish(spark.range(5), root, 1)
    assert snapshots.latest_version(spark, root) == 1
    assert spark.read.parquet(snapshots.version_folder(spark, root, 0)).count() == 3


def test_rerun_after_crash_between_lines_and_headers(spark, small_dir, scratch):
    from stockflow.operators import orders as ord_ops
    t = Tables(spark, small_dir)
    run = Run(spark, "test", root=os.path.join(scratch, "crash"))
    book = OrderBook(spark, small_dir, run)
    verdicts = ord_ops.order_verdicts(t.order_requests, t.placed_orders, t.persons, t.goods)
    # The first attempt got as far as appending the batch's lines.
    book.lines.append(ord_ops.accepted_lines(t.order_requests, t.goods, verdicts), "day")
    orders, lines, _ = run_purchases(spark, t, book, t.order_requests, run, "day")
    assert orders.count() > 0
    appended = book.lines.current().join(lines.select("order_id").distinct(), "order_id")
    assert appended.count() == lines.count()
    assert appended.groupBy("order_id", "line_no").count().filter("count > 1").count() == 0


class Stop(Exception):
    """Stands for a run that ends before its work is done."""


def stopping(*_):
    raise Stop


def rebuilt_state(job):
    return build_store_state(stock_movements(job.t.receipts, job.book.lines.current(), job.book.headers.current()))


def halves(df, key):
    part = F.pmod(F.xxhash64(key), F.lit(2))
    return df.filter(part == 0), df.filter(part == 1)


def test_every_batch_is_stored_and_names_stand_for_their_rows(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    run = Run(spark, "test", root=os.path.join(scratch, "two"))
    book, persons = OrderBook(spark, small_dir, run), registry(spark, small_dir, run)
    placed = 0
    for name, part in zip("ab", halves(t.order_requests, "order_id")):
        placed += run_purchases(spark, t, book, part, run, name)[0].count()
    assert book.headers.current().count() == t.placed_orders.count() + placed
    added = [run_registration(spark, persons, part, run, name)[0]
             for name, part in zip("ab", halves(t.person_requests, "request_id"))]
    assert persons.current().count() == t.persons.count() + added[0].count() + added[1].count()
    assert added[0].join(added[1], "customer_id").count() == 0
    again, _ = run_registration(spark, persons, halves(t.person_requests, "request_id")[0], run, "a")
    assert spark_rows(again) == spark_rows(added[0])
    with pytest.raises(ReusedBatch):
        run_purchases(spark, t, book, t.order_requests, run, "a")
    with pytest.raises(ReusedBatch):
        run_registration(spark, persons, t.person_requests, run, "b")
    with pytest.raises(ReusedBatch):
        book.lines.append(t.order_lines, "a")


def test_interrupted_batch_keeps_its_prices(spark, small_dir, scratch, monkeypatch):
    t = Tables(spark, small_dir)
    run = Run(spark, "test", root=os.path.join(scratch, "prices"))
    book = OrderBook(spark, small_dir, run)
    with monkeypatch.context() as patch:
        patch.setattr(book.headers, "append", stopping)
        with pytest.raises(Stop):
            run_purchases(spark, t, book, t.order_requests, run, "day")
    t._read["goods"] = t.goods.withColumn("unit_price", (F.col("unit_price") * 2).cast("decimal(12,2)"))
    run_purchases(spark, t, book, t.order_requests, run, "day")
    new = book.headers.current().join(t.placed_orders, "order_id", "left_anti")
    totals = book.lines.current().groupBy("order_id").agg(F.sum("amount").alias("lines_total")).join(new, "order_id")
    assert totals.count() > 0 and totals.filter("lines_total <> total").count() == 0


def test_refresh_after_late_receipts_and_an_interrupted_batch_equals_rebuild(spark, small_dir, scratch, monkeypatch):
    run = Run(spark, "test", root=os.path.join(scratch, "lasting"))
    job = DailyRefresh(spark, small_dir, run)
    receipts = job.t.receipts
    early, late = halves(receipts, "receipt_id")
    first, second = halves(job.t.order_requests, "order_id")
    job.t._read["receipts"] = early
    job.refresh()
    with monkeypatch.context() as patch:
        patch.setattr(job, "refresh", stopping)
        with pytest.raises(Stop):
            job.apply(first, "first")
    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "publish", stopping)
        with pytest.raises(Stop):
            job.apply(first, "first")
    job = DailyRefresh(spark, small_dir, run)
    assert spark_rows(job.apply(second, "second")) == spark_rows(rebuilt_state(job))
    assert late.count() > 0
    after = spark_rows(job.apply(first, "first"))
    assert after == spark_rows(rebuilt_state(job))
    assert max(snapshots.finished_versions(spark, job.state_root)) == 1


def test_a_table_with_one_file_lacking_a_column_is_refused(spark, small_dir, scratch):
    folder = os.path.join(scratch, "receipts.parquet")
    receipts = Tables(spark, small_dir).receipts
    receipts.coalesce(1).write.parquet(folder)
    assert Tables(spark, scratch).receipts.count() == receipts.count()
    receipts.drop("quantity").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        Tables(spark, scratch).receipts
    with pytest.raises(SchemaMismatch):
        file_stream(spark, folder, "receipts")
