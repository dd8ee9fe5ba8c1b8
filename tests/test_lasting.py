"""A warehouse run day by day over small tables; all clients, orders and receipts are made up for the test."""

import os
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from helpers import assert_same, spark_rows
from stockflow.operators.store_state import build_store_state
from stockflow.plans import lasting
from stockflow.sources import snapshots
from stockflow.sources.schemas import SCHEMAS

AT = lambda day, hour=9, month=6: datetime(2026, month, day, hour)

TABLES = {
    "persons": [(10, "Ann Lee", None, None, AT(1, month=1))],
    "goods": [(1, "A", "a", "tools", 2, 3, AT(1, month=1)), (2, "B", "b", "toys", 5, 1, AT(1, month=1))],
    "placed_orders": [(100, 10, AT(2, month=1), 4)],
    # Order 900 has no header yet; the request of the 3rd brings it.
    "order_lines": [(100, 1, 1, 2, 4), (900, 7, 2, 3, 15)],
    "person_requests": [(1, " Bo Li ", None, "web", AT(1)), (2, "Ann Lee", None, "web", AT(1)), (3, "Cy Oz", "7", "web", AT(3)),
                        (4, "Bo Li", None, "web", AT(3)), (5, "Cy Oz", None, "web", AT(3)), (6, None, None, "web", AT(3))],
    "order_requests": [(101, 1, 10, 1, 1, AT(1), AT(1)), (102, 1, 99, 1, 1, AT(1), AT(1)),
                       (102, 1, 10, 2, 4, AT(1), AT(3)), (101, 1, 10, 1, 1, AT(1), AT(3)), (900, 1, 10, 1, 1, AT(3), AT(3)),
                       # The first new client gets id 11 on the 1st and can buy from the next run on.
                       (103, 1, 11, 1, 2, AT(4), AT(4))],
    "receipts": [("r1", 1, 50, AT(1, month=1), "s", "d", AT(1, month=1)), ("r2", 2, 20, AT(2, month=2), "s", "d", AT(3)),
                 ("r2", 2, 20, AT(2, month=2), "s", "d", AT(3)), ("r3", None, 5, AT(3), "s", "d", AT(3)), ("r4", 1, 0, AT(5), "s", "d", AT(5))],
}
#: day, clients added, orders accepted and rejected, receipts added, units on hand
WANT = [(date(2026, 6, 1), 1, 1, 1, 0, 50 - 2 - 1), (date(2026, 6, 3), 1, 2, 1, 1, 47 - 4 - 1 - 3 + 20),
        (date(2026, 6, 4), 0, 1, 0, 0, 59 - 2), (date(2026, 6, 5), 0, 0, 0, 0, 57)]


def write(df, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def data(spark, scratch):
    for name, rows in TABLES.items():
        names = SCHEMAS[name].names
        df = spark.createDataFrame([[None if v is None else str(v) for v in row] for row in rows], ", ".join(f"{n} string" for n in names))
        write(df.select([df[f.name].cast(f.dataType) for f in SCHEMAS[name]]), scratch, name)
    return scratch


def warehouse(spark, data, root):
    opening = {n: spark.read.parquet(os.path.join(data, f"{n}.parquet")) for n in (*lasting.GROWING, "goods")}
    opening["receipts"] = opening["receipts"].where("loaded_at < timestamp_ntz'2026-06-01'")
    return lasting.LastingWarehouse(spark, root, opening)


def test_a_run_that_breaks_off_is_finished_by_the_next_call(spark, data, scratch, monkeypatch):
    root, publish, calls = os.path.join(scratch, "warehouse"), lasting.ChangeTable.publish, []

    def stopped(table, rows, version):
        calls.append(version)
        if len(calls) == 3:  # the opening, the 1st, and in the middle of the 3rd
            raise KeyboardInterrupt
        publish(table, rows, version)

    monkeypatch.setattr(lasting.ChangeTable, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        lasting.run_lasting_warehouse(spark, data, root)
    monkeypatch.undo()

    half = warehouse(spark, data, root)
    assert half.days() == [date(2026, 6, 1)]
    assert half.table("persons").count() == 2 and half.table("receipts").count() == 1
    assert sorted(map(tuple, half.report().collect())) == WANT[:1]

    assert sorted(map(tuple, lasting.run_lasting_warehouse(spark, data, root).collect())) == WANT
    after = warehouse(spark, data, root)
    assert spark_rows(after.state.read()) == spark_rows(build_store_state(after.ledger()).select(*after.state.columns))
    assert sorted(map(tuple, after.table("refused_orders").collect())) == [(101, "already_exists"), (102, "unknown_customer")]
    assert sorted(map(tuple, after.table("refused_sign_ups").collect())) == [
        (2, "already_exists"), (4, "already_exists"), (5, "duplicate_request"), (6, "invalid_name")]

    # A recorded day stays as it is, and no earlier one can be put in.
    files = sorted(os.listdir(after.taken_root))
    after.run(date(2026, 6, 3), receipts=after.opening["receipts"])
    with pytest.raises(ValueError):
        after.run(date(2026, 6, 2), receipts=after.opening["receipts"])
    assert sorted(os.listdir(after.taken_root)) == files


def test_the_next_day_is_decided_while_one_is_recorded(spark, data, scratch, monkeypatch):
    root, publish, decided = os.path.join(scratch, "warehouse"), lasting.ChangeTable.publish, []
    first, second = (date(2026, 6, day).toordinal() for day in (1, 3))

    def waiting(table, rows, version):
        until = time.monotonic() + 60
        while version == first and not decided and time.monotonic() < until:
            decided.extend([second] * snapshots.is_finished(spark, f"{root}/taken_in", second))
            time.sleep(0.05)
        publish(table, rows, version)

    monkeypatch.setattr(lasting.ChangeTable, "publish", waiting)
    assert sorted(map(tuple, lasting.run_lasting_warehouse(spark, data, root).collect())) == WANT
    assert decided == [second]


def test_without_requests_there_is_no_first_day(spark, data):
    for name in ("person_requests", "order_requests"):
        write(spark.createDataFrame([], SCHEMAS[name]), data, name)
    assert lasting.run_lasting_warehouse(spark, data).collect() == []


def test_equal_to_deciding_all_days_at_once(spark, data):
    # The SQL knows only the first clients, so the purchase by a new one is left out.
    write(spark.read.parquet(os.path.join(data, "order_requests.parquet")).where("order_id <> 103"), data, "order_requests")
    assert_same(lasting.run_lasting_warehouse(spark, data), data, lasting.RUN_LASTING_WAREHOUSE_SQL)
