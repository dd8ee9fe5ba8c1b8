"""One warehouse that lasts: each day's run goes on where the run before it ended.

A run takes in the day's sign-ups, purchase requests and receipts. All rows that it adds to the
warehouse's tables, and all refusals with their reasons, are written together in one folder.
Then the saved StoreState is refreshed with the day's movements, back-dated ones included. This
last write records the day: rows of a day without it aren't part of the warehouse. A run
that broke off is finished as it was decided, and one that was recorded isn't repeated.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of, ntz_literal
from stockflow.operators import customers as cust
from stockflow.operators import orders as ord_ops
from stockflow.operators.ledger import receipt_movements, sale_movements, stock_movements, unique_receipts
from stockflow.operators.store_state import build_store_state, update_store_state
from stockflow.plans.common import Run, Tables
from stockflow.sources import snapshots
from stockflow.sources.changes import ChangeTable
from stockflow.sources.schemas import SCHEMAS

#: Tables that grow from day to day.
GROWING = ("persons", "placed_orders", "order_lines", "receipts")
#: What a run writes: decided sign-ups, decided orders with their lines, and receipts. Every row fills one.
_TAKEN_IN = """
sign_ups struct<request_id: bigint, outcome: string, customer_id: bigint, name: string, phone: string,
                requested_at: timestamp_ntz>,
orders struct<order_id: bigint, outcome: string, customer_id: bigint, ordered_at: timestamp_ntz, total: decimal(18,2),
              lines: array<struct<line_no: int, product_id: bigint, quantity: bigint, amount: decimal(18,2)>>>,
receipts struct<receipt_id: string, product_id: bigint, quantity: bigint, received_at: timestamp_ntz,
                supplier: string, dock: string, loaded_at: timestamp_ntz>,
run_day date"""
#: The rows of each table within them.
_ROWS = {
    "persons": ("sign_ups.outcome = 'added'", ["sign_ups.customer_id", "sign_ups.name", "sign_ups.phone",
                                               "CAST(NULL AS STRING) AS email", "sign_ups.requested_at AS registered_at"]),
    "placed_orders": ("orders.outcome = 'accepted'",
                      ["orders.order_id", "orders.customer_id", "orders.ordered_at", "orders.total"]),
    "order_lines": ("orders.outcome = 'accepted'", ["orders.order_id", "inline(orders.lines)"]),
    "receipts": ("receipts IS NOT NULL", ["receipts.*"]),
    "refused_sign_ups": ("sign_ups.outcome <> 'added'", ["sign_ups.request_id", "sign_ups.outcome AS reason"]),
    "refused_orders": ("orders.outcome <> 'accepted'", ["orders.order_id", "orders.outcome AS reason"]),
}
_OPENING = 0


class LastingWarehouse:
    """The warehouse in the folder ``root``.

    ``opening`` has the tables that it opened with: those of ``GROWING``, and ``goods``. They are read
    where they are and must be the same in every run; the folder holds what came later. Only one
    process at a time may run days.
    """

    def __init__(self, spark: SparkSession, root: str, opening: dict[str, DataFrame]):
        self.spark, self.opening = spark, opening
        self.taken_root, self.waiting_root = f"{root}/taken_in", f"{root}/lines_without_order"
        self.taken = snapshots.finished_versions(spark, self.taken_root)
        self.state = ChangeTable(spark, f"{root}/store_state", SCHEMAS["store_state"], "product_id")
        if not self.state.done(_OPENING):
            # An order placed later may bring the missing header of such lines.
            if not snapshots.is_finished(spark, self.waiting_root, _OPENING):
                snapshots.publish(opening["order_lines"].join(opening["placed_orders"], "order_id", "left_anti"),
                                  self.waiting_root, _OPENING)
            self.state.publish(build_store_state(self.ledger()), _OPENING)
        self.waiting_lines = snapshots.read_latest(spark, self.waiting_root, "order_lines")

    def days(self) -> list[date]:
        """Recorded days, in order."""
        return [date.fromordinal(version) for version in self.state.versions() if version != _OPENING]

    def taken_in(self) -> DataFrame:
        """All that recorded runs decided and received, by ``run_day``."""
        return self._read(*self._folders())

    def _folders(self, below: int = _OPENING) -> list[str]:
        """Where the rows of recorded runs are, and of all runs before ``below``."""
        return [folder for version, folder in self.taken.items() if version < below or self.state.done(version)]

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(_TAKEN_IN).parquet(*folders) if folders else self.spark.createDataFrame([], _TAKEN_IN)

    def table(self, name: str) -> DataFrame:
        """A growing table as the last run left it, or ``refused_sign_ups`` or ``refused_orders``."""
        return self._table(name, self.taken_in() if self._folders() else None)

    def _table(self, name: str, taken_in: DataFrame | None) -> DataFrame:
        rows = None if taken_in is None else _rows(taken_in, name)
        opening = self.opening.get(name)
        return opening.union(rows) if opening is not None and rows is not None else rows if opening is None else opening

    def ledger(self) -> DataFrame:
        """The ledger of all that is in the warehouse's tables."""
        return stock_movements(self.table("receipts"), self.table("order_lines"), self.table("placed_orders"))

    def run(self, day: date, sign_ups: DataFrame | None = None, purchases: DataFrame | None = None,
            receipts: DataFrame | None = None) -> None:
        """Take in one day's rows, all decided against the warehouse as the last run left it.

        Days must come in order. A recorded day is left as it is, whatever rows are passed.
        """
        news = {"sign_ups": sign_ups, "purchases": purchases, "receipts": receipts}
        self.run_all([(day, {name: rows for name, rows in news.items() if rows is not None})])

    def run_all(self, days: Iterable[tuple[date, dict[str, DataFrame]]]) -> None:
        """Run one day after the other, each with its rows by the names that :meth:`run` has for them.

        While a day is recorded, the next is decided already, against all that the days before took in.
        """
        record, recording = inheritable_thread_target(self.spark)(self._record_until), None
        with ThreadPoolExecutor(1) as recorder:
            for day, news in days:
                version = day.toordinal()
                if self.state.done(version):
                    continue
                if version not in self.taken:
                    last = max({*self.taken, *self.state.versions()})
                    if version < last:
                        raise ValueError(f"{day} comes before {date.fromordinal(last)}, which has been run already")
                    decided = self._decide(version, **news).withColumn("run_day", F.lit(day))
                    self.taken[version] = snapshots.publish(decided, self.taken_root, version)
                if recording:
                    recording.result()
                recording = recorder.submit(record, version)
            if recording:
                recording.result()

    def _decide(self, version: int, sign_ups: DataFrame | None = None, purchases: DataFrame | None = None,
                receipts: DataFrame | None = None) -> DataFrame:
        folders, found = self._folders(version), []
        earlier = self._read(*folders) if folders else None
        if sign_ups is not None:
            outcomes = cust.numbered_outcomes(self._table("persons", earlier), sign_ups)
            found.append(outcomes.selectExpr("struct(request_id, outcome, customer_id, name, phone, requested_at) AS sign_ups"))
        if purchases is not None:
            goods = self.opening["goods"]
            verdicts = ord_ops.order_verdicts(purchases, self._table("placed_orders", earlier),
                                              self._table("persons", earlier), goods)
            lines = ord_ops.priced_requests(purchases, goods).groupBy("order_id").agg(F.expr(
                "collect_list(struct(line_no, product_id, quantity, CAST(quantity * unit_price AS DECIMAL(18, 2)) AS amount)) AS lines"))
            found.append(verdicts.join(lines, "order_id").selectExpr(
                "struct(order_id, outcome, customer_id, ordered_at, total, lines) AS orders"))
        if receipts is not None:
            new = unique_receipts(receipts).join(self._table("receipts", earlier).select("receipt_id"), "receipt_id", "left_anti")
            found.append(new.select(F.struct(*SCHEMAS["receipts"].names).alias("receipts")))
        if not found:
            return self._read().drop("run_day")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)

    def _record_until(self, version: int) -> None:
        """Record all runs up to ``version`` that aren't yet, in order."""
        for taken in sorted(self.taken):
            if taken <= version and not self.state.done(taken):
                self._record(taken)

    def _record(self, version: int) -> None:
        """Refresh the state with what a run took in, which records its day."""
        movements = self._movements(self._read(self.taken[version]))
        touched = self.state.read(keys=movements.select("product_id").distinct())
        self.state.publish(update_store_state(touched, movements), version)

    def _movements(self, taken_in: DataFrame) -> DataFrame:
        lines = _rows(taken_in, "order_lines").unionByName(self.waiting_lines)
        return receipt_movements(_rows(taken_in, "receipts")).unionByName(
            sale_movements(lines, _rows(taken_in, "placed_orders")))

    def report(self) -> DataFrame:
        """What each recorded day brought, and the units in the warehouse's ledger after it."""
        taken_in = self.taken_in()
        good = "receipts.product_id IS NOT NULL AND receipts.quantity > 0"
        counts = taken_in.groupBy(F.col("run_day").alias("day")).agg(
            *(F.count_if(F.expr(_ROWS[name][0])).alias(count) for name, count in (
                ("persons", "clients_added"), ("placed_orders", "orders_accepted"), ("refused_orders", "orders_rejected"))),
            F.count_if(F.expr(good)).alias("receipts_added"),
            F.sum(F.expr(f"CASE WHEN {good} THEN receipts.quantity WHEN orders.outcome = 'accepted' "
                         "THEN -aggregate(orders.lines.quantity, 0L, (a, b) -> a + b) END")).alias("units"))
        # Lines that waited for an order move stock on the day of that order.
        headers = taken_in.filter("orders.outcome = 'accepted'").select(F.col("run_day").alias("day"), "orders.order_id")
        waited = self.waiting_lines.join(headers, "order_id").groupBy("day").agg(F.sum(-F.col("quantity")).alias("waited"))
        opening = opening_units(self.state)
        days = self.spark.createDataFrame([(d,) for d in self.days()], "day date")
        # One row for each day goes into this window.
        so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        changed = F.coalesce("units", F.lit(0)) + F.coalesce("waited", F.lit(0))
        return days.join(counts, "day", "left").join(waited, "day", "left").select(
            "day", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("clients_added", "orders_accepted", "orders_rejected", "receipts_added")),
            (F.lit(opening) + F.sum(changed).over(so_far)).alias("units_on_hand"))


def _rows(taken_in: DataFrame, name: str) -> DataFrame:
    which, columns = _ROWS[name]
    return taken_in.filter(which).selectExpr(*columns)


def opening_units(state: ChangeTable) -> int:
    """Units that the warehouse opened with."""
    return int(state.read(_OPENING + 1).agg(F.sum(F.col("qty_in") - F.col("qty_out"))).first()[0] or 0)


def _on(column: str, day: date) -> Column:
    """Whether a time lies on ``day``, as a range that Parquet's statistics can answer."""
    first = datetime.combine(day, time())
    return (F.col(column) >= ntz_literal(first)) & (F.col(column) < ntz_literal(first + timedelta(days=1)))


def run_lasting_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run a warehouse from its first day with a request to the last with any news; one row for each day.

    It opens with the given clients, goods and orders, and with the receipts loaded before that first day.
    With the ``root`` of an earlier call, recorded days are kept and the others run.
    """
    t = Tables(spark, data_dir)
    sources = {"sign_ups": (t.person_requests, "requested_at"), "purchases": (t.order_requests, "submitted_at"),
               "receipts": (t.receipts, "loaded_at")}
    dates = {name: {row[0] for row in df.select(day_of(at)).distinct().collect()} for name, (df, at) in sources.items()}
    first = min(dates["sign_ups"] | dates["purchases"], default=date.max)
    before = F.col("loaded_at") < ntz_literal(datetime.combine(first, time()))
    opening = {name: t.read(name) for name in (*GROWING, "goods")} | {"receipts": t.receipts.filter(before)}
    warehouse = LastingWarehouse(spark, Run(spark, "lasting-warehouse", root).root, opening)
    warehouse.run_all((day, {name: df.filter(_on(at, day)) for name, (df, at) in sources.items() if day in dates[name]})
                      for day in sorted(set().union(*dates.values())) if day >= first)
    return warehouse.report()


# Sign-ups and orders are decided by date here: the first date on which a name or an order
# passes all other checks is the one on which it is accepted.
RUN_LASTING_WAREHOUSE_SQL = """
WITH clients AS (
    SELECT trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS name, MIN(CAST(requested_at AS DATE)) AS day
    FROM person_requests GROUP BY 1
    HAVING name <> '' AND name NOT IN (SELECT trim(name, ' ' || chr(9) || chr(13) || chr(10)) FROM persons)),
requests AS (SELECT r.*, CAST(submitted_at AS DATE) AS day, g.product_id IS NULL AS unknown_product
             FROM order_requests r LEFT JOIN goods g ON g.product_id = r.product_id),
repeated AS (SELECT DISTINCT order_id, day FROM requests GROUP BY order_id, day, line_no HAVING COUNT(*) > 1),
checked AS (
    SELECT order_id, day, order_id NOT IN (SELECT order_id FROM placed_orders)
           AND (order_id, day) NOT IN (SELECT (order_id, day) FROM repeated)
           AND COUNT(customer_id) = COUNT(*) AND COUNT(product_id) = COUNT(*) AND COUNT(quantity) = COUNT(*)
           AND COUNT(ordered_at) = COUNT(*) AND MIN(customer_id) = MAX(customer_id) AND MIN(ordered_at) = MAX(ordered_at)
           AND MIN(quantity) > 0 AND MIN(customer_id) IN (SELECT customer_id FROM persons) AND NOT bool_or(unknown_product) AS good
    FROM requests GROUP BY order_id, day),
accepted AS (SELECT order_id, MIN(day) AS day FROM checked WHERE good GROUP BY order_id),
first_day AS (SELECT MIN(day) AS first FROM (SELECT CAST(requested_at AS DATE) AS day FROM person_requests
                                             UNION ALL SELECT day FROM requests)),
arrived AS (SELECT DISTINCT * FROM receipts WHERE product_id IS NOT NULL AND quantity > 0),
news AS (
    SELECT CAST(requested_at AS DATE) AS day, 0 AS c, 0 AS a, 0 AS r, 0 AS n, 0 AS units FROM person_requests
    UNION ALL SELECT day, 1, 0, 0, 0, 0 FROM clients
    UNION ALL SELECT c.day, 0, CASE WHEN a.day IS NULL THEN 0 ELSE 1 END, CASE WHEN a.day IS NULL THEN 1 ELSE 0 END, 0, 0
              FROM checked c LEFT JOIN accepted a ON a.order_id = c.order_id AND a.day = c.day
    UNION ALL SELECT a.day, 0, 0, 0, 0, -r.quantity FROM accepted a JOIN requests r ON r.order_id = a.order_id AND r.day = a.day
    UNION ALL SELECT a.day, 0, 0, 0, 0, -l.quantity FROM accepted a JOIN order_lines l ON l.order_id = a.order_id
    UNION ALL SELECT CAST(loaded_at AS DATE), 0, 0, 0, 0, 0 FROM receipts
    UNION ALL SELECT CAST(loaded_at AS DATE), 0, 0, 0, 1, quantity FROM arrived
    UNION ALL SELECT DATE '0001-01-01', 0, 0, 0, 0, -l.quantity FROM order_lines l JOIN placed_orders p ON p.order_id = l.order_id)
SELECT * FROM (
    SELECT day, CAST(SUM(c) AS BIGINT) AS clients_added, CAST(SUM(a) AS BIGINT) AS orders_accepted,
           CAST(SUM(r) AS BIGINT) AS orders_rejected, CAST(SUM(n) AS BIGINT) AS receipts_added,
           CAST(SUM(SUM(units)) OVER (ORDER BY day) AS BIGINT) AS units_on_hand
    FROM news GROUP BY day)
WHERE day >= (SELECT first FROM first_day)"""
