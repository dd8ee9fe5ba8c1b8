"""Per-product stock reports over the ledger.

A product's end-of-day balance is a step function of the day: it changes only
on days with a movement and carries over quiet days. Reports that need the
balance on every day of a period (averages, spells) integrate that step
function over the sparse daily rows, as ``balance * days until the next
change``, instead of materializing one row per product and calendar day. Every
window below is partitioned by product and sees at most one row per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of, month_of, negative_part
from stockflow.functions.frames import as_date, months_between_firsts
from stockflow.operators.ledger import is_receipt, is_sale
from stockflow.operators.store_state import balances_as_of


def _step_rows(movements: DataFrame, start: date, end: date,
               boundaries: DataFrame | None = None) -> DataFrame:
    """Per product, the days of ``[start, end]`` on which its balance may change,
    with the balance from that day on and the number of days it holds.

    Columns: ``product_id, day, net, out, balance, span``. ``span`` runs to the
    next row's day or to ``end``. Movements before ``start`` fold into an
    opening row on ``start``; products first moving after ``end`` are absent.
    ``boundaries`` (``product_id, day``) adds rows that cut spans, e.g. month
    starts.
    """
    flows = movements.filter(day_of("moved_at") <= F.lit(end)).select(
        "product_id", F.greatest(day_of("moved_at"), F.lit(start)).alias("day"),
        F.col("delta").alias("net"),
        F.when(day_of("moved_at") >= F.lit(start), negative_part("delta"))
         .otherwise(F.lit(0)).alias("out"))
    firsts = flows.groupBy("product_id").agg(F.min("day").alias("_first"))
    opening = firsts.select("product_id", F.lit(start).alias("day"),
                            F.lit(0).cast("bigint").alias("net"),
                            F.lit(0).cast("bigint").alias("out"))
    rows = flows.unionByName(opening)
    if boundaries is not None:
        rows = rows.unionByName(boundaries.select(
            "product_id", "day", F.lit(0).cast("bigint").alias("net"),
            F.lit(0).cast("bigint").alias("out")))
    daily = rows.groupBy("product_id", "day").agg(F.sum("net").alias("net"),
                                                  F.sum("out").alias("out"))
    w = Window.partitionBy("product_id").orderBy("day")
    after_end = F.lit(end + timedelta(days=1))
    return daily.select(
        "product_id", "day", "net", "out",
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .alias("balance"),
        F.datediff(F.coalesce(F.lead("day").over(w), after_end), F.col("day")).alias("span"))


def average_daily_inventory(movements: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Mean, lowest and highest end-of-day balance of each product over ``[start, end]``,
    quiet days included; 0 before the product's first movement."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    steps = _step_rows(movements, start, end)
    return steps.groupBy("product_id").agg(
        (F.sum(F.col("balance") * F.col("span")) / F.lit(float(days))).alias("avg_on_hand"),
        F.min("balance").alias("min_on_hand"),
        F.max("balance").alias("max_on_hand"))


def inventory_turnover_monthly(movements: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per month of ``[start, end]`` and product moving on or before the month's end:
    units sent out, mean end-of-day balance, and their ratio (null if the mean is 0 or less)."""
    start, end = as_date(start), as_date(end)
    firsts = movements.filter(day_of("moved_at") <= F.lit(end)) \
        .groupBy("product_id").agg(F.min(month_of("moved_at")).alias("_first_month"))
    month_starts = firsts.select("product_id", F.explode(months_between_firsts(
        F.greatest(F.col("_first_month"), F.lit(start.replace(day=1))),
        F.lit(end.replace(day=1)))).alias("day"))
    steps = _step_rows(movements, start, end, boundaries=month_starts)
    monthly = steps.groupBy("product_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("out").alias("units_out"),
        F.sum(F.col("balance") * F.col("span")).alias("_balance_days"),
        F.min("day").alias("_from"))
    eligible = monthly.join(firsts, "product_id") \
        .filter(F.col("month") >= F.col("_first_month"))
    days_in_month = F.dayofmonth(F.last_day("month"))
    avg = (F.col("_balance_days") / days_in_month.cast("double"))
    return eligible.select(
        "month", "product_id", F.col("units_out").cast("bigint").alias("units_out"),
        avg.alias("avg_on_hand"),
        F.when(avg > 0, F.col("units_out") / avg).alias("turnover"))


def stockout_spells(state: DataFrame, end: date | str) -> DataFrame:
    """Maximal runs of days, from each product's first movement to ``end``, on which
    its balance was 0 or below. A spell still open at ``end`` ends there."""
    end = as_date(end)
    w = Window.partitionBy("product_id").orderBy("day")
    rows = state.filter(F.col("day") <= F.lit(end)).select(
        "product_id", "day", "on_hand",
        F.date_sub(F.coalesce(F.lead("day").over(w), F.lit(end + timedelta(days=1))), 1)
         .alias("_last"),
        (F.col("on_hand") <= 0).alias("_out"))
    starts = rows.withColumn(
        "_starts", F.col("_out") & ~F.coalesce(F.lag("_out").over(w), F.lit(False)))
    runs = starts.withColumn("_run", F.sum(F.col("_starts").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spells = runs.filter("_out").groupBy("product_id", "_run").agg(
        F.min("day").alias("start_day"), F.max("_last").alias("end_day"),
        F.min("on_hand").alias("min_on_hand"))
    return spells.select("product_id", "start_day", "end_day",
                         (F.datediff("end_day", "start_day") + 1).cast("bigint").alias("days"),
                         "min_on_hand")


def month_end_stock(movements: DataFrame, goods: DataFrame, first_month_end: date | str,
                    last_month_end: date | str) -> DataFrame:
    """Balance and value of each product at every month end of the range, for
    products that moved on or before that month end."""
    first, last = as_date(first_month_end).replace(day=1), as_date(last_month_end).replace(day=1)
    monthly = movements.filter(month_of("moved_at") <= F.lit(last)) \
        .groupBy("product_id", month_of("moved_at").alias("month")) \
        .agg(F.sum("delta").alias("net"))
    firsts = monthly.groupBy("product_id").agg(F.min("month").alias("_first"))
    grid = firsts.select("product_id", F.explode(
        months_between_firsts(F.col("_first"), F.lit(last))).alias("month"))
    merged = grid.join(monthly, ["product_id", "month"], "left")
    w = Window.partitionBy("product_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = merged.select("product_id", "month",
                             F.sum(F.coalesce("net", F.lit(0))).over(w).alias("on_hand")) \
        .filter(F.col("month") >= F.lit(first))
    priced = balances.join(goods.select("product_id", "unit_price"), "product_id", "left")
    return priced.select(F.last_day("month").alias("month_end"), "product_id", "on_hand",
                         (F.col("on_hand") * F.col("unit_price")).alias("stock_value"))


def inventory_valuation(movements: DataFrame, goods: DataFrame, day: date | str) -> DataFrame:
    """Per catalog category: products in stock on ``day``, their units, value and litres."""
    stock = balances_as_of(movements, as_date(day)).filter(F.col("on_hand") > 0) \
        .join(goods.select("product_id", "category", "unit_price", "unit_volume"), "product_id")
    return stock.groupBy("category").agg(
        F.count(F.lit(1)).alias("products_in_stock"),
        F.sum("on_hand").alias("units"),
        F.sum(F.col("on_hand") * F.col("unit_price")).alias("stock_value"),
        F.sum(F.col("on_hand") * F.col("unit_volume")).alias("volume"))


def _recent_outflow(movements: DataFrame, as_of: date, window_days: int) -> DataFrame:
    """Balance on ``as_of`` and units sent out in the ``window_days`` ending on it."""
    first = as_of - timedelta(days=window_days - 1)
    d = day_of("moved_at")
    return movements.filter(d <= F.lit(as_of)).groupBy("product_id").agg(
        F.sum("delta").alias("on_hand"),
        F.sum(F.when(d >= F.lit(first), negative_part("delta")).otherwise(F.lit(0)))
         .alias("_out"))


def days_of_cover(movements: DataFrame, as_of: date | str, window_days: int = 28) -> DataFrame:
    """How many days each product's stock lasts at its recent daily outflow."""
    flows = _recent_outflow(movements, as_date(as_of), window_days)
    rate = F.col("_out") / F.lit(float(window_days))
    return flows.select("product_id", "on_hand", rate.alias("avg_daily_out"),
                        F.when(F.col("_out") > 0, F.col("on_hand") / rate).alias("days_of_cover"))


def reorder_alerts(movements: DataFrame, as_of: date | str, lead_days: int = 14,
                   window_days: int = 28) -> DataFrame:
    """Products with recent demand whose stock is below what the lead time consumes."""
    flows = _recent_outflow(movements, as_date(as_of), window_days)
    point = F.lit(float(lead_days)) * F.col("_out") / F.lit(float(window_days))
    return flows.filter(F.col("_out") > 0).select(
        "product_id", "on_hand", point.alias("reorder_point")) \
        .filter(F.col("on_hand") < F.col("reorder_point")) \
        .withColumn("shortfall", F.col("reorder_point") - F.col("on_hand"))


def dead_stock(movements: DataFrame, goods: DataFrame, as_of: date | str,
               window_days: int = 90) -> DataFrame:
    """Products with stock on hand and no sale in the trailing window."""
    as_of = as_date(as_of)
    first = as_of - timedelta(days=window_days - 1)
    d = day_of("moved_at")
    per_product = movements.filter(d <= F.lit(as_of)).groupBy("product_id").agg(
        F.sum("delta").alias("on_hand"),
        F.max(F.when(is_sale(), d)).alias("last_sale_day"))
    idle = per_product.filter((F.col("on_hand") > 0) &
                              (F.col("last_sale_day").isNull() | (F.col("last_sale_day") < F.lit(first))))
    return idle.join(goods.select("product_id", "unit_volume"), "product_id", "left").select(
        "product_id", "on_hand", "last_sale_day",
        (F.col("on_hand") * F.col("unit_volume")).alias("stock_volume"))


def oversold_products(state: DataFrame) -> DataFrame:
    """Products whose book balance went below zero on some state row."""
    neg = F.col("on_hand") < 0
    per_product = state.groupBy("product_id").agg(
        F.min(F.when(neg, F.col("day"))).alias("first_negative_day"),
        F.min("on_hand").alias("min_on_hand"),
        F.count(F.when(neg, F.lit(1))).alias("negative_days"))
    return per_product.filter(F.col("negative_days") > 0)


def receipts_vs_sales_monthly(movements: DataFrame) -> DataFrame:
    """Units and distinct products received and sold per calendar month."""
    r, s = is_receipt(), is_sale()
    monthly = movements.groupBy(month_of("moved_at").alias("month")).agg(
        F.sum(F.when(r, F.col("delta")).otherwise(F.lit(0))).alias("units_received"),
        F.sum(F.when(s, -F.col("delta")).otherwise(F.lit(0))).alias("units_sold"),
        F.count_distinct(F.when(r, F.col("product_id"))).alias("products_received"),
        F.count_distinct(F.when(s, F.col("product_id"))).alias("products_sold"))
    return monthly.select("month", "units_received", "units_sold",
                          (F.col("units_received") - F.col("units_sold")).alias("net"),
                          "products_received", "products_sold")


def stock_versions(movements: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """What was known of each month-end stock figure, and when: ``product_id, month_end, known_on, on_hand``.

    ``movements`` tells when each was known, as :func:`~stockflow.operators.ledger.dated_movements` does. A product
    has a figure for every month end from its first movement on. The first version is what was
    known on the month end itself; a later one is dated the day on which movements that became known
    late changed the figure.

    What was known in time is added up once a month. Only late movements are looked at
    for each month end that they changed, so the work follows the ledger and not its square.
    """
    first, last = as_date(first), as_date(last)
    month = lambda day: F.greatest(F.trunc(day, "month"), F.lit(first.replace(day=1)))
    in_time = movements.select("product_id", month(F.greatest("moved_on", "known_on")).alias("month"), "delta")
    months = movements.groupBy("product_id").agg(F.min("moved_on").alias("start")).select(
        "product_id", F.explode(months_between_firsts(month(F.col("start")), F.lit(last.replace(day=1)))).alias("month"),
        F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("listed"))
    monthly = in_time.withColumn("listed", F.lit(False)).unionByName(months).groupBy("product_id", "month").agg(
        F.sum("delta").alias("delta"), F.max("listed").alias("listed"))
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.select("product_id", F.last_day("month").alias("month_end"), F.last_day("month").alias("known_on"),
                           F.sum("delta").over(so_far).alias("change"), "listed").filter("listed").drop("listed")

    # The last month end before the movement was known; none if it was known within its month.
    before = F.add_months(F.trunc("known_on", "month"), -1)
    late = movements.filter(F.col("known_on") > F.last_day("moved_on")).select(
        "product_id", "known_on", "delta",
        F.explode(months_between_firsts(month(F.col("moved_on")), F.least(before, F.lit(last.replace(day=1))))).alias("month"))
    changes = late.groupBy("product_id", F.last_day("month").alias("month_end"), "known_on") \
        .agg(F.sum("delta").alias("change")).filter("change <> 0")
    versions = Window.partitionBy("product_id", "month_end").orderBy("known_on") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.unionByName(changes).select("product_id", "month_end", "known_on",
                                             F.sum("change").over(versions).alias("on_hand"))
