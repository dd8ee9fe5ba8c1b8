"""Ordered scans (running sums, carry-forward, previous row) that stay balanced
when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; a hot product or client then serializes the whole job. Here the rows are
range-partitioned on ``(key, order)``, which cuts a hot key into several
slices. Each slice is scanned locally by a window partitioned by
``(key, slice)``, and the per-slice summaries (one row per key and slice, so at
most ``keys + slices`` rows) are scanned across slices and joined back. The
result equals the plain window over the whole key.

The slice of each row is fixed once: the range partitioner picks its bounds
from a sample whose rows depend on the order in which shuffle blocks arrive,
so two evaluations of the same plan may cut different slices. The sliced rows
are therefore written as a reliable checkpoint in the session's shared
folder, and the local scans and the per-slice summaries both read that one
copy (which also survives the loss of an executor).

The order columns must form a total order within each key (add a unique
tie-breaker), or the result is not deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import shared_dir

_SLICE = "_scan_slice"
_ROW = "_scan_row"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_scan(df: DataFrame, partition_cols: Sequence[str],
                 order_cols: Sequence[Column | str], *,
                 sums: Mapping[str, Column | str] | None = None,
                 carries: Mapping[str, Column | str] | None = None,
                 previous: Mapping[str, Column | str] | None = None,
                 slices: int | None = None) -> DataFrame:
    """Add scan columns to ``df``, computed per ``partition_cols`` in ``order_cols`` order.

    * ``sums``: ``{out: expr}``, the running sum of ``expr`` through the row.
    * ``carries``: ``{out: expr}``, the last non-null ``expr`` through the row.
    * ``previous``: ``{out: expr}``, ``expr`` of the preceding row (null on the first).
    """
    sums, carries, previous = dict(sums or {}), dict(carries or {}), dict(previous or {})
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_as_col(c) for c in order_cols]
    keys = [F.col(c) for c in partition_cols]
    part = [*partition_cols, _SLICE]

    shared_dir(spark)
    ranged = df.repartitionByRange(n, *keys, *order) \
        .withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)
    w_ord = Window.partitionBy(*part).orderBy(*order)
    w_run = w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = w_ord.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    local = ranged
    for out, c in sums.items():
        local = (local.withColumn(f"_l_{out}", F.sum(_as_col(c)).over(w_run))
                 .withColumn(f"_t_{out}", F.sum(_as_col(c)).over(w_all)))
    for out, c in carries.items():
        local = (local.withColumn(f"_l_{out}", F.last(_as_col(c), ignorenulls=True).over(w_run))
                 .withColumn(f"_t_{out}", F.last(_as_col(c), ignorenulls=True).over(w_all)))
    if previous:
        local = local.withColumn(_ROW, F.row_number().over(w_ord))
        for out, c in previous.items():
            local = (local.withColumn(f"_l_{out}", F.lag(_as_col(c)).over(w_ord))
                     .withColumn(f"_t_{out}", F.last(_as_col(c)).over(w_all)))

    outs = [*sums, *carries, *previous]
    per_slice = local.groupBy(*part).agg(*[F.first(f"_t_{o}").alias(f"_t_{o}") for o in outs])
    w_before = (Window.partitionBy(*partition_cols).orderBy(_SLICE)
                .rowsBetween(Window.unboundedPreceding, -1))
    w_slices = Window.partitionBy(*partition_cols).orderBy(_SLICE)
    offsets = per_slice.select(
        *part,
        *[F.coalesce(F.sum(f"_t_{o}").over(w_before), F.lit(0)).alias(f"_o_{o}") for o in sums],
        *[F.last(f"_t_{o}", ignorenulls=True).over(w_before).alias(f"_o_{o}") for o in carries],
        *[F.lag(f"_t_{o}").over(w_slices).alias(f"_o_{o}") for o in previous],
    )

    joined = local.join(offsets, part)
    results = (
        [(F.col(f"_l_{o}") + F.col(f"_o_{o}")).alias(o) for o in sums]
        + [F.coalesce(F.col(f"_l_{o}"), F.col(f"_o_{o}")).alias(o) for o in carries]
        + [F.when(F.col(_ROW) == 1, F.col(f"_o_{o}")).otherwise(F.col(f"_l_{o}")).alias(o)
           for o in previous]
    )
    return joined.select(*df.columns, *results)


def running_sum(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column | str],
                value: Column | str, out: str, slices: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per key, balanced for hot keys."""
    return ordered_scan(df, partition_cols, order_cols, sums={out: value}, slices=slices)
