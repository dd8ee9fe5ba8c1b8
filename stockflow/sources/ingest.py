"""Ingestion of raw feeds into clean tables, with bad rows set aside.

Both feeds may deliver a record more than once, as exact copies; each record
is kept once, by its id. A record that cannot be used goes to quarantine with
the first reason that applies; all others pass with their values unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import is_known_kind, normalized_kind
from stockflow.operators.ledger import receipt_problem, unique_receipts
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import load_table

MISSING_PRODUCT = "missing_product"
BAD_QUANTITY = "bad_quantity"
MISSING_DELTA = "missing_delta"
UNKNOWN_KIND = "unknown_kind"


def split_receipts(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` receipts, each receipt_id once."""
    tagged = unique_receipts(receipts).withColumn("reason", receipt_problem(receipts))
    columns = [f.name for f in SCHEMAS["receipts"].fields]
    return (tagged.filter(F.col("reason").isNull()).select(*columns),
            tagged.filter(F.col("reason").isNotNull()).select(*columns, "reason"))


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once: rows sharing an event_id are exact copies.

    Copies are few, so looking for them in each input file first would only sort the whole file.
    """
    return events.repartition("event_id").dropDuplicates(["event_id"])


def event_problem() -> F.Column:
    """First reason an event (with normalized kind) is unusable, or null."""
    return (F.when(F.col("product_id").isNull(), F.lit(MISSING_PRODUCT))
            .when(F.col("delta").isNull(), F.lit(MISSING_DELTA))
            .when(~is_known_kind(F.col("kind")), F.lit(UNKNOWN_KIND)))


def normalize_events(events: DataFrame) -> DataFrame:
    """Events with their kind trimmed and lower-cased, tagged with a problem reason."""
    return events.withColumn("kind", normalized_kind("kind")).withColumn("reason", event_problem())


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` floor events, each event_id once, kinds normalized.

    A delta whose sign disagrees with its kind is kept as given.
    """
    tagged = normalize_events(unique_events(events))
    columns = [f.name for f in SCHEMAS["stock_events"].fields]
    return (tagged.filter(F.col("reason").isNull()).select(*columns),
            tagged.filter(F.col("reason").isNotNull()).select(*columns, "reason"))


def good_events(events: DataFrame) -> DataFrame:
    """The clean floor events: unique, kind normalized, usable."""
    return split_events(events)[0]


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    return load_table(spark, path, "receipts")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return load_table(spark, path, "stock_events")
