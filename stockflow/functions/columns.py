"""Column expressions shared by the operators."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockflow.sources.schemas import EVENT_KINDS

# Characters removed from both ends of a typed name: space, tab, CR and LF.
NAME_TRIM_CHARS = " \t\r\n"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trimmed_name(c: Column | str) -> Column:
    """A typed name without leading or trailing spaces, tabs, CR or LF."""
    return F.trim(col_or(c), F.lit(NAME_TRIM_CHARS))


def normalized_kind(c: Column | str = "kind") -> Column:
    """Event kind trimmed of surrounding white space and lower-cased."""
    return F.lower(F.trim(col_or(c), F.lit(NAME_TRIM_CHARS)))


def is_known_kind(c: Column) -> Column:
    return c.isin(*EVENT_KINDS)


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_or(c))


def month_of(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(col_or(c)), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_or(start), col_or(end))


def positive_part(c: Column | str) -> Column:
    c = col_or(c)
    return F.when(c > 0, c).otherwise(F.lit(0))


def negative_part(c: Column | str) -> Column:
    """Absolute value of the negative part: 5 for -5, 0 for positives."""
    c = col_or(c)
    return F.when(c < 0, -c).otherwise(F.lit(0))


def _name_key_text(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a client name: Unicode NFC form, white space trimmed
    and inner runs collapsed to one space, lower-cased by Unicode rules.
    Accents are kept. Runs in Arrow batches."""
    return names.map(_name_key_text)


def sku_key(c: Column | str = "sku") -> Column:
    """A stock-keeping code compared without case or surrounding spaces."""
    return F.upper(F.trim(col_or(c), F.lit(NAME_TRIM_CHARS)))
