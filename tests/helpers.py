"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("goods", "persons", "person_requests", "placed_orders", "order_lines",
          "order_requests", "receipts", "stock_events", "supplier_orders",
          "delivery_notes", "supplier_order_prices", "orders", "lineitem")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() and abs(value) < 2 ** 53 else round(value, 6)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in list(value))
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value).to_pydatetime().replace(tzinfo=None)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of(df.toPandas(), columns)


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-6):
    columns = spark_df.columns
    got = spark_rows(spark_df, columns)
    want = rows_of(duck(data_dir, sql), columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)
