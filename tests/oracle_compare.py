"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("backfill_pages", "call_records", "call_pages", "call_forecasts", "district_bounds")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the folder's tables registered as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collected rows with nested rows turned into plain tuples."""

    def plain(v):
        if hasattr(v, "asDict"):
            return tuple(sorted((k, plain(x)) for k, x in v.asDict().items()))
        if isinstance(v, list):
            return tuple(plain(x) for x in v)
        return _norm(v)

    return [tuple(plain(x) for x in r) for r in df.collect()]


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _key_part(x):
    if x is None:
        return (0, "")
    if isinstance(x, bool):
        return (1, str(x))
    if isinstance(x, (int, float)):
        return (2, f"{float(x):.6f}")
    if isinstance(x, dt.datetime):
        return (3, x.isoformat() if x.time() != dt.time() else x.date().isoformat())
    if isinstance(x, dt.date):
        return (3, x.isoformat())
    return (4, repr(x))


def _key(row: tuple):
    return tuple(_key_part(x) for x in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) and a.time() == dt.time() else a
            b = b.date() if isinstance(b, dt.datetime) and b.time() == dt.time() else b
        return a == b
    return a == b


def mismatches(spark_df: DataFrame, folder: str, sql: str, tol: float = 1e-9, ordered: bool = False) -> list:
    """Rows that differ between the two engines (empty when they agree)."""
    got = spark_rows(spark_df)
    want = frame_rows(duckdb_rows(folder, sql))
    if len(got) != len(want):
        return [("row count", len(got), len(want))]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    return [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
