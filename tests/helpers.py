"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def rows(df) -> list[tuple]:
    """Collected rows as tuples, sorted for order-free comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def ordered_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a folder registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
