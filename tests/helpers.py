"""Comparing Spark results with DuckDB results and with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["variable_catalog", "dim_variable", "location_list", "dim_location", "fact_weather_daily", "payloads"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits=9):
    """A hashable, comparable form: floats rounded, times naive UTC, structs as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def diff(a, b, n=5):
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    only_a = [r for r in sa if r not in set(sb)][:n]
    only_b = [r for r in sb if r not in set(sa)][:n]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
