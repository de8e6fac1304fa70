"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def canon(value, digits: int = 9):
    """A comparable form of one value: NULL and NaN alike, numbers to ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "is_finite"):  # Decimal
        return canon(float(value), digits)
    if isinstance(value, dict):  # a DuckDB struct
        return tuple(canon(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):  # a list, or a Spark struct (Row)
        return tuple(canon(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return [tuple(canon(v, digits) for v in row) for row in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(canon(v, digits) for v in row) for row in rel.fetchall()]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per landed table of ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("movie_docs", "movie_requests", "fetch_attempts"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def diff(spark_result: list[tuple], duck_result: list[tuple]) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the reference result."""
    a, b = Counter(spark_result), Counter(duck_result)
    return a - b, b - a
