"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

PROJECT_TABLES = [
    "event_lines", "coded_events", "stories", "query_log", "score_lines", "label_lines",
    "description_lines", "countries", "actors", "lineitem", "orders", "customer", "supplier", "nation",
]


def duck(base_dir: str, tables=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, places: int = 6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
