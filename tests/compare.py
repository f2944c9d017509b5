"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["readings", "fares", "source_files", "requests", "call_logs", "teams",
          "team_changes", "check_routes", "check_requests", "check_tasks", "budgets", "claims"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def spark_rows(df) -> list:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(_spark_value(x)) for x in r))
    return out


def _spark_value(x):
    from pyspark.sql import Row
    if isinstance(x, Row):
        return tuple(_spark_value(v) for v in x)
    if isinstance(x, dict):
        return {k: _spark_value(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_spark_value(v) for v in x]
    if isinstance(x, dt.datetime) and x.tzinfo is None:
        # Spark returns local wall-clock datetimes; make them UTC instants.
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return x


def duck_rows(con, sql: str) -> list:
    rel = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return None when equal as multisets, else a short description."""
    a = sorted(spark_rows(spark_df), key=repr)
    b = sorted(duck_rows(con, sql), key=repr)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
