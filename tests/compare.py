"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flight_changes", "csv_lines", "origin_snapshots", "recipients", "replica_rows", "sync_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` registered as a view."""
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
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns by position), else a short description."""
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
