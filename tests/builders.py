"""Small hand-built feeds and replicas for unit tests."""

from __future__ import annotations

import datetime as dt

from tidemark.schemas import FEED_SCHEMA, REPLICA_SCHEMA


def ts(version: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=version)


def feed(spark, rows):
    """rows: (origin, amount, change_type, version)."""
    return spark.createDataFrame([(o, a, c, v, ts(v)) for o, a, c, v in rows], FEED_SCHEMA)


def replica(spark, rows):
    """rows: (origin, amount, latest_version)."""
    return spark.createDataFrame(list(rows), REPLICA_SCHEMA)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


# A five-version feed: insert A 10, B 20, C 30, D 40; update B to 25; delete C and D;
# insert D 45 and E 50; delete E.  The table ends as A 10, B 25, D 45.
GOLDEN = [
    ("A", 10, "insert", 1), ("B", 20, "insert", 1), ("C", 30, "insert", 1), ("D", 40, "insert", 1),
    ("B", 20, "update_preimage", 2), ("B", 25, "update_postimage", 2),
    ("C", 30, "delete", 3), ("D", 40, "delete", 3),
    ("D", 45, "insert", 4), ("E", 50, "insert", 4),
    ("E", 50, "delete", 5),
]
