"""Replica tables and the two ways to keep them current: full refresh and incremental sync."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import compact_changes, stage_changes_view
from tidemark.operators.merge import MergeConflictError, apply_changes, merge_conflicts, upsert_effect
from tidemark.operators.replicas import sync_position
from tidemark.schemas import DEFAULT_KEYS, FEED_SCHEMA, FEED_VERSION, REPLICA_SCHEMA, TABLE_SCHEMA
from tidemark.sources.feed import read_feed
from tidemark.sources.records import Records
from tidemark.sources.workspace import Workspace

log = logging.getLogger(__name__)

_UNITS = {"b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2, "g": 1024 ** 3, "gb": 1024 ** 3,
          "t": 1024 ** 4, "tb": 1024 ** 4}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (``spark.sql.autoBroadcastJoinThreshold``); -1 means never."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    digits = raw.rstrip("abcdefghijklmnopqrstuvwxyz")
    unit = raw[len(digits):] or "b"
    return int(float(digits) * _UNITS.get(unit, 1))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class ReplicaTable:
    """A replica kept as a catalog table over Parquet.

    Parquet has no transactions, so every new content is written to a new
    folder and the table is repointed (``ALTER TABLE ... SET LOCATION``) only
    after the write succeeded.  A failed write leaves the previous content
    in place, and a plan may read the table it is about to replace.

    Folders that this run wrote and replaced are deleted ``keep_seconds``
    later, so that readers can finish; the default is a day.  In a workspace
    that lasts, a stored record names the current folder: ``open`` finds the
    replica that an earlier session left.
    """

    def __init__(self, ws: Workspace, name: str, schema: T.StructType = REPLICA_SCHEMA, keep_seconds: float = 86_400):
        self.ws = ws
        self.spark: SparkSession = ws.spark
        self.schema = schema
        self.short_name = name
        self.name = ws.table(name)
        self.location: str | None = None
        self.keep_seconds = keep_seconds
        self._replaced: list[tuple[float, str]] = []
        self._records = Records(self.spark, f"{ws.root}/tables/{name}/_current") if ws.lasting else None

    def _new_location(self) -> str:
        return self.ws.path(f"tables/{self.short_name}/{uuid.uuid4().hex[:12]}")

    def create(self, initial: DataFrame | None = None, location: str | None = None) -> "ReplicaTable":
        """Create the table, empty and typed, or holding ``initial``.

        ``location`` adopts a folder this run already wrote (for example one
        partition of a split) instead of writing ``initial``.
        """
        if location is None:
            path = self._new_location()
            rows = initial if initial is not None else self.spark.createDataFrame([], self.schema)
            rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        else:
            path = location
        self.spark.sql(f"CREATE TABLE {self.name} ({_ddl(self.schema)}) USING parquet LOCATION '{path}'")
        self._remember(path)
        return self

    def _remember(self, path: str) -> None:
        self.location = path
        if self._records:
            self._records.add({"folder": path.removeprefix(f"{self.ws.root}/")})

    def open(self) -> "ReplicaTable":
        """Open the replica that an earlier run left in a lasting workspace, or create it empty."""
        record = self._records.latest() if self._records else None
        if record is None:
            return self.create()
        self.location = f"{self.ws.root}/{record['folder']}"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")  # it may name an older folder; the files stay
        self.spark.sql(f"CREATE TABLE {self.name} ({_ddl(self.schema)}) USING parquet LOCATION '{self.location}'")
        return self

    def read(self) -> DataFrame:
        """The table's current content (a plan bound to the current folder)."""
        return self.spark.read.table(self.name)

    def replace(self, content: DataFrame) -> None:
        """Write ``content`` to a new folder, then repoint the table to it."""
        path = self._new_location()
        content.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.name}")
        self._replaced.append((time.monotonic(), self.location))
        self._remember(path)
        while self._replaced and self._replaced[0][0] + self.keep_seconds < time.monotonic():
            _, old = self._replaced.pop(0)
            if self.ws.made(old):
                self.ws.remove(old)

    def drop(self) -> None:
        """Drop the table and delete the folders this run wrote for it."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.ws.remove(self.ws.path(f"tables/{self.short_name}"))


def create_table(ws: Workspace, name: str, schema: T.StructType = TABLE_SCHEMA,
                 initial: DataFrame | None = None, replace: bool = False) -> ReplicaTable:
    """Create an empty typed table (or one holding ``initial``) in the run's database.

    If the table exists it is kept as it is, unless ``replace`` asks to drop
    it and create it again.
    """
    table = ReplicaTable(ws, name, schema)
    if ws.spark.catalog.tableExists(table.name):
        if not replace:
            table.location = None
            return table
        table.drop()
    return table.create(initial)


def full_refresh(table: ReplicaTable, snapshot: DataFrame) -> DataFrame:
    """Overwrite a plain replica with the published table's snapshot and read it back.

    No key is needed: repeated rows, repeated keys and nulls are kept as
    they are.  Running it twice gives the same replica.
    """
    table.replace(snapshot.select(*table.schema.fieldNames()))
    return table.read()


def measure(changes: DataFrame) -> tuple[int, int]:
    """Rows and estimated bytes of a (staged) change set, in one aggregate.

    The estimate is eight bytes for numbers and times, the byte length of the
    text of every other column, and a fixed per-row overhead.
    """
    fixed = (T.NumericType, T.DatetimeType, T.BooleanType)
    widths = [F.lit(8) if isinstance(f.dataType, fixed) else F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
              for f in changes.schema.fields]
    row = changes.agg(F.count(F.lit(1)), F.sum(sum(widths[1:], widths[0]) + F.lit(16))).first()
    return int(row[0]), int(row[1] or 0)


def choose_strategy(size_bytes: int, max_broadcast_bytes: int) -> str:
    """``broadcast`` when the measured change set fits under the limit, else ``shuffle``.

    A negative limit (the session's way of disabling broadcasts) always shuffles.
    """
    return "broadcast" if 0 <= size_bytes <= max_broadcast_bytes else "shuffle"


@dataclass
class SyncResult:
    """What one sync did: positions before and after, the version bound, the outcome."""

    position_before: int
    upto_version: int | None
    position_after: int
    changes: int
    strategy: str
    outcome: str = "ok"
    inserted: int | None = None
    updated: int | None = None


@contextmanager
def _staged(ws: Workspace, changes: DataFrame, view: str | None) -> Iterator[DataFrame]:
    """Write the change set once as a staging table of the run and read it back.

    With a ``view`` it stays, under that name for SQL; else it is deleted after use.
    """
    short = f"staged_changes_{uuid.uuid4().hex[:12]}"
    name = ws.save_table(changes, short)
    staged = ws.spark.read.table(name)
    if view:
        yield stage_changes_view(staged, view)
        return
    try:
        yield staged
    finally:
        ws.spark.sql(f"DROP TABLE {name}")
        ws.remove(f"{ws.root}/saved/{short}")


def feed_top_version(spark: SparkSession, feed_path: str, schema: T.StructType = FEED_SCHEMA) -> int | None:
    """The highest commit version in a feed, fixed before a sync starts."""
    top = spark.read.schema(schema).parquet(feed_path).agg(F.max(FEED_VERSION)).first()[0]
    return None if top is None else int(top)


def incremental_sync(replica: ReplicaTable, feed_path: str, keys=DEFAULT_KEYS, mode: str = "upsert",
                     keep: str = "latest", upto_version: int | None = None,
                     feed_schema: T.StructType = FEED_SCHEMA, view: str | None = "staged_changes",
                     max_broadcast_bytes: int | None = None, from_version: int = 0,
                     count_effect: bool = False) -> SyncResult:
    """Bring a versioned replica up to date from its own position.

    1. position p = the replica's largest non-null ``latest_version`` (0 if none), at least ``from_version``;
    2. fix the upper bound: ``upto_version`` or the feed's highest version;
    3. read the feed from p, inclusive (a partition filter on a feed folder);
    4. compact it with the keep rule and stage the change set once;
    5. merge with the merge mode and write the new replica, then repoint.

    With the defaults (``latest``, ``upsert``) the replica ends equal to the
    source and a second run changes nothing.  The staged change set is
    broadcast into the merge only when its measured size is within
    ``max_broadcast_bytes`` (default: the session's broadcast threshold).  A ``guarded`` merge that would
    modify a replica row twice raises ``MergeConflictError`` and writes nothing.

    ``count_effect`` also counts the keys that an ``upsert`` merge inserts and
    updates, with one more join of the staged changes.
    """
    spark = replica.spark
    current = replica.read()
    before = max(sync_position(current), from_version)
    upto = upto_version if upto_version is not None else feed_top_version(spark, feed_path, feed_schema)
    if upto is None or upto < before:
        return SyncResult(before, upto, before, 0, "none")
    feed = read_feed(spark, feed_path, before, upto, feed_schema)
    with _staged(replica.ws, compact_changes(feed, keys, keep), view) as staged:
        n_changes, size = measure(staged)
        if n_changes == 0:
            return SyncResult(before, upto, before, 0, "none")
        one_per_key = keep != "earliest"
        if mode == "guarded":
            if not one_per_key and merge_conflicts(current, staged, keys).limit(1).count() > 0:
                raise MergeConflictError(f"guarded merge into {replica.name}: a row would be modified twice")
            strategy = "shuffle"
        else:
            limit = broadcast_limit(spark) if max_broadcast_bytes is None else max_broadcast_bytes
            strategy = choose_strategy(size, limit)
        effect = upsert_effect(current, staged, keys) if count_effect else (None, None)
        replica.replace(apply_changes(current, staged, keys, mode, strategy, one_per_key))
    after = sync_position(replica.read())
    log.info("synced %s: position %s -> %s through version %s (%s changes, %s)",
             replica.name, before, after, upto, n_changes, strategy)
    return SyncResult(before, upto, after, n_changes, strategy, "ok", *effect)


def catch_up(replica: ReplicaTable, feed_path: str, keys=DEFAULT_KEYS, from_version: int = 0, versions_at_once: int = 1000,
             feed_schema: T.StructType = FEED_SCHEMA) -> int:
    """Apply everything a feed has beyond the replica's position, a number of whole versions at a time, oldest first.

    However long the backlog, one merge handles no more than
    ``versions_at_once`` versions.  A run that was stopped goes on from the
    replica's position.  Versions after it that only deleted rows are then applied
    again, so a deleted row can be back until the last merge.  Returns the version to go on from.
    """
    start = max(sync_position(replica.read()), from_version)
    top = feed_top_version(replica.spark, feed_path, feed_schema)
    while top is not None and start <= top:
        versions = read_feed(replica.spark, feed_path, start, top, feed_schema).select(FEED_VERSION).distinct()
        upto = versions.orderBy(FEED_VERSION).limit(versions_at_once).agg(F.max(FEED_VERSION)).first()[0]
        incremental_sync(replica, feed_path, keys, upto_version=upto, from_version=start, feed_schema=feed_schema, view=None)
        start = upto + 1
    return start


def export_table(snapshot: DataFrame, feed: DataFrame, dest: str) -> tuple[str, str]:
    """Make a table readable by recipients: ``dest/snapshot`` and ``dest/changes`` (by version).

    Returns the two folders.  Recipients read the snapshot with
    ``read_snapshot`` and the feed with ``read_feed`` from any version.
    """
    from tidemark.sources.feed import write_feed

    snapshot_path, feed_path = f"{dest}/snapshot", f"{dest}/changes"
    snapshot.write.mode("errorifexists").parquet(snapshot_path)
    write_feed(feed, feed_path, replace_versions=False)
    return snapshot_path, feed_path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """The current content of an exported table, with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def reset_replication(publisher, tables: list[ReplicaTable], views: list[str] = ()) -> list[ReplicaTable]:
    """Start over: drop the published table, feed and ingest checkpoint, the replicas and staged views.

    Everything dropped was created by this run's workspace.  The published
    table, feed and replicas are created again, empty and typed, and the new
    replica tables are returned; the next publish starts at version 1.
    """
    spark = publisher.spark
    publisher.reset()
    fresh = []
    for table in tables:
        table.drop()
        fresh.append(ReplicaTable(table.ws, table.short_name, table.schema).create())
    for view in views:
        spark.catalog.dropTempView(view)
    return fresh
