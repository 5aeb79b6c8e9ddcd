"""Large replicas kept in buckets of keys, of which a sync rewrites only those it touches.

Each bucket has a folder of its own, and a stored record names the current one
of each.  A sync writes all touched buckets anew and then puts them in place one
by one.  Before the first, it records the position it started from and the
version it goes up to.  If it breaks off, some buckets are new and some old, so
the position can no longer be told from the rows; the next sync takes it from
the record and finishes the buckets that are left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import compact_changes
from tidemark.operators.merge import apply_changes
from tidemark.operators.replicas import sync_position
from tidemark.plans.replica import broadcast_limit, choose_strategy, feed_top_version, measure
from tidemark.schemas import DEFAULT_KEYS, FEED_SCHEMA, REPLICA_SCHEMA
from tidemark.sources.feed import read_feed
from tidemark.sources.records import Records
from tidemark.sources.workspace import Workspace

BUCKET = "_bucket"


class BucketedReplica:
    """A versioned replica in ``buckets`` folders, dealt by the hash of the key.

    The number of buckets is fixed when the replica is created.  Replaced
    folders stay for readers; those of finished syncs can be deleted by hand.
    """

    def __init__(self, ws: Workspace, name: str, keys=DEFAULT_KEYS, schema: T.StructType = REPLICA_SCHEMA):
        self.ws, self.spark, self.keys, self.schema = ws, ws.spark, list(keys), schema
        self.root = ws.path(f"buckets/{name}")
        self._records = Records(self.spark, f"{self.root}/_current")

    def state(self) -> dict:
        """The latest record: ``count`` buckets, the ``folders`` of those that have rows, and an unfinished ``sync``."""
        return self._records.latest()

    def create(self, rows: DataFrame, buckets: int) -> "BucketedReplica":
        """Deal ``rows`` to buckets and write them."""
        self._records.add({"count": buckets, "folders": self._write(rows, buckets), "sync": None})
        return self

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def _write(self, rows: DataFrame, count: int) -> dict[str, str]:
        """Write rows as new folders, one for each bucket that has any; returns those."""
        folder = uuid.uuid4().hex[:12]
        path = f"{self.root}/{folder}"
        (rows.select(*self.schema.fieldNames(), self._bucket(count).alias(BUCKET)).hint("rebalance", BUCKET)
             .write.partitionBy(BUCKET).parquet(path))
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
        return {str(r[0]): f"{folder}/{BUCKET}={r[0]}" for r in written.select(BUCKET).distinct().collect()}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        folders = self.state()["folders"]
        paths = [f"{self.root}/{f}" for b, f in folders.items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def sync(self, feed_path: str, feed_schema: T.StructType = FEED_SCHEMA,
             after_bucket: Callable[[int, int], None] = lambda done, left: None) -> list[int]:
        """Bring the replica up to date by the rules of ``incremental_sync``; returns the buckets rewritten.

        An earlier sync that broke off is finished first, as it was begun; the
        next call then takes up what the feed has got since.  ``after_bucket``
        is told the number of buckets put in place and left after each.
        """
        state = self.state()
        if state["sync"]:
            begun = state["sync"]
            changes = self._staged(feed_path, feed_schema, begun["position"], begun["upto"], state["count"])
        else:
            position = sync_position(self.read())
            upto = feed_top_version(self.spark, feed_path, feed_schema)
            if upto is None or upto < position:
                return []
            changes = self._staged(feed_path, feed_schema, position, upto, state["count"])
            touched = sorted(r[0] for r in changes.select(BUCKET).distinct().collect())
            begun = {"position": position, "upto": upto, "left": touched}
            self._records.add(state | {"sync": begun})
        left = list(begun["left"])
        changes = changes.where(F.col(BUCKET).isin(left)).drop(BUCKET)
        strategy = choose_strategy(measure(changes)[1], broadcast_limit(self.spark))
        new = self._write(apply_changes(self.read(left), changes, self.keys, "upsert", strategy), state["count"])
        folders = dict(state["folders"])
        for done, bucket in enumerate(begun["left"], 1):
            folders.pop(str(bucket), None)  # a bucket without rows has no folder
            folders |= {k: v for k, v in new.items() if k == str(bucket)}
            left.remove(bucket)
            self._records.add(state | {"folders": folders, "sync": begun | {"left": left} if left else None})
            after_bucket(done, len(left))
        return begun["left"]

    def _staged(self, feed_path: str, schema: T.StructType, position: int, upto: int, count: int) -> DataFrame:
        changes = compact_changes(read_feed(self.spark, feed_path, position, upto, schema), self.keys)
        path = f"{self.root}/changes-{uuid.uuid4().hex[:12]}"
        changes.withColumn(BUCKET, self._bucket(count)).write.parquet(path)
        return self.spark.read.parquet(path)
