"""A published change feed that can be changed after the fact, and snapshots that carry their version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.feed_edits import rebased, withdrawal
from tidemark.plans.replica import feed_top_version
from tidemark.schemas import DEFAULT_KEYS, FEED_SCHEMA, FEED_TIMESTAMP, FEED_VERSION, TABLE_SCHEMA
from tidemark.sources.feed import read_feed, write_feed
from tidemark.sources.records import Records
from tidemark.sources.workspace import Workspace


class PublishedFeed:
    """A feed folder, partitioned by commit version, and a record of which folder is current.

    A rebased feed is written to a new folder.  The record names it only once
    it is complete, so readers see either feed whole, and the old one stays for
    those that still scan it.
    """

    def __init__(self, ws: Workspace, name: str = "feed", schema: T.StructType = FEED_SCHEMA):
        self.ws, self.spark, self.name, self.schema = ws, ws.spark, name, schema
        self._records = Records(ws.spark, f"{ws.root}/{name}/_current")

    @property
    def path(self) -> str:
        """The folder that holds the current feed."""
        return f"{self.ws.root}/{self.name}/{self._records.latest()['folder']}"

    def create(self, feed: DataFrame) -> "PublishedFeed":
        """Write ``feed`` to a new folder and make that the current one."""
        folder = uuid.uuid4().hex[:12]
        write_feed(feed, self.ws.path(f"{self.name}/{folder}"), replace_versions=False)
        self._records.add({"folder": folder})
        return self

    def read(self, starting_version: int = 0) -> DataFrame:
        """The current feed from a version on."""
        return read_feed(self.spark, self.path, starting_version, schema=self.schema)

    def top_version(self) -> int:
        """The highest version of the current feed, 0 if it is empty."""
        return feed_top_version(self.spark, self.path, self.schema) or 0

    def withdraw(self, first_version: int, last_version: int, keys=DEFAULT_KEYS) -> int:
        """Undo a range of versions through one new version, and return its number.  Earlier versions stay as they are."""
        feed = self.read()
        version = self.top_version() + 1
        undone = withdrawal(feed, first_version, last_version, keys)
        write_feed(undone.withColumn(FEED_VERSION, F.lit(version).cast("long")).withColumn(FEED_TIMESTAMP, F.current_timestamp())
                         .select(*self.schema.fieldNames()), self.path)
        return version

    def rebase(self, version: int, keys=DEFAULT_KEYS) -> None:
        """Reduce all versions below ``version`` to one insert for each living key."""
        self.create(rebased(self.read(), version, keys))

    def delete_below(self, version: int) -> None:
        """Delete the versions below ``version`` from a feed that this run wrote."""
        path = self.path
        old = self.read().where(F.col(FEED_VERSION) < F.lit(int(version))).select(FEED_VERSION).distinct().collect()
        for (number,) in old:
            self.ws.remove(f"{path}/{FEED_VERSION}={number}")


def export_snapshot(snapshot: DataFrame, dest: str, version: int) -> None:
    """Write the table as it stood at ``version`` to a new folder, with that version beside it."""
    snapshot.write.mode("errorifexists").parquet(f"{dest}/rows")
    Records(snapshot.sparkSession, f"{dest}/version").add({"version": version})


def read_exported(spark: SparkSession, dest: str, schema: T.StructType = TABLE_SCHEMA) -> tuple[DataFrame, int]:
    """An exported table and the version it stood at."""
    return spark.read.schema(schema).parquet(f"{dest}/rows"), Records(spark, f"{dest}/version").latest()["version"]
