"""Change feeds stored as Parquet, partitioned by commit version.

A feed folder holds one ``_commit_version=<v>`` partition per version, so a
read from a starting version is a partition filter: Spark lists and opens
only the partitions at or above it.  A flat Parquet file with the same
columns (for example a collected feed) reads the same way; the version
filter is then pushed into the scan as a row-group filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import FEED_SCHEMA, FEED_TIMESTAMP, FEED_VERSION


def read_feed(spark: SparkSession, path: str, starting_version: int = 0,
              ending_version: int | None = None,
              schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """All changes from ``starting_version`` on, inclusive, up to ``ending_version`` if given.

    The declared schema is always passed, so the partition column keeps its
    declared type and the columns come back in the declared order.
    """
    df = spark.read.schema(schema).parquet(path)
    return change_feed_scan(df, starting_version, ending_version).select(*schema.fieldNames())


def change_feed_scan(feed: DataFrame, starting_version: int = 0,
                     ending_version: int | None = None) -> DataFrame:
    """Restrict a feed to ``starting_version <= _commit_version [<= ending_version]``."""
    cond = F.col(FEED_VERSION) >= F.lit(int(starting_version))
    if ending_version is not None:
        cond = cond & (F.col(FEED_VERSION) <= F.lit(int(ending_version)))
    return feed.where(cond)


def changes_in_time_range(feed: DataFrame, start, end) -> DataFrame:
    """Changes committed in ``[start, end)``; bounds are timestamps or ISO strings (session time zone)."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return feed.where((F.col(FEED_TIMESTAMP) >= lo) & (F.col(FEED_TIMESTAMP) < hi))


def write_feed(feed: DataFrame, path: str, replace_versions: bool = True) -> None:
    """Write feed rows partitioned by commit version.

    With ``replace_versions`` (the default) the write uses dynamic partition
    overwrite, which makes it repeatable: writing a version again replaces
    that version and leaves every other version alone.  Without it the
    folder must be new, and the rows are written directly.  The
    ``rebalance`` hint clusters rows by version before the write, and
    adaptive execution splits a very large version over several tasks and
    packs small versions together, so files are neither tiny nor huge.
    """
    writer = feed.hint("rebalance", FEED_VERSION).write.partitionBy(FEED_VERSION)
    if replace_versions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def create_empty_feed(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA) -> None:
    """Create an empty, typed feed folder that readers can scan before version 1 lands."""
    spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(FEED_VERSION).parquet(path)


def version_times(feed: DataFrame) -> DataFrame:
    """One row per commit version present: ``_commit_version, _commit_timestamp``."""
    return feed.groupBy(FEED_VERSION).agg(F.max(FEED_TIMESTAMP).alias(FEED_TIMESTAMP))
