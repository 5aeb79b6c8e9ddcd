"""Keeping a replica current for as long as a change feed grows.

Structured Streaming watches the feed folder (partitioned by commit version).
New files are only the signal: one version can have several files, and files
are not listed in the order of versions.  So each micro-batch brings the replica
from its own position to the feed's highest version, whole versions at a time and
oldest first.  That position is kept in the replica itself.  A batch that was
stopped half way, or is run again after a restart, therefore goes on correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.plans.replica import ReplicaTable, catch_up
from tidemark.schemas import DEFAULT_KEYS, FEED_SCHEMA


def streaming_sync(replica: ReplicaTable, feed_path: str, checkpoint: str, keys=DEFAULT_KEYS,
                   schema: T.StructType = FEED_SCHEMA, available_now: bool = True,
                   trigger: str = "30 seconds", versions_at_once: int = 1000):
    """Run the streaming sync; with ``available_now`` it stops once every version is applied.

    A backlog of more than ``versions_at_once`` versions is merged in several steps.
    """
    stream = replica.spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(feed_path)
    next_version = 0

    def follow(_: DataFrame, batch_id: int) -> None:
        nonlocal next_version
        next_version = catch_up(replica, feed_path, keys, next_version, versions_at_once, schema)

    writer = stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
