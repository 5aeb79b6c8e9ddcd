"""The publisher: a CSV drop folder streamed into a published table and its change feed.

Files are read with the declared schema and a header, one file per
micro-batch, in modification-time order (Structured Streaming's file
source order).  Micro-batch ``b`` becomes commit version ``b + 1``: its rows
are appended to the published table and recorded in the feed as ``insert``
changes stamped with the batch's own timestamp.  Both writes replace the
version's partition, so a batch replayed after a failure leaves table and
feed unchanged, and the checkpoint makes a restart skip ingested files.

Spark's CSV reader skips blank lines, also ahead of the header: a file must not
begin with one.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.csv import CSV_OPTIONS
from tidemark.schemas import FEED_CHANGE_TYPE, FEED_SCHEMA, FEED_TIMESTAMP, FEED_VERSION, INSERT, TABLE_SCHEMA
from tidemark.sources.feed import create_empty_feed, read_feed
from tidemark.sources.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "30 seconds"
CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LIST_CLEANUP = "spark.sql.streaming.fileSource.log.cleanupDelay"


def replace_version(rows: DataFrame, path: str, version: int) -> None:
    """Write one version's folder anew, so that a version without rows leaves none behind.

    It gets no ``_SUCCESS`` file, which would take longer than a small version's rows.
    """
    (rows.drop(FEED_VERSION).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .parquet(f"{path}/{FEED_VERSION}={version}"))


@contextmanager
def quick_checkpoints(ws: Workspace) -> Iterator[None]:
    """Let streams started meanwhile write checkpoints through Hadoop's older file interface if the workspace is on a local or mounted disk.

    There Spark's default starts several processes for each checkpoint file, to
    set its permissions.  Other stores keep the default, as does a session with a choice of its own.

    A stream opens its list of files taken only after it has started, so this must last until then.
    """
    conf = ws.spark.conf
    if conf.get(CHECKPOINT_WRITER, None) or not ws.on_disk():
        yield
        return
    conf.set(CHECKPOINT_WRITER, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        conf.unset(CHECKPOINT_WRITER)


@contextmanager
def short_lists(spark: SparkSession) -> Iterator[None]:
    """Let streams started meanwhile delete merged lists of files taken after a second, not after ten minutes.

    Each micro-batch looks through all lists that are still there, so its time would grow with the number of files.
    """
    before = spark.conf.get(LIST_CLEANUP, None)
    spark.conf.set(LIST_CLEANUP, "1s")
    try:
        yield
    finally:
        spark.conf.set(LIST_CLEANUP, before) if before else spark.conf.unset(LIST_CLEANUP)


class Publisher:
    """Streams ``source_dir`` into a published table and a change feed inside a workspace.

    The table, feed and checkpoint folders belong to the workspace, so
    ``reset`` can delete them and start again from the first file.  In a
    workspace that lasts, a new publisher goes on where the last one stopped.
    """

    def __init__(self, ws: Workspace, source_dir: str, schema: T.StructType = TABLE_SCHEMA,
                 files_per_trigger: int = 1, max_file_age: str = "36500d", name: str = "published"):
        self.ws = ws
        self.spark: SparkSession = ws.spark
        self.source_dir = source_dir
        self.schema = schema
        self.files_per_trigger = files_per_trigger
        self.max_file_age = max_file_age
        self.name = name
        self.feed_path = ws.path(f"{name}/feed")
        self.table_path = ws.path(f"{name}/table")
        self.checkpoint = ws.path(f"{name}/_checkpoint")
        self._stop_at: int | None = None
        self._first_batch: int | None = None
        self._written = 0
        self.last_version = 0
        self._reached = threading.Event()
        self.create_tables()

    @property
    def feed_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + list(FEED_SCHEMA.fields)[len(TABLE_SCHEMA.fields):])

    def create_tables(self) -> None:
        """Create the published table and the feed, empty and typed, where they are not there yet."""
        if not self.ws.exists(self.feed_path):
            create_empty_feed(self.spark, self.feed_path, self.feed_schema)
        if not self.ws.exists(self.table_path):
            create_empty_feed(self.spark, self.table_path,
                              T.StructType([*self.schema.fields, T.StructField(FEED_VERSION, T.LongType())]))

    def source(self) -> DataFrame:
        """The drop folder as a stream: declared schema, header, ``files_per_trigger`` files per batch."""
        stream = csv_source(self.spark, self.source_dir, self.schema, self.files_per_trigger, self.max_file_age)
        # current_timestamp() in a micro-batch is the batch's timestamp, stable across replays.
        return stream.withColumn(FEED_TIMESTAMP, F.current_timestamp())

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        table = batch.select(*self.schema.fieldNames())
        feed = batch.select(*self.schema.fieldNames(), F.lit(INSERT).alias(FEED_CHANGE_TYPE), FEED_TIMESTAMP)
        # Caching the rows would take longer than reading one file twice.
        # The two writes are independent jobs; Spark runs them side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            for done in [pool.submit(replace_version, table, self.table_path, version),
                         pool.submit(replace_version, feed, self.feed_path, version)]:
                done.result()
        self._count_batch(batch_id)

    def _count_batch(self, batch_id: int) -> None:
        self.last_version = batch_id + 1
        log.info("published version %s", self.last_version)
        if self._first_batch is None:
            self._first_batch = batch_id
        self._written += 1
        if self._stop_at is not None and batch_id - self._first_batch + 1 >= self._stop_at:
            self._reached.set()

    def start(self, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
        """Start the stream: every ``trigger`` interval until stopped, or once over what is there."""
        writer = self.source().writeStream.foreachBatch(self._write_batch) \
            .option("checkpointLocation", self.checkpoint).queryName(f"publish_{self.ws.name}_{self.name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        with quick_checkpoints(self.ws):
            return writer.start()

    def publish_available(self, stop_after_batches: int | None = None) -> int:
        """Publish the files present now (run-once trigger); optionally stop after some batches.

        Returns the number of batches written by this run.
        """
        self._stop_at, self._first_batch, self._written = stop_after_batches, None, 0
        self._reached.clear()
        with quick_checkpoints(self.ws), short_lists(self.spark):
            query = self.start(available_now=True)
            while query.isActive and not self._reached.is_set():
                query.awaitTermination(0.2)
            if query.isActive:
                query.stop()
        if query.exception() is not None:
            raise query.exception()
        return self._written

    def publish_every(self, seconds: float, stopped: Callable[[], bool]) -> None:
        """Every so many seconds, publish all files that have landed since, still one per micro-batch, until ``stopped``.

        A stream from ``start`` takes ``files_per_trigger`` files at each
        trigger, so it falls behind when files land faster than that.
        """
        while not stopped():
            due = time.monotonic() + seconds
            self.publish_available()
            while not stopped() and time.monotonic() < due:
                time.sleep(min(0.5, max(0.0, due - time.monotonic())))

    def read_feed(self, starting_version: int = 0) -> DataFrame:
        """The feed as a recipient reads it."""
        return read_feed(self.spark, self.feed_path, starting_version, schema=self.feed_schema)

    def read_table(self) -> DataFrame:
        """The published table: the appended rows without any metadata."""
        table_schema = T.StructType(list(self.schema.fields) + [T.StructField(FEED_VERSION, T.LongType())])
        return self.spark.read.schema(table_schema).parquet(self.table_path).select(*self.schema.fieldNames())

    def reset(self) -> None:
        """Drop table and feed, delete the ingest checkpoint, and recreate empty tables."""
        for path in (self.table_path, self.feed_path, self.checkpoint):
            self.ws.remove(path)
        self.create_tables()


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                    available_now: bool = False, path: str | None = None) -> StreamingQuery:
    """Append a stream to a catalog table with the Parquet sink (exactly once through its commit log).

    This is the plain append sink without a change feed; ``Publisher`` adds
    the versioned feed on top of the same source.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.toTable(table)


def csv_source(spark: SparkSession, source_dir: str, schema: T.StructType = TABLE_SCHEMA,
               files_per_trigger: int = 1, max_file_age: str = "36500d") -> DataFrame:
    """A CSV drop folder as a stream: declared schema, header, a limited number of files per batch."""
    return (spark.readStream.schema(schema).options(**CSV_OPTIONS)
            .option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", max_file_age)
            .csv(source_dir))
