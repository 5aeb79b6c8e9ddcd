"""The publishing stream and the streaming sync on a small drop folder built by the test."""

from __future__ import annotations

import os
import time

import pytest
from builders import rows
from tidemark.operators.state import table_state
from tidemark.plans.replica import ReplicaTable, incremental_sync
from tidemark.schemas import REPLICA_SCHEMA
from tidemark.sources.workspace import Workspace
from tidemark.streaming.publish import CHECKPOINT_WRITER, Publisher
from tidemark.streaming.sync import streaming_sync

# Made-up landed files: (name, content, modification time in seconds).
FILES = [
    ("b.csv", 'origin,amount\n"Comma, Town",5\nplain,7', 1_700_000_100),
    ("a.csv", "origin,amount\nplain,9\nbad,n/a\n\nextra,1,2", 1_700_000_200),
    ("c.csv", "origin,amount", 1_700_000_300),
    ("d.csv", "Origin,Amount\nlate,3", 1_700_000_050),
]


def drop(folder):
    os.makedirs(folder, exist_ok=True)
    for name, text, mtime in FILES:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (mtime, mtime))


EXPECTED = [
    ("Comma, Town", 5, "insert", 2), ("bad", None, "insert", 3), ("extra", 1, "insert", 3),
    ("late", 3, "insert", 1), ("plain", 7, "insert", 2), ("plain", 9, "insert", 3),
]


def feed_rows(pub):
    return rows(pub.read_feed().select("origin", "amount", "_change_type", "_commit_version"))


def test_one_file_per_version_in_modification_time_order(spark, tmp_path):
    drop(str(tmp_path / "in"))
    ws = Workspace(spark, "stream-test")
    pub = Publisher(ws, str(tmp_path / "in"))
    pub.publish_available()
    assert feed_rows(pub) == EXPECTED
    assert rows(pub.read_table()) == sorted([r[:2] for r in EXPECTED], key=lambda r: (r[0], r[1] is None, r[1]))
    # A restart with no new files adds nothing.
    pub.publish_available()
    assert feed_rows(pub) == EXPECTED


def test_small_versions_cost_few_files(spark, tmp_path, monkeypatch):
    drop(str(tmp_path / "in"))
    pub = Publisher(Workspace(spark, "few-files-test", root=str(tmp_path / "out")), str(tmp_path / "in"))
    writers, write = [], pub._write_batch

    def recording(batch, batch_id):
        writers.append(batch.sparkSession.conf.get(CHECKPOINT_WRITER, None))
        write(batch, batch_id)

    monkeypatch.setattr(pub, "_write_batch", recording)
    pub.publish_available()
    assert [w.rsplit(".", 1)[-1] for w in writers] == ["FileSystemBasedCheckpointFileManager"] * len(FILES)
    assert not spark.conf.get(CHECKPOINT_WRITER, None)
    versions = [*(tmp_path / "out").rglob("_commit_version=*")]
    assert len(versions) == 2 * len(FILES)
    assert not [f for v in versions for f in v.iterdir() if "_SUCCESS" in f.name]


def test_quick_checkpoints_last_until_the_files_are_published(spark, tmp_path, monkeypatch):
    drop(str(tmp_path / "in"))
    pub = Publisher(Workspace(spark, "quick-lists-test", root=str(tmp_path / "out")), str(tmp_path / "in"))
    writers, write = [], pub._write_batch
    # The stream opens its list of files taken with the settings that the publisher's own session has by then.
    monkeypatch.setattr(pub, "_write_batch", lambda *batch: writers.append(spark.conf.get(CHECKPOINT_WRITER, None)) or write(*batch))
    pub.publish_available()
    assert len(writers) == len(FILES) and all(writers)


def test_old_lists_of_files_taken_are_deleted_soon(spark, tmp_path):
    settings = {"spark.sql.streaming.minBatchesToRetain": "1", "spark.sql.streaming.fileSource.log.compactInterval": "2"}
    pub = Publisher(Workspace(spark, "short-lists-test", root=str(tmp_path / "out")), str(tmp_path / "in"))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for run in range(2):
            for i in range(4 * run, 4 * run + 4):  # made-up files
                (tmp_path / "in").mkdir(exist_ok=True)
                (tmp_path / "in" / f"{i}.csv").write_text(f"origin,amount\ntown,{i}")
                os.utime(tmp_path / "in" / f"{i}.csv", (1_700_000_000 + i, 1_700_000_000 + i))
            assert pub.publish_available() == 4
            time.sleep(1.1)
    finally:
        for name in settings:
            spark.conf.unset(name)
    lists = {p.name for p in next((tmp_path / "out").rglob("sources/0")).iterdir()}
    assert "7.compact" in lists and not lists & {"0", "1.compact", "2"}
    assert feed_rows(pub) == [("town", i, "insert", i + 1) for i in range(8)]


def test_versions_are_written_without_caching_their_rows(spark, tmp_path, monkeypatch):
    drop(str(tmp_path / "in"))
    pub = Publisher(Workspace(spark, "uncached-test"), str(tmp_path / "in"))
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: cached.append(df) or df)
    pub.publish_available()
    assert feed_rows(pub) == EXPECTED and not cached


def test_restart_part_way_ends_as_if_it_never_stopped(spark, tmp_path):
    drop(str(tmp_path / "in"))
    ws = Workspace(spark, "restart-test")
    pub = Publisher(ws, str(tmp_path / "in"))
    pub.publish_available(stop_after_batches=2)
    pub.publish_available()
    assert feed_rows(pub) == EXPECTED
    pub.reset()
    assert feed_rows(pub) == []
    pub.publish_available()
    assert feed_rows(pub) == EXPECTED


def test_streaming_sync_equals_batch_sync(spark, tmp_path):
    drop(str(tmp_path / "in"))
    ws = Workspace(spark, "stream-sync-test")
    pub = Publisher(ws, str(tmp_path / "in"))
    pub.publish_available()
    streamed = ReplicaTable(ws, "streamed", REPLICA_SCHEMA).create()
    streaming_sync(streamed, pub.feed_path, ws.path("sync-checkpoint"))
    batch = ReplicaTable(ws, "batch", REPLICA_SCHEMA).create()
    incremental_sync(batch, pub.feed_path)
    assert rows(streamed.read()) == rows(batch.read()) == rows(table_state(pub.read_feed()))
    # Restarting the stream does not apply committed batches again.
    streaming_sync(streamed, pub.feed_path, ws.path("sync-checkpoint"))
    assert rows(streamed.read()) == rows(batch.read())


def test_a_backlog_is_applied_in_version_order_and_resumed_after_a_failure(spark, monkeypatch):
    from builders import feed as build_feed
    from tidemark.sources.feed import write_feed

    ws = Workspace(spark, "backlog-test")
    path = ws.path("feed")
    write_feed(build_feed(spark, [
        ("a", 1, "insert", 1), ("b", 1, "insert", 2), ("a", 2, "update_postimage", 3), ("c", 1, "insert", 5),
        ("c", 1, "delete", 6), ("b", 1, "delete", 7)]), path)
    replica = ReplicaTable(ws, "followed", REPLICA_SCHEMA).create()
    written, replace = [], ReplicaTable.replace

    def failing_once(table, content):
        if len(written) == 2:
            written.append("failure")
            raise OSError("made up for the test")
        replace(table, content)
        written.append(rows(table.read()))

    monkeypatch.setattr(ReplicaTable, "replace", failing_once)
    with pytest.raises(Exception, match="made up for the test"):
        streaming_sync(replica, path, ws.path("backlog-checkpoint"), versions_at_once=2)
    streaming_sync(replica, path, ws.path("backlog-checkpoint"), versions_at_once=2)
    assert written[:3] == [[("a", 1, 1), ("b", 1, 2)], [("a", 2, 3), ("b", 1, 2), ("c", 1, 5)], "failure"]
    assert written[-1] == rows(replica.read()) == [("a", 2, 3)]
    # A version that comes later is applied by the next run.
    write_feed(build_feed(spark, [("d", 4, "insert", 8)]), path)
    streaming_sync(replica, path, ws.path("backlog-checkpoint"), versions_at_once=2)
    assert rows(replica.read()) == [("a", 2, 3), ("d", 4, 8)]
    assert not spark.sql(f"SHOW TABLES IN `{ws.database}` LIKE 'staged_changes*'").where("NOT isTemporary").count()


def test_replaying_a_batch_leaves_table_and_feed_unchanged(spark, tmp_path):
    from pyspark.sql import functions as F

    drop(str(tmp_path / "in"))
    ws = Workspace(spark, "replay-test")
    pub = Publisher(ws, str(tmp_path / "in"))
    pub.publish_available()
    before_feed, before_table = feed_rows(pub), rows(pub.read_table())
    # Run batch 1 (version 2) again, as a restart after a failure before its commit would.  A real
    # replay reuses the batch's logged timestamp; this one is rebuilt by hand, so commit time is not compared.
    batch = spark.read.schema(pub.schema).option("header", True).csv(str(tmp_path / "in" / "b.csv")) \
        .withColumn("_commit_timestamp", F.current_timestamp())
    pub._write_batch(batch, 1)
    assert feed_rows(pub) == before_feed and rows(pub.read_table()) == before_table


def test_rewriting_a_version_replaces_it(spark, tmp_path):
    from builders import feed as build_feed
    from tidemark.sources.feed import read_feed, write_feed

    path = str(tmp_path / "feed")
    write_feed(build_feed(spark, [("a", 1, "insert", 1), ("b", 2, "insert", 2)]), path)
    write_feed(build_feed(spark, [("c", 3, "insert", 2)]), path)
    got = rows(read_feed(spark, path).select("origin", "amount", "_commit_version"))
    assert got == [("a", 1, 1), ("c", 3, 2)]


def test_plain_append_sink_and_create_table(spark, tmp_path):
    from tidemark.plans.replica import create_table
    from tidemark.schemas import TABLE_SCHEMA
    from tidemark.streaming.publish import csv_source, stream_to_table

    drop(str(tmp_path / "in"))
    ws = Workspace(spark, "append-sink")
    table = create_table(ws, "published", TABLE_SCHEMA)
    assert create_table(ws, "published", TABLE_SCHEMA).name == table.name
    q = stream_to_table(csv_source(spark, str(tmp_path / "in")), ws.table("appended"), ws.path("sink-checkpoint"),
                        available_now=True, path=ws.path("appended"))
    q.awaitTermination()
    assert rows(spark.table(ws.table("appended"))) == sorted([r[:2] for r in EXPECTED],
                                                             key=lambda r: (r[0], r[1] is None, r[1]))
    fresh = create_table(ws, "published", TABLE_SCHEMA, spark.createDataFrame([("x", 1)], TABLE_SCHEMA), replace=True)
    assert rows(fresh.read()) == [("x", 1)]


def test_each_trigger_takes_all_files_that_have_landed(spark, tmp_path):
    drop(str(tmp_path / "in"))
    pub = Publisher(Workspace(spark, "interval-test"), str(tmp_path / "in"))
    begun = time.monotonic()
    pub.publish_every(600, lambda: pub.last_version == len(FILES))
    assert feed_rows(pub) == EXPECTED and time.monotonic() - begun < 600


def test_publish_reports_batches_written(spark, tmp_path):
    drop(str(tmp_path / "in"))
    pub = Publisher(Workspace(spark, "count-test"), str(tmp_path / "in"))
    assert pub.publish_available(stop_after_batches=1) >= 1
    assert pub.publish_available() >= 1
    assert pub.publish_available() == 0
    assert feed_rows(pub) == EXPECTED
