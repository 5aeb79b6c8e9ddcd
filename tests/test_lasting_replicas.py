"""Replicas that later sessions open, syncs that break off, and keys of every type."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from builders import GOLDEN, feed, replica, rows
from conftest import tables
from tidemark.operators.merge import apply_changes
from tidemark.plans.bucketed import BucketedReplica
from tidemark.plans.replica import ReplicaTable, incremental_sync
from tidemark.plans.replica_jobs import sync_recipient
from tidemark.sources.feed import write_feed
from tidemark.sources.records import Records
from tidemark.sources.workspace import Workspace


def test_records_are_numbered_and_never_replaced(spark, tmp_path):
    records = Records(spark, str(tmp_path / "records"))
    assert records.latest() is None
    records.add({"a": 1})
    Records(spark, str(tmp_path / "records")).add({"a": "é"})
    assert records.latest() == {"a": "é"} and records.all() == [{"a": 1}, {"a": "é"}]


def test_a_reader_outlives_later_syncs(spark):
    table = ReplicaTable(Workspace(spark, "test-readers"), "replica").create(replica(spark, [("A", 1, 1)]))
    reader = spark.read.parquet(table.location)
    for version in range(2, 6):
        table.replace(replica(spark, [("A", 1, version)]))
    assert rows(reader) == [("A", 1, 1)]
    brief = ReplicaTable(Workspace(spark, "test-readers"), "replica", keep_seconds=0).create(replica(spark, [("A", 1, 1)]))
    first = brief.location
    brief.replace(replica(spark, []))
    brief.replace(replica(spark, [("A", 1, 2)]))
    assert not brief.ws.exists(first) and rows(brief.read()) == [("A", 1, 2)]


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_a_bucketed_sync_is_finished_after_a_crash(spark, tmp_path, stop_after):
    def crash(done, _):
        if done == stop_after:
            raise Stop

    start = [("A", 10, 1), ("B", 20, 1), ("C", 30, 1), ("D", 40, 1), ("own", 7, None), (None, 1, 1)]
    write_feed(feed(spark, GOLDEN), str(tmp_path / "feed"))
    plain = ReplicaTable(Workspace(spark, "test-buckets"), "replica").create(replica(spark, start))
    incremental_sync(plain, str(tmp_path / "feed"), view=None)
    bucketed = BucketedReplica(Workspace(spark, "test-buckets"), "replica").create(replica(spark, start), 5)
    before = bucketed.state()["folders"]
    if stop_after:
        with pytest.raises(Stop):
            bucketed.sync(str(tmp_path / "feed"), after_bucket=crash)
        # What is published meanwhile waits for the sync after the recovery.
        write_feed(feed(spark, [("A", 99, "insert", 6)]), str(tmp_path / "feed"))
    touched = bucketed.sync(str(tmp_path / "feed"))
    assert rows(bucketed.read()) == rows(plain.read())
    if not stop_after:
        untouched = set(range(5)) - set(touched)
        assert {b: f for b, f in before.items() if int(b) in untouched} == \
            {b: f for b, f in bucketed.state()["folders"].items() if int(b) in untouched}
    else:
        bucketed.sync(str(tmp_path / "feed"))
        assert ("A", 99, 6) in rows(bucketed.read())


@pytest.mark.parametrize("buckets", [1, 7])
def test_bucketed_sync_equals_a_plain_one(spark, buckets):
    held = spark.read.parquet(f"{tables('sf0.001')}/replica_rows.parquet").where("recipient_id = 104").drop("recipient_id")
    bucketed = BucketedReplica(Workspace(spark, "test-buckets"), "replica").create(held, buckets)
    bucketed.sync(f"{tables('sf0.001')}/flight_changes.parquet")
    assert rows(bucketed.read()) == rows(sync_recipient(spark, tables("sf0.001")))


@pytest.mark.parametrize("kind, values", [
    ("array<string>", [["a, b"], ["a", "b"], [None], [], None]),
    ("struct<x:string,y:int>", [("a", None), ("a", 1), (None, None), None]),
    ("decimal(20,2)", [1, 2, None]),
    ("timestamp", [dt.datetime(2026, 10, 25, 0, 30, tzinfo=dt.timezone.utc), dt.datetime(2026, 10, 25, 1, 30, tzinfo=dt.timezone.utc), None]),
])
def test_keys_of_other_types_stay_apart(spark, kind, values):
    """The two times are both half past two where clocks are put back that night."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        keys = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"n long, k {kind}" if "decimal" not in kind else "n long, k int") \
            .withColumn("k", F.col("k").cast(kind))
        target = keys.select("k", F.lit(0).cast("long").alias("amount"), F.lit(1).cast("long").alias("latest_version")).where("n > 0")
        changes = keys.select("k", F.col("n").alias("amount"), F.lit("update").alias("change_type"), F.lit(2).cast("long").alias("commit_version"))
        expected = sorted((str(r.k), r.n, 2) for r in keys.collect())
        for strategy in ("shuffle", "broadcast"):
            out = apply_changes(target, changes, ["k"], strategy=strategy).collect()
            assert sorted((str(r.k), r.amount, r.latest_version) for r in out) == expected, strategy
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
