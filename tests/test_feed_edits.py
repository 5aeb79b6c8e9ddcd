"""Withdrawn versions, shared parts, shortened feeds, snapshots and value histories on hand-built feeds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import GOLDEN, feed, replica, rows, ts
from conftest import tables
from tidemark.operators.changes import compact_changes, stage_changes_view
from tidemark.operators.replicas import repairs
from tidemark.operators.state import table_state, value_history
from tidemark.plans.published import PublishedFeed, export_snapshot, read_exported
from tidemark.plans.replica import ReplicaTable, catch_up, create_table, export_table, full_refresh, read_snapshot
from tidemark.schemas import REPLICA_SCHEMA, TABLE_SCHEMA
from tidemark.sources.feed import read_feed
from tidemark.sources.workspace import Workspace


def table(df):
    return rows(table_state(df).select("origin", "amount"))


def test_value_history_by_hand(spark):
    twice = [*GOLDEN, GOLDEN[0], (None, None, "insert", 2), ("A", 10, "insert", 5)]
    assert rows(value_history(feed(spark, twice))) == rows(spark.createDataFrame([
        ("A", 10, 1, 5, ts(1), ts(5)), ("A", 10, 5, None, ts(5), None), ("B", 20, 1, 2, ts(1), ts(2)), ("B", 25, 2, None, ts(2), None),
        ("C", 30, 1, 3, ts(1), ts(3)), ("D", 40, 1, 3, ts(1), ts(3)), ("D", 45, 4, None, ts(4), None), ("E", 50, 4, 5, ts(4), ts(5)),
        (None, None, 2, None, ts(2), None)], value_history(feed(spark, GOLDEN)).schema))


def test_value_history_holds_the_table_at_each_version(spark):
    changes = read_feed(spark, f"{tables('odd')}/flight_changes.parquet")
    history = value_history(changes).cache()
    for version in (1, 90, 240, 360):
        held = history.where((F.col("valid_from_version") <= version) & (F.coalesce("valid_to_version", F.lit(9999)) > version))
        assert Counter(map(tuple, held.select("origin", "amount", "valid_from_version").collect())) \
            == Counter(map(tuple, table_state(changes, as_of=version).collect()))


def test_withdrawn_keys_get_their_old_rows_back(spark):
    published = PublishedFeed(Workspace(spark, "test-withdraw")).create(feed(spark, GOLDEN))
    before = Counter(map(tuple, published.read().collect()))
    assert published.withdraw(2, 3) == 6
    assert table(published.read()) == [("A", 10), ("B", 20), ("C", 30), ("D", 45)]
    assert Counter(map(tuple, published.read().where("_commit_version < 6").collect())) == before


def test_exported_snapshot_is_read_back(spark):
    ws = Workspace(spark, "test-export")
    export_snapshot(table_state(feed(spark, GOLDEN), as_of=2).drop("latest_version"), ws.path("export"), 2)
    snapshot, version = read_exported(spark, ws.path("export"))
    plain = ReplicaTable(ws, "plain", TABLE_SCHEMA).create(spark.createDataFrame([("old", 1)], TABLE_SCHEMA))
    assert rows(full_refresh(plain, snapshot)) == [("A", 10), ("B", 25), ("C", 30), ("D", 40)] and version == 2


def test_staged_view_is_read_in_sql(spark):
    stage_changes_view(compact_changes(feed(spark, GOLDEN)), "changes_to_read")
    out = spark.sql("SELECT origin, amount, change_type, commit_version FROM changes_to_read WHERE change_type <> 'delete'")
    assert rows(out) == [("A", 10, "insert", 1), ("B", 25, "update", 2), ("D", 45, "insert", 4)]


def test_repairs_are_counted(spark):
    def of(df, recipient):
        return df.withColumn("recipient_id", F.lit(recipient).cast("long"))

    before = of(replica(spark, [("A", 1, 1), ("A", 1, 1), ("B", 2, 1), ("C", 3, 1), (None, 4, 1)]), 7)
    after = of(replica(spark, [("A", 1, 1), ("B", 9, 1), ("D", 5, 1), (None, 4, 1)]), 7)
    assert [r.asDict() for r in repairs(before, after).collect()] == [{"recipient_id": 7, "added": 1, "corrected": 1, "removed": 2}]


def test_an_exported_table_refreshes_a_plain_replica_and_feeds_a_versioned_one(spark):
    ws = Workspace(spark, "export-test")
    table = spark.createDataFrame([("A", 10), ("B", 25), ("D", 45), ("D", 45), (None, None)], TABLE_SCHEMA)
    snapshot, changes = export_table(table, feed(spark, GOLDEN), ws.path("share"))
    plain = create_table(ws, "plain")
    for _ in range(2):
        refreshed = full_refresh(plain, read_snapshot(spark, snapshot))
        assert rows(refreshed) == [("A", 10), ("B", 25), ("D", 45), ("D", 45), (None, None)]
    versioned = create_table(ws, "versioned", REPLICA_SCHEMA)
    assert catch_up(versioned, changes, versions_at_once=2) == 6
    assert rows(versioned.read()) == [("A", 10, 1), ("B", 25, 2), ("D", 45, 4)]
