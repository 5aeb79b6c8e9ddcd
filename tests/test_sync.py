"""Incremental sync laws on well-formed feeds, and replica table behaviour."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from builders import GOLDEN, feed, rows
from tidemark.operators.merge import MergeConflictError
from tidemark.operators.state import table_state
from tidemark.plans.replica import ReplicaTable, incremental_sync
from tidemark.schemas import REPLICA_SCHEMA
from tidemark.sources.feed import write_feed
from tidemark.sources.workspace import Workspace

STATES = st.lists(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 3), max_size=4),
                  min_size=1, max_size=4)


def well_formed_feed(states):
    """Changes turning each state into the next, one version per state (version 1 is the first)."""
    out, prev = [], {}
    for v, cur in enumerate(states, start=1):
        for k in sorted(set(prev) | set(cur)):
            if k in cur and k not in prev:
                out.append((k, cur[k], "insert", v))
            elif k in prev and k not in cur:
                out.append((k, prev[k], "delete", v))
            elif prev[k] != cur[k]:
                out += [(k, prev[k], "update_preimage", v), (k, cur[k], "update_postimage", v)]
        prev = cur
    return out


def publish(spark, ws, feed_rows):
    path = ws.path("feed")
    write_feed(feed(spark, feed_rows), path)
    return path


@settings(max_examples=5, deadline=None)
@given(STATES, st.integers(1, 4))
def test_sync_equals_source_and_is_repeatable(spark, states, split):
    ws = Workspace(spark, "sync-law")
    changes = well_formed_feed(states)
    path = publish(spark, ws, changes)
    expected = rows(table_state(feed(spark, changes)))
    one = ReplicaTable(ws, "one", REPLICA_SCHEMA).create()
    incremental_sync(one, path)
    assert rows(one.read()) == expected
    incremental_sync(one, path)
    assert rows(one.read()) == expected
    # Syncing in two steps (through an intermediate version) gives the same replica.
    two = ReplicaTable(ws, "two", REPLICA_SCHEMA).create()
    incremental_sync(two, path, upto_version=min(split, len(states)))
    incremental_sync(two, path)
    assert rows(two.read()) == expected


def test_guarded_conflict_writes_nothing(spark):
    ws = Workspace(spark, "sync-conflict")
    path = publish(spark, ws, [("X", 2, "update_postimage", 3), ("X", 3, "update_postimage", 3)])
    table = ReplicaTable(ws, "r", REPLICA_SCHEMA).create(
        spark.createDataFrame([("X", 1, 1)], REPLICA_SCHEMA))
    before = table.location
    with pytest.raises(MergeConflictError):
        incremental_sync(table, path, mode="guarded", keep="earliest")
    assert table.location == before and rows(table.read()) == [("X", 1, 1)]


def test_empty_replica_has_position_zero_and_bound_below_position_reads_nothing(spark):
    ws = Workspace(spark, "sync-bounds")
    path = publish(spark, ws, GOLDEN)
    table = ReplicaTable(ws, "r", REPLICA_SCHEMA).create()
    res = incremental_sync(table, path, upto_version=2)
    assert res.position_before == 0 and res.position_after == 2
    assert rows(table.read()) == [("A", 10, 1), ("B", 25, 2), ("C", 30, 1), ("D", 40, 1)]
    res = incremental_sync(table, path, upto_version=1)
    assert res.changes == 0 and rows(table.read()) == [("A", 10, 1), ("B", 25, 2), ("C", 30, 1), ("D", 40, 1)]
    incremental_sync(table, path)
    assert rows(table.read()) == [("A", 10, 1), ("B", 25, 2), ("D", 45, 4)]


def test_workspace_refuses_to_delete_foreign_paths(spark, tmp_path):
    ws = Workspace(spark, "guard")
    with pytest.raises(ValueError):
        ws.remove(str(tmp_path))


def test_broadcast_limit_follows_the_session(spark):
    from tidemark.plans.replica import broadcast_limit, choose_strategy

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64MB")
        assert broadcast_limit(spark) == 64 * 1024 * 1024
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert choose_strategy(10, broadcast_limit(spark)) == "shuffle"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert choose_strategy(10, broadcast_limit(spark)) == "broadcast"


def test_replica_deletes_old_folders_once_their_time_is_over(spark):
    import os

    ws = Workspace(spark, "retention")
    table = ReplicaTable(ws, "r", REPLICA_SCHEMA, keep_seconds=0).create()
    first = table.location
    for n in range(3):
        table.replace(spark.createDataFrame([("X", n, n)], REPLICA_SCHEMA))
    assert rows(table.read()) == [("X", 2, 2)]
    local = first.replace("file:", "")
    if os.path.isabs(local):
        assert not os.path.exists(local)
        assert os.path.exists(table.location.replace("file:", ""))
