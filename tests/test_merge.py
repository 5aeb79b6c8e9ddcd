"""Merge modes on hand-built feeds: the golden five-version feed and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import GOLDEN, feed, replica, rows
from tidemark.operators.changes import compact_changes, earliest_change_per_key, feed_to_changes
from tidemark.operators.merge import (append_rows, apply_changes, delete_by_key, merge_conflicts,
                                      upsert_by_key)

SOURCE = [("A", 10, 1), ("B", 25, 2), ("D", 45, 4)]
AT_V1 = [("A", 10, 1), ("B", 20, 1), ("C", 30, 1), ("D", 40, 1)]


def sync(spark, start, keep, mode, strategy="shuffle"):
    target = replica(spark, start)
    pos = max([v for _, _, v in start if v is not None], default=0)
    f = feed(spark, GOLDEN).where(F.col("_commit_version") >= pos)
    return rows(apply_changes(target, compact_changes(f, keep=keep), mode=mode, strategy=strategy))


@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
@pytest.mark.parametrize("start", [[], AT_V1])
def test_default_rules_make_the_replica_equal_the_source(spark, start, strategy):
    assert sync(spark, start, "latest", "upsert", strategy) == SOURCE


@pytest.mark.parametrize("start", [[], AT_V1])
def test_unguarded_with_unique_newest_changes(spark, start):
    assert sync(spark, start, "latest_unique", "unguarded") == SOURCE


def test_guarded_from_empty_and_from_version_one(spark):
    assert sync(spark, [], "latest", "guarded") == SOURCE
    # The re-inserted D stays stale: a matched insert does nothing in a guarded merge.
    assert sync(spark, AT_V1, "latest", "guarded") == [("A", 10, 1), ("B", 25, 2), ("D", 40, 1)]


@pytest.mark.parametrize("start", [[], AT_V1])
def test_earliest_guarded_keeps_the_oldest_changes(spark, start):
    expected = [("A", 10, 1), ("B", 20, 1), ("C", 30, 1), ("D", 40, 1), ("E", 50, 4)]
    assert sync(spark, start, "earliest", "guarded") == expected


def changes(spark, feed_rows, keep="latest"):
    return compact_changes(feed(spark, feed_rows), keep=keep)


def test_edge_cases_with_default_rules(spark):
    def run(start, feed_rows, **kw):
        return rows(apply_changes(replica(spark, start), changes(spark, feed_rows), **kw))

    assert run([("X", 1, 1)], []) == [("X", 1, 1)]
    assert run([], [("X", 1, "update_postimage", 2)]) == [("X", 1, 2)]
    assert run([], [("X", 1, "delete", 2)]) == []
    for kind in ("update_postimage", "delete"):
        for v in (4, 5):
            assert run([("X", 9, 5)], [("X", 1, kind, v)]) == [("X", 9, 5)]
    assert run([("X", 1, 1)], [("X", 1, "delete", 2), ("X", 2, "insert", 2)]) == [("X", 2, 2)]
    assert run([], [("X", 1, "insert", 1), ("X", 2, "insert", 1)]) == [("X", 2, 1)]
    assert run([("X", 1, 1)], [("X", 1, "update_preimage", 2), ("X", None, "update_postimage", 2)]) == [("X", None, 2)]
    assert run([("X", 1, None)], [("X", 2, "update_postimage", 1)]) == [("X", 2, 1)]
    assert run([("X", 1, None)], [("X", 2, "update_postimage", 1)], mode="guarded") == [("X", 1, None)]
    # A repeated append: the sync keeps the newest row.
    assert run([], [("X", 1, "insert", 1), ("X", 2, "insert", 2)]) == [("X", 2, 2)]


def test_null_key_is_one_key_by_default_and_never_matches_when_guarded(spark):
    once = apply_changes(replica(spark, []), changes(spark, [(None, 1, "insert", 1)]))
    twice = apply_changes(once, changes(spark, [(None, 1, "insert", 1)]))
    assert rows(twice) == [(None, 1, 1)]
    g1 = apply_changes(replica(spark, []), changes(spark, [(None, 1, "insert", 1)]), mode="guarded")
    g2 = apply_changes(g1, changes(spark, [(None, 1, "insert", 1)]), mode="guarded")
    assert rows(g2) == [(None, 1, 1), (None, 1, 1)]


def test_earliest_keeps_ties(spark):
    c = earliest_change_per_key(feed_to_changes(feed(spark, [("X", 1, "insert", 1), ("X", 2, "insert", 1),
                                                             ("X", 3, "update_postimage", 2)])))
    assert sorted(r["amount"] for r in c.collect()) == [1, 2]


def test_guarded_merge_fails_on_several_modifying_changes(spark):
    target = replica(spark, [("X", 1, 1), ("X", 1, 1), ("Y", 5, 1)])
    c = earliest_change_per_key(feed_to_changes(feed(spark, [
        ("X", 2, "update_postimage", 3), ("X", 3, "update_postimage", 3), ("Y", 6, "insert", 3)])))
    hits = rows(merge_conflicts(target, c))
    assert hits == [("X", 1, 1, 2), ("X", 1, 1, 2)]
    with pytest.raises(Exception, match="modified by several changes"):
        apply_changes(target, c, mode="guarded").collect()


def test_guarded_merge_of_several_changes_to_a_key(spark):
    target = replica(spark, [("A", 1, 5), ("A", 1, 5), ("A", 2, 9), ("B", 3, None), ("C", 4, 1), (None, 5, 1)])
    # A: only version 7 is newer than two of the rows.  D: not in the replica, so all but the delete are added.
    c = feed_to_changes(feed(spark, [
        ("A", 10, "update_postimage", 7), ("A", 11, "update_postimage", 5), ("A", 12, "insert", 8),
        ("B", 13, "delete", 9), ("C", 14, "insert", 3), ("C", 15, "delete", 2),
        ("D", 16, "insert", 2), ("D", 16, "insert", 2), ("D", 17, "update_postimage", 3), ("D", 18, "delete", 4),
        (None, 19, "insert", 2), (None, 20, "update_postimage", 3), (None, 21, "delete", 4)]))
    assert rows(apply_changes(target, c, mode="guarded")) == rows(replica(spark, [
        ("A", 10, 7), ("A", 10, 7), ("A", 2, 9), ("B", 3, None),
        ("D", 16, 2), ("D", 16, 2), ("D", 17, 3), (None, 5, 1), (None, 19, 2), (None, 20, 3)]))


@pytest.mark.parametrize("start", [[], AT_V1, [(None, 1, 1), ("A", 1, None), ("D", 9, 3), ("D", 9, 3)]])
def test_guarded_merge_with_one_change_for_each_key_needs_no_second_join(spark, start):
    c = compact_changes(feed(spark, GOLDEN))
    once = apply_changes(replica(spark, start), c, mode="guarded", one_per_key=True)
    assert rows(once) == rows(apply_changes(replica(spark, start), c, mode="guarded"))


def test_delete_upsert_and_append_by_key(spark):
    target = replica(spark, [("A", 1, 1), ("A", 1, 1), ("B", 2, 1), (None, 3, 1)])
    c = changes(spark, [("A", 9, "delete", 2), ("B", 7, "update_postimage", 2), ("C", 8, "insert", 2),
                        (None, 4, "delete", 2)])
    assert rows(delete_by_key(target, c)) == [("B", 2, 1)]
    assert rows(upsert_by_key(target, c)) == [("A", 1, 1), ("A", 1, 1), ("B", 7, 2), ("C", 8, 2), (None, 3, 1)]
    assert rows(append_rows(target, c)) == sorted(
        [("A", 1, 1), ("A", 1, 1), ("B", 2, 1), (None, 3, 1), ("B", 7, 2), ("C", 8, 2)],
        key=lambda r: tuple((x is None, x) for x in r))


def test_wider_schema_passes_payload_through(spark):
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("k1", T.StringType()), T.StructField("k2", T.LongType()),
        T.StructField("s", T.StructType([T.StructField("a", T.LongType())])),
        T.StructField("arr", T.ArrayType(T.StringType())),
        T.StructField("m", T.MapType(T.StringType(), T.LongType())),
        T.StructField("d", T.DecimalType(10, 2)),
        T.StructField("_change_type", T.StringType()), T.StructField("_commit_version", T.LongType()),
        T.StructField("_commit_timestamp", T.TimestampType()),
    ])
    from decimal import Decimal
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    f = spark.createDataFrame([
        ("a", 1, (1,), ["x"], {"p": 1}, Decimal("1.50"), "insert", 1, t0),
        ("a", 1, (2,), ["y"], {"p": 2}, Decimal("2.50"), "update_postimage", 2, t0),
        ("a", 2, (3,), ["z"], {"q": 3}, Decimal("3.50"), "insert", 1, t0),
    ], schema)
    c = compact_changes(f, keys=["k1", "k2"])
    tgt_schema = T.StructType(schema.fields[:6] + [T.StructField("latest_version", T.LongType())])
    target = spark.createDataFrame([], tgt_schema)
    out = {(r["k1"], r["k2"]): r for r in apply_changes(target, c, keys=["k1", "k2"]).collect()}
    assert out[("a", 1)]["s"]["a"] == 2 and out[("a", 1)]["m"] == {"p": 2} and out[("a", 1)]["latest_version"] == 2
    assert out[("a", 2)]["d"] == Decimal("3.50") and out[("a", 2)]["arr"] == ["z"]
