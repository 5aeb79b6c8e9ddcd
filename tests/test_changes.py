"""Compaction and numbering checked against brute-force window computations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import feed, rows
from conftest import tables
from tidemark.functions.order import newest_first
from tidemark.operators.changes import (compact_changes, feed_to_changes, latest_change_per_key,
                                        preview_changes, unique_newest_per_key)
from tidemark.sources.feed import read_feed


def load(spark, folder="sf0.001"):
    return read_feed(spark, f"{tables(folder)}/flight_changes.parquet")


def test_numbering_equals_one_window_per_key(spark):
    changes = feed_to_changes(load(spark, "odd")).drop("commit_timestamp")
    ours = latest_change_per_key(changes)
    w = Window.partitionBy("origin").orderBy(*newest_first(changes, "commit_version", "change_type", ["amount"]))
    brute = changes.withColumn("rn", F.row_number().over(w).cast("int"))
    assert rows(ours) == rows(brute)


def test_rn_one_is_the_change_set(spark):
    f = load(spark)
    numbered = latest_change_per_key(feed_to_changes(f).drop("commit_timestamp")).where("rn = 1").drop("rn")
    assert rows(numbered) == rows(compact_changes(f).drop("commit_timestamp"))


def test_ties_and_tie_break_order(spark):
    f = feed(spark, [
        ("X", 5, "insert", 3), ("X", 5, "update_postimage", 3), ("X", None, "update_postimage", 3),
        ("X", 9, "delete", 3), ("X", 100, "insert", 2),
        ("Y", 1, "insert", 1), ("Y", 1, "insert", 1),
        (None, 1, "insert", 1), (None, 2, "delete", 2),
    ])
    best = {r["origin"]: (r["amount"], r["change_type"], r["commit_version"]) for r in compact_changes(f).collect()}
    assert best == {"X": (5, "update", 3), "Y": (1, "insert", 1), None: (2, "delete", 2)}
    # Keys with several rows at their newest version are dropped by the unique-newest rule.
    unique = {r["origin"] for r in unique_newest_per_key(feed_to_changes(f)).collect()}
    assert unique == set()


def test_preview_orders_nulls_first(spark):
    f = feed(spark, [("b", 1, "insert", 1), (None, 2, "insert", 1), ("a", None, "insert", 1), ("a", 1, "insert", 1),
                     ("a", 0, "insert", 0)])
    got = [(r["origin"], r["amount"]) for r in preview_changes(f, 4).collect()]
    assert got == [("a", 0), (None, 2), ("a", None), ("a", 1)]


def test_change_set_from_a_position_is_the_whole_change_set_cut_at_it(spark):
    from builders import rows as sorted_rows
    from tidemark.plans.replica_jobs import recipient_positions

    path = tables("sf0.01")
    whole = compact_changes(load(spark, "sf0.01"))
    for r in recipient_positions(spark, path).collect():
        p = r["position"]
        direct = compact_changes(read_feed(spark, f"{path}/flight_changes.parquet", p))
        assert sorted_rows(direct) == sorted_rows(whole.where(F.col("commit_version") >= p)), p
