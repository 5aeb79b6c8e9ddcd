"""Multi-recipient jobs checked against a plain-Python model of the default sync rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from conftest import tables
from tidemark.operators.merge import MergeConflictError
from tidemark.plans import replica_jobs as rj


def _pick_key(c):
    origin, amount, kind, version = c
    return (version, kind != "delete", amount is not None, amount if amount is not None else 0, kind == "update")


def model_sync(replica, feed, upto):
    """Default rules: newest change per key from the position, version-guarded null-safe upsert."""
    position = max((lv for _, _, lv in replica if lv is not None), default=0)
    if upto < position:
        return replica
    best = {}
    for origin, amount, kind, version in feed:
        if kind == "update_preimage" or not (position <= version <= upto):
            continue
        c = (origin, amount, "update" if kind == "update_postimage" else kind, version)
        if origin not in best or _pick_key(c) > _pick_key(best[origin]):
            best[origin] = c
    out, present = [], set()
    for origin, amount, lv in replica:
        present.add(origin)
        c = best.get(origin)
        if c is not None and (lv is None or lv < c[3]):
            if c[2] != "delete":
                out.append((origin, c[1], c[3]))
        else:
            out.append((origin, amount, lv))
    for origin, c in best.items():
        if c[2] != "delete" and origin not in present:
            out.append((origin, c[1], c[3]))
    return out


def load(spark, folder):
    path = tables(folder)
    feed = [tuple(r) for r in spark.read.parquet(f"{path}/flight_changes.parquet")
            .select("origin", "amount", "_change_type", "_commit_version").collect()]
    rows = spark.read.parquet(f"{path}/replica_rows.parquet").collect()
    replicas = {}
    for r in rows:
        replicas.setdefault(r["recipient_id"], []).append((r["origin"], r["amount"], r["latest_version"]))
    recipients = {r["recipient_id"]: r for r in spark.read.parquet(f"{path}/recipients.parquet").collect()}
    requests = spark.read.parquet(f"{path}/sync_requests.parquet").collect()
    return path, feed, replicas, recipients, requests


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_replay_matches_the_model(spark, folder):
    path, feed, replicas, recipients, requests = load(spark, folder)
    top = max(v for *_, v in feed)
    expected = Counter()
    for rid, rec in recipients.items():
        if not rec["active"]:
            continue
        state = list(replicas.get(rid, []))
        for req in sorted((q for q in requests if q["recipient_id"] == rid),
                          key=lambda q: (q["requested_at"], q["request_id"])):
            state = model_sync(state, feed, top if req["upto_version"] is None else req["upto_version"])
        expected.update((rid, *row) for row in state)
    got = Counter(tuple(r) for r in rj.replay_requests(spark, path).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sync_all_agrees_with_single_recipient_syncs(spark, folder):
    path, feed, replicas, recipients, _ = load(spark, folder)
    got = Counter(tuple(r) for r in rj.sync_every_recipient(spark, path).collect())
    top = max(v for *_, v in feed)
    expected = Counter()
    for rid, rec in recipients.items():
        rows = replicas.get(rid, [])
        if not rec["active"]:
            expected.update((rid, *row) for row in rows)
        elif rec["merge_mode"] == "upsert":
            expected.update((rid, *row) for row in model_sync(rows, feed, top))
        elif rec["merge_mode"] == "unguarded":
            expected.update((rid, *tuple(r)) for r in rj.sync_recipient_unguarded(spark, path, rid).collect())
        else:
            try:
                synced = rj.sync_recipient_guarded_earliest(spark, path, rid).collect()
                expected.update((rid, *tuple(r)) for r in synced)
            except MergeConflictError:
                # A conflicting guarded sync leaves the replica as it was.
                expected.update((rid, *row) for row in rows)
    assert got == expected


def test_sync_preview_predicts_the_synced_replica(spark):
    path = tables("sf0.001")
    preview = {r["recipient_id"]: r for r in rj.preview_next_syncs(spark, path).collect()}
    p = preview[104]
    synced = rj.sync_recipient(spark, path, 104).count()
    assert p["inserts"] + p["updates"] + p["unchanged"] == synced


def test_no_task_gets_all_rows_of_a_recipient(spark, monkeypatch):
    """The small table of positions is sent to the rows, also where Spark does not know how small it is."""
    from pyspark.sql import DataFrameWriter
    from tidemark.plans.maintenance_jobs import sync_after_cleanup

    plans, write = [], DataFrameWriter.parquet

    def noting(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans.append(sync_after_cleanup(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) > 3 and not re.search("CartesianProduct|SortMergeJoin .*LeftSemi", "\n".join(plans))
