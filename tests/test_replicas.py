"""Replica reports whose result is not exact: checked against a brute-force count."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables
from tidemark.plans.replica_jobs import next_sync_size


def test_changed_key_estimate_is_within_five_percent(spark):
    path = tables("sf0.01")
    est = {r["recipient_id"]: (r["position"], r["estimated_keys"]) for r in next_sync_size(spark, path).collect()}
    feed = spark.read.parquet(f"{path}/flight_changes.parquet")
    for rid, (position, estimate) in est.items():
        exact = feed.where((F.col("_commit_version") >= position) & F.col("origin").isNotNull()) \
                    .select("origin").distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact, (rid, position, estimate, exact)
