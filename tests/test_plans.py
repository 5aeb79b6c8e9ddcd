"""Physical plans: filters reach the scan, top-1 is reduced before the shuffle, no Python in hot paths."""

from __future__ import annotations

from conftest import tables
from tidemark.operators.changes import compact_changes
from tidemark.operators.merge import apply_changes
from tidemark.sources.feed import read_feed, write_feed


def formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_version_filter_is_a_partition_filter_on_a_feed_folder(spark, tmp_path):
    f = read_feed(spark, f"{tables('sf0.001')}/flight_changes.parquet")
    write_feed(f, str(tmp_path / "feed"))
    text = formatted(read_feed(spark, str(tmp_path / "feed"), 200))
    assert "PartitionFilters: [isnotnull(_commit_version" in text and "(_commit_version#" in text
    assert ">= 200)" in text.split("PartitionFilters:")[1].split("\n")[0]


def test_compaction_is_reduced_before_the_shuffle_and_stays_in_the_jvm(spark):
    f = read_feed(spark, f"{tables('sf0.001')}/flight_changes.parquet")
    text = formatted(compact_changes(f))
    assert "WindowGroupLimit" in text and "Partial" in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("Not(EqualTo(_change_type,update_preimage))" in line for line in pushed)
    assert "EvalPython" not in text and "InPandas" not in text


def test_earliest_changes_are_reduced_before_the_shuffle(spark):
    f = read_feed(spark, f"{tables('sf0.001')}/flight_changes.parquet")
    plan = compact_changes(f, keep="earliest")._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from its end: what comes after the exchange in the text runs before it.
    before_shuffle = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_merge_plans_have_no_cartesian_product_or_python(spark):
    f = read_feed(spark, f"{tables('sf0.001')}/flight_changes.parquet")
    c = compact_changes(f)
    t = spark.read.parquet(f"{tables('sf0.001')}/replica_rows.parquet").drop("recipient_id")
    for mode in ("upsert", "guarded", "unguarded"):
        for strategy in ("shuffle", "broadcast"):
            text = formatted(apply_changes(t, c, mode=mode, strategy=strategy))
            assert "CartesianProduct" not in text and "NestedLoopJoin" not in text and "EvalPython" not in text
    assert "BroadcastHashJoin" in formatted(apply_changes(t, c, strategy="broadcast"))


def test_guarded_merge_compacts_the_feed_once_and_joins_the_replica_once(spark):
    f = read_feed(spark, f"{tables('sf0.001')}/flight_changes.parquet")
    t = spark.read.parquet(f"{tables('sf0.001')}/replica_rows.parquet").drop("recipient_id")
    merged = apply_changes(t, compact_changes(f), mode="guarded", one_per_key=True)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Join") == 1
