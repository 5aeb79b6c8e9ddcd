"""The published table's content, rebuilt from its change feed.

The state at version v holds, per key, the newest non-pre-image change at or
below v (same pick as the ``latest`` change set) unless that change is a
delete.  Keys compare exactly and a null key is one key.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import key_match
from tidemark.functions.order import within_version_order
from tidemark.operators.changes import feed_to_changes, keep_top_rank, newest_change_per_key
from tidemark.schemas import (CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DEFAULT_KEYS, DELETE, FEED_VERSION, INSERT,
                              LATEST_VERSION, UPDATE, payload_columns)


def table_state(feed: DataFrame, keys=DEFAULT_KEYS, as_of: int | None = None) -> DataFrame:
    """The table at version ``as_of`` (default: the newest): keys, payload, ``latest_version``."""
    if as_of is not None:
        feed = feed.where(F.col(FEED_VERSION) <= F.lit(int(as_of)))
    best = newest_change_per_key(feed_to_changes(feed), keys)
    payload = payload_columns(best.columns, keys)
    return best.where(F.col(CHANGE_TYPE) != DELETE).select(
        *keys, *payload, F.col(COMMIT_VERSION).alias(LATEST_VERSION))


def best_per_key_version(changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """One change per (key, version): the one the newest-change rule prefers inside that version."""
    payload = payload_columns(changes.columns, keys)
    w = Window.partitionBy(*keys, COMMIT_VERSION).orderBy(*within_version_order(changes, CHANGE_TYPE, payload))
    return keep_top_rank(changes.withColumn("_rn", F.row_number().over(w)), "_rn")


def value_history(feed: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Every row each key has had, with the versions and times between which it held.

    Adds ``valid_from_version``, ``valid_to_version`` (of the key's next change,
    deletes included; null if there is none), ``valid_from`` and ``valid_to``.
    The rows with ``valid_from_version <= v`` whose ``valid_to_version`` is null
    or above v are the table at version v.  A key is first reduced to one change
    per version, so a busy one has no more rows than there are versions.
    """
    keys = list(keys)
    changes = feed_to_changes(feed)
    payload = payload_columns(changes.columns, keys)
    times = changes.groupBy(COMMIT_VERSION).agg(F.min(COMMIT_TIMESTAMP).alias("_time"))
    steps = best_per_key_version(changes, keys).join(times, COMMIT_VERSION)
    following = F.lead(F.struct(COMMIT_VERSION, "_time")).over(Window.partitionBy(*keys).orderBy(COMMIT_VERSION))
    return steps.withColumn("_next", following).where(F.col(CHANGE_TYPE) != DELETE).select(
        *keys, *payload, F.col(COMMIT_VERSION).alias("valid_from_version"), F.col(f"_next.{COMMIT_VERSION}").alias("valid_to_version"),
        F.col("_time").alias("valid_from"), F.col("_next._time").alias("valid_to"))


def state_history(feed: DataFrame, keys=DEFAULT_KEYS, amount: str = "amount") -> DataFrame:
    """Rows, total amount and largest ``latest_version`` of the table after every version.

    Per key, only the versions where it changes matter: its best change per
    version gives a step (present or not, amount) that holds until its next
    change.  Steps become per-version deltas, aggregated to one row per
    version, and a running sum over versions gives the totals.  The largest
    ``latest_version`` at v is the newest version whose rows are still all
    or partly unchanged at v; it comes from the same per-version table.
    """
    keys = list(keys)
    steps = best_per_key_version(feed_to_changes(feed), keys)
    present = F.col(CHANGE_TYPE) != DELETE
    amt = F.when(present, F.coalesce(F.col(amount), F.lit(0))).otherwise(F.lit(0))
    per_key = Window.partitionBy(*keys).orderBy(COMMIT_VERSION)
    steps = steps.select(
        *keys, COMMIT_VERSION,
        present.cast("int").alias("_p"), amt.alias("_a"),
        F.lead(COMMIT_VERSION).over(per_key).alias("_next"),
    ).withColumn("_pp", F.coalesce(F.lag("_p").over(per_key), F.lit(0))) \
     .withColumn("_pa", F.coalesce(F.lag("_a").over(per_key), F.lit(0)))
    top = feed.agg(F.max(FEED_VERSION).alias("_max")).where("_max >= 1")  # a sequence from 1 to 0 would count down
    per_version = steps.groupBy(F.col(COMMIT_VERSION).alias("version")).agg(
        F.sum(F.col("_p") - F.col("_pp")).alias("d_rows"),
        F.sum(F.col("_a") - F.col("_pa")).alias("d_amount"),
        F.max(F.when(F.col("_p") == 1, F.coalesce(F.col("_next"), F.lit(2 ** 62)))).alias("reach"),
    )
    versions = top.select(F.explode(F.sequence(F.lit(1).cast("long"), F.col("_max"))).alias("version"))
    table = versions.join(per_version, "version", "left").select(
        "version",
        F.coalesce("d_rows", F.lit(0)).cast("long").alias("d_rows"),
        F.coalesce("d_amount", F.lit(0)).cast("long").alias("d_amount"),
        F.col("reach").cast("long").alias("reach"),
    )
    def _history_sweep(batches):
        """Running state per version (one task over a table with one row per version)."""
        frames = [b for b in batches]
        pdf = pd.concat(frames) if frames else pd.DataFrame(columns=["version", "d_rows", "d_amount", "reach"])
        pdf = pdf.sort_values("version")
        rows = total = 0
        alive: list[tuple[int, int]] = []
        out_rows, out_total, out_max = [], [], []
        for v, dr, da, reach in zip(pdf["version"], pdf["d_rows"], pdf["d_amount"], pdf["reach"]):
            rows += int(dr)
            total += int(da)
            if not pd.isna(reach):
                heapq.heappush(alive, (-int(v), int(reach)))
            while alive and alive[0][1] <= v:
                heapq.heappop(alive)
            out_rows.append(rows)
            out_total.append(total)
            out_max.append(-alive[0][0] if alive else None)
        yield pd.DataFrame({
            "version": pdf["version"].astype("int64").to_numpy(),
            "rows": pd.Series(out_rows, dtype="int64").to_numpy(),
            "total_amount": pd.Series(out_total, dtype="int64").to_numpy(),
            "max_latest_version": pd.array(out_max, dtype="Int64"),
        })

    # One row per version: the sweep's input is bounded by the number of commits.
    return table.repartition(1).mapInPandas(
        _history_sweep, "version long, rows long, total_amount long, max_latest_version long")


def net_changes(feed: DataFrame, from_version: int, to_version: int, keys=DEFAULT_KEYS) -> DataFrame:
    """Net effect between two versions: insert, update or delete per key, with before and after values."""
    keys = list(keys)
    a = table_state(feed, keys, from_version)
    b = table_state(feed, keys, to_version)
    payload = payload_columns(a.columns, keys)
    j = a.alias("a").join(b.alias("b"), key_match("a", "b", keys, null_safe=True), "full_outer")
    in_a, in_b = F.col(f"a.{LATEST_VERSION}").isNotNull(), F.col(f"b.{LATEST_VERSION}").isNotNull()
    same = None
    for p in payload:
        eq = F.col(f"a.{p}").eqNullSafe(F.col(f"b.{p}"))
        same = eq if same is None else same & eq
    kind = F.when(in_a & in_b, F.lit(UPDATE)).when(in_b, F.lit(INSERT)).otherwise(F.lit(DELETE))
    out = j.where(~(in_a & in_b & same)).select(
        *[F.when(in_a, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys],
        kind.alias(CHANGE_TYPE),
        *[F.col(f"a.{p}").alias(f"{p}_before") for p in payload],
        *[F.col(f"b.{p}").alias(f"{p}_after") for p in payload],
        F.col(f"b.{LATEST_VERSION}").alias("version_after"),
    )
    return out
