"""Sync positions and health reports over recipients' versioned replicas.

``replica_rows`` holds every recipient's replica in one table with a
``recipient_id`` column; ``recipients`` is the small configuration table
(one row per recipient: merge mode, keep rule, active flag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import key_match
from tidemark.operators.changes import compact_changes
from tidemark.schemas import (CHANGE_TYPE, COMMIT_VERSION, DEFAULT_KEYS, FEED_TIMESTAMP, FEED_VERSION,
                              LATEST_VERSION)
from tidemark.sources.feed import version_times

RECIPIENT = "recipient_id"


def high_water_mark(df: DataFrame, column: str = LATEST_VERSION, default: int = 0) -> DataFrame:
    """One row, ``position``: the largest non-null value of ``column``, or ``default``."""
    return df.agg(F.coalesce(F.max(column), F.lit(default).cast("long")).alias("position"))


def sync_position(df: DataFrame, column: str = LATEST_VERSION, default: int = 0) -> int:
    """The high-water mark as a Python int (one aggregated value reaches the driver)."""
    return int(high_water_mark(df, column, default).first()[0])


def changes_of_recipients(changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Each recipient's change set, from one ``latest`` change set of the whole feed.

    A key's newest change is also the newest since a recipient's position, or
    the key has not changed since.  So the feed is compacted once for all
    recipients, and each takes the changes from its own position on.
    ``positions`` has one row per recipient.
    """
    return changes.join(F.broadcast(positions.select(RECIPIENT, "position")), F.col(COMMIT_VERSION) >= F.col("position")).drop("position")


def positions(recipients: DataFrame, replica_rows: DataFrame) -> DataFrame:
    """``recipient_id, position`` for every recipient, 0 for an empty or version-less replica."""
    marks = replica_rows.groupBy(RECIPIENT).agg(F.max(LATEST_VERSION).alias("_p"))
    return recipients.select(RECIPIENT).join(marks, RECIPIENT, "left") \
                     .select(RECIPIENT, F.coalesce(F.col("_p"), F.lit(0).cast("long")).alias("position"))


def repairs(before: DataFrame, after: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per recipient, the rows that a repair added, corrected and removed (repeated rows of a key included)."""
    on = [RECIPIENT, *keys]
    payload = [c for c in after.columns if c not in on]
    old = before.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*payload)).alias("_old")).alias("o")
    both = old.join(after.select(*on, F.struct(*payload).alias("_new")).alias("n"), key_match("o", "n", on), "full_outer")
    n = F.coalesce("_n", F.lit(0))
    return both.groupBy(F.coalesce(f"o.{RECIPIENT}", f"n.{RECIPIENT}").alias(RECIPIENT)).agg(
        F.count(F.when(n == 0, 1)).alias("added"),
        F.count(F.when((n > 0) & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")), 1)).alias("corrected"),
        F.sum(n - F.when(F.col("_new").isNotNull() & (n > 0), 1).otherwise(0)).alias("removed"))


def recipient_lag(recipients: DataFrame, replica_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """How far each replica is behind the feed, in versions and in whole seconds (rounded down)."""
    times = version_times(feed)
    feed_version = feed.select(F.max(FEED_VERSION)).scalar()
    newest_time = times.where(F.col(FEED_VERSION) == feed_version).select(F.max(FEED_TIMESTAMP)).scalar()
    pos = positions(recipients, replica_rows)
    j = pos.join(times.withColumnRenamed(FEED_VERSION, "position"), "position", "left")
    micros = F.unix_micros(newest_time) - F.unix_micros(F.col(FEED_TIMESTAMP))
    lag = F.when(F.col("position") == 0, F.lit(None)).otherwise(F.floor(micros / F.lit(1_000_000)))
    return j.select(RECIPIENT, "position", feed_version.cast("long").alias("feed_version"),
                    (feed_version - F.col("position")).cast("long").alias("versions_behind"),
                    lag.cast("long").alias("lag_seconds"))


def replica_totals(recipients: DataFrame, replica_rows: DataFrame, key: str = "origin",
                   amount: str = "amount") -> DataFrame:
    """Rows, distinct keys, null keys, null versions, total amount and position per recipient."""
    figures = replica_rows.groupBy(RECIPIENT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("keys"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_origin_rows"),
        F.count(F.when(F.col(LATEST_VERSION).isNull(), 1)).alias("null_version_rows"),
        F.sum(amount).alias("total_amount"),
        F.max(LATEST_VERSION).alias("position"),
    )
    j = recipients.select(RECIPIENT).join(figures, RECIPIENT, "left")
    names = ["rows", "keys", "null_origin_rows", "null_version_rows", "total_amount", "position"]
    return j.select(RECIPIENT, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])


def duplicate_keys(df: DataFrame, group_cols, value_col: str = "amount") -> DataFrame:
    """Groups with two or more rows: their row count and distinct non-null values."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(value_col).alias(f"distinct_{value_col}s")
    ).where(F.col("rows") >= 2)


def changed_key_estimate(recipients: DataFrame, replica_rows: DataFrame, feed: DataFrame,
                         key: str = "origin", lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct keys each recipient's next sync will touch.

    One HyperLogLog sketch per commit version (merged map-side), then for
    each version the union of the sketches at and above it; a recipient at
    position p reads the union at p.  lgConfigK 14 keeps the relative
    standard error under 1%.  Keys are sketched by their hash, because a sketch
    passes over empty strings.
    """
    sketches = feed.where(F.col(key).isNotNull()).groupBy(FEED_VERSION).agg(
        F.hll_sketch_agg(F.xxhash64(key), lg_config_k).alias("_sk"))
    top = feed.agg(F.max(FEED_VERSION).alias("_max"))
    every = top.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("_max"))).alias(FEED_VERSION))
    # One row per version: the suffix union runs over the commit count, not the data.
    suffix = Window.orderBy(F.col(FEED_VERSION).desc()).rowsBetween(Window.unboundedPreceding, 0)
    unions = every.join(sketches, FEED_VERSION, "left").select(
        F.col(FEED_VERSION).alias("position"), F.hll_union_agg("_sk").over(suffix).alias("_u"))
    pos = positions(recipients, replica_rows)
    j = pos.join(unions, "position", "left")
    est = F.coalesce(F.hll_sketch_estimate("_u"), F.lit(0)).cast("double")
    return j.select(RECIPIENT, "position", est.alias("estimated_keys"))


def stale_changes(recipients: DataFrame, replica_rows: DataFrame, feed: DataFrame,
                  keys=DEFAULT_KEYS) -> DataFrame:
    """Newest changes per recipient that the version guard would skip.

    A recipient at position p syncs the ``latest`` change set of versions
    >= p.  Because the newest change of a key is the same whichever lower
    bound is used (as long as it lies at or above the bound), that change
    set is the whole feed's change set restricted to ``commit_version >= p``,
    computed once for all recipients.
    """
    keys = list(keys)
    changes = compact_changes(feed, keys, keep="latest")
    with_rows = replica_rows.join(recipients.select(RECIPIENT), RECIPIENT, "left_semi")
    pos = positions(recipients, replica_rows)
    rr = with_rows.join(F.broadcast(pos), RECIPIENT)
    lv, cv = F.col(f"r.{LATEST_VERSION}"), F.col(f"c.{COMMIT_VERSION}")
    on = key_match("r", "c", keys, null_safe=True) & (cv >= F.col("r.position")) & lv.isNotNull() & (lv >= cv)
    pairs = rr.alias("r").join(changes.alias("c"), on)
    return pairs.select(F.col(f"r.{RECIPIENT}").alias(RECIPIENT), *[F.col(f"r.{k}").alias(k) for k in keys],
                        F.col(f"c.{CHANGE_TYPE}").alias(CHANGE_TYPE), cv.alias(COMMIT_VERSION),
                        lv.alias("replica_version"))


def reconcile(recipients: DataFrame, replica_rows: DataFrame, source: DataFrame, keys=DEFAULT_KEYS,
              amount: str = "amount") -> DataFrame:
    """Missing, extra and different keys of every active recipient against the source table.

    The active recipient ids come in as a scalar subquery (an array); each
    source key carries the set of recipients holding it (bounded by the
    recipient count), so missing keys come from one join, not one pass per
    recipient.
    """
    keys = list(keys)
    active = recipients.where(F.col("active"))
    ids = active.select(F.sort_array(F.collect_set(RECIPIENT))).scalar()
    rr = replica_rows.join(F.broadcast(active.select(RECIPIENT)), RECIPIENT, "left_semi")
    j = rr.alias("r").join(source.alias("s"), key_match("r", "s", keys, True), "left")
    has_s = F.col(f"s.{LATEST_VERSION}").isNotNull()
    status = F.when(~has_s, F.lit("extra")).when(
        ~F.col(f"r.{amount}").eqNullSafe(F.col(f"s.{amount}")), F.lit("different"))
    extra_diff = j.select(F.col(f"r.{RECIPIENT}").alias(RECIPIENT), *[F.col(f"r.{k}").alias(k) for k in keys],
                          status.alias("status"), F.col(f"r.{amount}").alias("replica_amount"),
                          F.col(f"s.{amount}").alias("source_amount")).where(F.col("status").isNotNull())
    holders = rr.groupBy(*keys).agg(F.collect_set(RECIPIENT).alias("_holders"))
    m = source.alias("s").join(holders.alias("h"), key_match("s", "h", keys, True), "left")
    lacking = F.array_except(ids, F.coalesce(F.col("h._holders"), F.array().cast("array<bigint>")))
    missing = m.select(*[F.col(f"s.{k}").alias(k) for k in keys], F.col(f"s.{amount}").alias("source_amount"),
                       F.explode(lacking).alias(RECIPIENT)).select(
        RECIPIENT, *keys, F.lit("missing").alias("status"),
        F.lit(None).cast("long").alias("replica_amount"), "source_amount")
    return extra_diff.unionByName(missing)


def sync_preview(recipients: DataFrame, replica_rows: DataFrame, feed: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Dry run of every recipient's next default sync: rows inserted, updated, deleted and left alone.

    Uses the same shortcut as ``stale_changes``: the change set from
    position p is the whole feed's newest-change set restricted to versions
    >= p.  Replica rows are classified by one join with that change set;
    inserts are the non-delete changes at or above p minus those whose key
    the replica holds, where the first term comes from a per-version count
    table (one row per version) summed from the top.
    """
    keys = list(keys)
    changes = compact_changes(feed, keys, keep="latest")
    pos = positions(recipients, replica_rows)
    rr = replica_rows.join(F.broadcast(pos), RECIPIENT)
    lv, cv = F.col(f"r.{LATEST_VERSION}"), F.col(f"c.{COMMIT_VERSION}")
    in_range = cv >= F.col("r.position")
    j = rr.alias("r").join(changes.alias("c"), key_match("r", "c", keys, True) & in_range, "left")
    matched = cv.isNotNull()
    older = matched & (lv.isNull() | (lv < cv))
    is_delete = F.col(f"c.{CHANGE_TYPE}") == "delete"
    per_row = j.groupBy(F.col(f"r.{RECIPIENT}").alias(RECIPIENT)).agg(
        F.count(F.when(older & ~is_delete, 1)).alias("updates"),
        F.count(F.when(older & is_delete, 1)).alias("deletes"),
        F.count(F.when(~older, 1)).alias("unchanged"),
    )
    held = j.where(matched & ~is_delete).select(F.col(f"r.{RECIPIENT}").alias(RECIPIENT),
                                                *[F.col(f"c.{k}").alias(k) for k in keys]).distinct() \
            .groupBy(RECIPIENT).agg(F.count(F.lit(1)).alias("_held"))
    live = changes.where(F.col(CHANGE_TYPE) != "delete").groupBy(COMMIT_VERSION).agg(F.count(F.lit(1)).alias("_n"))
    top = feed.agg(F.max(FEED_VERSION).alias("_max"))
    every = top.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("_max"))).alias(COMMIT_VERSION))
    # One row per version: the running total from the top is over the commit count, not the data.
    from_top = Window.orderBy(F.col(COMMIT_VERSION).desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_or_above = every.join(live, COMMIT_VERSION, "left").select(
        F.col(COMMIT_VERSION).alias("position"), F.sum(F.coalesce("_n", F.lit(0))).over(from_top).alias("_live"))
    out = pos.join(at_or_above, "position", "left").join(per_row, RECIPIENT, "left").join(held, RECIPIENT, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        RECIPIENT, "position",
        (F.coalesce("_live", zero) - F.coalesce("_held", zero)).cast("long").alias("inserts"),
        F.coalesce("updates", zero).cast("long").alias("updates"),
        F.coalesce("deletes", zero).cast("long").alias("deletes"),
        F.coalesce("unchanged", zero).cast("long").alias("unchanged"),
    )


def feed_retention(recipients: DataFrame, replica_rows: DataFrame, feed: DataFrame,
                   include_inactive: bool = False) -> DataFrame:
    """Feed versions below every recipient's position, which no next sync reads again.

    A sync reads from its position inclusive, so versions strictly below the
    lowest position are safe to drop.  Inactive recipients are left out by
    default (one that comes back starts with a full refresh).  Output:
    ``version, rows``, one row per such version present in the feed.
    """
    chosen = recipients if include_inactive else recipients.where(F.col("active"))
    floor = positions(chosen, replica_rows).select(F.min("position")).scalar()
    return feed.groupBy(F.col(FEED_VERSION).alias("version")).agg(F.count(F.lit(1)).alias("rows")) \
               .where(F.col("version") < F.coalesce(floor, F.lit(0)))
