"""Checks and summaries of a collected change feed.

Every report is an aggregation keyed by what it reports on (version, key,
(key, version) or the full row), so Spark combines rows map-side before the
shuffle and a hot key never has to be gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import key_match, with_join_keys
from tidemark.operators.changes import feed_to_changes
from tidemark.operators.state import best_per_key_version
from tidemark.schemas import (CHANGE_TYPE, COMMIT_VERSION, DEFAULT_KEYS, DELETE, FEED_CHANGE_TYPE,
                              FEED_TIMESTAMP, FEED_VERSION, INSERT, UPDATE_POSTIMAGE, UPDATE_PREIMAGE,
                              payload_columns)


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One copy of each distinct feed row; rows that differ in any column all stay."""
    return feed.dropDuplicates()


def busiest_keys(feed: DataFrame, n: int = 10, key: str = "origin") -> DataFrame:
    """The ``n`` non-null keys with the most feed rows, with their share of all rows.

    The total is a scalar subquery over the feed (a row count, which Parquet
    answers from metadata), not a join.
    """
    total = feed.select(F.count(F.lit(1))).scalar()
    counts = feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(n) \
                 .select(key, "rows", (F.col("rows") / total).alias("share"))


def key_history(feed: DataFrame, key: str = "origin") -> DataFrame:
    """Every feed row of the busiest non-null key (ties go to the smallest key)."""
    busiest = busiest_keys(feed, 1, key).select(key)
    return feed.join(F.broadcast(busiest), key, "left_semi")


def change_type_counts(feed: DataFrame, key: str = "origin") -> DataFrame:
    """Per commit version: rows of each change type and distinct non-null keys touched."""
    ct = F.col(FEED_CHANGE_TYPE)
    return feed.groupBy(FEED_VERSION).agg(
        F.max(FEED_TIMESTAMP).alias(FEED_TIMESTAMP),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ct == INSERT, 1)).alias("inserts"),
        F.count(F.when(ct == UPDATE_PREIMAGE, 1)).alias("update_preimages"),
        F.count(F.when(ct == UPDATE_POSTIMAGE, 1)).alias("update_postimages"),
        F.count(F.when(ct == DELETE, 1)).alias("deletes"),
        F.countDistinct(key).alias("keys"),
    )


def version_gaps(feed: DataFrame) -> DataFrame:
    """Versions from 1 to the highest present that have no feed row at all."""
    present = feed.select(F.col(FEED_VERSION).alias("version")).distinct()
    top = feed.agg(F.max(FEED_VERSION).alias("_max")).where("_max >= 1")  # a sequence from 1 to 0 would count down
    every = top.select(F.explode(F.sequence(F.lit(1).cast("long"), F.col("_max"))).alias("version"))
    return every.join(present, "version", "left_anti")


def tied_changes(feed: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """(key, version) groups of non-pre-image rows with two or more rows, and how many are distinct."""
    rows = feed.where(F.col(FEED_CHANGE_TYPE) != UPDATE_PREIMAGE)
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*keys, FEED_VERSION).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).where(F.col("rows") >= 2)


def reinserted_keys(feed: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Keys deleted and later inserted again.

    Per key: ``delete_version`` is its lowest delete version with an insert
    above it, ``reinsert_version`` the lowest insert above that and
    ``reinserts`` the number of distinct versions above it holding an insert.
    Works on one row per (key, version), bounded per key by the number of versions.
    """
    keys = list(keys)
    ct = F.col(FEED_CHANGE_TYPE)
    kv = feed.groupBy(*keys, FEED_VERSION).agg(
        F.max((ct == INSERT).cast("int")).alias("_ins"), F.max((ct == DELETE).cast("int")).alias("_del"))
    whole = Window.partitionBy(*keys)
    v = F.col(FEED_VERSION)
    kv = kv.withColumn("_last_ins", F.max(F.when(F.col("_ins") == 1, v)).over(whole))
    kv = kv.withColumn("_d", F.min(F.when((F.col("_del") == 1) & (v < F.col("_last_ins")), v)).over(whole))
    after = (F.col("_ins") == 1) & (v > F.col("_d"))
    return kv.where(F.col("_d").isNotNull()).groupBy(*keys).agg(
        F.first("_d").alias("delete_version"),
        F.min(F.when(after, v)).alias("reinsert_version"),
        F.count(F.when(after, 1)).alias("reinserts"),
    )


def preimage_mismatch(feed: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Distinct update pre-images that disagree with the key's previous state in the feed.

    The previous state of a pre-image at version v is the key's best
    non-pre-image change below v.  It is found with an as-of lookup on one
    row per (key, version) rather than by scanning the key's history.
    """
    keys = list(keys)
    payload = payload_columns(feed.columns, keys)
    keyed = feed.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    pre = keyed.where(F.col(FEED_CHANGE_TYPE) == UPDATE_PREIMAGE) \
               .select(*keys, F.col(FEED_VERSION).alias(COMMIT_VERSION), *payload).distinct()
    best = best_per_key_version(feed_to_changes(keyed), keys)
    marks = best.select(*keys, COMMIT_VERSION, F.lit(1).alias("_has")) \
        .unionByName(pre.select(*keys, COMMIT_VERSION, F.lit(0).alias("_has"))) \
        .groupBy(*keys, COMMIT_VERSION).agg(F.max("_has").alias("_has"))
    earlier = Window.partitionBy(*keys).orderBy(COMMIT_VERSION).rowsBetween(Window.unboundedPreceding, -1)
    prior = marks.withColumn("_prior", F.max(F.when(F.col("_has") == 1, F.col(COMMIT_VERSION))).over(earlier))
    p = pre.alias("p").join(prior.alias("m"), key_match("p", "m", keys, False)
                            & (F.col(f"p.{COMMIT_VERSION}") == F.col(f"m.{COMMIT_VERSION}")))
    p = p.select(*[F.col(f"p.{c}").alias(c) for c in pre.columns], F.col("m._prior").alias("_prior"))
    j = p.alias("p").join(best.alias("b"), key_match("p", "b", keys, False)
                          & (F.col("p._prior") == F.col(f"b.{COMMIT_VERSION}")), "left")
    has_prior = F.col(f"b.{COMMIT_VERSION}").isNotNull()
    same = None
    for c in payload:
        eq = F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}"))
        same = eq if same is None else same & eq
    bad = ~has_prior | (F.col(f"b.{CHANGE_TYPE}") == DELETE) | ~same
    prior_type = F.when(F.col(f"b.{CHANGE_TYPE}") == "update", F.lit(UPDATE_POSTIMAGE)).otherwise(F.col(f"b.{CHANGE_TYPE}"))
    return j.where(bad).select(
        *[F.col(f"p.{k}").alias(k) for k in keys],
        F.col(f"p.{COMMIT_VERSION}").alias(FEED_VERSION),
        *[F.col(f"p.{c}").alias(c) for c in payload],
        F.col(f"b.{COMMIT_VERSION}").alias("prior_version"),
        prior_type.alias("prior_change_type"),
        *[F.col(f"b.{c}").alias(f"prior_{c}") for c in payload],
    )


def validate_feed(feed: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Every distinct feed row with the problems found, as ``copies`` and sorted ``reasons``.

    Reasons: ``null_origin`` (a key column is null), ``repeated`` (the row
    occurs more than once), ``unpaired_image`` (an update image whose key and
    version hold unequal numbers of distinct pre- and post-images) and
    ``orphan`` (an update image or delete with no insert of its key at the
    same or a lower version).  Rows without problems have an empty list.
    """
    keys = list(keys)
    ct = F.col(FEED_CHANGE_TYPE)
    # Cluster once by (key stand-ins, version): the row counts, the per-(key, version)
    # image counts and the join back all reuse it, and a hot key stays spread over versions.
    keyed, jk = with_join_keys(feed, keys)
    clustered = keyed.repartition(*jk, FEED_VERSION)
    rows = clustered.groupBy(*jk, *feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    images = rows.groupBy(*jk, FEED_VERSION).agg(
        F.count(F.when(ct == UPDATE_PREIMAGE, 1)).alias("_pre"),
        F.count(F.when(ct == UPDATE_POSTIMAGE, 1)).alias("_post"),
        F.min(F.when(ct == INSERT, F.col(FEED_VERSION))).alias("_ins_here"),
    )
    # One row per (key, version): the key's first insert comes from a window bounded by its versions.
    images = images.withColumn("_first_ins", F.min("_ins_here").over(Window.partitionBy(*jk)))
    j = rows.join(images.select(*jk, FEED_VERSION, "_pre", "_post", "_first_ins"), [*jk, FEED_VERSION], "left")
    is_image = ct.isin(UPDATE_PREIMAGE, UPDATE_POSTIMAGE)
    null_key = None
    for k in keys:
        nk = F.col(k).isNull()
        null_key = nk if null_key is None else null_key | nk
    checks = [
        ("null_origin", null_key),
        ("orphan", (is_image | (ct == DELETE))
         & (F.col("_first_ins").isNull() | (F.col("_first_ins") > F.col(FEED_VERSION)))),
        ("repeated", F.col("copies") > 1),
        ("unpaired_image", is_image & (F.col("_pre") != F.col("_post"))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return j.select(*feed.columns, "copies", reasons.alias("reasons"))
