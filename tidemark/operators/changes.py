"""From a raw change feed to a change set.

A raw feed has the table's columns plus ``_change_type``, ``_commit_version``
and ``_commit_timestamp``.  A change set drops the update pre-images, names
the metadata without the leading underscore, labels post-images ``update``
and keeps changes per key by one of three rules:

``latest``
    one row per key: the newest change (highest version, then sequence,
    then non-delete before delete, then larger payload with null lowest,
    then update before insert).  This is the default: syncing with it makes
    the replica equal the source.
``earliest``
    every row at the key's lowest version, ties and repeats included.  This
    is what a rank-ascending window keeps, and what older recipients did.
``latest_unique``
    rows of non-null keys at the key's highest version, and only keys where
    exactly one such row exists.  Keys with ties at the top are dropped, as
    averaged ranks did in the single-machine recipient.

Top-1 per key is a ``row_number``/``rank`` window filtered to 1, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle: each task keeps
at most the best rows per key, so a hot key is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import with_join_keys
from tidemark.functions.order import newest_first
from tidemark.operators.ranking import number_newest_first
from tidemark.schemas import (CHANGE_TYPE, COMMIT_VERSION, DEFAULT_KEYS,
                              FEED_CHANGE_TYPE, FEED_TO_CHANGE_SET, FEED_VERSION, UPDATE,
                              UPDATE_POSTIMAGE, UPDATE_PREIMAGE, payload_columns)

KEEP_RULES = ("latest", "earliest", "latest_unique")


def rename_change_columns(feed: DataFrame) -> DataFrame:
    """Strip the leading underscore from the three metadata columns."""
    present = {k: v for k, v in FEED_TO_CHANGE_SET.items() if k in feed.columns}
    return feed.withColumnsRenamed(present)


def drop_preimages(df: DataFrame, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Remove update pre-images; they only repeat the row before an update."""
    return df.where(F.col(change_type) != UPDATE_PREIMAGE)


def normalize_change_type(df: DataFrame, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Label update post-images ``update``; inserts and deletes keep their label."""
    ct = F.col(change_type)
    return df.withColumn(change_type, F.when(ct == UPDATE_POSTIMAGE, F.lit(UPDATE)).otherwise(ct))


def feed_to_changes(feed: DataFrame) -> DataFrame:
    """Rename, drop pre-images and relabel: every change of the feed, not yet compacted.

    The pre-image filter is applied to the raw column so it reaches the scan.
    """
    return normalize_change_type(rename_change_columns(drop_preimages(feed, FEED_CHANGE_TYPE)))


def keep_top_rank(df: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Keep rows ranked 1 and drop the rank column."""
    return df.where(F.col(rank_col) == 1).drop(rank_col)


def latest_change_per_key(changes: DataFrame, keys=DEFAULT_KEYS, sequence: str | None = None,
                          name: str = "rn") -> DataFrame:
    """Number every change of a key from newest (1) to oldest with a total tie-break.

    Rows with ``name`` = 1 are exactly the ``latest`` change set.
    """
    payload = payload_columns(changes.columns, keys, exclude=[sequence] if sequence else [])
    return number_newest_first(changes, list(keys), COMMIT_VERSION, CHANGE_TYPE, payload, name, sequence)


def earliest_change_per_key(changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Keep every change at its key's lowest commit version; ties and repeats stay."""
    w = Window.partitionBy(*keys).orderBy(F.col(COMMIT_VERSION).asc())
    return keep_top_rank(changes.withColumn("_rank", F.rank().over(w)), "_rank")


def newest_change_per_key(changes: DataFrame, keys=DEFAULT_KEYS, sequence: str | None = None,
                          keep_join_keys: bool = False) -> DataFrame:
    """Keep one change per key: the first in newest-first order.

    The window is partitioned by non-null stand-ins of the keys (same groups
    as the keys, a null key being one group).  With ``keep_join_keys`` the
    stand-ins stay in the result, so a merge that joins on them reuses this
    partitioning instead of shuffling the change set again.
    """
    payload = payload_columns(changes.columns, keys, exclude=[sequence] if sequence else [])
    keyed, jk = with_join_keys(changes, list(keys))
    w = Window.partitionBy(*jk).orderBy(*newest_first(changes, COMMIT_VERSION, CHANGE_TYPE, payload, sequence))
    out = keep_top_rank(keyed.withColumn("_rn", F.row_number().over(w)), "_rn")
    return out if keep_join_keys else out.drop(*jk)


def unique_newest_per_key(changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Keep a non-null key's change at its highest version only when it is the only one there."""
    keyed = changes.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    w = Window.partitionBy(*keys).orderBy(F.col(COMMIT_VERSION).desc())
    top = keep_top_rank(keyed.withColumn("_rank", F.rank().over(w)), "_rank")
    alone = top.withColumn("_ties", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return alone.where(F.col("_ties") == 1).drop("_ties")


def compact_changes(feed: DataFrame, keys=DEFAULT_KEYS, keep: str = "latest",
                    sequence: str | None = None, keep_join_keys: bool = False) -> DataFrame:
    """Turn a raw feed into a change set with the chosen keep rule (see module doc).

    ``keep_join_keys`` (``latest`` only) keeps the key stand-ins for a merge that follows.
    """
    changes = feed_to_changes(feed)
    if keep == "latest":
        return newest_change_per_key(changes, keys, sequence, keep_join_keys)
    if keep == "earliest":
        return earliest_change_per_key(changes, keys)
    if keep == "latest_unique":
        return unique_newest_per_key(changes, keys)
    raise ValueError(f"keep must be one of {KEEP_RULES}, not {keep!r}")


def stage_changes_view(changes: DataFrame, name: str) -> DataFrame:
    """Name a change set so SQL can read it; returns the change set unchanged."""
    changes.createOrReplaceTempView(name)
    return changes


def preview_changes(feed: DataFrame, n: int = 5, keys=DEFAULT_KEYS) -> DataFrame:
    """The first ``n`` changes by version, key (nulls first), change type and payload (nulls first).

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one merge
    of n rows per task, so it never sorts the feed.
    """
    payload = payload_columns(feed.columns, keys)
    order = [F.col(FEED_VERSION).asc()] + [F.col(k).asc_nulls_first() for k in keys] \
        + [F.col(FEED_CHANGE_TYPE).asc()] + [F.col(p).asc_nulls_first() for p in payload]
    return feed.orderBy(*order).limit(n)

