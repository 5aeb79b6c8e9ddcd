"""Applying a change set to a versioned replica.

A versioned replica has the table's columns plus ``latest_version``; a change
set has the table's columns plus ``change_type`` and ``commit_version``.  A
merge is a function from (replica, change set) to the new replica.  Three
modes exist:

``upsert`` (default)
    Keys match null-safely.  A replica row is *older* than a change when its
    ``latest_version`` is null or below the change's version.  A delete
    removes the key's older rows; an insert or update sets the payload and
    ``latest_version`` on them; rows that are not older stay.  A non-delete
    change of a key with no replica row adds one row.  Applying the same
    change set twice changes nothing.
``guarded``
    The three clauses of a SQL ``MERGE``: keys match with plain equality (a
    null key never matches); an update or delete applies only when the row's
    ``latest_version`` is below the change's (null never passes); an insert of
    a matched key does nothing; an unmatched non-delete change is added.  A
    replica row that two or more changes would modify is an error.
``unguarded``
    Keys match null-safely and every change wins whatever the versions.

Two physical strategies give the same rows:

``shuffle``
    one full outer join of replica and change set on the key (each side
    shuffled once).  Used for large change sets.
``broadcast``
    the change set is broadcast: a left join updates the replica rows, a
    semi join finds which change keys matched, and the unmatched changes are
    appended.  The replica is scanned twice but never shuffled.  Only for a
    change set whose size has been checked (see ``choose_strategy``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import key_match, with_join_keys
from tidemark.schemas import (CHANGE_TYPE, COMMIT_VERSION, DEFAULT_KEYS, DELETE, INSERT,
                              LATEST_VERSION, UPDATE, payload_columns)

MODES = ("upsert", "guarded", "unguarded")
STRATEGIES = ("shuffle", "broadcast")


class MergeConflictError(RuntimeError):
    """A guarded merge would modify one replica row with several changes."""


def as_replica_rows(changes: DataFrame, keys=DEFAULT_KEYS, payload=None) -> DataFrame:
    """Change rows as replica rows: keys, payload, ``latest_version = commit_version``."""
    payload = payload if payload is not None else payload_columns(changes.columns, keys)
    return changes.select(*keys, *payload, F.col(COMMIT_VERSION).alias(LATEST_VERSION))


def _older(mode: str) -> Column:
    """Whether the matched change may modify the replica row (columns t.*, c.*)."""
    tv, cv = F.col(f"t.{LATEST_VERSION}"), F.col(f"c.{COMMIT_VERSION}")
    if mode == "upsert":
        return tv.isNull() | (tv < cv)
    if mode == "unguarded":
        return F.lit(True)
    if mode == "guarded":
        return F.col(f"c.{CHANGE_TYPE}").isin(UPDATE, DELETE) & (tv < cv)
    raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def apply_changes(target: DataFrame, changes: DataFrame, keys=DEFAULT_KEYS, mode: str = "upsert",
                  strategy: str = "shuffle", one_per_key: bool = False) -> DataFrame:
    """Merge a change set into a versioned replica and return the new replica.

    For ``upsert`` and ``unguarded`` the change set must hold at most one row
    per key (a ``latest`` change set).  ``guarded`` accepts several rows per
    key and raises at run time if a replica row would be modified twice; for
    a change set that is known to have ``one_per_key`` it joins only once.
    """
    keys = list(keys)
    payload = payload_columns(target.columns, keys)
    if mode == "guarded":
        return _apply_guarded(target, changes, keys, payload, one_per_key)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    t, jk = with_join_keys(target, keys)
    t = t.withColumn("_t", F.lit(True)).alias("t")
    c = changes if all(col in changes.columns for col in jk) else with_join_keys(changes, keys)[0]
    c = c.select(*keys, *payload, CHANGE_TYPE, COMMIT_VERSION, *jk).withColumn("_c", F.lit(True)).alias("c")
    on = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"c.{k}") for k in jk])
    has_t, has_c = F.col("t._t").isNotNull(), F.col("c._c").isNotNull()
    is_delete = F.col(f"c.{CHANGE_TYPE}") == DELETE
    if strategy == "shuffle":
        joined = t.join(c, on, "full_outer")
        applies = has_c & _older(mode)
        keep_row = (has_t & ~(applies & is_delete)) | (~has_t & ~is_delete)
        out = [F.when(has_t, F.col(f"t.{k}")).otherwise(F.col(f"c.{k}")).alias(k) for k in keys]
        out += [F.when(has_t & ~applies, F.col(f"t.{p}")).otherwise(F.col(f"c.{p}")).alias(p) for p in payload]
        out.append(F.when(has_t & ~applies, F.col(f"t.{LATEST_VERSION}"))
                   .otherwise(F.col(f"c.{COMMIT_VERSION}")).alias(LATEST_VERSION))
        return joined.where(keep_row).select(*out)
    if strategy == "broadcast":
        cb = F.broadcast(c)
        updated = t.join(cb, on, "left")
        applies = has_c & _older(mode)
        out = [F.col(f"t.{k}").alias(k) for k in keys]
        out += [F.when(applies, F.col(f"c.{p}")).otherwise(F.col(f"t.{p}")).alias(p) for p in payload]
        out.append(F.when(applies, F.col(f"c.{COMMIT_VERSION}")).otherwise(F.col(f"t.{LATEST_VERSION}")).alias(LATEST_VERSION))
        kept = updated.where(~(applies & is_delete)).select(*out)
        matched_keys = target.select(*keys).alias("t").join(
            F.broadcast(changes.select(*keys).alias("c")), key_match("t", "c", keys, True), "left_semi").distinct()
        fresh = changes.where(F.col(CHANGE_TYPE) != DELETE).alias("c").join(
            F.broadcast(matched_keys).alias("m"), key_match("c", "m", keys, True), "left_anti")
        return kept.unionByName(as_replica_rows(fresh, keys, payload))
    raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")


def upsert_effect(target: DataFrame, changes: DataFrame, keys=DEFAULT_KEYS) -> tuple[int, int]:
    """How many keys an ``upsert`` merge of a ``latest`` change set inserts, and how many it updates."""
    live = changes.where(F.col(CHANGE_TYPE) != DELETE).select(*keys, COMMIT_VERSION).alias("c")
    # One row per key: the key is updated if any of its replica rows is older.
    rows = target.groupBy(*keys).agg(F.min(F.coalesce(LATEST_VERSION, F.lit(-1))).alias("_oldest")).alias("t")
    row = live.join(rows, key_match("c", "t", keys), "left").agg(
        F.count(F.when(F.col("_oldest").isNull(), 1)), F.count(F.when(F.col("_oldest") < F.col(COMMIT_VERSION), 1))).first()
    return int(row[0]), int(row[1])


def merge_conflicts(target: DataFrame, changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Replica rows that two or more changes would modify under the guarded rule.

    One output row per replica row (identical rows give identical output
    rows) with ``modifying_changes``, the number of such changes.
    """
    keys = list(keys)
    cols = target.columns
    distinct_rows = target.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    j = distinct_rows.alias("t").join(changes.alias("c"), key_match("t", "c", keys, null_safe=False) & _older("guarded"))
    per_row = j.groupBy(*[F.col(f"t.{c}").alias(c) for c in cols], F.col("t._copies").alias("_copies")).agg(
        F.count(F.lit(1)).alias("modifying_changes"))
    hits = per_row.where(F.col("modifying_changes") >= 2)
    return hits.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))) \
               .select(*cols, "modifying_changes")


def _apply_guarded(target: DataFrame, changes: DataFrame, keys, payload, one_per_key: bool) -> DataFrame:
    """One full outer join of the replica with one change for each key.

    Of several changes to a key, the newest update or delete is joined.  It
    carries the version of the next one, which shows whether that would modify
    the row too.  The others can only add rows, and do so if no row has their key.
    """
    second = F.lit(None).cast("long")
    others = None
    if not one_per_key:
        version = F.when(F.col(CHANGE_TYPE).isin(UPDATE, DELETE), F.col(COMMIT_VERSION))
        newest = Window.partitionBy(*keys).orderBy(version.desc_nulls_last())
        ordered = changes.select("*", F.row_number().over(newest).alias("_order"), F.lead(version).over(newest).alias("_second"))
        others = ordered.where((F.col("_order") > 1) & (F.col(CHANGE_TYPE) != DELETE)).alias("c").join(
            target.select(*keys).alias("t"), key_match("c", "t", keys, null_safe=False), "left_anti")
        changes, second = ordered.where(F.col("_order") == 1), F.col("_second")
    t = target.withColumn("_t", F.lit(True)).alias("t")
    c = changes.select(*keys, *payload, CHANGE_TYPE, COMMIT_VERSION, second.alias("_second")).alias("c")
    has_t = F.col("t._t").isNotNull()
    modifies = F.coalesce(_older("guarded"), F.lit(False))
    conflict = F.raise_error(F.lit("guarded merge: a replica row would be modified by several changes"))
    applies = F.when(modifies & (F.col("c._second") > F.col(f"t.{LATEST_VERSION}")), conflict.cast("boolean")).otherwise(modifies)
    is_delete = F.col(f"c.{CHANGE_TYPE}") == DELETE
    from_change = ~has_t | applies
    out = [F.when(has_t, F.col(f"t.{k}")).otherwise(F.col(f"c.{k}")).alias(k) for k in keys]
    out += [F.when(from_change, F.col(f"c.{p}")).otherwise(F.col(f"t.{p}")).alias(p) for p in payload]
    out.append(F.when(from_change, F.col(f"c.{COMMIT_VERSION}")).otherwise(F.col(f"t.{LATEST_VERSION}")).alias(LATEST_VERSION))
    merged = t.join(c, key_match("t", "c", keys, null_safe=False), "full_outer").where(~(from_change & is_delete)).select(*out)
    return merged if others is None else merged.unionByName(as_replica_rows(others, keys, payload))


def delete_by_key(target: DataFrame, changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Remove every replica row whose key the change set deletes; absent keys are a no-op."""
    deletes = changes.where(F.col(CHANGE_TYPE) == DELETE).select(*keys)
    return target.alias("t").join(deletes.alias("d"), key_match("t", "d", keys, True), "left_anti")


def upsert_by_key(target: DataFrame, changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Replace all rows of each upserted key by one row, and add rows for new keys.

    Inserts and updates act alike and no version is compared.  The change
    set must hold at most one insert or update per key.
    """
    keys = list(keys)
    upserts = changes.where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE))
    untouched = target.alias("t").join(upserts.select(*keys).alias("u"), key_match("t", "u", keys, True), "left_anti")
    return untouched.unionByName(as_replica_rows(upserts, keys, payload_columns(target.columns, keys)))


def append_rows(target: DataFrame, changes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Union-all of the replica and the non-delete changes; nothing is matched or removed."""
    rows = changes.where(F.col(CHANGE_TYPE) != DELETE)
    return target.unionByName(as_replica_rows(rows, list(keys), payload_columns(target.columns, keys)))
