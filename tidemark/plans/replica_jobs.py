"""Jobs over recipients' replicas, the change feed and the recipient configuration.

Each job takes the session and the folder of tables (``flight_changes``,
``replica_rows``, ``recipients``, ``sync_requests``, ``origin_snapshots``)
and returns a DataFrame.  Syncs write their replicas into a run-scoped
workspace and return the replica read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge as mg
from tidemark.operators import replicas as rp
from tidemark.operators.changes import compact_changes, earliest_change_per_key, feed_to_changes
from tidemark.operators.state import table_state
from tidemark.plans import recipients as rc
from tidemark.plans.feed_jobs import CHANGE_SET_SQL, CHANGES_SQL, CURRENT_TABLE_SQL, FEED_TABLE, load_feed
from tidemark.plans.replica import ReplicaTable, full_refresh, incremental_sync
from tidemark.schemas import REPLICA_SCHEMA, TABLE_SCHEMA
from tidemark.sources.feed import read_feed
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.workspace import Workspace


def _replica_of(spark: SparkSession, tables_dir: str, recipient_id: int) -> DataFrame:
    rows = read_table(spark, tables_dir, "replica_rows")
    return rows.where(F.col(rp.RECIPIENT) == recipient_id).select(*REPLICA_SCHEMA.fieldNames())


def _whole_feed_change_set(spark: SparkSession, tables_dir: str, join_keys: bool = False) -> DataFrame:
    return compact_changes(load_feed(spark, tables_dir), keep="latest", keep_join_keys=join_keys)


def merge_upsert(spark: SparkSession, tables_dir: str, recipient_id: int = 102) -> DataFrame:
    """The whole feed's change set merged into a replica with the default rules."""
    return mg.apply_changes(_replica_of(spark, tables_dir, recipient_id),
                            _whole_feed_change_set(spark, tables_dir, join_keys=True), mode="upsert")


def merge_guarded(spark: SparkSession, tables_dir: str, recipient_id: int = 102) -> DataFrame:
    """The whole feed's change set merged with the guarded three-clause rule."""
    return mg.apply_changes(_replica_of(spark, tables_dir, recipient_id),
                            _whole_feed_change_set(spark, tables_dir), mode="guarded", one_per_key=True)


def merge_unguarded(spark: SparkSession, tables_dir: str, recipient_id: int = 102) -> DataFrame:
    """The whole feed's change set merged with no version check."""
    return mg.apply_changes(_replica_of(spark, tables_dir, recipient_id),
                            _whole_feed_change_set(spark, tables_dir, join_keys=True), mode="unguarded")


def delete_keys(spark: SparkSession, tables_dir: str, recipient_id: int = 102) -> DataFrame:
    """Replica rows left after removing every key the change set deletes."""
    return mg.delete_by_key(_replica_of(spark, tables_dir, recipient_id), _whole_feed_change_set(spark, tables_dir))


def upsert_keys(spark: SparkSession, tables_dir: str, recipient_id: int = 102) -> DataFrame:
    """Replica with every inserted or updated key replaced by its one new row."""
    return mg.upsert_by_key(_replica_of(spark, tables_dir, recipient_id), _whole_feed_change_set(spark, tables_dir))


def append_changes(spark: SparkSession, tables_dir: str, recipient_id: int = 102) -> DataFrame:
    """Replica plus every non-delete change as a new row."""
    return mg.append_rows(_replica_of(spark, tables_dir, recipient_id), _whole_feed_change_set(spark, tables_dir))


def _sync_one(spark: SparkSession, tables_dir: str, recipient_id: int, mode: str, keep: str, name: str) -> DataFrame:
    ws = Workspace(spark, name)
    table = rc.load_replica(ws, read_table(spark, tables_dir, "replica_rows"), recipient_id)
    incremental_sync(table, table_path(tables_dir, FEED_TABLE), mode=mode, keep=keep)
    return table.read()


def sync_recipient(spark: SparkSession, tables_dir: str, recipient_id: int = 104) -> DataFrame:
    """One recipient's replica after a default-rule incremental sync."""
    return _sync_one(spark, tables_dir, recipient_id, "upsert", "latest", "incremental-sync")


def sync_recipient_guarded_earliest(spark: SparkSession, tables_dir: str, recipient_id: int = 101) -> DataFrame:
    """One recipient's replica after a sync that keeps the earliest changes and merges guarded."""
    return _sync_one(spark, tables_dir, recipient_id, "guarded", "earliest", "guarded-sync")


def sync_recipient_unguarded(spark: SparkSession, tables_dir: str, recipient_id: int = 103) -> DataFrame:
    """One recipient's replica after a sync with unique-newest changes and no version check."""
    return _sync_one(spark, tables_dir, recipient_id, "unguarded", "latest_unique", "unguarded-sync")


def sync_every_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All recipients' replicas after one sync of every active recipient with its own rules."""
    ws = Workspace(spark, "sync-all")
    replicas, _report = rc.sync_all_recipients(
        spark, ws, read_table(spark, tables_dir, "recipients"), read_table(spark, tables_dir, "replica_rows"),
        table_path(tables_dir, FEED_TABLE))
    return replicas


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active recipients' replicas after serving their sync requests in order."""
    ws = Workspace(spark, "request-replay")
    replicas, _log = rc.replay_sync_requests(
        spark, ws, read_table(spark, tables_dir, "recipients"), read_table(spark, tables_dir, "replica_rows"),
        read_table(spark, tables_dir, "sync_requests"), table_path(tables_dir, FEED_TABLE))
    return replicas


def recipient_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipient's sync position."""
    return rp.positions(read_table(spark, tables_dir, "recipients"), read_table(spark, tables_dir, "replica_rows"))


def recipient_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each recipient is behind the feed."""
    return rp.recipient_lag(read_table(spark, tables_dir, "recipients"),
                            read_table(spark, tables_dir, "replica_rows"), load_feed(spark, tables_dir))


def replica_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys, nulls, total amount and position per recipient."""
    return rp.replica_totals(read_table(spark, tables_dir, "recipients"), read_table(spark, tables_dir, "replica_rows"))


def replica_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held more than once in one recipient's replica."""
    return rp.duplicate_keys(read_table(spark, tables_dir, "replica_rows"), [rp.RECIPIENT, "origin"])


def snapshot_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated inside one table extract."""
    return rp.duplicate_keys(read_table(spark, tables_dir, "origin_snapshots"), ["snapshot_id", "origin"])


def next_sync_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys each recipient's next sync will touch."""
    return rp.changed_key_estimate(read_table(spark, tables_dir, "recipients"),
                                   read_table(spark, tables_dir, "replica_rows"), load_feed(spark, tables_dir))


def skipped_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest changes the version guard would skip, per recipient."""
    return rp.stale_changes(read_table(spark, tables_dir, "recipients"),
                            read_table(spark, tables_dir, "replica_rows"), load_feed(spark, tables_dir))


def reconcile_replicas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, extra and different keys of every active replica against the published table."""
    return rp.reconcile(read_table(spark, tables_dir, "recipients"), read_table(spark, tables_dir, "replica_rows"),
                        table_state(load_feed(spark, tables_dir)))


def guarded_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows of guarded, earliest-rule recipients that several changes would modify.

    Each such recipient has its own position, so its change rows are the
    earliest changes of the feed read from that position; one plan per
    recipient of the (small) configuration table, unioned.
    """
    recipients = read_table(spark, tables_dir, "recipients")
    rows = read_table(spark, tables_dir, "replica_rows")
    pos = rp.positions(recipients.where((F.col("merge_mode") == "guarded") & (F.col("keep_rule") == "earliest")), rows)
    outs = []
    for r in sorted(pos.collect(), key=lambda r: r[rp.RECIPIENT]):
        rid, p = int(r[rp.RECIPIENT]), int(r["position"])
        feed = read_feed(spark, table_path(tables_dir, FEED_TABLE), p)
        earliest = earliest_change_per_key(feed_to_changes(feed))
        hits = mg.merge_conflicts(_replica_of(spark, tables_dir, rid), earliest)
        outs.append(hits.select(F.lit(rid).cast("long").alias(rp.RECIPIENT), "*"))
    if not outs:
        return spark.createDataFrame([], "recipient_id long, origin string, amount long, latest_version long, "
                                         "modifying_changes long")
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def refresh_plain_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain replica after a full refresh from the newest table extract.

    The replica is first created holding stale rows (the oldest extract), so
    the refresh visibly replaces whatever it held.
    """
    ws = Workspace(spark, "full-refresh")
    snaps = read_table(spark, tables_dir, "origin_snapshots")
    newest = snaps.select(F.max("snapshot_id")).scalar()
    current = snaps.where(F.col("snapshot_id") == newest).select("origin", "amount")
    oldest = snaps.select(F.min("snapshot_id")).scalar()
    stale = snaps.where(F.col("snapshot_id") == oldest).select("origin", "amount")
    table = ReplicaTable(ws, "plain_replica", TABLE_SCHEMA).create(stale)
    full_refresh(table, current)
    return full_refresh(table, current)




def stream_sync_recipient(spark: SparkSession, tables_dir: str, recipient_id: int = 104) -> DataFrame:
    """One recipient's replica kept current by a streaming sync over the exported feed folder."""
    from tidemark.sources.feed import write_feed
    from tidemark.streaming.sync import streaming_sync

    ws = Workspace(spark, "streaming-sync")
    feed_path = ws.path("share/changes")
    write_feed(load_feed(spark, tables_dir), feed_path, replace_versions=False)
    table = rc.load_replica(ws, read_table(spark, tables_dir, "replica_rows"), recipient_id)
    streaming_sync(table, feed_path, ws.path("_checkpoint"))
    return table.read()


# SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

def _changes_from(position_sql: str) -> str:
    """The latest change set of the feed read from a position given as a scalar SQL expression."""
    return CHANGE_SET_SQL.replace("WHERE _change_type <> 'update_preimage'",
                                  f"WHERE _change_type <> 'update_preimage' AND _commit_version >= ({position_sql})")


def _upsert_merge_sql(target: str, changes: str) -> str:
    """The default merge of a change set (CTE ``c``) into a replica (CTE ``t``)."""
    return f"""
WITH t AS ({target}), c AS ({changes}),
j AS (SELECT t.*, c.amount AS c_amount, c.change_type, c.commit_version,
             c.commit_version IS NOT NULL AND (t.latest_version IS NULL OR t.latest_version < c.commit_version) AS older
      FROM t LEFT JOIN c ON t.origin IS NOT DISTINCT FROM c.origin)
SELECT origin, CASE WHEN older THEN c_amount ELSE amount END AS amount,
       CASE WHEN older THEN commit_version ELSE latest_version END AS latest_version
FROM j WHERE NOT (older AND change_type = 'delete')
UNION ALL
SELECT origin, amount, commit_version FROM c
WHERE change_type <> 'delete' AND NOT EXISTS (SELECT 1 FROM t WHERE t.origin IS NOT DISTINCT FROM c.origin)
"""


REPLICA_102_SQL = "SELECT origin, amount, latest_version FROM replica_rows WHERE recipient_id = 102"

MERGE_UPSERT_SQL = _upsert_merge_sql(REPLICA_102_SQL, CHANGE_SET_SQL)

MERGE_GUARDED_SQL = f"""
WITH t AS ({REPLICA_102_SQL}), c AS ({CHANGE_SET_SQL}),
j AS (SELECT t.*, c.amount AS c_amount, c.change_type, c.commit_version,
             c.change_type IN ('update', 'delete') AND t.latest_version < c.commit_version AS hit
      FROM t LEFT JOIN c ON t.origin = c.origin)
SELECT origin, CASE WHEN hit THEN c_amount ELSE amount END AS amount,
       CASE WHEN hit THEN commit_version ELSE latest_version END AS latest_version
FROM j WHERE NOT (coalesce(hit, false) AND change_type = 'delete')
UNION ALL
SELECT origin, amount, commit_version FROM c
WHERE change_type <> 'delete' AND NOT EXISTS (SELECT 1 FROM t WHERE t.origin = c.origin)
"""

MERGE_UNGUARDED_SQL = f"""
WITH t AS ({REPLICA_102_SQL}), c AS ({CHANGE_SET_SQL}),
j AS (SELECT t.*, c.amount AS c_amount, c.change_type, c.commit_version
      FROM t LEFT JOIN c ON t.origin IS NOT DISTINCT FROM c.origin)
SELECT origin, CASE WHEN commit_version IS NOT NULL THEN c_amount ELSE amount END AS amount,
       coalesce(commit_version, latest_version) AS latest_version
FROM j WHERE change_type IS DISTINCT FROM 'delete'
UNION ALL
SELECT origin, amount, commit_version FROM c
WHERE change_type <> 'delete' AND NOT EXISTS (SELECT 1 FROM t WHERE t.origin IS NOT DISTINCT FROM c.origin)
"""

DELETE_KEYS_SQL = f"""
WITH t AS ({REPLICA_102_SQL}), c AS ({CHANGE_SET_SQL})
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM c WHERE c.change_type = 'delete' AND c.origin IS NOT DISTINCT FROM t.origin)
"""

UPSERT_KEYS_SQL = f"""
WITH t AS ({REPLICA_102_SQL}), c AS ({CHANGE_SET_SQL}), u AS (SELECT * FROM c WHERE change_type IN ('insert', 'update'))
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.origin IS NOT DISTINCT FROM t.origin)
UNION ALL SELECT origin, amount, commit_version FROM u
"""

APPEND_CHANGES_SQL = f"""
WITH t AS ({REPLICA_102_SQL}), c AS ({CHANGE_SET_SQL})
SELECT * FROM t UNION ALL SELECT origin, amount, commit_version FROM c WHERE change_type <> 'delete'
"""

REPLICA_104_SQL = "SELECT origin, amount, latest_version FROM replica_rows WHERE recipient_id = 104"

SYNC_RECIPIENT_SQL = _upsert_merge_sql(
    REPLICA_104_SQL,
    _changes_from("SELECT coalesce(max(latest_version), 0) FROM replica_rows WHERE recipient_id = 104"))

STREAM_SYNC_RECIPIENT_SQL = SYNC_RECIPIENT_SQL

SYNC_RECIPIENT_UNGUARDED_SQL = f"""
WITH t AS (SELECT origin, amount, latest_version FROM replica_rows WHERE recipient_id = 103),
c0 AS ({CHANGES_SQL}),
c1 AS (SELECT * FROM c0 WHERE origin IS NOT NULL
       AND commit_version >= (SELECT coalesce(max(latest_version), 0) FROM t)),
top AS (SELECT *, rank() OVER (PARTITION BY origin ORDER BY commit_version DESC) AS rk FROM c1),
c AS (SELECT * FROM top WHERE rk = 1
      QUALIFY count(*) OVER (PARTITION BY origin) = 1),
j AS (SELECT t.*, c.amount AS c_amount, c.change_type, c.commit_version
      FROM t LEFT JOIN c ON t.origin = c.origin)
SELECT origin, CASE WHEN commit_version IS NOT NULL THEN c_amount ELSE amount END AS amount,
       coalesce(commit_version, latest_version) AS latest_version
FROM j WHERE change_type IS DISTINCT FROM 'delete'
UNION ALL
SELECT origin, amount, commit_version FROM c
WHERE change_type <> 'delete' AND NOT EXISTS (SELECT 1 FROM t WHERE t.origin = c.origin)
"""

POSITIONS_SQL = """
SELECT r.recipient_id, coalesce(max(x.latest_version), 0) AS position
FROM recipients r LEFT JOIN replica_rows x USING (recipient_id) GROUP BY r.recipient_id
"""

RECIPIENT_LAG_SQL = f"""
WITH p AS ({POSITIONS_SQL}),
vt AS (SELECT _commit_version AS v, max(_commit_timestamp) AS ts FROM flight_changes GROUP BY 1),
top AS (SELECT max(v) AS fv FROM vt)
SELECT p.recipient_id, p.position, top.fv AS feed_version, top.fv - p.position AS versions_behind,
       CASE WHEN p.position = 0 THEN NULL ELSE
         CAST(floor((epoch_us((SELECT ts FROM vt WHERE v = top.fv)) - epoch_us(vt.ts)) / 1000000) AS BIGINT) END
         AS lag_seconds
FROM p CROSS JOIN top LEFT JOIN vt ON vt.v = p.position
"""

REPLICA_HEALTH_SQL = """
SELECT r.recipient_id, count(x.recipient_id) AS rows, count(DISTINCT x.origin) AS keys,
       count(x.recipient_id) FILTER (WHERE x.origin IS NULL) AS null_origin_rows,
       count(x.recipient_id) FILTER (WHERE x.latest_version IS NULL) AS null_version_rows,
       coalesce(sum(x.amount), 0) AS total_amount, coalesce(max(x.latest_version), 0) AS position
FROM recipients r LEFT JOIN replica_rows x USING (recipient_id) GROUP BY r.recipient_id
"""

REPLICA_DUPLICATES_SQL = """
SELECT recipient_id, origin, count(*) AS rows, count(DISTINCT amount) AS distinct_amounts
FROM replica_rows GROUP BY recipient_id, origin HAVING count(*) >= 2
"""

SNAPSHOT_DUPLICATES_SQL = """
SELECT snapshot_id, origin, count(*) AS rows, count(DISTINCT amount) AS distinct_amounts
FROM origin_snapshots GROUP BY snapshot_id, origin HAVING count(*) >= 2
"""

SKIPPED_CHANGES_SQL = f"""
WITH p AS ({POSITIONS_SQL}), c AS ({CHANGE_SET_SQL})
SELECT x.recipient_id, x.origin, c.change_type, c.commit_version, x.latest_version AS replica_version
FROM replica_rows x JOIN p USING (recipient_id)
JOIN c ON c.origin IS NOT DISTINCT FROM x.origin AND c.commit_version >= p.position
WHERE x.latest_version IS NOT NULL AND x.latest_version >= c.commit_version
"""

RECONCILE_REPLICAS_SQL = f"""
WITH s AS ({CURRENT_TABLE_SQL}),
a AS (SELECT recipient_id FROM recipients WHERE active),
x AS (SELECT * FROM replica_rows WHERE recipient_id IN (SELECT recipient_id FROM a))
SELECT x.recipient_id, x.origin,
       CASE WHEN s.latest_version IS NULL THEN 'extra' ELSE 'different' END AS status,
       x.amount AS replica_amount, s.amount AS source_amount
FROM x LEFT JOIN s ON x.origin IS NOT DISTINCT FROM s.origin
WHERE s.latest_version IS NULL OR x.amount IS DISTINCT FROM s.amount
UNION ALL
SELECT a.recipient_id, s.origin, 'missing', NULL, s.amount
FROM a CROSS JOIN s
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.recipient_id = a.recipient_id AND x.origin IS NOT DISTINCT FROM s.origin)
"""

GUARDED_MERGE_CONFLICTS_SQL = f"""
WITH g AS (SELECT recipient_id FROM recipients WHERE merge_mode = 'guarded' AND keep_rule = 'earliest'),
p AS (SELECT g.recipient_id, coalesce(max(x.latest_version), 0) AS position
      FROM g LEFT JOIN replica_rows x USING (recipient_id) GROUP BY g.recipient_id),
c AS ({CHANGES_SQL}),
e AS (SELECT p.recipient_id, c.* FROM p JOIN c ON c.commit_version >= p.position
      QUALIFY rank() OVER (PARTITION BY p.recipient_id, c.origin ORDER BY c.commit_version) = 1),
x AS (SELECT *, row_number() OVER () AS row_id FROM replica_rows WHERE recipient_id IN (SELECT recipient_id FROM g))
SELECT x.recipient_id, x.origin, x.amount, x.latest_version, count(*) AS modifying_changes
FROM x JOIN e ON e.recipient_id = x.recipient_id AND e.origin = x.origin
WHERE e.change_type IN ('update', 'delete') AND x.latest_version < e.commit_version
GROUP BY x.row_id, x.recipient_id, x.origin, x.amount, x.latest_version HAVING count(*) >= 2
"""

REFRESH_PLAIN_REPLICA_SQL = """
SELECT origin, amount FROM origin_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM origin_snapshots)
"""


def preview_next_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipient: rows its next default sync would insert, update, delete and leave alone."""
    return rp.sync_preview(read_table(spark, tables_dir, "recipients"),
                           read_table(spark, tables_dir, "replica_rows"), load_feed(spark, tables_dir))


PREVIEW_NEXT_SYNCS_SQL = f"""
WITH p AS ({POSITIONS_SQL}), c AS ({CHANGE_SET_SQL}),
j AS (SELECT x.recipient_id, x.latest_version, c.change_type, c.commit_version, c.origin AS c_origin
      FROM replica_rows x JOIN p USING (recipient_id)
      LEFT JOIN c ON c.origin IS NOT DISTINCT FROM x.origin AND c.commit_version >= p.position),
r AS (SELECT recipient_id,
             count(*) FILTER (WHERE commit_version IS NOT NULL AND (latest_version IS NULL OR latest_version < commit_version)
                              AND change_type <> 'delete') AS updates,
             count(*) FILTER (WHERE commit_version IS NOT NULL AND (latest_version IS NULL OR latest_version < commit_version)
                              AND change_type = 'delete') AS deletes,
             count(*) FILTER (WHERE NOT (commit_version IS NOT NULL AND (latest_version IS NULL OR latest_version < commit_version)))
               AS unchanged
      FROM j GROUP BY recipient_id),
ins AS (SELECT p.recipient_id, count(c.commit_version) AS inserts FROM p
        LEFT JOIN c ON c.commit_version >= p.position AND c.change_type <> 'delete'
          AND NOT EXISTS (SELECT 1 FROM replica_rows x WHERE x.recipient_id = p.recipient_id
                          AND x.origin IS NOT DISTINCT FROM c.origin)
        GROUP BY p.recipient_id)
SELECT p.recipient_id, p.position, ins.inserts, coalesce(r.updates, 0) AS updates,
       coalesce(r.deletes, 0) AS deletes, coalesce(r.unchanged, 0) AS unchanged
FROM p JOIN ins USING (recipient_id) LEFT JOIN r USING (recipient_id)
"""


def droppable_feed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed versions that no active recipient's next sync will read, with their row counts."""
    return rp.feed_retention(read_table(spark, tables_dir, "recipients"),
                             read_table(spark, tables_dir, "replica_rows"), load_feed(spark, tables_dir))


DROPPABLE_FEED_VERSIONS_SQL = """
WITH p AS (SELECT r.recipient_id, coalesce(max(x.latest_version), 0) AS position
           FROM recipients r LEFT JOIN replica_rows x USING (recipient_id) WHERE r.active GROUP BY r.recipient_id)
SELECT _commit_version AS version, count(*) AS rows FROM flight_changes
GROUP BY _commit_version HAVING _commit_version < coalesce((SELECT min(position) FROM p), 0)
"""
