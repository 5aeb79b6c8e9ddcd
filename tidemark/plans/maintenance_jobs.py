"""Jobs that keep a published feed in order and start recipients from it.

Each takes the session and the folder of tables (``flight_changes``,
``replica_rows``, ``recipients``), works on a copy of the feed in a workspace of
its own, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import replicas as rp
from tidemark.operators.feed_edits import visible_part
from tidemark.operators.state import table_state, value_history
from tidemark.plans.feed_jobs import load_feed
from tidemark.plans.published import PublishedFeed, export_snapshot, read_exported
from tidemark.plans.recipients import sync_together
from tidemark.plans.replica import ReplicaTable, full_refresh, incremental_sync
from tidemark.schemas import FEED_SCHEMA, LATEST_VERSION, TABLE_SCHEMA
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import Workspace


def amount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount each origin has had, with the versions and times between which it held."""
    return value_history(load_feed(spark, tables_dir))


def withdraw_faulty_load(spark: SparkSession, tables_dir: str, first_version: int = 241, last_version: int = 300) -> DataFrame:
    """The new feed version that takes back a range of versions without losing later changes."""
    feed = PublishedFeed(Workspace(spark, "withdraw")).create(load_feed(spark, tables_dir))
    version = feed.withdraw(first_version, last_version)
    return feed.read(version).drop("_commit_timestamp")


def shorten_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed after its versions that every active recipient has passed were reduced to one row per living key."""
    feed = PublishedFeed(Workspace(spark, "rebase")).create(load_feed(spark, tables_dir))
    active = read_table(spark, tables_dir, "recipients").where("active")
    passed = rp.positions(active, read_table(spark, tables_dir, "replica_rows")).agg(F.min("position")).first()[0]
    feed.rebase(passed or 0)
    return feed.read()


def onboard_recipient(spark: SparkSession, tables_dir: str, version: int = 180) -> DataFrame:
    """A new recipient's replica: started from a snapshot as of ``version``, then synced with the changes since."""
    ws = Workspace(spark, "onboarding")
    feed = PublishedFeed(ws).create(load_feed(spark, tables_dir))
    export_snapshot(table_state(feed.read(), as_of=version).drop(LATEST_VERSION), ws.path("export"), version)

    snapshot, as_of = read_exported(spark, ws.path("export"))
    full_refresh(ReplicaTable(ws, "plain", TABLE_SCHEMA).create(), snapshot)
    replica = ReplicaTable(ws, "versioned").create(snapshot.withColumn(LATEST_VERSION, F.lit(as_of).cast("long")))
    incremental_sync(replica, feed.path, from_version=as_of)
    return replica.read()


def share_large_amounts(spark: SparkSession, tables_dir: str, least: int = 1000) -> DataFrame:
    """The change feed of the part of the table with amounts from ``least`` on; its rows are also exported."""
    ws = Workspace(spark, "shared-part")
    part = visible_part(load_feed(spark, tables_dir), F.col("amount") >= least).select(*FEED_SCHEMA.fieldNames())
    feed = PublishedFeed(ws).create(part)
    export_snapshot(table_state(feed.read()).drop(LATEST_VERSION), ws.path("export"), feed.top_version())
    return feed.read()


def repair_replicas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active replica as the published table stood at its position; what was mended is reported beside it.

    The intervals of the value history give the table at all positions at once.
    """
    ws = Workspace(spark, "repair")
    rows = read_table(spark, tables_dir, "replica_rows")
    at = rp.positions(read_table(spark, tables_dir, "recipients").where("active"), rows)
    held = (F.col("valid_from_version") <= F.col("position")) & (F.col("valid_to_version").isNull() | (F.col("valid_to_version") > F.col("position")))
    right = value_history(load_feed(spark, tables_dir)).join(at, held).select(
        rp.RECIPIENT, "origin", "amount", F.col("valid_from_version").alias(LATEST_VERSION))
    repaired = ws.save_table(right, "replicas")
    ws.save_table(rp.repairs(rows.join(at, rp.RECIPIENT, "left_semi"), spark.read.table(repaired)), "report")
    return spark.read.table(repaired)


def sync_after_cleanup(spark: SparkSession, tables_dir: str, first_version: int = 181) -> DataFrame:
    """All active replicas after feed versions below ``first_version`` were deleted.

    Replicas whose position lies before that would miss changes: they start
    again from a snapshot exported before the deletion.
    """
    ws = Workspace(spark, "cleanup")
    feed = PublishedFeed(ws).create(load_feed(spark, tables_dir))
    export_snapshot(table_state(feed.read()).drop(LATEST_VERSION), ws.path("export"), feed.top_version())
    feed.delete_below(first_version)

    rows = read_table(spark, tables_dir, "replica_rows")
    at = rp.positions(read_table(spark, tables_dir, "recipients").where("active"), rows)
    snapshot, version = read_exported(spark, ws.path("export"))
    restarted = snapshot.withColumn(LATEST_VERSION, F.lit(version).cast("long")).join(F.broadcast(at), F.col("position") < first_version)
    synced, _ = sync_together(ws, at.where(F.col("position") >= first_version), rows, feed.path)
    columns = [F.col(c) for c in ("origin", "amount", LATEST_VERSION)]
    return (restarted.select(rp.RECIPIENT, F.lit(True).alias("restarted"), *columns)
                     .unionByName(synced.select(rp.RECIPIENT, F.lit(False).alias("restarted"), *columns)))


# SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

_RANKED = """
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY _commit_version DESC, _change_type = 'delete',
                             amount DESC NULLS LAST, _commit_timestamp) AS rn
FROM flight_changes WHERE _change_type <> 'update_preimage'
"""

AMOUNT_HISTORY_SQL = """
WITH counting AS (
  SELECT origin, _commit_version AS v, amount, _change_type,
         row_number() OVER (PARTITION BY origin, _commit_version ORDER BY _change_type = 'delete', amount DESC NULLS LAST) AS rn
  FROM flight_changes WHERE _change_type <> 'update_preimage'),
times AS (SELECT _commit_version AS v, min(_commit_timestamp) AS t FROM flight_changes GROUP BY 1),
steps AS (SELECT *, lead(v) OVER (PARTITION BY origin ORDER BY v) AS next FROM counting WHERE rn = 1)
SELECT origin, amount, steps.v, next, a.t, b.t
FROM steps JOIN times a ON a.v = steps.v LEFT JOIN times b ON b.v = steps.next WHERE _change_type <> 'delete'
"""

WITHDRAW_FAULTY_LOAD_SQL = f"""
WITH now AS (SELECT * FROM ({_RANKED}) WHERE rn = 1 AND _commit_version BETWEEN 241 AND 300),
before AS (SELECT * FROM ({_RANKED.replace("WHERE", "WHERE _commit_version < 241 AND")}) WHERE rn = 1 AND _change_type <> 'delete'),
pairs AS (SELECT n.origin, n.amount AS now, b.amount AS before, n._change_type <> 'delete' AS is_now, b.rn IS NOT NULL AS was
          FROM now n LEFT JOIN before b ON n.origin IS NOT DISTINCT FROM b.origin),
undone AS (
  SELECT origin, now AS amount, 'delete' AS kind FROM pairs WHERE is_now AND NOT was
  UNION ALL SELECT origin, before, 'insert' FROM pairs WHERE was AND NOT is_now
  UNION ALL SELECT origin, now, 'update_preimage' FROM pairs WHERE was AND is_now AND now IS DISTINCT FROM before
  UNION ALL SELECT origin, before, 'update_postimage' FROM pairs WHERE was AND is_now AND now IS DISTINCT FROM before)
SELECT *, (SELECT max(_commit_version) + 1 FROM flight_changes) FROM undone
"""

SHORTEN_FEED_SQL = f"""
WITH positions AS (SELECT recipient_id, coalesce(max(latest_version), 0) AS p
                   FROM recipients LEFT JOIN replica_rows USING (recipient_id) WHERE active GROUP BY 1),
c AS (SELECT coalesce(min(p), 0) AS c FROM positions)
SELECT origin, amount, 'insert', _commit_version, _commit_timestamp
FROM ({_RANKED.replace("WHERE", "WHERE _commit_version < (SELECT c FROM c) AND")}) WHERE rn = 1 AND _change_type <> 'delete'
UNION ALL
SELECT origin, amount, _change_type, _commit_version, _commit_timestamp FROM flight_changes WHERE _commit_version >= (SELECT c FROM c)
"""

ONBOARD_RECIPIENT_SQL = f"""
WITH old AS (SELECT * FROM ({_RANKED.replace("WHERE", "WHERE _commit_version <= 180 AND")}) WHERE rn = 1 AND _change_type <> 'delete'),
new AS (SELECT * FROM ({_RANKED}) WHERE rn = 1 AND _commit_version >= 180)
SELECT origin, amount, greatest(_commit_version, 180) FROM new
WHERE _change_type <> 'delete'
UNION ALL
SELECT origin, amount, 180 FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.origin IS NOT DISTINCT FROM old.origin)
"""

SHARE_LARGE_AMOUNTS_SQL = """
WITH counting AS (
  SELECT *, row_number() OVER (PARTITION BY origin, _commit_version ORDER BY _change_type = 'delete', amount DESC NULLS LAST) AS rn
  FROM flight_changes WHERE _change_type <> 'update_preimage'),
states AS (SELECT origin, _commit_version AS v, _commit_timestamp AS t,
                  CASE WHEN _change_type <> 'delete' AND amount >= 1000 THEN amount END AS now FROM counting WHERE rn = 1),
pairs AS (SELECT *, lag(now) OVER (PARTITION BY origin ORDER BY v) AS old FROM states)
SELECT origin, now, 'insert', v, t FROM pairs WHERE old IS NULL AND now IS NOT NULL
UNION ALL SELECT origin, old, 'delete', v, t FROM pairs WHERE old IS NOT NULL AND now IS NULL
UNION ALL SELECT origin, old, 'update_preimage', v, t FROM pairs WHERE old <> now
UNION ALL SELECT origin, now, 'update_postimage', v, t FROM pairs WHERE old <> now
"""

_POSITIONS = """SELECT recipient_id, coalesce(max(latest_version), 0) AS p
FROM recipients LEFT JOIN replica_rows USING (recipient_id) WHERE active GROUP BY 1"""

REPAIR_REPLICAS_SQL = f"""
WITH newest AS (
  SELECT recipient_id, f.*, row_number() OVER (PARTITION BY recipient_id, origin ORDER BY _commit_version DESC, _change_type = 'delete',
                                               amount DESC NULLS LAST) AS rn
  FROM flight_changes f JOIN ({_POSITIONS}) ON _commit_version <= p WHERE _change_type <> 'update_preimage')
SELECT recipient_id, origin, amount, _commit_version FROM newest WHERE rn = 1 AND _change_type <> 'delete'
"""

SYNC_AFTER_CLEANUP_SQL = f"""
WITH pos AS ({_POSITIONS}), newest AS (SELECT * FROM ({_RANKED}) WHERE rn = 1),
rows AS (SELECT r.* FROM replica_rows r JOIN pos USING (recipient_id) WHERE p >= 181),
own AS (SELECT recipient_id, n.* FROM newest n JOIN pos ON p >= 181 AND _commit_version >= p),
merged AS (SELECT r.*, o.amount AS new, o._change_type AS kind, o._commit_version AS v,
                  o.rn IS NOT NULL AND (r.latest_version IS NULL OR r.latest_version < o._commit_version) AS older
           FROM rows r LEFT JOIN own o ON r.recipient_id = o.recipient_id AND r.origin IS NOT DISTINCT FROM o.origin)
SELECT recipient_id, true, origin, amount, (SELECT max(_commit_version) FROM flight_changes)
FROM newest JOIN pos ON p < 181 WHERE _change_type <> 'delete'
UNION ALL
SELECT recipient_id, false, origin, CASE WHEN older THEN new ELSE amount END, CASE WHEN older THEN v ELSE latest_version END
FROM merged WHERE NOT (older AND kind = 'delete')
UNION ALL
SELECT recipient_id, false, origin, amount, _commit_version FROM own o
WHERE _change_type <> 'delete' AND NOT EXISTS (
  SELECT 1 FROM rows r WHERE r.recipient_id = o.recipient_id AND r.origin IS NOT DISTINCT FROM o.origin)
"""
