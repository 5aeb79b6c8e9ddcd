"""Jobs over a published table's change feed.

Each job takes the session and the folder holding the tables
(``flight_changes.parquet`` is the collected change feed) and returns a
DataFrame.  Jobs that write (exports, quarantines) write into a fresh
run-scoped workspace and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.operators import quality, state
from tidemark.schemas import FEED_CHANGE_TYPE, FEED_SCHEMA, FEED_VERSION
from tidemark.sources import feed as fd
from tidemark.sources.tables import table_path
from tidemark.sources.workspace import Workspace

FEED_TABLE = "flight_changes"


def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected change feed, read with its declared schema."""
    return fd.read_feed(spark, table_path(tables_dir, FEED_TABLE))


def feed_from_version(spark: SparkSession, tables_dir: str, starting_version: int = 200) -> DataFrame:
    """All changes from ``starting_version`` on, inclusive, repeats included."""
    return fd.read_feed(spark, table_path(tables_dir, FEED_TABLE), starting_version)


def feed_in_time_range(spark: SparkSession, tables_dir: str, start: str = "2026-02-10 00:00:00+00:00",
                       end: str = "2026-02-20 00:00:00+00:00") -> DataFrame:
    """Changes committed in ``[start, end)``."""
    return fd.changes_in_time_range(load_feed(spark, tables_dir), start, end)


def change_set(spark: SparkSession, tables_dir: str, starting_version: int = 0,
               view: str | None = "staged_changes") -> DataFrame:
    """The ``latest`` change set of the feed from ``starting_version``, optionally named as a view."""
    feed = fd.read_feed(spark, table_path(tables_dir, FEED_TABLE), starting_version)
    changes = ch.compact_changes(feed, keep="latest")
    return ch.stage_changes_view(changes, view) if view else changes


def changes_numbered_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-pre-image change numbered per key from newest (rn = 1) to oldest."""
    changes = ch.feed_to_changes(load_feed(spark, tables_dir)).drop("commit_timestamp")
    return ch.latest_change_per_key(changes)


def earliest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change at its key's lowest version, ties and repeats kept."""
    return ch.compact_changes(load_feed(spark, tables_dir), keep="earliest")


def feed_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` changes in a fixed total order."""
    return ch.preview_changes(load_feed(spark, tables_dir), n)


def deduplicated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed without exact repeats, partitioned by version, and read it back."""
    ws = Workspace(spark, "feed-dedupe")
    out = ws.path("feed")
    fd.write_feed(quality.dedupe_feed(load_feed(spark, tables_dir)), out, replace_versions=False)
    return fd.read_feed(spark, out)


def validated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed feed rows with their reasons and write the clean remainder.

    The flagged rows go to the run's ``quarantine`` table and every other
    distinct row, once, to a clean feed folder partitioned by version; the
    flagged rows are returned.
    """
    ws = Workspace(spark, "feed-validation")
    checked = quality.validate_feed(load_feed(spark, tables_dir))
    checked = checked.persist()
    quarantine = ws.save_table(checked.where(F.size("reasons") > 0), "quarantine")
    fd.write_feed(checked.where(F.size("reasons") == 0).select(*FEED_SCHEMA.fieldNames()), ws.path("clean"), replace_versions=False)
    checked.unpersist()
    return spark.read.table(quarantine).select(
        "origin", "amount", FEED_CHANGE_TYPE, FEED_VERSION, "copies", "reasons")


def version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: rows of each change type and keys touched."""
    return quality.change_type_counts(load_feed(spark, tables_dir))


def empty_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions between 1 and the newest that hold no change rows."""
    return quality.version_gaps(load_feed(spark, tables_dir))


def busiest_keys(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most change rows and their share of the feed."""
    return quality.busiest_keys(load_feed(spark, tables_dir), n)


def busiest_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the busiest key, for audit."""
    return quality.key_history(load_feed(spark, tables_dir))


def tied_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that change more than once inside one version."""
    return quality.tied_changes(load_feed(spark, tables_dir))


def reinserted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys deleted and later inserted again."""
    return quality.reinserted_keys(load_feed(spark, tables_dir))


def preimage_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update pre-images that disagree with the key's previous state."""
    return quality.preimage_mismatch(load_feed(spark, tables_dir))


def current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table's current content rebuilt from the feed alone."""
    return state.table_state(load_feed(spark, tables_dir))


def table_at_version(spark: SparkSession, tables_dir: str, version: int = 180) -> DataFrame:
    """The published table as it stood at ``version``."""
    return state.table_state(load_feed(spark, tables_dir), as_of=version)


def changes_between(spark: SparkSession, tables_dir: str, from_version: int = 120,
                    to_version: int = 240) -> DataFrame:
    """Net inserts, updates and deletes between two versions."""
    return state.net_changes(load_feed(spark, tables_dir), from_version, to_version)


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total amount and newest row version of the table after every version."""
    return state.state_history(load_feed(spark, tables_dir))


def export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the table and its feed for recipients, then read the feed back as a recipient does.

    Writes a snapshot folder (the current table, ``origin, amount``) and a feed
    folder partitioned by commit version; the recipient reads the feed from
    version 0 with the declared schema, so names, order and types are kept.
    """
    from tidemark.plans.replica import export_table as export

    ws = Workspace(spark, "export")
    feed = load_feed(spark, tables_dir)
    _, feed_path = export(state.table_state(feed).select("origin", "amount"), feed, ws.path("share"))
    return fd.read_feed(spark, feed_path, 0)


# SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

# The change feed without pre-images, metadata renamed, post-images labelled update.
CHANGES_SQL = """
SELECT origin, amount,
       CASE WHEN _change_type = 'update_postimage' THEN 'update' ELSE _change_type END AS change_type,
       _commit_version AS commit_version, _commit_timestamp AS commit_timestamp
FROM flight_changes WHERE _change_type <> 'update_preimage'
"""

# Newest-first order of a key's changes inside the change set.
NEWEST_FIRST_SQL = """commit_version DESC, CASE WHEN change_type = 'delete' THEN 0 ELSE 1 END DESC,
  amount DESC NULLS LAST, CASE WHEN change_type = 'update' THEN 1 ELSE 0 END DESC"""

FEED_FROM_VERSION_SQL = "SELECT * FROM flight_changes WHERE _commit_version >= 200"

FEED_IN_TIME_RANGE_SQL = """
SELECT * FROM flight_changes
WHERE _commit_timestamp >= TIMESTAMPTZ '2026-02-10 00:00:00+00'
  AND _commit_timestamp < TIMESTAMPTZ '2026-02-20 00:00:00+00'
"""

CHANGE_SET_SQL = f"""
WITH c AS ({CHANGES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM c)
SELECT origin, amount, change_type, commit_version, commit_timestamp FROM r WHERE rn = 1
"""

CHANGES_NUMBERED_SQL = f"""
WITH c AS ({CHANGES_SQL})
SELECT origin, amount, change_type, commit_version,
       CAST(row_number() OVER (PARTITION BY origin ORDER BY {NEWEST_FIRST_SQL}) AS INTEGER) AS rn
FROM c
"""

EARLIEST_CHANGES_SQL = f"""
WITH c AS ({CHANGES_SQL}),
r AS (SELECT *, rank() OVER (PARTITION BY origin ORDER BY commit_version) AS rk FROM c)
SELECT origin, amount, change_type, commit_version, commit_timestamp FROM r WHERE rk = 1
"""

FEED_PREVIEW_SQL = """
SELECT * FROM flight_changes
ORDER BY _commit_version, origin NULLS FIRST, _change_type, amount NULLS FIRST LIMIT 5
"""

DEDUPLICATED_FEED_SQL = "SELECT DISTINCT * FROM flight_changes"

VALIDATED_FEED_SQL = """
WITH d AS (
  SELECT origin, amount, _change_type, _commit_version, _commit_timestamp, count(*) AS copies
  FROM flight_changes GROUP BY ALL),
im AS (
  SELECT origin, _commit_version,
         count(*) FILTER (WHERE _change_type = 'update_preimage') AS pre,
         count(*) FILTER (WHERE _change_type = 'update_postimage') AS post
  FROM d GROUP BY ALL),
fi AS (SELECT origin, min(_commit_version) AS first_ins FROM flight_changes
       WHERE _change_type = 'insert' GROUP BY origin),
f AS (
  SELECT d.*, list_filter([
    CASE WHEN d.origin IS NULL THEN 'null_origin' END,
    CASE WHEN d._change_type IN ('update_preimage', 'update_postimage', 'delete')
          AND (fi.first_ins IS NULL OR fi.first_ins > d._commit_version) THEN 'orphan' END,
    CASE WHEN d.copies > 1 THEN 'repeated' END,
    CASE WHEN d._change_type IN ('update_preimage', 'update_postimage') AND im.pre <> im.post
         THEN 'unpaired_image' END], lambda x: x IS NOT NULL) AS reasons
  FROM d
  LEFT JOIN im ON d.origin IS NOT DISTINCT FROM im.origin AND d._commit_version = im._commit_version
  LEFT JOIN fi ON d.origin IS NOT DISTINCT FROM fi.origin)
SELECT origin, amount, _change_type, _commit_version, copies, reasons FROM f WHERE len(reasons) > 0
"""

VERSION_SUMMARY_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp, count(*) AS rows,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_preimage') AS update_preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS update_postimages,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(DISTINCT origin) AS keys
FROM flight_changes GROUP BY _commit_version
"""

EMPTY_VERSIONS_SQL = """
SELECT v AS version FROM range(1, (SELECT max(_commit_version) FROM flight_changes) + 1) t(v)
WHERE v NOT IN (SELECT DISTINCT _commit_version FROM flight_changes)
"""

BUSIEST_KEYS_SQL = """
SELECT origin, count(*) AS rows, count(*) / (SELECT count(*) FROM flight_changes) AS share
FROM flight_changes WHERE origin IS NOT NULL GROUP BY origin ORDER BY rows DESC, origin LIMIT 10
"""

BUSIEST_KEY_HISTORY_SQL = """
SELECT * FROM flight_changes WHERE origin = (
  SELECT origin FROM flight_changes WHERE origin IS NOT NULL
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
"""

TIED_CHANGES_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM flight_changes WHERE _change_type <> 'update_preimage' GROUP BY ALL)
SELECT origin, _commit_version, sum(n) AS rows, count(*) AS distinct_rows
FROM r GROUP BY origin, _commit_version HAVING sum(n) >= 2
"""

REINSERTED_KEYS_SQL = """
WITH ins AS (SELECT DISTINCT origin, _commit_version AS v FROM flight_changes WHERE _change_type = 'insert'),
del AS (SELECT DISTINCT origin, _commit_version AS v FROM flight_changes WHERE _change_type = 'delete'),
d AS (SELECT del.origin, min(del.v) AS d FROM del
      WHERE EXISTS (SELECT 1 FROM ins WHERE ins.origin IS NOT DISTINCT FROM del.origin AND ins.v > del.v)
      GROUP BY del.origin)
SELECT d.origin, d.d AS delete_version, min(ins.v) AS reinsert_version, count(*) AS reinserts
FROM d JOIN ins ON ins.origin IS NOT DISTINCT FROM d.origin AND ins.v > d.d
GROUP BY d.origin, d.d
"""

PREIMAGE_MISMATCHES_SQL = f"""
WITH c AS ({CHANGES_SQL}),
pre AS (SELECT DISTINCT origin, _commit_version, amount FROM flight_changes
        WHERE _change_type = 'update_preimage' AND origin IS NOT NULL),
cand AS (
  SELECT pre.origin, pre._commit_version, pre.amount, c.commit_version AS pv, c.change_type AS pt,
         c.amount AS pa,
         row_number() OVER (PARTITION BY pre.origin, pre._commit_version, pre.amount
                            ORDER BY c.commit_version DESC, CASE WHEN c.change_type = 'delete' THEN 0 ELSE 1 END DESC,
                                     c.amount DESC NULLS LAST,
                                     CASE WHEN c.change_type = 'update' THEN 1 ELSE 0 END DESC) AS rn
  FROM pre LEFT JOIN c ON c.origin = pre.origin AND c.commit_version < pre._commit_version),
prior AS (SELECT * FROM cand WHERE rn = 1)
SELECT origin, _commit_version, amount, pv AS prior_version,
       CASE WHEN pt = 'update' THEN 'update_postimage' ELSE pt END AS prior_change_type, pa AS prior_amount
FROM prior WHERE pv IS NULL OR pt = 'delete' OR amount IS DISTINCT FROM pa
"""

TABLE_AT_VERSION_SQL = f"""
WITH c AS ({CHANGES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM c
      WHERE commit_version <= 180)
SELECT origin, amount, commit_version AS latest_version FROM r WHERE rn = 1 AND change_type <> 'delete'
"""

CURRENT_TABLE_SQL = TABLE_AT_VERSION_SQL.replace("WHERE commit_version <= 180", "")

CHANGES_BETWEEN_SQL = f"""
WITH c AS ({CHANGES_SQL}),
ra AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM c
       WHERE commit_version <= 120),
rb AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM c
       WHERE commit_version <= 240),
a AS (SELECT origin, amount, commit_version FROM ra WHERE rn = 1 AND change_type <> 'delete'),
b AS (SELECT origin, amount, commit_version FROM rb WHERE rn = 1 AND change_type <> 'delete')
SELECT CASE WHEN a.commit_version IS NOT NULL THEN a.origin ELSE b.origin END AS origin,
       CASE WHEN a.commit_version IS NOT NULL AND b.commit_version IS NOT NULL THEN 'update'
            WHEN b.commit_version IS NOT NULL THEN 'insert' ELSE 'delete' END AS change_type,
       a.amount AS amount_before, b.amount AS amount_after, b.commit_version AS version_after
FROM a FULL JOIN b ON a.origin IS NOT DISTINCT FROM b.origin
WHERE NOT (a.commit_version IS NOT NULL AND b.commit_version IS NOT NULL AND a.amount IS NOT DISTINCT FROM b.amount)
"""

TABLE_HISTORY_SQL = f"""
WITH c AS ({CHANGES_SQL}),
v AS (SELECT range AS version FROM range(1, (SELECT max(_commit_version) FROM flight_changes) + 1)),
r AS (SELECT v.version, c.*, row_number() OVER (PARTITION BY v.version, c.origin ORDER BY {NEWEST_FIRST_SQL}) AS rn
      FROM v JOIN c ON c.commit_version <= v.version),
s AS (SELECT * FROM r WHERE rn = 1 AND change_type <> 'delete')
SELECT v.version, count(s.version) AS rows, coalesce(sum(s.amount), 0) AS total_amount,
       max(s.commit_version) AS max_latest_version
FROM v LEFT JOIN s ON s.version = v.version GROUP BY v.version
"""

EXPORTED_FEED_SQL = "SELECT * FROM flight_changes"
