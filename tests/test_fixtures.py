"""Feeds derived from shared tables with known figures: a well-formed feed from orders and a noisy one from events."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import tables
from tidemark.operators.changes import compact_changes, feed_to_changes
from tidemark.operators.state import table_state
from tidemark.plans.replica import ReplicaTable, incremental_sync
from tidemark.schemas import REPLICA_SCHEMA
from tidemark.sources.feed import write_feed
from tidemark.sources.workspace import Workspace

# Five versions over orders: each key class follows a script of inserts, updates, deletes and re-inserts.
ORDERS_FEED_SQL = """
WITH o AS (
  SELECT 'K' || CAST(o_orderkey AS STRING) AS origin, o_orderkey % 10 AS cls,
         CAST(round(o_totalprice * 100) AS BIGINT) AS cents
  FROM orders
), script(cls, ver, kind, bump) AS (VALUES
  (0,4,'insert',500), (0,5,'update_preimage',500), (0,5,'update_postimage',700),
  (1,1,'insert',0), (1,2,'update_preimage',0), (1,2,'update_postimage',100),
                    (1,5,'update_preimage',100), (1,5,'update_postimage',700),
  (2,1,'insert',0), (2,2,'update_preimage',0), (2,2,'update_postimage',100),
  (3,1,'insert',0), (3,2,'update_preimage',0), (3,2,'update_postimage',100), (3,3,'delete',100),
  (4,1,'insert',0), (4,3,'delete',0),
  (5,1,'insert',0), (5,3,'delete',0), (5,4,'insert',500),
  (6,1,'insert',0), (7,1,'insert',0), (8,1,'insert',0), (9,1,'insert',0)
)
SELECT origin, cents + bump AS amount, kind AS _change_type,
       CAST(ver AS BIGINT) AS _commit_version,
       make_timestamp(2024, 1, ver, 0, 0, 0) AS _commit_timestamp
FROM o JOIN script USING (cls)
"""

# Thirty noisy versions over events, with ties, inserts of live keys and updates of missing keys.
EVENTS_FEED_SQL = """
SELECT 'U' || CAST(user_id AS STRING) AS origin,
       CAST(round(value * 100) AS BIGINT) AS amount,
       CASE event_type WHEN 'signup' THEN 'insert' WHEN 'error' THEN 'delete'
                       WHEN 'view' THEN 'update_preimage' ELSE 'update_postimage' END AS _change_type,
       CAST(day(ts) AS BIGINT) AS _commit_version,
       make_timestamp(2024, 1, day(ts), 0, 0, 0) AS _commit_timestamp,
       event_id AS seq
FROM events
"""

# Rows and sum(amount) of the orders-derived table after each version.
ORDERS_STATES = {
    "sf0.001": {1: (1350, 33418183392), 2: (1350, 33418228392), 3: (900, 22082178087),
                4: (1200, 30061646385), 5: (1200, 30061766385)},
    "sf0.01": {1: (13500, 338455049598), 2: (13500, 338455499598), 3: (9000, 226288081430),
               4: (12000, 300376440431), 5: (12000, 300377640431)},
}
EVENTS_FIGURES = {"sf0.001": (32, 12, 52401), "sf0.01": (327, 108, 467739)}


def view(spark, folder, name):
    spark.read.parquet(f"{tables(folder)}/{name}.parquet").createOrReplaceTempView(name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_orders_feed_states(spark, folder):
    view(spark, folder, "orders")
    feed = spark.sql(ORDERS_FEED_SQL)
    for version, (n, total) in ORDERS_STATES[folder].items():
        state = table_state(feed, as_of=version)
        got = state.agg(F.count(F.lit(1)), F.sum("amount")).first()
        assert (got[0], got[1]) == (n, total), version


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_catching_up_from_version_two_equals_the_source_at_version_five(spark, folder):
    view(spark, folder, "orders")
    feed = spark.sql(ORDERS_FEED_SQL)
    ws = Workspace(spark, "orders-slice")
    path = ws.path("feed")
    write_feed(feed, path)
    replica = ReplicaTable(ws, "replica", REPLICA_SCHEMA).create(table_state(feed, as_of=2))
    incremental_sync(replica, path, upto_version=3)
    # Version 3 only deletes, so the position stays at 2.
    assert replica.read().agg(F.max("latest_version")).first()[0] == 2
    incremental_sync(replica, path)
    got = replica.read().agg(F.count(F.lit(1)), F.sum("amount"), F.max("latest_version")).first()
    n, total = ORDERS_STATES[folder][5]
    assert (got[0], got[1], got[2]) == (n, total, 5)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_events_feed_with_a_sequence_column(spark, folder):
    view(spark, folder, "events")
    feed = spark.sql(EVENTS_FEED_SQL)
    tied, live, total = EVENTS_FIGURES[folder]
    changes = feed_to_changes(feed)
    w = Window.partitionBy("origin").orderBy(F.col("commit_version").desc())
    assert changes.withColumn("r", F.rank().over(w)).where("r = 1").count() == tied
    best = compact_changes(feed, sequence="seq").where(F.col("change_type") != "delete")
    got = best.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert (got[0], got[1]) == (live, total)
