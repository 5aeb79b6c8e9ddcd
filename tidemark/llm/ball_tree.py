"""Exact search for the largest inner products, with a ball tree in every shard.

A ball with centre ``c`` and radius ``r`` holds no vector whose inner product
with a query ``q`` exceeds ``q.c + |q| r``.  Each shard's vectors are put into
a tree of balls; balls are opened in the order of that bound, and left closed
once the bound is below the query's k-th best score so far.

Shards share that score.  A query first searches one shard, its home, and then
takes the k-th score found there to all other shards as a floor.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import best_of_each, best_pairs, search_cells, usable, without_spare_copies
from tidemark.sources.workspace import ensure_checkpoint_dir

#: Vectors in a ball that is not divided further.
LEAF = 64


class Ball:
    """A ball around some rows of ``points``, with two halves unless it is a leaf."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        inside = points[rows]
        self.rows, self.halves = rows, ()
        self.centre = inside.mean(axis=0)
        distance = ((inside - self.centre) ** 2).sum(axis=1)
        self.radius = float(np.sqrt(distance.max()))
        if len(rows) > LEAF and self.radius > 0:
            one = inside[distance.argmax()]
            other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
            order = np.argpartition(inside @ (other - one), len(rows) // 2)
            self.halves = tuple(Ball(points, rows[half]) for half in np.split(order, [len(rows) // 2]))


def search_tree(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, points: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best points of each query among those that reach its floor; a point with the query's own id is left out."""
    points, ids = without_spare_copies(points, ids, k + 1)
    q, p = queries.astype(np.float64), points.astype(np.float64)
    length = np.sqrt((q ** 2).sum(axis=1))
    # Sums of products stay exact in float64 up to 2**53; integers take over beyond.
    exact = length.max() * np.sqrt((p ** 2).sum(axis=1)).max() < 2 ** 53
    slack = 1e-9 * (1 + length * np.abs(p).max() * p.shape[1])
    kth = floors.astype(np.float64)
    found = np.array([], np.int64), np.array([], np.int64), np.array([], np.int64)

    def bounds(ball: Ball, asking: np.ndarray) -> np.ndarray:
        return q[asking] @ ball.centre + length[asking] * ball.radius + slack[asking]

    everyone = np.arange(len(q))
    root = Ball(p, np.arange(len(p)))
    bound = bounds(root, everyone)
    waiting, serial = [(-bound.max(), 0, root, everyone, bound)], 0
    while waiting:
        _, _, ball, asking, bound = heapq.heappop(waiting)
        open_to = bound >= kth[asking]
        asking = asking[open_to]
        if not len(asking):
            continue
        for half in ball.halves:
            serial += 1
            bound = bounds(half, asking)
            heapq.heappush(waiting, (-bound.max(), serial, half, asking, bound))
        if ball.halves:
            continue
        if exact:
            scores = q[asking] @ p[ball.rows].T
        else:
            scores = queries[asking] @ points[ball.rows].T
        hit, column = np.nonzero((scores >= kth[asking, None]) & (query_ids[asking, None] != ids[ball.rows]))
        if len(hit):
            new = asking[hit], ids[ball.rows[column]], scores[hit, column].astype(np.int64)
            found = best_pairs(*(np.concatenate(x) for x in zip(found, new)), k)
            asked, first, count = np.unique(found[0], return_index=True, return_counts=True)
            full = count == k
            kth[asked[full]] = np.maximum(kth[asked[full]], found[2][first[full] + k - 1])
    return found


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, vec_id: str = "vec_id",
                           vector: str = "embedding", shard_rows: int = 4096, block_queries: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of every query row with all other rows, as ``query_id, rank, vec_id, score``.

    Components are turned into the integers ``floor(scale * x)`` and scores
    are exact as long as they fit 64 bits.  ``is_query`` is a condition on
    ``vec_id``.  Vectors that are null or empty, or hold null or non-finite
    components, take no part; vectors are compared with others of their
    length only; a repeated query id is searched once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v")).where(usable(F.col("v")))
    rows = rows.where(F.col("vec_id").isNotNull()).select(
        "vec_id", F.size("v").alias("length"),
        F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")).checkpoint()
    asked = rows.where(is_query).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    n, n_asked = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_asked // block_queries))

    def place(column: str, purpose: str, places: int) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(purpose)), F.lit(places)).cast("int")

    points = (rows.withColumn("shard", place("vec_id", "shard", shards))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = asked.withColumns({"block": place("query_id", "block", blocks), "home": place("query_id", "home", shards)})

    def search(queries, query_ids, floors, points, ids):
        return search_tree(queries, query_ids, floors, points, ids, k)

    cell, lowest = ["shard", "block", "length"], F.lit(-(2.0 ** 63))
    at_home = search_cells(asked.select("query_id", "v", "block", "length", F.col("home").alias("shard"), lowest.alias("floor")),
                           points, cell, search, "long").checkpoint()
    floor = (at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("floor"))
                    .where(F.col("n") == k).drop("n"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home")))
    elsewhere = (asked.join(floor, "query_id", "left")
                      .select("query_id", "v", "block", "length", F.coalesce("floor", lowest).alias("floor"),
                              others.alias("shard")))
    return best_of_each(at_home.unionByName(search_cells(elsewhere, points, cell, search, "long")), k)
