"""Approximate nearest neighbours by largest inner product, with partitions learned from a neighbour graph.

On a bounded sample, each vector is linked to its nearest neighbours and the
graph is divided into parts of equal size that cut few links.  A softmax
classifier learns the part of a vector.  It then places every vector of the
table in its most probable part, and sends each query to its most probable
parts, where the vectors are scored exactly.

How many parts a query visits is measured, not guessed: it is the smallest
number that finds the wanted share of true neighbours within the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import best_of_each, best_pairs, matrix, search_cells, usable, without_spare_copies
from tidemark.sources.workspace import ensure_checkpoint_dir


@dataclass
class Router:
    """A linear softmax classifier over parts, and the number of parts each query visits."""

    weights: np.ndarray
    visits: int

    @property
    def length(self) -> int:
        return len(self.weights) - 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector from the most to the least probable."""
        return np.argsort(-(unit(vectors) @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, so that parts depend on direction only."""
    v = vectors.astype(np.float64)
    v = v / np.maximum(np.abs(v).max(axis=1, keepdims=True), 1e-300)
    return v / np.maximum(np.sqrt((v ** 2).sum(axis=1, keepdims=True)), 1e-300)


def nearest_in(sample: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` largest inner products of each row with the others."""
    out = []
    for start in range(0, len(sample), 256):
        scores = sample[start:start + 256] @ sample.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def fill_evenly(wish: np.ndarray, capacity: int) -> np.ndarray:
    """A part for each row, by highest wish first, with at most ``capacity`` rows in a part."""
    wish, part = wish.astype(np.float64), np.full(len(wish), -1)
    free, left = np.full(wish.shape[1], capacity), np.arange(len(wish))
    while len(left):
        best = wish[left].argmax(axis=1)
        order = np.lexsort((-wish[left, best], best))
        best = best[order]
        fits = np.arange(len(best)) - np.searchsorted(best, best) < free[best]
        part[left[order[fits]]] = best[fits]
        free -= np.bincount(best[fits], minlength=len(free))
        left = left[order[~fits]]
        wish[:, free <= 0] = -np.inf
    return part


def divide_graph(sample: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Parts of equal size (to 5%) that cut few links: rows move to where most of their neighbours are."""
    rows, capacity = np.arange(len(sample)), int(np.ceil(len(sample) / parts * 1.05))
    part = fill_evenly(sample @ sample[rng.choice(len(sample), parts, replace=False)].T, capacity)
    for _ in range(15):
        links = np.zeros((len(sample), parts))
        for column in near.T:
            np.add.at(links, (rows, part[column]), 1)
            np.add.at(links, (column, part), 1)
        links[rows, part] += 0.5
        moved = fill_evenly(links, capacity)
        if (moved == part).mean() > 0.995:
            break
        part = moved
    return part


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float, seed: int = 0) -> Router:
    """Learn the parts of a sample and how many of them a query must visit for ``recall``."""
    v, rng = unit(sample), np.random.default_rng(seed)
    k = min(k, len(v) - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    part = divide_graph(v, nearest_in(v, min(k, 10)), parts, rng)
    x, wanted = np.c_[v, np.ones(len(v))], np.eye(parts)[part]
    weights = np.zeros((x.shape[1], parts))
    momentum = np.zeros_like(weights)
    for _ in range(200):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        momentum = 0.9 * momentum + x.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        weights -= 10 * momentum
    router = Router(weights, parts)
    ranked = router.ranked(v)
    place = np.argsort(ranked, axis=1)  # by part: how soon a query gets there
    near = nearest_in(sample.astype(np.float64), k)
    needed = place[np.arange(len(v))[:, None], ranked[near, 0]]
    share = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    router.visits = int(np.searchsorted(share, recall)) + 1
    return router


def search_all(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``points`` for each query in double precision, without the query's own id."""
    points, ids = without_spare_copies(points, ids, k + 1)
    q, p = queries.astype(np.float64), points.astype(np.float64)
    slack = 1e-12 * np.sqrt((q ** 2).sum(axis=1)) * np.sqrt((p ** 2).sum(axis=1)).max()
    out = []
    for start in range(0, len(q), 512):
        block = slice(start, start + 512)
        scores = q[block] @ p.T
        scores[query_ids[block, None] == ids] = -np.inf
        kth = np.partition(scores, -k, axis=1)[:, -k] if k < len(p) else np.full(len(scores), -np.inf)
        at, column = np.nonzero((scores >= (kth - slack[block])[:, None]) & (scores > -np.inf))
        # A matrix product rounds equal vectors differently; the final score must not.
        out.append(best_pairs(at + start, ids[column], (q[at + start] * p[column]).sum(axis=1), k))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding",
                       parts: int = 32, sample_rows: int = 8192, recall: float = 0.95,
                       cell_rows: int = 8192) -> DataFrame:
    """About the ``k`` nearest rows of every query row, as ``query_id, rank, vec_id, score``.

    The router is fitted on ``sample_rows`` rows at most (those with the
    smallest hash of their id); all rows are indexed and scored.  ``is_query``
    is a condition on ``vec_id``.  Vectors that are null, empty or all zero,
    or hold null or non-finite components, take no part.  Vectors are compared
    with others of their length only; those of a length other than the
    sample's most frequent one are all compared.  A repeated query id is
    searched once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v"))
                   .where(usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())
                   .withColumn("length", F.size("v")))
    common = rows.groupBy("length").count().orderBy(F.col("count").desc(), "length").first()
    if common is None:
        return best_of_each(rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    sample = (rows.where(F.col("length") == common["length"]).orderBy(F.xxhash64("vec_id"), "vec_id")
                  .limit(sample_rows).select("v").toArrow())
    router = fit_router(matrix(sample["v"]), min(parts, len(sample) // 64), k, recall)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = np.zeros((len(batch), router.visits), np.int32)
            ours = batch["length"].to_numpy() == router.length
            if ours.any():
                v = matrix(pa.chunked_array([batch["v"].filter(pa.array(ours))]))
                ranked[ours] = router.ranked(v)[:, :router.visits]
            visits = [list(r) if own else [0] for r, own in zip(ranked.tolist(), ours)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "visits"])

    placed = rows.mapInArrow(place, f"vec_id long, v {rows.schema['v'].dataType.simpleString()}, length int, visits array<int>")
    placed = placed.withColumn("part", F.col("visits")[0]).checkpoint()
    # A part larger than a cell is split; its queries then visit every piece.
    pieces = placed.groupBy("length", "part").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("pieces"))
    points = (placed.join(F.broadcast(pieces), ["length", "part"])  # one row per part and vector length
                    .withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int")))
    asked = (placed.where(is_query).dropDuplicates(["vec_id"])
                   .select(F.col("vec_id").alias("query_id"), "v", "length", F.lit(0.0).alias("floor"), F.explode("visits").alias("part"))
                   .join(F.broadcast(pieces), ["length", "part"])
                   .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))

    def search(queries, query_ids, _, points, ids):
        return search_all(queries, query_ids, points, ids, k)

    return best_of_each(search_cells(asked, points, ["length", "part", "piece"], search, "double"), k)
