"""What vector searches share: usable vectors, searching cell by cell, and the best results of each query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``search(queries, query_ids, floors, points, ids)`` returns positions of queries, ids found, and their scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def search_cells(queries: DataFrame, points: DataFrame, cell: list[str], search: Search, score_type: str) -> DataFrame:
    """Search each cell's ``points`` (``vec_id``, ``v``) for its ``queries`` (``query_id``, ``v``, ``floor``).

    ``cell`` names the columns both sides are grouped by; vectors of one cell
    are equally long.  Every cell is a task of its own, so callers keep cells
    small by construction.
    """
    def in_cell(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = [np.array([], np.int64)] * 3
        if len(asked) and len(there):
            query_ids = asked["_query_id"].to_numpy()
            at, ids, scores = search(matrix(asked["_v"]), query_ids, asked["_floor"].to_numpy(), matrix(there["v"]), there["vec_id"].to_numpy())
            found = [query_ids[at], ids, scores]
        types = pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64()
        return pa.table([pa.array(a, t) for a, t in zip(found, types)], names=["query_id", "vec_id", "score"])

    queries = queries.toDF(*[f"_{c}" for c in queries.columns])  # both sides may come from one table
    return (queries.groupBy(*[f"_{c}" for c in cell]).cogroup(points.groupBy(*cell))
                   .applyInArrow(in_cell, f"query_id long, vec_id long, score {score_type}"))


def best_of_each(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ranked from 1, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def without_spare_copies(points: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each group of equal vectors, the ``keep`` with the smallest ids: no more can be among the best."""
    rows = np.ascontiguousarray(points + 0.0)  # turns -0.0 into 0.0, which is equal
    same = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, same))
    same = same[order]
    nth = np.arange(len(same)) - np.searchsorted(same, same)
    order = order[nth < keep]
    return points[order], ids[order]


def best_pairs(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (query, id, score) triples, the ``k`` best of each query, ordered by query and rank."""
    order = np.lexsort((ids, -scores, at))
    sorted_at = at[order]
    order = order[np.arange(len(order)) - np.searchsorted(sorted_at, sorted_at) < k]
    return at[order], ids[order], scores[order]
