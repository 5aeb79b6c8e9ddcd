"""Both vector searches against a plain scan, on ties, copies, odd vectors and mixed lengths."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.ball_tree import largest_inner_products
from tidemark.llm.learned_partitions import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, query_id string, v int"


def vectors(n=600, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + 0.3 * rng.normal(size=8)], "own", i) for i in range(n)]
    rows += [(n + i, [4 * x for x in rows[20][1]], None, 0) for i in range(40)]  # many copies of one near to a query
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [math.inf] * 8, [None] * 8, [1.0, 2.0], [3.0, -1.0]]
    return rows + [(1000 + 10 * i, v, None, None) for i, v in enumerate(odd)]


def plain(rows, every, k, score, zero=True):
    good = [(i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))]
    out = []
    for q, a in good:
        if q % every == 0:
            found = sorted((-score(a, b), i) for i, b in good if i != q and len(a) == len(b))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(found)]
    return sorted(out)


def test_ball_trees_equal_a_plain_scan(spark):
    rows = vectors()
    found = largest_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 5, shard_rows=100,
                                   block_queries=10)
    scaled = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    assert sorted(map(tuple, found.collect())) == plain(rows, 20, 5, scaled)


def test_learned_partitions_find_most_neighbours(spark):
    rows = vectors()
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 10, parts=8, cell_rows=50)
    found = sorted(map(tuple, found.collect()))
    expected = plain(rows, 20, 10, lambda a, b: sum(x * y for x, y in zip(a, b)), zero=False)
    share = len({(q, i) for q, _, i, _ in found} & {(q, i) for q, _, i, _ in expected}) / len(expected)
    assert share >= 0.9
    scores = {(q, i): s for q, _, i, s in expected}
    assert all(s == pytest.approx(scores[q, i], abs=1e-12) for q, _, i, s in found if (q, i) in scores)
    assert [r for q, r, *_ in found if q == 20] == list(range(1, 11))
    assert [i for q, _, i, _ in found if q == 20] == list(range(600, 610))  # ties go to the smaller id


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert largest_inner_products(none, F.col("vec_id") % 2 == 0, 5).collect() == []
    assert nearest_neighbours(none, F.col("vec_id") % 2 == 0, 5).collect() == []
