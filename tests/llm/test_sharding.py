"""Shards: minimal largest shard, equal texts together, gapless slots."""

from __future__ import annotations

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.sharding import assign_shards, minimax_cuts

SCHEMA = "doc_id long, text string, shard string, size string"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(1, 5))
def test_largest_part_is_as_small_as_any_cut_allows(sizes, parts):
    def largest(cuts):
        bounds = [0, *cuts, len(sizes)]
        return max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:]))

    cuts = minimax_cuts(sizes, parts)
    assert len(cuts) == parts - 1 and cuts == sorted(cuts)
    best = min(largest(c) for c in combinations(sorted([*range(len(sizes) + 1)] * (parts - 1)), parts - 1))
    assert largest(cuts) == best


def test_even_cuts_around_a_heavy_group():
    cuts = minimax_cuts([100] + [1] * 40, 5)
    assert cuts == [1, 11, 21, 31]


def test_shards_of_odd_rows(spark):
    docs = [(i, f"text {i % 50}" * (i % 7), "x", "y") for i in range(400)] + [(400, None, None, None), (401, "", "", "")]
    docs += docs[:3]
    rows = assign_shards(spark.createDataFrame(docs, SCHEMA), 6).collect()
    assert len(rows) == len(docs)
    shard_of = {}
    for r in rows:
        text = next(d[1] for d in docs if d[0] == r.doc_id) or ""
        assert r["size"] == len(text) + 16
        assert shard_of.setdefault(text, r.shard) == r.shard
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).collect() == []
