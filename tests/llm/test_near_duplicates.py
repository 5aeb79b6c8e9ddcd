"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from tidemark.llm.components import components
from tidemark.llm.near_duplicates import near_duplicate_groups, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)} if len(ws) >= 5 else {tuple(ws)} if ws else set()


def plain(docs, percent):
    """Groups by comparing every pair of different sets that share a shingle."""
    sets = {i: shingles(t) for i, t in docs}
    classes, holders = {}, {}
    for i in sorted(sets):
        classes.setdefault(frozenset(sets[i]), []).append(i)
    parent = {i: c[0] for s, c in classes.items() for i in (c if s else [])} | {i: i for i, s in sets.items() if not s}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for s, c in classes.items():
        for x in s:
            holders.setdefault(x, []).append(c[0])
    for pair in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        common = len(sets[pair[0]] & sets[pair[1]])
        if 100 * common >= percent * (len(sets[pair[0]]) + len(sets[pair[1]]) - common):
            low, high = sorted(map(root, pair))
            parent[high] = low
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i, _ in docs)


def test_equals_all_pairs(spark):
    draw = random.Random(4)
    some = lambda n: [str(draw.randint(0, 5000)) for _ in range(n)]
    docs = []
    for group in range(25):
        text = some(draw.choice([6, 20, 60, 300]))
        for _ in range(draw.randint(1, 12)):  # each copy is made from the one before, so groups are chains
            docs.append(" ".join(text).replace("1", "A" if draw.random() < 0.5 else "a"))
            for _ in range(draw.randint(0, 1 + len(text) // 60)):
                text[draw.randrange(len(text))] = some(1)[0]
    docs += docs[:30] + ["", None, " \n", "one", "ONE", "one two", "two one", "É x", "é x"]
    draw.shuffle(docs)
    rows = [(i * 3, t, "own", 1) for i, t in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component string, n int")
    assert sorted(map(tuple, near_duplicate_groups(table, 85).collect())) == plain([r[:2] for r in rows], 85)


def test_rare_links_in_a_large_family_of_one_template(spark):
    """Few pairs are similar enough, and they meet only in large buckets, behind documents that match nobody."""
    draw = random.Random(9)
    fields = [[draw.randrange(40) for _ in range(6)] for _ in range(400)]
    part = lambda i, value: [f"common{i}_{n}" for n in range(60)] + [f"field{i}_{value}_{n}" for n in range(6)]
    docs = [(doc, " ".join(word for i, value in enumerate(values) for word in part(i, value))) for doc, values in enumerate(fields)]
    sets, group = [shingles(text) for _, text in docs], list(range(len(docs)))
    for a, b in itertools.combinations(group, 2):
        common = len(sets[a] & sets[b])
        if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) == 381
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), 85)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group


def test_sketches_never_overstate_the_difference():
    draw = np.random.default_rng(2)
    for n in (1, 31, 33, 500, 3000):
        a = draw.integers(0, 2 ** 64, n, np.uint64)
        b = np.concatenate([a[n // 10:], draw.integers(0, 2 ** 64, n // 8, np.uint64)])
        one, two = sorted(map(sketch, (a, b)), key=len)
        while len(two) > len(one):
            two = two[:len(two) // 2] ^ two[len(two) // 2:]
        differing = int(np.bitwise_count((one ^ two).view(np.uint64)).sum())
        assert (n // 10 + n // 8) / 2 <= differing <= n // 10 + n // 8


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 200)}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
