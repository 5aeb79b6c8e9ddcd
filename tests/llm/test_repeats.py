"""Repeated passages against a plain search through all windows."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import repeats
from tidemark.llm.shingles import hashed_windows, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, width):
    """(id, words, words removed, words kept) of each row, by looking up every window."""
    split = [(i, WORD.findall(t or "")) for i, t in docs]
    first = {}
    for i, ws in split:
        for at in range(len(ws) - width + 1):
            window = tuple(ws[at:at + width])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, ws in split:
        gone = {at + k for at in range(len(ws) - width + 1) if first[tuple(ws[at:at + width])] < i for k in range(width)}
        out.append((i, len(ws), len(gone), tuple(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out)


def corpus():
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choices(["the", "of", "a b", "é", "x\x1cy", *map(str, range(60))], k=n))
    passages = [some(n) for n in (13, 14, 30, 80)]
    docs = [(i, draw.choice(["\n", " \t ", "\r\n"]).join(draw.choices([some(draw.randint(0, 40)), *passages], k=4))) for i in range(150)]
    docs += [(200 + i, docs[0][1]) for i in range(60)] + [(300, None), (301, ""), (302, "  \n"), (303, "one two"), (304, "w " * 500)]
    docs += [(305, "w " * 30), (306, some(20_000)), docs[3], (3, "another text under an id that is taken")]
    draw.shuffle(docs)
    return docs


def test_equals_a_plain_search(spark, monkeypatch):
    docs = corpus()
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in docs], "doc_id long, text string, first string, n_words int")
    out = repeats.remove_repeats(table.repartition(5))
    assert out.columns == ["doc_id", "text", "first", "n_words", "n_removed"]
    found = sorted((r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in out.collect())
    assert found == plain(docs, 13)
    texts = dict(docs)
    assert all(r.text == texts[r.doc_id] for r in out.where("n_removed = 0 and doc_id != 3").collect())


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=100, deadline=None)
@given(st.text("ab \n\t\x1cé", max_size=80), st.integers(1, 6))
def test_hashes_tell_windows_apart(text, width):
    data = text.encode()
    starts, ends, hashes = words(np.frombuffer(data, np.uint8))
    assert [data[a:b] for a, b in zip(starts, ends)] == data.split()
    runs = [tuple(data.split()[i:i + width]) for i in range(len(starts) - width + 1)]
    assert len(set(zip(runs, hashed_windows(hashes, width).tolist()))) == len(set(runs)) == len(set(hashed_windows(hashes, width).tolist()))
