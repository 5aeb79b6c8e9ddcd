"""Token files give back exactly the ids that went in, whole or from any position."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from tidemark.llm import token_files
from tidemark.llm.token_files import Grammar, compress, read_range, read_tokens, rule_lengths, write_tokens

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [[], [7], [3] * 1000, [1, 2] * 500, list(range(500)),
                                 np.random.default_rng(1).zipf(1.3, 20_000).clip(max=40_000).tolist(),
                                 np.tile(np.random.default_rng(2).integers(0, 50_000, 97), 60).tolist()])
def test_every_range_comes_back(ids):
    ids = np.array(ids, np.int32)
    first, rules, symbols = compress(ids)
    grammar = Grammar(first, rules, rule_lengths(first, rules), symbols)
    assert grammar.all_ids().tolist() == ids.tolist()
    for start, stop in np.random.default_rng(3).integers(0, len(ids) + 1, (50, 2)):
        assert grammar.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_ids_take_few_symbols():
    ids = np.tile(np.random.default_rng(2).integers(0, 50_000, 64), 200)
    _, rules, symbols = compress(ids)
    assert len(symbols) + 2 * len(rules) < len(ids) / 20


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with word_bpe_49k.json")
def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 500)
    texts = [None, "", "One text, twice.", "x" * 9000, *(f"text {i} of many " * (i % 7) for i in range(300))]
    rows = [(i * 7 % 1009, t, "own") for i, t in enumerate(texts)] + [(14, "One text, twice.", "own"), (None, "no id", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    write_tokens(docs, str(tmp_path / "files"), end_id=1)
    plain = tokenizers.Tokenizer.from_file(PATH)
    expected, start = [], 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    out = sorted(map(tuple, read_tokens(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1])
    assert out == expected
    long = np.frombuffer(next(r[3] for r in expected if r[0] == 21), "<u4").tolist()
    assert read_range(spark, str(tmp_path / "files"), 21, 100, 140) == long[100:140]
    assert read_range(spark, str(tmp_path / "files"), 21, len(long) - 2, len(long) + 9) == long[-2:]
    assert read_range(spark, str(tmp_path / "files"), 10 ** 6, 0, 5) == []
    assert zlib.crc32(out[0][3])


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with word_bpe_49k.json")
def test_no_documents(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "files"), end_id=1)
    assert read_tokens(spark, str(tmp_path / "files")).collect() == []
