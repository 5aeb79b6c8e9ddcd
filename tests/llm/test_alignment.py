"""Aligned tokens against a plain comparison of all byte ranges, with both libraries applied to whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import tables

from tidemark.llm import alignment
from tidemark.llm.alignment import align, align_tokens
from tidemark.llm.corpus_jobs import align_vocabularies
from tidemark.llm.encoding import byte_letters

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")
FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="TOKENIZER_DIR names no vocabularies")


def plainly(ends_a, ends_b):
    """Groups and links from the byte ranges alone."""
    common = set(ends_a) & set(ends_b)
    starts_a, starts_b = [0, *ends_a[:-1]], [0, *ends_b[:-1]]
    links = [(i, j) for i in range(len(ends_a)) for j in range(len(ends_b)) if starts_a[i] < ends_b[j] and starts_b[j] < ends_a[i]]
    return [i for i, e in enumerate(ends_a) if e in common], [j for j, e in enumerate(ends_b) if e in common], links


def test_groups_and_links_equal_a_plain_comparison():
    draw = random.Random(1)
    for size in [0, 1, 2, 5, 40, 60] * 30:
        rare = draw.choice([0, 0.03, 0.5])
        ends = list(range(1, size + 1))
        a, b = ([e for e in ends if e == size or draw.random() >= rare] for _ in "ab")
        last_a, last_b, link_a, link_b = align(a, b)
        assert (last_a, last_b, list(zip(link_a, link_b))) == plainly(a, b)


def expected(rows):
    """What each row should give, from whole texts."""
    one = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = {letter: i for i, letter in enumerate(byte_letters())}
    found, counts = [], Counter()
    for doc, text in rows:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not (b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()):
            found.append((doc, [], [], [], [], []))
            continue
        ends_a, ends_b = ([sum(map(len, x[:i + 1])) for i in range(len(x))] for x in (bytes_a, bytes_b))
        last_a, last_b, links = plainly(ends_a, ends_b)
        links = [(a[i], b[j]) for i, j in links]
        counts.update(links)
        found.append((doc, a, b, last_a, last_b, links))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    for doc, a, b, last_a, last_b, links in found:
        firsts = zip([0, *(i + 1 for i in last_a)], last_a, [0, *(j + 1 for j in last_b)], last_b)
        groups = ";".join(f"{','.join(map(str, a[i:p + 1]))}|{','.join(map(str, b[j:q + 1]))}" for i, p, j, q in firsts)
        yield (doc, groups, len(a), len(b), len(last_a), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))


def key(row):
    return row[0] is None, row[0] or 0, row[1:]


@needs_files
@pytest.mark.parametrize("part", [50, 6 << 20])
def test_odd_texts(spark, monkeypatch, part):
    monkeypatch.setattr(alignment, "PART", part)
    texts = [None, "", " ", "a", "The cat  sat.\nIt \n\n slept\t\there ", "\n", "naïve café, 漢字かな 🙂", "a▁b", "<s> <0x0A> <unk> <|endoftext|>",
             "it's odd \x1c here\x00", "word " * 40, "x" * 300, "ﬁ Å é", " lead", "trail ", "a\nb c\nd", "a b", "a b"]
    rows = list(enumerate(texts)) * 2 + [(None, "no id")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, ids string").repartition(3)
    assert sorted(map(tuple, align_tokens(docs).collect()), key=key) == sorted(expected(rows), key=key)
    assert align_tokens(docs.where("false")).collect() == []


@needs_files
def test_each_part_is_read_on_its_own(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(alignment, "PART", 50)
    monkeypatch.setattr(alignment, "new_folder", lambda *_: str(tmp_path / "parts"))
    docs = spark.createDataFrame([(i, "word " * 20) for i in range(9)], "doc_id long, text string").repartition(1)
    aligned = align_tokens(docs)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "parts").glob("*.parquet")]
    assert [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)] == [1] * 9
    assert "collect_list" not in aligned._jdf.queryExecution().toString()
    assert sorted(r.doc_id for r in aligned.collect()) == list(range(9))


@needs_files
def test_documents_of_a_table(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables('odd')}/documents.parquet").where("length(text) < 900").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = align_tokens(docs, digest=True).collect()
    plain = [(r[0], hashlib.sha256(r[1].encode()).hexdigest() if r[1] else "", *r[2:]) for r in expected(rows)]
    assert sorted(map(tuple, out), key=key) == sorted(plain, key=key)
    assert align_vocabularies(spark, tables("odd")).columns[-1] == "groups_sha256"
