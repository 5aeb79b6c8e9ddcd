"""Encoding against the tokenizers library on whole texts, above all on long unbroken ones."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from tidemark.llm.encoding import Encoder, encode_documents, token_arrays

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with word_bpe_49k.json")


def odd_texts():
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzéßñ"
    return ["", " ", "Hello  World\n", "a" * 9000, "ab" * 5000 + "!", "x " + "the" * 3000 + " y",
            "".join(draw.choices(letters, k=30_000)), "".join(draw.choices("aeinst", k=20_000)) + " end",
            "".join(draw.choices(letters + "ABC123.,!'sé́ \x1c\x0b", k=20_000)),
            "".join(draw.choices("的一是不了人我在有他这中大来上国", k=9000)), "é" * 5000,
            "z" * 5000 + "<|endoftext|>" + "Z" * 5000, "<|startoftext|> a <|endoftext|>" * 3, "0123456789" * 600]


def test_equals_the_library_on_whole_texts():
    plain = tokenizers.Tokenizer.from_file(PATH)
    encoder = Encoder(PATH)
    for text, ids in zip(odd_texts(), encoder.encode(odd_texts())):
        assert ids == plain.encode(text, add_special_tokens=False).ids, text[:40]


def test_long_texts_are_joined_from_halves(monkeypatch):
    plain, encoder, draw, joined = tokenizers.Tokenizer.from_file(PATH), Encoder(PATH), random.Random(2), []
    join = Encoder._join_texts
    monkeypatch.setattr(Encoder, "_join_texts", lambda self, *sides: joined.append(1) or join(self, *sides))
    for length in (4097, 9000, 30_000, 100_001):
        text = "".join(draw.choices("aeinstAÉß'.,!1 \n\t的", [9] * 8 + [1] * 6 + [20, 3, 1, 1], k=length))
        joined.clear()
        assert encoder.encode([text])[0] == plain.encode(text, add_special_tokens=False).ids
        assert len(joined) >= length // 4096


def test_joined_words_equal_whole_words():
    encoder, draw = Encoder(PATH), random.Random(9)
    for length in [513, 700, 1024, 1500, 2049] * 20:
        word = "".join(draw.choices("aeinsthor" if length % 2 else "abcdefghijklmnopqrstuvwxyz", k=length))
        assert encoder.encode_word(word) == encoder._ending.encode(word).ids


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    plain, encoder, draw = tokenizers.Tokenizer.from_file(PATH), Encoder(PATH), random.Random(4)
    words = ["".join(draw.choices("aeinstAEÉß'.,!10</w>", k=draw.randint(0, 9))) for _ in range(20_000)]
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [" ".join(words), None]
    alone, encode = [], encoder.word_ids.encode
    monkeypatch.setattr(encoder.word_ids, "encode", lambda word: alone.append(word) or encode(word))
    for text, ids in zip([*texts, *odd_texts()], token_arrays(encoder, [*texts, *odd_texts()]), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, (text or "")[:40]
    assert len(alone) < len(words) / 100


def test_digests_of_odd_rows(spark):
    plain = tokenizers.Tokenizer.from_file(PATH)
    rows = [(i, t, "own") for i, t in enumerate([*odd_texts(), None])] * 2
    out = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    assert len(out) == len(rows)
    for r in out:
        ids = plain.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert (r.ids, r.n_tokens) == (ids, len(ids))
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_what_is_written_for_words_counts_as_remembered():
    encoder = Encoder(PATH)
    numbers = encoder.numbers("some known words")
    before = encoder.words.characters
    text = encoder.written(numbers, lambda _, ids: f" {ids}")
    assert encoder.words.characters - before >= len(text) > 0
