"""Removing passages that an earlier document already has.

A passage is a window of consecutive words.  To compare all windows of a
corpus, consecutive ones that share a minimiser (the smallest hash of three
words among them) travel together, as one packed piece of text, to the bucket
of that minimiser.  Equal windows have equal minimisers, so each bucket sees
all copies of its windows, and sorting them shows which document has a window
first.

Before anything is sent, each task settles the copies that it sees itself: a
window already known from a smaller document of the same task is removed
there.  A passage that stands in a third of all documents thus arrives about
once from each task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import hashed_windows, mixed, over_windows, run_starts, words

#: Bytes of text that are compared at once, and hashes of repeated windows that a task remembers.
CHUNK, REMEMBERED = 4 << 20, 1 << 20
#: Words of a minimiser: three are rarely so frequent that one bucket fills up.
SEED_WORDS = 3
SPAN = np.dtype([("doc", "<i8"), ("row", "<i4"), ("first", "<i4"), ("words", "<i4")])


def copies(one: np.ndarray, two: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows, given by two hashes each, that a smaller document has too; and the first window of each such group."""
    order = np.argsort(one)
    equal = one[order[1:]] == one[order[:-1]]
    rows = order[np.r_[equal, False] | np.r_[False, equal]] if len(order) else order
    rows = rows[np.lexsort((doc[rows], two[rows], one[rows]))]
    new = run_starts(one[rows], two[rows])
    first = rows[new][np.cumsum(new) - 1] if len(rows) else rows
    later = doc[rows] > doc[first]
    return rows[later], np.unique(first[later])


class Known:
    """Windows that a task has seen in several documents, each with the smallest of them so far."""

    def __init__(self):
        self.one, self.two, self.doc = np.array([], np.uint64), np.array([], np.uint64), np.array([], np.int64)

    def earlier(self, one: np.ndarray, two: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """True for windows known from a smaller document."""
        if not len(self.one):
            return np.zeros(len(one), bool)
        at = np.minimum(np.searchsorted(self.one, one), len(self.one) - 1)
        return (self.one[at] == one) & (self.two[at] == two) & (self.doc[at] < doc)

    def add(self, one: np.ndarray, two: np.ndarray, doc: np.ndarray) -> None:
        one, two, doc = (np.concatenate(x)[:REMEMBERED] for x in ((one, self.one), (two, self.two), (doc, self.doc)))
        order = np.lexsort((doc, one))
        order = order[run_starts(one[order])]
        self.one, self.two, self.doc = one[order], two[order], doc[order]


def _spans(doc: np.ndarray, row: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Windows as spans of words; those that follow one another become one span."""
    order = np.lexsort((at, row, doc))
    doc, row, at = doc[order], row[order], at[order]
    new = run_starts(doc, row) | np.r_[True, np.diff(at) > 1][:len(at)]
    out = np.empty(int(new.sum()), SPAN)
    starts = np.flatnonzero(new)
    last = np.r_[starts[1:], len(at)][:len(starts)] - 1
    out["doc"], out["row"], out["first"], out["words"] = doc[starts], row[starts], at[starts], at[last] - at[starts] + width
    return out


def _packed(spans: np.ndarray, settled: bool, texts: list[bytes]) -> bytes:
    head = np.array([settled, len(spans)], "<i8").tobytes()
    columns = [spans[name].tobytes() for name in SPAN.names]  # compress better than rows
    return zstandard.compress(b"".join((head, *columns, b" ".join(texts))), 3)


def _unpacked(packed: bytes) -> tuple[bool, np.ndarray, bytes]:
    data = zstandard.decompress(packed)
    settled, n = np.frombuffer(data, "<i8", 2)
    spans, at = np.empty(n, SPAN), 16
    for name in SPAN.names:
        spans[name] = np.frombuffer(data, SPAN[name], n, at)
        at += spans[name].nbytes
    return bool(settled), spans, data[at:]


def _send(texts: list[bytes], docs: np.ndarray, rows: np.ndarray, width: int, buckets: int,
          known: Known) -> Iterator[tuple[int, bytes]]:
    """What one chunk of documents sends to each bucket."""
    body = b" ".join(texts) + b" "
    starts, ends, hashes = words(np.frombuffer(body, np.uint8))
    limits = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    owner = np.repeat(np.arange(len(texts)), np.diff(limits))
    count = len(hashes) - width + 1
    if count <= 0:
        return
    whole = owner[:count] == owner[width - 1:]
    one, two = hashed_windows(hashes, width), hashed_windows(mixed(hashes + np.uint64(1)), width, 0xA0761D6478BD642F)
    seeds = over_windows(hashed_windows(hashes, SEED_WORDS), width - SEED_WORDS + 1, lambda a, b, _: np.minimum(a, b))
    at = np.flatnonzero(whole)
    one, two, seeds, owner = one[at], two[at], seeds[at], owner[at]
    doc = docs[owner]

    removed = known.earlier(one, two, doc)
    later, firsts = copies(one, two, doc)
    removed[later] = True
    known.add(one[firsts], two[firsts], doc[firsts])
    gone = np.flatnonzero(removed)
    if len(gone):
        yield int(docs[0]) % buckets, _packed(_spans(doc[gone], rows[owner[gone]], at[gone] - limits[owner[gone]], width), True, [])

    left = np.flatnonzero(~removed)
    at, seeds, owner = at[left], seeds[left], owner[left]
    new = np.flatnonzero(run_starts(seeds, owner, at - np.arange(len(at))))
    last = np.r_[new[1:], len(at)][:len(new)] - 1
    spans = np.empty(len(new), SPAN)
    spans["doc"], spans["row"], spans["first"] = docs[owner[new]], rows[owner[new]], at[new] - limits[owner[new]]
    spans["words"] = at[last] - at[new] + width
    pieces = list(zip(starts[at[new]].tolist(), ends[at[last] + width - 1].tolist()))
    bucket = (mixed(seeds[new]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        yield int(bucket[group[0]]), _packed(spans[group], False, [body[slice(*pieces[i])] for i in group.tolist()])


def _settle(packed: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """Spans of words to remove, from all that was sent to one bucket."""
    spans, texts = [], []
    for data in packed:
        settled, own, text = _unpacked(data)
        if settled:
            yield own
        else:
            spans.append(own)
            texts.append(text)
    if not spans:
        return
    spans = np.concatenate(spans)
    hashes = np.concatenate([words(np.frombuffer(t, np.uint8))[2] for t in texts])
    owner = np.repeat(np.arange(len(spans)), spans["words"])
    at = np.flatnonzero(owner[:len(owner) - width + 1] == owner[width - 1:])
    one = hashed_windows(hashes, width)[at]
    two = hashed_windows(mixed(hashes + np.uint64(1)), width, 0xA0761D6478BD642F)[at]
    begins = np.cumsum(spans["words"]) - spans["words"]
    own = owner[at]
    later, _ = copies(one, two, spans["doc"][own])
    own, at = own[later], at[later]
    yield _spans(spans["doc"][own], spans["row"][own], spans["first"][own] + at - begins[own], width)


def find_repeats(docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of words covered by windows that start in a document with a smaller id too.

    Returns ``doc_id``, ``text_hash`` (Spark's ``hash`` of the text, which tells
    rows with a repeated id apart), ``first`` (from 0) and ``words``; spans
    may overlap.  Rows without an id or text have none.  Buckets are eight
    times ``spark.sql.shuffle.partitions``, each held by one task at a time.
    """
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.hash(text).alias("row"), F.encode(text, "UTF-8").alias("text"))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known()
        for batch in batches:
            size = np.cumsum(batch["text"].cast(pa.large_binary()).to_pandas().str.len().to_numpy(np.int64)) if len(batch) else []
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.asarray(size) // CHUNK)) + 1):
                if len(part):
                    own = batch.slice(part[0], len(part))
                    sent = list(_send(own["text"].to_pylist(), own["doc"].to_numpy(), own["row"].to_numpy(), width, buckets, known))
                    yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in sent], pa.int32()), pa.array([p for _, p in sent], pa.binary())],
                                                     ["bucket", "packed"])

    def settle(table: pa.Table) -> pa.Table:
        spans = np.concatenate([np.empty(0, SPAN), *_settle((p.as_buffer() for p in table["packed"]), width)])
        return pa.table({"doc_id": spans["doc"], "text_hash": spans["row"], "first": spans["first"], "words": spans["words"]})

    return (rows.mapInArrow(send, "bucket int, packed binary").groupBy("bucket")
                .applyInArrow(settle, "doc_id long, text_hash int, first int, words int"))


def remove_repeats(docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has too, plus ``n_words`` and ``n_removed``.

    Each word covered by a window of ``width`` words that also starts in an
    earlier document goes, with the white space before it; windows are judged
    on the texts as given.  Other text stays as it is, null stays null, and a
    document may end up empty.  Columns named ``n_words`` or ``n_removed`` are
    replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    spans = (find_repeats(docs, width, doc_id, text).groupBy("doc_id", "text_hash")
             .agg(F.collect_list("first").alias("_first"), F.collect_list("words").alias("_words"))
             .withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"}))
    marked = docs.select(*kept).join(spans, (F.col(doc_id) == F.col("_doc")) & (F.hash(text) == F.col("_hash")), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_without(*r) for r in zip(*(batch[c].to_pylist() for c in (text, "_first", "_words")))]
            texts, n_words, n_removed = zip(*out) if out else ((), (), ())
            columns = [pa.array(texts, batch.schema.field(text).type) if c == text else batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                             [*kept, "n_words", "n_removed"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return marked.select(*kept, "_first", "_words").mapInArrow(cut, schema)


def _without(text: str | None, first: list[int] | None, count: list[int] | None) -> tuple[str | None, int, int]:
    data = (text or "").encode()
    if not first:
        return text, len(data.split()), 0
    _, ends, _ = words(np.frombuffer(data, np.uint8))
    change = np.zeros(len(ends) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.add(first, count), -1)
    gone = np.cumsum(change[:-1]) > 0
    flips = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0)).tolist()
    ends = [0, *ends.tolist()]
    out, at = [], 0
    for start, stop in zip(flips[::2], flips[1::2]):
        out.append(data[at:ends[start]])
        at = ends[stop]
    kept = b"".join([*out, data[at:]])
    return (kept.lstrip() if gone[0] else kept).decode(), len(gone), int(gone.sum())
