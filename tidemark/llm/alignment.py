"""Which tokens of one vocabulary stand for which tokens of another.

Two tokenizers cut the same bytes into tokens.  Wherever both end a token at
the same byte, a group ends; the tokens inside a group overlap and are linked.
Long stretches are cut alike by both.  At the current shift between the two
token numbers, runs of one, two, four ... token ends are compared at once and
jumped over while they are equal.  Where they differ, the tokens up to the next
common end are walked one by one, which gives the shift for the next jump.

A word is cut in the same way wherever it stands, so each part of a corpus
aligns its different words once, many of them as one long text.  How often two ids are
linked in the whole corpus is then counted by Spark and sent back to the parts
that have such a link.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.encoding import byte_letters
from tidemark.sources.workspace import new_folder

#: Characters of text whose links are counted together, and words that are aligned together.
PART, TOGETHER = 6 << 20, 1 << 15
#: Words are remembered until they have this many characters in all, with 16 more for each.
REMEMBERED = 8 << 20
#: A blank between two characters that are not white space: no token of either vocabulary reaches across it from the left.
_SINGLE_BLANK = re.compile(r"(?<=\S)(?=[ \n]\S)")
_UNEVEN = re.compile(r"\s\s|[^\S \n]|^\s|\s\Z")


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Groups and links of two ways to cut the same bytes, given the ascending ends of their tokens.

    Returns the last token of each group (in a, in b), and the linked tokens
    (in a, in b).  Both lists must end alike.
    """
    last_a, last_b, link_a, link_b = [], [], [], []
    i = j = 0
    while i < len(ends_a):
        step = 1
        while i + step <= len(ends_a) and ends_a[i:i + step] == ends_b[j:j + step]:
            last_a += range(i, i + step)
            last_b += range(j, j + step)
            link_a += range(i, i + step)
            link_b += range(j, j + step)
            i, j, step = i + step, j + step, 2 * step
        if step > 1:  # the next difference, or the end, is within one step: look again in small steps
            continue
        while True:  # an uneven group: link what overlaps until both end together
            link_a.append(i)
            link_b.append(j)
            a, b = ends_a[i], ends_b[j]
            if a == b:
                break
            i, j = i + (a < b), j + (b < a)
        last_a.append(i)
        last_b.append(j)
        i, j = i + 1, j + 1
    return last_a, last_b, link_a, link_b


class Pair:
    """A byte-level ``tokenizers`` file (a) and a ``sentencepiece`` model (b), applied to a blank and the text."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters = {letter: value for value, letter in enumerate(byte_letters())}
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        self.bytes_a = [special.get(i) or bytes(map(letters.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, spelled), np.int64) for spelled in (self.bytes_a, self.bytes_b))
        self.blank = self.b.piece_to_id("▁")
        #: Whether no piece goes on after a blank or holds a line break, so that words can be cut one by one.
        self.by_word = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)

    def words(self, text: str) -> list[str]:
        """The text with a blank before it, cut before single blanks and line breaks."""
        if not self.by_word:
            return [" " + text]
        if _UNEVEN.search(text):
            return _SINGLE_BLANK.split(" " + text)
        return [w if w[0] == "\n" else " " + w for w in text.replace("\n", " \n").split(" ")]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of each word in both vocabularies; none where one of them does not give back its bytes."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # The model puts a blank before each text.  A line break never joins it, so that blank is dropped again.
        b = [ids if word[0] == " " else ids[1:] if ids[:1] == [self.blank] else []
             for word, ids in zip(words, self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1))]
        if not self._spell(words, a, b):
            for i, word in enumerate(words):
                if not self._spell([word], a[i:i + 1], b[i:i + 1]):
                    a[i], b[i] = [], []
        return a, b

    def _spell(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the tokens of each word give back its bytes in both vocabularies."""
        ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in words])
        for tokens, sizes, spelled in ((a, self.sizes_a, self.bytes_a), (b, self.sizes_b, self.bytes_b)):
            flat = list(chain.from_iterable(tokens))
            own = np.cumsum(np.r_[0, sizes[flat]] if flat else [0])[np.cumsum([*map(len, tokens)])]
            if (own != ends).any() or b"".join(map(spelled.__getitem__, flat)) != "".join(words).encode():
                return False
        return True


@lru_cache(1)
def _pair(path_a: str | None, path_b: str | None) -> Pair:
    return Pair(path_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                path_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class AlignedWords(dict):
    """Numbers for words, with the groups and links of each; words that are met again need not be aligned again."""

    def __init__(self, pair: Pair):
        super().__init__()
        self.pair, self.new, self.characters = pair, [], 0
        #: Each word's groups as ``a1,a2|b1;a3|b2,b3;``: empty for words that have no tokens.
        self.groups: list[str] = []
        #: For each word: tokens in a and in b, groups and links.
        self.counts = np.empty((0, 4), np.int64)
        self.links = np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self.characters += len(word) + 16
        number = self[word] = len(self)
        return number

    def align_new(self) -> None:
        """Align the words met since the last time, many in one go."""
        counts, links = [self.counts], [self.links]
        for start in range(0, len(self.new), TOGETHER):
            own = self._align(self.new[start:start + TOGETHER])
            counts.append(own[0])
            links.append(own[1])
        self.new = []
        self.counts, self.links = np.concatenate(counts), np.concatenate(links)

    def _align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, firsts, ends = [], [], []
        for tokens, sizes in zip(self.pair.encode(words), (self.pair.sizes_a, self.pair.sizes_b)):
            ids.append(np.fromiter(chain.from_iterable(tokens), np.int64))
            firsts.append(np.cumsum([0, *map(len, tokens)]))
            ends.append(np.cumsum(sizes[ids[-1]]).tolist())
        last_a, last_b, link_a, link_b = align(*ends)
        text_a, text_b = (list(map(str, i.tolist())) for i in ids)
        groups, i, j = [], 0, 0
        for p, q in zip(last_a, last_b):
            groups.append(f"{text_a[p]}|{text_b[q]};" if p == i and q == j else f"{','.join(text_a[i:p + 1])}|{','.join(text_b[j:q + 1])};")
            i, j = p + 1, q + 1
        link_a, link_b = np.array(link_a, np.int64), np.array(link_b, np.int64)
        bounds = [*firsts, np.searchsorted(np.array(last_a, np.int64), firsts[0]), np.searchsorted(link_a, firsts[0])]
        of_word = bounds[2].tolist()
        self.groups += ["".join(groups[x:y]) for x, y in zip(of_word, of_word[1:])]
        return np.stack([np.diff(b) for b in bounds], 1), ids[0][link_a] << 32 | ids[1][link_b]


PART_COLUMNS = ("part string, docs array<long>, groups array<string>, n_words array<int>, counts array<array<int>>, "
                "words binary, link_ends binary, links binary, ids array<long>, times array<long>")


def _part(name: str, docs: list[int | None], texts: list[str], known: AlignedWords, digest: bool) -> pa.RecordBatch:
    """One part: its documents as numbers of words, its words as numbers of links, and how often it has each link."""
    numbers = [np.fromiter(map(known.__getitem__, known.pair.words(t) if t else []), np.int64) for t in texts]
    known.align_new()
    groups, counts = [], []
    for i, own in enumerate(numbers):
        parts = list(map(known.groups.__getitem__, own.tolist()))
        if not all(parts):
            parts, numbers[i] = [], own[:0]
        line = "".join(parts)[:-1]
        groups.append(hashlib.sha256(line.encode()).hexdigest() if digest and line else line)
        counts.append(known.counts[numbers[i]].sum(0).tolist())
    used, words, uses = np.unique(np.concatenate(numbers), return_inverse=True, return_counts=True)
    sizes = known.counts[:, 3]
    size, link_ends = sizes[used], np.cumsum(sizes[used])
    links = known.links[np.repeat((np.cumsum(sizes) - sizes)[used] - link_ends + size, size) + np.arange(size.sum())]
    ids, links = np.unique(links, return_inverse=True)
    times = np.bincount(links, np.repeat(uses, size), len(ids)).astype(np.int64)
    row = [name, docs, groups, list(map(len, numbers)), counts, words.astype("<i4").tobytes(), link_ends.astype("<i4").tobytes(),
           links.astype("<i4").tobytes(), ids, times]
    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32())),
             pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in PART_COLUMNS.split(", ")])


def _parts(docs: DataFrame, new_pair: Callable[[], Pair], digest: bool) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, made = AlignedWords(new_pair()), TaskContext.get().partitionId(), 0
        for batch in batches:
            start, size, texts = 0, 0, []
            for stop, value in enumerate(batch["text"], 1):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= PART or stop == len(batch):
                    yield _part(f"{task}-{made}", batch["doc"][start:stop].to_pylist(), texts, known, digest)
                    if known.characters > REMEMBERED:
                        known = AlignedWords(known.pair)
                    start, size, texts, made = stop, 0, [], made + 1

    return docs.mapInArrow(run, PART_COLUMNS)


def align_tokens(docs: DataFrame, path_a: str | None = None, path_b: str | None = None, doc_id: str = "doc_id",
                 text: str = "text", digest: bool = False) -> DataFrame:
    """Align the tokens of two vocabularies in every text, and weigh each link by how often the corpus has it.

    ``path_a`` is a byte-level ``tokenizers`` file and ``path_b`` a
    ``sentencepiece`` model; by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    Returns ``doc_id``; ``groups``, all groups as ``a1,a2|b1;a3|b2,b3`` (with
    ``digest``, the SHA-256 of that); ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links that are the most frequent ones of their
    b token; and ``count_sum``, the frequencies of all links added up.

    Texts that are null or empty, or that one vocabulary does not give back
    byte for byte, have no groups and zeros.  Repeated rows each count; other
    columns are ignored; an empty table gives an empty one.  A text is held in
    memory whole.  The encoded texts are kept in the shared folder.

    A part is one row of some megabytes.  Each is stored as a row group of its
    own and weighed on its own, so that a task never holds more than one of them at once.
    """
    path = new_folder(docs.sparkSession, "alignment")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    _parts(rows, lambda: _pair(path_a, path_b), digest).write.option("parquet.block.row.count.limit", 1).parquet(path)

    found = docs.sparkSession.read.parquet(path).select("part", F.posexplode(F.arrays_zip("ids", "times")).alias("at", "link")).select("part", "at", "link.*")
    totals = found.groupBy("ids").agg(F.sum("times").alias("total"))
    id_b = F.col("ids").bitwiseAND(0xFFFFFFFF)
    highest = totals.groupBy(id_b.alias("id_b")).agg(F.max("total").alias("highest"))
    totals = totals.withColumn("id_b", id_b).join(highest, "id_b").select("ids", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = found.select("part", "at", "ids").join(totals, "ids").select("part", "at", "total", "best")
    parts = docs.sparkSession.read.parquet(path).drop("ids", "times")
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _weighed, "doc_id long, groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long")


def _weighed(part: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one part with the corpus-wide counts of their links."""
    total, best = np.zeros((2, len(answers)), np.int64)
    at = answers["at"].to_numpy()
    total[at], best[at] = answers["total"].to_numpy(), answers["best"].to_numpy()
    row = {c: part[c].chunk(0)[0] for c in part.column_names}
    words, ends, links = (np.frombuffer(row[c].as_buffer(), "<i4") for c in ("words", "link_ends", "links"))
    limits = np.cumsum([0, *row["n_words"].values.to_pylist()])
    sums = []
    for value in (best, total):
        per_word = np.diff(np.cumsum(np.r_[0, value[links]])[np.r_[0, ends]])
        sums.append(np.diff(np.cumsum(np.r_[0, per_word[words]])[limits]))
    counts = np.array(row["counts"].as_py(), np.int64).reshape(-1, 4)
    return pa.Table.from_arrays([row["docs"].values, row["groups"].values, *map(pa.array, counts.T.copy()), *map(pa.array, sums)],
                                ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"])
