"""Token ids in compressed binary files that can be read from any position.

A file holds shards of consecutive documents.  Pairs of neighbouring ids that
occur often in a shard are replaced by a new symbol, again and again, until
hardly any pair repeats (Re-Pair).  A shard stores these rules, how many ids
each new symbol stands for, and the symbols that are left.  The lengths tell
which symbols cover a wanted range, so that only those are written out again.

The files are Parquet with one row per shard: a failed task is written anew by
Spark, and a reader of some documents opens only the shards that hold them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder_of, token_arrays

#: A shard is closed once it has this many ids; documents stay whole.
SHARD_IDS = 1 << 20
#: A pair becomes a rule if it occurs this often in its shard.
FREQUENT = 8
#: Replacing ends with the first round that shortens the shard by less than this part.
LEAST_GAIN = 1 / 32

SHARD_COLUMNS = ("part int, start long, n_ids long, documents array<long>, lengths array<int>, "
                 "first_rule int, rules binary, rule_lengths binary, symbols binary")


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Replace frequent pairs until none is worth it: the first new symbol, the pair behind each, and what is left.

    When two frequent pairs overlap, the more frequent one is replaced.
    """
    symbols = ids.astype(np.uint32)
    first = following = int(symbols.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.uint32)]
    while len(symbols) > FREQUENT:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        # Pairs are weighed by counting hashes; only those chosen need sorting and exact counts.
        hashes = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)
        count = np.bincount(hashes, minlength=1 << 20)[hashes]
        # Ties go by the hash of the pair, and in a run of one id to every other place.
        weights = np.zeros(len(symbols) + 1, np.int64)
        weights[1:-1] = np.where(count >= FREQUENT, count << 21 | hashes.astype(np.int64) << 1 | np.arange(len(pairs)) & 1, 0)
        here = weights[1:-1]
        chosen = np.flatnonzero((here > weights[:-2]) & (here >= weights[2:]))
        new, name, count = np.unique(pairs[chosen], return_inverse=True, return_counts=True)
        often = count >= FREQUENT
        chosen, name, new = chosen[often[name]], (np.cumsum(often) - 1)[name[often[name]]], new[often]
        if len(chosen) < LEAST_GAIN * len(symbols):
            break
        rules.append(np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        symbols[chosen] = following + name
        symbols = np.delete(symbols, chosen + 1)
        following += len(new)
    return first, np.concatenate(rules), symbols


def rule_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = np.zeros(len(rules), np.int64)
    while not lengths.all():  # one round for each level of rules within rules
        parts = np.where(rules >= first, lengths[np.maximum(rules, first).astype(np.int64) - first], 1)
        lengths = np.where(parts.all(1), parts.sum(1), 0)
    return lengths


class Grammar:
    """The rules of one shard, ready to write out symbols or to find a range of ids among them."""

    def __init__(self, first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        self.first, self.rules, self.lengths, self.symbols = first, rules, lengths, symbols

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        while True:
            at = np.flatnonzero(symbols >= self.first)
            if not len(at):
                return symbols
            pairs = self.rules[symbols[at] - self.first]
            symbols = np.insert(symbols, at + 1, pairs[:, 1])
            symbols[at + np.arange(len(at))] = pairs[:, 0]

    def all_ids(self) -> np.ndarray:
        """Every id of the shard: each rule is written out once, then copied to where it is used."""
        words = [np.arange(self.first, dtype=np.uint32), self.expand(np.arange(self.first, self.first + len(self.rules), dtype=np.uint32))]
        sizes = np.concatenate([np.ones(self.first, np.int64), self.lengths])
        starts = np.cumsum(sizes) - sizes
        size = sizes[self.symbols]
        ends = np.cumsum(size)
        return np.concatenate(words)[np.repeat(starts[self.symbols] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` (exclusive), writing out only the symbols that cover them."""
        size = np.where(self.symbols >= self.first, self.lengths[np.maximum(self.symbols, self.first).astype(np.int64) - self.first]
                        if len(self.lengths) else 1, 1)
        ends = np.cumsum(size)
        one, two = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        if start >= stop:
            return self.symbols[:0]
        skipped = start - (ends[one] - size[one])
        return self.expand(self.symbols[one:two])[skipped:skipped + stop - start]


def _grammar(row: dict) -> Grammar:
    return Grammar(row["first_rule"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                   np.frombuffer(row["rule_lengths"], "<i8"), np.frombuffer(row["symbols"], "<u4"))


def write_tokens(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id``, and write all ids to a new folder in ascending ``doc_id`` order.

    ``tokenizer`` is as for ``encode_documents``.  A null text gives only
    ``end_id``; rows without an id come first; repeated rows are each written,
    equal ids next to each other by text; other columns are ignored.  A
    document stays in one shard, so the longest one must fit into memory.
    """
    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core; threads of the tokenizer would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, start = encoder_of(tokenizer), 0
        documents, held, size, part = [], [], 0, 0
        for batch in batches:
            part = batch["part"][0].as_py()
            for doc, ids in zip(batch["doc"], token_arrays(encoder, (text.as_py() for text in batch["text"]))):
                ids = np.append(ids, np.int32(end_id))
                documents.append(doc.as_py())
                held.append(ids)
                size += len(ids)
                if size >= SHARD_IDS:
                    yield _shard(part, start, documents, held)
                    documents, held, start, size = [], [], start + size, 0
        encoder.close()
        if held:
            yield _shard(part, start, documents, held)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
                   .repartitionByRange("doc", "text").sortWithinPartitions("doc", "text"))
    (ordered.withColumn("part", F.spark_partition_id()).mapInArrow(shards, SHARD_COLUMNS)
            .write.option("compression", "zstd").parquet(path))


def _shard(part: int, start: int, documents: list[int | None], held: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(held)
    first, rules, symbols = compress(ids)
    row = {"part": part, "start": start, "n_ids": len(ids), "documents": documents, "lengths": list(map(len, held)), "first_rule": first,
           "rules": rules.astype("<u4").tobytes(), "rule_lengths": rule_lengths(first, rules).astype("<i8").tobytes(),
           "symbols": symbols.astype("<u4").tobytes()}
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian).

    ``start`` counts the ids of all documents before this one.
    """
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _grammar(row).all_ids().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["documents"], pa.int64()), pa.array(starts + row["start"] + row["before"]), pa.array(row["lengths"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(path)
    # One row for each task that wrote: the running total grows with the number of tasks, not of documents.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return shards.join(F.broadcast(before), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, doc_id: int, start: int, stop: int) -> list[int]:
    """Ids ``start`` to ``stop`` (exclusive) of one document, from the shard that holds it; empty if there is none."""
    for row in spark.read.parquet(path).where(F.array_contains("documents", F.lit(doc_id).cast("long"))).limit(1).collect():
        row = row.asDict()
        at = row["documents"].index(doc_id)
        first, length = sum(row["lengths"][:at]), row["lengths"][at]
        return _grammar(row).ids(first + min(start, length), first + min(stop, length)).tolist()
    return []
