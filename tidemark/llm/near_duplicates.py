"""Groups of near-duplicate documents, by the similarity of their five-word shingles.

Each document's shingles are hashed once and dealt over bins; the smallest hash
of each bin is its signature, and an empty bin borrows from a bin drawn at
random for it (one-permutation hashing with optimal densification).  Bands of
bins are hashed to buckets.  Documents that share a bucket are candidates.

A bucket's candidates form a star: the document that meets most others in its
buckets, as an original does among its copies, is compared with all of them, on
their full sets of shingles.  Where that leaves a bucket in several components,
its next eight documents become centres too, and then eight times as many each
time, until the bucket is one component or every pair between its components has
been compared.  Large groups of copies thus cost a few comparisons for each
document, and no similar pair that shares a bucket is passed over.

Most pairs of a large bucket of documents made from one template are not similar
enough.  A sketch of each set, a few bits for each shingle, gives a number of
shingles that two sets differ in at least.  Pairs for which that is too many are
dropped where they meet; only the others are written and get their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shingles import hashed_windows, mixed, words
from tidemark.sources.workspace import ensure_checkpoint_dir

#: Words of a shingle.
WIDTH = 5
#: 32 bands of 6 bins miss a pair of similarity 0.85 once in millions, and one of 0.8 once in 16,000.
BANDS, BAND_BINS = 32, 6
BINS = BANDS * BAND_BINS
#: Bytes of text that are hashed at once.
CHUNK = 4 << 20


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a text of fewer words is one shingle."""
    parts = [(t or "").encode().lower() for t in texts]  # bytes.lower() touches A-Z only
    body = b" ".join([*parts, b""])
    starts, _, hashes = words(np.frombuffer(body, np.uint8))
    limits = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)])).tolist()
    windows = hashed_windows(hashes, WIDTH)
    short = {n: mixed(hashed_windows(hashes, n) + np.uint64(n)) for n in range(1, WIDTH)}
    return [np.unique(windows[a:b - WIDTH + 1]) if b - a >= WIDTH else short[b - a][a:a + 1] if b > a else windows[:0]
            for a, b in zip(limits, limits[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash in each bin, for sets that are not empty; empty bins borrow."""
    flat = np.concatenate(sets)
    none = np.uint64(2 ** 64 - 1)
    out = np.full((len(sets), BINS), none)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    np.minimum.at(out.ravel(), row * BINS + (mixed(flat) % np.uint64(BINS)).astype(np.int64), mixed(flat ^ np.uint64(0x5DEECE66D)))
    full = out != none
    row, column = np.nonzero(~full)
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mixed((column + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = full[row, donor]
        out[row[found], column[found]] = out[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; different bands have different keys."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :]
    for i in range(BAND_BINS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::BAND_BINS])
    return keys


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 2 to 4 bins a shingle holds an odd number of them, as bits.

    A bin in which two sets differ holds a shingle that only one of them has.
    The two halves of a sketch combined by exclusive or are the sketch of half the size.
    """
    size = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _sum(shingles: np.ndarray, seed: int) -> int:
    return int(mixed(shingles + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets, some megabytes of text at a time."""
    for batch in batches:
        texts, start = batch["text"].to_pylist(), 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and size < CHUNK:
                size += len(texts[stop] or "")
                stop += 1
            yield batch["doc"][start:stop], shingle_sets(texts[start:stop])
            start = stop


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, sets in _chunks(batches):
        sizes = np.array([len(s) for s in sets])
        sums = [[_sum(s, seed) for s in sets] for seed in (0, 1)]
        keys = np.zeros((len(sets), BANDS), np.uint64)
        if sizes.any():
            keys[sizes > 0] = band_keys(signatures([s for s in sets if len(s)]))
        keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([docs, pa.array(sizes, pa.int64()), *map(pa.array, sums), keys],
                                         ["doc", "n", "one", "two", "keys"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, sets in _chunks(batches):
        lists = [pa.array(x, pa.list_(pa.int64())) for x in ([sketch(s) for s in sets], [s.view(np.int64) for s in sets])]
        yield pa.RecordBatch.from_arrays([docs, pa.array([_sum(s, 0) for s in sets], pa.int64()), *lists], ["doc", "one", "sketch", "shingles"])


def near_duplicate_groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if the shingles they share are at least ``percent``
    of those that either has.  ``component_id`` is the smallest id reachable
    over links, and that document is the one ``kept``.  Words are runs of
    characters other than ASCII white space, with A-Z in lower case.  A text
    without words, or null, is linked with nothing.  Rows that repeat an id
    are taken as one document; rows with a null id are kept and not compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = source.mapInArrow(_sign, "doc long, n long, one long, two long, keys array<long>").checkpoint()
    same = ["n", "one", "two"]  # documents with equal sets go on as one, the smallest
    classes = (signed.where("n > 0 and doc is not null").groupBy(*same)
                     .agg(F.min(F.struct("doc", "keys")).alias("least")).select(*same, "least.*"))
    entries = classes.select("doc", "one", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = entries.join(shared, "key").checkpoint()
    ranks = met.groupBy("doc").agg((-F.sum("members")).alias("rank"))
    sets = (source.join(ranks.select("doc"), "doc", "left_semi")
                  .mapInArrow(_sets, "doc long, one long, sketch array<long>, shingles array<long>").checkpoint())
    sketches = sets.select("doc", "one", F.size("shingles").alias("n"), "sketch").dropDuplicates(["doc", "one"])
    rows = (met.select("key", "doc", "one").join(ranks, "doc").join(sketches, ["doc", "one"])
               .select("key", "doc", "rank", "n", "sketch", F.col("doc").alias("component")).checkpoint())

    links = rows.select(F.col("doc").alias("a"), F.col("doc").alias("b")).limit(0)
    groups, centres = None, 0
    while not rows.isEmpty():
        upto = 8 * centres + 1
        place = F.row_number().over(Window.partitionBy("key").orderBy("rank", "doc"))
        chosen = (rows.withColumn("place", place).where((F.col("place") <= upto) & (F.col("place") > centres))
                      .select("key", *(F.col(c).alias(f"_{c}") for c in ("doc", "rank", "n", "sketch", "component"))))
        pairs = (rows.join(chosen, "key").where("(rank, doc) > (_rank, _doc) and component != _component").where(_may_be_similar(percent))
                     .select(F.col("_doc").alias("a"), F.col("doc").alias("b")).distinct())
        new, centres = _similar(pairs, sets, percent).checkpoint(), upto
        if not new.isEmpty():
            links = links.unionByName(new)
            groups = components(links)
            rows = (rows.drop("component").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                        .withColumn("component", F.coalesce("component", "doc")))
        left = (rows.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
                    .where((F.col("members") > centres + 1) & (F.col("low") < F.col("high"))).select("key"))
        rows = rows.join(left, "key", "left_semi").checkpoint()

    found = signed.drop("keys").join(classes.select(*same, F.col("doc").alias("node")), same, "left")
    if groups is not None:
        found = found.join(groups, "node", "left")
    else:
        found = found.withColumn("component", F.lit(None).cast("long"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "node", "doc"))
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc").eqNullSafe(component).alias("kept"))


def _may_be_similar(percent: int) -> Column:
    """False only for pairs (``n``, ``sketch``, ``_n``, ``_sketch``) whose sets differ in too many shingles."""
    half = lambda s: f"zip_with(slice({s}, 1, size({s}) div 2), slice({s}, size({s}) div 2 + 1, size({s}) div 2), (x, y) -> x ^ y)"
    differing = lambda a, b: f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    least = f"""case when size(sketch) = size(_sketch) then {differing("sketch", "_sketch")}
                     when size(sketch) = 2 * size(_sketch) then {differing(half("sketch"), "_sketch")}
                     when 2 * size(sketch) = size(_sketch) then {differing("sketch", half("_sketch"))} else 0 end"""
    few = lambda n: f"({n}) * {100 + percent} <= (n + _n) * {100 - percent}"
    return F.expr(f"{few('abs(n - _n)')} and {few(least)}")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    return (pairs.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_b")), "b")
                 .join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_a")), "a")
                 .where(F.least(F.size("_a"), F.size("_b")) * 100 >= F.greatest(F.size("_a"), F.size("_b")) * percent)
                 .where(common * 100 >= union * percent).select("a", "b"))
