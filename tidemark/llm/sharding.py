"""Even shards of a corpus in which equal texts stay together.

Texts are ordered by a 16-bit hash.  All texts with one hash form an atomic
group, so equal texts never part.  The ordered group sizes (65,536 numbers at
most, whatever the corpus holds) are cut into contiguous runs so that the
largest shard is as small as any such cut allows: the capacity is found by
binary search with a greedy check, and the cuts are then placed as evenly as
that capacity permits.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.workspace import ensure_checkpoint_dir

#: Rows of one shard are numbered in this many independent blocks.
SLOT_BLOCKS = 1024


def minimax_cuts(sizes: list[int], parts: int) -> list[int]:
    """Starts of parts 1..parts-1 in ``sizes``, for contiguous parts whose largest sum is minimal.

    Among the cuts with that largest sum, each part takes one size at
    least and ends as near as possible to an even share of what is left.  Parts may be empty when there are
    fewer sizes than parts.
    """
    ends = [0, *accumulate(sizes)]
    n, total = len(sizes), ends[-1]

    def reach(capacity: int) -> list[int]:
        """Furthest end of each part when every part is filled up to ``capacity``."""
        at, out = 0, []
        for _ in range(parts):
            at = bisect_right(ends, ends[at] + capacity, lo=at) - 1
            out.append(at)
        return out

    low, high = max([0, *sizes]), total
    while low < high:
        middle = (low + high) // 2
        if reach(middle)[-1] == n:
            high = middle
        else:
            low = middle + 1
    # From the right: the earliest start from which the last k parts can hold the rest.
    earliest = [n]
    for _ in range(parts - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(parts, 1, -1):
        even = ends[at] + (total - ends[at]) / left
        cut = bisect_left(ends, even, lo=at)
        if cut > at and even - ends[cut - 1] < ends[min(cut, n)] - even:
            cut -= 1
        furthest = bisect_right(ends, ends[at] + low, lo=at) - 1
        at = min(max(cut, earliest[left - 1], at + 1), furthest)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  overhead: int = 16) -> DataFrame:
    """Shard and slot of every row of ``docs``, with shard sizes in bytes as equal as whole groups allow.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, 2... without gaps in each
    shard).  A null text counts as an empty one.  Repeated rows each get
    their own slot, an empty table gives no rows, and other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(body), 48).cast("int").alias("group"),
        F.pmod(F.xxhash64(F.col(doc_id), F.lit(7)), F.lit(SLOT_BLOCKS)).cast("int").alias("block"),
    ).checkpoint()

    sizes = {r["group"]: r["size"] for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    groups = sorted(sizes)
    starts = [groups[c] if c < len(groups) else 1 << 16
              for c in minimax_cuts([sizes[g] for g in groups], shards)]
    # A row's shard is the number of shards that start at or before its group.
    shard = F.size(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: s <= F.col("group"))) if starts else F.lit(0)
    placed = rows.withColumn("shard", shard.cast("int"))

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
                     .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("nth", F.row_number().over(within))
                  .join(F.broadcast(offsets), ["shard", "block"])  # at most shards x SLOT_BLOCKS rows
                  .select("doc_id", "size", "text_crc32", "shard",
                          (F.col("before") + F.col("nth") - 1).cast("long").alias("slot")))
