"""Mixing a corpus to target weights given over a tree, such as domain, language and source.

A token budget is passed down the tree by the weights of siblings.  A branch
that cannot fill its share, even when its documents are repeated for as many
epochs as allowed, takes what it can; what it leaves goes to its siblings
first, and to the siblings of its parent only when the whole branch is full.

Each leaf then takes whole epochs of its documents and, for the rest of its
budget, the beginning of one more epoch in an order drawn from a seed.  Where
that beginning ends is found from token totals of 1,024 stretches of the order,
so that no leaf is sorted in one task, however large it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A leaf's or branch's place in the tree: the values of the first levels.
Path = tuple


def share_out(amount: float, weights: Sequence[float], room: Sequence[float]) -> list[float]:
    """Divide ``amount`` by ``weights`` without exceeding any ``room``; what one can't take goes to the others."""
    given, left = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and room[i] > 0}
    while left and amount > 1e-9:
        total = sum(weights[i] for i in left)
        full = {i for i in left if room[i] <= amount * weights[i] / total}
        for i in full or left:
            given[i] = room[i] if full else amount * weights[i] / total
        if not full:
            break
        amount -= sum(room[i] for i in full)
        left -= full
    return given


def leaf_budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: int) -> dict[Path, float]:
    """Tokens to take from each leaf.  A branch without a weight has weight 1; weight 0 leaves it out."""
    usable = {leaf: n for leaf, n in tokens.items() if all(weights.get(leaf[:i + 1], 1.0) > 0 for i in range(len(leaf)))}
    room: dict[Path, float] = defaultdict(float)
    children: dict[Path, dict[Path, None]] = defaultdict(dict)
    for leaf, n in usable.items():
        for i in range(len(leaf) + 1):
            room[leaf[:i]] += n * epochs
            if i:
                children[leaf[:i - 1]][leaf[:i]] = None
    out, waiting = dict.fromkeys(tokens, 0.0), [((), min(budget, room[()]))]
    while waiting:
        branch, amount = waiting.pop()
        if branch in usable:
            out[branch] = amount
            continue
        below = list(children[branch])
        waiting += zip(below, share_out(amount, [weights.get(c, 1.0) for c in below], [room[c] for c in below]))
    return out


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[Path, float], share: float, epochs: int = 1,
        seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` chosen for the mix, with ``epoch`` (0, 1...) in place of any column of that name.

    ``share`` is the token budget as a share of all tokens, which are words
    between white space; a null text has none.  ``levels`` are the tree's
    columns from the top; their nulls form branches of their own.  A leaf
    stops before the document that would exceed its budget.  Documents
    without tokens cost nothing: they follow the order like any other.
    Repeated rows are separate documents.  The totals of all leaves are held
    by the driver, so levels should have thousands of values, not millions.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    kept = [c for c in docs.columns if c != "epoch"]
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    counted = docs.withColumns({**{n: F.col(c) for n, c in zip(names, levels)}, "_tokens": tokens})
    totals = {tuple(r[:-1]): r[-1] for r in counted.groupBy(*names).agg(F.sum("_tokens")).collect()}
    budgets = leaf_budgets(totals, weights, share * sum(totals.values()), epochs)
    plan = {leaf: (min(int(budgets[leaf] // n), epochs), budgets[leaf] % n if budgets[leaf] < n * epochs else 0.0) if n else (0, 0.0)
            for leaf, n in totals.items()}

    types = [T.StructField(f"_at{i}", counted.schema[n].dataType) for i, n in enumerate(names)]
    fields = [T.StructField("_whole", T.IntegerType()), T.StructField("_rest", T.DoubleType())]
    edge_fields = [T.StructField("_edge", T.IntegerType()), T.StructField("_before", T.LongType())]

    def with_plan(rows: list[tuple], more: list[T.StructField]) -> DataFrame:
        leaves = docs.sparkSession.createDataFrame(rows, T.StructType(types + fields + more))
        same: Column = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f.name)) for n, f in zip(names, types)])
        order = F.xxhash64(doc_id, F.lit(seed), "_whole")
        return (counted.join(F.broadcast(leaves), same)  # one row per leaf, as held by the driver
                       .withColumns({"_order": order, "_stretch": F.shiftrightunsigned(order, 54).cast("int")}))

    stretches = (with_plan([(*leaf, *p) for leaf, p in plan.items() if p[1] > 0], []).groupBy(*names, "_rest", "_stretch")
                 .agg(F.sum("_tokens").alias("_n")))
    upto = F.sum("_n").over(Window.partitionBy(*names).orderBy("_stretch"))
    ends = {tuple(r[:-2]): tuple(r[-2:]) for r in stretches.withColumn("_upto", upto)
            .where((F.col("_upto") > F.col("_rest")) & (F.col("_upto") - F.col("_n") <= F.col("_rest")))
            .select(*names, "_stretch", F.col("_upto") - F.col("_n")).collect()}
    chosen = with_plan([(*leaf, *p, *ends.get(leaf, (-1, 0))) for leaf, p in plan.items() if p[0] or p[1]], edge_fields)

    running = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_order", doc_id)
                                    .rowsBetween(Window.unboundedPreceding, 0))
    whole = chosen.where(F.col("_stretch") != F.col("_edge")).withColumn("_more", F.col("_stretch") < F.col("_edge"))
    cut = chosen.where(F.col("_stretch") == F.col("_edge")).withColumn("_more", F.col("_before") + running <= F.col("_rest"))
    copies = F.col("_whole") + F.col("_more").cast("int")
    return (whole.unionByName(cut).where(copies > 0)
                 .select(*kept, F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch")))
