"""Repairing the structure of conversations with as little change as possible.

A sound conversation may start with a system turn and then goes user,
assistant, user, assistant.  Turns that are blank or repeated must go, turns
that break off may.  What each turn allows is an edit with a price: keep it,
give it another role, delete it, or insert an empty turn before it.

The least cost of repairing the rest of a conversation is known for every turn
and every role before it, by joining the costs of neighbouring stretches.  The
edits that keep to this least cost link these nodes.  Each node is ranked by
the least series of 1, 2, 4, 8 and 16 edits from there, and the pointers to
where such a series ends are doubled alike, so the least series of all is read
off in long jumps.

A conversation of any length is cut into segments.  Only their costs, sixteen
numbers each, meet in one place; its texts pass through one task in order, to
be written out, but are never held together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import new_folder

#: Rows of a segment, as a power of two.
SEGMENT = 12
#: The edits in the order that decides between equally cheap repairs.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: What a conversation has so far: nothing, a system turn, or a user or assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each of these, apart from a system turn at the start.
FOLLOWS = [USER, USER, ASSISTANT, USER]
ROLES = [None, None, "user", "assistant"]
NEVER = 1 << 40


def _joined(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Least costs over two stretches, from those of each."""
    return (one[..., :, :, None] + two[..., None, :, :]).min(-2)


def _priced() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each kind of turn and what comes before it: the price of each edit, what comes after it, and the least costs."""
    price = np.full((17, 4, 4), NEVER)
    after = np.zeros((17, 4, 4), np.int64)
    inserted = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for state, role in enumerate(FOLLOWS):
        inserted[state, role] = INSERT_COST
    inserted = _joined(inserted, inserted)
    costs = np.full((17, 4, 4), NEVER)
    for kind in range(17):  # the last kind is the end of a conversation, where turns can only be inserted
        role, must_go, truncated = kind & 3, kind & 4, TRUNCATED_COST * bool(kind & 8)
        for state, follows in enumerate(FOLLOWS):
            price[kind, state, INSERT], after[kind, state, INSERT] = INSERT_COST, follows
            if kind == 16:
                continue
            price[kind, state, DELETE], after[kind, state, DELETE] = DELETE_COST, state
            if not must_go:
                price[kind, state, REROLE], after[kind, state, REROLE] = REROLE_COST + truncated, follows
                if role == follows or (role == SYSTEM and state == NOTHING):
                    price[kind, state, KEEP], after[kind, state, KEEP] = truncated, role
            for edit in (DELETE, KEEP, REROLE):
                to = after[kind, state, edit]
                costs[kind, state, to] = min(costs[kind, state, to], price[kind, state, edit])
        costs[kind] = _joined(inserted, costs[kind])
    return price, after, costs


PRICE, AFTER, COSTS = _priced()
#: The least cost of ending a conversation after each state.
AT_END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])


def _cost_of_rest(kinds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least costs from each turn to the end (exclusive) of its piece, by what comes before and what comes last."""
    costs, step = COSTS[kinds], 1
    while True:
        at = np.flatnonzero(np.arange(len(kinds)) + step < ends)
        if not len(at):
            return costs
        costs[at] = np.minimum(_joined(costs[at], costs[at + step]), NEVER)
        step *= 2


def least_edits(kinds: list[np.ndarray], rests: list[np.ndarray | None], entries: list[list[int]]) -> list[list[list[str]]]:
    """The cheapest edits of each piece of a conversation, for each state it may be entered with.

    ``rests`` has the cost of what follows a piece, by the state it is left
    with, or null where the conversation ends.  The edits come as one text for
    each turn: inserted turns, then its own edit; those after the last turn
    follow its own.
    """
    sizes = np.array([len(k) + 1 for k in kinds])
    ends = np.cumsum(sizes) - 1  # each piece is followed by a node for what comes after it
    row = np.concatenate([np.append(k, 16) for k in kinds])
    final = np.repeat(np.stack([AT_END if r is None else r for r in rests]), sizes, 0)
    cost = (_cost_of_rest(row, np.repeat(ends, sizes)) + final[:, None, :]).min(-1)
    cost[ends] = final[ends]

    here = np.arange(len(row))
    target = np.minimum(np.stack([here + 1, here, here + 1, here + 1], 1), len(row) - 1)[:, None, :]
    keeps_to_least = PRICE[row] + cost[target, AFTER[row]] == cost[:, :, None]
    keeps_to_least[[e for e, rest in zip(ends, rests) if rest is not None]] = False
    edit = keeps_to_least.argmax(-1)
    goes_on = keeps_to_least.any(-1)
    nodes = np.arange(4 * len(row)).reshape(-1, 4)
    pointer = np.where(goes_on, 4 * np.take_along_axis(np.broadcast_to(target, PRICE[row].shape), edit[..., None], -1)[..., 0]
                       + np.take_along_axis(AFTER[row], edit[..., None], -1)[..., 0], nodes).ravel()
    rank = np.where(goes_on, edit + 1, 0).ravel()
    for length in (1, 2, 4, 8):
        rank, pointer = rank << 3 * length | rank[pointer], pointer[pointer]
    pointers = [pointer]
    while 16 << len(pointers) <= 3 * sizes.max():  # no more than two turns are ever inserted in a row
        pointers.append(pointers[-1][pointers[-1]])

    out = []
    for end, size, states in zip(ends, sizes, entries):
        jumps = np.arange(3 * size // 16 + 1)
        options = []
        for state in states:
            at = np.full(len(jumps), 4 * (end - size + 1) + state)
            for bit, further in enumerate(pointers):
                at = np.where(jumps >> bit & 1, further[at], at)
            codes = (rank[at][:, None] >> np.arange(45, -1, -3) & 7).ravel()
            text = "".join(EDITS[c - 1] for c in codes[codes > 0].tolist())
            options.append(re.findall("I*[DKR](?:I+$)?", text))
        out.append(options)
    return out


def _pieces(conversations: list) -> list[tuple[int, int]]:
    """Where the conversations of a segment start and stop."""
    starts = [i for i, c in enumerate(conversations) if not i or c != conversations[i - 1]]
    return list(zip(starts, [*starts[1:], len(conversations)]))


def _open_costs(turns: pa.Table) -> pa.Table:
    """Costs of the first and last conversation of a segment, which may go on in its neighbours."""
    turns = turns.sort_by("at")
    conversations, kinds = turns["conversation"].to_pylist(), turns["kind"].to_numpy()
    found = _pieces(conversations)
    rows = [(turns["segment"][0].as_py(), conversations[a], a == 0,
             _cost_of_rest(kinds[a:b], np.full(b - a, b - a))[0].ravel().tolist()) for a, b in {found[0], found[-1]}]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), turns.schema.field("conversation").type, pa.bool_(), pa.list_(pa.int64())))],
                    ["segment", "conversation", "first", "costs"])


def _rests(pieces: pa.Table) -> pa.Table:
    """What the rest of a conversation costs after each of its pieces."""
    rows, rest = [], None
    for piece in pieces.sort_by([("segment", "descending")]).to_pylist():
        rows.append((piece["segment"], piece["first"], None if rest is None else rest.tolist()))
        rest = (np.array(piece["costs"]).reshape(4, 4) + (AT_END if rest is None else rest)).min(-1)
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.list_(pa.int64())))], ["segment", "first", "rest"])


def _solved(turns: pa.Table, rests: pa.Table) -> pa.Table:
    """The edits of each turn of a segment, for each state in which its piece may be entered."""
    turns = turns.sort_by("at")
    kinds, found = turns["kind"].to_numpy(), _pieces(turns["conversation"].to_pylist())
    after = {(0 if r["first"] else found[-1][0]): r["rest"] and np.array(r["rest"]) for r in rests.to_pylist()}
    solved = least_edits([kinds[a:b] for a, b in found], [after.get(a) for a, _ in found],
                         [[NOTHING, SYSTEM, USER, ASSISTANT] if a in after else [NOTHING] for a, _ in found])
    return pa.table({"at": turns["at"], "segment": turns["segment"], "options": pa.array([list(o) for options in solved for o in zip(*options)], pa.list_(pa.string()))})


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, in order; of equally cheap ones the first by their letters.

    Turns are ordered by ``turn`` (nulls first), then role and text.  Returns
    ``conversation``; ``turn``, ``old_role``, ``role`` and ``text``; ``fault``:
    ``blank``, ``duplicate`` (role and text came before), ``truncated`` (no
    full stop, exclamation or question mark at the end) or null; and ``edit``:
    K (kept), R (got another role), D (deleted) or I (inserted, with an empty
    text).  All edits of a conversation lie in one partition, in order.

    A null role or text is an empty one; a null conversation is one of its own;
    other columns are ignored; an empty table gives an empty one.
    """
    path = new_folder(turns.sparkSession, "conversations")
    named = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["conversation", "turn", "role", "text"]
    # Row numbers within each range of the order: they need no count of what comes before.
    (named.repartitionByRange(*order).sortWithinPartitions(*order)
          .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    stored = turns.sparkSession.read.parquet(path)

    first = stored.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("new").isNull(), "duplicate")
              .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
            + F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0))
    kinds = (stored.join(first, "at", "left").withColumn("fault", fault)
                   .select("at", F.shiftright("at", SEGMENT).alias("segment"), "conversation", "fault", kind.cast("long").alias("kind")))
    id_type = stored.schema["conversation"].dataType.simpleString()
    rests = (kinds.groupBy("segment").applyInArrow(_open_costs, f"segment long, conversation {id_type}, first boolean, costs array<long>")
                  .groupBy("conversation").applyInArrow(_rests, "segment long, first boolean, rest array<long>"))
    solved = kinds.groupBy("segment").cogroup(rests.groupBy("segment")).applyInArrow(_solved, "at long, segment long, options array<string>")
    ready = (stored.join(solved, "at").join(kinds.select("at", "fault"), "at")
                   .repartition("conversation").sortWithinPartitions("conversation", "at"))
    return ready.mapInArrow(_edited, f"conversation {id_type}, turn {stored.schema['turn'].dataType.simpleString()}, old_role string, "
                                     "role string, text string, fault string, edit string")


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits; the state in which a segment is entered tells which of them hold there."""
    last, state, entry = None, NOTHING, NOTHING
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            here = row["conversation"], row["segment"]
            if last is None or here[0] != last[0]:
                state = entry = NOTHING
            elif here != last:
                entry = state
            last = here
            for edit in row["options"][entry if len(row["options"]) > 1 else 0]:
                if edit == "I":
                    state = FOLLOWS[state]
                    rows.append((row["conversation"], None, None, ROLES[state], "", None, edit))
                    continue
                new_role = row["role"]
                if edit == "R":
                    state = FOLLOWS[state]
                    new_role = ROLES[state]
                elif edit == "K":
                    state = SYSTEM if new_role[0] == "s" else FOLLOWS[state]
                rows.append((row["conversation"], row["turn"], row["role"], new_role, row["text"], row["fault"], edit))
        if rows:
            types = [batch.schema.field("conversation").type, batch.schema.field("turn").type, *[pa.string()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["conversation", "turn", "old_role", "role", "text", "fault", "edit"])


REPORT = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
          "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


class _Report:
    """What is told of one conversation, gathered edit by edit."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first_turn, self.last_turn, self.illegal, self.cost = 0, None, None, 0, 0
        self.role, self.audit, self.repaired, self.kept = None, [], hashlib.sha256(), 0

    def add(self, row: dict) -> None:
        edit, fault = row["edit"], row["fault"]
        self.audit.append(edit)
        self.cost += {"I": INSERT_COST, "D": DELETE_COST, "R": REROLE_COST, "K": 0}[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.repaired.update(f"{chr(10) * bool(self.kept)}{row['role']}:{row['text']}".encode())
            self.kept += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None:
            self.illegal += self.role[:1] + row["old_role"][:1] not in ("su", "ua", "au")
        self.role = row["old_role"]
        if row["turn"] is not None and row["turn"] != self.last_turn:
            self.turns += 1
            self.first_turn = row["turn"] if self.first_turn is None else self.first_turn
            self.last_turn = row["turn"]

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest())


def report_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, what its repair costs and changes, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that
    may not follow each other, ``audit`` has the letters of all edits, and
    ``repaired_sha256`` digests the repaired turns as lines of ``role:text``.
    Input is taken as by ``repair_conversations``; turn numbers must be whole.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, id_type = None, None
        for batch in batches:
            done, id_type = [], batch.schema.field("conversation").type
            for row in batch.to_pylist():
                if report is None or row["conversation"] != report.conversation:
                    done += [report.row()] if report else []
                    report = _Report(row["conversation"])
                report.add(row)
            yield _reported(done, id_type)
        if report:
            yield _reported([report.row()], id_type)

    def _reported(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * (1 + len(REPORT))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *REPORT.values()])], [conversation, *REPORT])

    id_type = turns.schema[conversation].dataType.simpleString()
    columns = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in REPORT.items())
    return repair_conversations(turns, conversation, turn, role, text).mapInArrow(run, f"`{conversation}` {id_type}, {columns}")
