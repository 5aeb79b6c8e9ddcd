"""Repairs against a plain search through all cheapest series of edits.  All conversations here are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest
from conftest import tables

from tidemark.llm import conversations
from tidemark.llm.conversations import repair_conversations, report_repairs

SPACE = r"\x20\x09-\x0D"


def cheapest(turns):
    """Cost, audit and result of the best repair, found turn by turn: for each role so far, the cheapest and least edits."""
    best = {"": (0, "", ())}

    def offer(into, key, value):
        if key not in into or value[:2] < into[key][:2]:
            into[key] = value

    def with_inserts(states):
        for _ in range(2):
            for last, (cost, audit, kept) in list(states.items()):
                role = "assistant" if last == "u" else "user"
                offer(states, role[0], (cost + 5, audit + "I", (*kept, f"{role}:")))
        return states

    for role, text, fault in turns:
        new = {}
        for last, (cost, audit, kept) in with_inserts(best).items():
            offer(new, last, (cost + 2, audit + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 * (fault == "truncated")
            follows = "assistant" if last == "u" else "user"
            offer(new, follows[0], (cost + 1 + more, audit + "R", (*kept, f"{follows}:{text}")))
            if role[:1] == follows[0] or (role[:1] == "s" and last == ""):
                offer(new, role[0], (cost + more, audit + "K", (*kept, f"{role}:{text}")))
        best = new
    return min((v for k, v in with_inserts(best).items() if k in ("", "a")), key=lambda v: v[:2])


def expected(rows):
    rows = [(c, t, r or "", x or "") for c, t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
    for conv, own in groupby(rows, key=lambda r: r[0]):
        seen, turns, numbers = set(), [], set()
        for _, turn, role, text in own:
            last = re.sub(f"[{SPACE}]+", "", text)[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
            seen.add((role, text))
            turns.append((role, text, fault))
            numbers |= {turn} - {None}
        cost, audit, kept = cheapest(turns)
        faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit,
               hashlib.sha256("\n".join(kept).encode()).hexdigest())


def key(row):
    return row[0] is not None, row[0] or 0


@pytest.mark.parametrize("segment", [2, 4, 12])
def test_equals_a_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    draw = random.Random(segment)
    rows = [(conv, draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", " ", None]),
             draw.choice(["Yes.", "No!", "Why? ", "and then", "", " \n", None, f"Number {draw.random()}.", f"Number {draw.random()}."]))
            for conv in [None, *range(150)] for _ in range(draw.choice([1, 2, 3, 5, 8, 13]))]
    rows += [(1000, i, draw.choice(["user", "assistant"]), draw.choice(["Same.", f"{i}.", f"{i}"])) for i in range(400)]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, kind string").repartition(3)
    assert sorted(map(tuple, report_repairs(turns).collect()), key=key) == sorted(expected(rows), key=key)


def test_conversations_of_a_table(spark):
    turns = spark.read.parquet(f"{tables('odd')}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert sorted(map(tuple, report_repairs(turns).collect()), key=key) == sorted(expected(map(tuple, turns.collect())), key=key)


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Anyone there?"), (1, 2, "tool", "")],
                                  "conv_id long, turn int, role string, text string")
    assert [tuple(r)[1:] for r in repair_conversations(turns).collect()] == [
        (0, "user", "user", "Hello.", None, "K"), (1, "user", "assistant", "Anyone there?", None, "R"), (2, "tool", "tool", "", "blank", "D")]
    assert report_repairs(turns.where("false")).collect() == []
