"""The classifier on held-out documents, and mixes against their budgets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import quality
from tidemark.llm.mixing import leaf_budgets, mix


def test_voters_are_weighed_by_how_they_agree():
    draw = np.random.default_rng(2)
    truth = draw.choice(2, 4000, p=[0.8, 0.2])
    right = np.array([0.95, 0.9, 0.9, 0.85, 0.55])
    votes = np.where(draw.random((4000, 5)) < right, truth[:, None], 1 - truth[:, None])
    votes[draw.random(votes.shape) < 0.3] = quality.ABSTAIN
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    guess = quality.fit_votes(patterns, counts).argmax(axis=1)[at.ravel()]
    # As good as with the true accuracies, which the votes don't reveal.
    says = np.where(votes == quality.ABSTAIN, 0, 2 * votes - 1)
    best = (says @ np.log(right / (1 - right)) + np.log(0.2 / 0.8) > 0).astype(int)
    assert (guess == truth).mean() > (best == truth).mean() - 0.01


def test_insults_of_other_languages_are_learned_from_reviews(spark):
    draw = random.Random(4)  # texts and insults made up for this test
    plain = "der fluss und das haus ist von stein mit grau auf weg nicht die zu wald".split()
    rows = []
    for i in range(600):
        words = draw.choices(plain, k=60)
        if i % 6 == 0:
            for at, insult in zip(draw.sample(range(60), 3), draw.sample(["zorkel", "mumpf", "gräzig", "plonk"], 3)):
                words[at] = insult
        rows.append((i, " ".join(words), quality.TOXIC if i % 6 == 0 else quality.CLEAN))
    # Copies of one toxic text: their other words are no insults.
    rows += [(1000 + i, "zorkel mumpf seltenes wort", quality.TOXIC) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, review int")
    model = quality.train(docs, docs.where("doc_id < 300 or doc_id >= 1000").select("doc_id", "review"))
    assert {"zorkel", "mumpf", "gräzig", "plonk"} <= set(model.insults) and not {"seltenes", "wort", "fluss"} & set(model.insults)
    unseen = quality.score(docs, model).where("doc_id >= 300 and doc_id < 1000").collect()
    assert all(r.keep == (r.review == quality.CLEAN) for r in unseen)


def test_classifier_on_documents_it_has_not_seen(spark):
    draw = random.Random(1)  # texts made up for this test, insults included
    plain = lambda n: " ".join(draw.choices("the of and to in house river stone walks slowly green morning is that was".split(), k=n))
    rows = []
    for i in range(900):
        text = plain(draw.randint(25, 120)) + "."
        kind = i % 9
        if kind == 0:
            text = " ".join(w + draw.choice(["%%%", "$$$", "&&&"]) for w in text.split())
        elif kind == 1:
            text += " you are a stupid idiot and a worthless moron"
        rows.append((i, text, {0: "junk", 1: "toxic"}.get(kind, "clean")))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    model = quality.train(docs.where("doc_id < 450"))
    odd = spark.createDataFrame([(1000, None, ""), (1001, "", ""), (1002, "x " * 50_000, "")], docs.schema)
    out = {r.doc_id: r for r in quality.score(docs.unionByName(odd), model).collect()}
    assert len(out) == 903 and out[1001].verdict == out[1000].verdict
    unseen = [out[i].verdict == kind for i, _, kind in rows[450:]]
    assert sum(unseen) / len(unseen) > 0.95
    empty = docs.limit(0)
    assert quality.score(empty, quality.train(empty)).collect() == []


def test_sampled_texts_are_examined_by_one_python_worker(spark, monkeypatch):
    plans, fit = [], quality.LogisticRegression.fit

    def recording(self, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return fit(self, rows)

    monkeypatch.setattr(quality.LogisticRegression, "fit", recording)
    docs = spark.createDataFrame([(i, "the river is slow. " * (i % 5 + 1) + "%$& " * (i % 3 * 9)) for i in range(60)], "doc_id long, text string")
    quality.train(docs)
    assert [p.count("EvalPython") for p in plans] == [1]


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "z"): 0}
    got = leaf_budgets(tokens, {("a",): 1.0, ("b",): 1.0}, 400, epochs=2)
    assert got == pytest.approx({("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200, ("b", "z"): 0})
    got = leaf_budgets({("a", "x"): 10, ("b", "x"): 1000}, {}, 400, epochs=1)
    assert got == pytest.approx({("a", "x"): 10, ("b", "x"): 390})


def test_mix_meets_its_budgets(spark):
    rows = [(i, "w " * (i % 13 + 1), ["en", "de", None][i % 3], "s" if i % 4 else "hot", 9) for i in range(3000)]
    rows += [(5000, None, "en", "s", 9), (5001, "", None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    total = sum(len((r[1] or "").split()) for r in rows)
    weights = {("en",): 3.0, ("de",): 1.0, (None,): 0.0}
    found = mix(docs, ["lang", "source"], weights, share=0.8, epochs=3, seed=5).collect()
    assert sorted(found) == sorted(mix(docs.repartition(7), ["lang", "source"], weights, share=0.8, epochs=3, seed=5).collect())
    tokens = {lang: sum(len((r.text or "").split()) for r in found if r.lang == lang) for lang in ("en", "de", None)}
    assert tokens[None] == 0
    assert tokens["en"] == pytest.approx(0.6 * total, abs=30) and tokens["de"] == pytest.approx(0.2 * total, abs=30)
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found) and max(r.epoch for r in found) <= 2
    assert mix(docs.limit(0), ["lang"], {}, share=0.5).collect() == []
