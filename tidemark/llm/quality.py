"""A quality classifier trained on weak labels.

Simple rules look at each document from different sides, and each votes for
one class (clean, junk or toxic) or abstains.  Reviewers who have judged some
of the documents are one more voter, and their reviews show which words are
typical of toxic texts in languages without a list of insults.  Expectation-maximisation
estimates from how the votes agree how far each voter can be trusted, which
gives every combination of votes a probability for each class.  Those
probabilities then train a linear classifier over hashed beginnings of words,
which scores all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = ("clean", "junk", "toxic")
CLEAN, JUNK, TOXIC, ABSTAIN = 0, 1, 2, 3
#: Documents are kept from this probability of being clean on.
KEEP_FROM = 0.2

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = ("a an and are as at be by for from in is it not of on or that the this to was with "
                  "au dans des du elle est et il la le les ne par pas pour que qui sur un une "
                  "auf das dem den der die ein eine ist mit nicht sich und von zu "
                  "con como del el en es las lo los más no para por se su una y").split()
#: Common insults.
INSULTS = ("idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile scum scumbag trash garbage loser losers "
           "pathetic worthless disgusting clown clowns filth filthy vermin bastard bitch asshole shit fuck fucking retard "
           "retarded whore slut").split()
_FUNCTION_WORDS = frozenset(FUNCTION_WORDS)


NO_LETTERS = r"[^\p{L}]+"
SYMBOLS, CAPITALS = b"#$%&*+/<=>@[\\]^_`{|}~", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SENTENCE_END, LETTERS = re.compile(r"[.!?\n]+"), re.compile(r"[^\W\d_]+")


@dataclass
class QualityModel:
    """The classifier, and the words that its rules take for insults."""

    classifier: LogisticRegressionModel
    insults: list[str]


def learn_insults(reviewed: DataFrame, toxic_share: float) -> list[str]:
    """Words typical of the ``_text`` of documents with a toxic ``_review``.

    A word counts once for each word that it follows, so that copies of one
    document count as one.  It must follow three words in toxic documents, and
    be 30 times as frequent there as elsewhere.  There are no more than the
    given documents, a bounded sample, can have.
    """
    words = F.split(F.lower(F.coalesce("_text", F.lit(""))), NO_LETTERS)
    pairs = reviewed.select((F.col("_review") == TOXIC).alias("toxic"), words.alias("words")).select(
        "toxic", F.explode(F.arrays_zip(F.col("words").alias("before"), F.slice("words", 2, F.size("words")).alias("word"))).alias("pair"))
    toxic, other = F.col("toxic").cast("int"), (~F.col("toxic")).cast("int")
    seen = (pairs.where("pair.word != ''").groupBy("pair.word", "pair.before").agg(F.max(toxic).alias("toxic"), F.max(other).alias("other"))
                 .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    typical = F.col("toxic") * (1 - toxic_share) >= 30 * toxic_share * (F.col("other") + 0.5)
    return [r.word for r in seen.where((F.col("toxic") >= 3) & typical).select("word").collect()]


def votes(text: str, words: list[str], insulting: frozenset[str]) -> list[int]:
    """One vote per rule on a text and its lower-case words: the number of a class, or ``ABSTAIN``."""
    n, length, body = len(words), max(len(text.strip()), 1), text.encode()
    symbols = (len(body) - len(body.translate(None, SYMBOLS))) / n
    capitals = (len(body) - len(body.translate(None, CAPITALS))) / length
    shouts = text.count("!!") / n
    sentences = SENTENCE_END.split(text)
    repeated = 1 - len(set(sentences)) / len(sentences)
    function_words = len(_FUNCTION_WORDS.intersection(words)) / min(n / 10, 10)
    insults = len(insulting.intersection(LETTERS.findall(text.lower())))
    return [
        JUNK if len(text.strip()) < 3 else ABSTAIN,
        JUNK if symbols > 0.2 else CLEAN if symbols < 0.05 else ABSTAIN,
        JUNK if shouts > 0.1 else CLEAN if shouts == 0 else ABSTAIN,
        JUNK if capitals > 0.2 else CLEAN if capitals < 0.1 else ABSTAIN,
        JUNK if repeated > 0.3 else CLEAN if repeated < 0.1 else ABSTAIN,
        ABSTAIN if n < 20 else JUNK if function_words < 0.3 else CLEAN if function_words > 0.6 else ABSTAIN,
        # One insult alone proves nothing: some are learned.
        TOXIC if insults > 1 else ABSTAIN,
        TOXIC if insults > 2 else ABSTAIN,
        CLEAN if insults < 2 else TOXIC if insults / n > 0.01 else ABSTAIN,
    ]


def examine(text: str | None, insulting: frozenset[str], features: int) -> tuple[list[int], list[int]]:
    """The votes on a text, and which beginnings of words and which votes it has, hashed to ``features`` numbers.

    A null text is an empty one, which the rule on length calls junk.
    """
    text = text or ""
    words = text.lower().split() or [""]
    cast = votes(text, words, insulting)
    terms = {w[:5] for w in words} | {f"vote {i} {v}" for i, v in enumerate(cast)}
    return cast, sorted({crc32(t.encode()) % features for t in terms})


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of each class for each pattern of votes (rules in columns), by expectation-maximisation.

    Starts from the share of votes that each class has, and treats rules as
    independent within a class.  That a rule abstains says nothing.
    """
    cast = np.eye(len(CLASSES) + 1)[patterns][:, :, :-1]  # pattern x rule x vote
    belief = cast.sum(axis=1) + np.array([0.5, 0.1, 0.1])
    # One vote for a fault says more than one for its absence.
    belief *= np.array([0.3, 1.0, 3.0])
    belief /= belief.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = belief * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (counts.sum() + len(CLASSES))
        # A few imagined votes for the right class keep a class that hardly occurs from taking in others' documents.
        given = np.einsum("pc,prv->crv", weight, cast) + 0.1 + 5 * np.eye(len(CLASSES))[:, None, :]
        given /= given.sum(axis=2, keepdims=True)
        log = np.log(prior) + np.einsum("prv,crv->pc", cast, np.log(given))
        new = np.exp(log - log.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        if np.abs(new - belief).max() < 1e-6:
            break
        belief = new
    return belief


def train(docs: DataFrame, reviews: DataFrame | None = None, text: str = "text", doc_id: str = "doc_id",
          sample_rows: int = 20_000, features: int = 1 << 16) -> QualityModel | None:
    """Estimate how reliable each voter is on all documents, and fit the classifier on about ``sample_rows`` at most.

    ``reviews`` has ``doc_id`` and ``review``, the number of a class or null.
    The sample is drawn from the reviewed documents if there are any, else
    from all.  Returns None for an empty table.
    """
    docs = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    review = F.coalesce("_review", F.lit(ABSTAIN))
    if reviews is None:
        reviews = docs.select(F.col("_id").alias("doc_id"), F.lit(None).cast("int").alias("review")).limit(0)
    reviews = (reviews.where(F.col("review").isNotNull()).groupBy(F.col("doc_id").alias("_id"))
                      .agg(F.max("review").cast("int").alias("_review")))
    found = reviews.agg(F.count("*").alias("n"), F.count_if(F.col("_review") == TOXIC).alias("toxic")).first()

    def chosen(n: int) -> Column:
        return F.pmod(F.xxhash64("_id"), F.lit(max(n, 1))) < sample_rows  # by hash: the same documents whenever it runs

    reviewed = docs.where(chosen(found.n)).join(reviews.where(chosen(found.n)), "_id")
    insults = sorted({*INSULTS, *(learn_insults(reviewed, found.toxic / found.n) if found.toxic else [])})
    insulting = frozenset(insults)

    @F.pandas_udf("array<int>")
    def cast_votes(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t or "", (t or "").lower().split() or [""], insulting) for t in texts])

    @F.udf(T.StructType([T.StructField("votes", T.ArrayType(T.IntegerType())), T.StructField("features", VectorUDT())]))
    def examined(text: str | None) -> tuple[list[int], SparseVector]:
        cast, terms = examine(text, insulting, features)
        return cast, SparseVector(features, terms, np.ones(len(terms)))

    cast = docs.select("_id", cast_votes("_text").alias("_votes")).join(reviews, "_id", "left")
    seen = cast.groupBy(F.concat("_votes", F.array(review)).alias("_all")).count().collect()  # a few thousand at most
    if not seen:
        return None
    patterns, counts = np.array([r["_all"] for r in seen]), np.array([r["count"] for r in seen])
    belief = fit_votes(patterns, counts)
    table = docs.sparkSession.createDataFrame(list(zip(patterns.tolist(), belief.tolist())),
                                              "_all array<int>, _belief array<double>")
    if (patterns[:, -1] != ABSTAIN).any():
        sample = reviewed
    else:
        sample = docs.where(chosen(int(counts.sum()))).withColumn("_review", F.lit(None).cast("int"))
    # One function for both columns, exploded as in ``score``: each further call in a task has a Python worker of its own, which stays in memory.
    rows = (sample.select("_review", F.explode(F.array(examined("_text"))).alias("_seen"))
            .select(F.col("_seen.features").alias("_features"), F.concat("_seen.votes", F.array(review)).alias("_all"))
            .join(F.broadcast(table), "_all")  # one row per pattern
            .select("_features", F.posexplode("_belief").alias("label", "weight")).where("weight > 0.01"))
    classifier = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", family="multinomial",
                                    regParam=1e-3, maxIter=30).fit(rows)
    return QualityModel(classifier, insults)


def score(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``quality`` (probability of being clean), ``verdict`` and ``keep`` to ``docs``.

    The verdict is clean from a probability of ``KEEP_FROM`` on, else the likelier of the other classes.
    """
    added = ("quality", "verdict", "keep")
    kept = [c for c in docs.columns if c not in added]
    if model is None:
        return docs.select(*kept, F.lit(1.0).alias("quality"), F.lit("clean").alias("verdict"), F.lit(True).alias("keep"))
    features, insulting = model.classifier.numFeatures, frozenset(model.insults)
    known = model.classifier.numClasses  # the last classes are missing if no document may belong to them
    weights = np.zeros((features, len(CLASSES)))
    weights[:, :known] = model.classifier.coefficientMatrix.toArray().T
    start = np.full(len(CLASSES), -np.inf)
    start[:known] = model.classifier.interceptVector.toArray()

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            sums = start + weights[examine(text, insulting, features)[1]].sum(axis=0)
            odds = np.exp(sums - sums.max())
            out.append(odds / odds.sum())
        return pd.Series(out)

    # Exploding a single element keeps Spark from examining the texts again for each column made from it.
    chance = F.explode(F.array(chances(F.col(text)))).alias("_chance")
    verdict = (F.when(F.col("_chance")[CLEAN] >= KEEP_FROM, CLASSES[CLEAN])
                .when(F.col("_chance")[JUNK] >= F.col("_chance")[TOXIC], CLASSES[JUNK]).otherwise(CLASSES[TOXIC]))
    return (docs.select(*kept, chance).select(*kept, F.col("_chance")[CLEAN].alias("quality"), verdict.alias("verdict"))
                .withColumn("keep", F.col("verdict") == CLASSES[CLEAN]))
