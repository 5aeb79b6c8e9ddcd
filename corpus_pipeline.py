"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet before the next stage reads it, so a lost executor never
costs more than the stage at hand.  All stages but the last return the columns
they were given, whatever their names.  An empty table stays empty.  Documents
without a text count as empty ones: too short to be clean, they go in the first
stage.  Of repeated documents one stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus_jobs, encoding, mixing, near_duplicates, quality, repeats
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Have the session hand Python workers 1,000 rows at once: they hold whole texts, and Spark's usual 10,000 take much memory."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, tables_dir)

    return run_stage


def _keeping(docs: DataFrame, added: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage whose operator adds columns, and return those given, also where they have the same names."""
    aside = {c: f"_own_{c}" for c in docs.columns if c in added}
    kept = stage(docs.withColumnsRenamed(aside))
    return kept.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


@_in_small_batches
def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier finds clean."""
    model = quality.train(docs, corpus_jobs.reviewed_classes(spark, tables_dir))
    return _keeping(docs, ["quality", "verdict", "keep"], lambda own: quality.score(own, model).where("keep"))


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its shingles: the one with the smallest id."""
    copies = near_duplicates.near_duplicate_groups(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@_in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; ``n_chars`` follows the text."""
    cut = _keeping(docs, ["n_words", "n_removed"], repeats.remove_repeats)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


@_in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of 60% of all tokens by form, language and source, with each document at most once."""
    return _keeping(docs, ["form", "epoch"], lambda own: mixing.mix(
        corpus_jobs.with_form(own), ["form", "lang", "source"], corpus_jobs.MIX_WEIGHTS, share=0.6))


@_in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return encoding.encode_documents(docs)


STAGES = [
    ("quality", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one gives."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
