"""Corpus jobs: each takes ``(spark, tables_dir)``, runs one operator over its whole table and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (alignment, ball_tree, encoding, learned_partitions, mixing, near_duplicates, quality, repeats, sharding,
                          token_files, url_rules, warc)
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_folder


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 shards of near equal size in bytes over all documents; equal texts share a shard."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.sql("""SELECT * FROM VALUES ('net/', 'block'), ('example.net/en/', 'allow'),
                         ('example.com/de/', 'block'), ('org/fr/', 'allow') AS rules(rule, verdict)""")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return what each record says of its payload."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, found through learned partitions."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return learned_partitions.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20)


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th embedding with all others, exactly."""
    return ball_tree.largest_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality, verdict and decision for every document, from a classifier trained on the documents themselves."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, reviewed_classes(spark, tables_dir))
    return quality.score(docs, model).select("doc_id", "quality", "verdict", "keep")


def reviewed_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class that reviewers gave to some documents, from the ``labels`` table; null where they left it open."""
    review = (F.when(F.col("toxic") == 1, quality.TOXIC).when(F.col("quality") == 0, quality.JUNK)
               .when((F.col("quality") == 1) & (F.col("toxic") == 0), quality.CLEAN))
    return read_table(spark, tables_dir, "labels").select("doc_id", review.alias("review"))


#: Target weights by form, language and source; branches not listed weigh 1 among their siblings.
MIX_WEIGHTS = {("long",): 2.0, ("short",): 3.0,
               **{(form, lang): w for form in ("long", "short") for lang, w in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 1.0))}}


def with_form(docs: DataFrame) -> DataFrame:
    """Add ``form``, the domain used for mixing: ``long`` from 4,000 characters on, else ``short``."""
    return docs.withColumn("form", F.when(F.length("text") >= 4000, "long").otherwise("short"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a mix of 60% of all tokens by form, language and source; scarce sources repeat up to four times."""
    docs = with_form(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    chosen = mixing.mix(docs, ["form", "lang", "source"], MIX_WEIGHTS, share=0.6, epochs=4)
    return chosen.select("doc_id", "epoch", "form", "lang", "source")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encoding.encode_documents(read_table(spark, tables_dir, "documents"), with_ids=False)


def align_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual their links are in the corpus."""
    aligned = alignment.align_tokens(read_table(spark, tables_dir, "documents"), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed files, read these back, and return where each document lies."""
    path = new_folder(spark, "token-ids")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, and a digest of the words that stay."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode(F.trim(words), "UTF-8"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their shingles, and which document of each group stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)
