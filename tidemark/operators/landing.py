"""Reports over the landing log (one row per line of every landed CSV file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.csv import parse_line
from tidemark.schemas import TABLE_SCHEMA
from tidemark.sources.landing import is_data_line


def repeated_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose content (lines in order) equals that of an earlier file.

    Each file gets an order-aware fingerprint, aggregated without gathering
    its lines: the line count and two XORs of 64-bit hashes of
    (line number, text).  Files with equal fingerprints are candidates;
    every candidate is then checked line by line against the earliest file
    of its group (by modification time, then name), so a hash collision can
    never report a wrong copy.  No pairs are formed inside a group.
    """
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "text")).alias("_h1"),
        F.bit_xor(F.xxhash64("text", "line_no", F.lit("tidemark"))).alias("_h2"),
    ).join(files.select("file_name", "modified_at"), "file_name")
    first = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min(F.struct("modified_at", "file_name")).alias("_first"))
    cand = prints.join(first, ["lines", "_h1", "_h2"]) \
        .where(F.col("_first.file_name") != F.col("file_name")) \
        .select("file_name", F.col("_first.file_name").alias("original_file_name"), "lines")
    a = lines.select("file_name", "line_no", "text").alias("a")
    b = lines.select(F.col("file_name").alias("original_file_name"), "line_no", "text").alias("b")
    matched = cand.join(a, "file_name").join(
        b, ["original_file_name", "line_no"]).where(F.col("a.text") == F.col("b.text")) \
        .groupBy("file_name", "original_file_name", "lines").agg(F.count(F.lit(1)).alias("_same"))
    return matched.where(F.col("_same") == F.col("lines")).select("file_name", "original_file_name", "lines")


def repeated_origins(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Origins that arrive in two or more landed data rows: rows, files and version span."""
    parsed = parse_line(F.col("text"), TABLE_SCHEMA)
    rows = lines.where(is_data_line()).select("file_name", parsed["origin"].alias("origin")) \
                .where(F.col("origin").isNotNull())
    rows = rows.join(files.select("file_name", "version"), "file_name")
    return rows.groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_name").alias("files"),
        F.min("version").alias("first_version"), F.max("version").alias("last_version"),
    ).where(F.col("rows") >= 2)
