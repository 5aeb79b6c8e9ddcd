"""Judging URLs by a list of canonical URL prefixes, with a blocked Bloom filter in front of the exact join.

A listed URL is ``host/path/`` without scheme, such as ``example.net/en/``.
It covers its host and all subdomains, and every path that starts with the
listed one.  A URL is looked up under every form that could be listed: each
domain above its host combined with each folder above its path.  Most forms
are in no list, so a small Bloom filter drops them before the exact hash join,
which in turn removes the filter's false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never has more 64-bit blocks than this (1.5 MB as a table), so it can always be broadcast.
MAX_BLOCKS = 1 << 16


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _bloom(key: Column, blocks: int) -> tuple[Column, Column]:
    """The 64-bit block a key belongs to, and the four bits it sets there."""
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(4):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"), mask


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing columns of those names.

    ``rules`` has ``rule`` (a canonical prefix ending in ``/``) and
    ``verdict``.  The longest rule that fits decides; if a rule is listed
    with several verdicts, the last in alphabetical order does, so ``block``
    beats ``allow``.  A URL that no rule fits, a null URL and a URL without
    ``://`` get a null rule and ``default``.  Null rules are ignored.
    """
    rules = rules.select("rule", "verdict").where(F.col("rule").isNotNull())
    labels, folders = F.size(F.split(F.substring_index("rule", "/", 1), r"\.")), F.size(F.split("rule", "/")) - 1
    n, most_labels, most_folders = rules.agg(F.count("rule"), F.max(labels), F.max(folders)).first()
    blocks = min(MAX_BLOCKS, max(1, n // 4))
    block, mask = _bloom(F.col("rule"), blocks)
    bloom = rules.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).select(*kept, "host", "path")

    host, path = F.split("host", r"\."), F.split("path", "/")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(host), F.lit(most_labels or 1))),
                          lambda i: F.array_join(F.slice(host, -i, i), "."))
    tops = F.transform(F.sequence(F.lit(1), F.least(F.size(path) - 1, F.lit(most_folders or 1))),
                       lambda i: F.concat(F.array_join(F.slice(path, 1, i), "/"), F.lit("/")))
    forms = F.flatten(F.transform(domains, lambda d: F.transform(tops, lambda t: F.concat(d, t))))
    sites = pages.select("host", "path").where(F.col("path") != "").distinct()
    block, mask = _bloom(F.col("rule"), blocks)
    possible = (sites.select("host", "path", F.explode(forms).alias("rule"))
                     .withColumns({"_block": block, "_mask": mask})
                     .join(F.broadcast(bloom), "_block")  # at most MAX_BLOCKS rows
                     .where(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask")))
    best = (possible.join(rules, "rule").groupBy("host", "path")
                    .agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("_best")))
    return pages.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
