"""URL filtering against a list of hosts and path prefixes.

The listed entries fill a blocked Bloom filter: one hash picks a block of 256 bits, and four bits of
that block are set. Each URL is looked up under every entry that could cover it; only possible hits
go on to the exact join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.tables import staged
from triplake.session import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BITS_PER_ENTRY = 16
_WORDS = ["word_0", "word_1", "word_2", "word_3"]

# Host, path prefix and verdict of the crawl's standing rules.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _URL, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _bits(key: str) -> list[Column]:
    """One bit for each 64-bit word of the key's block."""
    h = F.xxhash64(F.lit("bits"), key)
    places = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int") for i in range(len(_WORDS))]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), p).alias(w) for p, w in zip(places, _WORDS, strict=True)]


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest listed rule that covers it.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule covers its host and all subdomains where
    the URL's path starts with the rule's path. Of equally long rules the one with the longer host
    wins, then ``block``. Returns one row per input row: the id, ``host``, ``path``,
    ``rule`` (host and path as one text, null if none covers the URL) and ``verdict`` (``default``
    without a rule). A null or malformed URL has an empty host and path. Incomplete rules are
    ignored. Other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    pages = pages.select(id_col, host.alias("host"), path.alias("path"))
    rules = rules.select("host", "path", "verdict").dropna()
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length"), F.struct("host", "path").alias("key"), "verdict")
    rules = staged(rules, "url-rules")

    # Only path lengths that are listed for a number of host labels are looked up; the table has one row for each number.
    lengths = staged(rules.groupBy("labels").agg(F.collect_set("length").alias("lengths")), "url-rule-lengths")
    blocks = max(1, rules.count() * BITS_PER_ENTRY // 256)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    bloom = rules.select(block, *_bits("key")).groupBy("block").agg(*[F.bit_or(w).alias(w) for w in _WORDS])
    bloom = staged(bloom, "url-bloom")

    parts = F.split("host", "[.]")
    urls = pages.select("host", "path").distinct()
    asked = urls.select("*", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("labels")).join(lengths, "labels")
    ending = F.array_join(F.slice(parts, -F.col("labels"), F.col("labels")), ".").alias("ending")
    asked = asked.select("host", "path", ending, F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("length"))
    asked = asked.select("host", "path", F.struct(F.col("ending").alias("host"), F.substring("path", F.lit(1), F.col("length")).alias("path")).alias("key"))
    asked = asked.select("*", block, *[b.alias(f"own_{w}") for b, w in zip(_bits("key"), _WORDS, strict=True)])
    possible = asked.join(bloom, "block")
    for w in _WORDS:
        possible = possible.where(F.col(w).bitwiseAND(F.col(f"own_{w}")) != 0)
    hits = possible.select("host", "path", "key").join(rules, "key")
    rank = F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def filter_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page by the standing rules; what no rule covers is allowed."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)
