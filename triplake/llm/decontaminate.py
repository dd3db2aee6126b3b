"""Benchmark decontamination by winnowed fingerprints.

From every run of overlapping word grams the least hash is kept as a fingerprint, so a document
and a test item that share a whole window share a fingerprint. Documents that share one with an
item are then compared window by window with the test windows, and overlapping hits are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import staged

SEED_WORDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What separates words once A-Z are lower-cased: ASCII other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and anything beyond ASCII, after lower-casing A-Z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _each(n: Column, make) -> Column:
    """``make(i)`` for i from 1 to n; empty when n is below 1."""
    return F.transform(F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")), make)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprints(words: Column, window: int) -> Column:
    """Distinct least gram hashes of all windows of ``window`` words."""
    seed = min(SEED_WORDS, window)

    def grams(hashes: Column) -> Column:
        return _each(F.size(hashes) - (seed - 1), lambda i: F.xxhash64(F.lit(window), F.slice(hashes, i, seed)))

    def least(values: Column) -> Column:
        return _each(F.size(values) - (window - seed), lambda i: F.array_min(F.slice(values, i, window - seed + 1)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.array_distinct(_with(hashes, lambda h: _with(grams(h), least)))


def _windows(table: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """Every window of each given size: key, start (from 0), size, hash and words."""
    table = table.select(key, "words", F.explode(F.array(*[F.lit(s) for s in sizes])).alias("size"))
    starts = F.when(F.size("words") >= F.col("size"), F.sequence(F.lit(0), F.size("words") - F.col("size")))
    table = table.select(key, "words", "size", F.explode(starts).alias("start"))
    span = F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    return table.select(key, "start", "size", span.alias("span"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find test items inside documents.

    A test window is ``window`` consecutive words of an item; a shorter item, if it has words, is
    one window. A document word inside any occurrence of a window is hit. Returns one row per
    input row: the id, ``n_words``, ``n_hit``, ``items`` (sorted ids, as strings, of the items that
    occur) and ``contaminated`` (some word is hit, and at least one in ``share``). Null or blank
    text has no words and no hits, and blank or null items match nothing. An item without an id
    hits words but is not listed. Rows that share an id are judged together, by the union of their
    hits; rows without an id are never hit. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = staged(items.where(F.size("words") > 0), "items")
    # At most one size for each length below the window's.
    short = [r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect()]
    sizes = [window, *sorted(short)]

    item_prints = items.withColumn("size", F.least(F.size("words"), F.lit(window)))
    all_prints = F.coalesce(*[F.when(F.col("size") == s, fingerprints(F.col("words"), s)) for s in sizes])
    item_prints = staged(item_prints.select(F.explode(all_prints).alias("print")).distinct(), "item-prints")
    tests = items.withColumn("own", F.least(F.size("words"), F.lit(window)))
    tests = _windows(tests.select(F.struct("item", "own").alias("key"), "words"), "key", sizes)
    tests = staged(tests.where("size = key.own").select("key.item", "size", "span").distinct(), "item-windows")

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = _with(words_of(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.flatten(F.array(*[fingerprints(w, s) for s in sizes])).alias("prints")))
    marked = staged(docs.select("id", prints.alias("p")).select("id", "p.*"), "document-prints")
    suspects = marked.where("id is not null").select("id", F.explode("prints").alias("print")).join(item_prints, "print", "left_semi")
    suspects = staged(suspects.select("id").distinct(), "suspects")

    near = docs.join(suspects, "id", "left_semi").select("id", words_of(F.col("text")).alias("words"))
    hits = staged(_windows(near, "id", sizes).join(tests, ["size", "span"]).select("id", "item", "start", F.expr("start + size").alias("end")), "hits")
    # A document's distinct hits are no more than its words times the sizes.
    spans = hits.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    merged = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda t, s: F.struct(
            (t["n"] + F.greatest(s["end"] - F.greatest(s["start"], t["end"]), F.lit(0))).alias("n"), F.greatest(t["end"], s["end"]).alias("end")
        ),
    )
    found = spans.select("id", merged["n"].cast("long").alias("n_hit"), "items")
    out = marked.select("id", "n_words").join(found, "id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return out.select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
