"""Removal of long passages that an earlier document already holds.

Seeds are winnowed anchors: of every run of overlapping short word grams the one with the least
hash is kept, so two documents that share a long enough passage share an anchor in it. Only the full
windows around anchors that several documents hold are hashed and looked up in earlier documents;
overlapping repeated windows of one document form its maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import staged
from triplake.llm.text import byte_codes, gram_hashes, word_runs

SEED_WORDS = 5


def anchors(words: np.ndarray, window: int, seed: int) -> np.ndarray:
    """For each window of ``window`` words, the least hash among its grams of ``seed`` words."""
    grams = gram_hashes(words, seed)
    n = len(words) - window + 1
    if n <= 0:
        return grams[:0]
    least = grams[:n].copy()
    for i in range(1, window - seed + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return least


def _own_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for run in word_runs(texts, byte_codes(fold_case=False)):
        for i in range(len(run.bounds) - 1):
            yield run.hashes[run.bounds[i] : run.bounds[i + 1]]


def _rows(ids: list, hashes: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.repeat(np.array(ids, np.int64), [len(h) for h in hashes]) if ids else np.zeros(0, np.int64)
    flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return pa.record_batch([pa.array(keys), pa.array(flat.view(np.int64))], ["id", "hash"])


def _anchor_rows(window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = [np.unique(anchors(w, window, seed)) for w in _own_words(batch.column(1))]
            yield _rows(ids, found)

    return run


def _window_rows(window: int, seed: int):
    """The windows around shared anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            for i, w in enumerate(_own_words(batch.column(1))):
                seeds = np.array(batch.column(2)[i].as_py() or [], np.int64).view(np.uint64)
                found.append(np.unique(gram_hashes(w, window)[np.isin(anchors(w, window, seed), seeds)]))
            yield _rows(ids, found)

    return run


def covered_words(repeated: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Mask of the words inside any repeated window, given a mask of window starts."""
    change = np.zeros(n_words + 1, np.int64)
    change[: len(repeated)] += repeated
    change[window : window + len(repeated)] -= repeated
    return np.cumsum(change[:n_words]) > 0


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            texts = batch.column(1)
            for i, w in enumerate(_own_words(texts)):
                words = (texts[i].as_py() or "").encode().split()
                repeats = np.array(batch.column(2)[i].as_py() or [], np.int64).view(np.uint64)
                if len(repeats):
                    gone = covered_words(np.isin(gram_hashes(w, window), repeats), len(words), window)
                    words = [words[j] for j in np.flatnonzero(~gone)]
                n_words.append(len(w))
                n_removed.append(len(w) - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "text"])

    return run


def _held_earlier(rows: DataFrame) -> DataFrame:
    """Per id, the hashes that a smaller id holds too."""
    first = rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(first, "hash")


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts in a smaller id's text.

    Words are separated by ASCII white space and compared unchanged. Repeats are judged on the
    input, not on what is left. Returns one row per input row: the id, ``n_words``, ``n_removed``
    and ``text`` (the kept words, joined by one blank). Null text has no words; a row without an id
    is returned uncut and is nobody's earlier copy. Rows that share an id count as one document's
    text for earlier copies, so repeated rows don't cut each other. Other columns are ignored.
    """
    seed = min(SEED_WORDS, window)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    seeds = known.mapInArrow(_anchor_rows(window, seed), "id long, hash long")
    seeds = _held_earlier(seeds).groupBy("id").agg(F.collect_set("hash").alias("seeds"))
    windows = known.join(seeds, "id").mapInArrow(_window_rows(window, seed), "id long, hash long")
    windows = staged(windows, "windows")
    repeats = _held_earlier(windows).where("id > first").groupBy("id").agg(F.collect_set("hash").alias("repeats"))
    cut = docs.join(repeats, "id", "left").select("id", "text", "repeats")
    return cut.mapInArrow(_cut(window), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)


def digest(kept: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the kept text by its SHA-256, for comparing results."""
    return kept.withColumn("kept_sha256", F.sha2(F.col(text_col), 256)).drop(text_col)
