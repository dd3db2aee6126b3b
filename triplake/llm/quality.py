"""Text quality by a vote of the most similar labelled documents.

A document is described by how it is written, not by what it says: counts of three neighbouring
characters, with letters folded into classes, and of words that repeat close by. Latent-semantic
analysis of the labelled documents turns the weighted counts into short vectors. Every document is
compared with all labelled vectors by blocked cosine products, and the nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triplake.llm.labelled import training_rows
from triplake.llm.text import byte_codes, kept_and_text, string_buffers, word_runs

PER_CLASS = 1500  # labelled documents of either class that are learned from
DIMENSIONS = 24
NEIGHBOURS = 15
_LAGS = 4

# Lower-case, upper-case, digit, beyond ASCII, then every other printable sign and white space on its own.
_CLASS = np.full(256, 3, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_SIGNS = [c for c in range(128) if not chr(c).isalnum()]
_CLASS[_SIGNS] = 4 + np.arange(len(_SIGNS)) % 28
_TRIGRAMS = 32**3
TERMS = 2048 + _LAGS


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per run of texts, a matrix of term counts as shares of the text's length."""
    fold = (np.arange(_TRIGRAMS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)).astype(np.int64)
    data, offsets = string_buffers(texts)
    for run in word_runs(texts, byte_codes(fold_case=True)):
        n = len(run.bounds) - 1
        at = offsets[run.first : run.first + n + 1]
        kinds = _CLASS[data[at[0] : at[-1]]]
        text = np.repeat(np.arange(n), np.diff(at))
        counts = np.zeros((n, TERMS), np.float32)
        if len(kinds) > 2:
            grams = fold[(kinds[:-2] * 32 + kinds[1:-1]) * 32 + kinds[2:]]
            same = text[:-2] == text[2:]
            flat = np.bincount((text[:-2] * (TERMS - _LAGS) + grams)[same], minlength=n * (TERMS - _LAGS))
            counts[:, : TERMS - _LAGS] = flat.reshape(n, -1) / np.maximum(np.diff(at), 1)[:, None]
        owner = np.repeat(np.arange(n), np.diff(run.bounds))
        for lag in range(1, _LAGS + 1):
            if len(owner) > lag:
                again = (run.hashes[lag:] == run.hashes[:-lag]) & (owner[lag:] == owner[:-lag])
                counts[:, -lag] = np.bincount(owner[lag:][again], minlength=n) / np.maximum(np.diff(run.bounds), 1)
        yield counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class QualityModel:
    """Labelled documents as latent vectors, with the projection that made them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        terms = self._weighted(counts)
        self.centre = terms.mean(0)
        _, vectors = np.linalg.eigh((terms - self.centre).T @ (terms - self.centre))
        self.projection = vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.vectors = self._latent(counts)
        self.labels = labels.astype(np.float32)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.weights)

    def _latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit((self._weighted(counts) - self.centre) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good ones among the nearest labelled documents."""
        similar = self._latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, near, 1), 1e-6)
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from at most ``PER_CLASS`` labelled documents of either class; None without both classes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for counts in term_counts(batch.column(0)) for r in counts.astype(np.float16)]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["counts", "label"])

    rows = training_rows(docs, labels, "quality", PER_CLASS).mapInArrow(describe, "counts binary, label int").toArrow()
    y = rows["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    order = np.lexsort((counts[:, 0], counts.sum(1), y))
    return QualityModel(counts[order], y[order])


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 (junk) to 1 (good).

    Returns one row per input row: the columns in ``keep`` (by default the id) and ``score``, which
    replaces an input column of that name. Null counts as empty text; without a model every score
    is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by PER_CLASS and TERMS
    keep = [c for c in keep or ["doc_id"] if c != "score"]
    rows, texts = kept_and_text(docs, keep, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.full(len(c), 0.5) if shared.value is None else shared.value.score(c) for c in term_counts(texts(batch))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]).astype(np.float64))], ["kept", "score"])

    return rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, score double").select("kept.*", "score")
