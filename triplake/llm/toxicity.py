"""Toxicity by a factorization machine over hashed terms.

A text is described by its words and by their beginnings, so that inflected insults are known by
their stem. Each term counts by its share of the text's words: one that harmless texts use once and
toxic ones over and over is telling too. The machine learns a weight per term and a short vector per
term; the products of the vectors add what two terms say together, such as an insult beside the name
of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.labelled import training_rows
from triplake.llm.text import byte_class, byte_codes, mix, string_buffers, word_runs

PER_CLASS = 4000  # labelled documents of either class that are learned from
BITS = 20
FACTORS = 4
LIFT = 3  # times as much of the texts of one class as of the other
STEMS = (4, 5)  # bytes of a word's beginning
_LETTERS = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


TERM = np.dtype([("number", np.int32), ("value", np.float32)])


def terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct terms: their numbers, below 2 ** BITS, and their values.

    The value is the logarithm of one plus the term's percentage of the text's words.
    """
    codes = byte_codes(fold_case=True)
    data, offsets = string_buffers(texts)
    shift = np.uint64(64 - BITS)
    for run in word_runs(texts, codes, _LETTERS):
        own = codes[data[offsets[run.first] : offsets[run.first + len(run.bounds) - 1]]]
        found = [run.hashes >> shift]
        for n in STEMS:
            stem = np.full(len(run.starts), n, np.uint64)
            for i in range(n):
                at = np.minimum(run.starts + i, len(own) - 1)
                stem = stem * np.uint64(0x100000001B3) + np.where(run.starts + i < run.ends, own[at], np.uint64(0))
            found.append(mix(stem) >> shift)
        rows = np.stack(found, 1).astype(np.int32)
        for i in range(len(run.bounds) - 1):
            numbers, counts = np.unique(rows[run.bounds[i] : run.bounds[i + 1]], return_counts=True)
            own_terms = np.empty(len(numbers), TERM)
            own_terms["number"] = numbers
            own_terms["value"] = np.log1p(100 * counts / max(1, run.bounds[i + 1] - run.bounds[i]))
            yield own_terms


class ToxicityModel:
    """A factorization machine over the terms that tell the classes apart."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-4):
        held = [np.concatenate([t for t, y in zip(texts, labels, strict=True) if y == c]) for c in (0, 1)]
        sizes = [max(1, int((labels == c).sum())) for c in (0, 1)]
        total = lambda t, power: np.bincount(t["number"], t["value"].astype(float) ** power, 1 << BITS)
        counts = total(held[0], 0) + total(held[1], 0)
        usual = sum(t["value"].sum(dtype=float) for t in held) / max(1, sum(map(len, held))) or 1.0
        mean = [total(t, 1) / s for t, s in zip(held, sizes, strict=True)]
        # One more text with the usual value keeps the spread of rare terms above zero.
        spread = np.sqrt(sum(np.maximum(total(t, 2) / s - m**2, 0) / s + (usual / s) ** 2 for t, m, s in zip(held, mean, sizes, strict=True)))
        telling = np.abs(mean[1] - mean[0]) / spread * (counts >= 3)
        # Terms that differ by chance, or by little, would only teach the machine its sample.
        part = [np.expm1(t["value"].astype(float)) for t in held]
        least = sum(p.sum() for p in part) / max(1, sum(map(len, part))) / 2 or 1.0
        share = [(np.bincount(t["number"], p, 1 << BITS) + least) / s for t, p, s in zip(held, part, sizes, strict=True)]
        telling[(telling < 2) | (np.abs(np.log(share[1] / share[0])) < np.log(LIFT))] = 0
        chosen = np.flatnonzero(telling)
        self.place = np.zeros(1 << BITS, np.int32)  # 0: not used
        self.place[chosen] = np.arange(1, len(chosen) + 1)
        rng = np.random.default_rng(0)
        self.bias, self.weights = 0.0, np.zeros(len(chosen) + 1)
        self.factors = rng.normal(0, 0.05, (len(chosen) + 1, FACTORS))
        self.factors[0] = 0
        self._fit(texts, labels.astype(float), rounds, rate, decay)

    def _used(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms of all texts that the machine knows: text, place and value of each."""
        owner, held = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
        term = self.place[held["number"]]
        return owner[term > 0], term[term > 0], held["value"][term > 0].astype(float)

    def _sums(self, owner: np.ndarray, term: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(owner, self.factors[term, f] * x, n) for f in range(FACTORS)], 1)

    def _fit(self, texts: list[np.ndarray], y: np.ndarray, rounds: int, rate: float, decay: float) -> None:
        owner, term, x = self._used(texts)
        weight = np.where(y == 1, len(y) / 2 / max(1, y.sum()), len(y) / 2 / max(1, (1 - y).sum()))
        past = [1e-8, np.full_like(self.weights, 1e-8), np.full_like(self.factors, 1e-8)]
        for _ in range(rounds):
            sums = self._sums(owner, term, x, len(texts))
            error = weight * (self._value(owner, term, x, sums) - y) / len(y)
            pull = error[owner] * x
            slope = [error.sum(), np.bincount(term, pull, len(self.weights)) + decay * self.weights]
            inner = pull[:, None] * (sums[owner] - self.factors[term] * x[:, None])
            slope.append(np.stack([np.bincount(term, inner[:, f], len(self.weights)) for f in range(FACTORS)], 1) + decay * self.factors)
            past = [p + s**2 for p, s in zip(past, slope, strict=True)]
            self.bias -= rate * slope[0] / np.sqrt(past[0])
            self.weights -= rate * slope[1] / np.sqrt(past[1])
            self.factors -= rate * slope[2] / np.sqrt(past[2])

    def _value(self, owner: np.ndarray, term: np.ndarray, x: np.ndarray, sums: np.ndarray) -> np.ndarray:
        squares = np.bincount(owner, (self.factors[term] ** 2).sum(1) * x**2, len(sums))
        value = self.bias + np.bincount(owner, self.weights[term] * x, len(sums)) + ((sums**2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability that each text is toxic."""
        if not texts:
            return np.zeros(0)
        owner, term, x = self._used(texts)
        return self._value(owner, term, x, self._sums(owner, term, x, len(texts)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from at most ``PER_CLASS`` labelled documents of either class; None without both classes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([t.tobytes() for t in terms(batch.column(0))], pa.binary()), batch.column(1)], ["terms", "label"])

    rows = training_rows(docs, labels, "toxic", PER_CLASS).mapInArrow(describe, "terms binary, label int").orderBy("label", F.xxhash64("terms")).toArrow()
    y = rows["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    return ToxicityModel([np.frombuffer(t.as_buffer(), TERM) for t in rows["terms"]], y)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 (harmless) to 1 (toxic).

    Returns one row per input row: the id and ``score``. Null counts as empty text; without a model
    every score is 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(terms(batch.column(1)))
            scores = np.zeros(len(texts)) if shared.value is None else shared.value.score(texts)
            yield pa.record_batch([batch.column(0), pa.array(scores.astype(np.float64))], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
