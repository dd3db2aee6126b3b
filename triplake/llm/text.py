"""Word hashes over Arrow string batches, computed with NumPy.

The operators that compare texts need a 64-bit hash of every word of every
document. Hashing whole batches with array operations costs a few nanoseconds
per byte, with no Python object for any word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are hashed in runs of about this many bytes: the arrays, which take some hundred bytes for each, stay small.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def kept_and_text(docs: DataFrame, keep: list[str], text_col: str) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.Array]]:
    """The columns to keep as one struct column ``kept``, and where a batch of it has the texts.

    A text that is kept anyway is sent to Python only once.
    """
    kept = F.struct(*keep).alias("kept")
    if text_col in keep:
        return docs.select(kept), lambda batch: batch.column(0).field(text_col)
    return docs.select(kept, F.col(text_col).alias("text")), lambda batch: batch.column(1)


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` holds words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_class(members: bytes, complement: bool = False) -> np.ndarray:
    """A 256-entry mask of the bytes that belong to words."""
    mask = np.zeros(256, bool)
    mask[list(members)] = True
    return ~mask if complement else mask


# Everything but the blank and the control characters from tab to carriage return.
NOT_BLANK = byte_class(b" \t\n\x0b\x0c\r", complement=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code per byte; with ``fold_case`` A-Z share the codes of a-z."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            t = np.full(n, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        if n > 4 * RUN_BYTES:  # one giant text: don't keep its table
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the offsets of a string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def word_runs(texts: pa.Array, codes: np.ndarray, in_word: np.ndarray = NOT_BLANK) -> Iterator[Words]:
    """Hash the words of all texts, run by run. Starts and ends are byte positions in their text's run."""
    data, offsets = string_buffers(texts)
    i, n = 0, len(texts)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + RUN_BYTES, "right")) - 1)
        j = min(j, n)
        yield _words(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], codes, in_word)
        i = j


def _words(first: int, data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, in_word: np.ndarray) -> Words:
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    # A text's edge also ends a word.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    powers, inverses = _power_table(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * powers[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverses[starts])
    return Words(first, hashes, np.searchsorted(starts, offsets), starts, ends)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive words (none when there are fewer)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, k):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mix(out)
