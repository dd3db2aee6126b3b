"""SentencePiece encoding and decoding of whole corpora.

A batch's distinct words are sorted, which lays them out as a trie in depth-first order: each
word keeps the forward table of the prefix it shares with the one before and only goes on from
there. The forward table is a Viterbi search over the model's pieces. With a unigram model a path's
score is the sum of its pieces' scores. With a byte-pair model a path is sound only if no two
neighbouring pieces would be merged differently by the model, and the one sound path is the
model's own segmentation.
"""

from __future__ import annotations

import gc
import re
import string
import threading
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from triplake.llm.text import kept_and_text

MARK = "▁"  # stands for a blank inside pieces
_LETTERS = "A-Za-z\u00c0-\u024f"
CACHED_WORDS, CACHED_CHARACTERS = 500_000, 10_000_000
IDLE_SECONDS = 1  # tasks of one stage follow each other faster, the next stage hardly does


class PieceModel:
    """The pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes):
        own = SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        plain = [i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        # Blanks stay blanks here: a marked word takes twice the memory, as the mark needs two bytes a character.
        own_text = {i: own.id_to_piece(i).replace(MARK, " ") for i in plain}
        self.ids = {piece: i for i, piece in own_text.items()}
        self.scores = {piece: own.get_score(i) for i, piece in own_text.items()}
        self.longest = max(map(len, self.ids))
        # Lengths of the pieces by their last two characters, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}
        self.bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in ids if own.is_byte(i)}
        self.unknown = own.unk_id()
        # Byte-pair models score pieces by rank, in whole numbers.
        self.merges = all(float(s).is_integer() for s in self.scores.values())
        self.texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.texts[i] = piece.encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.sound = lru_cache(1 << 17)(self._sound)
        self.halves = lru_cache(None)(self._halves)  # one entry for each piece at most

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one; None for a character."""
        parts = list(piece)
        while len(parts) > 2:
            ranked = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            at = -max(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _sound(self, left: str, right: str) -> bool:
        """Whether the model keeps two neighbouring pieces apart.

        Their merges are undone from the last to the first. If at some point the parts that touch
        could merge with a better score than what was undone, the model would have joined them.
        """
        scores, bar, ties_win = self.scores, -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > bar or (ties_win and joined == bar)):
                return False
            one = scores[left] if len(left) > 1 else np.inf
            two = scores[right] if len(right) > 1 else np.inf
            if one == two == np.inf:
                return True
            if one < two:
                bar, ties_win, left = one, False, self.halves(left)[1]
            else:
                bar, ties_win, right = two, True, self.halves(right)[0]

    def _ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.replace(" ", MARK).encode()]

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Piece ids of each distinct word, walking the sorted words depth first."""
        out, before = {}, ""
        # For each prefix length: its score, and where its last piece starts.
        table: list[tuple[float, int]] = [(0.0, 0)]
        forward = self._merged if self.merges else self._likeliest
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del table[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                table.append(forward(word, end, table))
            out[word], before = self._path(word, table), word
        return out

    def _path(self, word: str, table: list[tuple[float, int]]) -> list[int]:
        """The ids of a whole word's pieces, found from its end."""
        pieces, end = [], len(word)
        while end:
            start = table[end][1]
            pieces.append(word[start:end])
            end = start
        return [i for piece in reversed(pieces) for i in self._ids(piece)]

    def _merged(self, word: str, end: int, table: list[tuple[float, int]]) -> tuple[float, int]:
        """The one sound path to a prefix."""
        for length in self.lengths.get(word[max(0, end - 2) : end], ()):
            start = end - length
            if start >= 0:
                piece = word[start:end]
                if piece in self.ids and (not start or self.sound(word[table[start][1] : start], piece)):
                    return 0.0, start
        return 0.0, end - 1

    def _likeliest(self, word: str, end: int, table: list[tuple[float, int]]) -> tuple[float, int]:
        """The path to a prefix with the best sum of scores; a character without a piece costs much."""
        reach = range(max(0, end - self.longest), end)
        paths = [(table[i][0] + self.scores[word[i:end]], i) for i in reach if word[i:end] in self.scores]
        return max(paths, default=(table[end - 1][0] - 1e6, end - 1))


class Codec:
    """Encodes and decodes texts, remembering the words it has met."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.known: dict[str, bytes] = {}  # their ids as 32-bit integers, a third of a list's size
        self.characters = 0  # of all known words
        # Pieces never reach from a word into the next blank; other places that none reaches across also part words.
        pieces = "\n".join(self.model.ids)
        apart = "".join(re.escape(c) for c in string.punctuation if not re.search(f"[{_LETTERS}]{re.escape(c)}", pieces))
        ends = f"(?=[ \n{apart}]|\\Z)"
        self.words = re.compile(f" *[{_LETTERS}]+{ends}|\n| *[^ \n]+| +")

    def split(self, text: str) -> list[str]:
        """Words that no piece reaches across; joined, they are a blank and the text.

        A mark in the text itself, which pieces can't tell from a blank, becomes a word that starts
        with a null character, to be spelled in bytes.
        """
        if not text:
            return []
        first, *rest = text.split(MARK)
        words = self.words.findall(" " + first)
        for part in rest:
            words += ["\0" + MARK, *self.words.findall(part)]
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.split(t) for t in texts]
        if len(self.known) > CACHED_WORDS or self.characters > CACHED_CHARACTERS:
            self.known, self.characters = {}, 0
        new = {w for own in words for w in own} - self.known.keys()
        self.characters += sum(map(len, new))
        spelled = {w for w in new if w == "\0" + MARK}
        ids = {w: [self.model.bytes.get(b, self.model.unknown) for b in w[1:].encode()] for w in spelled}
        ids |= self.model.encode_words(list(new - spelled))
        self.known |= {w: array("i", own).tobytes() for w, own in ids.items()}
        known = self.known
        return [np.frombuffer(b"".join([known[w] for w in own]), np.int32) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the blank that encoding puts in front is dropped."""
        return b"".join(map(self.model.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(1)
def _codec(model: bytes) -> Codec:
    """One codec for each Python worker, so that its tasks share the words they have met."""
    return Codec(model)


def _forget() -> None:
    _codec.cache_clear()
    gc.collect()  # the model's own caches refer back to it


_forgetting = threading.Timer(0, _forget)


@contextmanager
def shared_codec(model: bytes, idle_seconds: float = IDLE_SECONDS) -> Iterator[Codec]:
    """The worker's codec, given up when no task has asked for it for a while.

    Spark keeps Python workers for later stages, which would otherwise run beside its memory.
    """
    global _forgetting
    _forgetting.cancel()
    try:
        yield _codec(model)
    finally:
        _forgetting = threading.Timer(idle_seconds, _forget)
        _forgetting.daemon = True
        _forgetting.start()


def tokenize(docs: DataFrame, model_file: str, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``token_ids``, ``n_tokens`` and ``decoded`` to the columns in ``keep`` (all by default; an
    input column of one of these names is replaced). Every text without the missing-character
    pieces decodes to itself; null has null ids and text and no tokens, an empty text has no ids.
    Ids are those of the SentencePiece library, but for a literal U+2581, which is spelled in bytes
    so that it isn't read back as a blank.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    added = ["token_ids", "n_tokens", "decoded"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    rows, text_of = kept_and_text(docs, keep, text_col)
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, token_ids array<int>, n_tokens int, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared_codec(model) as codec:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    texts = text_of(part).to_pylist()
                    ids = codec.encode([t or "" for t in texts])
                    decoded = [None if t is None else codec.decode(i) for t, i in zip(texts, ids, strict=True)]
                    null = np.array([t is None for t in texts], bool)
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])), mask=pa.array(null))
                    yield pa.record_batch([part.column(0), lists, pa.array(np.diff(ends)), pa.array(decoded, pa.string())], ["kept", *added])

    return rows.mapInArrow(run, schema).select("kept.*", *added)
