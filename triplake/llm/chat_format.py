r"""Chat conversations as token sequences with a loss mask.

Every turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three control strings are ids of
their own that no text can produce: role and text are encoded separately, and the reserved ids are
spliced in between. Control strings that occur in a text are escaped as well, so that the rendered
conversation can be parsed too: ``<|`` becomes ``<\|``, and an escaped one gets another backslash.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED = "assistant"
PIECE_TOKENS = 1_000_000  # a longer conversation goes on in another row
# How the vocabulary expects a text to be cut into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The library's pattern search fails on runs of blanks of some 100,000 characters, so they are encoded in parts.
_BLANKS = re.compile(r"(\s{5000})(?=\s)")


def escape(text: str) -> str:
    """Break up every control string of a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatCodec:
    """A byte-pair vocabulary with three reserved ids behind it."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.first = max(ranks.values()) + 1
        self.start, self.middle, self.end = range(self.first, self.first + 3)
        self.tokens = [b""] * self.first
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.role = lru_cache(1000)(self.encode)

    def encode(self, text: str | None) -> list[int]:
        """Ids of an escaped text; null counts as empty."""
        parts = _BLANKS.split(escape(text or ""))
        return [i for part in parts for i in self.encoding.encode_ordinary(part)] if len(parts) > 1 else self.encoding.encode_ordinary(parts[0])

    def decode(self, ids: np.ndarray) -> str:
        """The escaped text of ids, none of them reserved."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _codec(vocabulary: bytes) -> ChatCodec:
    """One codec for each Python worker."""
    return ChatCodec(vocabulary)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, int), *arrays]), kind))


def loss_mask(lengths: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens of a conversation are learned from.

    Turn ``i`` has ``lengths[i]`` tokens, and those from ``begins[i]`` to ``ends[i]`` count. One prefix
    sum places the turns, another one turns the marks at both ends of what counts into the mask.
    """
    offsets = np.cumsum(lengths) - lengths
    marks = np.zeros(int(lengths.sum()) + 1, np.int64)
    np.add.at(marks, offsets + begins, 1)
    np.add.at(marks, offsets + ends, -1)
    return np.cumsum(marks)[:-1] > 0


def format_conversations(turns: DataFrame, vocabulary_file: str, learned: str = LEARNED) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into token sequences.

    Returns ``conv_id``, ``piece``, ``n_turns``, ``token_ids`` and ``loss_mask``, which marks the text of
    every turn whose role is ``learned``. A conversation is one row with piece 0; only beyond
    ``PIECE_TOKENS`` tokens it goes on in further rows, between two turns, so no task holds a whole
    endless one. Turns are ordered by ``turn`` (null first), then role, then token ids. A null role or
    text counts as empty, a repeated row as a turn of its own, and rows without ``conv_id`` as one
    conversation. Other columns are ignored. Turns are encoded before they are brought together, so a
    long conversation is encoded by many tasks.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    kind = turns.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            ids, begins = [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                head = [codec.start, *codec.role(role), codec.middle]
                ids.append(np.array([*head, *codec.encode(text), codec.end], np.int32))
                begins.append(len(head))
            yield pa.record_batch([*batch.columns[:3], _lists(ids, pa.int32()), pa.array(begins, pa.int32())], ["conv_id", "turn", "role", "ids", "begin"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put each conversation's turns, which follow one another, into one sequence."""
        own, held, size, piece = None, [], 0, 0

        def sequence() -> pa.RecordBatch:
            lengths = np.array([len(ids) for ids, _, _ in held])
            begins = np.array([begin for _, begin, _ in held])
            mask = loss_mask(lengths, begins, np.where([counts for _, _, counts in held], lengths - 1, begins))
            columns = [pa.array([own], conv_type), pa.array([piece], pa.int32()), pa.array([len(held)], pa.int64())]
            return pa.record_batch([*columns, _lists([np.concatenate([ids for ids, _, _ in held])], pa.int32()), _lists([mask], pa.bool_())], ["conv_id", "piece", "n_turns", "token_ids", "loss_mask"])

        for batch in batches:
            conv_type = batch.column(0).type
            ends, ids = batch.column(3).offsets.to_numpy(), batch.column(3).values.to_numpy()
            for i, (conv, role, begin) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 4)), strict=True)):
                if held and (conv != own or size > PIECE_TOKENS):
                    yield sequence()
                    held, size, piece = [], 0, piece + 1 if conv == own else 0
                own = conv
                held.append((ids[ends[i] : ends[i + 1]], begin, role == learned))
                size += len(held[-1][0])
        if held:
            yield sequence()

    rows = turns.select("conv_id", "turn", "role", F.col("text").cast("string"))
    schema = f"conv_id {kind}, turn {rows.schema['turn'].dataType.simpleString()}, role string, ids array<int>, begin int"
    ordered = rows.mapInArrow(encode, schema).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.mapInArrow(join, f"conv_id {kind}, piece int, n_turns long, token_ids array<int>, loss_mask array<boolean>")


class Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learned = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, codec: ChatCodec, ids: np.ndarray, mask: np.ndarray) -> None:
        """Read the turns of a sequence, and on their own the texts under its loss mask."""
        starts, middles, ends = (np.flatnonzero(ids == i) for i in (codec.start, codec.middle, codec.end))
        for a, b, c in zip(starts, middles, ends, strict=True):
            role, text = codec.decode(ids[a + 1 : b]), codec.decode(ids[b + 1 : c])
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.formatted_chars += sum(map(len, CONTROLS)) + len(role) + len(text)
        self.n_turns += len(starts)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
        for a, b in edges.reshape(-1, 2):
            text = unescape(codec.decode(ids[a:b]))
            self.learned.update(text.encode())
            self.loss_chars += len(text)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars


def digest_conversations(formatted: DataFrame, vocabulary_file: str) -> DataFrame:
    """Read sequences back and describe each conversation by digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn, ``loss_sha256`` the texts
    under the loss mask, both without escapes; ``loss_chars`` and ``formatted_chars`` count code points
    of the latter and of the whole rendered conversation. Takes the frame as
    :func:`format_conversations` returns it, with the pieces of a conversation in order.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, now = _codec(vocabulary), None
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                if now is None or batch.column("piece")[i].as_py() == 0:
                    done += [now.row()] if now else []
                    now = Digest(batch.column("conv_id")[i].as_py())
                now.add(codec, *(batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("token_ids", "loss_mask")))
            kinds = [batch.column("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array([row[c] for row in done], kind) for c, kind in enumerate(kinds)], names)
        if now:
            yield pa.record_batch([pa.array([v], kind) for v, kind in zip(now.row(), kinds, strict=True)], names)

    return formatted.mapInArrow(read, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
