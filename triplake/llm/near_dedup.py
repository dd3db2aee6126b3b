"""Near-duplicate documents from mergeable set sketches.

Each document's word shingles are summarised by SetSketch registers: for every register a
pseudo-random exponential value is drawn per shingle, and the minimum is kept on an exponential
scale, truncated to 16 bits. Registers of two sets merge by maximum, and two registers agree with
about the probability of the sets' Jaccard similarity. Documents that agree on a whole band of
registers are candidates, a joint likelihood over all registers drops the clearly different ones,
and the rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.tables import filtered_before_shuffle, staged
from triplake.llm.text import byte_codes, gram_hashes, word_runs

BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
SCALE = 1.001  # ratio of neighbouring register values
# Candidates whose most likely similarity lies this far below the threshold (six standard deviations) are dropped.
SLACK = 0.2
# Buckets are compared in blocks of about this many shingles and texts at most, in products of this many columns.
BLOCK, BLOCK_TEXTS, COLUMNS = 200_000, 2000, 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    for run in word_runs(texts, byte_codes(fold_case=True)):
        for i in range(len(run.bounds) - 1):
            own = run.hashes[run.bounds[i] : run.bounds[i + 1]]
            yield np.unique(gram_hashes(own, min(words, len(own)))) if len(own) else own


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of one set."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[i : i + 1024, None] * factors).min(axis=0))
    exponential = -np.log1p(-((least >> np.uint64(11)) + 0.5) / 2.0**53)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 65535).astype(np.uint16)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, regs = [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                size.append(len(s))
                one.append(s.sum(dtype=np.uint64))
                two.append((s * (s >> np.uint64(7))).sum(dtype=np.uint64))
                regs.append(registers(s).tobytes() if len(s) else None)
            sums = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)]
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), *sums, pa.array(regs, pa.binary())], ["id", "n_shingles", "sum_1", "sum_2", "registers"])

    return run


def _share(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)


def likely_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the joint likelihood of two sketches peaks at ``similarity`` or above.

    The likelihood of the counts of larger, smaller and equal registers is concave in the
    similarity, so the sign of its slope there tells the side of the peak.
    """
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = np.minimum(u / v, v / u)

    def value(s: np.ndarray) -> np.ndarray:
        p, q = _share(u - v * s), _share(v - u * s)
        log = lambda x: np.log(np.maximum(x, 1e-12))
        return above * log(p) + below * log(q) + equal * log(1 - p - q)

    at = np.minimum(similarity, most - 2e-4)
    return (most >= similarity) & (value(at + 1e-4) >= value(at))


def _likely(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS) for i in (2, 3))
            keep = likely_similar(a, b, batch.column(4).to_numpy(), batch.column(5).to_numpy(), similarity)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _confirm(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs (i < j) of sets that are at least ``percent`` % similar, by blocked products."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[place] > 1  # what only one set holds is in no intersection
    order = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], order[place[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((counts > 1).sum()), COLUMNS):
        now = (column >= first) & (column < first + COLUMNS)
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[now], column[now] - first] = 1
        both += block @ block.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    return np.argwhere(np.triu(linked, 1))


def _merging_links(words: int, percent: int):
    """From the texts of one block: links that join different components, one for each merger."""

    def run(rows: pa.Table) -> pa.Table:
        component = rows["component"].to_numpy()
        pairs = component[similar_pairs(list(shingle_sets(rows["text"], words)), percent)].reshape(-1, 2)
        pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
        group = {c: c for c in pairs.ravel().tolist()}
        out = []
        for a, b in pairs.tolist():
            if group[a] != group[b]:
                out.append((a, b))
                old, new = group[a], group[b]
                group = {c: new if g == old else g for c, g in group.items()}
        return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([x for _, x in out], pa.int64())})

    return run


def block_pairs(placed: DataFrame) -> DataFrame:
    """Deal the buckets that span several components out to pairs of blocks.

    Takes ``band``, ``node``, ``component`` and ``n_shingles``. Any two nodes of a bucket meet in a pair
    of blocks (``one``, ``two``). Both the shingles and the number of texts of a block are bounded: the
    comparison holds a cell for every two texts, however short they are.
    """
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int")
    spread = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), blocks.alias("blocks"))
    spread = placed.select("band", "node", "component").join(spread.where("least < most"), "band")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = spread.withColumn("block", block).withColumn("other", other)
    return spread.select("band", "node", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose ``words``-word shingle sets are at least ``percent`` % similar (Jaccard).

    Words are separated by ASCII white space, A-Z count as a-z. Returns one row per input row:
    the id, ``n_shingles`` (0 for null or blank text, which is linked with nothing),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is its own).
    Rows without an id stand alone: no component, kept. A repeated row is reported as often as it
    occurs. Other columns are ignored.

    No pair of a group of copies is written out: equal sets are one node, each bucket of equal
    bands is compared with its smallest member, and where that leaves several components, only links
    that join two of them are looked for and reported.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = staged(docs.mapInArrow(_sketch(words), "id long, n_shingles long, sum_1 long, sum_2 long, registers binary"), "sketches")
    same_set = ["n_shingles", "sum_1", "sum_2"]
    sets = sketches.where("n_shingles > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("node"))
    sets = staged(sets, "shingle-sets")
    nodes = sketches.join(sets, same_set).where("id = node")
    nodes = staged(nodes.select("node", "n_shingles", "registers").dropDuplicates(["node"]), "nodes")

    width = 2 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])
    banded = nodes.select("node", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = staged(banded.join(shared, "band"), "bucket-members")

    # Only documents of shared buckets are ever compared: their texts are set aside once.
    compared = staged(members.groupBy("node").agg(F.count("*").alias("buckets")), "compared")
    with filtered_before_shuffle(compared):
        texts = docs.join(compared.where("buckets > 0"), docs.id == compared.node, "left_semi").dropDuplicates(["id"])
        texts = staged(texts.select(F.col("id").alias("node"), "text"), "bucket-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("registers").alias(f"r_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)
        pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        likely = pairs.select("a", "b", "r_a", "r_b", "n_a", "n_b").mapInArrow(_likely(percent / 100 - SLACK), "a long, b long")
        for side in ("a", "b"):
            likely = likely.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"t_{side}")), side)
        return likely.select("a", "b", "t_a", "t_b").mapInArrow(_confirm(words, percent), "a long, b long")

    links = staged(confirmed(members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()), "leader-links")
    groups = connected_components(links)

    # Buckets that still span several components can hide links between their other members. Their
    # texts are compared in blocks of bounded size; each pair of a bucket's blocks is a task's work.
    placed = members.where("members > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(nodes.select("node", "n_shingles"), "node")
    more = block_pairs(placed).join(texts, "node").groupBy("band", "one", "two").applyInArrow(_merging_links(words, percent), "a long, b long")
    more = staged(more.distinct(), "further-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    found = sets.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    empty = F.col("n_shingles") == 0
    component = F.when(empty | F.col("id").isNull(), F.col("id")).otherwise(F.col("component"))
    return (
        sketches.drop("registers")
        .join(found, same_set, "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
