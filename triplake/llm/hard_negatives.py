"""Hard negatives for contrastive training, found with segment summaries.

For an anchor, the rows of its own label that score highest are its positives. Rows of other labels
that score nearly as high as a positive, but not higher, are hard to tell apart from it: those are
wanted. A score is the inner product of two vectors. For every segment of a vector its mean and its
deviation are stored. The products of the means, plus or minus the products of the deviations, bound
a score, first over a few long segments, then over more and shorter ones, and only rows whose bounds
leave them a chance are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.grid_vectors import matrix, on_grid
from triplake.llm.tables import staged

SEGMENTS = (2, 8)  # segments of a vector, level by level
BLOCK = 4096  # vectors on either side of a task's comparison
CHUNK = 256  # anchors that are scored together
SEEDS = 64  # rows scored first, to learn which score a positive needs at least


def summarise(x: np.ndarray) -> np.ndarray:
    """Means and deviations of each vector's segments, level by level.

    Both are scaled by the root of the segment's length, so that their products add up to scores.
    """
    x = x.astype(float)
    out = []
    for segments in SEGMENTS:
        edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
        sums, squares = (np.add.reduceat(v, edges[:-1], axis=1) for v in (x, x * x))
        out += [sums / np.sqrt(np.diff(edges)), np.sqrt(np.maximum(squares - sums**2 / np.diff(edges), 0))]
    return np.concatenate(out, axis=1)


class Block:
    """Vectors of one side, by id."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows["id"].to_numpy())
        self.ids, self.labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.x = matrix(rows["x"])[order]
        summary = np.frombuffer(b"".join(rows["summary"].to_pylist())).reshape(len(order), -1)[order]
        widths = [min(s, self.x.shape[1]) for s in SEGMENTS for _ in range(2)]
        parts = np.split(summary, np.cumsum(widths)[:-1], axis=1)
        self.levels = list(zip(parts[::2], parts[1::2], strict=True))
        self.longest = np.sqrt(sum((p**2).sum(1) for p in parts[:2]).max())
        self.most = float(np.abs(self.x).max())
        if "wanted" in rows.column_names:
            wanted = rows["wanted"].to_pylist()
            self.wanted = [wanted[i] for i in order]


def scores(a: Block, b: Block, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of two selections."""
    exact = a.most * b.most * a.x.shape[1] < 2.0**53  # whole numbers that doubles hold
    return a.x[i].astype(float) @ b.x[j].T.astype(float) if exact else a.x[i] @ b.x[j].T


def within_reach(a: Block, b: Block, i: np.ndarray, j: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The rows ``j`` whose score with any anchor of ``i`` can lie between its ``low`` and ``high``."""
    slack = 0.5 + 1e-9 * a.longest * b.longest  # for rounding
    for (mean_a, spread_a), (mean_b, spread_b) in zip(a.levels, b.levels, strict=True):
        middle, spread = mean_a[i] @ mean_b[j].T, spread_a[i] @ spread_b[j].T + slack
        j = j[((middle + spread >= low[:, None]) & (middle - spread <= high[:, None])).any(axis=0)]
    return j


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties in their order."""
    at = np.arange(len(found))
    if len(found) > k:
        at = np.flatnonzero(found >= np.partition(found, len(found) - k)[len(found) - k])
    return at[np.argsort(-found[at], kind="stable")[:k]]


def chunks(at: np.ndarray) -> Iterator[np.ndarray]:
    return (at[n : n + CHUNK] for n in range(0, len(at), CHUNK))


def find_positives(a: Block, b: Block, k: int) -> Iterator[tuple[int, int, int, int]]:
    """The ``k`` best other rows of each anchor's label: anchor, its score (twice) and the row."""
    for label in np.intersect1d(a.labels, b.labels):
        own = np.flatnonzero(b.labels == label)
        for i in chunks(np.flatnonzero(a.labels == label)):
            low = np.full(len(i), -np.inf)
            if len(own) > SEEDS > k:
                # One seed more than asked for, as the anchor itself may be among them.
                low = np.sort(scores(a, b, i, own[:SEEDS]), axis=1)[:, -k - 1].astype(float)
            j = within_reach(a, b, i, own, low, np.full(len(i), np.inf))
            for anchor, found in zip(a.ids[i].tolist(), scores(a, b, i, j), strict=True):
                other = np.flatnonzero(b.ids[j] != anchor)
                for n in other[best(found[other], k)]:
                    yield anchor, int(found[n]), int(b.ids[j[n]]), int(found[n])


def find_negatives(a: Block, b: Block, k: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """Up to ``k`` rows of other labels for each anchor and positive score: anchor, that score, row, score."""
    least = lambda score: -(-percent * score // 100)
    for i in chunks(np.arange(len(a.ids))):
        low, high = (np.array([float(f(a.wanted[n])) for n in i]) for f in (lambda w: min(map(least, w)), max))
        j = within_reach(a, b, i, np.arange(len(b.ids)), low, high)
        for n, found in zip(i, scores(a, b, i, j), strict=True):
            other = np.flatnonzero((found >= min(map(least, a.wanted[n]))) & (found <= max(a.wanted[n])) & (b.labels[j] != a.labels[n]))
            for score in a.wanted[n]:
                fit = other[(found[other] >= least(score)) & (found[other] <= score)]
                for m in fit[best(found[fit], k)]:
                    yield int(a.ids[n]), score, int(b.ids[j[m]]), int(found[m])


def in_blocks(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], find: Callable[[Block, Block], Iterator[tuple[int, int, int, int]]]) -> DataFrame:
    """Compare every block of anchors with every block of rows.

    Blocks are drawn by id, so a common label or a group of copies spreads over all of them.
    """
    n_anchors, n_rows = (max(1, -(-n // BLOCK)) for n in counts)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = anchors.withColumn("a", block(n_anchors)).withColumn("b", every(n_rows))
    right = rows.withColumn("b", block(n_rows)).withColumn("a", every(n_anchors))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(find(Block(left), Block(right))) if left.num_rows and right.num_rows else []
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "wanted", "id", "score"])

    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(compare, "anchor_id long, wanted long, id long, score long")


def mine_hard_negatives(
    vectors: DataFrame, anchor_step: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """Find hard negatives for every row whose id is divisible by ``anchor_step``.

    Vectors are rounded down to the grid, so scores are exact integers; see
    :func:`triplake.llm.grid_vectors.on_grid` for those left out. Higher scores come first, ties by
    the smaller id. An anchor's positives are its first ``positives`` other rows of the same label.
    For each of them, the first ``negatives`` rows of other labels are returned whose score is at
    least ``percent`` % of the positive's and not above it: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Nothing is returned for an
    anchor without positives or a positive without such rows. Rows without an id or a label take no
    part; a repeated id counts once, with its least label and vector. Other columns are ignored.
    """
    known = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows, length = on_grid(known, vector_col, {"id": f"cast(`{id_col}` as long)", "label": f"cast(`{label_col}` as long)"})
    if not length:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")

    def add_summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("summary", pa.array([s.tobytes() for s in summarise(matrix(batch.column("x")))], pa.binary()))

    rows = staged(rows.mapInArrow(add_summary, "id long, label long, x binary, summary binary"), "segment-summaries")
    anchors = staged(rows.where(F.col("id") % anchor_step == 0), "anchors")
    counts = anchors.count(), rows.count()

    found = in_blocks(anchors, rows, counts, lambda a, b: find_positives(a, b, positives))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    chosen = staged(chosen.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    wanted = chosen.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("wanted"))  # one for each positive at most
    asked = anchors.join(wanted.withColumnRenamed("anchor_id", "id"), "id")
    found = in_blocks(asked, rows, counts, lambda a, b: find_negatives(a, b, negatives, percent))
    first = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    found = found.select("anchor_id", F.col("wanted").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return chosen.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
