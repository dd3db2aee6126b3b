"""Nearest neighbours with an inverted multi-index.

Each vector is cut into two halves, and each half is quantised to its nearest centroid, so the pair
of centroids names the vector's cell. A query walks the cells in order of summed distance, with a
heap, until they hold a set share of all vectors; only the vectors of the cells within that radius
are reranked by their true distance. Neighbouring cells are stored together in groups of bounded
size, and a query is sent only to groups that hold a cell it reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.tables import staged

CENTROIDS = 256
SAMPLE = 10_000  # vectors that the centroids are fitted on
LEAST_PROBED = 100
GROUP = 2048  # vectors stored together; chance may put up to about twice as many in one group


def fit_centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from a random start."""
    rng = np.random.default_rng(0)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, centroids)
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return square_distances(points, centroids).argmin(1)


def search_radius(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> float:
    """Summed distance of the cell at which the nearest cells together hold ``wanted`` vectors.

    ``first`` and ``second`` are the query's distances to the centroids of either half.
    """
    i, j = np.argsort(first), np.argsort(second)
    a, b, held = first[i].tolist(), second[j].tolist(), counts[np.ix_(i, j)].tolist()
    heap, found = [(a[0] + b[0], 0, 0)], 0
    while heap:
        distance, x, y = heapq.heappop(heap)
        found += held[x][y]
        if found >= wanted:
            return distance
        if y + 1 < len(b):
            heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
        if y == 0 and x + 1 < len(a):
            heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
    return float("inf")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, query_step: int = 100, k: int = 10, probe_share: float = 1 / 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``query_step``.

    Nearness is the Euclidean distance in double precision; ties go to the smaller id. Each query
    reranks at least ``probe_share`` of the vectors, and no fewer than ``LEAST_PROBED`` for each
    neighbour asked for. Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``. Rows without
    an id, and vectors that are null, empty, all zero, of another length than most, or hold a null
    or non-finite number take no part. A repeated id counts once, with its least vector. Other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: F.coalesce(bad(x), F.lit(True))) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = staged(rows.where(F.size("vector") == lengths[0]).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    half = max(1, lengths[0] // 2)

    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0))
    halves = (slice(0, half), slice(half, None))
    centroids = [fit_centroids(sample[:, h], CENTROIDS) for h in halves]

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                own = [pa.array(nearest(x[:, h], c).astype(np.int32)) for h, c in zip(halves, centroids, strict=True)]
                yield pa.record_batch([batch.column(0), batch.column(1), *own], ["id", "vector", "cell_1", "cell_2"])

    indexed = staged(indexed.mapInArrow(to_cells, "id long, vector array<double>, cell_1 int, cell_2 int"), "vector-index")
    counts = np.zeros([len(c) for c in centroids], np.int64)
    for one, two, n in indexed.groupBy("cell_1", "cell_2").count().collect():  # no more rows than pairs of centroids
        counts[one, two] = n
    total = int(counts.sum())
    wanted = max(LEAST_PROBED * k, int(np.ceil(total * probe_share)))
    # Cells fill the groups in order. One that crosses a group's end is spread over all groups it touches.
    ends = counts.cumsum().reshape(counts.shape)
    first, last = (ends - counts) // GROUP, np.maximum(ends - 1, 0) // GROUP
    groups = -(-total // GROUP)

    def reached(one: np.ndarray, two: np.ndarray, radius: float) -> np.ndarray:
        # A cell's summed distance may differ in its last digit from the one that set the radius.
        return one + two <= radius * (1 + 1e-9) + 1e-9

    def to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                radii, lists = [], []
                for one, two in zip(*(square_distances(x[:, h], c) for h, c in zip(halves, centroids, strict=True)), strict=True):
                    radii.append(search_radius(one, two, counts, wanted))
                    cells = reached(one[:, None], two, radii[-1]) & (counts > 0)
                    open_groups = np.bincount(first[cells], minlength=groups + 1) - np.bincount(last[cells] + 1, minlength=groups + 1)
                    lists.append(np.flatnonzero(open_groups.cumsum()))
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(radii, pa.float64()), pa.array(lists, pa.list_(pa.int64()))], ["query", "vector", "radius", "groups"])

    queries = rows.where(F.col("id") % query_step == 0)
    asked = queries.groupBy("vector").agg(F.min("id").alias("query")).select("query", "vector")
    asked = staged(asked.repartition(64, "query").mapInArrow(to_groups, "query long, vector array<double>, radius double, groups array<bigint>"), "vector-queries")

    def to_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            spread = last[cell] - first[cell] + 1
            yield pa.record_batch([pa.array(first[cell] + batch.column(4).to_numpy() % spread), *batch.columns[:4]], ["group", "id", "vector", "cell_1", "cell_2"])

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each group's vectors come first and are held; its queries, however many, stream past them.
        current, held = None, []
        for batch in batches:
            group, radius = batch["group"].to_numpy(), batch["radius"].to_numpy(zero_copy_only=False)
            is_query = ~np.isnan(radius)
            starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (is_query[1:] != is_query[:-1])][: len(group)])
            for start, end in zip(starts, np.r_[starts[1:], len(group)], strict=True):
                part = batch.slice(start, end - start)
                if group[start] != current:
                    current, held = group[start], []
                ids, x = part["id"].to_numpy(), _matrix(part["vector"])
                if not is_query[start]:
                    held.append((ids, x, part["cell_1"].to_numpy(), part["cell_2"].to_numpy()))
                    continue
                held = [tuple(np.concatenate(c) for c in zip(*held, strict=True))]
                others, y, cell_1, cell_2 = held[0]
                one, two = (square_distances(x[:, h], c) for h, c in zip(halves, centroids, strict=True))
                found = []
                for q in range(len(x)):
                    near = np.flatnonzero(reached(one[q, cell_1], two[q, cell_2], radius[start + q]))
                    exact = np.sqrt(((y[near] - x[q]) ** 2).sum(1))
                    best = np.lexsort((others[near], exact))[: k + 1]
                    found.append((np.full(len(best), ids[q]), others[near][best], exact[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query", "id", "score"])

    layout = "group long, id long, vector array<double>, cell_1 int, cell_2 int"
    stored = indexed.withColumn("deal", F.xxhash64("id").bitwiseAND((1 << 62) - 1)).mapInArrow(to_group, layout).withColumn("radius", F.lit(float("nan")))
    sent = asked.select(F.explode("groups").alias("group"), F.col("query").alias("id"), "vector", F.lit(0).alias("cell_1"), F.lit(0).alias("cell_2"), "radius")
    tasks = max(1, min(groups, 32 * vectors.sparkSession.sparkContext.defaultParallelism))
    dealt = stored.union(sent).repartition(tasks, "group").sortWithinPartitions("group", F.isnan("radius").desc())
    found = dealt.mapInArrow(rerank, "query long, id long, score double")

    best = Window.partitionBy("query").orderBy("score", "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    own = queries.withColumnRenamed("id", "query_id").join(asked.select("vector", "query"), "vector").select("query_id", "query")
    final = Window.partitionBy("query_id").orderBy("score", "id")
    found = own.join(found, "query").where("query_id != id").withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
