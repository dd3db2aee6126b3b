"""Document retrieval: the chunk index, exact top-k cosine search and prompt assembly.

Search is exact. Questions and index chunks are split into blocks; every
(index block, question block) pair meets in one co-grouped task that scores the
block pair with one matrix product and keeps only each question's top k, so
no task holds more than one block of each side and only k candidates per
question and block reach the final ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of each side; a block pair scores at most BLOCK_ROWS**2 pairs in memory.
BLOCK_ROWS = 4096


def nonzero(vec_col: str):
    return F.col(vec_col).isNotNull() & F.exists(F.col(vec_col), lambda x: x != 0)


def build_index(chunks: DataFrame) -> DataFrame:
    """One chunk per source_url with a usable embedding: latest fetched_at, ties to the higher doc_id."""
    usable = chunks.where(nonzero("embedding"))
    latest = usable.groupBy("source_url").agg(
        F.max(F.struct("fetched_at", "doc_id", "body", "embedding")).alias("s")
    )
    return latest.select(F.col("s.doc_id").alias("doc_id"), "source_url", F.col("s.body").alias("body"), F.col("s.embedding").alias("embedding"))


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def top_k_cosine(
    questions: DataFrame,
    index: DataFrame,
    k: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(question_id, rank, doc_id, similarity): each question's k closest chunks by cosine.

    Ranked by similarity descending, ties to the smaller doc_id. Questions with a
    null or all-zero embedding get no rows.
    """
    q = questions.where(nonzero("embedding")).select("question_id", "embedding")
    d = index.where(nonzero("embedding")).select("doc_id", "embedding")
    nq = _blocks(q.count(), block_rows)
    nd = _blocks(d.count(), block_rows)
    qb = q.withColumn("qb", F.pmod(F.xxhash64("question_id"), F.lit(nq)).cast("int")).withColumn(
        "db", F.explode(F.sequence(F.lit(0), F.lit(nd - 1)))
    )
    db = d.withColumn("db", F.pmod(F.xxhash64("doc_id"), F.lit(nd)).cast("int")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))
    )

    def score(qs: pd.DataFrame, ds: pd.DataFrame) -> pd.DataFrame:
        if qs.empty or ds.empty:
            return pd.DataFrame({"question_id": [], "doc_id": [], "similarity": []}).astype(
                {"question_id": "int64", "doc_id": "int64", "similarity": "float64"}
            )
        qm = np.vstack([np.asarray(v, dtype=np.float64) for v in qs["embedding"]])
        dm = np.vstack([np.asarray(v, dtype=np.float64) for v in ds["embedding"]])
        qm /= np.linalg.norm(qm, axis=1, keepdims=True)
        dm /= np.linalg.norm(dm, axis=1, keepdims=True)
        sims = qm @ dm.T
        doc_ids = ds["doc_id"].to_numpy(dtype=np.int64)
        kk = min(k, len(doc_ids))
        out_q, out_d, out_s = [], [], []
        for i, qid in enumerate(qs["question_id"].to_numpy(dtype=np.int64)):
            # The matrix product rounds equal vectors differently by their place in it, so all chunks
            # within rounding of the last wanted one are scored again on their own.
            near = np.flatnonzero(sims[i] >= np.partition(sims[i], len(doc_ids) - kk)[len(doc_ids) - kk] - 1e-12)
            exact = (dm[near] * qm[i]).sum(axis=1)
            order = np.lexsort((doc_ids[near], -exact))[:kk]
            out_q.extend([qid] * kk)
            out_d.extend(doc_ids[near[order]].tolist())
            out_s.extend(exact[order].tolist())
        return pd.DataFrame({"question_id": out_q, "doc_id": out_d, "similarity": out_s})

    cand = (
        qb.groupBy("qb", "db")
        .cogroup(db.groupBy("qb", "db"))
        .applyInPandas(
            score, "question_id bigint, doc_id bigint, similarity double"
        )
    )
    w = Window.partitionBy("question_id").orderBy(F.col("similarity").desc(), F.col("doc_id").asc())
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("question_id", "rank", "doc_id", "similarity")


def build_prompts(questions: DataFrame, context: DataFrame, index: DataFrame) -> DataFrame:
    """Prompt per question: system message, then 'Context:' and the retrieved bodies, then the question.

    Context is used when ``use_context`` is true and retrieval returned rows; parts
    are joined by two newlines and a null system message is left out.
    """
    ctx = context.join(index.select("doc_id", "body"), "doc_id").groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id", "body"))).alias("ctx")
    )
    j = questions.join(ctx, "question_id", "left")
    use = F.col("use_context") & F.col("ctx").isNotNull()
    bodies = F.transform(F.col("ctx"), lambda s: s["body"])
    parts = F.concat(
        F.when(F.col("system_message").isNotNull(), F.array(F.col("system_message"))).otherwise(
            F.array().cast("array<string>")
        ),
        F.when(use, F.concat(F.array(F.lit("Context:")), bodies)).otherwise(F.array().cast("array<string>")),
        F.array(F.concat(F.lit("Question: "), F.col("prompt"))),
    )
    docs = F.when(use, F.transform(F.col("ctx"), lambda s: s["doc_id"])).otherwise(F.array().cast("array<bigint>"))
    return j.select("question_id", F.array_join(parts, "\n\n").alias("prompt_text"), docs.alias("context_docs"))


def hashed_embedding(chunks: DataFrame, key: str = "doc_id", text_col: str = "body", dims: int = 32) -> DataFrame:
    """A built-in text embedder: L2-normalised counts of hashed lower-case word tokens.

    Words are exploded and counted per (chunk, bucket) with a partially combined
    aggregate, so a very long text is spread over tasks; each chunk then gathers
    at most ``dims`` counts. Callers with a real embedding model pass their own
    function to ``embed_chunks`` instead.
    """
    words = chunks.select(key, F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+")).alias("w")).where(
        F.col("w") != ""
    )
    counts = words.groupBy(key, F.pmod(F.xxhash64("w"), F.lit(dims)).cast("int").alias("b")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    per_chunk = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("b", "n"))).alias("m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    norm = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x * x))
    out = per_chunk.select(key, vec.alias("v")).select(
        key, F.transform(F.col("v"), lambda x: (x / norm).cast("float")).alias("embedding")
    )
    zero = F.array_repeat(F.lit(0.0).cast("float"), dims)
    return chunks.drop("embedding").join(out, key, "left").withColumn("embedding", F.coalesce("embedding", zero))


def embed_chunks(chunks: DataFrame, embed=None, dims: int = 32) -> DataFrame:
    """Chunks with a fresh ``embedding`` from ``embed`` (a pandas Series -> Series of vectors) or the hashed embedder."""
    if embed is None:
        return hashed_embedding(chunks, dims=dims)
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql.types import ArrayType, FloatType

    udf = pandas_udf(embed, ArrayType(FloatType()))
    return chunks.withColumn("embedding", udf(F.col("body")))
