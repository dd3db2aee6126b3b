"""Retrieval jobs over release-note chunks and chat questions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.retrieval import build_index, build_prompts, top_k_cosine
from triplake.session import read_table, work_dir


def write_index(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the index at ``path`` with the current chunks; return it."""
    build_index(read_table(spark, data_dir, "release_notes")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retrieval index built (overwriting) from the release-note chunks."""
    return write_index(spark, data_dir, os.path.join(work_dir(spark, "index"), "release_notes_index"))


def retrieve_context(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each question's k closest indexed chunks by cosine similarity."""
    index = write_index(spark, data_dir, os.path.join(work_dir(spark, "index"), "release_notes_index"))
    return top_k_cosine(read_table(spark, data_dir, "chat_questions"), index, k)


def rag_chat_prompts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Chat prompts with retrieved context, ready for a chat model outside this job."""
    index = write_index(spark, data_dir, os.path.join(work_dir(spark, "index"), "release_notes_index"))
    questions = read_table(spark, data_dir, "chat_questions")
    ctx = top_k_cosine(questions, index, k)
    return build_prompts(questions, ctx, index)


INDEX_DOCUMENTS_SQL = """
SELECT doc_id, source_url, body, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM release_notes
    WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
) WHERE rn = 1
"""

RETRIEVE_CONTEXT_SQL = f"""
WITH idx AS ({INDEX_DOCUMENTS_SQL}),
q AS (
    SELECT question_id, embedding FROM chat_questions
    WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
s AS (
    SELECT q.question_id, idx.doc_id,
           list_inner_product(CAST(q.embedding AS DOUBLE[]), CAST(idx.embedding AS DOUBLE[]))
           / (sqrt(list_inner_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])))
              * sqrt(list_inner_product(CAST(idx.embedding AS DOUBLE[]), CAST(idx.embedding AS DOUBLE[])))) AS similarity
    FROM q, idx
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, doc_id ASC) AS rank FROM s
) WHERE rank <= 3
"""


def embed_release_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-note chunks re-embedded before indexing (built-in hashed embedder by default)."""
    from triplake.operators.retrieval import embed_chunks

    chunks = read_table(spark, data_dir, "release_notes")
    return embed_chunks(chunks).select("doc_id", "source_url", "chunk_no", "embedding")

RAG_CHAT_PROMPTS_SQL = f"""
WITH r AS ({RETRIEVE_CONTEXT_SQL}),
idx AS ({INDEX_DOCUMENTS_SQL}),
ctx AS (
    SELECT r.question_id, list(r.doc_id ORDER BY r.rank) AS docs, list(idx.body ORDER BY r.rank) AS bodies
    FROM r JOIN idx USING (doc_id) GROUP BY r.question_id
)
SELECT q.question_id,
       array_to_string(list_concat(
           CASE WHEN q.system_message IS NOT NULL THEN [q.system_message] ELSE [] END,
           CASE WHEN q.use_context AND ctx.docs IS NOT NULL THEN list_concat(['Context:'], ctx.bodies) ELSE [] END,
           ['Question: ' || q.prompt]), chr(10) || chr(10)) AS prompt_text,
       CASE WHEN q.use_context AND ctx.docs IS NOT NULL THEN ctx.docs ELSE CAST([] AS BIGINT[]) END AS context_docs
FROM chat_questions q LEFT JOIN ctx USING (question_id)
"""
