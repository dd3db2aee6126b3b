"""The corpus operators over the standard tables, one function for each job.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import decontaminate, near_dedup, pii, quality, secrets, sentencepiece_codec, substring_dedup, toxicity, url_filter, vector_search, whitening
from triplake.llm.labelled import held_out
from triplake.session import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def tokenize_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentencepiece_codec.tokenize(read_table(spark, data_dir, "documents"), model_file, ["doc_id"])


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page's URL."""
    return url_filter.filter_crawl(spark, data_dir)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % similar."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    base = pii.KINDS[:4]
    counts = [_count("found", kind) for kind in base]
    strong = pii.span_list(F.filter("found", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *counts, F.sha2(strong, 256).alias("base_sha256"), pii.span_list(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, as word counts and a digest."""
    return substring_dedup.digest(substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    strong = F.filter("secrets", lambda s: s["strong"])
    counts = [_count("secrets", kind) for kind in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(strong), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four components of greatest variance, scaled to a variance of one."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.element_at(F.array(*[F.lit(float(v / (model.total_variance or 1))) for v in model.variances]), F.col("component"))
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).withColumn("component", F.col("place") + 1)
    return rows.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
