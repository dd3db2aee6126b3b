"""Prepare a text corpus for training: drop junk, copies and test items, mask secrets, tokenize."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import decontaminate, near_dedup, quality, secrets, sentencepiece_codec
from triplake.llm.queries import PIECE_MODEL
from triplake.llm.tables import staged
from triplake.session import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model, keep=docs.columns)
    return scored.where("score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(staged(dropped, "near-duplicates"), "doc_id", "left_anti")
    return kept.select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark items."""
    found = decontaminate.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    dropped = staged(found.where("contaminated").select("doc_id"), "contaminated")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mask; no document is dropped."""
    found = secrets.find_secrets(docs)
    text = F.when(F.col("text").isNotNull(), secrets.redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("text", text).withColumn("n_chars", n_chars).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's piece ids."""
    return sentencepiece_codec.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_items),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
