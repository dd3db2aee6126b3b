"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label, drawn evenly by id hash: text and label.

    Held-out ids, null ids and null labels are left out.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label_col).alias("label")).where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id")))
    known = known.distinct()
    draw = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        draw = part if draw is None else draw.union(part)
    # Two rows per class bound prove this side small, whatever the tables' size.
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(draw), "id").select("text", "label")
