"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import staged


def _attach_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Move links to the least neighbour: those of larger neighbours (upward), or of the others."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    if not upward:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a").where("b > a" if upward else "b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        moved = moved.union(least.select("a", "least"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of node ids; the result is (node, component), without nodes that
    have no link to another one. The number of passes grows with the logarithm of the longest
    chain. Hubs are safe: the minimum combines before the shuffle and the join can be split.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = staged(links, "links")
    state = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.toDF("node", "component")
        state = now
        links = staged(_attach_to_least(_attach_to_least(links, upward=True), upward=False), "links")
