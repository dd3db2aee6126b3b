"""Price history of products from repeated fetches, in whatever order they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.operators.merge import upsert_table
from triplake.sources.tables import path_has_data

BUCKETS = 64
_STORED = "product_id bigint, fetched_at timestamp_ntz, fetch_id bigint, position int, price double, starts boolean, valid_to timestamp_ntz, bucket int"


class PriceHistory:
    """A table of the prices that each product was seen at.

    It holds one row for each product and fetch time, with the time at which the price changed next
    (``valid_to``) and whether a new period begins there (``starts``). The prices between two changes
    are kept too, as a late fetch may split their period. The table is stored in buckets of products,
    and adding fetches rewrites the buckets of the products they name. It assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, products: DataFrame) -> None:
        """Add priced products with ``id``, ``price``, ``fetched_at``, ``fetch_id`` and ``position``.

        Rows without an id, price or time are left out. Of several prices at one time, the highest
        fetch counts, then the highest position. Adding rows again changes nothing.
        """
        row = F.struct("fetch_id", "position", "price").alias("seen")
        new = products.where("id is not null and price is not null and fetched_at is not null").select(F.col("id").alias("product_id"), "fetched_at", row)
        seen = new
        if path_has_data(self.spark, self.path):
            stored = self.spark.read.schema(_STORED).parquet(self.path).select("product_id", "fetched_at", row)
            seen = stored.join(new.select("product_id").distinct(), "product_id", "left_semi").union(new)
        seen = seen.groupBy("product_id", "fetched_at").agg(F.max("seen").alias("seen")).select("product_id", "fetched_at", "seen.*")

        before = Window.partitionBy("product_id").orderBy("fetched_at")
        later = Window.partitionBy("product_id").orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
        periods = seen.withColumn("starts", ~F.lag("price").over(before).eqNullSafe(F.col("price")))
        periods = periods.withColumn("valid_to", F.last(F.when(F.col("starts"), F.col("fetched_at")), ignorenulls=True).over(later))
        bucket = F.pmod(F.hash("product_id"), F.lit(BUCKETS)).alias("bucket")
        upsert_table(self.spark, self.path, periods.select("*", bucket), ["product_id"], "bucket", self.path + "_stage")

    def read(self) -> DataFrame:
        """One row per period; ``valid_to`` is null for the price that still holds."""
        rows = self.spark.read.schema(_STORED).parquet(self.path).where("starts")
        return rows.select("product_id", "price", F.col("fetched_at").alias("valid_from"), "valid_to")
