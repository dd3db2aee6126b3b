"""Product catalogue pages: expand the products array, keep fields, report price by brand."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.json_values import elements_column
from triplake.operators.price_history import PriceHistory
from triplake.operators.reports import avg_price_by_brand
from triplake.session import read_table, work_dir


def product_elements(feeds: DataFrame, fields: Iterable[str], keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """One row per element of ``products`` with the columns in ``keep``, 0-based ``position`` and chosen fields.

    ``product`` maps each key in ``fields`` that the element has to the value's kind (string, number, null, other) and
    text. A body that is not valid JSON gives no rows.
    """
    return feeds.select(*keep, F.posexplode(elements_column("products", fields)("body")).alias("position", "product"))


def text_of(key: str, kind: str):
    """The text under ``key`` when its value is of ``kind``, else null."""
    v = F.col("product")[key]
    return F.when(v["kind"] == kind, v["text"])


def read_products(feeds: DataFrame, keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Typed product rows: id bigint, title, category and brand when JSON strings, price when a JSON number."""
    return product_elements(feeds, ("id", "title", "category", "brand", "price"), keep).select(
        *keep,
        "position",
        F.col("product")["id"]["text"].try_cast("decimal(38,6)").try_cast("bigint").alias("id"),
        *[text_of(k, "string").alias(k) for k in ("title", "category", "brand")],
        text_of("price", "number").try_cast("double").alias("price"),
    )


def kept_field(key: str, default: str = "N/A"):
    """The text under ``key``: ``default`` when the key is missing, null for JSON null."""
    return F.when(F.map_contains_key("product", F.lit(key)), F.col("product")[key]["text"]).otherwise(F.lit(default))


def keep_fields(feeds: DataFrame, fields: list[str], default: str = "N/A") -> DataFrame:
    """Chosen fields of every product as text: missing key gives ``default``, JSON null gives null.

    Strings give their text, numbers, objects and arrays their JSON text.
    """
    return product_elements(feeds, fields).select("fetch_id", "position", *[kept_field(k, default).alias(k) for k in fields])


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per product element of every fetched page."""
    return read_products(read_table(spark, data_dir, "product_feeds"))


def keep_json_fields(spark: SparkSession, data_dir: str, fields: tuple = ("brand", "price")) -> DataFrame:
    """Every product's chosen fields as text, 'N/A' for a missing key."""
    return keep_fields(read_table(spark, data_dir, "product_feeds"), list(fields))


def product_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average numeric price per exact brand text, highest first; kept fields written as JSON."""
    feeds = read_table(spark, data_dir, "product_feeds")
    # Brand, price text and numeric price come from the same element row (a fetch stored twice
    # repeats its elements, so joining kept fields back by position would multiply them).
    kept = product_elements(feeds, ("brand", "price")).select(
        "fetch_id",
        "position",
        kept_field("brand").alias("brand"),
        kept_field("price").alias("price"),
        text_of("price", "number").try_cast("double").alias("price_value"),
    )
    path = os.path.join(work_dir(spark, "products"), "kept_fields")
    kept.write.mode("overwrite").json(path)
    rows = spark.read.schema("fetch_id bigint, position int, brand string, price string, price_value double").json(path)
    return avg_price_by_brand(rows)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price each product had from when to when, kept as a table.

    Pages that came with the latest day of fetches are loaded first; all earlier ones arrive late.
    """
    feeds = read_table(spark, data_dir, "product_feeds")
    last_day = F.lit(feeds.agg(F.max(F.to_date("fetched_at"))).first()[0]).cast("date")
    history = PriceHistory(spark, os.path.join(work_dir(spark, "price-history"), "prices"))
    for part in (feeds.where(F.to_date("fetched_at") >= last_day), feeds.where(F.to_date("fetched_at") < last_day)):
        history.add(read_products(part, ("fetch_id", "fetched_at")))
    return history.read()


# DuckDB statements of the product jobs.
_ELEMENTS = """
WITH docs AS (
    SELECT fetch_id, CAST(body AS JSON) AS j FROM product_feeds WHERE json_valid(body)
), el AS (
    SELECT fetch_id, CAST(i AS INTEGER) AS position, json_extract(j, '$.products[' || i || ']') AS p
    FROM docs, range(CAST(coalesce(json_array_length(j, '$.products'), 0) AS BIGINT)) r(i)
)
"""

READ_JSON_ARRAY_SQL = _ELEMENTS + """
SELECT fetch_id, position,
       TRY_CAST(json_extract(p, '$.id') AS BIGINT) AS id,
       CASE WHEN json_type(p, '$.title') = 'VARCHAR' THEN json_extract_string(p, '$.title') END AS title,
       CASE WHEN json_type(p, '$.category') = 'VARCHAR' THEN json_extract_string(p, '$.category') END AS category,
       CASE WHEN json_type(p, '$.brand') = 'VARCHAR' THEN json_extract_string(p, '$.brand') END AS brand,
       CASE WHEN json_type(p, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(p, '$.price') AS DOUBLE) END AS price
FROM el
"""

PRODUCT_BRAND_REPORT_SQL = _ELEMENTS + """
SELECT CASE WHEN json_exists(p, '$.brand') THEN json_extract_string(p, '$.brand') ELSE 'N/A' END AS brand,
       round(AVG(CASE WHEN json_type(p, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                      THEN CAST(json_extract(p, '$.price') AS DOUBLE) END), 2) AS avg_price
FROM el GROUP BY 1
"""

KEEP_JSON_FIELDS_SQL = _ELEMENTS + """
SELECT fetch_id, position,
       CASE WHEN json_exists(p, '$.brand') THEN json_extract_string(p, '$.brand') ELSE 'N/A' END AS brand,
       CASE WHEN json_exists(p, '$.price') THEN json_extract_string(p, '$.price') ELSE 'N/A' END AS price
FROM el
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH typed AS ({READ_JSON_ARRAY_SQL}),
seen AS (
    SELECT id AS product_id, f.fetched_at, arg_max(price, (fetch_id, position)) AS price
    FROM typed JOIN (SELECT DISTINCT fetch_id, fetched_at FROM product_feeds) f USING (fetch_id)
    WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
),
starts AS (
    SELECT * FROM seen QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at)
)
SELECT product_id, price, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) AS valid_to
FROM starts
"""
