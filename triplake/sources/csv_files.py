"""Readers for CSV files on storage, as opposed to CSV text already held in a table.

Spark's CSV reader binds a declared schema by position, so the by-name readers
read every field as text with the header and then type the columns they find
by name, with the same parsing rules as the text-line landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.text import clean_blank, parse_typed


def _text_reader(spark: SparkSession, null_tokens: bool):
    r = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    # An empty unquoted field is null; an empty quoted field stays "" unless null tokens apply.
    return r.option("nullValue", "") if null_tokens else r.option("nullValue", None)


def read_csv_typed(
    spark: SparkSession, path: str, types: dict[str, str], null_tokens: list[str] | None = None
) -> DataFrame:
    """Read CSV files (gzip allowed) by header name and type the declared columns present.

    Values are trimmed; empty, NA and N/A (or ``null_tokens``) are null; a value that
    does not parse under its type makes ``bad`` true for its row, so callers can
    fail the file. Undeclared columns stay text. ``file_name`` names the source file.
    """
    tokens = ["", "NA", "N/A"] if null_tokens is None else null_tokens
    raw = _text_reader(spark, True).csv(path).withColumn("file_name", F.col("_metadata.file_name"))
    cols, fails = [], []
    for c in raw.columns:
        if c == "file_name":
            continue
        kind = types.get(c)
        t = clean_blank(F.col(f"`{c}`"))
        t = F.when(~t.isin(tokens), t)
        if kind is None or kind == "string":
            cols.append(t.alias(c))
            continue
        v = parse_typed(t, kind)
        cols.append(v.alias(c))
        fails.append(t.isNotNull() & v.isNull())
    bad = F.lit(False)
    for f in fails:
        bad = bad | f
    return raw.select("file_name", *cols, bad.alias("bad"))


def read_csv_keep_na(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Like ``read_csv_typed`` but NA and N/A stay text (the zone lookup uses them as names)."""
    return read_csv_typed(spark, path, types, null_tokens=[""])


def read_csv_raw(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files bound by position as all-text columns, skipping each file's header line."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def external_csv_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """A catalog table over CSV files with a typed schema bound by position.

    Surplus trailing fields are ignored and missing ones are null, as an external
    table over the files behaves; the definition is replaced when it exists.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING csv "
        f"OPTIONS (path '{path}', header 'true', mode 'PERMISSIVE', timestampNTZFormat 'yyyy-MM-dd HH:mm:ss')"
    )
    return spark.table(name)
