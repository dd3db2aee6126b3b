"""Monthly CSV files given as text lines (``file_name``, ``line_no``, ``line``).

Parsing stays in Spark SQL expressions: each file's header is found once and
joined back to its lines, fields bind to columns by header name or by position,
and values parse by fixed patterns so a line is either read exactly or marked
bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.text import NULL_TOKENS, clean_blank, parse_typed

TRIP_FILE_PATTERN = r"^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})\.csv$"


def trip_file_lines(lines: DataFrame, services: list[str] | None = None) -> DataFrame:
    """Lines of monthly trip files, with ``service``, ``year`` and ``month`` from the name."""
    out = lines.where(F.col("file_name").rlike(TRIP_FILE_PATTERN)).select(
        "file_name",
        "line_no",
        "line",
        F.regexp_extract("file_name", TRIP_FILE_PATTERN, 1).alias("service"),
        F.regexp_extract("file_name", TRIP_FILE_PATTERN, 2).cast("int").alias("year"),
        F.regexp_extract("file_name", TRIP_FILE_PATTERN, 3).cast("int").alias("month"),
    )
    if services is not None:
        out = out.where(F.col("service").isin(services))
    return out


def clean_line(c: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, "^\\uFEFF", ""), "\r$", "")


def unquote(c: Column) -> Column:
    """Remove one pair of surrounding double quotes."""
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def split_fields(line: Column) -> Column:
    """Comma-separated fields, each with one pair of surrounding quotes removed."""
    return F.transform(F.split(line, ",", -1), unquote)


def with_headers(lines: DataFrame) -> DataFrame:
    """Clean lines joined with their file's header (line 1), as field arrays.

    Adds ``clean`` (the cleaned line), ``fields``, ``header`` (cleaned header line)
    and ``names`` (header fields). The header table holds one row per file, so it
    is broadcast when Spark finds it small.
    """
    cleaned = lines.withColumn("clean", clean_line(F.col("line")))
    headers = (
        cleaned.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("clean").alias("header"))
        .withColumn("names", split_fields(F.col("header")))
    )
    return cleaned.join(headers, "file_name", "inner").withColumn(
        "fields", split_fields(F.col("clean"))
    )


def data_lines(with_hdr: DataFrame) -> DataFrame:
    """Drop empty lines and copies of the header (line 1 included)."""
    return with_hdr.where((F.col("clean") != "") & (F.col("clean") != F.col("header")))


def field_by_name(name: str) -> Column:
    """The field of ``fields`` under header ``name``; null when the header lacks it."""
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def bind_typed(df: DataFrame, columns: list[tuple[str, str]], by: str = "name") -> DataFrame:
    """Bind fields to typed columns by header ``name`` or by ``position``.

    Adds the typed columns, ``bad_value`` (any non-null field failed to parse) and ``bad_column``
    (the header name of the first such field in the line).
    The raw text, the cleaned text and the parsed value are separate projections,
    so each expression is evaluated once per row and every generated method stays small.
    """
    n = len(columns)
    raws = [
        (field_by_name(name) if by == "name" else F.get(F.col("fields"), F.lit(i))).alias(f"_raw{i}")
        for i, (name, _) in enumerate(columns)
    ]
    step = df.select("*", *raws)
    cleaned = []
    for i in range(n):
        t = clean_blank(F.col(f"_raw{i}"))
        cleaned.append(F.when(~t.isin(NULL_TOKENS), t).alias(f"_t{i}"))
    step = step.select("*", *cleaned).drop(*[f"_raw{i}" for i in range(n)])
    step = step.select("*", *[parse_typed(F.col(f"_t{i}"), kind).alias(name) for i, (name, kind) in enumerate(columns)])
    failed = F.array_compact(F.array(*[F.when(F.col(f"_t{i}").isNotNull() & F.col(name).isNull(), name) for i, (name, _) in enumerate(columns)]))
    step = step.select("*", failed.alias("_failed")).drop(*[f"_t{i}" for i in range(n)])
    first = F.get(F.filter("names", lambda name: F.array_contains("_failed", name)), F.lit(0))
    bad = F.size("_failed") > 0
    return step.select("*", bad.alias("bad_value"), F.when(bad, first).alias("bad_column")).drop("_failed")


def text_records(lines: DataFrame) -> DataFrame:
    """Data lines of trip files whose field count matches the header, as name→text maps."""
    hdr = data_lines(with_headers(trip_file_lines(lines)))
    return hdr.where(F.size("fields") == F.size("names")).select(
        "file_name",
        "line_no",
        "service",
        "year",
        "month",
        F.map_from_arrays(F.col("names"), F.col("fields")).alias("values"),
    )


def positional_text(lines: DataFrame, names: list[str], file_prefix: str) -> DataFrame:
    """Lines after line 1 bound by position to ``names`` as exact text.

    Fields split on every comma, quotes and carriage returns kept; surplus fields
    are dropped and missing trailing fields are null; empty lines give no row.
    """
    src = lines.where(F.col("file_name").startswith(file_prefix) & (F.col("line_no") > 1) & (F.col("line") != ""))
    fields = F.split(F.col("line"), ",", -1)
    return src.select(
        "file_name", "line_no", *[F.get(fields, F.lit(i)).alias(n) for i, n in enumerate(names)]
    )


# One CSV field: a quoted field (doubled quotes inside) or unquoted text without commas.
QUOTED_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def split_quoted(line: Column) -> Column:
    """Split a quoted CSV line: commas inside quotes stay, doubled quotes become one.

    Only an empty unquoted field is null; quoted text is kept exactly.
    """
    tokens = F.regexp_extract_all(line, F.lit(QUOTED_FIELD), 1)
    return F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), F.regexp_replace(F.regexp_replace(t, r'^"|"$', ""), '""', '"')).when(
            t != "", t
        ),
    )
