"""Declarative data tests: not null, unique, accepted values, unique combinations.

Each check returns the violating rows (or values with their counts) and passes
when it returns none. ``run_checks`` evaluates a whole suite with one
conditional aggregate per table for the row-level tests and one grouped
aggregate per uniqueness key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in two or more rows, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-null values outside ``values``, with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Column combinations (nulls equal) occurring in two or more rows, with the count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique, accepted_values or unique_combination_of_columns."""

    model: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()


def run_checks(spark: SparkSession, models: dict[str, DataFrame], suite: list[Check]) -> DataFrame:
    """Failure count per test: null rows for not_null, distinct offending values or
    combinations for the others. ``passed`` is true when the count is zero."""
    parts = []
    by_model: dict[str, list[Check]] = {}
    for chk in suite:
        by_model.setdefault(chk.model, []).append(chk)
    for model, checks in by_model.items():
        df = models[model]
        by_row = [c for c in checks if c.kind in ("not_null", "accepted_values")]
        if by_row:
            parts.append(_row_level_failures(df, model, by_row))
        for c in checks:
            if c.kind in ("unique", "unique_combination_of_columns"):
                keyed = df
                if c.kind == "unique":
                    keyed = df.where(F.col(c.columns[0]).isNotNull())
                dup = keyed.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                parts.append(
                    dup.agg(F.count(F.lit(1)).alias("failures")).select(
                        F.lit(model).alias("model"),
                        F.lit(c.kind).alias("test"),
                        F.lit(",".join(c.columns)).alias("columns"),
                        F.col("failures").cast("bigint"),
                    )
                )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("passed", F.col("failures") == 0)


def _row_level_failures(df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    """Failures of a table's not-null and accepted-values tests, from one pass over it.

    Rows that pass every test are left out first. Every violation of the others becomes a
    (test number, offending value) pair; the pairs are counted per value, combined before
    the shuffle, and then per test.
    """
    found, violations = [], []
    for i, c in enumerate(checks):
        col = F.col(c.columns[0])
        bad = col.isNull() if c.kind == "not_null" else ~col.isin(list(c.values))
        violations.append(bad)
        found.append(F.when(bad, F.struct(F.lit(i).alias("i"), col.cast("string").alias("value"))))
    pairs = df.where(reduce(lambda a, b: a | b, violations)).select(F.explode(F.array_compact(F.array(*found))).alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("p.i") == i, F.col("n") if c.kind == "not_null" else F.lit(1))), F.lit(0))
            .cast("bigint")
            .alias(f"c{i}")
            for i, c in enumerate(checks)
        ]
    )
    stack = ", ".join(f"'{c.kind}', '{c.columns[0]}', c{i}" for i, c in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (test, columns, failures)").select(
        F.lit(model).alias("model"), "test", "columns", "failures"
    )
