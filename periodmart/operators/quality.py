"""Data checks: each check is a query whose rows are violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column, from one aggregate pass: (column_name, null_count)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                     for c in columns])
    return counts.select(F.inline(rows))


def check_unique(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Each key occurring more than once, with its row count (partial aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def check_report(checks: DataFrame) -> DataFrame:
    """(check_name, failures) rows with whether each check passed."""
    return checks.select("check_name", F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))


def violation_count(violations: DataFrame) -> DataFrame:
    """Number of violation rows as a one-row ``failures`` DataFrame."""
    return violations.agg(F.count(F.lit(1)).alias("failures"))
