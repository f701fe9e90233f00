"""Aggregations for charts: time roll-ups, ratios of sums, top-k, pivots, options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_rollup(df: DataFrame, time_col: str, metrics: Mapping[str, Column], grain: str = "month",
                by: Sequence[str] = (), out_col: str | None = None) -> DataFrame:
    """Aggregate measures per time bucket (calendar grain via ``trunc``).

    Buckets without rows are absent, not zero. ``metrics`` maps output names to
    aggregate expressions.
    """
    bucket = F.trunc(F.col(time_col), grain).alias(out_col or time_col)
    return df.groupBy(bucket, *by).agg(*[expr.alias(name) for name, expr in metrics.items()])


def ratio_of_sums(numerator: Column, denominator: Column, scale: float = 100.0) -> Column:
    """``scale * SUM(numerator) / SUM(denominator)`` in floating point.

    NULL when the denominator sum is 0 or NULL (never infinity or NaN). A ratio of
    sums, not a mean of row ratios.
    """
    return F.try_divide(F.lit(scale) * F.sum(numerator).cast("double"), F.sum(denominator).cast("double"))


def count_metric(df: DataFrame, by: Sequence[str] = (), name: str = "row_count") -> DataFrame:
    """The COUNT(*) metric, optionally per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def top_by_metric(df: DataFrame, metric: str, limit: int, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Largest ``limit`` rows by ``metric`` (NULLs last), ties by ``tiebreak``.

    Planned as a take-ordered top-k: each task keeps ``limit`` rows, so the cost is
    bounded by the limit, not the input.
    """
    return df.orderBy(F.col(metric).desc_nulls_last(), *tiebreak).limit(limit)


def ranked_top(df: DataFrame, metric: str, limit: int, tiebreak: Sequence[Column] = (),
               rank_col: str = "rank") -> DataFrame:
    """``top_by_metric`` with a 1-based rank column.

    The window runs over the ``limit`` rows kept by the top-k only.
    """
    top = top_by_metric(df, metric, limit, tiebreak)
    order = Window.orderBy(F.col(metric).desc_nulls_last(), *tiebreak)
    return top.select(F.row_number().over(order).cast("int").alias(rank_col), *top.columns)


def pivot_series(df: DataFrame, index: str, series: str, metric: str | Sequence[str],
                 values: Sequence[str] | None = None,
                 agg: str = "avg") -> DataFrame:
    """One row per ``index`` with one column per ``series`` value, ``agg`` per cell.

    With several metrics, each value has a column for each, named ``<value>_<metric>``.
    Pass ``values`` when known to skip the extra job that finds them.
    """
    grouped = df.groupBy(index).pivot(series, list(values) if values is not None else None)
    metrics = [metric] if isinstance(metric, str) else metric
    return grouped.agg(*[getattr(F, agg)(m).alias(m) for m in metrics]).orderBy(index)


def filter_options(df: DataFrame, column: str) -> DataFrame:
    """Ascending distinct non-NULL values of a column, as a filter offers them."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
