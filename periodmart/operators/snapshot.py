"""Latest-state operators: global latest period, current values, dimension joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def latest_period(df: DataFrame, period: str = "period_date", name: str = "latest_period_date") -> DataFrame:
    """The global maximum of ``period`` as one row; NULL on empty input."""
    return df.agg(F.max(period).alias(name))


def latest_period_value(anchor: DataFrame, period: str = "period_date") -> Column:
    """The anchor's global maximum period as a scalar subquery.

    Kept inside the plan (no driver round trip) and usable as a pushed-down filter.
    """
    return anchor.select(F.max(period)).scalar()


def latest_snapshot(df: DataFrame, period: str = "period_date", anchor: DataFrame | None = None) -> DataFrame:
    """Rows in the globally latest period of ``anchor`` (default: ``df`` itself).

    One month for every entity, not each entity's own latest.
    """
    return df.where(F.col(period) == latest_period_value(anchor if anchor is not None else df, period))


def smallest_at_latest(order: Column, value: Column) -> Column:
    """Aggregate: the smallest non-NULL ``value`` among rows with the greatest
    ``order``; NULL when all of those are NULL. Partial-aggregation friendly."""
    best = F.min(F.struct((-order).alias("o"), value.isNull().alias("n"), value.alias("v")))
    return best["v"]


def latest_value(df: DataFrame, key: str, order: str, value: str, name: str | None = None,
                 order_name: str | None = None) -> DataFrame:
    """Per key, the value on its own latest ``order`` (a date), even if that is NULL.

    Ties at the latest date resolve to the smallest non-NULL value by code point, so
    the result does not depend on row order.
    """
    order_num = F.unix_date(F.col(order))
    aggs = [smallest_at_latest(order_num, F.col(value)).alias(name or value)]
    if order_name:
        aggs.insert(0, F.max(order).alias(order_name))
    return df.groupBy(key).agg(*aggs)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key ever seen."""
    return df.select(*keys).distinct()


def attach_attributes(keys: DataFrame, lookup: DataFrame, on: str | list[str],
                      defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Left-join attributes onto a key list; missing or NULL attributes take defaults."""
    out = keys.join(lookup, on, "left")
    for column, default in (defaults or {}).items():
        out = out.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
    return out


def enrich_with_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str] = "org_code") -> DataFrame:
    """Inner equi-join from a fact to its dimension; the key appears once.

    The dimension is one row per key, so history carries current attributes.
    """
    return fact.join(dim, on)
