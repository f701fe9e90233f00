"""Flow (Sankey) edges: weighted (Source, Target, Value) rows built in one pass.

An edge set is a list of ``Edge`` specs whose values are aggregate expressions.
All edges of a group are computed by one ``groupBy().agg()`` and then turned into
rows with ``inline``: one scan and one shuffle instead of a union of one query per
edge. Differences of sums ("the remainder edge") are just aggregate arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Edge:
    source: str
    target: str
    value: Column


def sum_edges(df: DataFrame, keys: Sequence[str], edges: Sequence[Edge]) -> DataFrame:
    """Aggregate every edge value per group and emit one row per (group, edge).

    Values keep SQL NULL rules: a SUM over all-NULL terms is NULL and a difference
    with a NULL side is NULL; zero and negative values are kept.
    """
    aggs = [e.value.cast("bigint").alias(f"_e{i}") for i, e in enumerate(edges)]
    grouped = df.groupBy(*keys).agg(*aggs)
    return edges_from_columns(grouped, keys, [(e.source, e.target, f"_e{i}") for i, e in enumerate(edges)])


def residual(total: Column | str, parts: Sequence[Column | str]) -> Column:
    """The remainder edge's value: SUM(total) minus the sum of SUM(part) over the parts.

    A difference of sums, not a sum of differences; it may be negative and is NULL
    when any side is NULL.
    """
    rest = F.sum(parts[0])
    for p in parts[1:]:
        rest = rest + F.sum(p)
    return F.sum(total) - rest


def edges_from_columns(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple]) -> DataFrame:
    """Turn per-group value columns into edge rows.

    Specs are ``(source, target, value_column)``, optionally with a fourth item: a
    boolean column that must be true for the edge to exist in that group.
    """
    rows = F.array(*[F.struct(F.lit(spec[0]).alias("Source"), F.lit(spec[1]).alias("Target"),
                              F.col(spec[2]).cast("bigint").alias("Value"),
                              (F.col(spec[3]) if len(spec) > 3 else F.lit(True)).alias("_keep"))
                     for spec in specs])
    out = df.select(*keys, F.inline(rows))
    if any(len(spec) > 3 for spec in specs):
        out = out.where(F.col("_keep"))
    return out.drop("_keep")


def union_edges(*edge_sets: DataFrame) -> DataFrame:
    """Concatenate edge sets, keeping duplicates; columns are matched by name."""
    out = edge_sets[0]
    for other in edge_sets[1:]:
        out = out.unionByName(other)
    return out


def sankey_links(edges: DataFrame, limit: int, value: str = "Value", name: str = "sum_value") -> DataFrame:
    """Sum edges over all groups per (Source, Target), ordered ascending, capped at ``limit``."""
    return (edges.groupBy("Source", "Target").agg(F.sum(value).alias(name))
            .orderBy(F.col("Source").asc_nulls_last(), F.col("Target").asc_nulls_last())
            .limit(limit))


def flow_balance(edges: DataFrame, keys: Sequence[str], nodes: Sequence[str]) -> DataFrame:
    """Inflow and outflow of each interior node per group.

    Each edge counts as inflow of its target and outflow of its source; one
    aggregate computes both. ``balanced`` is true when both sides are non-NULL and
    equal. Every (group, node) pair gets a row, even with no edges on one side.
    """
    sides = F.array(
        F.struct(F.col("Target").alias("node"), F.col("Value").alias("inflow"),
                 F.lit(None).cast("bigint").alias("outflow"), F.lit(True).alias("has_in"),
                 F.lit(False).alias("has_out")),
        F.struct(F.col("Source").alias("node"), F.lit(None).cast("bigint").alias("inflow"),
                 F.col("Value").alias("outflow"), F.lit(False).alias("has_in"), F.lit(True).alias("has_out")),
    )
    per_node = (edges.select(*keys, F.inline(sides))
                .where(F.col("node").isin(list(nodes)))
                .groupBy(*keys, "node")
                .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")))
    balanced = (F.col("inflow").isNotNull() & F.col("outflow").isNotNull()
                & (F.col("inflow") == F.col("outflow")))
    return per_node.withColumn("balanced", F.coalesce(balanced, F.lit(False)))
