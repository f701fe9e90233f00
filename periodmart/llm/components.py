"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge.

    ``edges`` has two long columns, ``a`` and ``b``; nulls are left out and an edge from a
    node to itself counts for nothing. Each round ties the neighbours of every node to the
    smallest one, larger ones first and then smaller ones, until nothing changes; rounds
    grow with the logarithm of the longest path. Minima are taken before each shuffle, and
    each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = None
    while (now := tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != before:
        before = now
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), "m")
        pairs = smaller.unionAll(least).distinct().withColumnRenamed("m", "v").checkpoint()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
