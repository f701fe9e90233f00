"""Whole-history flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def ever_active(df: DataFrame, key: str, activity: Column, name: str) -> DataFrame:
    """One row per key: ``name`` is true when ``activity`` sums above 0 over all its rows.

    An aggregate, not a window: map-side partial sums mean a key holding a third of
    all rows still costs one small row per task in the shuffle.
    """
    return df.groupBy(key).agg((F.sum(activity) > 0).alias(name))


def flag_ever_active(df: DataFrame, key: str, activity: Column, name: str) -> DataFrame:
    """Attach the whole-history flag of each row's key to every row.

    Equivalent to ``sum(activity) over (partition by key) > 0`` but never sends all
    rows of a hot key to one task: the flags (one row per key, pre-aggregated on
    the map side) are joined back.
    """
    return attach_flag(df, ever_active(df, key, activity, name), key)


def attach_flag(df: DataFrame, flags: DataFrame, key: str) -> DataFrame:
    """Join ``flags``, one row per key, to every row of its key.

    Spark broadcasts them where they are small, and splits skewed partitions where it has to
    shuffle. NULL keys are matched null-safely, as a window would give them their own partition.
    """
    flags = flags.withColumnRenamed(key, "_flag_key")
    joined = df.join(flags, df[key].eqNullSafe(F.col("_flag_key")), "left")
    return joined.drop("_flag_key")
