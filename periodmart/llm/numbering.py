"""Tables written between the passes of an operator, and numbers that tell their rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.session import ensure_checkpoint_dir, join_path, new_run_id


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as read back from a new folder beside the session's checkpoints, which later passes share."""
    spark = rows.sparkSession
    path = join_path(ensure_checkpoint_dir(spark), f"{name}-{new_run_id()}")
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def number_rows(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with a different whole number in each row's ``column``, the same for every later pass."""
    return stored(rows.withColumn(column, F.monotonically_increasing_id()), "numbered")
