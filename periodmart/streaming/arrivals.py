"""Exactly-once processing of arriving held files with Structured Streaming.

Arrivals are file records (one row per held file: file_id, domain, file_name,
header, fetched_at ...) read as a stream from a folder where they land. Each
micro-batch lists the lines table anew, so that it sees the lines of files that landed
since the stream began, semi-joins it to its files, and writes its output into partitions
keyed by the batch id with dynamic overwrite. The streaming checkpoint records
which arrival files each batch took; a batch re-run after a failure overwrites its
own partitions, so every file's output lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodmart.session import join_path
from periodmart.sources.tables import is_directory

FILES_SCHEMA = ("file_id bigint, domain string, file_name string, source_url string, fetched_at timestamp, "
                "size_bytes bigint, header array<string>")


def file_arrivals(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Stream of file records landing as Parquet under ``landing``."""
    reader = spark.readStream.format("parquet").schema(FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(landing)


def lines_of(batch_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the files in one micro-batch."""
    return lines.join(batch_files.select("file_id"), "file_id", "left_semi")


def run_batches(arrivals: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                name: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream: ``handle(batch_df, batch_id)`` runs for each micro-batch.

    ``handle`` must write idempotently by batch id. With ``available_now`` the query
    processes everything that has landed, in batches, and stops.
    """
    writer = arrivals.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a batch's output under ``batch_id=<id>``, replacing any earlier attempt."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if partition_by:
        # A task that held rows of every partition would write a file for each.
        out = out.hint("rebalance", *partition_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def stream_paths(root: str, name: str) -> tuple[str, str]:
    """(output table, checkpoint) folders of one stream under a root."""
    return join_path(root, name, "table"), join_path(root, name, "checkpoint")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches wrote to ``path`` so far, under a declared schema; empty before the first write."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
