"""Streaming load of arriving files into the raw tables, aligned by header name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from periodmart.plans import staging
from periodmart.sources.align import discover_columns, joinable
from periodmart.streaming.arrivals import lines_of, read_batches, run_batches, write_batch_partition


def load_batch(batch_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Aligned raw rows of one batch of arriving files.

    Columns are the known raw columns plus any header name first seen in this
    batch; earlier batches simply lack the new column, which reads back as NULL.
    """
    columns = discover_columns(batch_files, known=staging.RAW_COLUMNS)
    return staging.loaded_rows(batch_files, lines_of(batch_files, lines), columns)


def start_raw_ingest(arrivals: DataFrame, lines: Callable[[], DataFrame], table: str, checkpoint: str,
                     available_now: bool = True):
    """Start appending each arriving file's aligned rows to the raw dataset.

    Output partitions are (batch_id, domain); a retried batch overwrites its own
    partitions, so every file's rows land once however often the job stops.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch_partition(load_batch(joinable(batch), lines()), table, batch_id, ("domain",))
        finally:
            batch.unpersist()

    return run_batches(arrivals, handle, checkpoint, "raw_ingest", available_now)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """The streamed raw dataset with every column ever seen (schemas merged by name).

    Before any row has been written it is empty and has the known columns.
    """
    keys = "file_name string, row_no int, batch_id long, domain string"
    known_schema = ", ".join([keys, *(f"`{c}` string" for c in staging.RAW_COLUMNS)])
    raw = read_batches(spark, table, known_schema)
    if not raw.isEmpty():
        # Names alone are taken from the files: a domain such as 007 must stay text.
        merged = spark.read.option("mergeSchema", "true").parquet(table).columns
        extra = sorted(set(merged) - set(raw.columns))
        raw = read_batches(spark, table, ", ".join([known_schema, *(f"`{c}` string" for c in extra)]))
    extra = [c for c in raw.columns if c not in {*staging.RAW_COLUMNS, "domain", "file_name", "row_no", "batch_id"}]
    return raw.select("domain", "file_name", "row_no", *staging.RAW_COLUMNS, *extra)
