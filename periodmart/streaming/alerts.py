"""Alerts kept current as files arrive: repeated staging keys and monthly coverage.

Each micro-batch reduces its files to small mergeable partial results (counts,
least and greatest fetch times, file-name lists) written under its batch id. The
running state is the set of partials; the current alert view merges them. Partials
are written idempotently per batch, so restarts never count a file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators import discovery as ops
from periodmart.plans import staging
from periodmart.plans.discovery import CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR
from periodmart.sources.align import joinable
from periodmart.streaming.arrivals import lines_of, read_batches, run_batches, write_batch_partition

DUPLICATES = ("period string, org_code string, row_count long, first_fetched_at timestamp, last_fetched_at timestamp, "
              "batch_id long")
COVERAGE = "domain string, month string, year int, file_count long, files array<string>, batch_id long"
DOMAINS = "domain string, batch_id long"
CHANGES = ("domain string, month string, year int, old_status string, new_status string, file_count long, "
           "batch_id long")


def duplicate_key_partials(batch_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per staged (period, org_code) in this batch: rows and fetch-time span."""
    batch_lines = lines_of(batch_files, lines)
    loaded = staging.loaded_rows(batch_files, batch_lines, staging.RAW_COLUMNS, with_file_id=True)
    staged = staging.staged_rows(staging.conform_columns(loaded))
    timed = staged.join(batch_files.select("file_id", "fetched_at"), "file_id", "inner")
    return timed.groupBy("period", "org_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def start_duplicate_alerts(arrivals: DataFrame, lines: Callable[[], DataFrame], table: str, checkpoint: str,
                           available_now: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch_partition(duplicate_key_partials(joinable(batch), lines()), table, batch_id)
        finally:
            batch.unpersist()

    return run_batches(arrivals, handle, checkpoint, "duplicate_alerts", available_now)


def current_duplicate_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Keys held more than once over all files arrived so far."""
    partials = read_batches(spark, table, DUPLICATES)
    merged = partials.groupBy("period", "org_code").agg(
        F.sum("row_count").alias("row_count"), F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"))
    return merged.where(F.col("row_count") > 1)


def coverage_partials(batch_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (domain, month, year) dated in this batch: file count and names."""
    first_lines = lines_of(batch_files, lines.where(F.col("row_no") == 1))
    periods = ops.file_periods(batch_files, first_lines).where(F.col("month").isNotNull())
    return periods.groupBy("domain", "month", "year").agg(
        F.count(F.lit(1)).alias("file_count"), F.collect_list("file_name").alias("files"))


def _status(count):
    return F.when(count == 0, "missing").when(count == 1, "ok").otherwise("duplicate")


def status_changes(partials: DataFrame, batch_id: int) -> DataFrame:
    """Months whose status changes with batch ``batch_id``: before and after it.

    Only the small partials are read, and only those of batches up to this one, so
    a replayed batch writes the same changes.
    """
    upto = partials.where(F.col("batch_id") <= batch_id)
    counts = upto.groupBy("domain", "month", "year").agg(
        F.sum(F.when(F.col("batch_id") < batch_id, F.col("file_count")).otherwise(0)).alias("before"),
        F.sum("file_count").alias("after"))
    return (counts.where(_status(F.col("before")) != _status(F.col("after")))
            .select("domain", "month", "year", _status(F.col("before")).alias("old_status"),
                    _status(F.col("after")).alias("new_status"), F.col("after").cast("bigint").alias("file_count")))


def start_coverage_alerts(arrivals: DataFrame, lines: Callable[[], DataFrame], table: str, checkpoint: str,
                          available_now: bool = True):
    """Keep coverage partials per batch, the domains seen, and a log of status changes."""
    spark = arrivals.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch_partition(coverage_partials(batch, lines()), table, batch_id)
                # Domains seen so far, so the calendar covers domains with no dated file.
                write_batch_partition(batch.select("domain").distinct(), table + "_domains", batch_id)
                changes = status_changes(read_batches(spark, table, COVERAGE), batch_id)
                write_batch_partition(changes, table + "_changes", batch_id)
        finally:
            batch.unpersist()

    return run_batches(arrivals, handle, checkpoint, "coverage_alerts", available_now)


def coverage_changes(spark: SparkSession, table: str) -> DataFrame:
    """Every status change flagged so far, with the batch whose files caused it."""
    return read_batches(spark, table + "_changes", CHANGES)


def current_coverage(spark: SparkSession, table: str, first_year: int = CALENDAR_FIRST_YEAR,
                     last_year: int = CALENDAR_LAST_YEAR) -> DataFrame:
    """The monthly coverage audit over all files arrived so far."""
    partials = read_batches(spark, table, COVERAGE)
    by_month = partials.groupBy("domain", "month", "year").agg(
        F.sum("file_count").alias("file_count"), F.sort_array(F.flatten(F.collect_list("files"))).alias("files"))
    domains = read_batches(spark, table + "_domains", DOMAINS).select("domain").distinct()
    return ops.coverage_report(by_month, ops.fiscal_calendar(domains, first_year, last_year))
