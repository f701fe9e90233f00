"""Finding files to fetch and auditing which months the held files cover."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.operators import discovery as ops
from periodmart.functions.periods import month_name
from periodmart.plans.ae_schema import FIRST_CSV_YEAR, INDEX_PAGE_SUFFIX, YEAR_PAGE_PATTERN
from periodmart.session import ensure_checkpoint_dir
from periodmart.sources.sinks import replace_table

LOG = logging.getLogger("periodmart.coverage")

CALENDAR_FIRST_YEAR = 2016
CALENDAR_LAST_YEAR = 2026


def links(pages: DataFrame) -> DataFrame:
    """Anchors of the latest successful fetch of each page url."""
    return ops.extract_links(ops.latest_fetches(pages))


def year_pages(links_df: DataFrame) -> DataFrame:
    return ops.year_pages(links_df, INDEX_PAGE_SUFFIX, YEAR_PAGE_PATTERN)


def file_links(links_df: DataFrame) -> DataFrame:
    return ops.file_links(links_df, INDEX_PAGE_SUFFIX, ".csv")


def selected_year_pages(links_df: DataFrame, from_year: int | None = None, to_year: int | None = None,
                        all_years: bool = True) -> DataFrame:
    return ops.select_year_range(year_pages(links_df), from_year, to_year, all_years, FIRST_CSV_YEAR)


def discover_new_files(pages: DataFrame, files: DataFrame, from_year: int | None = None,
                       to_year: int | None = None, all_years: bool = True) -> DataFrame:
    """CSV files linked from the chosen fiscal-year pages that are not held yet.

    One row per (domain, url), with the smallest fiscal year whose page links it.
    Only the latest successful fetch of each page counts; names are compared, never
    content. Every page is parsed once: its links are written to the checkpoint folder,
    as both year pages and file links come from them.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    all_links = links(pages).checkpoint()
    chosen = selected_year_pages(all_links, from_year, to_year, all_years).select(
        "domain", F.col("url").alias("page_url"), "fiscal_year")
    on_chosen = file_links(all_links).join(chosen, ["domain", "page_url"], "inner")
    fresh = ops.new_files(on_chosen, files)
    return (fresh.groupBy("domain", "url")
            .agg(F.min("fiscal_year").alias("fiscal_year"), F.min("file_name").alias("file_name"))
            .select("domain", "fiscal_year", "url", "file_name"))


def audit_monthly_coverage(files: DataFrame, lines: DataFrame, first_year: int = CALENDAR_FIRST_YEAR,
                           last_year: int = CALENDAR_LAST_YEAR) -> DataFrame:
    """Per domain and fiscal month: how many held files report it, which, and a status.

    Warns only: unreadable files are listed by ``unreadable_files`` and never fail
    the run.
    """
    by_month = ops.files_by_month(ops.file_periods(files, lines))
    calendar = ops.fiscal_calendar(files, first_year, last_year)
    return ops.coverage_report(by_month, calendar)


def acquisition_run(pages: DataFrame, files: DataFrame, lines: DataFrame, from_year: int | None = None,
                    to_year: int | None = None) -> DataFrame:
    """Per collection and chosen fiscal year: files to fetch, and months missing or held more than once.

    Years are inclusive; ``from_year`` defaults to the latest that the collection's index pages
    name, ``to_year`` to ``from_year``. A year without pages, files or links has empty lists.
    Files still to fetch cover no month.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    all_links = links(pages).checkpoint()
    years = year_pages(all_links)
    first = F.lit(from_year).cast("int") if from_year is not None else F.max("fiscal_year")
    bounds = years.groupBy("domain").agg(first.alias("lo")).withColumn(
        "hi", F.lit(to_year).cast("int") if to_year is not None else F.col("lo"))
    chosen = bounds.where("lo <= hi").select("domain", F.explode(F.sequence("lo", "hi")).alias("fiscal_year"))

    year_urls = years.select("domain", "fiscal_year", F.col("url").alias("page_url")).distinct()
    fetch = (ops.new_files(file_links(all_links), files).join(year_urls, ["domain", "page_url"])
             .groupBy("domain", "fiscal_year").agg(F.sort_array(F.collect_set("url")).alias("files_to_fetch")))

    start = F.add_months(F.make_date("fiscal_year", F.lit(4), F.lit(1)), F.col("month_no"))
    months = chosen.select("domain", "fiscal_year", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("month_no")).select(
        "domain", "fiscal_year", "month_no", month_name(start).alias("month"), F.year(start).alias("year"))
    covered = months.join(ops.files_by_month(ops.file_periods(files, lines)), ["domain", "month", "year"], "left")
    count, label = F.coalesce("file_count", F.lit(0)), F.struct("month_no", F.concat_ws(" ", "month", "year").alias("label"))
    listed = covered.groupBy("domain", "fiscal_year").agg(
        *[F.sort_array(F.collect_list(F.when(hit, label)))["label"].alias(name)
          for name, hit in (("missing_months", count == 0), ("duplicate_months", count > 1))])
    return listed.join(fetch, ["domain", "fiscal_year"], "left").select(
        "domain", "fiscal_year", F.coalesce("files_to_fetch", F.array().cast("array<string>")).alias("files_to_fetch"),
        "missing_months", "duplicate_months")


def unreadable_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Held files whose first data line gives no month: the audit's warning list."""
    return ops.file_periods(files, lines).where(F.col("month").isNull()).select("domain", "file_name")


def warn_unreadable(files: DataFrame, lines: DataFrame, path: str) -> int:
    """Write the list of unreadable files to the table at ``path`` and log a warning that names it."""
    count = replace_table(unreadable_files(files, lines), path)
    if count:
        LOG.warning("%d held files have no readable period in their first data line; see %s", count, path)
    return count


def list_files(files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Held files whose name ends with ``suffix`` (case-sensitive), with sizes."""
    return files.where(F.col("file_name").endswith(suffix)).select("domain", "file_name", "size_bytes")
