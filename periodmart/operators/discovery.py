"""File discovery and monthly coverage audit as Spark jobs.

Over a table of crawled pages ``(url, html, ...)`` and a table of held files:
links are extracted per page on the executors, year pages and CSV links are
selected with column expressions, and new files are found with an anti join.
Held files are dated by their first data line and matched to a fiscal calendar.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.functions.html_links import page_anchors
from periodmart.functions.periods import file_period_parts, fiscal_label
from periodmart.functions.text import last_path_segment
from periodmart.session import ship_package

LINK_SCHEMA = "domain string, page_url string, pos int, href string, url string"


def latest_fetches(pages: DataFrame, ok_status: int = 200) -> DataFrame:
    """The latest fetch of each url (greatest fetched_at, then page_id), kept only if successful.

    The aggregate picks page ids alone; page bodies are joined back to the winners.
    """
    best = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "status")).alias("b"))
    latest = best.where(F.col("b.status") == ok_status).select("b.page_id")
    return pages.join(latest, "page_id", "left_semi").select("domain", "url", "html")


def _anchors_of_pages(batches):
    for pdf in batches:
        out = []
        for domain, url, html in zip(pdf["domain"], pdf["url"], pdf["html"]):
            for pos, href, resolved in page_anchors(url, html):
                out.append((domain, url, pos, href, resolved))
        frame = pd.DataFrame(out, columns=["domain", "page_url", "pos", "href", "url"], dtype=object)
        yield frame.astype({"pos": "int32"})


def extract_links(pages: DataFrame) -> DataFrame:
    """Every anchor of each page in document order: (domain, page_url, pos, href, url).

    ``pages`` holds (domain, url, html). Parsing runs per page inside the tasks with
    Arrow batches; pages are independent, so this scales with the number of pages.
    """
    ship_package(pages.sparkSession)
    return pages.select("domain", "url", "html").mapInPandas(_anchors_of_pages, LINK_SCHEMA)


def is_index_page(page_url: Column, suffix: str) -> Column:
    return page_url.endswith(suffix)


def year_pages(links: DataFrame, index_suffix: str, pattern: str) -> DataFrame:
    """Per index page, the page of each fiscal year named in a raw href; the last link wins.

    ``pattern`` has one group capturing the four-digit start year; the first match in
    the href counts.
    """
    named = (links.where(is_index_page(F.col("page_url"), index_suffix))
             .withColumn("fiscal_year", F.regexp_extract("href", pattern, 1))
             .where(F.col("fiscal_year") != "")
             .withColumn("fiscal_year", F.col("fiscal_year").cast("int")))
    return (named.groupBy("domain", "page_url", "fiscal_year")
            .agg(F.max_by("url", "pos").alias("url"))
            .select("domain", "page_url", "fiscal_year", "url"))


def file_links(links: DataFrame, index_suffix: str, suffix: str = ".csv") -> DataFrame:
    """Links on non-index pages whose href ends with ``suffix`` in any case; duplicates stay."""
    return links.where(~is_index_page(F.col("page_url"), index_suffix)
                       & F.lower(F.col("href")).endswith(suffix.lower()))


def select_year_range(years: DataFrame, from_year: int | None = None, to_year: int | None = None,
                      all_years: bool = False, first_year: int = 2018) -> DataFrame:
    """Inclusive fiscal-year range per index page.

    ``all_years`` keeps ``first_year`` through the page's latest year and overrides
    the bounds; otherwise ``from_year`` defaults to the latest year and ``to_year``
    to ``from_year``. The latest year is a window over each page's few years.
    """
    with_latest = years.withColumn("_latest", F.max("fiscal_year").over(Window.partitionBy("page_url")))
    if all_years:
        lo, hi = F.lit(first_year), F.col("_latest")
    else:
        lo = F.lit(from_year) if from_year is not None else F.col("_latest")
        hi = F.lit(to_year) if to_year is not None else lo
    return with_latest.where(F.col("fiscal_year").between(lo, hi)).select(*years.columns)


def new_files(links: DataFrame, held: DataFrame) -> DataFrame:
    """Links whose last path segment is not a held file name in the same domain.

    Exact, case-sensitive name comparison; content is never compared. An anti join,
    so held file lists of any size stay distributed.
    """
    named = links.withColumn("file_name", last_path_segment(F.col("url")))
    held_names = held.select("domain", "file_name").distinct()
    return named.join(held_names, ["domain", "file_name"], "left_anti").select(*links.columns, "file_name")


def file_periods(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(domain, file_name, month, year) of each held file from its first data line.

    Files without a readable first line (empty, header-only, malformed period)
    get NULL month and year. The file name is never used.
    """
    first = lines.where(F.col("row_no") == 1).select("file_id", "period")
    dated = files.select("file_id", "domain", "file_name").join(first, "file_id", "left")
    month, year = file_period_parts(F.col("period"))
    return dated.select("domain", "file_name", month.alias("month"), year.alias("year"))


def files_by_month(periods: DataFrame) -> DataFrame:
    """Files grouped by (domain, month, year) with sorted names; unreadable files in a NULL group."""
    return periods.groupBy("domain", "month", "year").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sort_array(F.collect_list("file_name")).alias("files"))


def fiscal_calendar(domains: DataFrame, first_year: int, last_year: int, start_month: int = 4) -> DataFrame:
    """Twelve expected months per fiscal year and domain, with the year's label.

    Generated on the executors by exploding year and month sequences per distinct
    domain; months after December fall in the next calendar year.
    """
    start = F.make_date(F.col("fiscal_year"), F.lit(start_month), F.lit(1))
    month_start = F.add_months(start, F.col("month_no") - 1)
    return (domains.select("domain").distinct()
            .select("domain", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("fiscal_year"))
            .select("domain", "fiscal_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"))
            .select("domain", "fiscal_year", fiscal_label(F.col("fiscal_year")).alias("label"), "month_no",
                    F.date_format(month_start, "MMMM").alias("month"), F.year(month_start).alias("year"),
                    month_start.alias("month_start")))


def coverage_report(by_month: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each calendar month with its files: 'missing' (0), 'ok' (1) or 'duplicate' (more).

    Months after the data count as missing; unreadable files match no month.
    """
    joined = calendar.join(by_month.where(F.col("month").isNotNull()), ["domain", "month", "year"], "left")
    count = F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint")
    files = F.coalesce(F.col("files"), F.array().cast("array<string>"))
    status = F.when(count == 0, "missing").when(count == 1, "ok").otherwise("duplicate")
    return joined.select("domain", "fiscal_year", "month", "year", count.alias("file_count"),
                         files.alias("files"), status.alias("status"))
