"""Runnable jobs: each takes a session and the folder holding the input tables and
returns the result DataFrame (lazy; the caller decides when to act).
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators import discovery as ops
from periodmart.operators.activity import ever_active
from periodmart.operators.filters import active_only
from periodmart.operators.forecast import linear_seasonal_forecast
from periodmart.operators.snapshot import latest_period as latest
from periodmart.plans import analysis, audits, checks, dashboard, discovery, marts, refresh, reports, revisions, staging, warehouse
from periodmart.plans.discovery import CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR
from periodmart.plans.model import AeModels
from periodmart.session import ensure_checkpoint_dir, join_path, new_run_id, ship_package
from periodmart.sources.sinks import materialize, publish_view, replace_table, table_path
from periodmart.sources.tables import FILES, file_lines, is_directory
from periodmart.sources.versions import current_tables
from periodmart.streaming import alerts, ingest
from periodmart.streaming.arrivals import file_arrivals, stream_paths


def _m(spark: SparkSession, data_dir: str) -> AeModels:
    return AeModels(spark, data_dir)


# Staging ---------------------------------------------------------------------

def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows under fixed staging names, measures as whole numbers."""
    return _m(spark, data_dir).conformed


def drop_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the rows kept after dropping national totals and rows without a code."""
    return staging.kept_rows(_m(spark, data_dir).conformed).select("domain", "file_name", "row_no")


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct period text of organisation rows with the month it names (or NULL)."""
    kept = staging.kept_rows(_m(spark, data_dir).conformed).select("period").distinct()
    return staging.with_period_date(kept)


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and admissions totals of each organisation row."""
    return staging.row_totals(_m(spark, data_dir).conformed)


def flag_ever_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation code, whether it ever had attendances."""
    staged = staging.staged_rows(_m(spark, data_dir).conformed)
    return ever_active(staged, "org_code", staging.activity_total(), "has_ae_attendance_data")


def stg_ae_data(spark: SparkSession, data_dir: str, target: str = "dev") -> DataFrame:
    """Cleaned staging rows with the whole-history activity flag, published as a view.

    Rows whose period can't be read are left out and listed by
    ``unparseable_period_rows``.
    """
    stg = _m(spark, data_dir).stg
    publish_view(stg, "stg_ae_data", target)
    return stg


def unparseable_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation rows left out of staging because their period can't be read."""
    return staging.unparseable_period_rows(_m(spark, data_dir).conformed)


# Marts -----------------------------------------------------------------------

def dim_org(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dim


def fact_ae_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).admissions


def fact_ae_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).attendances


def admissions_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dataset


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest(_m(spark, data_dir).stg, "period_date", "latest_period_date")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.latest_snapshot_rows(_m(spark, data_dir).stg)


def latest_org_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.latest_org_name(_m(spark, data_dir).stg)


def distinct_org_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.distinct_org_codes(_m(spark, data_dir).stg)


def entity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.entity_label(_m(spark, data_dir).dim)


# Flows -----------------------------------------------------------------------

def attendance_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).attendance_edges


def admission_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).admission_edges


def admission_flow_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admission flow with the published dashboard's 'Not admitted' arithmetic."""
    return _m(spark, data_dir).admission_edges_published


# Dashboard -------------------------------------------------------------------

def admissions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.admissions_over_time(_m(spark, data_dir).dataset)


def wait_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.wait_percentages(_m(spark, data_dir).dataset)


def admissions_over_time_for_region(spark: SparkSession, data_dir: str,
                                    regions: tuple[str, ...] = ("HEALTH REGION CENTRAL ",)) -> DataFrame:
    """The admissions chart with the Region filter set (values compared as exact text)."""
    return dashboard.admissions_over_time(_m(spark, data_dir).dataset,
                                          members={"current_parent_org": list(regions)})


def admissions_over_time_range(spark: SparkSession, data_dir: str, start: str = "2020-04-01",
                               end: str = "2021-04-01") -> DataFrame:
    """The admissions chart over a half-open date range."""
    return dashboard.admissions_over_time(_m(spark, data_dir).dataset, start=start, end=end)


def wait_percentages_cross_filtered(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Wait percentages for the months clicked on the admissions chart (its top k)."""
    dataset = _m(spark, data_dir).dataset
    return dashboard.wait_percentages(dataset, selected=dashboard.selected_months(dataset, k))


def region_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.region_filter_options(_m(spark, data_dir).dataset)


def trust_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.trust_filter_options(_m(spark, data_dir).dataset)


def admissions_row_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.admissions_row_count_by_month(_m(spark, data_dir).dataset)


def admissions_pivot_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.admissions_pivot_by_region(_m(spark, data_dir).dataset)


def top_admission_months(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return dashboard.top_admission_months(_m(spark, data_dir).dataset, k)


def admissions_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.admissions_by_region_month(_m(spark, data_dir).dataset)


def attendance_sankey(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sankey(_m(spark, data_dir).attendance_edges, dashboard.ATTENDANCE_SANKEY_LIMIT)


def admission_sankey(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sankey(_m(spark, data_dir).admission_edges, dashboard.ADMISSION_SANKEY_LIMIT)


def attendance_sankey_for_region(spark: SparkSession, data_dir: str,
                                 regions: tuple[str, ...] = ("HEALTH REGION CAPITAL",
                                                             "No current assignment")) -> DataFrame:
    """Attendance Sankey with several Region filter values ORed."""
    return dashboard.sankey(_m(spark, data_dir).attendance_edges, dashboard.ATTENDANCE_SANKEY_LIMIT,
                            {"current_parent_org": list(regions)})


def admission_sankey_for_trusts(spark: SparkSession, data_dir: str, k: int = 3,
                                exclude_region: str = "No current assignment") -> DataFrame:
    """Admission Sankey for the Trust filter set to the k organisations with the most
    emergency admissions, ANDed with a Region filter of every region but ``exclude_region``."""
    edges = _m(spark, data_dir).admission_edges
    trusts = dashboard.top_orgs_by_inflow(edges, "Emergency Admissions", k)
    chosen = edges.where(F.col("current_parent_org") != exclude_region)
    return dashboard.sankey(chosen, dashboard.ADMISSION_SANKEY_LIMIT, {"Org": trusts})


def attendance_sankey_range(spark: SparkSession, data_dir: str, start: str = "2026-04-01",
                            end: str = "2027-04-01") -> DataFrame:
    """Attendance Sankey with a half-open date range; empty if the latest month is outside it."""
    return dashboard.sankey(_m(spark, data_dir).attendance_edges, dashboard.ATTENDANCE_SANKEY_LIMIT,
                            start=start, end=end)


def admission_sankey_cross_filtered(spark: SparkSession, data_dir: str, k: int = 60) -> DataFrame:
    """Admission Sankey for months clicked on the admissions chart (its top k); empty without the latest one."""
    m = _m(spark, data_dir)
    return dashboard.sankey(m.admission_edges, dashboard.ADMISSION_SANKEY_LIMIT,
                            selected=dashboard.selected_months(m.dataset, k))


# Checks ----------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_m(spark, data_dir).conformed)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_m(spark, data_dir).stg)


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return checks.check_report(m.conformed, m.stg)


# Loading and audits ------------------------------------------------------------

def load_raw_domain(spark: SparkSession, data_dir: str, target: str = "dev") -> DataFrame:
    """Replace each domain's raw table in the target and return the table as loaded."""
    return warehouse.load_raw_domain(spark, data_dir, target)


def build_warehouse(spark: SparkSession, data_dir: str, target: str = "dev") -> DataFrame:
    """Build staging, run the checks, rebuild the marts when all pass; report each step."""
    return warehouse.build_warehouse(spark, data_dir, target)


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return audits.load_row_count(m.files, m.loaded)


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.header_variants(_m(spark, data_dir).files)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return audits.infer_column_types(m.files, m.loaded)


def unparsable_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return audits.unparsable_measure_values(m.files, m.loaded)


def total_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return audits.total_row_reconciliation(m.files, m.conformed)


def period_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.period_spelling_conflicts(_m(spark, data_dir).stg)


def revised_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return audits.revised_file_changes(m.files, m.stg_keyed)


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.list_files(_m(spark, data_dir).files)


# Discovery and coverage --------------------------------------------------------

def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.links(_m(spark, data_dir).pages)


def year_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.year_pages(discovery.links(_m(spark, data_dir).pages))


def file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.file_links(discovery.links(_m(spark, data_dir).pages))


def select_year_range(spark: SparkSession, data_dir: str, from_year: int | None = None,
                      to_year: int | None = None, all_years: bool = True) -> DataFrame:
    return discovery.selected_year_pages(discovery.links(_m(spark, data_dir).pages), from_year, to_year, all_years)


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return ops.new_files(discovery.file_links(discovery.links(m.pages)), m.files)


def discover_new_files(spark: SparkSession, data_dir: str, from_year: int | None = None,
                       to_year: int | None = None, all_years: bool = True) -> DataFrame:
    """CSV files to fetch, from the pages of the chosen fiscal years."""
    m = _m(spark, data_dir)
    return discovery.discover_new_files(m.pages, m.files, from_year, to_year, all_years)


def file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return ops.file_periods(m.files, m.lines)


def files_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return ops.files_by_month(ops.file_periods(m.files, m.lines))


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fiscal_calendar(_m(spark, data_dir).files, CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR)


def audit_monthly_coverage(spark: SparkSession, data_dir: str, first_year: int = CALENDAR_FIRST_YEAR,
                           last_year: int = CALENDAR_LAST_YEAR, target: str = "dev") -> DataFrame:
    """Coverage per fiscal month; a warning names the table that lists all unreadable files."""
    m = _m(spark, data_dir)
    discovery.warn_unreadable(m.files, m.lines, table_path(spark, target, "unreadable_files"))
    return discovery.audit_monthly_coverage(m.files, m.lines, first_year, last_year)


# Analyses ----------------------------------------------------------------------

def attendances_by_month_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.attendances_by_month_and_type(_m(spark, data_dir).attendances)


def four_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.four_hour_performance(_m(spark, data_dir).attendances)


def four_hour_performance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analysis.four_hour_performance_by_region(m.attendances, m.dim)


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held files the coverage audit cannot date from their first data line."""
    m = _m(spark, data_dir)
    return discovery.unreadable_files(m.files, m.lines)


def four_hour_performance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.four_hour_performance_percentiles(
        analysis.four_hour_performance(_m(spark, data_dir).attendances))


def join_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analysis.join_facts(m.attendances, m.admissions)


def flow_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analysis.flow_balance_check(m.attendance_edges, m.admission_edges)


def admissions_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly admissions with a trend-and-season forecast and 95% bounds."""
    monthly = dashboard.monthly_admissions(_m(spark, data_dir).dataset)
    return linear_seasonal_forecast(monthly.select("period_date", "ae_admissions"), "period_date",
                                    "ae_admissions", horizon)


# Revisions and history -----------------------------------------------------------

def resolve_revisions(spark: SparkSession, data_dir: str, target: str = "dev") -> DataFrame:
    """One row per organisation and month, from the file fetched last.

    Replaces the target's table ``resolved_rows``, and ``conflicting_rows`` with those that the
    newest file leaves in conflict.
    """
    m = _m(spark, data_dir)
    replace_table(revisions.conflicting_rows(m.newest), table_path(spark, target, "conflicting_rows"))
    return materialize(m.resolved, "resolved_rows", target=target)


def org_history(spark: SparkSession, data_dir: str, target: str = "dev") -> DataFrame:
    """The organisation dimension over time; replaces the target's table ``org_history``."""
    return materialize(revisions.org_history(_m(spark, data_dir).stg), "org_history", target=target)


def compare_builds(spark: SparkSession, data_dir: str, fetched_before: str = "2026-12-01") -> DataFrame:
    """What a build from all files changes against one from those fetched before a time (UTC)."""
    m = _m(spark, data_dir)
    return revisions.compare_builds(m.stg_fetched_before(fetched_before), m.stg)


def refresh_warehouse(spark: SparkSession, data_dir: str, fetched_before: str = "2026-12-01", target: str = "dev",
                      root: str | None = None) -> DataFrame:
    """Bring a warehouse built from earlier files up to date; return the organisations whose rows changed.

    ``root`` is where it is kept between runs. By default a new one is built first, from the
    files fetched before a time (UTC).
    """
    m = _m(spark, data_dir)
    if root is None:
        root = table_path(spark, target, f"warehouse-{new_run_id()}")
        refresh.refresh(m.files.where(F.col("fetched_at") < F.lit(fetched_before).cast("timestamp")), m.lines, root)
    before = current_tables(spark, root)
    return refresh.changed_organisations(spark, root, before, refresh.refresh(m.files, m.lines, root))


# Reports -------------------------------------------------------------------------

def trust_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour performance per organisation in the latest month, ranked within its region."""
    m = _m(spark, data_dir)
    return reports.trust_league_table(analysis.four_hour_performance(m.attendances), m.dim, marts.entity_label(m.dim))


def fiscal_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendances, performance, admissions and long waits per fiscal year and quarter."""
    m = _m(spark, data_dir)
    return reports.fiscal_year_report(m.resolved, active_only(m.activity).select("org_code"), m.dim)


def performance_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's part in the year's change of national four-hour performance."""
    return reports.performance_change_drivers(_m(spark, data_dir).resolved)


def trust_peers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The organisations most like each one, with the four-hour performance of both."""
    ship_package(spark)
    return reports.trust_peers(_m(spark, data_dir).resolved, k)


def submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to ask organisations about before their figures are published."""
    m = _m(spark, data_dir)
    return reports.submission_audit(m.stg_keyed, m.resolved)


def dashboard_for_selection(spark: SparkSession, data_dir: str,
                            regions: tuple[str, ...] = ("HEALTH REGION CAPITAL", "HEALTH REGION CENTRAL "),
                            trusts: tuple[str, ...] = (), start: str | None = "2025-04-01", end: str | None = "2026-12-01",
                            clicked: tuple[str, ...] | None = None) -> DataFrame:
    """All four charts under one selection; by default the admissions chart's latest month is clicked."""
    m = _m(spark, data_dir)
    return dashboard.charts_for_selection(m.dataset, m.attendance_edges, m.admission_edges, regions, trusts, start, end, clicked)


def acquisition_run(spark: SparkSession, data_dir: str, from_year: int | None = None, to_year: int | None = None,
                    target: str = "dev") -> DataFrame:
    """Files to fetch and months to look into for the chosen fiscal years; warns of unreadable files, and never fails on them."""
    m = _m(spark, data_dir)
    discovery.warn_unreadable(m.files, m.lines, table_path(spark, target, "unreadable_files"))
    return discovery.acquisition_run(m.pages, m.files, m.lines, from_year, to_year)


# Streaming ---------------------------------------------------------------------

def _stream_root(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(table, checkpoint) of one stream over ``data_dir``, in the shared checkpoint folder."""
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return stream_paths(join_path(ensure_checkpoint_dir(spark), "streams", digest), name)


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-file records of ``data_dir`` as a stream (new record files are picked up)."""
    table = join_path(data_dir, f"{FILES}.parquet")
    if is_directory(spark, table):
        return file_arrivals(spark, table)
    return file_arrivals(spark, data_dir, pattern=f"{FILES}.parquet")


def stream_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving files into the raw dataset exactly once; return the table so far."""
    table, checkpoint = _stream_root(spark, data_dir, "raw_ingest")
    query = ingest.start_raw_ingest(_arrivals(spark, data_dir), partial(file_lines, spark, data_dir), table, checkpoint)
    query.awaitTermination()
    return ingest.read_raw_table(spark, table)


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys held more than once over all files arrived so far."""
    table, checkpoint = _stream_root(spark, data_dir, "duplicate_alerts")
    query = alerts.start_duplicate_alerts(_arrivals(spark, data_dir), partial(file_lines, spark, data_dir), table, checkpoint)
    query.awaitTermination()
    return alerts.current_duplicate_alerts(spark, table)


def stream_coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly coverage audit over all files arrived so far."""
    table, checkpoint = _stream_root(spark, data_dir, "coverage_alerts")
    query = alerts.start_coverage_alerts(_arrivals(spark, data_dir), partial(file_lines, spark, data_dir), table, checkpoint)
    query.awaitTermination()
    return alerts.current_coverage(spark, table)
