"""Dashboard queries over the admissions dataset and the flow edges.

Filters (Region, Trust, time range, cross-filter selections) apply to the dataset
rows before aggregation, exactly as the dashboard wraps its dataset SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.operators.aggregates import (
    count_metric,
    filter_options,
    pivot_series,
    ranked_top,
    ratio_of_sums,
    time_rollup,
    top_by_metric,
)
from periodmart.operators.edges import sankey_links
from periodmart.operators.filters import cross_filter, filter_members, filter_time_range

LINE_CHART_LIMIT = 10_000
ATTENDANCE_SANKEY_LIMIT = 1_000
ADMISSION_SANKEY_LIMIT = 50_000

ADMISSION_METRICS = {
    "ae_admissions": "total_emergency_admissions",
    "ae_admissions_waiting_4_12_hrs": "admissions_waited_4_12hrs",
    "ae_admissions_waiting_over_12_hrs": "admissions_waited_12plus_hrs",
}


def apply_filters(dataset: DataFrame, members: Mapping | None = None, start: date | str | None = None,
                  end: date | str | None = None, selected: DataFrame | None = None,
                  selected_on: str = "period_date") -> DataFrame:
    """Region/Trust multi-selects, a half-open date range and a cross-filter selection."""
    out = filter_members(dataset, members or {})
    if start is not None or end is not None:
        out = filter_time_range(out, "period_date", start, end)
    if selected is not None:
        out = cross_filter(out, selected, selected_on)
    return out


def monthly_admissions(dataset: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly sums of total admissions and of the two wait bands (NULL when all NULL)."""
    metrics = {name: F.sum(col) for name, col in ADMISSION_METRICS.items()}
    out = time_rollup(dataset, "period_date", metrics, "month", by=by)
    return out.select(*by, "period_date", *metrics)


def admissions_over_time(dataset: DataFrame, limit: int = LINE_CHART_LIMIT, **filters) -> DataFrame:
    """The admissions line chart: monthly sums, at most ``limit`` months by admissions."""
    monthly = monthly_admissions(apply_filters(dataset, **filters))
    return top_by_metric(monthly, "ae_admissions", limit, [F.col("period_date").asc()])


def wait_percentages(dataset: DataFrame, **filters) -> DataFrame:
    """Monthly percentage of admissions waiting 4-12 hours and over 12 hours (ratio of sums)."""
    rows = apply_filters(dataset, **filters)
    return time_rollup(rows, "period_date", {
        "pct_admitted_in_4_12_hrs": ratio_of_sums(F.col("admissions_waited_4_12hrs"),
                                                  F.col("total_emergency_admissions")),
        "pct_admitted_after_12_hrs": ratio_of_sums(F.col("admissions_waited_12plus_hrs"),
                                                   F.col("total_emergency_admissions")),
    })


def top_admission_months(dataset: DataFrame, k: int = 10) -> DataFrame:
    """The k months with the most admissions, ranked (NULLs last, earlier month first on ties)."""
    monthly = monthly_admissions(dataset)
    top = ranked_top(monthly, "ae_admissions", k, [F.col("period_date").asc()])
    return top.select("rank", "period_date", "ae_admissions")


def selected_months(dataset: DataFrame, k: int) -> DataFrame:
    """Months a user picks by clicking the top-k points of the admissions line chart."""
    return top_by_metric(monthly_admissions(dataset), "ae_admissions", k,
                         [F.col("period_date").asc()]).select("period_date")


def admissions_by_region_month(dataset: DataFrame) -> DataFrame:
    """Monthly admissions per current region (history grouped by today's region)."""
    return monthly_admissions(dataset, by=["current_parent_org"])


def admissions_pivot_by_region(dataset: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Monthly admissions with one column per current region, averaged per cell.

    Region values come from the Region filter's options; pass them to skip the
    extra job that lists them.
    """
    monthly = monthly_admissions(dataset, by=["current_parent_org"]).where(
        F.col("current_parent_org").isNotNull())
    return pivot_series(monthly, "period_date", "current_parent_org", "ae_admissions", regions, "avg")


def admissions_row_count_by_month(dataset: DataFrame) -> DataFrame:
    """The dataset's COUNT(*) metric per month."""
    return count_metric(dataset, ["period_date"], "row_count")


def region_filter_options(dataset: DataFrame) -> DataFrame:
    return filter_options(dataset, "current_parent_org")


def trust_filter_options(dataset: DataFrame) -> DataFrame:
    return filter_options(dataset, "Org")


def sankey(edges: DataFrame, limit: int, members: Mapping | None = None, **filters) -> DataFrame:
    """Sankey links: filtered edges summed per (Source, Target), ordered and capped.

    Edges are those of the latest month whatever the filters; a date range or selection
    without that month leaves none.
    """
    return sankey_links(apply_filters(edges, members, **filters), limit)


def top_orgs_by_inflow(edges: DataFrame, target: str, k: int) -> DataFrame:
    """The k organisations (Org labels) with the greatest inflow into ``target``."""
    inflow = edges.where(F.col("Target") == target).groupBy("Org").agg(F.sum("Value").alias("inflow"))
    return top_by_metric(inflow, "inflow", k, [F.col("Org").asc()]).select("Org")


def charts_for_selection(dataset: DataFrame, attendance_edges: DataFrame, admission_edges: DataFrame,
                         regions: Sequence[str] = (), trusts: Sequence[str] = (), start: date | str | None = None,
                         end: date | str | None = None, clicked: Sequence[date | str] | None = None) -> DataFrame:
    """All four charts under one selection, one row for each value shown.

    Regions, trusts and the date range filter every chart; ``clicked`` months all but the
    admissions chart they were clicked on. By default that is its latest month; an empty
    list clicks none. A selection without the flows' latest month leaves their charts empty.
    """
    chosen = {"members": {"current_parent_org": list(regions), "Org": list(trusts)}, "start": start, "end": end}
    monthly = admissions_over_time(dataset, **chosen)
    months = monthly.agg(F.max("period_date").alias("period_date"))
    if clicked is not None:
        months = dataset.sparkSession.createDataFrame([(str(m),) for m in clicked], "d string").select(
            F.col("d").cast("date").alias("period_date"))
    selected = months if clicked is None or len(clicked) else None

    def values(chart: str, table: DataFrame) -> DataFrame:
        names = [c for c in table.columns if c != "period_date"]
        shown = F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in names])
        return table.select(F.lit(chart).alias("chart"), F.col("period_date").cast("string").alias("item"), F.inline(shown))

    charts = values("admissions_over_time", monthly).unionAll(
        values("wait_percentages", wait_percentages(dataset, selected=selected, **chosen)))
    for chart, edges, limit in (("attendance_sankey", attendance_edges, ATTENDANCE_SANKEY_LIMIT),
                                ("admission_sankey", admission_edges, ADMISSION_SANKEY_LIMIT)):
        charts = charts.unionAll(sankey(edges, limit, selected=selected, **chosen).select(
            F.lit(chart), F.col("Source"), F.col("Target"), F.col("sum_value").cast("double")))
    return charts
