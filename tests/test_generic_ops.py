"""Generic operators: edges, joins to attributes, latest values, filters, pivots, forecast, sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from periodmart.operators.aggregates import pivot_series, ratio_of_sums, time_rollup
from periodmart.operators.edges import Edge, residual, sum_edges, union_edges
from periodmart.operators.filters import cross_filter, filter_members, filter_time_range
from periodmart.operators.forecast import linear_seasonal_forecast
from periodmart.operators.snapshot import attach_attributes, latest_snapshot, latest_value


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame(
        [("G1", "a", 10, 4, 1), ("G1", "b", 5, None, 2), ("G2", "a", None, None, None)],
        "g string, kind string, total long, p1 long, p2 long")


def test_sum_edges_and_residual(spark, flows):
    edges = sum_edges(flows, ["g"], [Edge("S", "T1", F.sum("p1")), Edge("S", "rest", residual("total", ["p1", "p2"]))])
    got = {(r["g"], r["Target"]): r["Value"] for r in edges.collect()}
    assert got == {("G1", "T1"): 4, ("G1", "rest"): 15 - (4 + 3), ("G2", "T1"): None, ("G2", "rest"): None}
    both = union_edges(edges, edges)
    assert both.count() == 2 * edges.count()


def test_attach_attributes_defaults(spark):
    keys = spark.createDataFrame([("A",), ("B",), ("C",)], "k string")
    lookup = spark.createDataFrame([("A", "P1"), ("B", None)], "k string, parent string")
    got = {r["k"]: r["parent"] for r in attach_attributes(keys, lookup, "k", {"parent": "none"}).collect()}
    assert got == {"A": "P1", "B": "none", "C": "none"}


def test_latest_value_and_snapshot(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    df = spark.createDataFrame([("A", d1, "old"), ("A", d2, None), ("B", d1, "b1"), ("B", d1, "a1")],
                               "k string, d date, v string")
    got = {r["k"]: (r["last"], r["v"]) for r in latest_value(df, "k", "d", "v", order_name="last").collect()}
    assert got == {"A": (d2, None), "B": (d1, "a1")}
    assert [r["k"] for r in latest_snapshot(df, "d").collect()] == ["A"]


def test_filters_and_cross_filter(spark):
    df = spark.createDataFrame([("R1 ", "X", dt.date(2020, 3, 1)), ("R2", "Y", dt.date(2020, 4, 1)),
                                ("R1 ", "Z", dt.date(2021, 4, 1))], "region string, org string, d date")
    assert filter_members(df, {"region": []}).count() == 3
    assert filter_members(df, {"region": ["R1"]}).count() == 0
    assert filter_members(df, {"region": ["R1 ", "R2"], "org": ["X", "Y"]}).count() == 2
    chosen = spark.createDataFrame([("Z",)], "org string")
    assert [r["org"] for r in filter_members(df, {"org": chosen}).collect()] == ["Z"]
    assert filter_time_range(df, "d", "2020-04-01", "2021-04-01").count() == 1
    picked = spark.createDataFrame([(dt.date(2020, 3, 1),)], "d date")
    assert cross_filter(df, picked, "d").count() == 1


def test_time_rollup_ratio_and_pivot(spark):
    df = spark.createDataFrame([("R1", dt.date(2020, 1, 1), 10, 5), ("R2", dt.date(2020, 1, 1), 0, 0),
                                ("R1", dt.date(2020, 2, 1), None, 3)], "r string, d date, num long, den long")
    monthly = time_rollup(df, "d", {"pct": ratio_of_sums(F.col("num"), F.col("den")), "n": F.sum("num")}, by=["r"])
    got = {(r["r"], r["d"].month): (r["pct"], r["n"]) for r in monthly.collect()}
    assert got == {("R1", 1): (200.0, 10), ("R2", 1): (None, 0), ("R1", 2): (None, None)}
    wide = pivot_series(df, "d", "r", "num", ["R1", "R2"]).collect()
    assert [(r["R1"], r["R2"]) for r in wide] == [(10.0, 0.0), (None, None)]


def test_forecast_recovers_trend_and_season(spark):
    season = [50, -20, 0, 10, 5, -40, 30, 0, -15, 25, -30, -15]
    months = [dt.date(2019 + (m // 12), m % 12 + 1, 1) for m in range(40)]
    series = spark.createDataFrame([(d, 1000 + 10 * i + season[d.month - 1]) for i, d in enumerate(months)],
                                   "period_date date, v long")
    out = linear_seasonal_forecast(series, "period_date", "v", horizon=14).where("is_forecast").collect()
    for r in out:
        i = (r["period_date"].year - 2019) * 12 + r["period_date"].month - 1
        assert abs(r["forecast"] - (1000 + 10 * i + season[r["period_date"].month - 1])) < 1e-6
        assert abs(r["forecast_upper"] - r["forecast_lower"]) < 1e-6
    assert len(out) == 14


def test_forecast_beats_the_mean_on_a_held_out_year(spark):
    from periodmart.plans import dashboard
    from periodmart.plans.model import AeModels
    from tests.conftest import tables

    monthly = dashboard.monthly_admissions(AeModels(spark, tables("sf0.1")).dataset)
    rows = sorted((r["period_date"], r["ae_admissions"]) for r in monthly.collect())
    cut = rows[-12][0]
    train = [v for d, v in rows if d < cut]
    held = [(d, v) for d, v in rows if d >= cut]
    fit = {r["period_date"]: r["forecast"] for r in linear_seasonal_forecast(
        monthly.where(F.col("period_date") < cut), "period_date", "ae_admissions", 12).collect() if r["is_forecast"]}
    model_error = sum(abs(fit[d] - v) for d, v in held) / len(held)
    mean_error = sum(abs(sum(train) / len(train) - v) for _, v in held) / len(held)
    assert model_error < mean_error


def test_forecast_recovers_exact_trend(spark):
    months = [dt.date(2019 + (m // 12), m % 12 + 1, 1) for m in range(36)]
    series = spark.createDataFrame([(d, 1000 + 10 * i) for i, d in enumerate(months)], "period_date date, v long")
    out = linear_seasonal_forecast(series, "period_date", "v", horizon=3).orderBy("period_date").collect()
    future = [r for r in out if r["is_forecast"]]
    assert [r["period_date"] for r in future] == [dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)]
    assert [round(r["forecast"], 6) for r in future] == [1360.0, 1370.0, 1380.0]
    assert all(abs(r["forecast_upper"] - r["forecast_lower"]) < 1e-6 for r in out)
    assert all(r["v"] is None for r in future) and len(out) == 39


def test_rename_distinct_and_enrich(spark):
    from periodmart.operators.projection import rename_columns
    from periodmart.operators.snapshot import distinct_keys, enrich_with_dimension

    raw = spark.createDataFrame([("A ", "x", 1), ("A ", "x", 2), ("B", "y", 3)], "`Org Code` string, `Org name` string, n long")
    named = rename_columns(raw, {"Org Code": "org_code", "Org name": "org_name"}, keep=["n"])
    assert named.columns == ["n", "org_code", "org_name"]
    assert sorted(r["org_code"] for r in distinct_keys(named, ["org_code"]).collect()) == ["A ", "B"]
    dim = spark.createDataFrame([("A ", "P1"), ("B", "P2")], "org_code string, parent string")
    joined = enrich_with_dimension(named, dim)
    assert joined.columns.count("org_code") == 1 and joined.count() == 3


def test_command_line_runner_writes_parquet(spark, scratch_dir):
    from periodmart.__main__ import JOBS, main
    from tests.conftest import tables

    assert "admissions_over_time" in JOBS and "stream_load_new_files" in JOBS
    out = os.path.join(scratch_dir, "out")
    main(["region_filter_options", tables("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
