"""Invariants and plan shape on the shipped tables."""

import re

import pytest
from pyspark.sql import functions as F
from periodmart.plans import reports, revisions, staging
from periodmart.plans.model import AeModels
from periodmart.sources import align
from tests.compare import bag
from tests.conftest import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_run_without_python_and_windows(spark):
    m = AeModels(spark, tables("sf0.001"))
    building = staging.conform_columns(m.loaded), staging.stg_ae_data(m.conformed)
    for df in (*building, m.dim, m.admissions, m.attendances, m.dataset, m.attendance_edges, m.admission_edges):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text
        assert "Window" not in text


def test_filters_reach_the_scan(spark):
    m = AeModels(spark, tables("sf0.001"))
    text = m.lines.where(F.col("row_no") == 1).select("file_id", "period")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_no), EqualTo(row_no,1)]" in text


def test_hot_code_rows_are_not_shuffled_by_code(spark):
    # The placeholder code repeats many times per file; staging must not shuffle rows by code.
    stg = staging.stg_ae_data(AeModels(spark, tables("sf0.001")).conformed)
    stg.write.format("noop").mode("overwrite").save()
    text = plan_text(stg)
    assert "BroadcastHashJoin" in text
    row_side = text.split("BroadcastExchange")[0]
    assert "hashpartitioning(org_code" not in row_side.replace(" ", "")


def test_newest_rows_are_shuffled_once(spark):
    m = AeModels(spark, tables("sf0.001"))
    assert plan_text(revisions.newest_rows(staging.staged_rows(m.conformed_and_dated))).count("Exchange hashpartitioning") == 1


def test_newest_rows_are_sorted_once_and_never_hashed(spark):
    m = AeModels(spark, tables("sf0.001"))
    text = plan_text(revisions.newest_rows(staging.staged_rows(m.conformed_and_dated)))
    assert text.count("Sort [") == 1 and "Aggregate" not in text


def test_few_columns_are_shuffled_where_the_activity_flag_is_joined(spark):
    m = AeModels(spark, tables("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(m.stg.where("has_ae_attendance_data").groupBy("period_date").count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in text and "org_name" not in text and "ae_attendances_type_1" not in text


def test_lines_stay_where_they_are_while_files_are_few(spark):
    m = AeModels(spark, tables("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(m.loaded)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange hashpartitioning" not in text


def test_lines_stay_where_they_are_with_a_million_files(spark):
    header = F.array(*[F.lit(c) for c in ("Period", "Org Code", "Parent Org", "Org name")])
    files = spark.range(1_000_000).select(F.col("id").alias("file_id"), F.lit("a").alias("domain"),
                                          F.lit("f.csv").alias("file_name"), header.alias("header"))
    text = plan_text(staging.loaded_rows(files, AeModels(spark, tables("sf0.001")).lines))
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


@pytest.mark.parametrize("shared", [0, 1, 3])
def test_files_with_rare_headers_are_aligned_alike(spark, monkeypatch, shared):
    expected = bag(AeModels(spark, tables("odd")).loaded.collect())
    monkeypatch.setattr(align, "SHARED_LAYOUTS", shared)
    assert bag(AeModels(spark, tables("odd")).loaded.collect()) == expected


def test_lines_of_very_many_files_are_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(align, "BROADCAST_FILES", 0)
    text = plan_text(AeModels(spark, tables("sf0.001")).loaded)
    assert "ShuffledHashJoin" in text and "Sort " not in text


def test_lines_are_gathered_as_text(spark):
    m = AeModels(spark, tables("sf0.001"))
    text = plan_text(staging.loaded_rows(m.files, m.lines, m.columns, group=("g", F.coalesce("domain", F.lit("")))))
    below = text[text.index("Exchange hashpartitioning(g"):]
    assert "_text" in below and "AS period" not in below and text.count("Sort [") == 1


def test_gathered_lines_keep_separators_inside_fields(spark):
    # Fields made up for the test.
    rows = [("a", ["x", "", None, "z"]), ("a", ["x\x1fy", "", "1"]), ("b", None), ("b", ["", ""])]
    lines = spark.createDataFrame(rows, "g string, _values array<string>")
    found = [(r.g, r._values) for r in align.gathered(lines, "g").collect()]
    assert bag(found) == bag([("a", ["x", "", "", "z"]), ("a", ["x\x1fy", "", "1"]), ("b", None), ("b", ["", ""])])


def test_annual_statistics_shuffle_sums_and_not_measures(spark):
    m = AeModels(spark, tables("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(reports.fiscal_year_report(m.resolved, m.activity.select("org_code"), m.dim))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"Exchange hashpartitioning\(org_code.*\n.*Project \[org_code#\d+, period_date#\d+, .* AS attendances#", text)


def test_two_builds_are_compared_in_one_aggregate_by_month(spark):
    m = AeModels(spark, tables("sf0.001"))
    text = plan_text(revisions.compare_builds(m.stg_fetched_before("2026-12-01"), m.stg))
    assert len(re.findall(r"Exchange hashpartitioning\(org_code#\d+, period_date#\d+", text)) == 1
