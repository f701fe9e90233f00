"""Files that land during a session, and arrivals without readable lines. All rows are made up."""

import glob
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from periodmart.operators.discovery import extract_links
from periodmart.plans import dashboard, discovery
from periodmart.plans.checks import check_unique
from periodmart.plans.model import AeModels
from periodmart.sources.snapshots import written_once
from periodmart.sources.tables import file_lines
from periodmart.streaming import alerts, ingest
from periodmart.streaming.arrivals import FILES_SCHEMA, file_arrivals, write_batch_partition

HEADER = ["Period", "Org Code", "Parent Org", "Org name", "Number of A&E attendances Type 1"]
LINES_SCHEMA = "file_id long, row_no int, period string, org_code string, parent_org string, org_name string, fields array<string>"


def land(spark, folder, file_id, domain, rows, header=HEADER):
    """Add one file's record and lines to the tables in ``folder``."""
    record = [(file_id, domain, f"{file_id}.csv", "u", None, 10, header)]
    lines = [(file_id, n + 1, period, "R1", "X", "N", [value]) for n, (period, value) in enumerate(rows)]
    for name, data, schema in (("ae_raw_rows", lines, LINES_SCHEMA), ("ae_files", record, FILES_SCHEMA)):
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


STREAMS = {
    "rows": (ingest.start_raw_ingest, ingest.read_raw_table),
    "duplicates": (alerts.start_duplicate_alerts, alerts.current_duplicate_alerts),
    "coverage": (alerts.start_coverage_alerts, alerts.current_coverage),
}


def batch_answer(spark, folder, name):
    models = AeModels(spark, folder)
    if name == "rows":
        return models.loaded.count()
    if name == "duplicates":
        return check_unique(models.stg).count()
    return discovery.audit_monthly_coverage(models.files, models.lines).where("file_count > 0").count()


def stream_answer(spark, table, name):
    found = STREAMS[name][1](spark, table)
    return (found.where("file_count > 0") if name == "coverage" else found).count()


@pytest.mark.parametrize("name", STREAMS)
def test_streams_follow_files_that_land_later(spark, scratch_dir, name):
    folder, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "table")
    assert stream_answer(spark, table, name) == 0
    # The first arrivals have nothing to read: an empty file, a header alone, an unreadable month.
    land(spark, folder, 1, "007", [], header=None)
    land(spark, folder, 2, "007", [])
    land(spark, folder, 3, "007", [("P-MAY2020", "1")])
    arrivals = file_arrivals(spark, os.path.join(folder, "ae_files.parquet"), max_files_per_trigger=1)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    query = STREAMS[name][0](arrivals, partial(file_lines, spark, folder), table, os.path.join(scratch_dir, "checkpoint"),
                             available_now=False)
    try:
        query.processAllAvailable()
        assert stream_answer(spark, table, name) == batch_answer(spark, folder, name)
        for file_id in (4, 5):
            land(spark, folder, file_id, "007", [("P-MAY-2020", "1"), ("P-JUNE-2020", "2")])
            query.processAllAvailable()
            assert stream_answer(spark, table, name) == batch_answer(spark, folder, name)
    finally:
        query.stop()
    assert stream_answer(spark, table, name) > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached
    found = STREAMS[name][1](spark, table)
    assert "domain" not in found.columns or {r.domain for r in found.select("domain").collect()} == {"007"}


def test_derived_tables_are_written_again_only_when_files_change(spark, scratch_dir):
    folder, builds = os.path.join(scratch_dir, "in"), []

    def rows():
        def build():
            builds.append(1)
            return spark.read.parquet(folder)

        return written_once(spark, "copy", [folder], build).count()

    spark.range(3).write.parquet(folder)
    assert [rows(), rows(), len(builds)] == [3, 3, 1]
    spark.range(2).write.mode("append").parquet(folder)
    assert [rows(), rows(), len(builds)] == [5, 5, 2]
    spark.range(4).write.mode("overwrite").parquet(folder)
    assert [rows(), len(builds)] == [4, 3]


def test_a_malformed_link_keeps_its_text(spark):
    page = spark.createDataFrame([("a", "http://x.org/", '<a href="http://[bad/x.csv">1</a><a href="y.csv">2</a>')],
                                 "domain string, url string, html string")
    assert [r.url for r in extract_links(page).collect()] == ["http://[bad/x.csv", "http://x.org/y.csv"]


def test_pages_are_parsed_once(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, domain string, url string, status int, fetched_at timestamp, html string")
    files = spark.createDataFrame([], "domain string, file_name string")
    plan = discovery.discover_new_files(pages, files)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan


@pytest.mark.parametrize("cell, value", [("5", 5), (" -7 ", -7), ("5\n", None), ("5\r\n", None), ("\n5", None), ("*", None)])
def test_whole_numbers_have_no_line_ends(spark, cell, value):
    from pyspark.sql import functions as F

    from periodmart.functions.text import is_whole_number, whole_number

    row = spark.createDataFrame([(cell,)], "c string").select(whole_number(F.col("c")), is_whole_number(F.col("c"))).first()
    assert tuple(row) == (value, value is not None)


def test_sankey_filters_apply_to_the_latest_month(spark):
    import datetime as dt

    edges = spark.createDataFrame([(dt.date(2026, 5, 1), "A", "R", "x", "y", 3), (dt.date(2026, 5, 1), "B", "S", "x", "y", 4)],
                                  "period_date date, Org string, current_parent_org string, Source string, Target string, Value long")
    month = spark.createDataFrame([(dt.date(2026, 5, 1),)], "period_date date")
    total = lambda **filters: [r.sum_value for r in dashboard.sankey(edges, 10, **filters).collect()]
    assert total() == total(start="2026-05-01") == total(selected=month) == [7]
    assert total(start="2026-01-01", end="2026-05-01") == total(selected=month.limit(0)) == []
    assert total(members={"Org": ["A"]}, end="2026-05-02") == [3]


def test_a_batch_writes_one_file_for_each_small_collection(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 8).select(F.concat(F.lit("d"), F.col("id") % 5).alias("domain"), "id")
    write_batch_partition(rows, os.path.join(scratch_dir, "table"), 0, ("domain",))
    assert len(glob.glob(os.path.join(scratch_dir, "table", "*", "*", "*.parquet"))) == 5
