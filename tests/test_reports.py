"""Parameters and edge cases of reports that compare or combine other results. All rows are made up unless read from a table."""

import datetime as dt

from pyspark.sql import functions as F

from periodmart.plans import dashboard, discovery, reports
from periodmart.plans.model import AeModels
from periodmart.streaming.arrivals import FILES_SCHEMA
from tests.conftest import tables
from tests.test_late_files import LINES_SCHEMA

SITE = "https://stats.example/ae-waiting-times-and-activity/"
YEAR = "ae-attendances-and-emergency-admissions-{}-{}/"


def test_only_equal_fractions_share_a_rank(spark):
    month = dt.date(2026, 5, 1)
    big = 3_000_000_000
    shares = {"A": (big, 1), "B": (big - 1, 1), "C": (2 * big, 2), "D": (10, 0), "E": (0, 0), "F": (7, None), "G": (4, 4)}
    rows = [(o, month, a, b, None if not a or b is None else 100.0 * (a - b) / a) for o, (a, b) in shares.items()]
    performance = spark.createDataFrame(rows, "org_code string, period_date date, attendances long, over_4hrs long, pct_within_4hrs double")
    dim = performance.select("org_code", F.lit("R").alias("current_parent_org"))
    table = reports.trust_league_table(performance, dim, dim.select("org_code", F.col("org_code").alias("Org")))
    assert {r.org_code: r.region_rank for r in table.collect()} == {"D": 1, "A": 2, "C": 2, "B": 4, "G": 5, "E": None, "F": None}


def test_the_fetch_run_lists_every_chosen_year(spark):
    index = "".join(f'<a href="{YEAR.format(y, y % 100 + 1)}">y</a>' for y in (2024, 2025))
    held = SITE + YEAR.format(2025, 26)
    pages = [(1, "a", SITE, 200, index), (2, "a", held, 200, '<a href="x.csv">1</a><a href="b.CSV">2</a><a href="b.CSV">2</a><a href="a.csv">3</a>'),
             (3, "a", SITE + YEAR.format(2024, 25), 404, '<a href="lost.csv">1</a>'), (4, "b", SITE.replace("stats", "other"), 200, index)]
    pages = spark.createDataFrame([(*p, dt.datetime(2026, 1, 1)) for p in pages],
                                  "page_id long, domain string, url string, status int, html string, fetched_at timestamp")
    files = spark.createDataFrame([(i, "a", n, "u", None, 1, ["Period"]) for i, n in enumerate(["x.csv", "y.csv", "z.csv", "bad.csv"])],
                                  FILES_SCHEMA)
    lines = spark.createDataFrame([(i, 1, p, None, None, None, []) for i, p in enumerate(["P-MAY-2025", "P-May-2025", "P-MARCH-2026", "P"])],
                                  LINES_SCHEMA)

    def run(**years):
        return {(r.domain, r.fiscal_year): r for r in discovery.acquisition_run(pages, files, lines, **years).collect()}

    latest = run()
    assert set(latest) == {("a", 2025), ("b", 2025)}
    row = latest["a", 2025]
    assert row.files_to_fetch == [held + "a.csv", held + "b.CSV"] and row.duplicate_months == ["May 2025"]
    assert row.missing_months[:2] == ["April 2025", "June 2025"] and len(row.missing_months) == 10
    assert latest["b", 2025].files_to_fetch == [] and len(latest["b", 2025].missing_months) == 12
    wide = run(from_year=2023, to_year=2025)
    assert {y for d, y in wide if d == "a"} == {2023, 2024, 2025}
    assert wide["a", 2024].files_to_fetch == wide["a", 2023].files_to_fetch == [] and len(wide["a", 2023].missing_months) == 12
    assert run(from_year=2025, to_year=2024) == {}


def test_every_part_of_a_selection_counts(spark):
    m = AeModels(spark, tables("sf0.001"))
    show = lambda **chosen: dashboard.charts_for_selection(m.dataset, m.attendance_edges, m.admission_edges, **chosen)
    charts = lambda df: {r.chart: r["count"] for r in df.groupBy("chart").count().collect()}
    latest = str(m.stg.agg(F.max("period_date")).first()[0])
    without_latest = charts(show(end=latest))
    assert set(without_latest) == {"admissions_over_time", "wait_percentages"} and without_latest["wait_percentages"] == 2
    everything = charts(show(clicked=[]))
    assert 3 * everything["wait_percentages"] == 2 * everything["admissions_over_time"]
    assert charts(show(clicked=["2024-05-01"])) == {"admissions_over_time": everything["admissions_over_time"], "wait_percentages": 2}
    org = m.dataset.where(F.col("period_date") == latest).select("Org").first().Org
    chosen = show(trusts=[org], start=latest).where("series = 'ae_admissions'").collect()
    own = m.dataset.where((F.col("Org") == org) & (F.col("period_date") == latest)).agg(F.sum("total_emergency_admissions")).first()[0]
    assert [r.value for r in chosen] == [own]
