"""Link extraction, year pages, CSV links, new files and the coverage audit on made-up pages."""

import datetime as dt

from periodmart.functions.html_links import page_anchors
from periodmart.operators import discovery as ops
from periodmart.plans import discovery

BASE = "https://stats.example/statistics/coll/"
INDEX = BASE + "ae-waiting-times-and-activity/"
Y19 = BASE + "ae-attendances-and-emergency-admissions-2019-20/"
Y20 = BASE + "ae-attendances-and-emergency-admissions-2020-21/"

# Made-up page bodies for the test.
INDEX_HTML = """<html><body>
<a href="/archive/ae-attendances-and-emergency-admissions-2019-20/">archive</a>
<!-- <a href="ae-attendances-and-emergency-admissions-2030-31/">hidden</a> -->
<A HREF="../ae-attendances-and-emergency-admissions-2019-20/">2019-20</A>
<a href="../ae-attendances-and-emergency-admissions-2020-21/">2020-21</a>
<a href="../ae-attendances-and-emergency-admissions-2016-17/">2016-17</a>
<a name="no-href">anchor</a>
</body></html>"""
Y19_HTML = """<p><a href="/files/Jan-2020.CSV">a</a> <a href='../../files/Feb-2020.csv'>b</a>
<a href="/files/Mar-2020.csv?x=1">c</a> <a href="/files/Apr-2019.xls">d</a>
<script>var s = '<a href="/files/script.csv">';</script>
<a href="/files/q.csv?a=1&amp;b=2.csv">e</a> <a href="/files/held.csv">f</a></p>"""
Y20_OLD = '<a href="/files/old-version.csv">x</a>'
Y20_404 = "<h1>Not found</h1>"


def pages(spark):
    t = dt.datetime(2027, 1, 6, 12, 0)
    rows = [(1, "coll", INDEX, 200, t, INDEX_HTML), (2, "coll", Y19, 200, t, Y19_HTML),
            (3, "coll", Y20, 200, t, Y20_OLD), (4, "coll", Y20, 404, t + dt.timedelta(hours=1), Y20_404)]
    return spark.createDataFrame(rows, "page_id long, domain string, url string, status int, fetched_at timestamp, "
                                       "html string")


def held(spark):
    return spark.createDataFrame([(1, "coll", "held.csv"), (2, "coll", "Jan-2020.csv"), (3, "other", "Feb-2020.csv")],
                                 "file_id long, domain string, file_name string")


def test_page_anchors_helper():
    got = page_anchors(BASE + "y/", Y19_HTML)
    hrefs = [h for _, h, _ in got]
    assert hrefs == ["/files/Jan-2020.CSV", "../../files/Feb-2020.csv", "/files/Mar-2020.csv?x=1",
                     "/files/Apr-2019.xls", "/files/q.csv?a=1&b=2.csv", "/files/held.csv"]
    assert got[1][2] == "https://stats.example/statistics/files/Feb-2020.csv"
    assert [p for p, _, _ in got] == [1, 2, 3, 4, 5, 6]


def test_latest_successful_fetch_only(spark):
    links = discovery.links(pages(spark))
    assert {r["page_url"] for r in links.collect()} == {INDEX, Y19}


def test_year_pages_last_link_wins(spark):
    years = {r["fiscal_year"]: r["url"] for r in discovery.year_pages(discovery.links(pages(spark))).collect()}
    assert years == {2019: Y19, 2020: Y20, 2016: BASE + "ae-attendances-and-emergency-admissions-2016-17/"}
    chosen = discovery.selected_year_pages(discovery.links(pages(spark)))
    assert sorted(r["fiscal_year"] for r in chosen.collect()) == [2019, 2020]
    latest_only = discovery.selected_year_pages(discovery.links(pages(spark)), all_years=False)
    assert [r["fiscal_year"] for r in latest_only.collect()] == [2020]
    ranged = discovery.selected_year_pages(discovery.links(pages(spark)), from_year=2016, to_year=2019,
                                           all_years=False)
    assert sorted(r["fiscal_year"] for r in ranged.collect()) == [2016, 2019]


def test_file_links_suffix_any_case(spark):
    links = discovery.file_links(discovery.links(pages(spark)))
    assert sorted(r["href"] for r in links.collect()) == sorted(
        ["/files/Jan-2020.CSV", "../../files/Feb-2020.csv", "/files/q.csv?a=1&b=2.csv", "/files/held.csv"])


def test_new_files_compare_names_exactly(spark):
    fresh = ops.new_files(discovery.file_links(discovery.links(pages(spark))), held(spark))
    assert sorted(r["file_name"] for r in fresh.collect()) == ["Feb-2020.csv", "Jan-2020.CSV", "q.csv?a=1&b=2.csv"]
    found = discovery.discover_new_files(pages(spark), held(spark)).collect()
    assert {(r["fiscal_year"], r["file_name"]) for r in found} == {
        (2019, "Feb-2020.csv"), (2019, "Jan-2020.CSV"), (2019, "q.csv?a=1&b=2.csv")}


def test_coverage_missing_ok_duplicate_and_unreadable(spark):
    files = spark.createDataFrame(
        [(1, "coll", "a.csv"), (2, "coll", "b.csv"), (3, "coll", "c.csv"), (4, "coll", "empty.csv"),
         (5, "coll", "bad.csv"), (6, "coll", "sept.csv")], "file_id long, domain string, file_name string")
    lines = spark.createDataFrame(
        [(1, 1, "E-MAY-2020"), (2, 1, "E-May-2020"), (3, 1, "E-JUNE-2020"), (5, 1, "E-MAY2020"),
         (6, 1, "E-SEPT-2020"), (1, 2, "E-JUNE-2020")], "file_id long, row_no int, period string")
    report = discovery.audit_monthly_coverage(files, lines, 2020, 2020)
    status = {(r["month"], r["year"]): (r["status"], list(r["files"])) for r in report.collect()}
    assert len(status) == 12
    assert status[("May", 2020)] == ("duplicate", ["a.csv", "b.csv"])
    assert status[("June", 2020)] == ("ok", ["c.csv"])
    assert status[("September", 2020)] == ("missing", [])
    assert status[("March", 2021)] == ("missing", [])
    unreadable = sorted(r["file_name"] for r in discovery.unreadable_files(files, lines).collect())
    assert unreadable == ["bad.csv", "empty.csv"]
    groups = {(r["month"], r["year"]): r["file_count"] for r in ops.files_by_month(ops.file_periods(files, lines)).collect()}
    assert groups[(None, None)] == 2 and groups[("Sept", 2020)] == 1
