"""Discovery jobs on the shipped crawl equal a plain-Python walk of the same pages."""

import re
from collections import defaultdict

import pytest

from periodmart.functions.html_links import page_anchors
from periodmart.plans import jobs
from periodmart.plans.ae_schema import FIRST_CSV_YEAR, INDEX_PAGE_SUFFIX, YEAR_PAGE_PATTERN
from tests.compare import bag
from tests.conftest import tables


def brute(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pub_pages.parquet").collect()
    held = {(r["domain"], r["file_name"]) for r in spark.read.parquet(f"{data_dir}/ae_files.parquet").collect()}
    latest = {}
    for p in pages:
        key = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p)
    links = []
    for _, p in latest.values():
        if p["status"] == 200:
            links += [(p["domain"], p["url"], pos, href, url) for pos, href, url in page_anchors(p["url"], p["html"])]
    years = {}
    for domain, page, pos, href, url in links:
        m = re.search(YEAR_PAGE_PATTERN, href)
        if page.endswith(INDEX_PAGE_SUFFIX) and m:
            k = (domain, page, int(m.group(1)))
            if k not in years or pos > years[k][0]:
                years[k] = (pos, url)
    latest_year = defaultdict(int)
    for domain, page, y in years:
        latest_year[page] = max(latest_year[page], y)
    chosen = {(d, url): y for (d, page, y), (_, url) in years.items() if FIRST_CSV_YEAR <= y <= latest_year[page]}
    selected = [(d, page, y, url) for (d, page, y), (_, url) in years.items() if FIRST_CSV_YEAR <= y <= latest_year[page]]
    file_links = [l for l in links if not l[1].endswith(INDEX_PAGE_SUFFIX) and l[3].lower().endswith(".csv")]
    fresh = [l + (l[4].rsplit("/", 1)[-1],) for l in file_links if (l[0], l[4].rsplit("/", 1)[-1]) not in held]
    discovered = {}
    for domain, page, pos, href, url, name in fresh:
        if (domain, page) in chosen:
            y = chosen[(domain, page)]
            k = (domain, url)
            discovered[k] = (domain, min(y, discovered.get(k, (0, 10**9))[1]), url, name)
    return {
        "extract_links": links,
        "year_pages": [(d, p, y, u) for (d, p, y), (_, u) in years.items()],
        "select_year_range": selected,
        "file_links": file_links,
        "new_files": fresh,
        "discover_new_files": list(discovered.values()),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_discovery_matches_plain_python(spark, scale):
    data_dir = tables(scale)
    expected = brute(spark, data_dir)
    for name, rows in expected.items():
        got = getattr(jobs, name)(spark, data_dir).collect()
        assert bag(got) == bag(rows), name
    assert expected["discover_new_files"], "the crawl should link files that are not held"
