"""URL rules, WARC files, page texts and toxicity."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from periodmart.llm.html_text import extract_text, main_text
from periodmart.llm.queries import URL_GLOBS
from periodmart.llm.toxicity import fit_toxicity
from periodmart.llm.url_filter import GlobAutomaton, host_and_path, judge_urls
from periodmart.llm.warc import assemble_captures, read_records, write_warc


def test_globs_equal_regular_expressions():
    rng = random.Random(1)
    globs = ["", "*", "**", "a*b", "*a**b/*", "/**/"] + ["".join(rng.choices(["a", "b", "/", "*", "**", "é"], k=rng.randrange(1, 30)))
                                                        for _ in range(60)]
    texts = ["", "/", "é"] + ["".join(rng.choices("ab/é", k=rng.randrange(40))) for _ in range(300)]
    patterns = [re.compile("".join({0: re.escape(p), 1: "[^/]*"}.get(len(p) if p[0] == "*" else 0, ".*")
                                   for p in re.findall(r"\*+|[^*]", g)), re.S) for g in globs]
    found = GlobAutomaton(globs).matches(texts)
    for text, row in zip(texts, found, strict=True):
        assert [bool(p.fullmatch(text)) for p in patterns] == row.tolist(), text


def plain_rule(url, rules):
    host, path = host_and_path(url)
    fits = [r for r, _ in rules if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0]))
            and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


def test_the_longest_rule_wins(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = [None, "", "no scheme.com/", "http://com/", "http://Example.COM/en/x?y", "https://a.www.example.com/en/",
            "http://x.org/a.com/en/", "http://x.net/es/1#z", "http://x.net/es", "http://badexample.com/en/", "http://e.com",
            "http://spam-x.org/", "a://b://c.com/", "http://e.com?x.com/en/", "http://é.com/" + "ü" * 3000]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "id int, url string, rule string")
    found = {r.id: r for r in judge_urls(rows, rules, [("*.spam-**", "block")]).collect()}
    for i, url in enumerate(urls):
        assert found[i].rule == plain_rule(url, rules), url
        assert found[i].verdict == dict(rules).get(found[i].rule, "block" if "spam-" in (url or "") else "allow")
    assert (found[4].host, found[4].path) == ("example.com", "/en/x") and found[0].host == ""


def test_spam_hosts_are_blocked_with_any_path():
    # Hosts made up for the test.
    hosts = ["www.spam-a.org", "a-spam.net", "x.cheap-b.com", "best-pills.info", "best-casino.net", "viagra1.org", "payday-loan.biz"]
    urls = [f".{host}{path}" for host in hosts for path in ("", "/", "/slots", "/a/b/c.html")]
    assert GlobAutomaton([glob for glob, _ in URL_GLOBS]).matches(urls).any(axis=1).all()
    assert not GlobAutomaton([glob for glob, _ in URL_GLOBS]).matches([".news.org/casino", ".news.org/a/viagra/b"]).any()


def test_pages_survive_the_archive(spark, scratch_dir):
    long = "<p>é WARC/1.1\r\n\r\nWARC-Type: response</p>" * 60
    rows = [(1, "http://a.org/x?y=1#z", long), (2, "http://b.org", long), (3, None, long), (4, "http://c.org/", "short"),
            (5, "bad\r\nWARC-Type: fake", "short"), (6, "http://d.org/", None), (7, "http://e.org/a b", ""), (8, "x", long + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_warc(pages, f"{scratch_dir}/archive")
    records = read_records(spark, f"{scratch_dir}/archive")
    assert records.count() == 3 * len(rows)
    found = {int(r.metadata.fields["page-id"]): r for r in assemble_captures(records).collect()}
    for key, _, page in rows:
        response, payload = found[key].response, (page or "").encode()
        assert (response.payload_bytes, response.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert response.type == ("revisit" if key in (1, 2) else "response")
        assert response.refers_to == (found[3].response.record_id if key in (1, 2) else None)
        assert response.record_id.startswith(f"<urn:page:response:{key}:")
        assert bytes(response.payload) == (b"" if key in (1, 2) else payload)
        assert found[key].request.concurrent_to == found[key].capture_id
    assert found[5].response.uri == "bad WARC-Type: fake"


def test_pages_with_shared_or_no_ids_survive_the_archive(spark, scratch_dir):
    long = "<p>text</p>" * 200
    rows = [(None, "http://a.org/", "a"), (None, "http://b.org/", "b"), (None, "http://c.org/", long), (None, "http://d.org/", long),
            (7, "http://e.org/", "e"), (7, "http://f.org/", "f"), (7, "http://f.org/", "f"), (8, "http://g.org/", long * 2),
            (8, "http://h.org/", long * 2)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive")
    found = assemble_captures(read_records(spark, f"{scratch_dir}/archive")).collect()
    sizes = sorted((r.metadata.fields["page-id"], r.response.uri, r.request.uri, r.response.payload_bytes) for r in found)
    assert sizes == sorted(("" if key is None else str(key), url, url, len(page)) for key, url, page in rows)
    whole = {r.response.record_id: r.response.payload_digest for r in found if r.response.type == "response"}
    revisits = [r.response for r in found if r.response.type == "revisit"]
    assert len(revisits) == 2 and all(whole[r.refers_to] == r.payload_digest for r in revisits)


# Pages made up for the tests.
ARTICLE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var x = "</p><article>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu entry</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First  line,
goes <b>on</b> &eacute;.<br><p>Second one.<ul><li>Short<li>List</ul><form><input value=">"><button>Send</button></form>
<section id="comments"><p>I disagree, and at great length, with all of it.</p></section></article>
<aside>Read, also, this. And that.</aside><footer>&copy; 2020</footer></body></html>"""
UNMARKED = """<body><div id=menu><a href=1>One</a> <a href=2>Two</a></div><div class="story"><h2>Title</h2>
<p>Some long text, with commas, and full stops. It goes on for quite a while, as articles do.</p>
<p>More of it here, of much the same length, so that the paths can be told apart.</p></div>
<div><ul><li><a href=3>Next page</a></li><li><a href=4>Last page</a></li></ul></div></body>"""


def test_main_text():
    assert main_text(ARTICLE) == "A & B\nFirst line, goes on é.\nSecond one.\nShort\nList"
    assert main_text(UNMARKED).startswith("Title\nSome long text") and "page" not in main_text(UNMARKED)
    assert [main_text(p) for p in (None, "", "plain text", "<p", "<!-- x", "<a b='c>d</a>")][:5] == ["", "", "plain text", "", ""]


def test_a_story_beside_article_teasers():
    story = "".join(f"<p>Part {i} of the story, with commas, and full stops. It goes on for a while, as stories do.</p>" for i in range(8))
    teasers = "<article><h3><a href=1>Other</a></h3><p>A teaser, of one line.</p></article>" * 4
    for cards in (teasers, f"<div>{teasers}</div>"):
        lines = main_text(f"<html><body><div><h1>Title</h1>{story}</div>{cards}</body></html>").split("\n")
        assert lines[0] == "Title" and len(lines) == 9 and all(line.startswith("Part") for line in lines[1:])
    # Lists and tables far from the paragraphs belong to the article all the same.
    page = f"<body><main><header><h1>Title</h1></header><div>{story}<h2>More</h2><h3>List</h3><ul><li>One</ul><table><tr><td>2</table></div></main>"
    assert main_text(page).split("\n")[-4:] == ["More", "List", "One", "2"] and main_text(page).startswith("Title\nPart")


def test_extract_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", ARTICLE, 9), (2, None, None, 9)], "page_id long, url string, html string, n_chars int")
    rows = {r.page_id: r for r in extract_text(pages).collect()}
    assert rows[1].n_chars == len(rows[1].text) > 0 and tuple(rows[2]) == (2, None, "", 0)


def test_toxicity_on_held_out_documents(spark):
    # Insults are nonsense words made up for the test, some of them spelled with digits.
    rng = random.Random(3)
    neutral = ["".join(rng.choices("aeioulnrst", k=rng.randrange(3, 9))) for _ in range(400)]
    rows = []
    for i in range(1600):
        toxic = i % 5 == 0
        words = rng.choices(neutral, k=rng.randrange(20, 80))
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["grobnak", "Grobnaks!", "gr0bnak", "zukwort", "zukworten"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(9000, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in fit_toxicity(docs, labels).score(docs).collect()}
    held = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if i % 4 == 0]
    assert sum(held) / len(held) > 0.97
    assert scores[9000] == scores[9001] < 0.3 and all(0 <= s <= 1 for s in scores.values())


def test_one_class_of_labels_gives_its_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.toxicity for r in fit_toxicity(docs, none).score(docs).collect()} == {0.0}
    assert fit_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic"))).score(docs).count() == 2


@pytest.mark.parametrize("page, text", [
    ('<article><div class="entry-header"><h1>The title</h1></div><p>Body text, all of it.</p></article>', "The title"),
    ('<article><p>Body text, all of it.</p><p class="share-price">It rose to 5.</p></article>', "It rose to 5."),
    ('<article><p>Body text, all of it.</p><table class="widget-sales"><tr><td>Sold 7</td></tr></table></article>', "Sold 7"),
    ('<article><p>Body text, all of it, where <math><mi>x</mi></math> holds.</p></article>', "where x holds"),
    ('<div><p>Body text, all of it, for a while.</p><p><a href="/x">The whole report is here</a>.</p></div>', "The whole report is here."),
])
def test_names_and_links_alone_dont_drop_text(page, text):
    assert text in main_text(f"<html><body>{page}</body></html>")


@pytest.mark.parametrize("name", ["sidebar", "site-header", "ad", "share-buttons", "cookie-notice", "post related-posts", "nav2"])
def test_named_boilerplate_is_left_out(name):
    page = f'<body><div class="{name}"><p>Nothing of the article, at all.</p></div><article><p>Body text, all of it.</p></article></body>'
    assert main_text(page) == "Body text, all of it."
