"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from periodmart.llm import search as module
from periodmart.llm.search import search
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def score_all(docs, items, k):
    """(item, rank, id, score) by comparing every item with every document."""
    counts = [(key, Counter(plain_terms(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, words = len(counts), sum(c.total() for _, c in counts)
    df, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in plain_terms(text))
            if score > 0:
                scored.append((-score, key is not None, key or 0))
        out += [(item, rank, key if known else None, -score) for rank, (score, known, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_tables():
    rng = random.Random(9)
    docs = [(i, prose(rng, rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "... !"), (1003, "ÄRGER ärger Ärger x1-y2_z3"), (7, docs[3][1]), (7, docs[3][1])]
    docs += [(None, "river1 no id"), (1004, "river1 " * 3000), (1005, prose(rng, 20_000))]
    items = [(i, prose(rng, 12)) for i in range(15)]
    items += [(20, None), (21, ""), (22, "river1 River1 RIVER1"), (23, "Ärger z3"), (24, "unheard"), (25, docs[50][1])]
    return docs, items


@pytest.mark.parametrize("k", [3, 20])
def test_equals_scoring_every_document(spark, k, monkeypatch):
    monkeypatch.setattr(module, "QUERY_WORDS", 60)
    docs, items = made_tables()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(4)
    found = search(table, spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == score_all(docs, items, k)


def test_few_documents_are_scored_in_full():
    rng = random.Random(2)
    texts = [prose(rng, 60) for _ in range(600)]
    queries = module.Queries([(0, texts[5]), (1, texts[9][:80])])
    counts = [Counter(module.terms(t)) for t in texts]
    held = Counter(queries.vocabulary[t] for c in counts for t in c if t in queries.vocabulary)
    queries.weigh(len(texts), sum(c.total() for c in counts), held)
    reached = 0
    for block, width, slices in module.slice_blocks(counts):
        import numpy as np
        bounds = queries.bounds(np.array([counts[d].total() for d in block]), width, slices)
        exact = np.array([queries.scores(texts[d]) for d in block]).T
        assert (bounds >= exact).all()
        reached += (bounds[0] >= queries.scores(texts[5])[0] / 2).sum()
    assert 1 <= reached < 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
