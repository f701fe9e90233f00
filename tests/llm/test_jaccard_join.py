import random

import numpy as np
import pytest

from periodmart.llm import jaccard_join
from periodmart.llm.components import connected_components
from periodmart.llm.jaccard_join import (exact_edges, forest, link_documents, parity_sketch, shingles, signatures)


def brute_force(rows):
    """Number of shingles and smallest linked id of each document, by comparing all pairs."""
    sets = []
    for _, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = lowered.split()
        runs = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.append(runs)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if (sets[a] and sets[b] and None not in (rows[a][0], rows[b][0])
                    and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common)):
                root[find(a)] = find(b)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[find(i)] = min(key, least.get(find(i), key))
    return sorted((str(key), len(sets[i]), None if key is None else least[find(i)]) for i, (key, _) in enumerate(rows))


def test_equals_comparing_all_pairs(odd_docs, odd_texts):
    found = link_documents(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == brute_force(odd_texts)


def test_large_families_are_cut_into_blocks(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", 7)
    monkeypatch.setattr(jaccard_join, "BUCKET_ENTRIES", 300)
    found = link_documents(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == brute_force(odd_texts)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("texts", [["only one text here of six"], ["one two three four five six", "a quite different text altogether here"]])
def test_unrelated_documents_link_with_nothing(spark, texts):
    found = link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(len(texts))}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 7, 8, 11, 16, 30, 75, 300, 2000])
def test_linked_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(150):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        drop, add = rng.integers(0, size // 3 + 2, 2)
        b = np.union1d(rng.permutation(a)[drop:], rng.integers(0, 2**64, add, np.uint64))
        common = len(np.intersect1d(a, b))
        if common and 100 * common >= 75 * (len(a) + len(b) - common):
            assert len(np.intersect1d(signatures(a), signatures(b)))


def test_sketches_bound_the_difference():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 200):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        b = np.union1d(a[: size // 2], rng.integers(0, 2**64, size // 3, np.uint64))
        width = min(len(parity_sketch(a)), len(parity_sketch(b)))
        x, y = (np.bitwise_xor.reduce(parity_sketch(s).reshape(-1, width), axis=0) for s in (a, b))
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_exact_edges_skip_rows_of_another_text():
    text = "one two three four five six seven eight"
    name = jaccard_join.class_of(shingles(text))
    rows = [{"class": name, "text": text}, {"class": name + 1, "text": text}]
    assert list(exact_edges(rows)) == []


def test_forest_connects_without_all_pairs():
    edges = list(forest(100, lambda i, others: others % 2 == i % 2))
    assert len(edges) == 98


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)] + [(7, None)]
    root = {n: n for e in edges for n in e if n is not None}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        if b is not None:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: find(n) for n in {n for a, b in edges if b is not None and a != b for n in (a, b)}}
