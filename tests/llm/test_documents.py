"""Sharding, packing, licences, quality rules and benchmark leaks."""

import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from periodmart.llm import decontaminate, queries
from periodmart.llm.decontaminate import find_leaks
from periodmart.llm.licenses import NOTICES, PHRASES, Notice, key_start, rarity, read_notices, scan_licenses, words_of
from periodmart.llm.packing import pack_pieces, tokenize_pieces
from periodmart.llm.quality import fit_bands, judge_quality, repeated_words
from periodmart.llm.sharding import ring_segments, shard_rows

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_shards_are_even_and_slots_have_no_gaps(odd_docs):
    rows = shard_rows(odd_docs, "doc_id", 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == odd_docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_key_may_hold_most_rows(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, id, 5) as key").repartition(6)
    assert {r["count"] for r in shard_rows(rows, "key", 8).groupBy("shard").count().collect()} == {125}


def test_no_rows_no_shards(spark):
    assert shard_rows(spark.createDataFrame([], "key long"), "key", 8).count() == 0


def moved(headroom):
    """Share of rows whose shard changes when a ninth one is added."""
    rng = random.Random(2)
    counts = Counter(rng.randrange(1 << 14) for _ in range(50_000))
    homes = [{(cell, rank): shard for cell, first, end, shard, _ in ring_segments(counts, shards, 128, headroom)
              for rank in range(first, end)} for shards in (8, 9)]
    assert len(homes[0]) == len(homes[1]) == 50_000
    return sum(homes[0][k] != homes[1][k] for k in homes[0]) / 50_000


def test_a_new_shard_moves_few_rows():
    assert moved(0.25) < 0.2 and moved(0.0) < 0.35


def test_pieces_are_the_tokenizers_ids(odd_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    pieces = tokenize_pieces(odd_docs, TOKENIZER, 50, 1).collect()
    found, expected = Counter(), Counter()
    for r in pieces:
        found[r.doc_id, r.piece, r.start, r.length, bytes(r.ids)] += 1
    for r in odd_docs.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        for n, i in enumerate(range(0, len(ids), 50)):
            part = np.array(ids[i:i + 50], "<u4")
            expected[r.doc_id, n, i, len(part), part.tobytes()] += 1
    assert found == expected


def test_packing_has_no_gaps_and_little_waste(spark):
    rng = random.Random(4)
    sizes = [(i, min(1000, int(rng.paretovariate(1.1) * 30))) for i in range(5000)]
    rows = pack_pieces(spark.createDataFrame(sizes, "id long, length long"), 1000, 2).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted((r.id, r.length) for r in rows) == sizes
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1000
    assert len(sequences) <= 1.03 * sum(n for _, n in sizes) / 1000 + 1


def plain_licenses(text):
    words = words_of(text or "")
    places = [(i, p.label) for p in PHRASES for i in range(len(words))
              if words[i:i + len(p.text.split())] == p.text.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_phrases_equal_a_plain_search(spark):
    rng = random.Random(6)
    words = ["MIT", "mit", "License", "license,", "Apache", "general", "Public", "public", "x", "é", "\n", "-", "K"]
    texts = [None, "", "mit license", "The MIT License (MIT License)", "GNU General Public\nLicense v3", "mitlicense",
             "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0."]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, labels string")
    found = {r.id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == \
            plain_licenses(text), text
        assert 0 <= found[i].score <= 1
    assert found[6].labels == "apache,apache-2.0" and found[7].labels == "cc-by-nc-4.0"
    assert re.fullmatch(r"gpl,gpl-3.0|gpl", found[4].labels)


def plain_notices(text, notices):
    """The best score of each label, trying every notice at every place."""
    words, idf, best = words_of(text or ""), rarity([*PHRASES, *notices]), {}
    for notice in notices:
        expected, key, at = words_of(notice.text), words_of(notice.key or notice.text), key_start(notice)
        for start in range(-len(expected), len(words)):
            if start + at >= 0 and words[start + at:start + at + len(key)] == key:
                same = sum(idf[w] for i, w in enumerate(expected) if 0 <= start + i < len(words) and words[start + i] == w)
                best[notice.label] = max(best.get(notice.label, 0), same / sum(idf[w] for w in expected))
    return best


def test_notices_equal_a_plain_search(spark):
    # Notices and texts made up of few words, so that rare words often meet without a whole key phrase.
    rng = random.Random(15)
    vocabulary = [f"v{i}" for i in range(12)]
    made = []
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(3, 9))
        at = rng.randrange(len(words) - 2)
        made.append((f"made-{i % 30}", " ".join(words), rng.choice([None, " ".join(words[at:at + rng.randrange(1, 4)])])))
    notices = (*NOTICES, *read_notices(spark.createDataFrame(
        [*made, (None, "no label", None), ("no text", None, None), ("no words", "--", None)], "label string, text string, key string")))
    assert len(notices) == len(NOTICES) + len(made) and isinstance(notices[-1], Notice)
    texts = [None, "", "v1", *(" ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(120))]
    texts += [" ".join(n.text.split()[k:]) for n in NOTICES for k in (0, 1, 3)] + ["x " * 50_000 + NOTICES[0].text]
    docs = spark.createDataFrame(list(enumerate(texts)), "_words int, text string")
    found = {r["_words"]: r for r in scan_licenses(docs, notices=notices).collect()}
    for i, text in enumerate(texts):
        best, base = plain_notices(text, notices), plain_licenses(text)
        labels = {label for label, score in best.items() if score >= 0.6} | set(filter(None, base[-1].split(",")))
        assert found[i].labels == ",".join(sorted(labels)), text
        assert found[i].score == pytest.approx(1.0 if base[1] else max(best.values(), default=0.0))


def test_license_scan_of_no_rows_or_without_notices(spark):
    docs = spark.createDataFrame([(1, "The MIT License")], "id int, text string")
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs, notices=()).first().labels == "mit"


def plain_repeats(words):
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)})


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(8)
    for _ in range(500):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(25))]
        assert repeated_words(words) == plain_repeats(words)


def test_quality_keeps_prose_and_rejects_junk(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(2000)]
    good = " ".join(rng.choices(vocabulary, k=900))
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(9)) for _ in range(300))
    lines = "\n".join(f"{i} same old line again" for i in range(500))
    rows = [(1, good), (2, lines), (3, None), (4, "too short"), (5, "a#b  é*\n\nx\nx\n \n"), (6, "buy now " * 500), (7, noise)]
    found = {r.id: r for r in judge_quality(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4, 6)] == [True, False, False, False, False]
    assert not found[2].base_failed or found[2].n_repeat_words > 0
    assert tuple(found[5])[2:7] == (4, 7, 2, 1, 0)


def test_long_texts_with_junk_passages_are_rejected(spark):
    # Prose and junk made up for the test.
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(2000)]
    prose = " ".join(rng.choices(vocabulary, k=9000))[:40_000]
    rows = [("clean", prose), ("short junk tail", f"{prose[:4096]}{'-' * 150}")]
    for size in (10_000, 16_000):
        for name, junk in (("word", "buy " * 4000), ("base64", base64.b64encode(rng.randbytes(12_000)).decode())):
            for at in (0, 9000, 40_000 - size):
                rows.append((f"{name} {size} {at}", f"{prose[:at]} {junk[:size]} {prose[at + size:]}"))
    found = judge_quality(spark.createDataFrame(rows, "id string, text string")).where("kept").collect()
    assert {r.id for r in found} == {"clean", "short junk tail"}


@pytest.mark.parametrize("block_words", [10, 10_000])
def test_leaks_exact_edited_and_none(spark, monkeypatch, block_words):
    rng = random.Random(10)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(6)] + [(6, None), (7, "tiny")]
    clean = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(40)]
    edited = items[2][1].split()
    for at in (5, 13, 22, 31):
        edited[at] = "changed"
    del edited[17]
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(100, f"{clean[0]} {items[1][1].upper()}! {clean[1]}"), (101, f"{clean[2]} {' '.join(edited)}"),
             (102, items[0][1]), (102, items[0][1]), (None, items[3][1]), (103, None), (104, "")]
    monkeypatch.setattr(decontaminate.benchmark_blocks, "__defaults__", (block_words,))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(100, 1): 1, (101, 2): 1, (102, 0): 2, (None, 3): 1}
    exact = next(r for r in found if r.doc_id == 100)
    assert (exact.score, exact.first_word <= 400, exact.end_word) == (1.0, True, 440)


def test_widely_copied_parts_still_lead_to_leaks(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    first, second = rng.choices(vocabulary, k=40), rng.choices(vocabulary, k=40)
    # Thirty documents hold the same edit of the first item; sixty quote under half of the second, and one copies it.
    edited = " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(first))
    copied = " ".join(word if i < 18 or i % 4 else "changed" for i, word in enumerate(second))
    texts = [edited] * 30 + [" ".join(second[:18])] * 60 + [copied]
    rows = [(i, f"{' '.join(rng.choices(vocabulary, k=50))} {text}") for i, text in enumerate(texts)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {*((i, 1) for i in range(30)), (90, 2)}


def edited_copy(rng: random.Random, words: list[str], share: float, vocabulary: list[str]) -> list[str]:
    """Words replaced, removed or put in between at random, as made-up paraphrases."""
    out = []
    for word in words:
        edit = rng.choice(["replace", "replace", "remove", "insert"]) if rng.random() < share else "keep"
        out += {"keep": [word], "replace": [rng.choice(vocabulary)], "remove": [],
                "insert": [word, rng.choice(vocabulary)]}[edit]
    return out


def test_edited_copies_are_found_as_by_aligning_every_pair(spark):
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(60)]  # few words, so that seeds are shared by chance as well
    items = [rng.choices(vocabulary, k=rng.randrange(12, 60)) for _ in range(12)]
    docs = [rng.choices(vocabulary, k=40) + edited_copy(rng, item, share, vocabulary) + rng.choices(vocabulary, k=40)
            for share in (0.0, 0.1, 0.2, 0.3) for item in items for _ in range(3)]
    # Every fourth word changed: no four words in a row are left.
    docs += [["changed" if i % 4 == 3 else w for i, w in enumerate(item)] for item in items]
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()}
    number = {w: i for i, w in enumerate([*vocabulary, "changed"])}
    coded = [np.array([number[w] for w in words]) for words in docs]
    expected = {(d, i): score for i, item in enumerate(items) for d, words in enumerate(coded)
                if (score := decontaminate.align(np.array([number[w] for w in item]), words)[0]) >= 0.5}
    assert found.keys() <= expected.keys()
    assert len(found) >= 0.97 * len(expected) and all(found[k] <= expected[k] for k in found)
    changed = {(len(docs) - len(items) + i, i) for i in range(len(items))}
    assert changed & expected.keys() == changed & found.keys() != set()


def test_rarest_seeds_suffice_for_replaced_words():
    rng = random.Random(14)
    item = [f"w{i}" for i in range(40)]
    for _ in range(200):
        block = decontaminate.BenchmarkBlock([(1, " ".join(item))])
        block.keep_rarest(np.array([rng.randrange(100) for _ in block.keys]), 0.5)
        changed = set(rng.sample(range(40), 10))  # the most that the threshold allows
        assert len(block.keys) == 31
        assert len(block.scan(" ".join("x" if i in changed else w for i, w in enumerate(item)))[2])


def test_no_benchmark_no_leaks(spark, odd_docs):
    assert find_leaks(odd_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_limits_learned_from_labels_reject_other_junk(spark):
    """Documents and labels of the test tables: limits from three quarters of the labels, judged on the rest."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels")
    bands = fit_bands(docs, labels.where(~queries.held_out()))
    judged = judge_quality(docs.select("doc_id", "text"), bands=bands).join(labels.where(queries.held_out()), "doc_id")
    kept = {q: [r.kept for r in judged.where(f"not base_failed and quality = {q}").collect()] for q in (0, 1)}
    assert sum(kept[0]) < len(kept[0]) / 2 and sum(kept[1]) >= 0.98 * len(kept[1])


def test_without_labels_the_general_limits_hold(spark):
    from periodmart.llm.quality import RATIO_BANDS
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_bands(spark.createDataFrame([(1, "a")], "doc_id long, text string"), labels) == RATIO_BANDS


def test_limits_count_all_labels(spark):
    """Made-up texts: of 40,000 good documents only 25 are long, just enough for a limit of their own."""
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.expr("repeat('ab', if(id % 1600 = 0, 5000, 10))").alias("text"))
    limits = {start: most for start, _, most in fit_bands(docs, docs.select("doc_id", F.lit(1).alias("quality")))}
    assert limits[8192] > 100


def test_packing_ignores_the_order_of_rows(spark):
    rng = random.Random(8)
    rows = [(i, rng.randrange(1, 90)) for i in range(400)]
    packed = []
    for _ in range(2):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "doc_id long, length long").coalesce(1)
        packed.append({r.doc_id: (r.sequence_id, r.offset) for r in pack_pieces(table, 100).collect()})
    assert packed[0] == packed[1]
