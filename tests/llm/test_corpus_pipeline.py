"""Stages of the corpus pipeline."""

import random
from collections import Counter

from corpus_pipeline import keep_one_of_each_group, rows_kept
from periodmart.llm.quality import judge_quality
from tests.llm.conftest import prose


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(13)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    rows = [(1, a), (2, f"{a} end"), (2, b), (3, c), (3, c), (3, c), (None, d), (None, f"{d} end"), (9, d), (None, e), (None, e),
            (5, None), (5, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = Counter((r.doc_id, (r.text or "").removesuffix(" end")) for r in keep_one_of_each_group(spark, docs, "").collect())
    assert found == Counter([(1, a), (2, b), (3, c), (9, d), (None, e), (5, ""), (5, ""), (None, "")])


def test_columns_of_the_documents_stay_as_they_are(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "own", 7, 8)], "doc_id long, text string, kept string, row_number int, ratio int")
    found = [rows_kept(docs, lambda rows: judge_quality(rows).where("kept")), keep_one_of_each_group(spark, docs, "")]
    assert [tuple(r) for df in found for r in df.collect()] == [(1, text, "own", 7, 8)] * 2
