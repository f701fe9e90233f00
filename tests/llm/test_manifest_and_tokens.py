"""Manifests against a tree built in plain Python, and token ids against a public encoder. All rows are made up."""

import base64
import os
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from periodmart.llm import queries
from periodmart.llm.byte_bpe import MERGE_WORDS, SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from periodmart.llm.merkle import build_manifest, folded, proof_digest, row_digest

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE)


def hexed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and for each of them its siblings on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            run = node - node % 8
            paths[i].append(("".join(nodes[run:node]), "".join(nodes[node + 1:run + 8])))
        nodes = [hexed(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [node // 8 for node in at]
    return nodes[0], paths


def plain_manifest(rows):
    """(leaf, subroot, root, siblings) of rows (tree, key, leaf), sorted."""
    trees = defaultdict(list)
    for tree, key, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2])):
        trees[tree].append(leaf)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: climb(trees[t]) for t in names}
    root, above = climb([tops[t][0] for t in names])
    return sorted((leaf, tops[t][0], root, hexed(*(x for level in path + up for x in level)))
                  for t, up in zip(names, above) for leaf, path in zip(trees[t], tops[t][1]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 8, None: 1}, {"": 65, "é": 513, "z": 64, None: 2},
                                   {f"t{i}": i for i in range(1, 12)}])
def test_manifest_equals_a_tree_in_plain_python(spark, sizes):
    rng = random.Random(3)
    rows = [(t, rng.choice([None, *range(n)]), hexed(str(rng.randrange(n)))) for t, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "lang string, key int, leaf string").withColumn("root", F.lit("clash"))
    found = build_manifest(table.repartition(3), "leaf", "lang", ["key"]).select(
        "leaf", "subroot", "root", proof_digest(F.col("path")), folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert sorted(tuple(r[:4]) for r in found) == plain_manifest(rows)
    assert all(r.again == r.root for r in found)


def test_rows_are_digested_field_by_field(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string")
    assert row.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == hexed("1:7-2:é")


def test_altered_documents_are_exposed(spark, tmp_path):
    rows = [(i, text, "web", "en", 3) for i, text in enumerate(["Abc", "abc", None, ""] * 20)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    import zlib
    found = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == 80
    for r in found:
        assert r.verified == (r.folded_root == r.root) == (not (zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.doc_id % 4 == 0))


def test_empty_tables(spark):
    assert build_manifest(spark.createDataFrame([], "lang string, key int, leaf string"), "leaf", "lang", ["key"]).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, RANKS), RANKS).count() == 0


@pytest.fixture(scope="module")
def reference():
    import tiktoken
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_strings():
    rng = random.Random(1)
    made = ["".join(rng.choice(" \n\tab'sé日1.,!　\x85 \x1c\0xyz the") for _ in range(rng.randrange(60))) for _ in range(500)]
    return made + ["", " ", "  ", "\n\n x", "it's we'LL 'sabc", "a" * 5000, "日本語のテキスト" * 200, "\r\n a\r\n", "<|endoftext|>",
                   "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5000))]


def test_ids_equal_those_of_a_public_encoder(spark, reference):
    texts = [*odd_strings(), None, "twice", "twice"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    found = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(text))
        assert bytes(r.decoded) == text.encode()


def test_every_token_of_the_vocabulary_is_reached_by_merging(reference):
    bpe = ByteBpe({reference.decode_single_token_bytes(i): i for i in range(reference.n_vocab)})
    tokens = [t for t in bpe.ranks if len(t) > 1]
    merged = bpe.query(MERGE_WORDS, "words", word=list(range(len(tokens))),
                       tokens=[t.decode("latin-1").translate(bpe.single) for t in tokens])
    assert {len(t) for t in merged["tokens"].to_pylist()} == {1}
