"""Ranked lexical search without postings, on bit-sliced Bloom signatures.

The terms of each document go into a Bloom filter, once for each level that their number of
occurrences reaches. A block of documents of like size holds its filters as slices: a row
for each bit, a column for each document. Where all slices of a term are set, a document
may have it, and the levels bound how often. These bitmaps, weighted by term and summed,
give each document an upper bound for its score.

The documents with the highest bounds are scored exactly first, which shows what score a
place among the best takes. Every document whose bound reaches that is scored as well, so
the result equals that of scoring them all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.batches import map_batches, stream_batches
from periodmart.llm.numbering import stored

# Letters and digits of ASCII in lower case, and all other bytes but those of ASCII, which part terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# A document holds a term at each level up to its number of occurrences.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 25, 50])
BITS, HASHES = 12, 4
BLOCK_DOCS = 256
BLOCK_CELLS = 1 << 26
QUERY_WORDS = 50_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def places(hashes: np.ndarray, levels: np.ndarray, width: int) -> np.ndarray:
    """Slices of each term at its level, ``HASHES`` in a row."""
    first = (hashes + levels.astype(np.uint64)) * MIX
    first ^= first >> np.uint64(31)
    step = (first * MIX) >> np.uint64(17) | np.uint64(1)
    return ((first[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(width)).astype(np.int64)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def slice_blocks(counts: list[Counter]) -> Iterator[tuple[np.ndarray, int, bytes]]:
    """Blocks of documents with like numbers of terms: their numbers, the slices' width and their bits."""
    sizes = np.array(list(map(len, counts)), np.int64)
    hashes = hashed(list(chain.from_iterable(counts)))
    often = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, len(hashes))
    ends = np.cumsum(sizes)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    while len(order):
        # Within a block the largest document has at most twice the terms of the smallest.
        like = np.searchsorted(sizes[order], 2 * sizes[order[0]], side="right")
        block = order[:min(int(like), BLOCK_DOCS, max(8, BLOCK_CELLS // (4 * BITS * int(sizes[order[0]]))))]
        order = order[len(block):]
        of = np.concatenate([np.arange(ends[d] - sizes[d], ends[d]) for d in block])
        column = np.repeat(np.arange(len(block)), sizes[block])
        entries = [(of[up], column[up], np.full(np.count_nonzero(up), i)) for i, level in enumerate(LEVELS)
                   if (up := often[of] >= level).any()]
        at, column, level = map(np.concatenate, zip(*entries, strict=True))
        width = BITS * int(np.bincount(column).max())
        bits = np.zeros((width, -(-len(block) // 8) * 8), bool)
        bits[places(hashes[at], level, width), column[:, None]] = True
        yield block, width, np.packbits(bits, axis=1).tobytes()


class Queries:
    """A block of queries: their distinct terms, and by query which of them it has, how often."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        found = [(key, Counter(terms(text))) for key, text in items]
        found = [(key, c) for key, c in found if c]
        self.keys = [key for key, _ in found]
        self.vocabulary = {t: i for i, t in enumerate(dict.fromkeys(chain.from_iterable(c for _, c in found)))}
        self.terms = np.array([self.vocabulary[t] for _, c in found for t in c], np.int64)
        self.repeats = np.array([n for _, c in found for n in c.values()], np.int64)
        self.starts = np.cumsum([0, *(len(c) for _, c in found)])[:-1]
        self.hashes = hashed(list(self.vocabulary))

    def weigh(self, documents: int, words: int, holding: dict[int, int]) -> None:
        """Set the weights of terms from how many documents hold each, and what lengths count against."""
        self.documents, self.words = documents, max(1, words)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                                 for t in range(len(self.hashes))], np.int64)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + (25 * lengths * self.documents) // self.words

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums by query of values by term (first axis)."""
        repeats = self.repeats.reshape(-1, *[1] * (values.ndim - 1))
        return np.add.reduceat(values[self.terms] * repeats, self.starts, axis=0)

    def bounds(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """The most that each query (row) can score in each document (column) of a block."""
        bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
        level = np.zeros((len(self.hashes), len(lengths)), np.int8)
        held, rows = None, np.arange(len(self.hashes))
        for i in range(len(LEVELS)):
            found = np.bitwise_and.reduce(bits[places(self.hashes[rows], np.full(len(rows), i), width)], axis=1)
            held = found if held is None else held & found
            some = held.any(axis=1)
            rows, held = rows[some], held[some]
            level[rows] += np.unpackbits(held, axis=1, count=len(lengths)).view(np.int8)
        most = np.minimum(np.array([0, *(LEVELS[1:] - 1), np.iinfo(np.int64).max])[:, None], lengths)
        worth = 1_000_000_000 * most // (1000 * most + 12 * self.damping(lengths))
        return self.total(np.take_along_axis(worth, level.astype(np.int64), axis=0) * self.weights[:, None])

    def scores(self, text: str | None) -> np.ndarray:
        """The exact score of each query in a document."""
        found = terms(text)
        counts = Counter(filter(self.vocabulary.__contains__, found))
        values, at = np.zeros(len(self.hashes), np.int64), [self.vocabulary[t] for t in counts]
        often = np.fromiter(counts.values(), np.int64, len(counts))
        values[at] = self.weights[at] * (1_000_000_000 * often // (1000 * often + 12 * self.damping(np.int64(len(found)))))
        return self.total(values)


def query_blocks(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    """The queries in blocks of about ``QUERY_WORDS`` words."""
    block, words = [], 0
    for key, text in queries.where(F.col(text_column).isNotNull()).select(id_column, text_column).toLocalIterator():
        block.append((key, text))
        words += len(terms(text))
        if words >= QUERY_WORDS:
            yield Queries(block)
            block, words = [], 0
    yield Queries(block)


def sign_documents(docs: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of signatures, and how many of their documents hold each term of the queries."""
    kind = docs.schema["key"].dataType.simpleString()
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def sign(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {n: [] for n in ("keys", "lengths", "width", "slices", "terms", "holding")}
        counts = [Counter(terms(text)) for text in batch["text"]]
        known = vocabulary.value
        holding = Counter(chain.from_iterable(filter(known.__contains__, c) for c in counts))
        for block, width, slices in slice_blocks(counts):
            values = ([batch["key"][d] for d in block], [counts[d].total() for d in block], width, slices,
                      [known[t] for t in holding], list(holding.values()))
            for name, value in zip(out, values, strict=True):
                out[name].append(value)
            holding = Counter()
        return out

    return stored(map_batches(docs, sign, f"keys array<{kind}>, lengths array<long>, width long, slices binary, "
                                          "terms array<long>, holding array<long>"), "signatures")


def likely_best(signed: DataFrame, queries: Queries, k: int) -> DataFrame:
    """For each query the ``k`` documents with the highest bounds."""
    kind = signed.schema["keys"].dataType.elementType.simpleString()
    shared = signed.sparkSession.sparkContext.broadcast(queries)

    def best(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        queries = shared.value
        top, keys = np.zeros((len(queries.keys), 0), np.int64), np.zeros((len(queries.keys), 0), object)
        for batch in batches:
            for names, lengths, width, slices in zip(*(batch[n] for n in ("keys", "lengths", "width", "slices")), strict=True):
                bounds = queries.bounds(np.array(lengths), width, slices)
                top = np.concatenate([top, bounds], axis=1)
                keys = np.concatenate([keys, np.broadcast_to(np.array(names, object), bounds.shape)], axis=1)
                if top.shape[1] > k:
                    kept = np.argpartition(-top, k - 1, axis=1)[:, :k]
                    top, keys = np.take_along_axis(top, kept, axis=1), np.take_along_axis(keys, kept, axis=1)
        query, at = np.nonzero(top)
        yield {"query": query.tolist(), "key": keys[query, at].tolist(), "bound": top[query, at].tolist()}

    found = stream_batches(signed.select("keys", "lengths", "width", "slices"), best, f"query int, key {kind}, bound long")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "key")


def not_excluded(signed: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """Each document with a query whose bound there reaches the query's ``least`` score."""
    kind = signed.schema["keys"].dataType.elementType.simpleString()
    shared = signed.sparkSession.sparkContext.broadcast((queries, least))

    def reach(batch: dict[str, list]) -> dict[str, list]:
        queries, least = shared.value
        out: dict[str, list] = {"query": [], "key": []}
        for names, lengths, width, slices in zip(*(batch[n] for n in ("keys", "lengths", "width", "slices")), strict=True):
            query, at = np.nonzero(queries.bounds(np.array(lengths), width, slices) >= least[:, None])
            out["query"] += query.tolist()
            out["key"] += [names[i] for i in at]
        return out

    return map_batches(signed.select("keys", "lengths", "width", "slices"), reach, f"query int, key {kind}")


def exact_scores(docs: DataFrame, pairs: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """The scores of the documents in ``pairs``, where they reach ``least``; all queries are scored at once."""
    kind = docs.schema["key"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((queries, least))
    chosen = stored(pairs.select(F.col("key").alias("chosen")).distinct(), "candidates")

    def score(batch: dict[str, list]) -> dict[str, list]:
        queries, least = shared.value
        out: dict[str, list] = {"query": [], "key": [], "score": []}
        for key, text in zip(batch["key"], batch["text"], strict=True):
            scores = queries.scores(text)
            query = np.flatnonzero(scores >= least)
            out["query"] += query.tolist()
            out["key"] += [key] * len(query)
            out["score"] += scores[query].tolist()
        return out

    rows = docs.join(chosen, docs["key"].eqNullSafe(F.col("chosen")), "left_semi")
    return map_batches(rows, score, f"query int, key {kind}, score long")


def best_scores(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``; of equal scores the smallest key comes first."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``search`` for one block of queries, by their number."""
    signed = sign_documents(docs, queries)
    totals = signed.select(F.sum(F.size("keys")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    holding = (signed.select(F.explode(F.arrays_zip("terms", "holding")).alias("t")).groupBy("t.terms")
               .agg(F.sum("t.holding").alias("n")))
    queries.weigh(totals[0] or 0, totals[1] or 0, {r.terms: r.n for r in holding.collect()})
    least = np.ones(len(queries.keys), np.int64)
    first = best_scores(exact_scores(docs, likely_best(signed, queries, k), queries, least), k)
    for row in first.where(F.col("rank") == k).collect():
        least[row["query"]] = row["score"]
    return best_scores(exact_scores(docs, not_excluded(signed, queries, least), queries, least), k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: the query's id, ``rank``, the document's id and ``score``.

    Rarer terms count more, repeats ever less, and long documents are damped. Only scores
    above 0 are returned, so null and empty texts never are. Queries that share an id are ranked
    each on its own, and repeated documents take a place each. Empty tables give an empty
    result. Queries are taken in blocks of bounded size, each against all documents.
    """
    rows = docs.select(docs[id_column].alias("key"), docs[text_column].alias("text"))
    spark, kind = docs.sparkSession, queries.schema[query_id].dataType.simpleString()
    found = []
    for block in query_blocks(queries, query_id, query_text):
        if block.keys:
            names = spark.createDataFrame(list(enumerate(block.keys)), f"query int, query_key {kind}")
            found.append(search_block(rows, block, k).join(F.broadcast(names), "query"))
    key = docs.schema[id_column].dataType.simpleString()
    none = spark.createDataFrame([], f"query int, key {key}, score long, rank int, query_key {kind}")
    return reduce(DataFrame.unionByName, found, none).select(
        F.col("query_key").alias(query_id), "rank", F.col("key").alias(id_column), "score")
