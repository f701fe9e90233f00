"""Finding benchmark items that leaked into training documents.

Runs of three words that a document shares with a test item are seeds. A first scan counts
the documents that hold each seed. Every item then keeps its rarest seeds only: as many as
it takes for any copy above the threshold to hold one of them, whichever words were replaced
or removed, so that frequent phrases are not followed and no such copy is lost. A second scan joins
passages to items by these seeds and scores them by a Smith-Waterman alignment, so that
edited and paraphrased copies are found as well as exact ones.

The benchmark is broadcast in blocks of a bounded number of words. Nearly every benchmark
fits in one; a larger one takes two more scans for each further block.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.batches import map_batches
from periodmart.session import ensure_checkpoint_dir

PUNCTUATION = string.punctuation.encode()
SEED = 3
LEAST_WORDS = 4  # a copy has at least so many words of its item
BLOCK_WORDS = 2_000_000
ALIGNMENTS_KEPT = 2000
MIX = np.uint64(0x9E3779B97F4A7C15)


def seed_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``SEED`` known words (codes over 0) follow each other, and a hash of each run."""
    if len(codes) < SEED:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known, n = codes > 0, len(codes) - SEED + 1
    at = np.flatnonzero(np.logical_and.reduce([known[k:k + n] for k in range(SEED)]))
    keys = np.zeros(len(at), np.uint64)
    for k in range(SEED):
        keys = (keys ^ codes[at + k].astype(np.uint64)) * MIX
        keys ^= keys >> np.uint64(29)
    return at, keys


def plain_words(text: str) -> list[bytes]:
    """The text's words without case and ASCII punctuation."""
    return text.lower().encode().translate(None, PUNCTUATION).split()


class BenchmarkBlock:
    """Test items as numbered words, with the places of their seeds."""

    def __init__(self, items: Iterable[tuple[object, str]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items = []
        keys, numbers, offsets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for key, text in items:
            codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)],
                             np.int32)
            if len(codes) >= LEAST_WORDS:
                at, found = seed_keys(codes)
                keys.append(found)
                numbers.append(np.full(len(at), len(self.items)))
                offsets.append(at)
                self.items.append((key, codes))
        self.index(np.concatenate(keys), np.concatenate(numbers), np.concatenate(offsets))

    def index(self, keys: np.ndarray, numbers: np.ndarray, offsets: np.ndarray) -> None:
        """Order the seeds' places, each an item's number and an offset there, by seed."""
        order = np.argsort(keys, kind="stable")
        self.keys, firsts = np.unique(keys[order], return_index=True)
        self.firsts = np.append(firsts, len(keys))
        self.numbers, self.offsets = numbers[order], offsets[order]

    def keep_rarest(self, documents: np.ndarray, threshold: float) -> None:
        """Keep each item's rarest seeds, given how many documents hold each seed of the block.

        A replaced or removed word takes two off the matches and breaks ``SEED`` seeds at
        most. One more than a copy at the threshold can have broken is therefore enough.
        """
        places = np.diff(self.firsts)
        lengths = np.array([len(codes) for _, codes in self.items], np.int64)
        needed = SEED * np.array([int(n - least_matches(n, threshold)) // 2 for n in lengths.tolist()], np.int64) + 1
        # A seed leads from each document that holds it to each place in the benchmark.
        order = np.lexsort((self.offsets, np.repeat(documents * places, places), self.numbers))
        sizes = np.bincount(self.numbers, minlength=len(lengths))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = np.sort(order[rank < np.repeat(needed, sizes)])
        self.index(np.repeat(self.keys, places)[kept], self.numbers[kept], self.offsets[kept])

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's words as numbers, and its seeds: their places and numbers."""
        words = plain_words(text)
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        at, keys = seed_keys(codes)
        found = np.searchsorted(self.keys, keys)
        hit = self.keys[np.minimum(found, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(0, bool)
        return codes, at[hit], found[hit]

    def starts(self, at: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """For each item that the seeds lead to, its number and where in the text it may start."""
        counts = self.firsts[seeds + 1] - self.firsts[seeds]
        places = np.arange(counts.sum()) + np.repeat(self.firsts[seeds] - np.cumsum(counts) + counts, counts)
        pairs = np.unique(np.stack((self.numbers[places], np.repeat(at, counts) - self.offsets[places])), axis=1)
        numbers, firsts = np.unique(pairs[0], return_index=True)
        for number, begins in zip(numbers.tolist(), np.split(pairs[1], firsts[1:]), strict=True):
            yield number, begins.tolist()


def least_matches(words: int, threshold: float) -> float:
    """The alignment score, in words, from which a passage counts as a copy of an item of so many words."""
    return max(threshold * words, LEAST_WORDS)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of ``item`` within ``passage`` as a share of its length, and where it ends.

    A match counts 1, a mismatch or gap -1.
    """
    steps = np.arange(len(passage))
    above = np.zeros(len(passage), np.int64)
    best, end = 0, 0
    for word in item:
        here = np.where(passage == word, 1, -1)
        here[1:] += above[:-1]
        here = np.maximum(np.maximum(here, above - 1), 0)
        above = np.maximum.accumulate(here + steps) - steps  # gaps along the passage
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top + 1
    return best / len(item), end


@lru_cache(ALIGNMENTS_KEPT)
def align_bytes(item: bytes, passage: bytes) -> tuple[float, int]:
    """``align`` for the bytes of both; a passage that many documents hold is aligned once."""
    return align(np.frombuffer(item, np.int32), np.frombuffer(passage, np.int32))


def passages(starts: list[int], length: int, words: int) -> Iterator[tuple[int, int]]:
    """Stretches around places where an item may start, joined where they overlap."""
    slack = length // 2 + 2
    begin = end = -1
    for start in sorted(starts):
        low, high = max(0, start - slack), min(words, start + length + slack)
        if low > end:
            if end > 0:
                yield begin, end
            begin = low
        end = max(end, high)
    if end > 0:
        yield begin, end


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """The items in blocks of about ``block_words`` words."""
    block, words = [], 0
    for key, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((key, text))
        words += text.count(" ") + 1
        if words >= block_words:
            yield BenchmarkBlock(block)
            block, words = [], 0
    if block:
        yield BenchmarkBlock(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, id_column: str = "doc_id") -> DataFrame:
    """Documents that hold a copy of a benchmark item, one row for each such pair.

    Returns the id column, ``item_id``, ``score`` (1 for an exact copy; at least
    ``threshold``), ``first_word`` and ``end_word`` of the best alignment's passage. Case and
    punctuation don't count. Null texts hold nothing, and items under four words are not
    searched for. Rows of ``docs`` with the same id are searched separately. Only the two
    id columns and ``text`` are read.

    Copies with words put in between are found as well, unless that leaves none of the
    item's rarest seeds whole, as a new word after every second one does.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"id {kind}, item_id {item_kind}, score double, first_word long, end_word long"
    rows = docs.where("text is not null").select(docs[id_column].alias("id"), "text")
    blocks = benchmark_blocks(benchmark)
    block, found = next(blocks, None), []
    while block is not None:
        block.keep_rarest(documents_by_seed(rows, block), threshold)
        leaks, block = leaks_of_block(rows, block, threshold, schema), next(blocks, None)
        if block is not None or found:  # finish one block before the next is broadcast
            ensure_checkpoint_dir(spark)
            leaks = leaks.checkpoint()
        found.append(leaks)
    leaks = reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
    return leaks.withColumnRenamed("id", id_column)


def documents_by_seed(rows: DataFrame, block: BenchmarkBlock) -> np.ndarray:
    """How many of all documents hold each of a block's seeds."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def count(batch: dict[str, list]) -> dict[str, list]:
        held = [np.unique(shared.value.scan(text)[2]) for text in batch["text"]]
        seeds, documents = np.unique(np.concatenate(held), return_counts=True)
        return {"seed": seeds.tolist(), "documents": documents.tolist()}

    counted = map_batches(rows.select("text"), count, "seed long, documents long").groupBy("seed").agg(
        F.sum("documents").alias("documents")).toArrow()  # one row for each seed of the block at most
    documents = np.zeros(len(block.keys), np.int64)
    documents[counted["seed"].to_numpy()] = counted["documents"].to_numpy()
    shared.unpersist()
    return documents


def leaks_of_block(rows: DataFrame, block: BenchmarkBlock, threshold: float, schema: str) -> DataFrame:
    """``find_leaks`` for one block."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def score(batch: dict[str, list]) -> dict[str, list]:
        block, out = shared.value, {"id": [], "item_id": [], "score": [], "first_word": [], "end_word": []}
        for key, text in zip(batch["id"], batch["text"], strict=True):
            codes, places, seeds = block.scan(text)
            for number, begins in block.starts(places, seeds) if len(seeds) else ():
                item_id, item = block.items[number]
                least = least_matches(len(item), threshold) / len(item)
                best = (0.0, 0, 0)
                for begin, end in passages(begins, len(item), len(codes)):
                    passage = codes[begin:end]
                    # No alignment scores more than the share of the item's words that the passage has.
                    if np.isin(item, passage).sum() / len(item) >= least:
                        value, stop = align_bytes(item.tobytes(), passage.tobytes())
                        best = max(best, (value, begin, begin + stop))
                if best[0] >= least:
                    for name, value in zip(out, (key, item_id, *best), strict=True):
                        out[name].append(value)
        return out

    return map_batches(rows, score, schema)
