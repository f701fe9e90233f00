"""Packing tokenised documents into sequences of fixed length.

Only a document longer than a sequence is cut. Pieces are placed by sums of squares:
with N(g) open sequences that have g tokens of room, each piece goes where the sum of
all N(g) squared becomes smallest. That keeps every size of gap in stock, so nearly
every sequence fills up. The rule needs no order of the input: each task packs its
rows as they stream by, and holds only its open sequences.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from periodmart.llm.batches import map_batches, stream_batches

ID_BYTES = 4
CACHED_WORDS = 1_000_000
GROUP_WORDS = 500
ROWS_PER_PACKER = 50_000
NEVER = np.iinfo(np.int64).max // 4


class WordTokenizer:
    """Token ids of texts, for tokenizers that split at spaces and between letters and punctuation.

    The ids of each space-separated word are kept, so that a common word is encoded once.
    Words of letters are encoded many at a time; ``</w>`` in the vocabulary shows their ends.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.last[number] = token.endswith("</w>")
        self.words: dict[str, bytes] = {"": b""}

    def learn(self, texts: list[str]) -> None:
        """Keep the ids of each text."""
        for text, found in zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self.words[text] = np.array(found.ids, "<u4").tobytes()

    def learn_letters(self, words: list[str]) -> None:
        """Keep the ids of words that have letters only."""
        groups = [words[i:i + GROUP_WORDS] for i in range(0, len(words), GROUP_WORDS)]
        joined = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, joined, strict=True):
            ids = np.array(found.ids, "<u4")
            ends = ((np.flatnonzero(self.last[ids]) + 1) * ID_BYTES).tolist()
            if len(ends) != len(group):  # a letter whose lower case isn't one letter
                self.learn(group)
                continue
            raw = ids.tobytes()
            for word, start, end in zip(group, [0, *ends[:-1]], ends, strict=True):
                self.words[word] = raw[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        letters, marks, others = {}, set(), []
        for word in set(filterfalse(self.words.__contains__, chain.from_iterable(split))):
            stem = word.rstrip(string.punctuation)
            if stem.lower().isalpha():
                letters[word] = stem.lower() if stem.isascii() else stem, word[len(stem):]
                marks.add(word[len(stem):])
            else:
                others.append(word)
        self.learn_letters([stem for stem in {stem for stem, _ in letters.values()} if stem not in self.words])
        self.learn([*others, *(mark for mark in marks if mark not in self.words)])
        self.words |= {word: self.words[stem] + self.words[mark] for word, (stem, mark) in letters.items()}
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document as pieces of at most ``length`` tokens, ``end_id`` closing the document.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A null text
    counts as empty and gives one piece with the end token alone. Rows with the same id
    stay separate documents. ``tokenizer`` is a file that every executor can read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batch: dict[str, list]) -> dict[str, list]:
        encoder = word_tokenizer(tokenizer)
        out: dict[str, list] = {"id": [], "piece": [], "start": [], "length": [], "ids": []}
        for key, ids in zip(batch["id"], encoder.encode([t or "" for t in batch["text"]]), strict=True):
            ids += end
            for piece, start in enumerate(range(0, len(ids) // ID_BYTES, length)):
                part = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                for name, value in (("id", key), ("piece", piece), ("start", start),
                                    ("length", len(part) // ID_BYTES), ("ids", part)):
                    out[name].append(value)
        return out

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    found = map_batches(rows, pieces, f"id {kind}, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("id", id_column)


class OpenSequences:
    """The sequences of one task that still have room."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.count = np.zeros(capacity + 1, np.int64)  # by room left
        self.ids: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        here = self.count[size:self.capacity]
        room = 0
        if here.any():
            # What each choice adds to the sum of squares; filling a sequence up takes it out.
            added = np.where(here > 0, 2 * (self.count[:self.capacity - size] - here) + 2, NEVER)
            added[0] -= 1
            best = int(added.argmin())
            if added[best] <= 2 * self.count[self.capacity - size] + 1:
                room = size + best
        if room:
            sequence = self.ids[room].pop()
            self.count[room] -= 1
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        if room > size:
            self.ids[room - size].append(sequence)
            self.count[room - size] += 1
        return sequence, self.capacity - room


def pack_pieces(pieces: DataFrame, capacity: int, packers: int = 1) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one lies.

    ``length`` must be from 1 to ``capacity``. Sequences have no gaps; their ids are
    unique, and otherwise any numbers. ``packers`` tasks share the work, each leaving a
    few sequences part full, so each should get tens of thousands of rows. An empty
    table gives an empty result. The other columns are kept; ``sequence_id`` and
    ``offset`` are replaced. Leave out wide columns, as the rows are dealt out anew.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        task = TaskContext.get()
        packer = OpenSequences(capacity, (task.partitionId() if task else 0) << 40)
        for batch in batches:
            placed = [packer.place(size) for size in batch["length"]]
            yield batch | {"sequence_id": [p[0] for p in placed], "offset": [p[1] for p in placed]}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Shuffled rows arrive in any order. Sorted, a task that is run again packs them as before.
    dealt = pieces.repartition(packers).sortWithinPartitions(*pieces.columns)
    return stream_batches(dealt, pack, f"{schema}, sequence_id long, offset long")


def packers_for(rows: int) -> int:
    """Tasks among which to share ``rows`` documents."""
    return max(1, round(rows / ROWS_PER_PACKER))
