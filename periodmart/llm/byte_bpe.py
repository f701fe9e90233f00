"""Byte-level BPE token ids, by recursive DuckDB queries over the distinct words of a task.

Spark deals out the documents; each task hands its new words to DuckDB. There a word is a
string with one character for each token, at first one for each byte. Every step of a
recursive query lists the word's pairs of neighbours by position, joins them with the
table of merges, and contracts the pair that merges into the lowest rank, leftmost first,
wherever it stands in the word. A word without a known pair is done. Decoding joins ids
with the vocabulary and puts their bytes together in order.

A vocabulary must be one that merging built: each token's own bytes merge into that token.
Then all places of the lowest pair can be contracted in one step.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from periodmart.llm.batches import map_batches

# How byte-level vocabularies split texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the pattern goes across a space that a word follows, whatever lies around it.
WORD_STARTS = re.compile(r"(?= \S)")
# The character of token 0. None of those that follow it joins with its neighbours.
FIRST_CHARACTER = 0x20000
ID_BYTES = 4
CACHED_WORDS = 500_000
QUERY_WORDS = 200_000
QUERY_TOKENS = 2_000_000

MERGE_WORDS = f"""
WITH RECURSIVE merged AS (
    SELECT word, tokens, true AS open FROM words
    UNION ALL
    (WITH pairs AS (
        SELECT word, unnest(tokens[:-2]) || unnest(tokens[2:]) AS pair
        FROM (SELECT word, string_split(tokens, '') AS tokens FROM merged WHERE open)
    ), lowest AS (
        SELECT word, arg_min(pair, rank) AS pair, chr({FIRST_CHARACTER} + min(rank)) AS token
        FROM pairs JOIN merges USING (pair) GROUP BY word
    )
    SELECT word, CASE WHEN pair IS NULL THEN tokens ELSE replace(tokens, pair, token) END, pair IS NOT NULL
    FROM merged LEFT JOIN lowest USING (word) WHERE open)
)
SELECT word, tokens FROM merged WHERE NOT open
"""

JOIN_BYTES = """
SELECT row, string_agg(bytes, '' ORDER BY position) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character(rank: int) -> str:
    return chr(FIRST_CHARACTER + rank)


class ByteBpe:
    """Encodes and decodes with one vocabulary, and keeps the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.single = {byte: character(ranks[bytes([byte])]) for byte in range(256)}
        self.words = {"": b""}
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        merges = [(character(left) + character(right), rank) for token, rank in ranks.items() for cut in range(1, len(token))
                  if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        self.store("merges", pair=[m[0] for m in merges], rank=pa.array([m[1] for m in merges], pa.int32()))
        self.store("vocabulary", id=pa.array(ranks.values(), pa.int32()), bytes=[t.decode("latin-1") for t in ranks])

    def store(self, name: str, **columns: object) -> None:
        self.database.register("columns_given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM columns_given")
        self.database.unregister("columns_given")

    def query(self, sql: str, name: str, **columns: object) -> pa.Table:
        """The result of ``sql`` over one table of that name."""
        self.database.register(name, pa.table(columns))
        found = self.database.sql(sql).to_arrow_table()
        self.database.unregister(name)
        return found

    def merge(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each match of the pattern, as little-endian unsigned 32-bit numbers."""
        raw = [p.encode() for p in pieces]
        found = {p: np.array([self.ranks[r]], "<u4").tobytes() for p, r in zip(pieces, raw, strict=True) if r in self.ranks}
        unknown = [i for i, r in enumerate(raw) if r not in self.ranks]
        for at in range(0, len(unknown), QUERY_WORDS):
            part = unknown[at:at + QUERY_WORDS]
            done = self.query(MERGE_WORDS, "words", word=pa.array(part, pa.int64()),
                              tokens=[raw[i].decode("latin-1").translate(self.single) for i in part])
            tokens = done["tokens"].to_pylist()
            ids = (np.frombuffer("".join(tokens).encode("utf-32-le"), "<u4") - np.uint32(FIRST_CHARACTER)).tobytes()
            ends = [0, *(ID_BYTES * n for n in accumulate(map(len, tokens)))]
            found |= {pieces[word]: ids[i:j] for word, (i, j) in zip(done["word"].to_pylist(), pairwise(ends), strict=True)}
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        split = [WORD_STARTS.split(text) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        letters, others = [], {}
        for word in set().union(*split).difference(self.words):
            if word[1:].isalpha() and word[0] == " ":
                letters.append(word)
            else:
                others[word] = self.pattern.findall(word)
        merged = self.merge(list({*letters, *chain.from_iterable(others.values())}))
        self.words |= {word: merged[word] for word in letters}
        self.words |= {word: b"".join(map(merged.__getitem__, pieces)) for word, pieces in others.items()}
        return (b"".join(map(self.words.__getitem__, words)) for words in split)

    def decode(self, ids: list[np.ndarray]) -> Iterator[bytes]:
        """The bytes that each row of ids stands for."""
        start = 0
        while start < len(ids):
            end, size = start + 1, len(ids[start])
            while end < len(ids) and size + len(ids[end]) <= QUERY_TOKENS:
                size += len(ids[end])
                end += 1
            part = ids[start:end]
            done = self.query(JOIN_BYTES, "tokens", row=np.repeat(np.arange(len(part)), list(map(len, part))),
                              position=np.arange(size, dtype=np.int64), id=np.concatenate(part).astype(np.int32))
            found = dict(zip(done["row"].to_pylist(), done["bytes"].to_pylist(), strict=True))
            yield from (found.get(row, "").encode("latin-1") for row in range(len(part)))
            start = end


@lru_cache(maxsize=1)
def byte_bpe(path: str, pattern: str) -> ByteBpe:
    """The vocabulary as this Python worker holds it, from task to task."""
    return ByteBpe(read_ranks(path), pattern)


def encode_texts(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: little-endian unsigned 32-bit token ids.

    ``ranks`` is a file of base64 tokens and their ranks that every executor can read. No
    text gives a special token. A null text counts as empty and has no ids; an empty table
    gives an empty result. Whole texts are encoded, however long, and repeated rows stay. A
    column named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column, "ids")]

    def encode(batch: dict[str, list]) -> dict[str, list]:
        texts = [text or "" for text in batch.pop("text_to_encode")]
        return batch | {"ids": list(byte_bpe(ranks, pattern).encode(texts))}

    rows = docs.select(*kept, docs[text_column].alias("text_to_encode"))
    return map_batches(rows, encode, ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "ids binary"]))


def decode_ids(encoded: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for.

    They need not be whole characters if the ids are only part of a text. Null ids count as
    none and give no bytes. An id that the vocabulary lacks is an error. A column named
    ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def decode(batch: dict[str, list]) -> dict[str, list]:
        bpe = byte_bpe(ranks, pattern)
        ids = [np.frombuffer(i or b"", "<u4") for i in batch["ids"]]
        if max((int(i.max()) for i in ids if len(i)), default=0) > max(bpe.ranks.values()):
            raise ValueError("ids beyond the vocabulary")
        return batch | {"decoded": list(bpe.decode(ids))}

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), "decoded binary"])
    return map_batches(encoded, decode, schema)
