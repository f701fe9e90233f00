"""Exact Jaccard join of documents by word shingles, through a partitioned universe.

Hashed shingles fall into segments, as many for a document as its size band needs. Two
documents that are similar enough differ in fewer shingles than either has filled segments,
so at least one filled segment is equal in both (pigeonhole). Only documents that share a
segment are compared. Where chance leaves a document too few filled segments, it also
indexes wider segments with each shingle left out in turn, which stand one difference
each; and if those don't suffice either, its single shingles.

Candidates pass two exact tests. Parity sketches, a few bits for each shingle, bound the
difference from below and part most pairs that merely share a passage. What stays linked
are small families, within which whole sets are compared.

Equal sets are one class throughout, so exact copies never meet each other. Links leave a
task as spanning forests, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.batches import map_batches, stream_batches
from periodmart.llm.components import connected_components
from periodmart.session import ensure_checkpoint_dir

SHINGLE = 5
# Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(32)
BUCKET_ENTRIES = 1_500_000
BLOCK_CLASSES = 4000
SEGMENTS, GAPS, SINGLES = 1, 2, 3


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct runs of five words, sorted; of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs + codes[k:k + len(runs)])
    return np.unique(runs)


def class_of(tokens: np.ndarray) -> int:
    """A signed 64-bit name of a set, the same for equal sets."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of 2n or more cells, whether an odd number of tokens falls there, as bits.

    Two sketches differ in no more bits than their sets differ in tokens.
    """
    cells = 1 << max(6, (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def band_of(size: int) -> int:
    """Size band: a band's sets are up to a third larger than its smallest."""
    band = max(0, int(np.log(size) / np.log(100 / PERCENT)) - 1)
    while band_start(band + 1) <= size:
        band += 1
    return band


def band_start(band: int) -> int:
    return int(np.ceil((100 / PERCENT) ** band))


def most_differences(size: int, other: int) -> int:
    """Tokens by which linked sets of two sizes differ at most."""
    return (size + other) * (100 - PERCENT) // (100 + PERCENT)


def segment_count(band: int) -> int:
    """Segments for the sets of a band, so that nearly all of them fill more than they may differ in."""
    return int(band_start(band + 1) / 2.72) + 3


def segments(tokens: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each token, in order, and where each filled segment starts."""
    place = ((tokens >> LOW) * np.uint64(count)) >> LOW
    return place, np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))


def signatures(tokens: np.ndarray) -> np.ndarray:
    """What a set is indexed under: for its own band, and for the next smaller one, whose sets it may link to."""
    size, found = len(tokens), []
    own, spread = band_of(size), mixed(tokens)
    for band in (own, own - 1):
        if band < 0 or band < own and (band_start(own) - 1) * 100 < PERCENT * size:
            continue
        # In its own band the set answers for larger partners, further down for the largest set there.
        differences = most_differences(size, size * 100 // PERCENT if band == own else band_start(own) - 1)

        def named(kind: int, place: np.ndarray, sums: np.ndarray, band: int = band) -> np.ndarray:
            return mixed(sums + mixed(place * np.uint64(4) + np.uint64(kind) + (np.uint64(band) << np.uint64(40))))

        place, starts = segments(tokens, segment_count(band))
        found.append(named(SEGMENTS, place[starts], np.add.reduceat(spread, starts)))
        if len(starts) > differences:
            continue
        # Wider segments with one-deletion neighbourhoods: each with two tokens or more stands for two.
        place, starts = segments(tokens, segment_count(band) // 2 + 1)
        sums, sizes = np.add.reduceat(spread, starts), np.diff(starts, append=size)
        found.append(named(GAPS, place[starts], sums))
        found.append(named(GAPS, place, np.repeat(sums, sizes) - spread)[np.repeat(sizes, sizes) > 1])
        if np.minimum(sizes, 2).sum() <= differences:
            found.append(named(SINGLES, np.zeros(size, np.uint64), spread))
    return np.unique(np.concatenate(found))


def forest(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect 0 to ``size - 1`` as far as ``near`` does.

    ``near(i, others)`` says which of the others link with i. Members found are not asked
    for again, so a tight group takes few comparisons.
    """
    left = np.arange(size)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = near(at, left)
            for other in left[hit].tolist():
                yield at, other
                queue.append(other)
            left = left[~hit]


def bucket_rows(batch: dict[str, list], buckets: int, seen: set[int]) -> dict[str, list]:
    """The signatures of a batch, for each bucket as one packed row: classes, and 32 bits of each signature."""
    names, found, owners = [], [], []
    for text in batch["text"]:
        tokens = shingles(text)
        name = class_of(tokens)
        if len(tokens) and name not in seen:
            seen.add(name)
            found.append(signatures(tokens))
            owners.append(np.full(len(found[-1]), len(names), np.uint16))
            names.append(name)
    if not names:
        return {"bucket": [], "classes": [], "keys": [], "owners": []}
    keys, owner = np.concatenate(found), np.concatenate(owners)
    bucket = (((keys >> LOW) * np.uint64(buckets)) >> LOW).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    out: dict[str, list] = {"bucket": [], "classes": [], "keys": [], "owners": []}
    all_names = np.array(names, np.int64)
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        part = order[cuts[i]:cuts[i + 1]]
        used, local = np.unique(owner[part], return_inverse=True)
        for column, value in zip(out, (i, all_names[used].tobytes(), keys[part].astype(np.uint32).tobytes(),
                                       local.astype(np.uint16).tobytes()), strict=True):
            out[column].append(value)
    return out


def shared_groups(rows: list[dict]) -> dict[str, list]:
    """Groups of classes that share a signature in one bucket, each named by its members."""
    classes = np.concatenate([np.frombuffer(r["classes"], np.int64)[np.frombuffer(r["owners"], np.uint16)] for r in rows])
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint32) for r in rows])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    often = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same)))
    keys, members = keys[often], classes[order[often]]
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (members[1:] != members[:-1]))) if len(keys) else []
    keys, members = keys[new], members[new]
    cuts = [*np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))).tolist(), len(keys)] if len(keys) else []
    groups = {}
    for start, end in pairwise(cuts):
        if end - start > 1:
            group = members[start:end]
            groups[class_of(group.view(np.uint64))] = group
    return {"group": [g for g, m in groups.items() for _ in m], "class": [c for m in groups.values() for c in m.tolist()]}


def runs_of(batches: Iterator[dict[str, list]], *key: str) -> Iterator[list[dict]]:
    """Rows that follow each other with the same key, as lists."""
    rows = (dict(zip(b, values, strict=True)) for b in batches for values in zip(*b.values(), strict=True))
    for _, run in groupby(rows, key=lambda r: tuple(r[k] for k in key)):
        yield list(run)


def edge_batches(edges: Iterator[tuple[int, int]], size: int = 10_000) -> Iterator[dict[str, list]]:
    """Distinct edges in batches."""
    found: set[tuple[int, int]] = set()
    for edge in edges:
        found.add(edge)
        if len(found) >= size:
            yield {"a": [e[0] for e in found], "b": [e[1] for e in found]}
            found = set()
    yield {"a": [e[0] for e in found], "b": [e[1] for e in found]}


def sketch_edges(rows: list[dict]) -> Iterator[tuple[int, int]]:
    """Connects members of a group whose sketches allow a link."""
    sketches = [np.frombuffer(r["sketch"], np.uint64) for r in rows]
    width = min(map(len, sketches))
    # A sketch of half the cells is the exclusive or of both halves.
    table = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])
    sizes = np.array([r["size"] for r in rows])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(table[others] ^ table[i]).sum(axis=1, dtype=np.int64)
        return apart * (100 + PERCENT) <= (sizes[others] + sizes[i]) * (100 - PERCENT)

    for a, b in forest(len(rows), near):
        yield rows[a]["class"], rows[b]["class"]


def exact_edges(rows: list[dict]) -> Iterator[tuple[int, int]]:
    """Connects members of a family whose whole sets link."""
    sets = {r["class"]: t for r in rows if class_of(t := shingles(r["text"])) == r["class"]}
    names, members = list(sets), list(sets.values())
    if len(names) < 2:
        return
    sizes = np.array([len(t) for t in members])
    universe, ids = np.unique(np.concatenate(members), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(universe), bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = ids[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        if len(others) * 2 > len(sizes):
            common = np.add.reduceat(marked[ids].astype(np.int32), ends - sizes)[others]
        else:
            common = np.array([np.count_nonzero(marked[ids[ends[o] - sizes[o]:ends[o]]]) for o in others])
        marked[own] = False
        return 100 * common >= PERCENT * (sizes[others] + sizes[i] - common)

    for a, b in forest(len(names), near):
        yield names[a], names[b]


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document its number of distinct shingles and its component of linked documents.

    Returns the id column, ``n_shingles``, ``class_id`` (equal for equal sets) and
    ``component_id``, the smallest id that links lead to, its own included. Only A-Z are
    lower-cased, and words are runs without ASCII white space. Empty and null texts have no
    shingles and link with nothing. Rows without an id are returned with a null component
    and link with nothing either. Rows that share an id count as one document each. Ids must
    be whole numbers.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))

    def measure(batch: dict[str, list]) -> dict[str, list]:
        sets = [shingles(t) for t in batch["text"]]
        return {"id": batch["id"], "size": list(map(len, sets)), "class": list(map(class_of, sets)),
                "sketch": [parity_sketch(t).tobytes() for t in sets]}

    measured = map_batches(rows, measure, "id long, size long, class long, sketch binary").checkpoint()
    # One row for each different set. The sketch is that of any copy, as all are equal.
    classes = (measured.where("size > 0 and id is not null").groupBy("class")
               .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    families = candidate_families(rows, classes, measured.agg(F.sum("size")).first()[0] or 0)
    links = family_links(rows, classes, families)
    joined = (connected_components(links).withColumnRenamed("node", "class").join(classes.select("class", "id"), "class"))
    smallest = joined.groupBy("root").agg(F.min("id").alias("linked_id"))
    linked = joined.join(smallest, "root").select("class", "linked_id")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.coalesce("linked_id", "class_id_min"))
    return (measured.drop("sketch").join(classes.select("class", F.col("id").alias("class_id_min")), "class", "left")
            .join(linked, "class", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.col("class").alias("class_id"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id")))


def candidate_families(rows: DataFrame, classes: DataFrame, tokens: int) -> DataFrame:
    """``node`` and ``root`` for classes that may link, by shared signatures and sketches."""
    buckets = max(1, round(tokens / BUCKET_ENTRIES))

    def index(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        seen: set[int] = set()
        return (bucket_rows(batch, buckets, seen) for batch in batches)

    def share(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        return map(shared_groups, runs_of(batches, "bucket"))

    def compare(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        return edge_batches(edge for run in runs_of(batches, "group") for edge in sketch_edges(run))

    packed = stream_batches(rows.where("id is not null").select("text"), index,
                            "bucket int, classes binary, keys binary, owners binary")
    groups = stream_batches(packed.repartition(buckets, "bucket").sortWithinPartitions("bucket"), share,
                            "group long, class long").distinct()
    members = groups.join(classes.select("class", "size", "sketch"), "class")
    return connected_components(stream_batches(
        members.repartition("group").sortWithinPartitions("group"), compare, "a long, b long"))


def family_links(rows: DataFrame, classes: DataFrame, families: DataFrame) -> DataFrame:
    """Edges ``a`` and ``b`` that connect the classes of each family as their links do.

    A large family is cut into blocks, and each two of them are compared in a task of their own.
    """
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = (families.join(blocks, "root").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.col("node").alias("class"), F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    texts = units.join(classes.select("class", "id"), "class").join(rows, "id")

    def compare(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        return edge_batches(edge for run in runs_of(batches, "root", "i", "j") for edge in exact_edges(run))

    return stream_batches(texts.drop("id").repartition("root", "i", "j").sortWithinPartitions("root", "i", "j"),
                          compare, "a long, b long")
