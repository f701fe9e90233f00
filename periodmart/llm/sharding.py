"""Consistent-hash sharding with virtual nodes and bounded loads.

Rows hash to cells of a ring. Each shard owns many points of the ring, and a cell
belongs to the next point clockwise. No shard takes more than its bounded load: what
overflows a full shard goes on clockwise to the next shard with room. When a shard
is added, rows move into it, and few move elsewhere.

Only counts per cell, whose number is fixed, reach the driver. Rows of one cell are
numbered by input partition first, so a key that a third of all rows share is never
gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodmart.session import ensure_checkpoint_dir

CELL_BITS = 14


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    def cell(shard: int, point: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - CELL_BITS)

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points))


def load_bounds(rows: int, shards: int, headroom: float) -> list[int]:
    """Most rows that each shard takes. Without headroom they add up to ``rows``."""
    if headroom > 0:
        return [int(rows * (1 + headroom) / shards) + 1] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def ring_segments(counts: dict[int, int], shards: int, points: int,
                  headroom: float) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each cell out to shards.

    ``counts`` has the rows per cell. Returns (cell, first, end, shard, slot): rows
    number ``first`` to ``end - 1`` of the cell go to the shard, from that slot on.
    """
    ring = ring_points(shards, points)
    room = load_bounds(sum(counts.values()), shards, headroom)
    filled = [0] * shards
    segments = []

    def take(shard: int, cell: int, first: int, end: int) -> int:
        n = min(end - first, room[shard] - filled[shard])
        if n > 0:
            segments.append((cell, first, first + n, shard, filled[shard]))
            filled[shard] += n
        return first + n

    left: dict[int, list[tuple[int, int, int]]] = {}
    at = 0
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        first = take(ring[at % len(ring)][1], cell, 0, counts[cell])
        if first < counts[cell]:
            left.setdefault(at % len(ring), []).append((cell, first, counts[cell]))
    moving: deque[tuple[int, int, int]] = deque()
    for lap in range(2):
        for i, (_, shard) in enumerate(ring):
            moving.extend(left.get(i, ()) if lap == 0 else ())
            while moving and filled[shard] < room[shard]:
                cell, first, end = moving.popleft()
                first = take(shard, cell, first, end)
                if first < end:
                    moving.appendleft((cell, first, end))
    return segments


def shard_rows(rows: DataFrame, key: str, shards: int, points: int = 128, headroom: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, from 0, without gaps).

    ``headroom`` is the share by which a shard may exceed the mean load. At 0 the shards'
    counts differ by one at most; more headroom means that fewer rows move when a shard
    is added. Null keys are a key like any other, and repeated rows each get a slot. An
    empty table gives an empty result. ``rows`` should be narrow: it is written once to
    the checkpoint folder, so that a lost executor can't change a numbering already
    counted. Columns named ``shard``, ``slot`` or ``ring_*`` are replaced.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.drop("shard", "slot")
    place = ["ring_cell", "ring_part"]
    numbered = (
        rows.withColumn("ring_cell", F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - CELL_BITS).cast("int"))
        .withColumn("ring_part", F.spark_partition_id())
        .withColumn("ring_rank", F.row_number().over(Window.partitionBy(*place).orderBy(key)) - 1)
        .checkpoint()
    )
    parts = numbered.groupBy(*place).agg(F.count("*").alias("ring_rows"))
    cells = parts.groupBy("ring_cell").agg(F.sum("ring_rows").alias("n"))
    segments = ring_segments({r.ring_cell: r.n for r in cells.collect()}, shards, points, headroom)
    before = parts.select(*place, (F.sum("ring_rows").over(Window.partitionBy("ring_cell").orderBy("ring_part"))
                                   - F.col("ring_rows")).alias("ring_before"))
    # At most one segment for each cell and one for each time a shard fills: a fixed bound.
    dealt = F.broadcast(spark.createDataFrame(
        segments, "ring_cell int, ring_first long, ring_end long, shard int, ring_slot long"))
    rank = F.col("ring_before") + F.col("ring_rank")
    return (
        numbered.join(before, place)
        .join(dealt, "ring_cell")
        .where((rank >= F.col("ring_first")) & (rank < F.col("ring_end")))
        .select(*rows.columns, "shard", (F.col("ring_slot") + rank - F.col("ring_first")).alias("slot"))
    )
