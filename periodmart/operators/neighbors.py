"""Exact nearest neighbours of points with a few coordinates.

Space is cut into cells of about as many points each, judged by a bounded sample. Each point first looks in its own cell,
which bounds how far its neighbours can be; then it is sent to every other cell whose points
may lie within that distance. The sample only shapes the cells: results don't depend on it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_POINTS = 20_000
CELL_POINTS = 2_000
# Distances held at once.
BLOCK_PAIRS = 1 << 20


def even_cut(points: np.ndarray) -> tuple[int, float]:
    """The coordinate and value to cut at: the widest coordinate that leaves a third on each side.

    Many points can share a coordinate's median, which then has none below it; so the next
    greater value is tried as well. Where no cut leaves a third, the most even one is taken.
    """
    cuts = []
    for axis, x in enumerate(np.sort(points, axis=0).T):
        middle = x[len(x) // 2]
        for value in {middle, x[min(np.searchsorted(x, middle, "right"), len(x) - 1)]}:
            below = int(np.searchsorted(x, value))
            cuts.append((min(below, len(x) - below, len(x) // 3), float(np.ptp(x)), axis, float(value)))
    return max(cuts)[2:]


def cut_space(sample: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """A binary tree of cuts (coordinate, value) in heap order, for ``cells`` leaves, a power of two."""
    parts, cuts = [sample], []
    while len(parts) < cells:
        halves = []
        for part in parts:
            axis, value = even_cut(part) if len(part) else (0, 0.0)
            cuts.append((axis, value))
            below = part[:, axis] < value if len(part) else np.zeros(0, bool)
            halves += [part[below], part[~below]]
        parts = halves
    return cuts


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the order of its ``k`` nearest points, and their distances; ties by position."""
    order, far = [], []
    block = max(1, BLOCK_PAIRS // len(points))
    for at in range(0, len(queries), block):
        part = queries[at:at + block]
        distance = np.zeros((len(part), len(points)))
        for axis in range(points.shape[1]):
            distance += (part[:, axis, None] - points[:, axis]) ** 2
        np.sqrt(distance, out=distance)
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        order.append(best)
        far.append(np.take_along_axis(distance, best, axis=1))
    return np.concatenate(order), np.concatenate(far)


def nearest_neighbors(points: DataFrame, k: int, key: str = "key", coordinates: str = "coordinates",
                      cell_points: int = CELL_POINTS) -> DataFrame:
    """``key``, ``neighbor``, ``distance`` and ``rank`` of the ``k`` nearest other points of each point.

    ``coordinates`` is an array of numbers, as long in every row; keys are distinct texts. Of
    equal distances the smaller key comes first. Fewer points than ``k`` give fewer rows.
    """
    rows = points.select(F.col(key).alias("key"), F.col(coordinates).alias("at"))
    count = rows.count()
    cells = 1 << max(0, int(np.ceil(np.log2(max(1, count / cell_points)))))
    cuts = []
    if cells > 1:
        sample = rows.orderBy(F.xxhash64("key")).limit(SAMPLE_POINTS).select("at").collect()
        cuts = cut_space(np.array([r["at"] for r in sample]), cells)
    # Down the tree: from each cut to the left or right one below it.
    node = F.lit(0)
    for depth in range(cells.bit_length() - 1):
        first = (1 << depth) - 1
        right = F.element_at(F.array(*[F.get("at", F.lit(c)) >= F.lit(m) for c, m in cuts[first:2 * first + 1]]), node - first + 1)
        node = 2 * node + 1 + right.cast("int")
    placed = rows.withColumn("cell", node)

    def reach(own: pd.DataFrame) -> pd.DataFrame:
        at = np.stack(own["at"])
        _, far = nearest(at, at, k + 1)
        own["reach"] = far[:, k] if far.shape[1] > k else np.inf
        return own

    def search(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"key": [], "neighbor": [], "distance": []})
        own = own.sort_values("key")
        order, far = nearest(np.stack(queries["at"]), np.stack(own["at"]), k + 1)
        return pd.DataFrame({"key": np.repeat(queries["key"].to_numpy(), order.shape[1]),
                             "neighbor": own["key"].to_numpy()[order].ravel(), "distance": far.ravel()})

    reached = placed.groupBy("cell").applyInPandas(reach, "key string, at array<double>, cell int, reach double")
    sides = placed.select("cell", F.posexplode("at").alias("axis", "x")).groupBy("cell", "axis").agg(
        F.min("x").alias("low"), F.max("x").alias("high"))
    boxes = sides.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("axis", "low", "high"))).alias("box"))
    # One row for all boxes: a few numbers for every ``cell_points`` points.
    every_box = boxes.select(F.collect_list(F.struct("cell", "box"))).scalar()
    outside = F.aggregate(F.zip_with("b.box", "at", lambda side, x: F.greatest(side["low"] - x, x - side["high"], F.lit(0.0))),
                          F.lit(0.0), lambda total, gap: total + gap * gap)
    # A little more than the reach, as sums of squares round.
    queries = (reached.drop("cell").withColumn("b", F.explode(every_box))
               .where(F.sqrt(outside) <= F.col("reach") * (1 + 1e-9)).select("key", "at", F.col("b.cell").alias("cell")))
    found = queries.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
        search, "key string, neighbor string, distance double").where("key != neighbor")
    closest = Window.partitionBy("key").orderBy("distance", "neighbor")
    return found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
