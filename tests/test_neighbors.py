"""Nearest neighbours through cells equal those by comparing all points. The points are made up."""

import random

import numpy as np
import pytest

from periodmart.operators.neighbors import cut_space, nearest_neighbors


@pytest.mark.parametrize("count, cell_points", [(300, 20), (300, 1000), (4, 1), (1, 1), (0, 1)])
def test_equals_comparing_all_points(spark, count, cell_points):
    rng = random.Random(count)
    # Every fifth point is a copy of another one, and some share a coordinate.
    points = [(f"p{i}", [rng.choice([rng.random() * 9, 3.0]), rng.gauss(0, 1), rng.random()]) for i in range(count)]
    points = [(name, points[i // 5][1] if i % 5 == 0 else at) for i, (name, at) in enumerate(points)]
    table = spark.createDataFrame(points, "key string, coordinates array<double>")
    found = {(r.key, r["rank"]): (r.neighbor, round(r.distance, 9)) for r in nearest_neighbors(table, 5, cell_points=cell_points).collect()}
    expected = {}
    for name, at in points:
        others = sorted((sum((a - b) ** 2 for a, b in zip(at, to)) ** 0.5, other) for other, to in points if other != name)
        expected |= {(name, rank): (other, round(far, 9)) for rank, (far, other) in enumerate(others[:5], 1)}
    assert found == expected


def test_cells_stay_small_where_most_points_share_coordinates():
    # Seven of ten points are 0 in the two widest coordinates, so those have a median that parts nothing.
    rng = np.random.default_rng(3)
    points = np.column_stack([rng.random(4000) * 9 * (rng.random(4000) > 0.7) for _ in range(2)] + [rng.random(4000)])
    parts, cuts = [points], iter(cut_space(points, 64))
    while len(parts) < 64:
        parts = [half for part in parts for axis, value in [next(cuts)]
                 for half in (part[part[:, axis] < value], part[part[:, axis] >= value])]
    assert max(map(len, parts)) < 4 * len(points) / 64
