"""Centroid clustering against a plain loop over whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from plantstream.llm import centroids


def plain_clusters(rows: list, clusters: int, rounds: int, components: int) -> tuple[dict, list]:
    """{(id, vector): (cluster, distance)} and the centroids."""
    kept = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows
            if vector is not None and len(vector) == components and all(x is not None and math.isfinite(x) for x in vector)]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    middle = [vector for _, vector in first[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centre)), k) for k, centre in enumerate(middle))

    for _ in range(rounds):
        held = {}
        for _, vector in kept:
            held.setdefault(nearest(vector)[1], []).append(vector)
        for k, vectors in held.items():
            middle[k] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return sorted((key, *nearest(vector)[::-1]) for key, vector in kept), middle


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_clusters(spark, scale):
    """Made-up groups of vectors, with ties, copies, a repeated id and odd rows; small and very large numbers."""
    chance = np.random.default_rng(5)
    points = (chance.integers(-3, 4, (9, 4)) + chance.normal(0, 0.1, (40, 9, 4))).reshape(-1, 4) * scale
    rows = [(k, vector.tolist()) for k, vector in enumerate(points)]
    rows += [(900 + k, [1.0, 1.0, 1.0, 1.0]) for k in range(200)] + [(3, [0.5] * 4)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 3), (1003, [1.0, None, 1.0, 1.0]), (1004, [math.nan] * 4), (1005, [math.inf] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assigned, found = centroids.cluster_vectors(df, clusters=12, rounds=3, components=4)
    want, middle = plain_clusters(rows, 12, 3, 4)
    assert sorted(map(tuple, assigned.collect())) == want
    found = sorted(found.collect())
    assert [row.centroid for row in found] == middle
    assert [row.inertia for row in found] == [sum(d for _, k, d in want if k == n) for n in range(12)]


def test_boxes_leave_few_centroids():
    """Of far centroids a small box keeps one, and no nearest centroid is ever lost."""
    chance = np.random.default_rng(6)
    middle = chance.integers(-1000, 1000, (50, 3))
    kept = 0
    for _ in range(200):
        codes = chance.integers(-1000, 1000, 3) + chance.integers(0, 60, (20, 3))
        near = centroids.near_centroids(codes.min(axis=0), codes.max(axis=0), middle)
        distance = ((codes[:, None] - middle) ** 2).sum(axis=2)
        assert set(np.nonzero(distance == distance.min(axis=1)[:, None])[1]) <= set(near)
        kept += len(near)
    assert kept < 200 * 5


def test_curve_visits_neighbours():
    """Along the curve, each cell touches the one before."""
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    order = sorted(range(len(cells)), key=lambda k: centroids.hilbert_keys(cells)[k].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_without_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [part.count() for part in centroids.cluster_vectors(df)] == [0, 0]
    assert [part.count() for part in centroids.cluster_vectors(df.limit(0))] == [0, 0]
