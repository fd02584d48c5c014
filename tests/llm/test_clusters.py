"""Clusters of vectors against a brute-force version, and the blocks that make them cheap."""

from __future__ import annotations

from itertools import product

import hashlib
import math

import numpy as np
import pytest

from encore.llm.clusters import Centroids, cluster_vectors, hilbert_keys


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 2), (5, 1), (4, 2)])
def test_curve_visits_all_cells_step_by_step(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def brute_force(rows, clusters, rounds):
    points = np.array([[math.floor(8 * x) for x in vector] for _, vector in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centroids = points[order[:clusters]].copy()
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if step < rounds:
            for k in set(nearest.tolist()):
                centroids[k] = points[nearest == k].sum(0) // (nearest == k).sum()
    return {key: (int(k), int(d)) for (key, _), k, d in zip(rows, nearest, distances.min(1))}


def test_equals_brute_force_on_grouped_and_equal_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 9, (7, 5))
    vectors = centres[rng.integers(0, 7, 900)] + rng.normal(0, 1, (900, 5))
    vectors[:300] = vectors[0]  # a third of all vectors are equal
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    # Made up: rows that can't be used.
    odd = [(-1, None), (-2, []), (-3, [1.0] * 4), (-4, [1.0, None, 1.0, 1.0, 1.0]), (-5, [math.nan] * 5), (-6, [math.inf] * 5)]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(table, clusters=9, rounds=3, components=5, scale=8)
    got = {row["vec_id"]: (row["cluster"], row["distance"]) for row in found.members.collect()}
    assert got == brute_force(rows, 9, 3)


def test_boxes_rule_out_distant_centroids_only():
    rng = np.random.default_rng(2)
    centroids = Centroids(rng.integers(-500, 500, (40, 6)))
    kept = 0
    for _ in range(200):
        points = (rng.integers(-500, 500, 6) + rng.integers(-30, 30, (50, 6))).astype("<i4")
        low, high = points.min(0).astype(np.int64), points.max(0).astype(np.int64)
        kept += len(centroids.candidates(low, high))
        distances = ((points[:, None] - centroids.points) ** 2).sum(2)
        nearest, distance = centroids.assign(points, low, high)
        assert (nearest == distances.argmin(1)).all() and (distance == distances.min(1)).all()
    assert kept < 200 * 10


def test_large_numbers_stay_exact():
    points = np.array([[2**27, -(2**27)], [2**27 - 1, -(2**27)]])
    nearest, distance = Centroids(points).assign(points.astype("<i4"), points.min(0), points.max(0))
    assert nearest.tolist() == [0, 1] and distance.tolist() == [0, 0]


def test_no_or_few_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cluster_vectors(empty).members.count() == 0
    one = spark.createDataFrame([(None, [0.5] * 64), (None, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in cluster_vectors(one).members.collect()] == [(None, 0, 0)] * 2
