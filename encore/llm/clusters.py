"""Clusters of vectors around centroids, with blocks of vectors that skip distant centroids.

Vectors are ordered along a Hilbert curve, so that neighbours on it are close to
each other, and stored in blocks with the smallest and largest value of each
component. From this box alone a block knows which centroids can't be the nearest
of any vector in it. Only the others are compared with its vectors, exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
BLOCK_VECTORS = 256
# The curve runs through the components that vary most, with so many bits of each.
CURVE_COMPONENTS = 8
CURVE_BITS = 7
# Larger whole numbers count as this one, so that every distance fits a long.
LARGEST = 2**27
# Below this, sums of products are exact in floating point, which is faster.
EXACT_IN_DOUBLE = 2**53


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers from 0 to 2**bits - 1.

    Works from the highest bit down. At each bit, the points of one half-space
    are reflected or get two axes swapped, so that the curve enters each
    sub-cube where it left the one before.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def _matrix(column: pa.Array, components: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * value)."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)
    return np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64)


def usable_vectors(vectors: DataFrame, key: str, vector: str, components: int) -> DataFrame:
    """``key`` and ``vector`` of the rows with the right number of finite components."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.select(F.col(key).alias("key"), values.alias("vector")).where(
        (F.size("vector") == components) & F.coalesce(finite, F.lit(False))
    )


def _curve(vectors: DataFrame, components: int, scale: float) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The components that vary most, with their smallest value and range."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"], components, scale).astype(np.float64)
            if len(points):
                columns = [np.arange(components), np.full(components, len(points)), points.sum(0), (points**2).sum(0)]
                columns += [points.min(0), points.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["component", "n", "total", "squares", "low", "high"]
    found = vectors.mapInArrow(measure, "component long, n long, total double, squares double, low double, high double")
    rows = found.groupBy("component").agg(
        (F.sum("squares") / F.sum("n") - (F.sum("total") / F.sum("n")) ** 2).alias("variance"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    best = sorted(rows.collect(), key=lambda row: (-row["variance"], row["component"]))[:CURVE_COMPONENTS]
    low = np.array([row["low"] for row in best])
    return [row["component"] for row in best], low, np.array([row["high"] for row in best]) - low + 1


def zone_blocks(vectors: DataFrame, components: int = COMPONENTS, scale: float = SCALE) -> DataFrame:
    """Usable vectors in blocks along the curve: ``keys``, ``points``, ``low`` and ``high``.

    ``points`` holds the whole numbers floor(scale * value), 32 bits each, and
    ``low`` and ``high`` their bounds in each component.
    """
    chosen, low, width = _curve(vectors, components, scale)
    kind = vectors.schema["key"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"], components, scale)
            cells = (points[:, chosen] - low) / width * (1 << CURVE_BITS)
            keys = hilbert_keys(cells, CURVE_BITS) if chosen else np.zeros(0, np.int64)
            packed = pa.array([row.tobytes() for row in points.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], packed, pa.array(keys)], names=["key", "point", "curve"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.arange(0, len(batch), BLOCK_VECTORS)
            parts = [batch.slice(start, BLOCK_VECTORS) for start in starts]
            packed = [b"".join(part["point"].to_pylist()) for part in parts]
            points = [np.frombuffer(data, "<i4").reshape(-1, components) for data in packed]
            keys = pa.ListArray.from_arrays(pa.array(np.append(starts, len(batch)), pa.int32()), batch["key"])
            bounds = [pa.array([edge(p, 0) for p in points], pa.list_(pa.int32())) for edge in (np.min, np.max)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(packed, pa.binary()), *bounds], names=names)

    names = ["keys", "points", "low", "high"]
    placed = vectors.mapInArrow(place, f"key {kind}, point binary, curve long")
    # Equal vectors may be many; their keys deal them out.
    order = ["curve", F.xxhash64("key")]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"keys array<{kind}>, points binary, low array<int>, high array<int>"
    return written(ordered.mapInArrow(gather, schema), "vector-blocks")


class Centroids:
    """Whole-number centroids that assign blocks of points exactly."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.squares = (points**2).sum(1)

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The centroids that may be the nearest of some point in a box, in order.

        A centroid is out if every point of the box is nearer to the one at the
        box's centre. The difference of both squared distances changes evenly
        along each component, so its least value lies in a corner.
        """
        centre = int(((2 * self.points - low - high) ** 2).sum(1).argmin())
        away = self.points - self.points[centre]
        least = self.squares - self.squares[centre] - 2 * np.maximum(away * low, away * high).sum(1)
        return np.flatnonzero(least <= 0)

    def assign(self, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each point, the first of equally near ones, and its squared distance."""
        among = self.candidates(low, high)
        reach = int(max(np.abs(self.points).max(), np.abs(low).max(), np.abs(high).max()))
        kind = np.float64 if 4 * reach**2 * points.shape[1] < EXACT_IN_DOUBLE else np.int64
        products = points.astype(kind) @ self.points[among].T.astype(kind)
        distances = self.squares[among] - 2 * products.astype(np.int64)
        nearest = distances.argmin(1)
        own = (points.astype(np.int64) ** 2).sum(1)
        return among[nearest], distances[np.arange(len(points)), nearest] + own

    def digest(self, cluster: int) -> str:
        """SHA-256 of a centroid's components as decimal numbers between commas."""
        return hashlib.sha256(",".join(map(str, self.points[cluster].tolist())).encode()).hexdigest()


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for data, low, high in zip(batch["points"], batch["low"], batch["high"]):
        bounds = [np.array(edge.as_py(), np.int64) for edge in (low, high)]
        yield np.frombuffer(data.as_buffer(), "<i4").reshape(-1, len(bounds[0])), *bounds


def move_centroids(blocks: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid moved to the mean of its vectors, rounded down; one without any stays."""
    clusters, components = centroids.points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, components), np.int64)
        for batch in batches:
            for points, low, high in _blocks(batch):
                nearest, _ = centroids.assign(points, low, high)
                counts += np.bincount(nearest, minlength=clusters)
                np.add.at(sums, nearest, points)
        columns = [pa.array(np.arange(clusters)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    partial = blocks.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(components)]
    points = centroids.points.copy()
    for cluster, n, *sums in partial.groupBy("cluster").agg(F.sum("n"), *totals).where("`sum(n)` > 0").collect():
        points[cluster] = [total // n for total in sums]
    return Centroids(points)


@dataclass
class Clustering:
    """``members`` has ``key``, ``cluster`` and ``distance``, the squared one to the centroid."""

    members: DataFrame
    centroids: Centroids


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: float = SCALE,
    seed: int = 1,
) -> Clustering:
    """Assign every usable vector to the nearest of ``clusters`` centroids.

    A vector is usable if it has ``components`` values, none of them null or
    infinite or not a number; others are left out. Values are first turned into
    whole numbers, floor(scale * value). The first centroids are the vectors with
    the smallest hash of ``seed`` and key; with fewer vectors there are fewer
    clusters. In each round centroids move to the mean of their vectors.
    """
    found = usable_vectors(vectors, key, vector, components)
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("key").cast("string")), 256)
    first = found.orderBy(draw, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = Centroids(_matrix(first, components, scale))
    blocks = zone_blocks(found, components, scale)
    for _ in range(rounds if len(first) else 0):
        centroids = move_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [centroids.assign(*block) for block in _blocks(batch)]
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([batch["keys"].flatten(), *columns], names=["key", "cluster", "distance"])

    kind = found.schema["key"].dataType.simpleString()
    members = written(blocks.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "cluster-members")
    return Clustering(members.withColumnRenamed("key", key), centroids)
