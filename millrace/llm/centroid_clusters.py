"""Clusters of vectors around centroids, with a progressive search in the Walsh-Hadamard domain.

Vectors become whole numbers, so every distance is exact. The Walsh-Hadamard
transform keeps distances up to a constant factor and gathers what changes
slowly along a vector in its first coefficients. Squared differences are added
up coarse to fine. As soon as those seen so far exceed the whole distance to
another centroid, a centroid is strictly farther and drops out; the remaining
ones are compared on all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import stored
from millrace.llm.whole_vectors import add_up, as_matrix, is_finite, to_whole


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the rows, slowest-changing coefficients first.

    The number of columns is a power of two. Results are exact; Python integers
    replace 64-bit ones where squares could exceed them.
    """
    size = vectors.shape[1]
    out = vectors.astype(np.int64)
    if out.size and np.abs(out).max() * size >= 1 << 27:
        out = out.astype(object)
    half = 1
    while half < size:
        pairs = out.reshape(len(out), size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
        half *= 2
    return out[:, sequency_order(size)]


def sequency_order(size: int) -> np.ndarray:
    """Rows of the Hadamard matrix by their number of sign changes."""
    at = np.arange(size)
    bits = at[:, None] & at
    for shift in (16, 8, 4, 2, 1):
        bits ^= bits >> shift
    return np.argsort((np.diff(bits & 1, axis=1) != 0).sum(axis=1), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller number) and the squared distance, for every row."""
    size = vectors.shape[1]
    points, centres = transform(vectors), transform(centroids)
    if points.dtype != centres.dtype:
        points, centres = points.astype(object), centres.astype(object)
    everyone = np.arange(len(points))
    sums = np.zeros((len(points), len(centres)), points.dtype)
    alive = np.ones(sums.shape, bool)
    low, high = 0, max(1, size // 16)
    while low < size:
        for number in range(len(centres)):
            rows = np.flatnonzero(alive[:, number])
            sums[rows, number] += ((points[rows, low:high] - centres[number, low:high]) ** 2).sum(axis=1)
        if high < size:
            # The whole distance to the most promising centroid bounds that to the nearest one.
            likely = np.where(alive, sums, sums.max(initial=0) + 1).argmin(axis=1)
            rest = ((points[:, high:] - centres[likely, high:]) ** 2).sum(axis=1)
            alive &= sums <= (sums[everyone, likely] + rest)[:, None]
        low, high = high, min(size, high * 4)
    number = np.where(alive, sums, sums.max(initial=0) + 1).argmin(axis=1)
    return number, (sums[everyone, number] // size).astype(np.int64)


def _members(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each centroid, the number of vectors nearest to it and their componentwise sum."""
    number = nearest(vectors, centroids)[0]
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    np.add.at(sums, number, np.column_stack([np.ones(len(vectors), np.int64), vectors]))
    return sums


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", clusters: int = 8,
                    rounds: int = 10, dimension: int = 64, seed: int = 3) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids, moved ``rounds`` times to the mean of their vectors.

    Components x become floor(1024 * x), limited to 2**27 either way. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``. Means
    are rounded down; a centroid without vectors stays. ``dimension`` is a power
    of two.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all, null if beyond 64 bits) and ``centroid_sha256`` of the centroid's
    components joined by commas. Vectors that are null, have another number of
    components, or hold null or non-finite ones are left out. Repeated rows and
    ids count each time, and a null id counts as an empty text; with fewer
    vectors than clusters, there are as many clusters as vectors. Other columns
    are not returned.
    """
    usable = is_finite(vectors[embedding]) & (F.size(vectors[embedding]) == dimension)
    rows = stored(vectors.filter(usable).select(vectors[vec_id].alias("id"), to_whole(vectors[embedding]).alias("vector")), "whole-vectors")
    seeds = rows.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256),
                         "vector").limit(clusters)
    centroids = np.array([row.vector for row in seeds.collect()], np.int64).reshape(-1, dimension)
    for _ in range(rounds if len(centroids) else 0):
        before = centroids.copy()
        for number, (count, *sums) in enumerate(add_up(rows, dimension, lambda part: _members(part, before))):
            if count:
                centroids[number] = [value // count for value in sums]
        if (centroids == before).all():
            break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(as_matrix(batch.column(1), dimension), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)],
                                                 names=[vec_id, "cluster", "distance"])

    schema = f"`{vec_id}` {vectors.schema[vec_id].dataType.simpleString()}, cluster int, distance long"
    assigned = stored(rows.mapInArrow(run, schema), "nearest-centroids")
    inertias = {row[0]: int(row[1]) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fits = {number: value if value < 1 << 63 else None for number, value in {**inertias, None: sum(inertias.values())}.items()}
    # One row per cluster.
    table = [(number, fits[number], fits[None], hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
             for number in sorted(inertias)]
    names = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(vectors.sparkSession.createDataFrame(table, names)), "cluster").select(
        vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
