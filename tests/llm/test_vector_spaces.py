"""Clusters and whitened components against plain versions over all vectors."""

import hashlib

import numpy as np
import pytest

from millrace.llm.centroid_clusters import cluster_vectors, nearest, transform
from millrace.llm.whitening import leading_components, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, component int"
ODD = [(900, None, 1), (901, [float("nan")] + [0.0] * 63, 1), (902, [None] * 64, 1), (903, [float("inf")] * 64, 1), (904, [], 1), (905, [1.0], 1)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    found = rng.normal(size=(300, 64)) * np.linspace(1, 3, 64) + rng.integers(0, 3, 300)[:, None]
    found[200:220] = found[0]
    return found


def test_transform_keeps_distances():
    matrix = transform(np.eye(64, dtype=np.int64))
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    assert ((np.diff(matrix.T, axis=1) != 0).sum(axis=1) == np.arange(64)).all()


@pytest.mark.parametrize("size", [5, 100_000, 1 << 27])
def test_search_equals_all_distances(size):
    rng = np.random.default_rng(size)
    points, centroids = rng.integers(-size, size, (400, 64)), rng.integers(-size, size, (9, 64))
    centroids[7] = centroids[2]
    centroids[5] = points[3]
    number, distance = nearest(points, centroids)
    full = ((points[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)
    assert distance.tolist() == full.min(axis=1).tolist()
    assert number.tolist() == [row.index(min(row)) for row in full.tolist()]


def test_clusters_equal_plain_rounds(spark, vectors):
    rows = [(n, v.tolist(), 0) for n, v in enumerate(vectors)]
    got = {r.vec_id: r for r in cluster_vectors(spark.createDataFrame(rows + ODD, SCHEMA).repartition(5)).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    first = sorted(range(len(whole)), key=lambda n: hashlib.sha256(f"3:{n}".encode()).hexdigest())[:8]
    centroids = whole[first].copy()
    for step in range(11):
        distances = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        number = distances.argmin(axis=1)
        if step < 10:
            for cluster in set(number.tolist()):
                centroids[cluster] = whole[number == cluster].sum(axis=0) // (number == cluster).sum()
    assert got.keys() == set(range(len(whole)))
    least = distances.min(axis=1)
    for n, row in got.items():
        digest = hashlib.sha256(",".join(map(str, centroids[number[n]])).encode()).hexdigest()
        assert tuple(row) == (n, number[n], least[n], least[number == number[n]].sum(), least.sum(), digest)


def test_few_or_no_vectors_give_as_many_clusters(spark):
    rows = [(1, [0.5] * 64, 0), (1, [0.5] * 64, 0), (None, [1e300] * 64, 0)]
    got = cluster_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()
    assert [r.distance for r in got] == [0, 0, 0] and sorted(r.vec_id or 0 for r in got) == [0, 1, 1]
    assert cluster_vectors(spark.createDataFrame(ODD, SCHEMA)).count() == 0


@pytest.mark.parametrize("eigenvalues", [range(1, 65), [3, 3, 3, 1, 1], [-1, 0, 1], [0, 0, 0, 5], [0] * 6, [2], 10.0 ** -np.arange(30)])
def test_components_are_eigenvectors(eigenvalues):
    values = np.array(eigenvalues, float)
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found, axes = leading_components((matrix + matrix.T) / 2, 8)
    scale = max(np.abs(values).max(), 1)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-13 * scale, rtol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * scale, rtol=0)


def test_whitened_values_equal_a_plain_decomposition(spark, vectors):
    rows = [(n, v.tolist(), 0) for n, v in enumerate(vectors)]
    got = whiten_vectors(spark.createDataFrame(rows + ODD, SCHEMA).repartition(5)).collect()
    whole = np.floor(vectors * 1024).astype(np.int64) + 100_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    plain = centred @ axes[:, :8] / np.sqrt(values[:8])
    found = np.zeros((n, 8))
    for row in got:
        found[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.deviation == ((n * whole[row.vec_id] - sums) ** 2).sum() and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
    assert len(got) == 8 * n
    assert np.allclose(found * np.sign(found[0] * plain[0]), plain, atol=1e-8)


def test_vectors_without_variance_have_no_whitened_value(spark):
    rows = [(1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (2, [5.0], 0)]
    got = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in got] == [(1, 0, None, None), (2, 0, None, None)] * 2
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
