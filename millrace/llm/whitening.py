"""Whitened principal components of vectors, by spectral divide and conquer.

Two passes over the data give the mean and the covariance. The covariance is
small, and its eigenvectors come from polar decompositions: that of the matrix
shifted by a number between its eigenvalues is the sign of every eigenvalue, and
so yields the projector on the subspace of the larger ones. Both subspaces are
split again until single components are left. The components then travel to
the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import stored
from millrace.llm.whole_vectors import add_up, as_matrix, is_finite, to_whole

#: Added to every whole component.
OFFSET = 100_000
EPS = float(np.finfo(float).eps)
#: Components with less than this share of the variance are taken as having none.
NO_VARIANCE = 1e-13


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor, by dynamically weighted Halley steps on QR factors (QDWH)."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = EPS
    for _ in range(20):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        least = min(1.0, least * (a + b * least**2) / (1 + c * least**2))
        if np.linalg.norm(x - before) < 1e-14 * size:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces of larger and of smaller eigenvalues, or None if all are equal."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * EPS * np.linalg.norm(matrix):
        return None
    # The mean lies between the eigenvalues; should it equal one of them, a number near it does not.
    for step in (0.0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1, 0.3, -0.3):
        sign = polar_factor(matrix - (middle + step * spread) * np.eye(size))
        projector = (sign + sign.T + 2 * np.eye(size)) / 4
        rank = round(float(np.trace(projector)))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    else:
        return None
    basis = np.random.default_rng(0).normal(size=(size, rank))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    whole = np.linalg.qr(basis, mode="complete")[0]
    return basis, whole[:, rank:]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    found: list[np.ndarray] = []
    waiting = [np.eye(len(matrix))]
    while waiting and len(found) < count:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        parts = split((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if parts:
            waiting += [basis @ parts[1], basis @ parts[0]]
        else:
            found += list(basis.T)
    vectors = np.array(found[:count]).T
    return np.einsum("ij,ij->j", vectors, matrix @ vectors), vectors


def _sums_of_squares(deviations: np.ndarray) -> pa.Array:
    """Exact sums per row; null where they exceed 64 bits."""
    wrapped = (deviations * deviations).sum(axis=1)
    about = (deviations.astype(np.float64) ** 2).sum(axis=1)
    return pa.array(wrapped, mask=(wrapped < 0) | (about > 1.001 * 2.0**63))


def whiten_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 8) -> DataFrame:
    """Project vectors on their leading principal components and scale each to unit variance.

    Components c become x = floor(1024 * c) + 100000 (floor(1024 * c) limited to
    2**27 either way). Returns one row per vector and component: the id,
    ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (sum of (n * x - S)**2 over the dimensions, S being the sum of x; exact,
    null beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (largest difference between the
    covariance of the whitened values and the identity).

    Vectors that are null, empty, or hold null or non-finite components are left
    out, and so are those whose length is not the most common one. Repeated rows
    count each time. A component without variance has null as whitened value;
    without any variance ``explained`` is null too. Other columns are not
    returned.
    """
    usable = vectors.filter(is_finite(vectors[embedding]) & (F.size(vectors[embedding]) > 0))
    common = usable.groupBy(F.size(usable[embedding]).alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, n = common or (1, 0)
    rows = stored(usable.filter(F.size(usable[embedding]) == size).select(
        usable[vec_id].alias("id"), to_whole(usable[embedding]).alias("vector")), "whole-vectors")

    sums = add_up(rows, size, lambda part: part.sum(axis=0, dtype=np.int64) + OFFSET * len(part)).astype(np.int64)

    def deviations(part: np.ndarray) -> np.ndarray:
        return n * (part.astype(np.int64) + OFFSET) - sums

    def products(part: np.ndarray) -> np.ndarray:
        centred = deviations(part) / max(n, 1)
        return centred.T @ centred

    covariance = add_up(rows, size, products) / max(n, 1)
    values, axes = leading_components(covariance, min(components, size))
    total = float(np.trace(covariance))
    varies = values > NO_VARIANCE * total
    scaled = axes[:, varies] / np.sqrt(values[varies])

    def whitened_products(part: np.ndarray) -> np.ndarray:
        whitened = deviations(part) / max(n, 1) @ scaled
        return whitened.T @ whitened

    error = float(np.abs(add_up(rows, size, whitened_products) / max(n, 1) - np.eye(scaled.shape[1])).max()) if varies.any() else None
    explained = [float(value) / total if total else None for value in values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = deviations(as_matrix(batch.column(1), size))
            whitened = np.full((len(apart), len(values)), np.nan)
            whitened[:, varies] = apart / n @ scaled
            each = pa.array(np.repeat(np.arange(len(apart)), len(values)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(apart))),
                 pa.array(np.full(len(each), n)), _sums_of_squares(apart).take(each),
                 pa.array(whitened.ravel(), from_pandas=True), pa.array(explained * len(apart), pa.float64()),
                 pa.array([error] * len(each), pa.float64())],
                names=[vec_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"`{vec_id}` {vectors.schema[vec_id].dataType.simpleString()}, component int, n long, "
                                "deviation long, whitened double, explained double, identity_error double")
