"""Near-duplicate vectors against all pairs in double precision."""

import numpy as np

from millrace.llm.embedding_duplicates import find_near_duplicate_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.vstack([base, base + rng.normal(size=base.shape) * 0.3, base[:5], base[:3] * 2]).astype(np.float32)
    labels = [int(n) % 2 for n in range(len(vectors))]
    rows = [(n, v.tolist(), label) for n, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, vectors[0].tolist(), None),
           (104, [None] + [1.0] * 15, 0), (105, [], 0), (106, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in find_near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.minimum(group, np.where(linked, group, len(vectors)).min(axis=1))
    for n in range(len(vectors)):
        assert (got[n].n_links, got[n].component_id, got[n].kept) == (linked[n].sum(), group[n], group[n] == n)
    assert all((got[n].n_links, got[n].component_id, got[n].kept) == (0, n, True) for n, _, _ in odd)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert find_near_duplicate_vectors(empty).count() == 0
