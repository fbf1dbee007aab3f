"""Near-duplicate vectors by tile products of 8-bit codes with exact error bounds.

Vectors with equal labels are dealt as pairs of blocks. Every vector is coded
as whole numbers from -127 to 127 and a scale, and the length of what the code
misses is known exactly. The product of two codes therefore bounds the cosine
from above; only pairs whose bound reaches the threshold are computed again in
double precision. Tiles report counts and one connecting link per vector, never
the pairs themselves. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components, stored
from millrace.llm.near_duplicates import in_blocks, sorted_groups

BLOCK = 1024


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of unit vectors (as whole numbers in float), their scales, and the length of each remainder."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    missed = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, missed


def similar_pairs(vectors: np.ndarray, blocks: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (first < second) of all pairs with cosine at or above the threshold.

    If vectors come from two blocks, only pairs across blocks are returned.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    codes, scale, missed = encode(unit)
    # Sums of products of whole numbers below 2**24 are exact in single precision.
    codes = codes.astype(np.float32 if codes.shape[1] * 127 * 127 < 1 << 24 else np.float64)
    across = blocks.min() != blocks.max()
    firsts, seconds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(unit), 256):
        rows = slice(low, low + 256)
        # |x.y - code(x).code(y)| <= |y| missed(x) + |code(x)| missed(y), and |code(x)| <= 1 + missed(x).
        bound = (codes[rows] @ codes.T).astype(np.float64) * scale[rows, None] * scale
        bound += missed[rows, None] + (1 + missed[rows, None]) * missed + 1e-9
        near = bound >= threshold
        near &= np.arange(len(unit)) > np.arange(low, low + len(near))[:, None]
        if across:
            near &= blocks[rows, None] != blocks
        one, other = np.nonzero(near)
        for at in range(0, len(one), 100_000):
            a, b = one[at:at + 100_000] + low, other[at:at + 100_000]
            good = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            firsts.append(a[good])
            seconds.append(b[good])
    return np.concatenate(firsts), np.concatenate(seconds)


def _smallest_reachable(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    part = np.arange(size)
    while len(one):
        least = np.minimum(part[one], part[other])
        before = part.copy()
        np.minimum.at(part, one, least)
        np.minimum.at(part, other, least)
        part = part[part]
        if (part == before).all():
            break
    return part


def find_near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                                label: str = "label", threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable, the own one
    included) and ``kept`` (whether that is the own id). Vectors without label,
    null or empty, of length zero, or with null or non-finite components link
    with nothing, nor do vectors of different dimensions. Rows with a null id
    get a null component and are kept. The work grows with the square of the
    largest label's distinct vectors, in tiles of bounded size.
    """
    rows = vectors.select(vectors[vec_id].cast("long").alias("node"), vectors[embedding].alias("vector"),
                          vectors[label].alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("node").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable).withColumn("dimension", F.size("vector"))
    groups = stored(rows.filter("usable").groupBy("label", "dimension", "vector").agg(
        F.min("node").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = groups.groupBy("label", "dimension").agg(F.count("*").alias("n"), F.min("node").alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, 3):
            flat = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
            one, other = similar_pairs(flat.reshape(len(nodes), -1), tile["block"].to_numpy(), threshold)
            links = (np.bincount(one, copies[other], len(nodes)) + np.bincount(other, copies[one], len(nodes))).astype(np.int64)
            part, found = _smallest_reachable(len(nodes), one, other), links > 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(nodes[part[found]]), pa.array(links[found])],
                                             names=["a", "b", "links"])

    tiles = in_blocks(groups.join(sizes, ["label", "dimension"]), "group", "n", BLOCK)
    links = stored(tiles.select("group", "low", "high", "block", "node", "copies", "vector")
                   .mapInArrow(run, "a long, b long, links long"), "vector-links")
    components = connected_components(links)
    found = (groups.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left")
             .select("label", "dimension", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    joined = rows.filter("usable").join(found, ["label", "dimension", "vector"]).select("node", "n_links", "component")
    alone = rows.filter("NOT usable").select("node", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("component"))
    return joined.unionByName(alone).select(
        F.col("node").cast(vectors.schema[vec_id].dataType).alias(vec_id), "n_links", F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("node"), F.lit(True)).alias("kept"))
