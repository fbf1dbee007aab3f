"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A signature has 128 registers. Each keeps the smallest hash of its share of a
document's shingles in 16 bits: the number of leading zeros and the ten bits
after them, so that registers of different hashes rarely agree. Four registers
form a band of eight bytes; documents that agree in a band share a bucket.

Documents with equal shingle sets are one node from the start, and buckets with
the same members count once. Estimates of similarity, corrected for chance
agreement, decide which members of a bucket belong to one candidate cluster.
Within each cluster the full shingle sets then confirm links, most of them
skipped because both documents are already connected. Buckets and clusters
report only the links that join something, so rows follow the number of
documents and not the squares of group sizes, yet every pair that could join
two groups is examined. Large groups are dealt as pairs of blocks to many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.components import connected_components, stored
from millrace.llm.text_arrays import Texts, as_texts, map_texts, mix, range_hashes, sequence_hashes

SHINGLE_WORDS = 5
REGISTERS, BAND_REGISTERS = 128, 4
BANDS = REGISTERS // BAND_REGISTERS
#: Members of a block: signatures of a bucket, and texts of a cluster.
BUCKET_BLOCK, TEXT_BLOCK = 1024, 512
#: Chance that registers of two different smallest hashes agree.
CHANCE = 1 / 1024 * 0.75
#: An estimate may lie this many standard errors below the similarity it stands for,
#: where it selects candidates, and where the full sets are at hand to decide.
TOLERATED_ERRORS, TOLERATED_WITH_SETS = 5.0, 7.0

SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_sum", T.LongType()),
                          T.StructField("set_mix", T.LongType()), T.StructField("registers", T.BinaryType())])

# For every register, the order in which it borrows from others while it is empty.
_BORROW = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1).argsort(axis=1)


def shingle_sets(texts: Texts, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text, case of A-Z ignored.

    A text with fewer words than a shingle gives its whole sequence as one.
    """
    starts, ends, first = texts.words()
    hashes = range_hashes(texts.prefix_sums(fold_case=True), starts, ends)
    shingles = sequence_hashes(hashes, words)
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= words:
            yield np.unique(shingles[low:high - words + 1])
        else:
            yield sequence_hashes(hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a non-empty sorted set of hashes."""
    share = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57))
    filled = np.diff(np.append(share, len(shingles))) > 0
    # 52 bits below the register number, exact as floating-point numbers.
    least = (shingles[np.minimum(share, len(shingles) - 1)] >> np.uint64(5)) & np.uint64((1 << 52) - 1)
    fraction, exponent = np.frexp(least.astype(np.float64))
    registers = ((52 - exponent) << 10 | ((fraction - 0.5) * 2048).astype(np.int64) & 1023).astype(np.uint16)
    if not filled.all():
        empty, known = np.flatnonzero(~filled), np.flatnonzero(filled)
        registers[empty] = registers[known[np.argmin(_BORROW[np.ix_(empty, known)], axis=1)]]
    return registers


def _signatures(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
    sizes, sums, mixes, registers = [], [], [], []
    for shingles in shingle_sets(texts):
        sizes.append(len(shingles))
        sums.append(shingles.sum())
        mixes.append(np.bitwise_xor.reduce(mix(shingles)) if len(shingles) else 0)
        registers.append(registers_of(shingles).tobytes() if len(shingles) else None)
    return {"n_shingles": np.array(sizes, np.int64), "set_sum": np.array(sums, np.uint64).view(np.int64),
            "set_mix": np.array(mixes, np.uint64).view(np.int64), "registers": pa.array(registers, pa.binary())}


def _least_estimate(larger: np.ndarray, threshold: float, errors: float) -> np.ndarray:
    """The lowest estimate to expect of a pair at the threshold, by the size of its larger set.

    Registers sample the union of both sets without replacement. Empty ones repeat
    others, which then weigh more, and may borrow differently in both sets.
    """
    union = larger * (2 / (1 + threshold)) + 1
    used = np.minimum(REGISTERS * -np.expm1(-union / REGISTERS), union)
    empty = REGISTERS - used
    sampled = np.maximum(union - used, 1) / union / used + 2 * empty / REGISTERS**2
    return threshold - errors * np.sqrt(threshold * (1 - threshold) * sampled) - 1 / used


def joining_pairs(sizes: np.ndarray, registers: np.ndarray, blocks: np.ndarray, threshold: float,
                  linked: Callable[[int, int], bool] | None = None) -> Iterator[tuple[int, int]]:
    """Positions of similar members that connect parts of a group not connected before.

    A pair is considered if its estimate may reach the threshold and counts if
    ``linked`` agrees. If members come from two blocks, only pairs across
    blocks are considered; the others belong to the groups of a single block.
    """
    across = blocks.min() != blocks.max()
    errors = TOLERATED_WITH_SETS if linked else TOLERATED_ERRORS
    part = np.arange(len(sizes))
    for at in range(1, len(sizes)):
        estimate = ((registers[:at] == registers[at]).mean(axis=1) - CHANCE) / (1 - CHANCE)
        larger, smaller = np.maximum(sizes[:at], sizes[at]), np.minimum(sizes[:at], sizes[at])
        likely = (estimate >= _least_estimate(larger, threshold, errors)) & (smaller >= threshold * larger)
        if across:
            likely &= blocks[:at] != blocks[at]
        near = np.flatnonzero(likely)
        for one in near[np.argsort(-estimate[near])]:
            if part[one] != part[at] and (linked is None or linked(one, at)):
                part[part == part[at]] = part[one]
                yield int(one), at


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Cut rows that arrive sorted by their first ``keys`` columns into groups of equal keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        change = np.zeros(max(0, batch.num_rows - 1), bool)
        for column in batch.columns[:keys]:
            values = column.to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            part = batch.slice(low, high - low)
            if waiting and any(part.column(k)[0] != waiting[-1].column(k)[0] for k in range(keys)):
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting)


def in_blocks(groups: DataFrame, key: str, size: str, block: int) -> DataFrame:
    """Deal every group as pairs of blocks (``low``, ``high``) of at most about ``block`` members each."""
    blocks = F.ceil(F.col(size) / block)
    return (groups.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", size).repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "node"))


def _pair_batches(groups: Iterator[list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    for pairs in groups:
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], names=["a", "b"])


def _candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs that connect the members of every bucket whose signatures are similar."""
    def pairs(group: pa.Table) -> list[tuple[int, int]]:
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        nodes = group["node"].to_pylist()
        return [(nodes[a], nodes[b]) for a, b in joining_pairs(
            group["n_shingles"].to_numpy(), registers, group["block"].to_numpy(), threshold)]

    dealt = in_blocks(members, "key", "n", BUCKET_BLOCK)
    return dealt.select("key", "low", "high", "block", "node", "n_shingles", "registers").mapInArrow(
        lambda batches: _pair_batches(pairs(group) for group in sorted_groups(batches, 3)), "a long, b long").distinct()


def _links(clusters: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect each cluster's texts by overlaps of at least ``percent`` of their union."""
    def pairs(group: pa.Table) -> list[tuple[int, int]]:
        sets = [s for _, _, texts in as_texts(group["text"].combine_chunks()) for s in shingle_sets(texts)]
        nodes = group["node"].to_pylist()

        def linked(one: int, other: int) -> bool:
            common = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            return 100 * common >= percent * (len(sets[one]) + len(sets[other]) - common)

        found = joining_pairs(np.array([len(s) for s in sets]), np.array([registers_of(s) for s in sets]),
                              group["block"].to_numpy(), percent / 100, linked)
        return [(nodes[a], nodes[b]) for a, b in found]

    dealt = in_blocks(clusters, "component", "n", TEXT_BLOCK)
    return dealt.select("component", "low", "high", "block", "node", "text").mapInArrow(
        lambda batches: _pair_batches(pairs(group) for group in sorted_groups(batches, 3)), "a long, b long")


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable through links, the own one included) and ``kept``
    (whether that is the own id). Shingles are five words, case of A-Z ignored;
    a shorter text is one shingle. Documents without words link with nothing.
    Rows with a null id get a null component and are kept. Ids are whole
    numbers; rows that share an id are one document with several texts.
    """
    source = docs.select(docs[doc_id].cast("long").alias("node"), docs[text].alias("text"))
    signed = stored(map_texts(source, "text", _signatures, SIGNATURE, ["node"]), "signatures")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    nodes = stored(signed.filter("n_shingles > 0 AND node IS NOT NULL").groupBy(*same_set)
                   .agg(F.min("node").alias("node"), F.first("registers").alias("registers")), "shingle-sets")

    width = 2 * BAND_REGISTERS
    bands = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("registers"), band * width + 1, F.lit(width))))).alias("key"))
    buckets = (bands.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
               .filter("n > 1").groupBy("n", "members").agg(F.min("key").alias("key")))
    members = (bands.join(buckets.select("key", "n"), "key")
               .join(nodes.select("node", "n_shingles", "registers"), "node"))
    clusters = connected_components(_candidates(members, percent / 100))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    # The clusters grow with the corpus, so they are never broadcast to the texts.
    texts = source.join(clusters.join(sizes, "component").hint("merge"), "node")
    components = connected_components(_links(texts, percent))

    grouped = (signed.join(nodes.select(*same_set, F.col("node").alias("first")), same_set, "left")
               .join(components.withColumnRenamed("node", "first"), "first", "left"))
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "first", "node"))
    return grouped.select(F.col("node").cast(docs.schema[doc_id].dataType).alias(doc_id), "n_shingles",
                          component.alias("component_id"),
                          F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"))
