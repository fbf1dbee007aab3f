"""Removal of long passages that occur anywhere else in a corpus, found by suffix sorting.

A passage of ``length`` bytes is found by its rarest-looking part: the 100-byte
piece with the smallest hash among all in it. Equal passages agree on that
piece and on its place, so it is enough to compare passages that share it.
Neighbouring passages with one piece form a *span*; equal spans are repeated as
a whole and need no closer look. Where spans around one piece differ, at the
ends of repeated passages, their bytes are suffix-sorted in two stages: only
suffixes smaller than their successors are sorted directly, the others follow
from them by scanning buckets of first bytes. Common prefixes of neighbours in
that order then tell which passages repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.components import stored
from millrace.llm.near_duplicates import sorted_groups
from millrace.llm.text_arrays import Texts, as_texts, mix, range_hashes
from millrace.operators.joins import frequent_keys, join_lookup

PIECE = 100
#: Spans of one piece up to which they are sorted together; more are compared passage by passage.
GROUP_SPANS = 400
STRETCH = 12
#: Low bits of a piece's hash that give way to its position: enough for texts of 2 GiB.
POSITION_BITS = 31
#: The column that tells rows apart, whatever their ids.
ROW = "__row"


def spans_of(texts: Texts, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring passages that share their smallest piece, for every text."""
    size = len(texts.data)
    empty = {name: np.zeros(0, np.int64) for name in ("row", "piece", "span", "start", "windows", "ahead")}
    if size < length:
        return empty
    sums = texts.prefix_sums()
    at = np.arange(size - PIECE + 1)
    pieces = range_hashes(sums, at, at + PIECE)
    # Ties go to the leftmost piece: the position fills the low bits.
    least = (pieces & ~np.uint64((1 << POSITION_BITS) - 1)) | at.astype(np.uint64)
    reach, choices = 1, length - PIECE + 1
    while reach * 2 <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(least) - (choices - reach)], least[choices - reach:])
    chosen = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    row = np.searchsorted(texts.bounds, np.arange(len(chosen)), side="right") - 1
    inside = np.arange(len(chosen)) + length <= texts.bounds[row + 1]
    change = np.ones(len(chosen), bool)
    change[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(chosen))
    first, last = first[inside[first]], last[inside[first]]
    return {"row": row[first], "piece": pieces[chosen[first]].view(np.int64),
            "span": mix(range_hashes(sums, first, last + length - 1) + (chosen[first] - first).astype(np.uint64)).view(np.int64),
            "start": first - texts.bounds[row[first]], "windows": last - first, "ahead": chosen[first] - first}


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    size, raw = len(data), data.tobytes()
    following = np.append(data[1:].astype(np.int16), -1)
    turn = np.where(data != following, np.arange(size), size)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = data[turn] < following[turn]
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda at: raw[at:at + depth]), np.int64)
    heads = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([size - 1]))
    order: list[np.ndarray] = []

    def induce(found: np.ndarray, bucket: int) -> np.ndarray:
        """Place the larger suffixes one byte ahead; return those in the same bucket."""
        order.append(found)
        ahead = found[found > 0] - 1
        ahead = ahead[~smaller[ahead]]
        first = data[ahead]
        ranked = np.argsort(first, kind="stable")
        values, cuts = np.unique(first[ranked], return_index=True)
        for value, part in zip(values, np.split(ahead[ranked], cuts[1:])):
            if value != bucket:
                waiting[value].append(part)
        return ahead[first == bucket]

    for bucket in range(256):
        found = np.concatenate(waiting[bucket]) if waiting[bucket] else np.zeros(0, np.int64)
        while len(found):
            found = induce(found, bucket)
        if heads[bucket] < heads[bucket + 1]:
            induce(direct[heads[bucket]:heads[bucket + 1]], bucket)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, one: np.ndarray, other: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of pairs of suffixes, up to ``limit``."""
    lengths = np.zeros(len(one), np.int64)
    padded = np.append(data, np.zeros(limit + 16, np.uint8))
    active, step = np.arange(len(one)), np.arange(16)
    for done in range(0, limit, 16):
        same = padded[one[active, None] + done + step] == padded[other[active, None] + done + step]
        equal = same.all(axis=1)
        lengths[active] = done + np.where(equal, 16, same.argmin(axis=1))
        active = active[equal]
    return np.minimum(lengths, limit)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For every text, whether the passage at each start occurs elsewhere in the texts."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    room = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(len(data))
    order = suffix_order(data, length)
    # Only neighbours that both have a whole passage ahead can share one.
    whole = (room[order[:-1]] >= length) & (room[order[1:]] >= length)
    one, other = order[:-1][whole], order[1:][whole]
    equal = common_prefixes(data, one, other, length) >= length
    repeated = np.zeros(len(data), bool)
    repeated[one[equal]] = repeated[other[equal]] = True
    return [repeated[low:max(low, high - length)] for low, high in zip(bounds[:-1], bounds[1:])]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _find_spans(source: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, texts in as_texts(batch.column(1), 1 << 20):
                found = spans_of(texts, length)
                rows = pa.array(found.pop("row") + low)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), *map(pa.array, found.values())],
                                                 names=[ROW, *found])

    return source.mapInArrow(run, f"{ROW} long, piece long, span long, start long, windows long, ahead long")


def _cut_spans(docs: DataFrame) -> DataFrame:
    """The bytes of the listed spans of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = _unpack(batch.column(0)[row].as_py())
                cuts = batch.column(1)[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[name] for c in cuts], pa.int64()) for name in ("piece", "span", "spans", "ahead")]
                    + [pa.array([text[c["start"]:c["end"]] for c in cuts], pa.binary())],
                    names=["piece", "span", "spans", "ahead", "bytes"])

    return docs.select("packed", "cuts").mapInArrow(run, "piece long, span long, spans long, ahead long, bytes binary")


def _compare_spans(cut: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated passages in spans that share a piece."""
    def block(groups: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(groups)
        flags = repeated_windows(table["bytes"].to_pylist(), length)
        rows = [(piece, span, low, high) for piece, span, repeated in
                zip(table["piece"].to_pylist(), table["span"].to_pylist(), flags) for low, high in _runs(repeated)]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 4)],
                                          names=["piece", "span", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, spans = [], 0
        for group in sorted_groups(batches, 1):
            waiting.append(group)
            spans += len(group)
            if spans >= GROUP_SPANS:
                yield block(waiting)
                waiting, spans = [], 0
        if waiting:
            yield block(waiting)

    small = (cut.filter(F.col("spans") <= GROUP_SPANS).select("piece", "span", "bytes").repartition("piece")
             .sortWithinPartitions("piece", "span").mapInArrow(run, "piece long, span long, low long, high long"))
    return small.unionByName(_count_passages(cut.filter(F.col("spans") > GROUP_SPANS), length))


def _stretches(spans: DataFrame, length: int, step: int) -> DataFrame:
    """Runs of up to ``step`` neighbouring passages, with hashes of all their bytes and of their core.

    Runs are aligned to the piece, so equal passages fall into runs with equal
    cores: the bytes that all passages of a full run have in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                piece, span, ahead, raw = (column[row].as_py() for column in batch.columns)
                data = np.frombuffer(raw, np.uint8)
                sums = Texts(data, np.array([0, len(data)])).prefix_sums()
                full = np.arange(ahead % step - step, len(data) - length + 1, step)
                full = full[full + step > 0]
                low, high = np.maximum(full, 0), np.minimum(full + step, len(data) - length + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(low), piece)), pa.array(np.full(len(low), span)), pa.array(low),
                     pa.array(high), pa.array(range_hashes(sums, full + step - 1, full + length).view(np.int64)),
                     pa.array(range_hashes(sums, low, high + length - 1).view(np.int64)),
                     pa.array([raw[a:b + length - 1] for a, b in zip(low, high)], pa.binary())],
                    names=["piece", "span", "low", "high", "core", "whole", "bytes"])

    return spans.select("piece", "span", "ahead", "bytes").mapInArrow(
        run, "piece long, span long, low long, high long, core long, whole long, bytes binary")


def _count_passages(spans: DataFrame, length: int) -> DataFrame:
    """Repeated passages of pieces that stand in very many surroundings, which would overload a task.

    Equal stretches of twelve passages are repeated as a whole. Passages are
    counted one by one only where stretches have a core in common but differ.
    """
    stretches = stored(_stretches(spans, length, STRETCH), "stretches")
    kinds = stretches.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("piece", "span", "low")).alias("at"),
        F.first("bytes").alias("bytes"))
    equal = stretches.join(kinds.filter("n > 1").select("core", "whole"), ["core", "whole"]).select("piece", "span", "low", "high")
    mixed = kinds.join(kinds.groupBy("core").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("core"), "core")
    single = mixed.select("at.piece", "at.span", F.col("at.low").alias("first"), "bytes", F.explode(
        F.sequence(F.col("at.low"), F.col("at.low") + F.length("bytes") - length)).alias("low"))
    single = single.select("piece", "span", "low", (F.col("low") + 1).alias("high"), F.xxhash64(
        F.substring("bytes", (F.col("low") - F.col("first") + 1).cast("int"), F.lit(length))).alias("whole"))
    repeated = single.groupBy("whole").agg(F.count("*").alias("n")).filter("n > 1").select("whole")
    return equal.unionByName(single.join(repeated, "whole").select("piece", "span", "low", "high"))


def _merged(ranges: DataFrame) -> DataFrame:
    """Ranges of every span as one list, with those that touch or overlap joined."""
    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["low"].alias("low"), F.greatest(last["high"], new["high"]).alias("high"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["high"] >= new["low"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    # A span holds a few hundred passages at most, and so does its list.
    lists = ranges.groupBy("piece", "span").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges"))
    none = F.array().cast("array<struct<low:bigint,high:bigint>>")
    return lists.withColumn("ranges", F.aggregate("ranges", none, add))


def _pack(text: str | None) -> bytes:
    raw = (text or "").encode()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for the shuffle, as the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                packed = [_pack(text) for text in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(packed, pa.binary())],
                                                 names=[*part.schema.names[:-1], "packed"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields[:-1], T.StructField("packed", T.BinaryType())]))


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8; passages never cross documents, overlaps count,
    and all are judged on the input. Returns the input columns and ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_text``, the
    remaining bytes (binary, as a cut may fall inside a character). Null and
    empty texts stay empty; a repeated row is one more place where its passages
    occur. Rows are told apart by a number of their own, so ids play no part;
    input columns named like the new ones are replaced.
    """
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-texts")
    source = numbered.select(ROW, numbered[text].alias("text"))
    spans = stored(_find_spans(source, length), "passage-spans")
    pieces = stored(spans.groupBy("piece").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("differ"))
                    .filter("n > 1"), "shared-pieces")
    # Some pieces stand in very many texts; their spans stay where they are.
    places = stored(join_lookup(spans, pieces, "piece", frequent_keys(pieces, "piece", "n")).filter("n > 1").drop("n"),
                    "shared-spans")
    # Equal spans are one; those found once need a comparison with the others around their piece.
    distinct = stored(places.filter("differ").groupBy("piece", "span").agg(
        F.count("*").alias("n"), F.min(F.struct(ROW, "start", "windows", "ahead")).alias("at")), "distinct-spans")
    groups = distinct.groupBy("piece").agg(F.count("*").alias("spans"))
    cuts = join_lookup(distinct, groups, "piece").groupBy(f"at.{ROW}").agg(F.collect_list(F.struct(
        "piece", "span", "spans", "at.ahead", F.col("at.start").alias("start"),
        (F.col("at.start") + F.col("at.windows") + length - 1).alias("end"))).alias("cuts"))
    # Lists that grow with the corpus are never broadcast to the texts.
    texts = _packed(source).join(cuts.hint("merge"), ROW)
    partly = _merged(stored(_compare_spans(stored(_cut_spans(texts), "span-bytes"), length), "repeated-passages"))
    repeated = stored(distinct.select("piece", "span", "n").join(partly, ["piece", "span"], "left")
                      .filter("n > 1 OR ranges IS NOT NULL"), "repeated-spans")
    found = join_lookup(places.filter("differ"), repeated, ["piece", "span"], frequent_keys(repeated, ["piece", "span"], "n"))
    whole = F.array(F.struct(F.col("start").alias("low"), (F.col("start") + F.col("windows") + length - 1).alias("high")))
    edges = F.transform("ranges", lambda r: F.struct((F.col("start") + r["low"]).alias("low"),
                                                     (F.col("start") + r["high"] + length - 1).alias("high")))
    removed = (places.filter("NOT differ").select(ROW, whole.alias("removed"))
               .unionByName(found.filter("n IS NOT NULL").select(ROW, F.when(F.col("n") > 1, whole).otherwise(edges).alias("removed")))
               .groupBy(ROW).agg(F.flatten(F.collect_list("removed")).alias("removed")))

    new = T.StructType([T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
                       + [T.StructField("kept_text", T.BinaryType())])
    kept = [name for name in docs.columns if name not in (text, *new.fieldNames())]
    named = [numbered[name].alias(f"c{n}") for n, name in enumerate(kept)]
    carried = _packed(numbered.select(ROW, *named, numbered[text].alias("text")))
    joined = carried.join(removed.hint("merge"), ROW, "left")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for packed, ranges in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    raw, left, end, runs, gone = _unpack(packed), [], 0, 0, 0
                    for low, high in sorted((r["low"], r["high"]) for r in ranges or []):
                        if low > end or not runs:
                            left.append(raw[end:low])
                            runs, gone, end = runs + 1, gone + high - low, high
                        elif high > end:
                            gone, end = gone + high - end, high
                    rows.append((len(raw), gone, runs, b"".join(left) + raw[end:]))
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),))]
                yield pa.RecordBatch.from_arrays(part.columns[2:] + values, names=[*kept, *new.fieldNames()])

    return joined.select("packed", "removed", *(f"c{n}" for n in range(len(kept)))).mapInArrow(
        cut_out, T.StructType([docs.schema[name] for name in kept] + new.fields))
