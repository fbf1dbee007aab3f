"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size, and every group is
packed on its own. A document longer than a sequence first gives full
sequences; what remains of each is placed first-fit decreasing: the longest
piece first, each into the first bin with room, which a tournament tree over
the bins' free space finds in logarithmic time. There are as many bins as the
remainders fill, so pieces left over are cut to close the gaps, and fewer
tokens than one sequence stay; they form sequences whose lengths are powers of
two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.vocabularies import SPECIAL, Remembered, load_vocabulary, share_vocabulary

GROUP_TOKENS = 4_000_000
#: Rarer pieces seldom come again: remembering more of them takes memory and saves no time.
REMEMBERED_PIECES = 200_000
ID = np.dtype("<u4")


class FreeSpace:
    """Tournament tree over bins: every inner node holds the most free space below it."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._leaves = 1 << max(0, bins - 1).bit_length()
        room = np.zeros(2 * self._leaves, np.int64)
        room[self._leaves:self._leaves + bins] = capacity
        for level in range(self._leaves.bit_length() - 2, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            room[nodes] = np.maximum(room[2 * nodes], room[2 * nodes + 1])
        self.room: list[int] = room.tolist()

    def first_fit(self, size: int) -> int:
        """The first bin with room for ``size``, or -1."""
        room, node = self.room, 1
        if room[1] < size:
            return -1
        while node < self._leaves:
            node *= 2
            if room[node] < size:
                node += 1
        return node - self._leaves

    def free(self, at: int) -> int:
        return self.room[self._leaves + at]

    def take(self, at: int, size: int) -> None:
        """Use ``size`` of a bin's space."""
        room, node = self.room, self._leaves + at
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: (document, start, length, sequence, offset) of every piece."""
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc))
    bins = sum(size for size, _ in rest) // capacity
    space = FreeSpace(bins, capacity)
    unplaced = []
    for size, doc in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        at = space.first_fit(size)
        if at < 0:
            unplaced.append((size, doc))
        else:
            pieces.append((doc, lengths[doc] - size, size, sequence + at, capacity - space.free(at)))
            space.take(at, size)
    # Gaps of the bins, then ever smaller powers of two for fewer tokens than one sequence.
    gaps = [(sequence + at, capacity - space.free(at), space.free(at)) for at in range(bins) if space.free(at)]
    left = sum(size for size, _ in rest) - bins * capacity
    sizes = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
    gaps += [(sequence + bins + n, 0, size) for n, size in enumerate(sizes)]
    slots = iter(gaps)
    target, offset, free = next(slots, (0, 0, 0))
    for size, doc in unplaced:
        start = lengths[doc] - size
        while size:
            if not free:
                target, offset, free = next(slots)
            part = min(size, free)
            pieces.append((doc, start, part, target, offset))
            start, size, offset, free = start + part, size - part, offset + part, free - part
    return pieces


@lru_cache(maxsize=2)
def _piece_ids(text: str) -> Remembered:
    vocabulary = load_vocabulary(text)
    tokenize = vocabulary.tokenizer.model.tokenize

    def ids(piece: str) -> bytes:
        found = ([vocabulary.special[piece[1:]]] if piece[0] == SPECIAL
                 else [token.id for token in tokenize(vocabulary.symbols(piece))])
        return np.array(found, ID).tobytes()

    return Remembered(ids, REMEMBERED_PIECES)


def pack_documents(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 2048, end_id: int = 1, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack every text, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens`` (with the end), ``sequence_id``,
    ``offset`` (position in the sequence, without gaps) and ``token_ids``
    (little-endian unsigned 32-bit integers). Every token lies in exactly one
    piece. Null and empty texts consist of the end alone; rows with equal ids
    are packed one by one; other columns are not returned. A task holds one
    group of about ``group_tokens`` tokens at a time. ``capacity`` is a power
    of two.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    end = np.array([end_id], ID).tobytes()
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType)] + [
        T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")
    ] + [T.StructField("token_ids", T.BinaryType())])
    width = ID.itemsize

    def packed(keys: list, ids: list[bytes], first: int, key_type: pa.DataType) -> tuple[int, Iterator[pa.RecordBatch]]:
        lengths = [len(i) // width for i in ids]
        pieces = sorted(pack_lengths(lengths, capacity), key=lambda piece: piece[3:])

        def batches() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(pieces), 1000):
                doc, start, length, sequence, offset = zip(*pieces[at:at + 1000])
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc], key_type), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array([lengths[d] for d in doc], pa.int64()),
                    pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                    pa.array([ids[d][s * width:(s + n) * width] for d, s, n in zip(doc, start, length)], pa.binary()),
                ], names=schema.names)

        return first + pieces[-1][3] + 1, batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, known = load_vocabulary(shared.value).pieces, _piece_ids(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        keys, ids, size = [], [], 0
        for batch in batches:
            key_type = batch.column(0).type
            for row in range(batch.num_rows):
                keys.append(batch.column(0)[row].as_py())
                ids.append(b"".join(map(known.__getitem__, cut(batch.column(1)[row].as_py() or ""))) + end)
                size += len(ids[-1])
                if size >= group_tokens * width:
                    sequence, found = packed(keys, ids, sequence, key_type)
                    yield from found
                    keys, ids, size = [], [], 0
        if keys:
            yield from packed(keys, ids, sequence, key_type)[1]

    # Texts take part, so that rows without an id are spread and ordered too.
    order = F.xxhash64(docs[doc_id], docs[text])
    dealt = docs.select(docs[doc_id].alias("key"), docs[text].alias("text"), order.alias("deal")).repartition("deal")
    # A fixed order within each partition makes a repeated task pack the same groups again.
    return dealt.sortWithinPartitions("deal", "key").select("key", "text").mapInArrow(run, schema)
