"""Token counts of texts by merging byte pairs, without producing tokens.

The symbols of a piece form a linked list and its adjacent pairs a heap. The
pair of lowest rank is merged first, the leftmost among equals, until no pair
is left that the vocabulary merges. Every merge removes one symbol, so the
count is the initial number of symbols less the merges.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.text_arrays import map_strings
from millrace.llm.vocabularies import SPECIAL, Remembered, Vocabulary, load_vocabulary, share_vocabulary

COUNTED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                        T.StructField("over_limit", T.BooleanType())])


class MergeCounter:
    """Counts the tokens of pieces. Symbols are numbered, those made by merge ``n`` as ``first + n``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        merged = {left + right: n for n, (left, right) in enumerate(vocabulary.merges)}
        initial = [symbol for symbol in vocabulary.ids if symbol not in merged]
        self._first = len(initial)
        self._numbers = {symbol: n for n, symbol in enumerate(initial)} | {
            symbol: self._first + n for symbol, n in merged.items()}
        self._width = self._first + len(merged)
        self._ranks = {self._numbers[left] * self._width + self._numbers[right]: n
                       for n, (left, right) in enumerate(vocabulary.merges)}

    def piece_length(self, piece: str) -> int:
        """Number of tokens of a piece."""
        if piece[0] == SPECIAL:
            return 1
        symbols = [*self._vocabulary.symbols(piece)]
        symbols[-1] += self._vocabulary.word_end
        return self.merged_length([self._numbers[symbol] for symbol in symbols])

    def merged_length(self, symbols: list[int]) -> int:
        """Number of symbols left after all merges."""
        size, width, rank_of = len(symbols), self._width, self._ranks.get
        # The rank at which each symbol merges with the next one, or -1.
        due = [rank_of(a * width + b, -1) for a, b in zip(symbols, symbols[1:])]
        heap = [rank * size + at for at, rank in enumerate(due) if rank >= 0]
        heapify(heap)
        due.append(-1)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        merges = 0
        while heap:
            rank, at = divmod(heappop(heap), size)
            if due[at] != rank:
                continue  # one of the two symbols has been merged since
            merges += 1
            due[after[at]] = -1
            symbols[at] = new = self._first + rank
            after[at] = beyond = after[after[at]]
            before[beyond] = at
            due[at] = rank = rank_of(new * width + symbols[beyond], -1) if beyond < size else -1
            if rank >= 0:
                heappush(heap, rank * size + at)
            ahead = before[at]
            if ahead >= 0:
                due[ahead] = rank = rank_of(symbols[ahead] * width + new, -1)
                if rank >= 0:
                    heappush(heap, rank * size + ahead)
        return size - merges


@lru_cache(maxsize=2)
def _lengths(text: str) -> Remembered:
    return Remembered(MergeCounter(load_vocabulary(text)).piece_length)


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", limit: int = 2048,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Counts are those of the tokenizers library for whole texts, without added
    begin or end tokens. Null and empty texts count 0. Rows are neither merged
    nor dropped, so repeated rows stay; an input column named like a new one is
    replaced. ``keep`` lists the input columns of the result (default: all).
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)

    def run(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        lengths = _lengths(shared.value)
        vocabulary = load_vocabulary(shared.value)
        counts = np.array([sum(map(lengths.__getitem__, vocabulary.pieces(t))) for t in texts.to_pylist()], np.int64)
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": counts, "over_limit": counts > limit}

    return map_strings(docs, text, run, COUNTED, keep)
