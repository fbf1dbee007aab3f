"""Vectorised access to the words and bytes of many texts at once.

Tasks receive texts as Arrow columns. These helpers view such a column as one
byte array with row offsets, so that words, windows and their hashes are
computed by numpy over whole slices of rows. Slices are bounded in bytes, so a
task's memory does not depend on the length of the column; a single text
longer than the bound forms a slice of its own.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, which is safe on UTF-8. Hashes are 64 bits
wide: a polynomial over byte values modulo 2**64, finished by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _table(base: int, needed: int) -> np.ndarray:
    # Workers keep these tables, so they are no longer than the sums of a slice unless one text is.
    size = SLICE_BYTES + 1
    return _powers(base, size if needed <= size else 1 << int(needed).bit_length())[:needed]


@dataclass
class Texts:
    """Consecutive texts: row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def prefix_sums(self, fold_case: bool = False) -> np.ndarray:
        """Running polynomial sums from which any range of bytes can be hashed."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        terms = (_FOLDED if fold_case else _EXACT)[self.data]
        terms *= _table(_MULTIPLIER, len(terms))
        np.cumsum(terms, out=sums[1:])
        return sums

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of every row (plus the total)."""
        ink = ~_SPACE[self.data]
        first, last = ink.copy(), ink.copy()
        first[1:] &= ~ink[:-1]
        last[:-1] &= ~ink[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(ink))]
        first[inner] |= ink[inner]
        last[inner - 1] |= ink[inner - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte range, equal for equal bytes wherever they stand."""
    spans = sums[ends] - sums[starts]
    spans *= _table(_INVERSE, len(sums))[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def sequence_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring items (``len(items) - size + 1`` of them)."""
    count = max(0, len(items) - size + 1)
    total = np.zeros(count, np.uint64)
    for offset in range(size):
        total *= _STEP
        total += items[offset:offset + count]
    return mix(total + np.uint64(size))


def as_texts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into row ranges of about ``limit`` bytes; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, stop, Texts(data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop


def _map_slices(docs: DataFrame, source: str, slices: Callable[[pa.Array], Iterator[tuple[int, int, dict]]],
                new: T.StructType, keep: list[str] | None) -> DataFrame:
    names = new.fieldNames()
    kept = [name for name in (docs.columns if keep is None else keep) if name not in names]
    schema = T.StructType([docs.schema[name] for name in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, found in slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, stop - start)
                columns = [found[n] if isinstance(found[n], pa.Array) else pa.array(found[n]) for n in names]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, names=kept + names)

    # The source column travels last, under no name that could clash.
    return docs.select(*(docs[name] for name in kept), docs[source].alias("__source")).mapInArrow(run, schema)


def map_texts(docs: DataFrame, text: str, fn: Callable[[Texts], dict[str, np.ndarray | pa.Array]],
              new: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Add the columns of ``new``, computed by ``fn`` from slices of texts, to every row.

    ``keep`` lists the input columns of the result (all by default); an input
    column named like a new one is replaced. ``fn`` returns one value per row
    and column; rows stay where they are, so nothing is shuffled.
    """
    def slices(column: pa.Array) -> Iterator[tuple[int, int, dict]]:
        for start, stop, texts in as_texts(column):
            yield start, stop, fn(texts)

    return _map_slices(docs, text, slices, new, keep)


def map_strings(docs: DataFrame, text: str, fn: Callable[[pa.Array], dict[str, np.ndarray | pa.Array]],
                new: T.StructType, keep: list[str] | None = None, rows: int = 500) -> DataFrame:
    """Like ``map_texts``, but ``fn`` receives Arrow columns of up to ``rows`` values, nulls made empty."""
    def slices(column: pa.Array) -> Iterator[tuple[int, int, dict]]:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
        for start in range(0, len(column), rows):
            part = column.slice(start, rows)
            yield start, start + len(part), fn(part)

    return _map_slices(docs, text, slices, new, keep)
