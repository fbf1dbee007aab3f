"""Vectors as whole numbers, and sums over all of them that Spark adds up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Whole numbers lie between minus and plus this, so that squared distances of 64 components fit 64 bits.
LARGEST = 1 << 27


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def to_whole(vector: Column) -> Column:
    """floor(1024 * x) of every component, limited to ``LARGEST`` either way."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, limit), -limit)).cast("int"))


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def add_up(rows: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all rows of the column ``vector``, whose results all have one shape.

    Each task adds up its own rows and hands on one number per element. Sums of
    whole numbers are exact and come back as Python integers.
    """
    zero = measure(np.zeros((0, size), np.int64))
    exact = zero.dtype.kind == "i"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            if batch.num_rows:
                total += measure(as_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    value = F.sum(F.col("value").cast("decimal(38,0)") if exact else F.col("value"))
    found = rows.select("vector").mapInArrow(run, f"place long, value {'long' if exact else 'double'}")
    total = np.zeros(zero.size, object if exact else np.float64)
    for place, number in found.groupBy("place").agg(value).collect():
        total[place] = int(number) if exact else number
    return total.reshape(zero.shape)
