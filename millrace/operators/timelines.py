"""Neighbours and sessions in time, for keys that may hold any share of all rows.

A window over a whole key is sorted by one task. Here windows run per key and
slice of time, and the edges of the slices are put together afterwards, from one
row per slice. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _slice(at: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(at) / seconds)


def with_previous(rows: DataFrame, keys: Sequence[str], at: str, ties: Sequence[str], carry: Sequence[str],
                  out: str = "previous", slice_seconds: int = DAY, once: bool = False) -> DataFrame:
    """Add the columns ``carry`` of the row before, as a struct; null for the first row of a key.

    Rows of a key are ordered by the timestamp ``at`` and then ``ties``. Rows
    without a timestamp come first; those without a key are left out. With
    ``once``, only the first of a key's rows with the same timestamp is kept.
    """
    piece = [*keys, "_slice"]
    inside = Window.partitionBy(*piece).orderBy(at, *ties)
    sliced = rows.withColumn("_slice", F.coalesce(_slice(at, slice_seconds), F.lit(-(1 << 62))))
    if once:
        sliced = (sliced.withColumn("_earlier", F.lag(at).over(inside))
                  .filter(F.col("_earlier").isNull() | (F.col("_earlier") != F.col(at))).drop("_earlier"))
    # Windows over plain columns on both sides of the join, so that Spark shuffles the rows once for both.
    near = sliced.withColumn(out, F.when(F.lag(F.lit(True)).over(inside),
                                         F.struct(*[F.lag(c).over(inside).alias(c) for c in carry])))
    last = (sliced.withColumn("_more", F.lead(F.lit(True)).over(inside)).groupBy(*piece)
            .agg(F.first(F.when(F.col("_more").isNull(), F.struct(*carry)), ignorenulls=True).alias("_last")))
    edges = last.select(*piece, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_before"))
    return near.join(edges, piece).withColumn(out, F.coalesce(out, "_before")).drop("_slice", "_before")


def with_session(rows: DataFrame, keys: Sequence[str], at: str, quiet_seconds: int, out: str = "session",
                 slice_seconds: int = DAY) -> DataFrame:
    """Add the start of the session that a row belongs to: more than ``quiet_seconds`` without a row end one.

    Rows without a timestamp ``at`` must have been left out.
    """
    piece = [*keys, "_slice", "_start"]
    inside = Window.partitionBy(*keys, "_slice").orderBy(at)

    def starts(time: str, before: Column) -> Column:
        return F.when(before.isNull() | (F.unix_seconds(time) - F.unix_seconds(before) > quiet_seconds), F.col(time))

    near = (rows.withColumn("_slice", _slice(at, slice_seconds))
            .withColumn("_start", starts(at, F.lag(at).over(inside)))
            .withColumn("_start", F.last("_start", ignorenulls=True).over(inside)))
    whole = Window.partitionBy(*keys).orderBy("_start")
    parts = (near.groupBy(*piece).agg(F.max(at).alias("_end"))
             .withColumn(out, starts("_start", F.lag("_end").over(whole)))
             .withColumn(out, F.last(out, ignorenulls=True).over(whole)).drop("_end"))
    return near.join(parts, piece).drop("_slice", "_start")
