"""Joins against value lists and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a lookup join treats as frequent: every key with more than one in this many rows is among them.
FREQUENT_KEYS = 1000


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _join(df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str) -> DataFrame:
    return df.join(other.select(*_keys(on)).distinct(), _keys(on), how)


def exclude_values(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Remove every row whose key occurs in ``other``; duplicates of the rest stay.

    This is an anti join, unlike ``subtract`` (which also removes duplicates)
    or ``exceptAll`` (which removes one copy per match).
    """
    return _join(df, other, on, "left_anti")


def keep_values(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep only rows whose key occurs in ``other`` (a semi join)."""
    return _join(df, other, on, "left_semi")


def frequent_keys(counts: DataFrame, on: str | Sequence[str], n: str, limit: int = FREQUENT_KEYS) -> DataFrame:
    """The ``limit`` keys with the highest count ``n``, from one row per key."""
    return counts.orderBy(F.desc(n), *_keys(on)).limit(limit).select(*_keys(on))


def join_lookup(rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], frequent: DataFrame | None = None) -> DataFrame:
    """Left join with a table that has one row per key, however unevenly ``rows`` use the keys.

    Rows of the most frequent keys stay where they are and meet a broadcast
    copy of those keys' few lookup rows; only the others are shuffled, so no
    task receives all rows of a common key. Rows with a null key match nothing
    and are not shuffled either. ``frequent`` names the frequent keys if they
    are known, else they are counted. ``rows`` is read up to three times: pass
    a stored table if it is expensive.
    """
    keys = _keys(on)
    if frequent is None:
        frequent = frequent_keys(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), keys, "_rows")
    few_keys = F.broadcast(frequent)
    missing = reduce(lambda one, other: one | other, (F.col(key).isNull() for key in keys))
    marked = (rows.join(few_keys.withColumn("_frequent", F.lit(True)), keys, "left")
              .withColumn("_frequent", F.coalesce("_frequent", missing)))
    in_place = marked.filter("_frequent").join(F.broadcast(lookup.join(few_keys, keys, "left_semi")), keys, "left")
    shuffled = marked.filter("NOT _frequent").join(lookup, keys, "left")
    return in_place.unionByName(shuffled).drop("_frequent")
