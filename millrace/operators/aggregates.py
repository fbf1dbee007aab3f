"""Grouped aggregates; Spark plans each as a partial then a final aggregate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F


def row_count(df: DataFrame, out: str = "n_rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, out: str = "total") -> DataFrame:
    """Sum of ``measure`` per key; nulls are skipped, an all-null group sums to null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(out))


def sum_with_label(df: DataFrame, key: str, label: str, measure: str,
                   out: str = "total") -> DataFrame:
    """Sum per ``key``, keeping the smallest non-null ``label`` of each key."""
    return df.groupBy(key).agg(F.min(label).alias(label), F.sum(measure).alias(out))


def avg_and_count_by(df: DataFrame, keys: Sequence[str], measure: str,
                     mean_out: str = "mean", count_out: str = "n") -> DataFrame:
    """Mean of ``measure`` and its number of non-null values, in one pass."""
    return df.groupBy(*keys).agg(F.avg(measure).alias(mean_out),
                                 F.count(measure).alias(count_out))


def collect_by(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """Per key, the list of ``value`` sorted ascending, duplicates kept.

    Values are counted per (key, value) first, so repeated values cross the
    shuffle once per partition and a hot key does not ship every copy.
    """
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = per_value.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"),
                                             F.col("_copies").cast("int").alias("c"))))
        .alias("_parts"))
    return grouped.select(key, F.flatten(F.transform(
        "_parts", lambda p: F.array_repeat(p["v"], p["c"]))).alias(out))


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view and run ``query`` over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
