"""Approximate aggregates that keep memory bounded at any data size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from millrace.operators.joins import exclude_values


def approx_distinct(df: DataFrame, col: str, lg_config_k: int = 14, out: str = "n_distinct",
                    keys: Sequence[str] = ()) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ``col`` values, as a double.

    Uses the DataSketches HLL sketch with 2^lg_config_k buckets (relative
    standard error about 1.04 / sqrt(2^lg_config_k): 0.8% at 14, 0.4% at
    16). Small cardinalities stay in the sketch's exact list mode, so a
    handful of values is not thrown off by one bucket collision. Sketches
    merge map-side: one per group and partition is shuffled, and streaming
    state holds one per group.
    """
    # The sketch skips empty strings, so text is counted behind a fixed prefix.
    value = F.concat(F.lit("="), F.col(col).cast("string"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("double").alias(out)
    return df.groupBy(*keys).agg(est) if keys else df.agg(est)


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     probabilities: Sequence[float], outs: Sequence[str],
                     accuracy: int = 10_000, count_out: str | None = "n") -> DataFrame:
    """Per group, Greenwald-Khanna quantile estimates with rank error n / accuracy."""
    q = F.percentile_approx(col, list(probabilities), accuracy)
    aggs = [F.count(col).alias(count_out)] if count_out else []
    grouped = df.groupBy(*keys).agg(*aggs, q.alias("_q"))
    return grouped.select(*keys, *([count_out] if count_out else []),
                          *[F.col("_q")[i].alias(o) for i, o in enumerate(outs)])


def frequent_values(df: DataFrame, col: str, k: int, tracked: int = 10_000, out: str = "n_est") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with estimated counts: ``col``, ``out`` (double).

    Spark's ``approx_top_k`` keeps at most ``tracked`` counters per task and
    merges them. An estimate is never below the true count and exceeds it by at
    most 3.5 / ``tracked`` of all values. The sketch reports only values that stand
    out; where fewer than ``k`` do, the rest is nearly even, and the list is
    filled up by counting the other values. Nulls do not count.
    """
    values = df.select(col).filter(F.col(col).isNotNull())
    top = values.agg(F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(tracked)).alias("_top"))
    found = top.select(F.inline("_top")).toDF(col, out).withColumn(out, F.col(out).cast("double")).collect()
    # At most k rows.
    listed = df.sparkSession.createDataFrame(found, T.StructType([df.select(col).schema[0], T.StructField(out, T.DoubleType())]))
    if len(found) < k:
        others = exclude_values(values, listed, col).groupBy(col).agg(F.count(F.lit(1)).cast("double").alias(out))
        listed = listed.unionByName(others.orderBy(F.desc(out), col).limit(k - len(found)))
    return listed.orderBy(F.desc(out), col)
