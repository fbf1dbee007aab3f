"""Sorting, top-k and consecutive numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.session import stored, work_path

# monotonically_increasing_id() keeps the row's position within its
# partition in the low 33 bits and the partition index above them.
_ROW_BITS = 33


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str] = ()) -> DataFrame:
    """Global sort on ``measure`` descending, then ``keys`` ascending as tie-break."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


def sort_with_tiebreak(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """Measure descending (nulls last), then key(s) ascending (nulls first)."""
    keys = [key] if isinstance(key, str) else list(key)
    return sort_by_measure(df, measure, keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with a 1-based ``rank`` column first.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task
    (TakeOrderedAndProject), so only k rows per partition move. The rank
    window then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank is None:
        return head
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def single_partition(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, then gather into one partition so it writes one ordered file.

    Coalescing a range-sorted result concatenates its partitions in order.
    Only for final, already aggregated results.
    """
    return df.orderBy(*order).coalesce(1)


def consecutive_index(df: DataFrame, order: Sequence[Column], out: str = "index",
                      num_partitions: int | None = None) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order`` without gathering them on one task.

    Rows are range-partitioned and sorted, tagged with their partition and
    position, and written once as a Parquet table under the shared
    checkpoint folder, so both passes below read the same tags (a rerun of
    the range sampling could otherwise cut partitions differently) and a
    lost executor does not lose them. Per-partition row counts (one row per
    partition) give each partition's offset. ``order`` must be a total order
    for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_path(spark, "consecutive-index")
    (df.repartitionByRange(n, *order)
     .sortWithinPartitions(*order)
     .withColumn("_row_id", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    part = F.shiftright("_row_id", _ROW_BITS)
    pos = F.col("_row_id").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    # One row per partition: a proven bound for the broadcast.
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + pos).alias(out)))


def values_at(counts: DataFrame, value: str, n: str, places: Sequence[int], slice_rows: int = 1 << 16) -> list:
    """The values at the given places, from 1, when every ``value`` stands ``n`` times in ascending order.

    Exact quantiles of any amount of data: ``counts`` has one row per distinct
    value, which are numbered without gathering them and then added up in
    slices. Only the values asked for reach the driver.
    """
    if not places:
        return []
    numbered = stored(consecutive_index(counts.select(value, n), [F.col(value)], out="_at")
                      .withColumn("_slice", F.floor(F.col("_at") / slice_rows)), "numbered-values")
    # One row per slice.
    slices = numbered.groupBy("_slice").agg(F.sum(n).alias("_size")).select(
        "_slice", (F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")).alias("_before"))
    upto = F.col("_before") + F.sum(n).over(Window.partitionBy("_slice").orderBy("_at"))
    here = F.filter(F.array(*[F.lit(place).cast("long") for place in sorted(set(places))]),
                    lambda place: (place <= F.col("_upto")) & (place > F.col("_upto") - F.col(n)))
    found = numbered.join(slices, "_slice").withColumn("_upto", upto).select(value, F.explode(here).alias("_place"))
    at = {row["_place"]: row[value] for row in found.collect()}
    return [at[place] for place in places]
