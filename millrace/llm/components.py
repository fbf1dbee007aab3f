"""Connected components of large graphs, and tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared checkpoint folder and read it from there.

    Later steps neither repeat the work nor lose it with an executor.
    """
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of an undirected graph.

    ``edges`` holds columns ``a`` and ``b``; the result has one row per node
    that occurs in an edge between different nodes, with columns ``node`` and
    ``component``. Alternating star contractions need a number of passes that
    grows with the logarithm of the graph's size; every pass is a written table.
    """
    # Each pass reads its edges several times, so finding them must not be repeated.
    state, before = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges"), None
    while True:
        state = stored(_small_star(_large_star(state)), "components")
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
