"""Approximate answers against brute-force exact ones."""

import math
import os

from pyspark.sql import functions as F

from millrace import catalog
from millrace.operators.ordering import consecutive_index
from millrace.operators.sketches import approx_distinct, frequent_values
from millrace.plans import telemetry, words
from millrace.sources.files import read_table


def test_word_frequencies_approx_top_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {r.word: r.n for r in catalog.word_frequencies(spark, tables).collect()}
    total = sum(exact.values())
    e = total / 1000
    c20 = sorted(exact.values(), reverse=True)[19]
    got = catalog.word_frequencies_approx_top(spark, tables).collect()
    assert len(got) == 20 and len({r.word for r in got}) == 20
    for r in got:
        assert exact[r.word] <= r.n_est <= exact[r.word] + e
        assert exact[r.word] >= c20 - 2 * e
    returned = {r.word for r in got}
    assert all(w in returned for w, n in exact.items() if n > c20 + 2 * e)


def test_frequent_values_with_skew(spark):
    # One value holds a third of all rows.
    values = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)] + ["warm"] * 900 + [None] * 5000
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    got = {r.v: r.n_est for r in frequent_values(df, "v", 2).collect()}
    assert got == {"hot": 3000.0, "warm": 900.0}
    few = {r.v: r.n_est for r in frequent_values(df, "v", 2, tracked=100).collect()}
    assert 3000 <= few["hot"] <= 3000 + 0.035 * 9900 and 900 <= few["warm"] <= 900 + 0.035 * 9900


def test_frequent_values_of_even_frequencies(spark):
    df = spark.createDataFrame([(f"w{i}",) for i in range(50_000)], "v string").repartition(3)
    got = frequent_values(df, "v", 20, tracked=1000).collect()
    assert len({r.v for r in got}) == 20 and all(1 <= r.n_est <= 1 + 0.0035 * 50_000 for r in got)
    assert frequent_values(df.limit(3), "v", 20).count() == 3
    assert frequent_values(df.limit(0), "v", 20).count() == 0


def test_approx_distinct_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("",), (None,)], "v string")
    assert approx_distinct(df, "v").first().n_distinct == 1.0


def test_approx_distinct_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = catalog.vocabulary_size(spark, tables).first().n_words
    approx = catalog.vocabulary_size_approx(spark, tables).first().n_words
    assert abs(approx - exact) <= 0.02 * exact
    exact_msgs = catalog.log_error_counts(spark, tables).filter(F.col("message").isNotNull()).count()
    approx_msgs = catalog.log_distinct_error_messages_approx(spark, tables).first().n_messages
    assert abs(approx_msgs - exact_msgs) <= 0.05 * exact_msgs


def test_zone_distinct_scooters_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    readings = telemetry.scooter_readings(read_table(spark, tables, "scooter_feed"))
    exact = {r.zone_id: r.n for r in readings.groupBy("zone_id")
             .agg(F.countDistinct("scooter_id").alias("n")).collect()}
    got = {r.zone_id: r.n_scooters for r in catalog.stream_zone_distinct_scooters_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    bad = {z: (exact[z], got[z]) for z in exact if abs(got[z] - exact[z]) > 0.05 * exact[z]}
    assert not bad


def test_quantile_ranks_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    readings = telemetry.scooter_readings(read_table(spark, tables, "scooter_feed"))
    values = {}
    for r in readings.select("zone_id", "battery_level").collect():
        values.setdefault(r.zone_id, []).append(r.battery_level)
    for r in catalog.zone_battery_quantiles_approx(spark, tables).collect():
        xs = sorted(values[r.zone_id])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50)):
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_consecutive_index_matches_global_rank(spark):
    rows = [(f"n{i:04d}", (i * 7919) % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, c long")
    got = {r.name: r.idx for r in consecutive_index(
        df, [F.col("c").desc(), F.col("name")], out="idx", num_partitions=7).collect()}
    expected = {name: i for i, (name, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_stop_words_remain_excluded_in_approx_paths(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    prose, stops = read_table(spark, tables, "prose_lines"), read_table(spark, tables, "stop_words")
    remaining = words.remaining_tokens(prose, stops)
    assert remaining.count() == words.vocabulary_size(prose, stops).first().n_tokens


def test_prose_anagram_groups_against_brute_force(spark, data_root):
    import collections

    import pyarrow.parquet as pq

    tables = os.path.join(data_root, "odd")
    tokens = set()
    for row in pq.read_table(os.path.join(tables, "prose_lines.parquet")).to_pylist():
        for piece in row["value"].lower().split(" "):
            if piece.strip():
                tokens.add(piece.strip())
    classes = collections.defaultdict(list)
    for word in tokens:
        classes["".join(sorted(word))].append(word)
    expected = {sig: sorted(ws) for sig, ws in classes.items() if len(ws) >= 2}
    got = {r.signature: (list(r.words), r.n) for r in catalog.prose_anagram_groups(spark, tables).collect()}
    assert got == {sig: (ws, len(ws)) for sig, ws in expected.items()}
