"""Neighbours, sessions and lookups of hot keys against plain versions. All rows are made up."""

import datetime
import random

from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.operators.timelines import with_previous, with_session

START = datetime.datetime(2026, 3, 1)


def _events(seed, count=800):
    """One key holds half of all rows, over many days, with repeated times."""
    chance = random.Random(seed)
    rows = [("hot" if chance.random() < 0.5 else f"k{chance.randrange(60)}",
             START + datetime.timedelta(minutes=chance.choice([5, 60, 700]) * chance.randrange(60)), n) for n in range(count)]
    return sorted(rows, key=lambda row: (row[0], row[1], row[2]))


def test_previous_rows_equal_a_plain_walk(spark):
    rows = _events(1)
    got = with_previous(spark.createDataFrame(rows, "key string, at timestamp, n long").repartition(5), ["key"], "at", ["n"], ["n", "at"])
    expected = {row[2]: (before[2], before[1]) if before and before[0] == row[0] else None
                for before, row in zip([None, *rows], rows)}
    assert {r.n: r.previous and tuple(r.previous) for r in got.collect()} == expected


def test_one_row_of_each_time_is_kept(spark):
    """The first by ``ties`` stays and is what the next row sees, also across days; rows without a time all stay,
    those without a key do not."""
    rows = [*_events(4), ("hot", None, -2), ("hot", None, -1), ("k70", None, -3)]
    got = with_previous(spark.createDataFrame([*rows, (None, START, -4)], "key string, at timestamp, n long").repartition(5),
                        ["key"], "at", ["n"], ["n"], once=True)
    kept, expected = set(), {}
    for key, at, n in sorted(rows, key=lambda row: (row[0], row[1] or datetime.datetime.min, row[2])):
        if at is None or (key, at) not in kept:
            expected[n] = last[1] if kept and last[0] == key else None
            last = key, n
            kept.add((key, at))
    assert {r.n: r.previous and r.previous.n for r in got.collect()} == expected


def test_sessions_equal_a_plain_walk(spark):
    rows, expected, last = _events(2), {}, None
    for key, at, n in rows:
        if last is None or last[0] != key or at - last[1] > datetime.timedelta(minutes=30):
            start = at
        expected[n], last = start, (key, at)
    events = spark.createDataFrame(rows, "key string, at timestamp, n long").repartition(5)
    for seconds in (3600, 86_400, 10 ** 8):
        got = with_session(events, ["key"], "at", 1800, slice_seconds=seconds)
        assert {r.n: r.session for r in got.collect()} == expected


def test_no_task_holds_a_hot_key(spark):
    """With one key in half of the rows, its windows and its lookups are spread over tasks."""
    rows = _events(3, 4000)
    events = spark.createDataFrame(rows, "key string, at timestamp, n long").repartition(8)
    near = with_previous(events, ["key"], "at", ["n"], ["n"])
    assert max(r["count"] for r in near.groupBy(F.spark_partition_id()).count().collect()) < 1500
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookup = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), (None, 9)], "key string, value long")
        joined = join_lookup(events.withColumn("key", F.nullif("key", F.lit("k3"))), lookup, "key", spark.createDataFrame([("hot",)], "key string"))
        counts = {r["count"] for r in joined.filter("key = 'hot'").groupBy(F.spark_partition_id()).count().collect()}
        assert max(counts) < 400
        values = {"hot": 1, "k1": 2, "k2": 3}
        assert sorted((r.n, r.value) for r in joined.collect()) == sorted((n, values.get(key)) for key, _, n in rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
