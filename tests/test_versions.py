"""Versioned results: readers keep the last whole one, whatever happens to the next."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQueryException

from millrace.plans import premium
from millrace.sinks.versions import Publisher, current_version, new_version, read_published
from millrace.streaming.sinks import SinkSpec, read_latest, run_bounded, start_snapshot, start_updates

from tests.helpers import rows_of, same_rows

ONCE = {"availableNow": True}


def _land(spark, folder, rows):
    """Add one file of (word, number) rows to a watched folder."""
    spark.createDataFrame(rows, "word string, number long").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema("word string, number long").option("maxFilesPerTrigger", 1).parquet(folder)


def test_failed_version_leaves_the_last_one(spark, scratch):
    target = f"{scratch}/target"
    assert current_version(spark, target) is None
    with pytest.raises(FileNotFoundError):
        read_published(spark, target)
    with new_version(spark, target) as folder:
        spark.range(3).write.parquet(folder)
        assert current_version(spark, target) is None
    with pytest.raises(ZeroDivisionError):
        with new_version(spark, target) as failed:
            spark.range(5).write.parquet(failed)
            1 / 0
    assert current_version(spark, target) == folder and not os.path.exists(failed)
    assert read_published(spark, target).count() == 3


def test_publisher_removes_only_its_own_old_versions(spark, scratch):
    target = f"{scratch}/target"
    with new_version(spark, target) as other:
        spark.range(1).write.parquet(other)
    publisher = Publisher(target, keep=2)
    for n in range(2, 14):
        publisher.publish(spark, lambda folder: spark.range(n).write.parquet(folder))
        if n == 12:
            opened = read_published(spark, target)
    assert read_published(spark, target).count() == 13 and opened.count() == 12
    assert os.path.exists(other) and len([f for f in os.listdir(target) if f.startswith("version-")]) == 3


def test_failed_snapshot_keeps_the_result_and_the_restart_completes_it(spark, scratch):
    feed, broken = f"{scratch}/feed", []
    first = SinkSpec(checkpoint=f"{scratch}/state", path=f"{scratch}/first")
    second = SinkSpec(checkpoint="", path=f"{scratch}/second", fmt="json")

    def shape(batch):
        if broken:
            raise OSError("the target is unreachable")
        return batch

    def run():
        counts = _stream(spark, feed).groupBy("word").agg(F.sum("number").alias("n"))
        run_bounded([start_snapshot(counts, first, trigger=ONCE, shape=shape, also=[second])])

    _land(spark, feed, [("a", 1), ("b", 2)])
    run()
    _land(spark, feed, [("a", 10)])
    broken.append(True)
    with pytest.raises(StreamingQueryException):
        run()
    assert same_rows(rows_of(read_published(spark, first.path)), [("a", 1), ("b", 2)])
    broken.clear()
    run()
    for result in (read_published(spark, first.path), read_published(spark, second.path, "json", "word string, n long")):
        assert same_rows(rows_of(result), [("a", 11), ("b", 2)])


def test_update_log_is_merged_on_schedule(spark, scratch):
    feed = f"{scratch}/feed"
    sink = SinkSpec(checkpoint=f"{scratch}/state", path=f"{scratch}/log", keys=("word",))
    total = {}
    for run in range(2):
        for n in range(7):
            rows = [("all", 1), (None, 1), (f"w{n}", n + run)]
            _land(spark, feed, rows)
            for word, number in rows:
                total[word] = total.get(word, 0) + number
        sums = _stream(spark, feed).groupBy("word").agg(F.sum("number").alias("n"))
        run_bounded([start_updates(sums, sink, ONCE, compact_every=3)])
        assert same_rows(rows_of(read_latest(spark, sink.path, ["word"])), list(total.items()))
        changes = f"{current_version(spark, sink.path)}/changes"
        assert not os.path.exists(changes) or len([f for f in os.listdir(changes) if f.startswith("batch_id=")]) < 3


def test_failed_training_keeps_the_old_model(spark, scratch, monkeypatch):
    """The sales are made up for the test."""
    def sales(step):
        return spark.createDataFrame([(i, f"s{i % step}", str(i * 10)) for i in range(40)],
                                     "transaction_id long, seller_name string, amount string")

    path = f"{scratch}/model"
    premium.train_premium_model(sales(3), path)
    before = premium.load_premium_model(path)
    scores = rows_of(premium.labelled_scores(before, sales(3)))

    def fail(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(premium, "save_model", fail)
    with pytest.raises(OSError):
        premium.train_premium_model(sales(7), path)
    again = premium.load_premium_model(path)
    assert again.n_sellers == 3 and rows_of(premium.labelled_scores(again, sales(3))) == scores
    monkeypatch.undo()
    premium.train_premium_model(sales(7), path)
    assert premium.load_premium_model(path).n_sellers == 7
    assert before.sellers.count() == 3


def test_hit_rate_without_sales(spark):
    empty = spark.createDataFrame([], "label int, prediction double")
    assert tuple(premium.hit_rate(empty).first()) == (0, 0, None)
