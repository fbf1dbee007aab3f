"""Streams equal the batch result however the input is cut, also across a restart."""

import os

import pyarrow.parquet as pq

from millrace.plans import logs, sale_messages, telemetry
from millrace.sinks.versions import read_published
from millrace.sources.messages import read_message_stream
from millrace.streaming import jobs
from millrace.streaming.sinks import SinkSpec, compact_updates, read_latest, run_bounded

from tests.helpers import rows_of, same_rows

ONCE = {"availableNow": True}


def _split_table(src: str, dest: str, name: str, parts: int) -> list[tuple[str, object]]:
    """Cut the table into ``parts`` slices, each with the file it will land in."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    return [(os.path.join(dest, f"{name}-{i:03d}.parquet"), table.slice(i * step, step))
            for i in range(parts)]


def _land(part) -> None:
    """Make one slice arrive in the watched folder."""
    path, rows = part
    pq.write_table(rows, path)


def _stream(spark, folder, schema):
    return read_message_stream(spark, "parquet", {"pathGlobFilter": "*.parquet"}, folder,
                               schema, max_files_per_trigger=1)


def test_zone_battery_across_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01", "scooter_feed.parquet")
    feed_dir = os.path.join(scratch, "feed")
    parts = _split_table(src, feed_dir, "scooter_feed", 4)
    schema = spark.read.parquet(src).schema
    sink = SinkSpec(checkpoint=os.path.join(scratch, "ckpt"), path=os.path.join(scratch, "out"))
    for p in parts[:2]:
        _land(p)
    run_bounded([jobs.stream_zone_battery(_stream(spark, feed_dir, schema), sink, ONCE)])
    first = read_published(spark, sink.path)
    expected_first = telemetry.zone_battery(telemetry.scooter_readings(
        spark.read.parquet(*[path for path, _ in parts[:2]])))
    assert same_rows(rows_of(first), rows_of(expected_first))
    for p in parts[2:]:
        _land(p)
    run_bounded([jobs.stream_zone_battery(_stream(spark, feed_dir, schema), sink, ONCE)])
    final = read_published(spark, sink.path)
    expected = telemetry.zone_battery(telemetry.scooter_readings(spark.read.parquet(src)))
    assert same_rows(rows_of(final), rows_of(expected))


def test_update_log_and_append_across_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01", "sale_feed.parquet")
    feed_dir = os.path.join(scratch, "feed")
    parts = _split_table(src, feed_dir, "sale_feed", 3)
    schema = spark.read.parquet(src).schema
    amounts = SinkSpec(checkpoint=os.path.join(scratch, "c1"), path=os.path.join(scratch, "amounts"))
    parsed = SinkSpec(checkpoint=os.path.join(scratch, "c2"), path=os.path.join(scratch, "parsed"))
    for step in (parts[:1], parts[1:]):
        for p in step:
            _land(p)
        run_bounded([jobs.stream_seller_amounts(_stream(spark, feed_dir, schema), amounts, ONCE),
                     jobs.stream_sale_messages(_stream(spark, feed_dir, schema), parsed, ONCE)])
    batch = spark.read.parquet(src)
    expected = sale_messages.seller_amounts(sale_messages.sale_messages_parsed(batch))
    assert same_rows(rows_of(read_latest(spark, amounts.path, ["seller_name"])), rows_of(expected))
    compacted = compact_updates(spark, amounts.path, ["seller_name"], os.path.join(scratch, "compacted"))
    assert same_rows(rows_of(compacted), rows_of(expected))
    assert same_rows(rows_of(spark.read.parquet(parsed.path)),
                     rows_of(sale_messages.sale_messages_parsed(batch)))


def test_word_counts_fan_out_to_two_sinks(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01", "sale_feed.parquet")
    feed_dir = os.path.join(scratch, "feed")
    for p in _split_table(src, feed_dir, "sale_feed", 3):
        _land(p)
    schema = spark.read.parquet(src).schema
    a = SinkSpec(checkpoint=os.path.join(scratch, "ca"), path=os.path.join(scratch, "a"))
    b = SinkSpec(checkpoint=os.path.join(scratch, "cb"), path=os.path.join(scratch, "b"), fmt="json")
    run_bounded(jobs.stream_word_counts(_stream(spark, feed_dir, schema), a, b, ONCE))
    expected = rows_of(sale_messages.message_word_counts(spark.read.parquet(src)))
    assert same_rows(rows_of(read_published(spark, a.path)), expected)
    second = read_published(spark, b.path, "json", "word string, count long")
    assert same_rows(rows_of(second), expected)


def test_log_error_counts_stream(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "log_lines.parquet")
    lines_dir = os.path.join(scratch, "lines")
    for p in _split_table(src, lines_dir, "log_lines", 5):
        _land(p)
    schema = spark.read.parquet(src).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 2)
              .parquet(lines_dir))
    sink = SinkSpec(checkpoint=os.path.join(scratch, "c"), path=os.path.join(scratch, "out"))
    run_bounded([jobs.stream_log_error_counts(stream, sink, ONCE)])
    expected = logs.log_error_counts(spark.read.parquet(src))
    assert same_rows(rows_of(read_published(spark, sink.path)), rows_of(expected))
