"""Every streaming job, fed in two steps with a restart between them, equals the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.plans import drift, logs, premium, sale_messages, telemetry
from millrace.sinks.versions import read_published
from millrace.sources.messages import read_message_stream
from millrace.streaming import jobs
from millrace.streaming.sinks import SinkSpec, read_latest, run_bounded

from tests.helpers import rows_of, same_rows

ONCE = {"availableNow": True}


def _feed_in_two_steps(spark, src, folder, start, read_result, parts=3):
    """Land the first slice, run, land the rest, run again from the same checkpoint."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(folder)
    schema = spark.read.parquet(src).schema
    for landed in ([0], list(range(1, parts))):
        for i in landed:
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        stream = read_message_stream(spark, "parquet", {}, folder, schema, max_files_per_trigger=1)
        run_bounded(start(stream))
    return read_result()


def _past_sales(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "sale_records.parquet"))


CASES = {
    "zone_battery": ("scooter_feed", lambda st, sk, m: [jobs.stream_zone_battery(st, sk, ONCE)],
                     lambda b, m: telemetry.zone_battery(telemetry.scooter_readings(b)), None),
    "scooter_counts": ("scooter_feed", lambda st, sk, m: [jobs.stream_scooter_reading_counts(st, sk, ONCE)],
                       lambda b, m: telemetry.scooter_reading_counts(telemetry.scooter_readings(b)),
                       ["scooter_id"]),
    "zone_scooters": ("scooter_feed",
                      lambda st, sk, m: [jobs.stream_zone_distinct_scooters_approx(st, sk, ONCE)],
                      lambda b, m: telemetry.zone_distinct_scooters_approx(telemetry.scooter_readings(b)),
                      None),
    "readings": ("scooter_feed", lambda st, sk, m: [jobs.stream_scooter_readings(st, sk, ONCE)],
                 lambda b, m: telemetry.scooter_readings(b), None),
    "sale_messages": ("sale_feed", lambda st, sk, m: [jobs.stream_sale_messages(st, sk, ONCE)],
                      lambda b, m: sale_messages.sale_messages_parsed(b), None),
    "seller_amounts": ("sale_feed", lambda st, sk, m: [jobs.stream_seller_amounts(st, sk, ONCE)],
                       lambda b, m: sale_messages.seller_amounts(sale_messages.sale_messages_parsed(b)),
                       ["seller_name"]),
    "word_counts": ("sale_feed",
                    lambda st, sk, m: jobs.stream_word_counts(
                        st, sk, SinkSpec(checkpoint=sk.checkpoint + "-2", path=sk.path + "-2"), ONCE),
                    lambda b, m: sale_messages.message_word_counts(b), None),
    "zone_hours": ("scooter_feed", lambda st, sk, m: [jobs.stream_zone_battery_hourly(st, sk, ONCE)],
                   lambda b, m: telemetry.zone_battery_hourly(telemetry.scooter_readings(b)), ["zone_id", "hour"]),
    "scooter_status": ("scooter_feed", lambda st, sk, m: [jobs.stream_scooter_status(st, sk, ONCE)],
                       lambda b, m: telemetry.scooter_status(telemetry.scooter_readings(b, keep=telemetry.ARRIVAL)),
                       ["scooter_id"]),
    "low_battery_alerts": ("scooter_feed", lambda st, sk, m: [jobs.stream_low_battery_alerts(st, sk, ONCE)],
                           lambda b, m: telemetry.low_battery_alerts(telemetry.hourly_low_counts(
                               telemetry.scooter_readings(b, keep=("timestamp",)))), None),
    "premium_drift": ("sale_feed", lambda st, sk, m: [jobs.stream_premium_drift(st, _past_sales(st.sparkSession), sk, ONCE)],
                      lambda b, m: drift.premium_feed_drift(b, drift.training_profile(_past_sales(b.sparkSession))), None),
    "premium_scores": ("sale_feed", lambda st, sk, m: [jobs.stream_premium_scores(st, m, sk, ONCE)],
                       lambda b, m: premium.score_records(m, sale_messages.sale_messages_parsed(b),
                                                          keep=("partition", "offset")), None),
}


# Cases whose sink receives new rows only; the others replace their whole result.
APPENDED = {"readings", "sale_messages", "premium_scores"}


@pytest.fixture(scope="module")
def model(spark, data_root, tmp_path_factory):
    sales = spark.read.parquet(os.path.join(data_root, "odd", "sale_records.parquet"))
    path = str(tmp_path_factory.mktemp("model") / "premium")
    premium.train_premium_model(sales, path)
    return premium.load_premium_model(path)


@pytest.mark.parametrize("case", sorted(CASES))
def test_restart_equals_batch(spark, data_root, scratch, model, case):
    table, start, batch_of, keys = CASES[case]
    src = os.path.join(data_root, "odd", f"{table}.parquet")
    sink = SinkSpec(checkpoint=os.path.join(scratch, "ckpt"), path=os.path.join(scratch, "out"))

    def read():
        if keys:
            return read_latest(spark, sink.path, keys)
        return spark.read.parquet(sink.path) if case in APPENDED else read_published(spark, sink.path)

    got = _feed_in_two_steps(spark, src, os.path.join(scratch, "feed"),
                             lambda st: start(st, sink, model), read)
    expected = batch_of(spark.read.parquet(src), model)
    assert same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_log_lines_stream_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "log_lines.parquet")
    table = pq.read_table(src)
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    sink = SinkSpec(checkpoint=os.path.join(scratch, "c"), path=os.path.join(scratch, "out"))
    half = table.num_rows // 2
    for i, part in enumerate([table.slice(0, half), table.slice(half)]):
        pq.write_table(part, os.path.join(folder, f"p{i}.parquet"))
        stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(folder)
        run_bounded([jobs.stream_log_error_counts(stream, sink, ONCE)])
    expected = logs.log_error_counts(spark.read.parquet(src))
    assert same_rows(rows_of(read_published(spark, sink.path)), rows_of(expected))
    assert read_published(spark, sink.path).agg(F.sum("n")).first()[0] == expected.agg(F.sum("n")).first()[0]
