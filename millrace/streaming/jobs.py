"""Streaming jobs: each starts its queries on a streaming source and returns them.

Sources come from ``millrace.sources.read_message_stream`` (Kafka, or
stored records replayed as files) or any streaming DataFrame of log lines.
Stateful queries keep their state in the checkpoint, one per query; the
number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when
a checkpoint is first created.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.plans import drift, logs, premium, sale_messages, telemetry
from millrace.plans.sales import name_index
from millrace.streaming.sinks import SinkSpec, start_append, start_fan_out, start_snapshot, start_updates

Trigger = Mapping[str, object] | None


def _keyed(sink: SinkSpec, *keys: str) -> SinkSpec:
    """The sink, upserting on ``keys`` unless it names its own."""
    return sink if sink.keys else replace(sink, keys=tuple(keys))


def stream_word_counts(feed: DataFrame, collection: SinkSpec, second: SinkSpec,
                       trigger: Trigger = None) -> list[StreamingQuery]:
    """Running token counts, delivered whole to two sinks with separate checkpoints."""
    counts = sale_messages.message_word_counts(feed)
    return start_fan_out(counts, [collection, second], "snapshot", trigger)


def stream_zone_battery(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None,
                        also: Sequence[SinkSpec] = ()) -> StreamingQuery:
    """Running mean battery and readings per zone, best-charged zone first, delivered to ``also`` too."""
    agg = telemetry.zone_battery(telemetry.scooter_readings(feed))
    return start_snapshot(agg, sink, order=telemetry.zone_battery_order(), trigger=trigger, also=also)


def stream_scooter_reading_counts(feed: DataFrame, sink: SinkSpec,
                                  trigger: Trigger = None) -> StreamingQuery:
    """Running readings per scooter, writing only the scooters that changed."""
    agg = telemetry.scooter_reading_counts(telemetry.scooter_readings(feed))
    return start_updates(agg, _keyed(sink, "scooter_id"), trigger=trigger)


def stream_zone_distinct_scooters_approx(feed: DataFrame, sink: SinkSpec,
                                         trigger: Trigger = None) -> StreamingQuery:
    """Running HyperLogLog estimate of distinct scooters per zone."""
    agg = telemetry.zone_distinct_scooters_approx(telemetry.scooter_readings(feed))
    return start_snapshot(agg, sink, trigger=trigger)


def stream_scooter_readings(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Append parsed readings as messages arrive."""
    return start_append(telemetry.scooter_readings(feed), sink, trigger=trigger)


def stream_sale_messages(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Append parsed sale messages as they arrive."""
    return start_append(sale_messages.sale_messages_parsed(feed), sink, trigger=trigger)


def stream_seller_amounts(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Running message count and mean amount per seller, writing changed sellers only."""
    agg = sale_messages.seller_amounts(sale_messages.sale_messages_parsed(feed))
    return start_updates(agg, _keyed(sink, "seller_name"), trigger=trigger)


def stream_premium_scores(feed: DataFrame, model: premium.PremiumModel, sink: SinkSpec,
                          trigger: Trigger = None) -> StreamingQuery:
    """Score each kept sale message with a loaded model and append the prediction.

    Scoring is stateless; seller indexes are joined from the model's table. Each row keeps
    its partition and offset so that a keyed sink can upsert a replay.
    """
    scored = premium.score_records(model, sale_messages.sale_messages_parsed(feed),
                                   keep=("partition", "offset"))
    return start_append(scored, _keyed(sink, "partition", "offset"), trigger=trigger)


def stream_log_error_counts(lines: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Running error counts per message over a stream of log lines."""
    return start_snapshot(logs.log_error_counts(lines), sink, trigger=trigger)


def stream_zone_battery_hourly(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Running mean battery and readings per zone and event hour, writing changed hours only."""
    agg = telemetry.zone_battery_hourly(telemetry.scooter_readings(feed))
    return start_updates(agg, _keyed(sink, "zone_id", "hour"), trigger=trigger)


def stream_scooter_status(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Latest zone and battery of every scooter, writing changed scooters only."""
    latest = telemetry.scooter_status(telemetry.scooter_readings(feed, keep=telemetry.ARRIVAL))
    return start_updates(latest, _keyed(sink, "scooter_id"), trigger=trigger)


def stream_low_battery_alerts(feed: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Maintenance alerts of zones whose share of low batteries rose to the threshold."""
    hourly = telemetry.hourly_low_counts(telemetry.scooter_readings(feed, keep=("timestamp",)))
    return start_snapshot(hourly, _keyed(sink, "zone_id", "alert_hour"), trigger=trigger,
                          shape=telemetry.low_battery_alerts)


def stream_seller_revenue(feed: DataFrame, sales: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Running revenue per seller with each seller's index from the recorded ``sales``."""
    index = name_index(premium.training_rows(sales))
    return start_snapshot(
        sale_messages.seller_revenue_running(feed), _keyed(sink, "seller_name"), trigger=trigger,
        shape=lambda totals: premium.with_seller_index(totals, index).select(
            "seller_name", "seller_index", "n_sales", "revenue"))


def stream_premium_drift(feed: DataFrame, sales: DataFrame, sink: SinkSpec, trigger: Trigger = None) -> StreamingQuery:
    """Daily distance of live sales from the ``sales`` that the premium-sale model was trained on."""
    profile = drift.training_profile(sales)
    return start_snapshot(drift.premium_feed_drift(feed, profile), _keyed(sink, "day"), trigger=trigger)
