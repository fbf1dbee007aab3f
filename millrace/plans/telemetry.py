"""Scooter telemetry: parsing messages into readings and per-zone statistics.

A payload is ``event_time;scooter_id;zone_id;battery`` in UTF-8, split at
every ``;`` without quoting or trimming. Four fields are needed and more are
ignored; the time is kept as text and parsed only by reports on event time.
The battery must be
plain decimal text, so ``low``, ``NaN`` and blanks are rejected, while
out-of-range values and old times are kept. Nothing is ever late: every
reading counts whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from millrace.functions.times import parse_utc_time, utc_hour
from millrace.operators.parsing import keep_parsed, parse_records, rejected_parsed
from millrace.operators.sketches import approx_distinct, approx_quantiles
from millrace.operators.timelines import with_previous


# Payload fields by position, with their types.
READING_FIELDS = [("event_time", "string"), ("scooter_id", "string"), ("zone_id", "string"),
                  ("battery_level", "float")]
_KEYS = ("partition", "offset")


def parse_telemetry(feed: DataFrame) -> DataFrame:
    """Every message with its fields as text: partition, offset, payload,
    n_fields, event_time, scooter_id, zone_id, battery_level."""
    return parse_records(feed, ";", READING_FIELDS, keep=_KEYS)


def scooter_readings(feed: DataFrame, keep: tuple[str, ...] = _KEYS) -> DataFrame:
    """Kept readings: *keep (partition, offset), event_time, scooter_id, zone_id, battery_level."""
    return keep_parsed(parse_records(feed, ";", READING_FIELDS, keep=keep), READING_FIELDS, keep=keep)


def scooter_rejected_messages(feed: DataFrame) -> DataFrame:
    """Dropped messages with the reason ('short' or 'battery'): partition, offset, payload, reason."""
    return rejected_parsed(parse_telemetry(feed), READING_FIELDS, keep=_KEYS, bad="battery")


def zone_battery(readings: DataFrame) -> DataFrame:
    """Mean battery and number of readings per zone: zone_id, battery_level, nb_scooter.

    ``nb_scooter`` counts readings, not distinct scooters. Works on streams.
    """
    return readings.groupBy("zone_id").agg(F.avg("battery_level").alias("battery_level"),
                                           F.count(F.lit(1)).alias("nb_scooter"))


def zone_battery_order() -> list:
    """Best-charged zone first, ties by zone id."""
    return [F.col("battery_level").desc(), F.col("zone_id").asc()]


def scooter_reading_counts(readings: DataFrame) -> DataFrame:
    """Readings per scooter: scooter_id, n. Works on streams."""
    return readings.groupBy("scooter_id").agg(F.count(F.lit(1)).alias("n"))


def zone_distinct_scooters_approx(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct scooters per zone: zone_id, n_scooters."""
    return approx_distinct(readings, "scooter_id", lg_config_k, out="n_scooters", keys=["zone_id"])


def zone_battery_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th percentile and median battery per zone: zone_id, n, p10, p50."""
    return approx_quantiles(readings, ["zone_id"], "battery_level", [0.1, 0.5],
                            ["p10", "p50"], accuracy)


LOW_BATTERY = 20.0


def zone_low_battery_counts(readings: DataFrame, threshold: float = LOW_BATTERY) -> DataFrame:
    """Readings below ``threshold`` per zone, for maintenance rounds:
    zone_id, n_readings, n_low, low_share. Works on streams."""
    low = F.when(F.col("battery_level") < F.lit(threshold), 1).otherwise(0)
    counts = readings.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_readings"),
                                             F.sum(low).cast("long").alias("n_low"))
    return counts.select("zone_id", "n_readings", "n_low",
                         (F.col("n_low") / F.col("n_readings")).alias("low_share"))


def zone_battery_hourly(readings: DataFrame) -> DataFrame:
    """Mean battery and readings per zone and UTC hour of event time: zone_id, hour,
    battery_level, nb_scooter. Unreadable times share the null hour. Works on streams."""
    return (readings.groupBy("zone_id", utc_hour(parse_utc_time("event_time")).alias("hour"))
            .agg(F.avg("battery_level").alias("battery_level"), F.count(F.lit(1)).alias("nb_scooter")))


# Message columns that order readings of equal event time.
ARRIVAL = ("timestamp", "topic", "partition", "offset")


def scooter_status(readings: DataFrame) -> DataFrame:
    """Latest reading per scooter: scooter_id, event_time, zone_id, battery_level.

    ``readings`` keep the ``ARRIVAL`` columns, which decide between equal event
    times; unreadable times are oldest. One row of state per scooter, so a
    late message never replaces a newer state. Works on streams.
    """
    timed = readings.withColumn("event_time", parse_utc_time("event_time"))
    latest = timed.groupBy("scooter_id").agg(F.max_by(
        F.struct("event_time", "zone_id", "battery_level"), F.struct("event_time", *ARRIVAL)).alias("latest"))
    return latest.select("scooter_id", "latest.event_time", "latest.zone_id", "latest.battery_level")


def scooter_zone_moves(readings: DataFrame) -> DataFrame:
    """Moves between zones: from_zone, to_zone, n_moves, n_scooters.

    Readings of equal scooter, event time and zone count once; those without a
    readable time are left out. Two neighbouring readings of a scooter, by
    time and then zone, in different zones are a move.
    """
    # Equal readings stay: they are neighbours in one zone, so they neither make nor hide a move.
    stops = (readings.select("scooter_id", parse_utc_time("event_time").alias("event_time"), "zone_id")
             .filter(F.col("event_time").isNotNull()))
    moves = (with_previous(stops, ["scooter_id"], "event_time", ["zone_id"], ["zone_id"])
             .filter("previous.zone_id <> zone_id")
             .groupBy(F.col("previous.zone_id").alias("from_zone"), F.col("zone_id").alias("to_zone"), "scooter_id")
             .agg(F.count(F.lit(1)).alias("n")))
    return moves.groupBy("from_zone", "to_zone").agg(F.sum("n").alias("n_moves"),
                                                     F.count(F.lit(1)).alias("n_scooters"))


def scooter_silences(feed: DataFrame, quiet_hours: int = 24) -> DataFrame:
    """Times in which a scooter sent no usable reading for more than ``quiet_hours``:
    scooter_id, silent_since, zone_id, battery_level, resumed_at.

    Zone and battery are those last known; ``resumed_at`` is null while the
    silence lasts, up to the latest message of the feed. Arrival times count.
    """
    readings = scooter_readings(feed, keep=ARRIVAL)
    seen = ["timestamp", "zone_id", "battery_level"]
    quiet = F.expr(f"INTERVAL {quiet_hours} HOURS")
    ended = (with_previous(readings, ["scooter_id"], "timestamp", ARRIVAL[1:], seen)
             .filter(F.col("timestamp") > F.col("previous.timestamp") + quiet)
             .select("scooter_id", "previous.*", F.col("timestamp").alias("resumed_at")))
    now = feed.agg(F.max("timestamp")).scalar()
    lasting = (readings.groupBy("scooter_id").agg(F.max_by(F.struct(*seen), F.struct(*ARRIVAL)).alias("last"))
               .filter(now > F.col("last.timestamp") + quiet)
               .select("scooter_id", "last.*", F.lit(None).cast("timestamp").alias("resumed_at")))
    return ended.unionByName(lasting).withColumnRenamed("timestamp", "silent_since")


def scooter_charge_schedule(feed: DataFrame, empty: float = 20.0) -> DataFrame:
    """When each scooter's battery will be down to ``empty``, from its drain since the last charge:
    scooter_id, event_time, battery_level, drain_per_hour, hours_left.

    Readings need a readable event time and a battery of 0 to 100; of several
    at one time the lowest counts. A battery higher than before shows a charge.
    The drain is null for a single reading, the hours also without any drain.
    """
    messages = parse_records(feed, ";", READING_FIELDS)
    levels = (messages.filter(F.col("battery_level").rlike("^[0-9]+([.][0-9]+)?\\z"))
              .select("scooter_id", parse_utc_time("event_time").alias("event_time"),
                      F.col("battery_level").try_cast("double").alias("battery_level"))
              .filter("event_time IS NOT NULL AND battery_level <= 100"))
    reading = F.struct("event_time", "battery_level")
    spans = (with_previous(levels, ["scooter_id"], "event_time", ["battery_level"], ["battery_level"], once=True)
             .groupBy("scooter_id").agg(
                 F.coalesce(F.max(F.when(F.col("battery_level") > F.col("previous.battery_level"), reading)),
                            F.min(reading)).alias("full"),
                 F.max(reading).alias("latest")))
    hours = (F.unix_seconds("latest.event_time") - F.unix_seconds("full.event_time")) / 3600
    drained = spans.select("scooter_id", "latest.*", F.try_divide(
        F.col("full.battery_level") - F.col("latest.battery_level"), hours).alias("drain_per_hour"))
    left = F.when(F.col("battery_level") <= empty, 0.0).otherwise(
        F.try_divide(F.col("battery_level") - empty, "drain_per_hour"))
    return drained.withColumn("hours_left", left)


def hourly_low_counts(readings: DataFrame, threshold: float = LOW_BATTERY) -> DataFrame:
    """Readings and low readings per zone and UTC hour of arrival: zone_id, alert_hour,
    n_readings, n_low. ``readings`` keep the message's ``timestamp``. Works on streams."""
    return (readings.groupBy("zone_id", utc_hour("timestamp").alias("alert_hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("battery_level") < threshold).alias("n_low")))


def low_battery_alerts(hourly: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Hours in which a zone's running share of low readings rose to ``min_share``:
    zone_id, alert_hour, n_readings, n_low, low_share, all counted from the beginning.

    A zone alerts again only after its share fell below. The windows run over
    one row per zone and hour.
    """
    by_hour = Window.partitionBy("zone_id").orderBy("alert_hour")
    running = hourly.select("zone_id", "alert_hour", F.sum("n_readings").over(by_hour).alias("n_readings"),
                            F.sum("n_low").over(by_hour).alias("n_low"))
    shares = running.withColumn("low_share", F.col("n_low") / F.col("n_readings"))
    before = F.coalesce(F.lag("low_share").over(by_hour), F.lit(0.0))
    return (shares.withColumn("before", before)
            .filter((F.col("low_share") >= min_share) & (F.col("before") < min_share)).drop("before"))


# DuckDB statements over a view ``scooter_feed``.
_DUCK_READINGS = """
parsed AS (
  SELECT partition, "offset", topic, make_timestamp(epoch_us("timestamp")) AS arrived,
         decode(value) AS payload,
         coalesce(len(string_split(decode(value), ';')), 0) AS n_fields,
         string_split(decode(value), ';') AS f
  FROM scooter_feed
),
typed AS (
  SELECT partition, "offset", topic, arrived, payload, n_fields, f[1] AS event_time, f[2] AS scooter_id,
         f[3] AS zone_id,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(f[4] AS FLOAT) END
           AS battery_level
  FROM parsed
),
readings AS (
  SELECT partition, "offset", event_time, scooter_id, zone_id, battery_level FROM typed
  WHERE n_fields >= 4 AND battery_level IS NOT NULL
)"""

SCOOTER_READINGS_SQL = f"""
WITH {_DUCK_READINGS}
SELECT * FROM readings
"""

SCOOTER_REJECTED_MESSAGES_SQL = f"""
WITH {_DUCK_READINGS}
SELECT partition, "offset", payload,
       CASE WHEN n_fields < 4 THEN 'short' ELSE 'battery' END AS reason
FROM typed WHERE n_fields < 4 OR battery_level IS NULL
"""

STREAM_ZONE_BATTERY_SQL = f"""
WITH {_DUCK_READINGS}
SELECT zone_id, avg(battery_level::DOUBLE) AS battery_level, count(*)::BIGINT AS nb_scooter
FROM readings GROUP BY zone_id ORDER BY battery_level DESC, zone_id
"""

STREAM_SCOOTER_READING_COUNTS_SQL = f"""
WITH {_DUCK_READINGS}
SELECT scooter_id, count(*)::BIGINT AS n FROM readings GROUP BY scooter_id
"""

ZONE_LOW_BATTERY_COUNTS_SQL = f"""
WITH {_DUCK_READINGS}
SELECT zone_id, count(*)::BIGINT AS n_readings,
       sum(CASE WHEN battery_level < 20.0 THEN 1 ELSE 0 END)::BIGINT AS n_low,
       sum(CASE WHEN battery_level < 20.0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS low_share
FROM readings GROUP BY zone_id
"""

_DUCK_TIMED = _DUCK_READINGS + """,
timed AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_time)
  FROM typed WHERE n_fields >= 4 AND battery_level IS NOT NULL
)"""

STREAM_ZONE_BATTERY_HOURLY_SQL = f"""
WITH {_DUCK_TIMED}
SELECT zone_id, date_trunc('hour', event_time) AS hour, avg(battery_level::DOUBLE) AS battery_level,
       count(*)::BIGINT AS nb_scooter
FROM timed GROUP BY ALL
"""

STREAM_SCOOTER_STATUS_SQL = f"""
WITH {_DUCK_TIMED}
SELECT scooter_id, event_time, zone_id, battery_level FROM timed
QUALIFY row_number() OVER (PARTITION BY scooter_id ORDER BY event_time DESC NULLS LAST, arrived DESC,
                           topic DESC, partition DESC, "offset" DESC) = 1
"""

SCOOTER_ZONE_MOVES_SQL = f"""
WITH {_DUCK_TIMED},
stops AS (SELECT DISTINCT scooter_id, event_time, zone_id FROM timed WHERE event_time IS NOT NULL),
steps AS (SELECT scooter_id, zone_id AS to_zone, lag(zone_id) OVER (
            PARTITION BY scooter_id ORDER BY event_time, zone_id) AS from_zone FROM stops)
SELECT from_zone, to_zone, count(*)::BIGINT AS n_moves, count(DISTINCT scooter_id)::BIGINT AS n_scooters
FROM steps WHERE from_zone <> to_zone GROUP BY from_zone, to_zone
"""

ZONE_LOW_BATTERY_ALERTS_SQL = f"""
WITH {_DUCK_TIMED},
hourly AS (
  SELECT zone_id, date_trunc('hour', arrived) AS alert_hour, count(*) AS n,
         count(*) FILTER (battery_level < 20) AS low
  FROM timed GROUP BY ALL
),
running AS (
  SELECT zone_id, alert_hour, (sum(n) OVER w)::BIGINT AS n_readings, (sum(low) OVER w)::BIGINT AS n_low,
         (sum(low) OVER w)::DOUBLE / (sum(n) OVER w) AS low_share
  FROM hourly WINDOW w AS (PARTITION BY zone_id ORDER BY alert_hour)
)
SELECT * FROM running
QUALIFY low_share >= 0.05
    AND coalesce(lag(low_share) OVER (PARTITION BY zone_id ORDER BY alert_hour), 0) < 0.05
"""

SCOOTER_SILENCES_SQL = f"""
WITH {_DUCK_READINGS},
steps AS (
  SELECT scooter_id, arrived AS silent_since, zone_id, battery_level, lead(arrived) OVER (
         PARTITION BY scooter_id ORDER BY arrived, topic, partition, "offset") AS resumed_at
  FROM typed WHERE n_fields >= 4 AND battery_level IS NOT NULL
)
SELECT * FROM steps WHERE coalesce(resumed_at, (SELECT max(arrived) FROM parsed)) > silent_since + INTERVAL 24 HOURS
"""

SCOOTER_CHARGE_SCHEDULE_SQL = f"""
WITH {_DUCK_TIMED},
levels AS (
  SELECT scooter_id, event_time, min(string_split(payload, ';')[4]::DOUBLE) AS battery_level FROM timed
  WHERE event_time IS NOT NULL AND regexp_full_match(string_split(payload, ';')[4], '[0-9]+(\\.[0-9]+)?')
    AND string_split(payload, ';')[4]::DOUBLE <= 100
  GROUP BY scooter_id, event_time
),
steps AS (SELECT *, battery_level > lag(battery_level) OVER (PARTITION BY scooter_id ORDER BY event_time) AS charged FROM levels),
spans AS (
  SELECT scooter_id, coalesce(max(event_time) FILTER (charged), min(event_time)) AS since, max(event_time) AS event_time
  FROM steps GROUP BY scooter_id
),
drained AS (
  SELECT spans.scooter_id, spans.event_time, latest.battery_level,
         (full_one.battery_level - latest.battery_level) / nullif(epoch(spans.event_time) - epoch(since), 0) * 3600 AS drain_per_hour
  FROM spans JOIN levels latest ON latest.scooter_id = spans.scooter_id AND latest.event_time = spans.event_time
  JOIN levels full_one ON full_one.scooter_id = spans.scooter_id AND full_one.event_time = since
)
SELECT *, CASE WHEN battery_level <= 20 THEN 0.0 ELSE (battery_level - 20) / nullif(drain_per_hour, 0) END AS hours_left FROM drained
"""
