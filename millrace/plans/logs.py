"""Application-log analysis: error counts per message, per code and per level.

Log lines look like ``yyyy-MM-dd HH:mm:ss LEVEL: message`` and error
messages like ``CODE - detail``; continuation lines, bare lines and empty
lines also occur and are kept apart rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from millrace.functions.records import field_at, split_fields
from millrace.functions.times import parse_utc_time
from millrace.operators.aggregates import count_by
from millrace.operators.filters import filter_contains
from millrace.operators.ordering import top_k
from millrace.operators.sketches import approx_distinct
from millrace.operators.timelines import with_session

ERROR_MARKER = "ERROR"
# A well-formed line: a time, one space, an upper-case level, a colon and a space.
LEVEL_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ([A-Z]+): "
# The hour of a well-formed line's time stamp.
HOUR_PATTERN = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}):[0-9]{2}:[0-9]{2} [A-Z]+: "
# The error code: non-space characters right after "ERROR: ", followed by " - ".
CODE_PATTERN = "^([^ ]+) - "


def error_message(value: Column | str = "value") -> Column:
    """Field 3 (zero-based) of the line split at every colon, as is; null when
    the line has fewer than three colons. The time's two colons make field 3
    the text after the level."""
    return field_at(split_fields(value, ":"), 3)


def error_code(value: Column | str = "value") -> Column:
    """The code following the first ``ERROR: `` when ``' - '`` follows it, else null."""
    col = F.col(value) if isinstance(value, str) else value
    at = F.locate("ERROR: ", col)
    rest = F.substring(col, at + 7, 1 << 30)
    return F.when(at > 0, F.nullif(F.regexp_extract(rest, CODE_PATTERN, 1), F.lit("")))


def log_level(value: Column | str = "value") -> Column:
    """The level word of a well-formed line, else null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.nullif(F.regexp_extract(col, LEVEL_PATTERN, 1), F.lit(""))


def log_error_lines(lines: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Lines containing ``marker`` (case-sensitive, anywhere): line_id, value."""
    return filter_contains(lines, "value", marker).select("line_id", "value")


def log_error_counts(lines: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Matching lines per message text (null for unreadable lines): message, n."""
    msgs = filter_contains(lines, "value", marker).select(error_message().alias("message"))
    return count_by(msgs, ["message"])


def log_error_code_counts(lines: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Matching lines per error code (null when no code): code, n."""
    codes = filter_contains(lines, "value", marker).select(error_code().alias("code"))
    return count_by(codes, ["code"])


def log_error_incidents(lines: DataFrame, marker: str = ERROR_MARKER, quiet_minutes: int = 30) -> DataFrame:
    """Error lines of each source grouped into incidents: source, started_at, ended_at,
    n_lines, top_message (the most frequent, ties to the smallest).

    More than ``quiet_minutes`` without an error line end an incident; lines
    without a leading time are left out. Lines are counted per source, second
    and message first, so the windows see repeated lines once.
    """
    counts = (filter_contains(lines, "value", marker)
              .select("source", parse_utc_time(F.substring("value", 1, 19)).alias("at"), error_message().alias("message"))
              .filter(F.col("at").isNotNull())
              .groupBy("source", "at", "message").agg(F.count(F.lit(1)).alias("n")))
    messages = (with_session(counts, ["source"], "at", 60 * quiet_minutes, "started_at")
                .groupBy("source", "started_at", "message").agg(F.max("at").alias("last"), F.sum("n").alias("n")))
    rank = F.when(F.col("message").isNotNull(), F.struct(-F.col("n"), "message"))
    return (messages.groupBy("source", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_lines"), F.min_by("message", rank).alias("top_message")))


def log_error_followers(lines: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Which error codes follow which in the same source within ``within_seconds``:
    code, next_code, n_lines, n_followed, lift.

    ``n_followed`` counts the lines with ``code`` that a later line with
    ``next_code`` follows in time; ``lift`` compares their share with that among all
    lines. Lines without a code or a leading time are left out. Time is cut into
    stretches of ``within_seconds``: a line is followed if the code's latest line in
    the same stretch comes later, or its earliest in the next one comes soon enough.
    """
    at = F.unix_seconds(parse_utc_time(F.substring("value", 1, 19)))
    message = F.substr("value", F.locate("ERROR: ", "value") + len("ERROR: "))
    code = F.nullif(F.regexp_extract(message, "^([^ ]+) - ", 1), F.lit(""))
    counts = (lines.filter(F.col("value").contains("ERROR: ")).select("source", at.alias("at"), code.alias("code"))
              .filter("at IS NOT NULL AND code IS NOT NULL").groupBy("source", "at", "code").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("stretch", F.floor(F.col("at") / within_seconds)))
    seen = counts.groupBy("source", "stretch", F.col("code").alias("next_code")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ahead = seen.select("source", "next_code", F.explode(F.array(
        F.struct("stretch", "last", F.lit(None).cast("long").alias("first")),
        F.struct((F.col("stretch") - 1).alias("stretch"), F.lit(None).cast("long").alias("last"), "first"))).alias("near"))
    ahead = ahead.groupBy("source", "near.stretch", "next_code").agg(F.max("near.last").alias("last"), F.min("near.first").alias("first"))
    followed = (counts.join(ahead, ["source", "stretch"])
                .filter((F.col("last") > F.col("at")) | (F.col("first") <= F.col("at") + within_seconds))
                .groupBy("code", "next_code").agg(F.sum("n").alias("n_followed")))
    totals = counts.groupBy("code").agg(F.sum("n").alias("n_lines"))
    # One row per code: the codes of a log are few.
    overall = followed.groupBy("next_code").agg(F.sum("n_followed").alias("n_any"))
    everything = totals.agg(F.sum("n_lines")).scalar()
    share = F.col("n_followed") / F.col("n_lines")
    return followed.join(totals, "code").join(overall, "next_code").select(
        "code", "next_code", "n_lines", "n_followed", (share / (F.col("n_any") / everything)).alias("lift"))


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per severity level, malformed lines under null: level, n."""
    return count_by(lines.select(log_level().alias("level")), ["level"])


def log_source_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per source file and level: source, level, n."""
    return count_by(lines.select("source", log_level().alias("level")), ["source", "level"])


def log_unparsed_error_lines(lines: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Matching lines with fewer than three colons (no readable message)."""
    return (filter_contains(lines, "value", marker)
            .filter(error_message().isNull())
            .select("line_id", "value"))


def log_error_top_messages(lines: DataFrame, k: int = 20, marker: str = ERROR_MARKER) -> DataFrame:
    """The ``k`` most frequent messages: rank, message, n (ties by message, null first)."""
    counts = log_error_counts(lines, marker)
    return top_k(counts, [F.col("n").desc(), F.col("message").asc_nulls_first()], k)


def log_distinct_error_messages_approx(lines: DataFrame, lg_config_k: int = 14,
                                       marker: str = ERROR_MARKER) -> DataFrame:
    """HyperLogLog estimate of distinct non-null messages: n_messages (double)."""
    msgs = filter_contains(lines, "value", marker).select(error_message().alias("message"))
    return approx_distinct(msgs, "message", lg_config_k, out="n_messages")


def log_error_hourly_counts(lines: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Matching well-formed lines per hour of their time stamp: hour ('yyyy-MM-dd HH'), n.

    Lines without a leading time (continuations, bare lines) are left out.
    """
    hour = F.nullif(F.regexp_extract("value", HOUR_PATTERN, 1), F.lit(""))
    hours = filter_contains(lines, "value", marker).select(hour.alias("hour"))
    # The null group is dropped after counting, by a condition that also reads
    # the count, so the time pattern is not matched a second time in a filter.
    counts = count_by(hours, ["hour"])
    return counts.filter(F.when(F.col("hour").isNotNull(), F.col("n") > 0).otherwise(F.lit(False)))


# DuckDB statements over a view ``log_lines`` that state the same results.
LOG_ERROR_COUNTS_SQL = """
SELECT string_split(value, ':')[4] AS message, count(*)::BIGINT AS n
FROM log_lines WHERE contains(value, 'ERROR') GROUP BY 1
"""

LOG_ERROR_CODE_COUNTS_SQL = """
SELECT CASE WHEN strpos(value, 'ERROR: ') > 0 THEN nullif(regexp_extract(
         substr(value, strpos(value, 'ERROR: ') + 7), '^([^ ]+) - ', 1), '') END AS code,
       count(*)::BIGINT AS n
FROM log_lines WHERE contains(value, 'ERROR') GROUP BY 1
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT nullif(regexp_extract(value,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ([A-Z]+): ', 1), '') AS level,
       count(*)::BIGINT AS n
FROM log_lines GROUP BY 1
"""

LOG_SOURCE_LEVEL_COUNTS_SQL = """
SELECT source, nullif(regexp_extract(value,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ([A-Z]+): ', 1), '') AS level,
       count(*)::BIGINT AS n
FROM log_lines GROUP BY 1, 2
"""

LOG_ERROR_LINES_SQL = """
SELECT line_id, value FROM log_lines WHERE contains(value, 'ERROR')
"""

LOG_UNPARSED_ERROR_LINES_SQL = """
SELECT line_id, value FROM log_lines
WHERE contains(value, 'ERROR') AND len(string_split(value, ':')) < 4
"""

LOG_ERROR_TOP_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, message ASC NULLS FIRST) AS INTEGER) AS rank,
       message, n
FROM (SELECT string_split(value, ':')[4] AS message, count(*)::BIGINT AS n
      FROM log_lines WHERE contains(value, 'ERROR') GROUP BY 1)
ORDER BY n DESC, message ASC NULLS FIRST LIMIT 20
"""

LOG_ERROR_HOURLY_COUNTS_SQL = """
SELECT hour, count(*)::BIGINT AS n
FROM (SELECT nullif(regexp_extract(value,
        '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}):[0-9]{2}:[0-9]{2} [A-Z]+: ', 1), '') AS hour
      FROM log_lines WHERE contains(value, 'ERROR'))
WHERE hour IS NOT NULL GROUP BY hour
"""

LOG_ERROR_INCIDENTS_SQL = """
WITH errors AS (
  SELECT source, TRY_CAST(left(value, 19) AS TIMESTAMP) AS logged, string_split(value, ':')[4] AS message
  FROM log_lines WHERE contains(value, 'ERROR')
    AND regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
steps AS (
  SELECT *, logged - lag(logged) OVER (PARTITION BY source ORDER BY logged) > INTERVAL 30 MINUTE AS starts
  FROM errors WHERE logged IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source ORDER BY logged) AS incident FROM steps
),
tops AS (
  SELECT source, incident, message FROM numbered WHERE message IS NOT NULL GROUP BY source, incident, message
  QUALIFY row_number() OVER (PARTITION BY source, incident ORDER BY count(*) DESC, message) = 1
)
SELECT source, min(logged) AS started_at, max(logged) AS ended_at, count(*)::BIGINT AS n_lines,
       any_value(tops.message) AS top_message
FROM numbered LEFT JOIN tops USING (source, incident) GROUP BY source, incident
"""

LOG_ERROR_FOLLOWERS_SQL = """
WITH texts AS (
  SELECT line_id, source, TRY_CAST(left(value, 19) AS TIMESTAMP) AS logged,
         regexp_extract(substr(value, strpos(value, 'ERROR: ') + 7), '^([^ ]+) - ', 1) AS code
  FROM log_lines WHERE contains(value, 'ERROR: ')
    AND regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
errors AS (SELECT * FROM texts WHERE logged IS NOT NULL AND code <> ''),
pairs AS (
  SELECT DISTINCT one.line_id, one.code, later.code AS next_code FROM errors one JOIN errors later
  ON one.source = later.source AND later.logged > one.logged AND later.logged <= one.logged + INTERVAL 300 SECONDS
),
followed AS (SELECT code, next_code, count(*)::BIGINT AS n_followed FROM pairs GROUP BY ALL),
totals AS (SELECT code, count(*)::BIGINT AS n_lines FROM errors GROUP BY code)
SELECT code, next_code, n_lines, n_followed,
       n_followed / n_lines / (sum(n_followed) OVER (PARTITION BY next_code) / (SELECT count(*) FROM errors)) AS lift
FROM followed JOIN totals USING (code)
"""
