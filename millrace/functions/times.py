"""Reading time stamps from text and cutting them to hours, in UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def parse_utc_time(c: Column | str) -> Column:
    """Text written exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC time; other text and
    impossible dates are null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(TIME_TEXT), F.concat(col, F.lit("Z")).try_cast("timestamp"))


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour of a time, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(c) if isinstance(c, str) else c)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_day(c: Column | str) -> Column:
    """UTC date of a time, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(c) if isinstance(c, str) else c)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
