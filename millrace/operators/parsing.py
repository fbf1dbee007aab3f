"""Schema-driven parsing of delimited message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from millrace.functions.numbers import DECIMAL_TEXT
from millrace.functions.records import decode_payload

_NUMERIC = {"float", "double", "int", "long", "bigint", "integer", "smallint", "tinyint"}


def valid_text(text: Column, dtype: str) -> Column:
    """Whether ``text`` can be read as ``dtype``: any text for strings, plain
    decimal text for floating types, digits with an optional minus for integers."""
    if dtype == "string":
        return text.isNotNull()
    if dtype in ("float", "double"):
        return text.rlike(DECIMAL_TEXT)
    if dtype in _NUMERIC:
        return text.rlike("^-?[0-9]+\\z")
    return text.try_cast(dtype).isNotNull()


def typed_field(text: Column, dtype: str) -> Column:
    """One field as ``dtype`` when ``valid_text`` holds, else null."""
    if dtype == "string":
        return text
    return F.when(valid_text(text, dtype), text.try_cast(dtype))


def parse_records(df: DataFrame, sep: str, fields: Sequence[tuple[str, str]],
                  value: str = "value", keep: Sequence[str] = (),
                  binary: bool = True) -> DataFrame:
    """Split each payload at every literal ``sep`` (no quoting, no trimming)
    and pick the leading fields by position, as text. ``sep`` must not
    overlap itself (``;``, ``:`` and ``, `` are fine; ``aa`` is not).

    Returns ``keep`` columns, ``payload`` (the decoded text), ``n_fields``
    (0 for a null payload) and one text column per field (null when
    missing); fields beyond the list are ignored. ``keep_parsed`` types the
    readable records and ``rejected_parsed`` explains the others. Typing is
    left to them so that a check runs once per row: Catalyst evaluates the
    filter's validity test and the projection's cast in separate places.
    """
    payload = decode_payload(value) if binary else F.col(value)
    n_fields = count_separated(payload, sep)
    return df.select(*keep, payload.alias("payload"), n_fields.alias("n_fields"),
                     *[nth_field(payload, sep, i, n_fields).alias(name)
                       for i, (name, _) in enumerate(fields)])


def count_separated(payload: Column, sep: str) -> Column:
    """Pieces of ``payload`` split at every ``sep``: occurrences + 1, 0 for null.

    Plain string arithmetic, so filters that Catalyst places before the
    projection do not split the payload again.
    """
    occurrences = (F.length(payload) - F.length(F.replace(payload, F.lit(sep), F.lit("")))) \
        / F.lit(len(sep))
    return F.coalesce((occurrences + 1).cast("int"), F.lit(0))


def nth_field(payload: Column, sep: str, index: int, n_fields: Column) -> Column:
    """Zero-based piece ``index`` of ``payload``, null when there are fewer pieces."""
    upto = F.substring_index(payload, sep, index + 1)
    return F.when(n_fields > index, F.substring_index(upto, sep, -1))


def _readable(fields: Sequence[tuple[str, str]]) -> Column:
    ok = F.col("n_fields") >= len(fields)
    # With enough pieces, text fields are present; only typed ones can fail.
    for name, dtype in fields:
        if dtype != "string":
            ok = ok & valid_text(F.col(name), dtype)
    return ok


def keep_parsed(parsed: DataFrame, fields: Sequence[tuple[str, str]],
                keep: Sequence[str] = ()) -> DataFrame:
    """Records with every field present and readable, typed (the stream's ``dropna``)."""
    return parsed.filter(_readable(fields)).select(
        *keep, *[(F.col(n) if t == "string" else F.col(n).try_cast(t)).alias(n) for n, t in fields])


def rejected_parsed(parsed: DataFrame, fields: Sequence[tuple[str, str]], keep: Sequence[str] = (),
                    short: str = "short", bad: str = "bad") -> DataFrame:
    """Records ``keep_parsed`` drops, with ``reason``: ``short`` when fields are
    missing, else ``bad`` (a field that cannot be read)."""
    is_short = F.col("n_fields") < len(fields)
    return (parsed.filter(~_readable(fields))
            .select(*keep, "payload", F.when(is_short, short).otherwise(bad).alias("reason")))
