"""Splitting delimited records and message payloads into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(c: Column | str) -> Column:
    """UTF-8 bytes of a message value as a string (null stays null)."""
    return _col(c).cast("string")


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF exports."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def split_fields(c: Column | str, sep: str) -> Column:
    """Split at every literal ``sep``, keeping empty fields; no quoting.

    A null value gives null and an empty value an empty array, so callers
    test ``coalesce(size(fields), 0)`` for the number of usable fields.
    """
    return F.split(_col(c), re.escape(sep), -1)


def field_at(fields: Column, index: int) -> Column:
    """Zero-based element access that is null when out of range."""
    return F.get(fields, index)


def _quoted_field_pattern(sep: str, quote: str) -> str:
    s, q = re.escape(sep), re.escape(quote)
    # Each match is one field and its separator: a quoted field (group 1,
    # doubled quotes inside) or a bare field (group 2). \G chains matches
    # and the look-behind stops an extra empty match at the end of input.
    # Possessive quantifiers: a field's longest reading is the only one.
    return (f"\\G(?:^|(?<={s}))(?:{q}((?:[^{q}]++|{q}{q})*+){q}|([^{s}]*+))"
            f"(?:{s}|\\z)")


def split_quoted(c: Column | str, sep: str = ";", quote: str = '"') -> Column:
    """Split a delimited line, honouring quotes, into an array of fields.

    A separator inside quotes belongs to the field, quoted fields lose their
    quotes, a doubled quote inside stands for one, and empty fields are null.
    The array length is the number of fields on the line.
    """
    col = _col(c)
    pattern = F.lit(_quoted_field_pattern(sep, quote))
    quoted = F.regexp_extract_all(col, pattern, 1)
    bare = F.regexp_extract_all(col, pattern, 2)
    doubled = quote * 2
    return F.zip_with(
        quoted, bare,
        lambda qv, bv: F.nullif(
            F.when(qv != "", F.replace(qv, F.lit(doubled), F.lit(quote))).otherwise(bv),
            F.lit("")))


def parse_delimited(c: Column | str, width: int, sep: str = ";", quote: str = '"') -> Column:
    """The first ``width`` fields of a delimited line as a struct ``f0``...

    Uses Spark's CSV parser: a separator inside quotes belongs to the field,
    quoted fields lose their quotes, a doubled quote stands for one. Missing
    fields are null and so are empty ones (quoted or not); fields beyond
    ``width`` are ignored.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    options = {"sep": sep, "quote": quote, "escape": quote, "mode": "PERMISSIVE"}
    return F.from_csv(_col(c), schema, options)


def count_fields(c: Column | str, sep: str = ";", quote: str = '"') -> Column:
    """Number of fields on a delimited line, separators inside quotes excluded."""
    return F.size(split_quoted(c, sep, quote))
