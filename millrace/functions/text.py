"""String expressions for tokenising and comparing words."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters stripped from token ends: the Unicode White_Space property
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
_EDGE_BLANKS = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_case(c: Column | str) -> Column:
    """Full Unicode default lower-casing, context rules included.

    Spark's ``lower`` applies the full mapping: a word-final capital sigma
    becomes a final sigma and a dotted capital I becomes i plus U+0307.
    """
    return F.lower(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE_CLASS``).

    ``trim`` only removes U+0020, so tabs and no-break spaces need a regex.
    """
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def space_pieces(c: Column | str) -> Column:
    """Split at every U+0020 space, keeping empty pieces.

    An empty string yields one empty piece (Spark's ``split`` would give an
    empty array) and a null yields null.
    """
    col = _col(c)
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.split(col, " ", -1))


def strip_ends(c: Column | str) -> Column:
    """Drop the first and last character; strings shorter than 2 stay."""
    col = _col(c)
    return F.when(F.length(col) >= 2, col.substr(F.lit(2), F.length(col) - 2)).otherwise(col)


def char_signature(c: Column | str) -> Column:
    """Characters (code points) sorted ascending and joined: the anagram key.

    ``split(s, '')`` splits by code point and string order is UTF-8 byte
    order, which is code point order.
    """
    return F.array_join(F.sort_array(F.split(_col(c), "")), "")


def json_string_array(c: Column | str) -> Column:
    """Parse a JSON array of strings, decoding escapes; malformed gives null."""
    return F.from_json(_col(c), "array<string>")
