"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from millrace.functions.numbers import (
    parse_decimal_double,
    parse_decimal_float,
    parse_digits_long,
)
from millrace.functions.records import (
    count_fields,
    decode_payload,
    field_at,
    parse_delimited,
    split_fields,
    split_quoted,
    strip_trailing_cr,
)
from millrace.functions.text import (
    char_signature,
    json_string_array,
    lower_case,
    space_pieces,
    strip_ends,
    strip_whitespace,
)

__all__ = [
    "char_signature",
    "count_fields",
    "decode_payload",
    "field_at",
    "json_string_array",
    "lower_case",
    "parse_decimal_double",
    "parse_decimal_float",
    "parse_digits_long",
    "parse_delimited",
    "space_pieces",
    "split_fields",
    "split_quoted",
    "strip_ends",
    "strip_trailing_cr",
    "strip_whitespace",
]
