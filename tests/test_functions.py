"""Column expressions on small hand-made rows, including awkward ones."""

from pyspark.sql import functions as F

from millrace.functions import (
    char_signature,
    json_string_array,
    lower_case,
    parse_decimal_double,
    parse_decimal_float,
    parse_digits_long,
    space_pieces,
    split_quoted,
    strip_ends,
    strip_whitespace,
)
from millrace.functions.numbers import parse_decimal_exact


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_lower_case_full_mapping(spark):
    got = _one(spark, lower_case("v"), ["ΟΔΟΣ Σ", "İx", "Straße", "ÉTÉ"])
    assert got == ["οδος σ", "i̇x", "straße", "été"]


def test_strip_whitespace_unicode(spark):
    got = _one(spark, strip_whitespace("v"), ["\t a ", "　b ", "\x1cc\x1f", " ", "d e"])
    assert got == ["a", "b", "c", "", "d e"]


def test_space_pieces_keeps_empty(spark):
    got = _one(spark, space_pieces("v"), ["a  b ", "", None, "x\ty"])
    assert got == [["a", "", "b", ""], [""], None, ["x\ty"]]


def test_strip_ends(spark):
    assert _one(spark, strip_ends("v"), ['"abc"', "a", "", "[]"]) == ["abc", "a", "", ""]


def test_char_signature_code_points(spark):
    got = _one(spark, char_signature("v"), ["chien", "niche", "été", "b😀a", "é", ""])
    assert got == ["cehin", "cehin", "téé", "ab😀", "é", ""]


def test_json_string_array(spark):
    got = _one(spark, json_string_array("v"), ['["a", "b","\\u00e0"]', "not json"])
    assert got == [["a", "b", "à"], None]


def test_strict_numbers(spark):
    vals = ["12.5", "-3", "12,50", "oops", "", "NaN", "1e3", " 5", "5\n", "1.", None, "150"]
    assert _one(spark, parse_decimal_double("v"), vals) == [
        12.5, -3.0, None, None, None, None, None, None, None, None, None, 150.0]
    assert _one(spark, parse_decimal_float("v"), ["80.5", "low", "101.5"]) == [80.5, None, 101.5]
    assert _one(spark, parse_digits_long("v"), ["007", "NC", "", "12a", "99999999999999999999"]) == [
        7, None, None, None, None]


def test_exact_rounding_half_away_from_zero(spark):
    got = _one(spark, parse_decimal_exact("v", 2).cast("string"), ["1.005", "-1.005", "0.125", "2", "0.00499999999999999999999", "1234567890123456789012345.675", "9" * 41])
    assert got == ["1.01", "-1.01", "0.13", "2.00", "0.00", "1234567890123456789012345.68", None]


def test_split_quoted(spark):
    line = '"a ""x"";b";"7"'
    got = _one(spark, split_quoted("v"), [line, 'x;"a;b";"";;"q""r"', ";x", "a;", 'ab"c;d'])
    assert got == [['a "x";b', "7"], ["x", "a;b", None, None, 'q"r'], [None, "x"], ["a", None],
                   ['ab"c', "d"]]


def test_split_quoted_counts_fields(spark):
    df = spark.createDataFrame([("a;b;c",), ('"a;b";c',)], "v string")
    assert [r[0] for r in df.select(F.size(split_quoted("v"))).collect()] == [3, 2]
