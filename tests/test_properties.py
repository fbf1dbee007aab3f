"""Column functions against plain Python on generated strings."""

import csv
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from millrace.functions import char_signature, lower_case, parse_decimal_double, strip_whitespace
from millrace.functions.records import count_fields, parse_delimited, split_quoted

BLANKS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"
SETTINGS = settings(max_examples=15, deadline=None, derandomize=True,
                    suppress_health_check=list(HealthCheck))
# Strings mixing letters, accents, Greek capitals, blanks and emoji.
words = st.text(alphabet=st.sampled_from(list("abcÉéΣΑİß😀-' ") + list(BLANKS)), max_size=12)


def _column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r[1] for r in df.select("i", expr).orderBy("i").collect()]


@SETTINGS
@given(st.lists(words, min_size=1, max_size=40))
def test_strip_and_signature_match_python(spark, values):
    assert _column(spark, values, strip_whitespace("v")) == [v.strip() for v in values]
    assert _column(spark, values, char_signature("v")) == ["".join(sorted(v)) for v in values]


@SETTINGS
@given(st.lists(words, min_size=1, max_size=40))
def test_lower_matches_python(spark, values):
    assert _column(spark, values, lower_case("v")) == [v.lower() for v in values]


numbers = st.one_of(st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,4})?", fullmatch=True),
                    st.text(alphabet="0123456789.,-e+ aNn", max_size=6))


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=40))
def test_decimal_parse_matches_python(spark, values):
    expected = [float(v) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) else None for v in values]
    assert _column(spark, values, parse_decimal_double("v")) == expected


cells = st.text(alphabet=st.sampled_from(list('ab;" é')), max_size=6)


def _csv_line(fields):
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if (";" in f or '"' in f or f == "") else f)
    return ";".join(out)


@SETTINGS
@given(st.lists(st.lists(cells, min_size=1, max_size=5), min_size=1, max_size=30))
def test_delimited_parsers_match_python_csv(spark, rows):
    lines = [_csv_line(r) for r in rows]
    expected = [next(csv.reader([line], delimiter=";", quotechar='"')) for line in lines]
    as_nulls = [[f if f != "" else None for f in r] for r in expected]
    assert _column(spark, lines, split_quoted("v")) == [r if line else [] for r, line in zip(as_nulls, lines)]
    parsed = _column(spark, lines, parse_delimited("v", 5))
    assert [[row[f"f{i}"] or None for i in range(len(r))] for row, r in zip(parsed, expected)] == as_nulls
    counts = _column(spark, lines, count_fields("v"))
    assert counts == [len(r) if line else 0 for r, line in zip(expected, lines)]


def test_column_helper_keeps_order(spark):
    assert _column(spark, ["b", "a"], F.col("v")) == ["b", "a"]


payload_text = st.text(alphabet=st.sampled_from(list("ab;, 1.-é")), max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), payload_text), min_size=1, max_size=40),
       st.sampled_from([";", ", "]))
def test_parse_records_matches_python_split(spark, payloads, sep):
    from millrace.operators.parsing import keep_parsed, parse_records, rejected_parsed

    fields = [("name", "string"), ("amount", "double"), ("tag", "string")]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i long, v string")
    parsed = parse_records(df, sep, fields, value="v", keep=("i",), binary=False)
    kept = {r.i: (r.name, r.amount, r.tag) for r in keep_parsed(parsed, fields, keep=("i",)).collect()}
    rejected = {r.i: r.reason for r in rejected_parsed(parsed, fields, keep=("i",)).collect()}
    for i, p in enumerate(payloads):
        pieces = [] if p is None else p.split(sep)
        if len(pieces) < 3:
            assert rejected[i] == "short"
        elif not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", pieces[1]):
            assert rejected[i] == "bad"
        else:
            assert kept[i] == (pieces[0], float(pieces[1]), pieces[2])
    assert len(kept) + len(rejected) == len(payloads)
