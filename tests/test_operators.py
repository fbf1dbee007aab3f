"""Generic operators on small rows built here."""

import os
import string

import pytest
from pyspark.sql import functions as F

from millrace.operators import (
    assemble_features,
    avg_and_count_by,
    collect_by,
    drop_header,
    drop_incomplete,
    exclude_values,
    explode_tokens,
    filter_groups,
    fit_logistic,
    index_categories,
    keep_parsed,
    load_and_score,
    parse_records,
    rejected_parsed,
    row_count,
    save_model,
    sum_with_label,
    threshold_label,
    top_k,
)
from millrace.operators.ml import fit_stages, category_indexer, feature_assembler, logistic


def test_index_categories_frequency_then_name(spark):
    df = spark.createDataFrame([(v,) for v in "zzca"], "v string")
    got = {r.v: r.v_index for r in index_categories(df, "v").collect()}
    assert got == {"z": 0.0, "a": 1.0, "c": 2.0}
    names = spark.createDataFrame([(c,) for c in reversed(string.ascii_lowercase)], "nom string")
    got = {r.nom: r.nom_index for r in index_categories(names, "nom").collect()}
    assert got == {c: float(i) for i, c in enumerate(string.ascii_lowercase)}


def test_unseen_categories_raise_or_take_extra_index(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    other = spark.createDataFrame([("a",), ("new",), (None,)], "v string")
    kept = [r.v_index for r in index_categories(other, "v", train=train, keep_unseen=True).collect()]
    assert kept == [0.0, 2.0, 2.0]
    with pytest.raises(Exception):
        index_categories(other, "v", train=train).collect()


def test_model_blocks_round_trip(spark, scratch):
    rows = [(float(x), 1 if x > 50 else 0) for x in range(100)]
    df = spark.createDataFrame(rows, "x double, label int")
    lr = fit_logistic(assemble_features(df, ["x"]))
    assert lr.summary.accuracy > 0.9
    model = fit_stages(df, [feature_assembler(["x"]), logistic()])
    path = os.path.join(scratch, "m")
    save_model(model, path)
    save_model(model, path)
    before = [r.prediction for r in model.transform(df).collect()]
    after = [r.prediction for r in load_and_score(df, path).collect()]
    assert before == after
    assert category_indexer("a", "b").getHandleInvalid() == "keep"


def test_parse_records_types_and_reasons(spark):
    # Made-up payloads for the test, some deliberately malformed.
    rows = [(b"1;x;2.5",), (b"2;y",), (b"z;q;1",), (None,), (b"4;w;-3;extra",)]
    df = spark.createDataFrame(rows, "value binary")
    fields = [("id", "long"), ("name", "string"), ("measure", "double")]
    parsed = parse_records(df, ";", fields)
    assert [tuple(r) for r in keep_parsed(parsed, fields).collect()] == [(1, "x", 2.5), (4, "w", -3.0)]
    reasons = [(r.payload, r.reason) for r in rejected_parsed(parsed, fields).collect()]
    assert reasons == [("2;y", "short"), ("z;q;1", "bad"), (None, "short")]


def test_small_operators(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", None), ("b", None, 2.0), ("b", "w", 4.0)],
                               "k string, label string, m double")
    assert row_count(df).first().n_rows == 4
    assert {tuple(r) for r in sum_with_label(df, "k", "label", "m").collect()} == {("a", "x", 1.0), ("b", "w", 6.0)}
    assert {tuple(r) for r in avg_and_count_by(df, ["k"], "m").collect()} == {("a", 1.0, 1), ("b", 3.0, 2)}
    assert drop_incomplete(df).count() == 2
    assert [r.label for r in threshold_label(df, "m", 1.5).orderBy("k", "m").collect()] == [0, 0, 1, 1]
    assert [r.values for r in collect_by(df.fillna("-", ["label"]), "k", "label").orderBy("k").collect()] == [
        ["x", "y"], ["-", "w"]]
    assert filter_groups(df.groupBy("k").count(), "count", 2).count() == 2
    tokens = explode_tokens(spark.createDataFrame([("a  b",), ("",)], "v string"), "v")
    assert [r.token for r in tokens.collect()] == ["a", "", "b", ""]
    ranked = top_k(df, [F.col("m").desc_nulls_last(), F.col("k")], 2).collect()
    assert [(r["rank"], r.m) for r in ranked] == [(1, 4.0), (2, 2.0)]


def test_exclude_values_keeps_duplicates(spark):
    words = spark.createDataFrame([(w,) for w in ["a", "a", "b", "b"]], "word string")
    stops = spark.createDataFrame([("a",)], "word string")
    assert [r.word for r in exclude_values(words, stops, "word").collect()] == ["b", "b"]


def test_drop_header_drops_every_copy(spark):
    lines = spark.createDataFrame([(3, "h"), (1, "h"), (2, "x"), (4, "h\r")], "line_id long, value string")
    assert sorted(r.value for r in drop_header(lines).collect()) == ["h\r", "x"]
