"""Physical plans: pruned scans, pushed filters, broadcasts, top-k and no Python rows."""

import contextlib
import io
import os
import re

import pytest

from millrace import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


JVM_ONLY = [catalog.log_error_counts, catalog.word_frequencies, catalog.anagram_groups,
            catalog.federation_totals, catalog.seller_revenue, catalog.scooter_rejected_messages,
            catalog.sale_messages_rejected, catalog.document_word_counts, catalog.vocabulary_size_approx,
            catalog.zone_battery_quantiles_approx, catalog.licence_distribution]


@pytest.mark.parametrize("fn", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_evaluation(spark, tables, fn):
    plan = plan_of(fn(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, tables):
    assert "ReadSchema: struct<value:string>" in plan_of(catalog.log_error_counts(spark, tables))
    plan = plan_of(catalog.seller_revenue(spark, tables))
    assert "ReadSchema: struct<seller_id:bigint,seller_name:string,amount:string>" in plan


def test_header_filter_reaches_the_scan(spark, tables):
    plan = plan_of(catalog.licence_records(spark, tables))
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,ScalarSubquery" in plan


def test_stop_words_are_broadcast(spark, tables):
    assert "BroadcastHashJoin LeftAnti" in plan_of(catalog.word_frequencies(spark, tables))


def test_top_k_is_take_ordered(spark, tables):
    for fn in (catalog.word_frequencies_top20, catalog.log_error_top_messages,
               catalog.federation_totals_top10, catalog.anagram_groups_top200):
        assert "TakeOrderedAndProject" in plan_of(fn(spark, tables))


def test_partial_aggregation_before_shuffle(spark, tables):
    plan = plan_of(catalog.raw_token_counts(spark, tables))
    assert plan.index("HashAggregate") < plan.index("Exchange") < plan.rindex("HashAggregate")


@pytest.mark.parametrize("fn, shuffles", [(catalog.scooter_charge_schedule, 4), (catalog.scooter_zone_moves, 5)])
def test_neighbouring_readings_take_one_shuffle_of_all_rows(spark, tables, fn, shuffles):
    """Two more shuffles hold a row per scooter and day; the others hold totals."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = fn(spark, tables)
        query.collect()
        final = plan_of(query).partition("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"[-:] Exchange \(", final)) == shuffles
    assert final.count("- Scan parquet") == 1


def test_streams_read_folders_of_part_files(spark, tables, scratch):
    for name in ("log_lines", "scooter_feed", "sale_feed"):
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    for fn in (catalog.stream_log_error_counts, catalog.scooter_readings, catalog.sale_messages_parsed):
        one, parts = fn(spark, tables), fn(spark, scratch)
        assert parts.count() == one.count() > 0
        assert parts.exceptAll(one.select(parts.columns)).isEmpty()
