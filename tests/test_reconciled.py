"""Reports that compare or clean up inputs, on small rows with results worked out by hand."""

import datetime
import math
import random

import pytest

from millrace.operators.ordering import values_at
from millrace.plans import drift, licences, words
from millrace.plans.sale_messages import sales_feed_reconciliation
from millrace.sinks.files import write_with_quarantine

DAY, NEXT_DAY = datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)
SALES = "transaction_id long, seller_id long, seller_name string, amount string, sale_date date"


def _messages(spark, rows):
    """Sale messages as a topic delivers them, from (day, payload)."""
    return spark.createDataFrame(
        [(0, i, datetime.datetime(day.year, day.month, day.day, 23, 59, tzinfo=datetime.timezone.utc), None,
          None if text is None else text.encode(), "sales") for i, (day, text) in enumerate(rows)],
        "partition int, offset long, timestamp timestamp, key binary, value binary, topic string")


def test_sales_match_one_to_one(spark):
    # Made-up sales for the test: resent, repeated, unreadable and one-sided ones.
    feed = _messages(spark, [(DAY, "Alder, 10"), (DAY, "ALDER , 10.00"), (DAY, "Alder, 10"), (DAY, "Alder, x"),
                             (NEXT_DAY, "Birch, 1.005"), (DAY, "Alder,5"), (DAY, None)])
    sales = spark.createDataFrame([(1, 1, "alder", "10.0", DAY), (2, 1, "Alder\t", "10", DAY), (2, 1, "Alder\t", "10", DAY),
                                   (3, 2, None, "7", None), (4, 2, "Birch", "1.01", DAY), (5, 2, "Birch", "oops", DAY)], SALES)
    assert {tuple(r) for r in sales_feed_reconciliation(feed, sales).collect()} == {
        ("alder", DAY, 3, 2, 2, 30.0, 20.0), ("birch", NEXT_DAY, 1, 0, 0, 1.01, 0.0),
        ("birch", DAY, 0, 1, 0, 0.0, 1.01), (None, None, 0, 1, 0, 0.0, 7.0)}


def test_drift_of_unchanged_and_changed_sales(spark):
    # Made-up sales: amounts 1 to 100, sold live in equal shares on one day and only at the top on the next.
    sales = spark.createDataFrame([(i, 1, "Alder", str(i), DAY) for i in range(1, 101)], SALES)
    profile = drift.training_profile(sales)
    assert list(profile.limits) == [10.0 * k for k in range(1, 10)] and profile.bin_sales == [10] * 10
    feed = _messages(spark, [(DAY, f"Alder, {i}") for i in range(1, 101)] + [(NEXT_DAY, "Newcomer, 500"), (NEXT_DAY, "Alder, 95")])
    same, changed = drift.premium_feed_drift(feed, profile).orderBy("day").collect()
    assert (same.n_sales, same.unseen_share, round(same.amount_drift, 12)) == (100, 0.0, 0.0)
    expected = 9 * (1 / 12 - 0.1) * math.log(10 / 12) + (3 / 12 - 0.1) * math.log(2.5)
    assert (changed.n_sales, changed.unseen_share) == (2, 0.5) and changed.amount_drift == pytest.approx(expected)


def test_drift_without_training_sales(spark):
    profile = drift.training_profile(spark.createDataFrame([], SALES))
    row = drift.premium_feed_drift(_messages(spark, [(DAY, "Alder, 3")]), profile).first()
    assert (row.n_sales, row.unseen_share) == (1, 1.0) and math.isfinite(row.amount_drift)


def test_values_at_equals_sorting(spark):
    draw = random.Random(5)
    counts = {value: draw.choice([1, 2, 700]) for value in draw.sample(range(-1000, 1000), 300)}
    ordered = [value for value in sorted(counts) for _ in range(counts[value])]
    places = [1, 2, len(ordered) // 2, len(ordered) // 2, len(ordered)]
    frame = spark.createDataFrame(list(counts.items()), "value long, n long")
    # Slices of seven rows, so that places lie in many of them.
    assert values_at(frame, "value", "n", places, slice_rows=7) == [ordered[place - 1] for place in places]


def _licence(code, bands, total):
    return ";".join(["75001", "x", "75", "", "", "", "", code, '"Judo; ""Dojo"""', *bands, total])


def test_licence_register(spark, scratch):
    # Made-up licence lines for the test, some deliberately damaged.
    header = ";".join(f"c{i}" for i in range(18))
    ones = ["1"] * 8
    values = [header, _licence("001", ones, "8"), _licence("001", ones, "8") + "\r", _licence("002", ones, "NC"),
              _licence("003", ones, "9"), _licence("004", ["1"] * 7 + [""], ""), "75001;x;75", header, _licence("005", [""] * 8, "4"), ""]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    path = f"{scratch}/register"
    write_with_quarantine(licences.licence_register(lines), path, "register")
    kept = {(r.line_id, r.n_copies, r.code, r.federation, r.total) for r in spark.read.parquet(f"{path}/part=register").collect()}
    assert kept == {(1, 2, "001", 'Judo; "Dojo"', 8), (3, 1, "002", 'Judo; "Dojo"', 8), (8, 1, "005", 'Judo; "Dojo"', 4)}
    bad = {(r.line_id, r.total, r.problem) for r in spark.read.parquet(f"{path}/part=quarantine").collect()}
    assert bad == {(4, 9, "bands"), (5, None, "total"), (6, None, "fields"), (9, None, "fields")}


def test_word_collocations(spark):
    # Made-up text for the test: "the" separates, and pairs do not cross lines.
    text = ["New  York calls", "new york the end", "york", "new york", "New\tyork", "", "old york"]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(text)], "doc_id long, value string")
    stops = spark.createDataFrame([('["the"]',)], "value string")
    got = [tuple(r) for r in words.word_collocations(lines, stops, min_count=2).collect()]
    # Five pairs in all: three begin with "new", four end with "york".
    assert got == [("new", "york", 3, 3 * 5 / (3 * 4))]
