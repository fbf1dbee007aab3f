"""Each job on small rows built here, with expected results worked out by hand."""

from pyspark.sql import functions as F

from millrace.plans import anagrams, licences, logs, sales, telemetry, words
from millrace.plans.sale_messages import sale_messages_parsed, sale_messages_rejected


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, "app.log", v) for i, v in enumerate(values)],
                                 "line_id long, source string, value string")


# Made-up log lines for the test, including malformed ones.
LOG = [
    "2026-01-01 10:00:00 ERROR: DB - host:5432 down",
    "2026-01-01 10:00:01 ERROR: DB - host:5433 down",
    "2026-01-01 10:00:02 ERROR: DB - pool empty",
    "2026-01-01 10:00:03 INFO: no ERROR seen",
    "2026-01-01 10:00:04 WARN: error in lower case",
    "ERROR bare",
    "",
]


def test_log_error_counts(spark):
    got = {(r.message, r.n) for r in logs.log_error_counts(_lines(spark, LOG)).collect()}
    assert got == {(" DB - host", 2), (" DB - pool empty", 1), (" no ERROR seen", 1), (None, 1)}


def test_log_codes_levels_and_unparsed(spark):
    df = _lines(spark, LOG)
    assert {(r.code, r.n) for r in logs.log_error_code_counts(df).collect()} == {("DB", 3), (None, 2)}
    assert {(r.level, r.n) for r in logs.log_level_counts(df).collect()} == {
        ("ERROR", 3), ("INFO", 1), ("WARN", 1), (None, 2)}
    assert [r.value for r in logs.log_unparsed_error_lines(df).collect()] == ["ERROR bare"]
    top = logs.log_error_top_messages(df, 2).collect()
    assert [(r.rank, r.message, r.n) for r in top] == [(1, " DB - host", 2), (2, None, 1)]


def _prose(spark, text_lines, stops):
    lines = spark.createDataFrame([(i + 1, 1 + i // 2, i + 1, v) for i, v in enumerate(text_lines)],
                                  "line_id long, doc_id long, line_no int, value string")
    stop = spark.createDataFrame([(stops,)], "value string")
    return lines, stop


def test_word_frequencies(spark):
    # Made-up text and stop words for the test.
    lines, stop = _prose(spark, ["The cat  saw the Cat.", "", "I saw a cat"], '["the","a","I"]')
    got = [(r.word, r.n) for r in words.word_frequencies(lines, stop).collect()]
    assert got == [("cat", 2), ("saw", 2), ("cat.", 1), ("i", 1)]
    occ = {(r.word, r.n) for r in words.stop_word_occurrences(lines, stop).collect()}
    assert occ == {("the", 2), ("a", 1), ("I", 0)}
    size = words.vocabulary_size(lines, stop).first()
    assert (size.n_words, size.n_tokens) == (4, 6)


def test_raw_token_counts(spark):
    lines, _ = _prose(spark, ["The cat  saw the Cat.", "", "I saw a cat"], "[]")
    got = {(r.word, r.n) for r in words.raw_token_counts(lines).collect()}
    assert got == {("The", 1), ("cat", 2), ("", 2), ("saw", 2), ("the", 1), ("Cat.", 1),
                   ("I", 1), ("a", 1)}


def test_anagram_classes(spark):
    df = spark.createDataFrame([(w,) for w in
                                ["chien", "niche", "chine", "Chine", "ami", "mai", "été", "été", "seul"]],
                               "value string")
    got = [(r.signature, list(r.words), r.n) for r in anagrams.anagram_classes(df).collect()]
    assert got == [("cehin", ["chien", "chine", "niche"], 3), ("aim", ["ami", "mai"], 2),
                   ("téé", ["été", "été"], 2)]
    distinct = [(r.signature, r.n) for r in anagrams.anagram_classes(df, distinct=True).collect()]
    assert distinct == [("cehin", 3), ("aim", 2)]
    top = anagrams.anagram_classes_top(df, 2).collect()
    assert [(r.rank, r.signature, list(r.words)) for r in top] == [
        (1, "cehin", ["chien", "chine", "niche"]), (2, "aim", ["ami", "mai"])]
    sizes = {(r.n, r.n_classes, r.n_words) for r in anagrams.anagram_class_size_counts(df).collect()}
    assert sizes == {(3, 1, 3), (2, 2, 4)}


# Made-up licence rows for the test; the c* columns are placeholders.
LICENCE = [
    '"c0";"c1";"Departement";"c3";"c4";"c5";"c6";"Code";"Fédération";"c9";"c10";"c11";"c12";"c13";"c14";"c15";"c16";"Total"',
    '"";"";"01";"R1";"";"";"";"111";"Football";"";"";"";"";"";"";"";"";"20"',
    '"";"";"01";"R1";"";"";"";"111";"Football";"";"";"";"";"";"";"";"";"10"\r',
    '"";"a;b";"2A";"R2";"";"";"";"111";"Football";"";"";"";"";"";"";"";"";"10"',
    '"";"";"01";"R1";"";"";"";"007";"Équitation";"";"";"";"";"";"";"";"";"40"',
    '"";"";"01";"R1";"";"";"";"123";"Tennis";"";"";"";"";"";"";"";"";"5"',
    '"";"";"2A";"R2";"";"";"";"123";"Padel";"";"";"";"";"";"";"";"";"3"',
    '"";"";"01";"R1";"";"";"";"123";"Padel";"";"";"";"";"";"";"";"";"NC"',
    '"";"";"01";"R1";"";"";"";"111";"Football"',
    '"c0";"c1";"Departement";"c3";"c4";"c5";"c6";"Code";"Fédération";"c9";"c10";"c11";"c12";"c13";"c14";"c15";"c16";"Total"',
]


def test_licence_reports(spark):
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(LICENCE)], "line_id long, value string")
    records = licences.licence_records(lines)
    assert records.count() == 8
    assert [tuple(r) for r in licences.federation_totals_by_code(records).collect()] == [
        ("007", "Équitation", 40), ("111", "Football", 40), ("123", "Padel", 8)]
    assert [tuple(r) for r in licences.federation_totals(records).collect()] == [
        ("007", "Équitation", 40), ("111", "Football", 40), ("123", "Tennis", 5), ("123", "Padel", 3)]
    dist = [tuple(r) for r in licences.licence_distribution(records).collect()]
    assert dist == [("01", 3, 30, 75.0), ("2A", 1, 10, 25.0)]
    rejected = {(r.line_id, r.reason) for r in licences.licence_rejected_lines(lines).collect()}
    assert rejected == {(8, "bad_total"), (9, "missing_fields")}
    conflicts = [tuple(r) for r in licences.federation_code_name_conflicts(records).collect()]
    assert conflicts == [("123", ["Padel", "Tennis"], 2)]
    commune = records.filter(F.col("line_id") == 4).first().commune
    assert commune == "a;b"
    counts = {tuple(r) for r in licences.department_row_counts(spark, records).collect()}
    assert counts == {("01", 6), ("2A", 2)}


# Made-up sales for the test, with a bad amount and a repeated row.
SALES = [(1, 2, "Birch", "200.50"), (2, 1, "Alder", "150.00"), (3, 1, "Alder", "50.50"),
         (4, 3, "Cedar", "oops"), (5, 4, "Elm", "10.00"), (5, 4, "Elm", "10.00"), (6, 4, "Elm ", "1,5")]


def _sales(spark):
    return spark.createDataFrame([(t, s, n, a, None) for t, s, n, a in SALES],
                                 "transaction_id long, seller_id long, seller_name string, amount string, sale_date date")


def test_sales_reports(spark):
    df = _sales(spark)
    assert [tuple(r) for r in sales.seller_revenue(df).collect()] == [
        (1, "Alder", 200.5), (2, "Birch", 200.5), (4, "Elm", 20.0), (3, "Cedar", None), (4, "Elm ", None)]
    assert [r.label for r in sales.premium_labels(df).orderBy("transaction_id").collect()] == [1, 0, 0, 0, 0, 0, 0]
    assert {tuple(r) for r in sales.duplicate_transactions(df).collect()} == {(5, 2, 1)}
    assert [tuple(r) for r in sales.seller_name_variants(df).collect()] == [(4, ["Elm", "Elm "], 2)]
    idx = {r.seller_name: r.seller_index for r in sales.seller_name_index(df).collect()}
    assert idx == {"Alder": 0.0, "Elm": 1.0, "Birch": 2.0, "Cedar": 3.0, "Elm ": 4.0}


def _feed(spark, payloads):
    return spark.createDataFrame(
        [(0, i, None, None, None if p is None else p.encode("utf-8"), "t") for i, p in enumerate(payloads)],
        "partition int, offset long, timestamp timestamp, key binary, value binary, topic string")


def test_telemetry_parsing(spark):
    # Made-up telemetry payloads for the test, some deliberately malformed.
    feed = _feed(spark, ["2026-01-01 10:00:00;s1;A;80", "2026-01-01 10:01:00;s1;A;60",
                         "2026-01-01 10:02:00;s2;B;low", "2026-01-01 10:03:00;s2",
                         "not-a-time;s3;B;50;extra", "2020-01-01 00:00:00;s4;A;10",
                         "2026-01-01 10:04:00;s5;B;NaN", None, ""])
    readings = telemetry.scooter_readings(feed)
    got = [tuple(r) for r in telemetry.zone_battery(readings).orderBy(*telemetry.zone_battery_order()).collect()]
    assert got == [("A", 50.0, 3), ("B", 50.0, 1)]
    reasons = {(r.offset, r.reason) for r in telemetry.scooter_rejected_messages(feed).collect()}
    assert reasons == {(2, "battery"), (3, "short"), (6, "battery"), (7, "short"), (8, "short")}


def test_repeated_readings_make_and_hide_no_moves(spark):
    # Made-up telemetry payloads for the test: all come twice, one has no time, and s2 reports two zones at once.
    sent = ["2026-01-01 10:00:00;s1;A;80", "2026-01-03 10:00:00;s1;B;60", "2026-01-03 11:00:00;s1;B;50",
            "2026-01-04 10:00:00;s1;A;50", "2026-01-04 11:00:00;s1;B;40", "not-a-time;s1;C;50",
            "2026-01-01 10:00:00;s2;B;70", "2026-01-01 10:00:00;s2;A;70", None]
    moves = telemetry.scooter_zone_moves(telemetry.scooter_readings(_feed(spark, [*sent, *sent])))
    assert sorted(map(tuple, moves.collect())) == [("A", "B", 3, 2), ("B", "A", 1, 1)]


def test_sale_message_parsing(spark):
    # Made-up sale messages for the test, some deliberately malformed.
    feed = _feed(spark, ["Alder, 20", "Newcomer, 900.5", "Birch, 300, extra", "Alder,20", "Alder, abc", ", 5", None])
    got = [(r.offset, r.seller_name, r.amount) for r in sale_messages_parsed(feed).orderBy("offset").collect()]
    assert got == [(0, "Alder", 20.0), (1, "Newcomer", 900.5), (2, "Birch", 300.0), (5, "", 5.0)]
    reasons = {(r.offset, r.reason) for r in sale_messages_rejected(feed).collect()}
    assert reasons == {(3, "short"), (4, "amount"), (6, "short")}
