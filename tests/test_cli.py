"""Command-line jobs run in-process on small files written by the test.

All file contents here are made up for the tests.
"""

import glob
import os

import pyarrow.parquet as pq

from millrace.jobs.__main__ import main
from millrace.sinks.versions import read_published


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _text_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_word_count_job(spark, scratch):
    prose = _write(os.path.join(scratch, "prose.txt"), "The cat  saw the Cat.\n\nI saw a cat\n")
    stops = _write(os.path.join(scratch, "stops.json"), '["the","a","I"]\n')
    out = os.path.join(scratch, "out")
    assert main(["word-count", "--input", prose, "--input-format", "text",
                 "--stop-words", stops, "--output", out]) == 0
    assert _text_lines(out) == ["cat\t2", "saw\t2", "cat.\t1", "i\t1"]


def test_anagram_job(spark, scratch):
    words = _write(os.path.join(scratch, "words.txt"), "chien\nniche\nchine\nami\nmai\nseul\n")
    out = os.path.join(scratch, "out")
    main(["anagrams", "--input", words, "--input-format", "text", "--output", out])
    assert _text_lines(out) == ["cehin\tchien,chine,niche\t3", "aim\tami,mai\t2"]


def test_log_error_job(spark, scratch):
    log = _write(os.path.join(scratch, "app.log"),
                 "2026-01-01 10:00:00 ERROR: DB - host:5432 down\nERROR bare\n"
                 "2026-01-01 10:00:04 WARN: fine\n")
    out = os.path.join(scratch, "out")
    main(["log-errors", "--input", log, "--input-format", "text", "--output", out])
    assert sorted(_text_lines(out)) == ["\t1", " DB - host\t1"]


LICENCES = (
    '"c0";"c1";"Departement";"c3";"c4";"c5";"c6";"Code";"Fédération";"c9";"c10";"c11";"c12";"c13";"c14";"c15";"c16";"Total"\n'
    '"";"";"01";"";"";"";"";"111";"Football";"";"";"";"";"";"";"";"";"20"\n'
    '"c0";"c1";"Departement";"c3";"c4";"c5";"c6";"Code";"Fédération";"c9";"c10";"c11";"c12";"c13";"c14";"c15";"c16";"Total"\n'
    '"";"";"2A";"";"";"";"";"007";"Équitation";"";"";"";"";"";"";"";"";"40"\n'
)


def test_licence_jobs(spark, scratch):
    src = _write(os.path.join(scratch, "licences.csv"), LICENCES)
    by_code = os.path.join(scratch, "by_code")
    main(["licence-totals-by-code", "--input", src, "--input-format", "text", "--output", by_code])
    assert len(glob.glob(os.path.join(by_code, "part-*"))) == 1
    assert _text_lines(by_code) == ["007;Équitation;40", "111;Football;20"]
    totals = os.path.join(scratch, "totals")
    main(["federation-totals", "--input", src, "--input-format", "text", "--output", totals,
          "--output-format", "json"])
    got = spark.read.schema("code string, federation string, total long").json(totals)
    assert sorted(tuple(r) for r in got.collect()) == [("007", "Équitation", 40), ("111", "Football", 20)]


def test_stream_job_restarts_from_checkpoint(spark, data_root, scratch):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "scooter_feed.parquet"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    half = table.num_rows // 2
    args = ["stream-zone-battery", "--input", feed, "--output", os.path.join(scratch, "out"),
            "--checkpoint", os.path.join(scratch, "ckpt")]
    pq.write_table(table.slice(0, half), os.path.join(feed, "a.parquet"))
    main(args)
    pq.write_table(table.slice(half), os.path.join(feed, "b.parquet"))
    main(args)
    got = read_published(spark, os.path.join(scratch, "out"))
    assert got.agg({"nb_scooter": "sum"}).first()[0] == 19370


def test_seller_revenue_job_from_csv(spark, scratch):
    src = _write(os.path.join(scratch, "sales.csv"),
                 "transaction_id,seller_id,seller_name,amount,sale_date\n"
                 "1,2,Birch,200.50,2026-01-01\n2,1,Alder,150.00,2026-01-01\n"
                 "3,1,Alder,50.50,2026-01-02\n4,3,Cedar,oops,2026-01-02\n")
    out = os.path.join(scratch, "revenue")
    main(["seller-revenue", "--input", src, "--input-format", "csv", "--output", out,
          "--output-format", "json"])
    got = spark.read.schema("seller_id long, seller_name string, amount double").json(out)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Alder", 200.5), (2, "Birch", 200.5),
                                                       (3, "Cedar", None)]


def test_train_then_score_premium_jobs(spark, data_root, scratch):
    sales = os.path.join(data_root, "sf0.01", "sale_records.parquet")
    model = os.path.join(scratch, "model")
    main(["train-premium", "--input", sales, "--output", model])
    scores = os.path.join(scratch, "scores")
    main(["score-premium", "--input", sales, "--model", model, "--output", scores])
    got = spark.read.parquet(scores)
    assert got.columns == ["transaction_id", "seller_name", "amount", "prediction"]
    assert got.count() == spark.read.parquet(sales).filter(
        "amount rlike '^-?[0-9]+(\\\\.[0-9]+)?$'").count()


def test_premium_jobs_read_csv_with_a_header(spark, scratch):
    """Earlier and later sales as CSV files; the rows are made up for the test."""
    earlier, later, model, scores = (os.path.join(scratch, name) for name in ("a.csv", "b.csv", "model", "scores"))
    with open(earlier, "w", encoding="utf-8") as out:
        out.write("transaction_id,seller_name,amount,sale_date\n")
        out.writelines(f'{i},"Ana, ""A""",{i * 10},2026-01-02\n' for i in range(40))
    with open(later, "w", encoding="utf-8") as out:
        out.write('transaction_id,seller_name,amount,sale_date\n1,"Ana, ""A""",390,2026-04-01\n2,New,1,\n3,Ana,oops,\n')
    main(["train-premium", "--input", earlier, "--input-format", "csv", "--output", model])
    main(["score-premium", "--input", later, "--input-format", "csv", "--model", model, "--output", scores])
    got = {tuple(r) for r in spark.read.parquet(scores).collect()}
    assert got == {(1, 'Ana, "A"', 390.0, 1.0), (2, "New", 1.0, 0.0)}


def test_evaluation_of_later_sales_from_csv(spark, scratch):
    """Made-up sales; a name with a line break must survive both files."""
    earlier, later, model, scores = (os.path.join(scratch, name) for name in ("a.csv", "b.csv", "model", "scores"))
    head = "transaction_id,seller_name,amount,sale_date\n"
    _write(earlier, head + "".join(f'{i},"Ana\nB ",{i * 10},2026-01-02\n' for i in range(40)))
    _write(later, head + '1,"Ana\nB ",390,2026-04-01\n2,"",1,2026-04-01\n3,,155,2026-04-02\n4,Ana,oops,2026-04-02\n')
    main(["evaluate-premium", "--input", earlier, "--later", later, "--input-format", "csv", "--model", model,
          "--output", scores])
    got = {(r.transaction_id, r.seller_name, r.label, r.seller_index) for r in spark.read.parquet(scores).collect()}
    assert got == {(1, "Ana\nB ", 1, 0.0), (2, "", 0, 1.0), (3, None, 1, 1.0)}
