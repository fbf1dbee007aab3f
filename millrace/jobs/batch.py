"""Batch jobs. Inputs are Parquet tables of the documented layout or, for
line-based inputs, text files (``--input-format text``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.jobs.common import LOG, base_parser, key_values, log_rows, session
from millrace.plans import anagrams as anagram_plans
from millrace.plans import licences, logs, premium, sale_messages, sales, words
from millrace.sinks.files import write_collection, write_lines, write_table, write_with_quarantine
from millrace.sources.files import read_csv_inferred, read_csv_typed, read_lines
from millrace.sources.schemas import load_schema, save_schema, schema_changes


def _io(description: str, extra=None, output_required: bool = True):
    parser = base_parser(description)
    parser.add_argument("--input", required=True, help="input table or text file(s)")
    parser.add_argument("--input-format", default="parquet", help="parquet or text")
    parser.add_argument("--output", required=output_required,
                        help="output location" + ("" if output_required else
                                                  " (not needed for a database collection)"))
    if extra:
        extra(parser)
    return parser


def _collection_args(parser):
    parser.add_argument("--output-format", default="parquet",
                        help="parquet, json, or mongodb (then give --output-option)")
    parser.add_argument("--output-option", action="append",
                        help="collection option key=value (connection.uri, database, collection)")


def _write_collection(df, args):
    options = key_values(args.output_option)
    path = None if args.output_format == "mongodb" else args.output
    write_collection(df, args.output_format, options, "overwrite", path)


def log_errors(argv):
    """Count error lines per message; unreadable lines count under a null message."""
    args = _io("Error log lines per message", lambda p: p.add_argument("--marker", default="ERROR")).parse_args(argv)
    spark = session(args, "log-errors")
    counts = logs.log_error_counts(read_lines(spark, args.input, args.input_format, numbered=False), args.marker)
    log_rows("most frequent messages", counts.orderBy(F.col("n").desc(), "message").limit(20))
    write_lines(counts, args.output, order=[F.col("n").desc(), F.col("message")])


def log_error_lines(argv):
    """Archive every line mentioning the marker to a text folder."""
    args = _io("Lines mentioning ERROR", lambda p: p.add_argument("--marker", default="ERROR")).parse_args(argv)
    spark = session(args, "log-error-lines")
    kept = logs.log_error_lines(read_lines(spark, args.input, args.input_format), args.marker)
    kept.select("value").write.mode("overwrite").text(args.output)


def word_count(argv):
    """Word frequencies without stop words: top 20 logged, all rows written in order."""
    def extra(p):
        p.add_argument("--stop-words", required=True, help="file of one-line JSON arrays")
        p.add_argument("--stop-words-format", default="text")
    args = _io("Word frequencies", extra).parse_args(argv)
    spark = session(args, "word-count")
    lines = read_lines(spark, args.input, args.input_format, numbered=False)
    stops = spark.read.format(args.stop_words_format).load(args.stop_words)
    log_rows("top 20 words", words.word_frequencies_top(lines, stops, 20))
    freqs = words.word_frequencies(lines, stops)
    write_lines(freqs, args.output, order=[F.col("n").desc(), F.col("word")])


def word_pairs(argv):
    """Recurring pairs of neighbouring words with their lift over chance."""
    def extra(p):
        p.add_argument("--stop-words", required=True, help="file of one-line JSON arrays")
        p.add_argument("--stop-words-format", default="text")
        p.add_argument("--min-count", type=int, default=5)
    args = _io("Recurring word pairs", extra).parse_args(argv)
    spark = session(args, "word-pairs")
    stops = spark.read.format(args.stop_words_format).load(args.stop_words)
    write_table(words.word_collocations(read_lines(spark, args.input, args.input_format, numbered=False), stops, args.min_count),
                args.output)


def anagrams(argv):
    """Anagram classes of a word list: first 200 logged, all written in order."""
    args = _io("Anagram classes").parse_args(argv)
    spark = session(args, "anagrams")
    words_df = read_lines(spark, args.input, args.input_format, numbered=False)
    log_rows("largest classes", anagram_plans.anagram_classes_top(words_df, 200))
    classes = anagram_plans.anagram_classes(words_df).select(
        "signature", F.array_join("words", ",").alias("words"), "n")
    write_lines(classes, args.output, order=[F.col("n").desc(), F.col("signature")])


def licence_records(argv):
    """Typed licence records (header copies dropped) written as a table."""
    args = _io("Licence records").parse_args(argv)
    spark = session(args, "licence-records")
    write_table(licences.licence_records(read_lines(spark, args.input, args.input_format)), args.output)


def licence_totals_by_code(argv):
    """Totals per federation code, written in order as one delimited text file."""
    args = _io("Licence totals per code").parse_args(argv)
    spark = session(args, "licence-totals-by-code")
    records = licences.licence_records(read_lines(spark, args.input, args.input_format))
    write_lines(licences.federation_totals_by_code(records), args.output, sep=";",
                order=[F.col("total").desc_nulls_last(), F.col("code").asc_nulls_first()],
                single_file=True)


def federation_totals(argv):
    """Totals per (code, federation): first 10 logged, the collection replaced."""
    args = _io("Federation totals", _collection_args, output_required=False).parse_args(argv)
    spark = session(args, "federation-totals")
    records = licences.licence_records(read_lines(spark, args.input, args.input_format))
    log_rows("top 10 federations", licences.federation_totals_top(records, 10))
    _write_collection(licences.federation_totals(records), args)


def licence_register(argv):
    """Distinct licences with recovered totals in part=register, unusable lines in part=quarantine of a new folder."""
    args = _io("Licence register").parse_args(argv)
    spark = session(args, "licence-register")
    write_with_quarantine(licences.licence_register(read_lines(spark, args.input, args.input_format)), args.output, "register")


def licence_drift(argv):
    """Compare the columns of every licence export in a file with those first seen."""
    args = _io("Changed columns of licence exports", lambda p: p.add_argument(
        "--schema", required=True, help="where the expected columns are kept")).parse_args(argv)
    spark = session(args, "licence-drift")
    drift = licences.licence_export_drift(read_lines(spark, args.input, args.input_format))
    write_table(drift, args.output)
    found = spark.read.parquet(args.output)
    _report_changes(spark, args.schema, licences.expected_schema(found))
    misfits = found.filter("n_misfits > 0")
    log_rows("exports and columns with unexpected values", misfits.orderBy(F.desc("n_misfits"), "export", "position").limit(100))


def _report_changes(spark, path, found):
    """Log how columns differ from those kept at ``path``; keep the found ones if there are none."""
    expected = load_schema(spark, path)
    if expected is None:
        save_schema(spark, path, found)
    for name, before, now in schema_changes(expected or found, found):
        LOG.warning("column %s changed from %s to %s", name, before, now)


def licence_table(argv):
    """Turn one CSV export with a header into a table with inferred types, and report changed columns."""
    def extra(p):
        p.add_argument("--schema", required=True, help="where the expected columns are kept")
        p.add_argument("--sep", default=";")
        p.add_argument("--encoding", default="UTF-8")
    args = _io("Licence export as a typed table", extra).parse_args(argv)
    spark = session(args, "licence-table")
    records = read_csv_inferred(spark, args.input, args.sep, args.encoding)
    _report_changes(spark, args.schema, records.schema)
    write_table(records, args.output)


def licence_distribution(argv):
    """One federation's licences per department with their share."""
    args = _io("Licence distribution", lambda p: p.add_argument("--federation", default="Football")).parse_args(argv)
    spark = session(args, "licence-distribution")
    records = licences.licence_records(read_lines(spark, args.input, args.input_format))
    write_table(licences.licence_distribution(records, args.federation), args.output)


def seller_revenue(argv):
    """Revenue per seller from a fixed-schema sales table; the collection replaced."""
    def extra(p):
        _collection_args(p)
        _schema_arg(p, "transaction_id long, seller_id long, seller_name string, amount string, sale_date date")
    args = _io("Seller revenue", extra, output_required=False).parse_args(argv)
    spark = session(args, "seller-revenue")
    sales_df = _read_sales(spark, args)
    _write_collection(sales.seller_revenue(sales_df), args)


def reconcile_sales(argv):
    """Live sale messages against landed sales, per seller and day."""
    def extra(p):
        p.add_argument("--feed", required=True, help="Parquet table of stored sale messages")
        _schema_arg(p, "transaction_id long, seller_id long, seller_name string, amount string, sale_date date")
    args = _io("Live against landed sales", extra).parse_args(argv)
    spark = session(args, "reconcile-sales")
    write_table(sale_messages.sales_feed_reconciliation(spark.read.parquet(args.feed), _read_sales(spark, args)), args.output)


def _schema_arg(parser, default="transaction_id long, seller_name string, amount string, sale_date date"):
    parser.add_argument("--schema", default=default,
                        help="columns of a CSV input with a header, in order")


def _read_sales(spark, args, path=None):
    """Sales from a table, or from CSV files with a header and a fixed schema."""
    if args.input_format == "csv":
        return read_csv_typed(spark, path or args.input, args.schema)
    return spark.read.format(args.input_format).load(path or args.input)


def train_premium(argv):
    """Fit the premium-sale model on sales with a readable amount and save it."""
    def extra(p):
        p.add_argument("--max-iter", type=int, default=10)
        _schema_arg(p)
    args = _io("Train the premium-sale model", extra).parse_args(argv)
    spark = session(args, "train-premium")
    sales_df = _read_sales(spark, args)
    model, scored = premium.train_premium_model(sales_df, args.output, args.max_iter)
    log_rows("coefficients", premium.premium_model_coefficients(spark, model))
    log_rows("sales, right predictions, hit rate", premium.hit_rate(scored))


def score_premium(argv):
    """Score sales in batch with a saved model."""
    def extra(p):
        p.add_argument("--model", required=True)
        _schema_arg(p)
    args = _io("Score sales", extra).parse_args(argv)
    spark = session(args, "score-premium")
    sales_df = _read_sales(spark, args)
    write_table(premium.score_sales(premium.load_premium_model(args.model), sales_df), args.output)


def evaluate_premium(argv):
    """Train on earlier sales, score later ones, write the scores and report how often they are right."""
    def extra(p):
        p.add_argument("--later", required=True, help="sales to score, in the format of --input")
        p.add_argument("--model", required=True, help="where the model is saved, replacing any older one")
        p.add_argument("--max-iter", type=int, default=10)
        _schema_arg(p)
    args = _io("Evaluate the premium-sale model on later sales", extra).parse_args(argv)
    spark = session(args, "evaluate-premium")
    scored, _ = premium.evaluate_on_later_sales(_read_sales(spark, args), _read_sales(spark, args, args.later),
                                                args.model, args.max_iter)
    write_table(scored, args.output)
    log_rows("sales, right predictions, hit rate", premium.hit_rate(spark.read.parquet(args.output)))


__all__ = ["anagrams", "evaluate_premium", "federation_totals", "licence_distribution", "licence_drift", "licence_records",
           "licence_register", "licence_table", "licence_totals_by_code", "log_error_lines", "log_errors", "reconcile_sales",
           "score_premium", "seller_revenue", "train_premium", "word_count", "word_pairs"]
