"""Every analysis as a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder of Parquet tables (``log_lines``,
``prose_lines``, ``word_list``, ``stop_words``, ``licence_lines``,
``sale_records``, ``scooter_feed``, ``sale_feed``). Streaming analyses
replay their table as a file stream to completion and return what the sink
holds; outputs, checkpoints and models go to new folders under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans import anagrams, licences, logs, premium, sale_messages, sales, telemetry, words
from millrace.session import table_path, work_path
from millrace.sinks.files import read_single_csv, write_single_csv, write_with_quarantine
from millrace.sinks.versions import read_published
from millrace.sources.files import read_table
from millrace.sources.schemas import save_schema
from millrace.streaming import jobs as stream_jobs
from millrace.streaming.sinks import SinkSpec, read_latest, run_bounded

AVAILABLE_NOW = {"availableNow": True}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _replay(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the stored records of table ``name`` (new files are picked up too)."""
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    # A file stream needs a pattern to accept a single file as well as a folder of part files.
    return spark.readStream.schema(schema).parquet(f"{table_path(tables_dir, name)[:-1]}[t]")


def _sink(spark: SparkSession, name: str, fmt: str = "parquet") -> SinkSpec:
    base = work_path(spark, name)
    return SinkSpec(checkpoint=f"{base}/checkpoint", path=f"{base}/out", fmt=fmt)


# Logs

def log_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_counts(_t(spark, tables_dir, "log_lines"))


def log_error_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_code_counts(_t(spark, tables_dir, "log_lines"))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_level_counts(_t(spark, tables_dir, "log_lines"))


def log_source_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_source_level_counts(_t(spark, tables_dir, "log_lines"))


def log_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_lines(_t(spark, tables_dir, "log_lines"))


def log_unparsed_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_unparsed_error_lines(_t(spark, tables_dir, "log_lines"))


def log_error_top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_top_messages(_t(spark, tables_dir, "log_lines"), 20)


def log_distinct_error_messages_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_distinct_error_messages_approx(_t(spark, tables_dir, "log_lines"))


def log_error_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_hourly_counts(_t(spark, tables_dir, "log_lines"))


def log_error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_incidents(_t(spark, tables_dir, "log_lines"))


def log_error_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_error_followers(_t(spark, tables_dir, "log_lines"))


def stream_log_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "log-error-counts")
    run_bounded([stream_jobs.stream_log_error_counts(
        _replay(spark, tables_dir, "log_lines"), sink, AVAILABLE_NOW)])
    return read_published(spark, sink.path)


# Words

def _prose(spark, tables_dir):
    return _t(spark, tables_dir, "prose_lines"), _t(spark, tables_dir, "stop_words")


def stop_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.stop_word_list(_t(spark, tables_dir, "stop_words"))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_frequencies(*_prose(spark, tables_dir))


def word_frequencies_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_frequencies_top(*_prose(spark, tables_dir), 20)


def raw_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.raw_token_counts(_prose(spark, tables_dir)[0])


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.document_word_counts(*_prose(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.document_keywords(*_prose(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_collocations(*_prose(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.vocabulary_size(*_prose(spark, tables_dir))


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.vocabulary_size_approx(*_prose(spark, tables_dir))


def word_frequencies_approx_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_frequencies_approx_top(*_prose(spark, tables_dir), 20)


def stop_word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.stop_word_occurrences(*_prose(spark, tables_dir))


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    collection = _sink(spark, "word-counts")
    second = _sink(spark, "word-counts-second", fmt="json")
    run_bounded(stream_jobs.stream_word_counts(
        _replay(spark, tables_dir, "sale_feed"), collection, second, AVAILABLE_NOW))
    return read_published(spark, collection.path)


# Anagrams

def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anagrams.anagram_classes(_t(spark, tables_dir, "word_list"))


def anagram_groups_top200(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anagrams.anagram_classes_top(_t(spark, tables_dir, "word_list"), 200)


def anagram_groups_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anagrams.anagram_classes(_t(spark, tables_dir, "word_list"), distinct=True)


def anagram_class_size_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anagrams.anagram_class_size_counts(_t(spark, tables_dir, "word_list"))


def prose_anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anagrams.prose_anagram_groups(_prose(spark, tables_dir)[0])


# Licences

def _records(spark, tables_dir):
    return licences.licence_records(_t(spark, tables_dir, "licence_lines"))


def licence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def licence_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.licence_rejected_lines(_t(spark, tables_dir, "licence_lines"))


def federation_totals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.federation_totals_by_code(_records(spark, tables_dir))


def federation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.federation_totals(_records(spark, tables_dir))


def federation_totals_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.federation_totals_top(_records(spark, tables_dir), 10)


def licence_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.licence_distribution(_records(spark, tables_dir), "Football")


def department_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.department_row_counts(spark, _records(spark, tables_dir))


def federation_department_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.federation_department_shares(_records(spark, tables_dir))


def federation_code_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.federation_code_name_conflicts(_records(spark, tables_dir))


def region_licence_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.region_licence_totals(_t(spark, tables_dir, "licence_lines"))


def federation_age_band_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.federation_age_band_totals(_t(spark, tables_dir, "licence_lines"))


def licence_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.licence_column_types(_t(spark, tables_dir, "licence_lines"))


def licence_export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    drift = licences.licence_export_drift(_t(spark, tables_dir, "licence_lines"))
    save_schema(spark, work_path(spark, "licence-schema"), licences.expected_schema(drift))
    return drift


def licence_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_path(spark, 'licence-register')}/licences"
    write_with_quarantine(licences.licence_register(_t(spark, tables_dir, "licence_lines")), path, "register")
    return spark.read.parquet(path).drop("part")


def federation_totals_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "federation-totals-csv")
    totals = licences.federation_totals(_records(spark, tables_dir))
    write_single_csv(totals, path, licences.totals_order(), header=["Code", "Fédération", "Total"])
    return read_single_csv(spark, path, "code string, federation string, total long")


# Sales

def _sales(spark, tables_dir):
    return _t(spark, tables_dir, "sale_records")


def sale_records_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sale_records_typed(_sales(spark, tables_dir))


def seller_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seller_revenue(_sales(spark, tables_dir))


def seller_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seller_daily_revenue(_sales(spark, tables_dir))


def premium_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.premium_labels(_sales(spark, tables_dir))


def seller_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seller_name_index(_sales(spark, tables_dir))


def seller_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seller_name_variants(_sales(spark, tables_dir))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.duplicate_transactions(_sales(spark, tables_dir))


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_path(spark, 'sales-ledger')}/sales"
    write_with_quarantine(sales.sales_ledger(_sales(spark, tables_dir)), path, "ledger")
    return spark.read.parquet(path).drop("part")


def sale_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sale_row_count(_sales(spark, tables_dir))


def seller_premium_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seller_premium_rates(_sales(spark, tables_dir))


def seller_revenue_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "seller-revenue-csv")
    write_single_csv(sales.seller_revenue(_sales(spark, tables_dir)), path, sales.revenue_order())
    return read_single_csv(spark, path, "seller_id long, seller_name string, amount double")


# Premium-sale model

# Saved premium models of this process, per application, tables folder and state of the sales table.
_SAVED_MODELS: dict[tuple, str] = {}


def _model_key(spark: SparkSession, tables_dir: str) -> tuple:
    """Changes when the sales table is replaced or grows, so that no model outlives its data."""
    state = _sales(spark, tables_dir).agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
    return spark.sparkContext.applicationId, tables_dir, *state


def _trained(spark: SparkSession, tables_dir: str):
    """Fit and save the model; remembers where, for the queries that reload it."""
    path = work_path(spark, "premium-model")
    model, scored = premium.train_premium_model(_sales(spark, tables_dir), path)
    _SAVED_MODELS[_model_key(spark, tables_dir)] = path
    return path, model, scored


def _saved_model(spark: SparkSession, tables_dir: str):
    """The model saved for these tables in this application, trained if there is none."""
    path = _SAVED_MODELS.get(_model_key(spark, tables_dir))
    if path is None:
        path = _trained(spark, tables_dir)[0]
    return premium.load_premium_model(path)


def premium_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premium.premium_training_rows(_sales(spark, tables_dir))


def train_premium_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir)[2]


def premium_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premium.score_sales(_saved_model(spark, tables_dir), _sales(spark, tables_dir))


def premium_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premium.premium_model_coefficients(spark, _saved_model(spark, tables_dir))


def feed_seller_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_messages.feed_seller_index(_sales(spark, tables_dir), _sale_feed(spark, tables_dir))


def stream_premium_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _saved_model(spark, tables_dir)
    sink = _sink(spark, "premium-scores")
    sink.keys = ("partition", "offset")
    run_bounded([stream_jobs.stream_premium_scores(
        _replay(spark, tables_dir, "sale_feed"), model, sink, AVAILABLE_NOW)])
    return spark.read.parquet(sink.path)


# Telemetry

def _feed(spark, tables_dir):
    return _t(spark, tables_dir, "scooter_feed")


def _sale_feed(spark, tables_dir):
    return _t(spark, tables_dir, "sale_feed")


def scooter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "scooter-readings")
    run_bounded([stream_jobs.stream_scooter_readings(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return spark.read.parquet(sink.path)


def scooter_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.scooter_rejected_messages(_feed(spark, tables_dir))


def stream_zone_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "zone-battery")
    run_bounded([stream_jobs.stream_zone_battery(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return read_published(spark, sink.path).orderBy(*telemetry.zone_battery_order())


def stream_scooter_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "scooter-reading-counts")
    run_bounded([stream_jobs.stream_scooter_reading_counts(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return read_latest(spark, sink.path, ["scooter_id"])


def stream_zone_distinct_scooters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "zone-distinct-scooters")
    run_bounded([stream_jobs.stream_zone_distinct_scooters_approx(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return read_published(spark, sink.path)


def scooter_zone_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.scooter_zone_moves(telemetry.scooter_readings(_feed(spark, tables_dir)))


def scooter_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.scooter_silences(_feed(spark, tables_dir))


def scooter_charge_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.scooter_charge_schedule(_feed(spark, tables_dir))


def stream_zone_battery_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "zone-battery-hourly")
    run_bounded([stream_jobs.stream_zone_battery_hourly(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return read_latest(spark, sink.path, ["zone_id", "hour"])


def stream_scooter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "scooter-status")
    run_bounded([stream_jobs.stream_scooter_status(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return read_latest(spark, sink.path, ["scooter_id"])


def zone_low_battery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "low-battery-alerts")
    run_bounded([stream_jobs.stream_low_battery_alerts(
        _replay(spark, tables_dir, "scooter_feed"), sink, AVAILABLE_NOW)])
    return read_published(spark, sink.path)


def zone_low_battery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.zone_low_battery_counts(telemetry.scooter_readings(_feed(spark, tables_dir)))


def zone_battery_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.zone_battery_quantiles_approx(telemetry.scooter_readings(_feed(spark, tables_dir)))


# Sale messages

def sale_messages_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "sale-messages")
    run_bounded([stream_jobs.stream_sale_messages(
        _replay(spark, tables_dir, "sale_feed"), sink, AVAILABLE_NOW)])
    return spark.read.parquet(sink.path)


def sale_messages_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_messages.sale_messages_rejected(_sale_feed(spark, tables_dir))


def stream_seller_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "seller-amounts")
    run_bounded([stream_jobs.stream_seller_amounts(
        _replay(spark, tables_dir, "sale_feed"), sink, AVAILABLE_NOW)])
    return read_latest(spark, sink.path, ["seller_name"])


def seller_revenue_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "seller-revenue-running")
    run_bounded([stream_jobs.stream_seller_revenue(
        _replay(spark, tables_dir, "sale_feed"), _sales(spark, tables_dir), sink, AVAILABLE_NOW)])
    return read_published(spark, sink.path)


def sales_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_messages.sales_feed_reconciliation(_sale_feed(spark, tables_dir), _sales(spark, tables_dir))


def premium_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _sink(spark, "premium-feed-drift")
    run_bounded([stream_jobs.stream_premium_drift(
        _replay(spark, tables_dir, "sale_feed"), _sales(spark, tables_dir), sink, AVAILABLE_NOW)])
    return read_published(spark, sink.path)
