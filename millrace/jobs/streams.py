"""Streaming jobs: read a topic (Kafka, or stored messages replayed from files),
checkpoint, write, and stop after a bounded run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.jobs.common import base_parser, key_values, session, stream_arguments, trigger_of
from millrace.plans import premium
from millrace.sources.messages import MESSAGE_SCHEMA, read_message_stream
from millrace.streaming import jobs as stream_jobs
from millrace.streaming.sinks import SinkSpec, run_bounded


def _parser(description: str):
    parser = base_parser(description)
    parser.add_argument("--input", default=None, help="folder of stored messages (file sources)")
    parser.add_argument("--output", default=None, help="target folder (file sinks)")
    stream_arguments(parser)
    return parser


def _source(spark: SparkSession, args, schema=MESSAGE_SCHEMA):
    return read_message_stream(spark, args.source_format, key_values(args.source_option),
                               args.input, schema)


def _sink(args, checkpoint=None, output=None, fmt=None, options=None) -> SinkSpec:
    return SinkSpec(checkpoint=checkpoint or args.checkpoint, path=output or args.output,
                    fmt=fmt or args.sink_format,
                    options=options if options is not None else key_values(args.sink_option))


def _run(args, queries):
    run_bounded(queries if isinstance(queries, list) else [queries], args.timeout)


def word_count(argv):
    """Running token counts to a collection and to a second sink."""
    parser = _parser("Streaming word count")
    parser.add_argument("--second-output", required=True)
    parser.add_argument("--second-checkpoint", required=True)
    parser.add_argument("--second-format", default="json")
    args = parser.parse_args(argv)
    spark = session(args, "stream-word-count")
    second = _sink(args, args.second_checkpoint, args.second_output, args.second_format, {})
    _run(args, stream_jobs.stream_word_counts(_source(spark, args), _sink(args), second,
                                              trigger_of(args)))


def zone_battery(argv):
    """Running battery level per zone, to one target or two that share the query's state."""
    parser = _parser("Running battery level per zone")
    parser.add_argument("--second-output", default=None, help="folder for the same rows in --second-format")
    parser.add_argument("--second-format", default="json")
    args = parser.parse_args(argv)
    spark = session(args, "stream-zone-battery")
    also = [_sink(args, None, args.second_output, args.second_format, {})] if args.second_output else []
    _run(args, stream_jobs.stream_zone_battery(_source(spark, args), _sink(args), trigger_of(args), also))


def scooter_readings(argv):
    args = _parser("Parsed scooter readings, appended").parse_args(argv)
    spark = session(args, "stream-scooter-readings")
    _run(args, stream_jobs.stream_scooter_readings(_source(spark, args), _sink(args), trigger_of(args)))


def scooter_counts(argv):
    args = _parser("Running readings per scooter").parse_args(argv)
    spark = session(args, "stream-scooter-counts")
    _run(args, stream_jobs.stream_scooter_reading_counts(_source(spark, args), _sink(args),
                                                         trigger_of(args)))


def zone_scooters(argv):
    args = _parser("Estimated distinct scooters per zone").parse_args(argv)
    spark = session(args, "stream-zone-scooters")
    _run(args, stream_jobs.stream_zone_distinct_scooters_approx(_source(spark, args), _sink(args),
                                                                trigger_of(args)))


def sale_messages(argv):
    args = _parser("Parsed sale messages, appended").parse_args(argv)
    spark = session(args, "stream-sale-messages")
    _run(args, stream_jobs.stream_sale_messages(_source(spark, args), _sink(args), trigger_of(args)))


def seller_amounts(argv):
    args = _parser("Running count and mean amount per seller").parse_args(argv)
    spark = session(args, "stream-seller-amounts")
    _run(args, stream_jobs.stream_seller_amounts(_source(spark, args), _sink(args), trigger_of(args)))


def premium_scores(argv):
    """Score live sale messages with a saved model (loaded once) and append them."""
    parser = _parser("Live premium scores")
    parser.add_argument("--model", required=True)
    args = parser.parse_args(argv)
    spark = session(args, "stream-premium-scores")
    model = premium.load_premium_model(args.model)
    sink = _sink(args)
    sink.keys = ("partition", "offset")
    _run(args, stream_jobs.stream_premium_scores(_source(spark, args), model, sink,
                                                 trigger_of(args)))


def log_errors(argv):
    """Running error counts per message over log lines arriving as files."""
    parser = _parser("Running error counts")
    parser.add_argument("--lines-format", default="parquet", help="parquet tables or text files")
    args = parser.parse_args(argv)
    spark = session(args, "stream-log-errors")
    reader = spark.readStream.format(args.lines_format).options(**key_values(args.source_option))
    if args.lines_format == "parquet":
        reader = reader.schema("line_id long, source string, value string")
    _run(args, stream_jobs.stream_log_error_counts(reader.load(args.input), _sink(args),
                                                   trigger_of(args)))


def zone_battery_hourly(argv):
    args = _parser("Running battery level per zone and event hour").parse_args(argv)
    spark = session(args, "stream-zone-battery-hourly")
    _run(args, stream_jobs.stream_zone_battery_hourly(_source(spark, args), _sink(args), trigger_of(args)))


def scooter_status(argv):
    args = _parser("Latest zone and battery per scooter").parse_args(argv)
    spark = session(args, "stream-scooter-status")
    _run(args, stream_jobs.stream_scooter_status(_source(spark, args), _sink(args), trigger_of(args)))


def low_battery_alerts(argv):
    args = _parser("Maintenance alerts for zones with many low batteries").parse_args(argv)
    spark = session(args, "stream-low-battery-alerts")
    _run(args, stream_jobs.stream_low_battery_alerts(_source(spark, args), _sink(args), trigger_of(args)))


def premium_drift(argv):
    """Daily distance of live sales from the table that the premium model was trained on."""
    parser = _parser("Drift of live sales from the training sales")
    parser.add_argument("--sales", required=True, help="Parquet table of the training sales")
    args = parser.parse_args(argv)
    spark = session(args, "stream-premium-drift")
    _run(args, stream_jobs.stream_premium_drift(_source(spark, args), spark.read.parquet(args.sales),
                                                _sink(args), trigger_of(args)))


def seller_revenue(argv):
    """Running revenue per seller, indexed by a table of recorded sales."""
    parser = _parser("Running revenue per seller")
    parser.add_argument("--sales", required=True, help="Parquet table of recorded sales")
    args = parser.parse_args(argv)
    spark = session(args, "stream-seller-revenue")
    _run(args, stream_jobs.stream_seller_revenue(_source(spark, args), spark.read.parquet(args.sales),
                                                 _sink(args), trigger_of(args)))
