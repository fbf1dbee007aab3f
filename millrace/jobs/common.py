"""Argument parsing and session set-up shared by the command-line jobs."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from millrace.session import build_session

LOG = logging.getLogger("millrace.jobs")


def key_values(pairs: list[str] | None) -> dict[str, str]:
    """``["a=1", "b=2"]`` as a dict."""
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def base_parser(description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--conf", action="append", help="extra Spark setting key=value")
    return parser


def stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source-format", default="parquet",
                        help="kafka, or a file format replaying stored messages")
    parser.add_argument("--source-option", action="append",
                        help="source option key=value (subscribe, kafka.bootstrap.servers, ...)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    parser.add_argument("--sink-format", default="parquet", help="parquet, json, mongodb, ...")
    parser.add_argument("--sink-option", action="append", help="sink option key=value")
    parser.add_argument("--timeout", type=float, default=None,
                        help="seconds to run; without it, consume what is available and stop")
    parser.add_argument("--processing-time", default=None,
                        help="micro-batch interval such as '5 seconds' (with --timeout)")


def trigger_of(args) -> dict[str, object]:
    if args.processing_time:
        return {"processingTime": args.processing_time}
    return {} if args.timeout else {"availableNow": True}


def session(args, app: str) -> SparkSession:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    return build_session(app, args.master, key_values(args.conf))


def log_rows(title: str, df: DataFrame) -> None:
    """Log a bounded result (a top-k) on the driver."""
    LOG.info("%s", title)
    for row in df.collect():
        LOG.info("  %s", tuple(row))
