"""Message topics, read live from Kafka or replayed from stored records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, types as T

# Columns of a Kafka record as Spark's Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])


def read_message_stream(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None,
                        path: str | None = None, schema: T.StructType | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of messages.

    ``fmt="kafka"`` subscribes with the given options (``subscribe``,
    ``kafka.bootstrap.servers``, ``startingOffsets``...). Any file format
    replays stored records found under ``path`` (option ``pathGlobFilter``
    picks files); new files are picked up as they land.
    """
    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    if fmt == "kafka":
        return reader.load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(schema or MESSAGE_SCHEMA).load(path)


def read_messages(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None,
                  path: str | None = None) -> DataFrame:
    """The same records as a bounded batch (Kafka offsets or stored files)."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    return reader.load() if fmt == "kafka" else reader.load(path)
