"""Batch readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from millrace.functions.records import count_fields, parse_delimited, strip_trailing_cr
from millrace.functions.text import json_string_array
from millrace.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables, one file or a folder of part files."""
    return spark.read.parquet(table_path(tables_dir, name))


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame from literal rows and a schema."""
    return spark.createDataFrame(list(rows), schema)


def read_lines(spark: SparkSession, path: str, fmt: str = "text", numbered: bool = True) -> DataFrame:
    """One row per line: ``line_id`` (ordered within a file) and ``value``.

    ``fmt="parquet"`` reads a table that already has ``line_id`` and
    ``value``. For text files, ``line_id`` increases with the position of
    the line: file, then byte offset of the split, then position in it. That
    takes a second scan; without ``numbered`` text files give ``value`` alone.
    """
    if fmt != "text":
        return spark.read.format(fmt).load(path)
    if not numbered:
        return spark.read.text(path)
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"))
    # Offsets come from one row per file split, so only split counts meet on
    # one task; a split's rows are contiguous within its partition.
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_pos").alias("_first"))
    offsets = splits.select(
        "_file", "_start", "_first",
        (F.sum("_n").over(Window.orderBy("_file", "_start")) - F.col("_n")).alias("_offset"))
    # One row per file split: adaptive execution broadcasts it only when small.
    return (raw.join(offsets, ["_file", "_start"])
            .select((F.col("_offset") + F.col("_pos") - F.col("_first")).alias("line_id"),
                    "value"))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";",
                      encoding: str = "UTF-8", locale: str | None = None) -> DataFrame:
    """A CSV with a header, types inferred (one extra pass over the file).

    Quotes are escaped by doubling. No locale is set by default: a French
    locale silently reads ``1,5`` as 15.
    """
    reader = (spark.read.option("header", True).option("inferSchema", True)
              .option("sep", sep).option("encoding", encoding)
              .option("quote", '"').option("escape", '"'))
    if locale:
        reader = reader.option("locale", locale)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",", header: bool = True) -> DataFrame:
    """A CSV bound to ``schema`` by position; unreadable cells become null.

    Quoted fields may hold separators, doubled quotes and line breaks. A quoted
    empty field stays an empty string; an empty unquoted one is null. A file is
    read by one task, because a line break may belong to a field: deliver large
    exports as folders of many files, as ``write_csv`` does.
    """
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("mode", "PERMISSIVE")
            # Stands for empty unquoted fields only, so it must be no text that occurs.
            .option("nullValue", "\u0000null\u0000").option("emptyValue", "")
            .csv(path))


def read_positional(lines: DataFrame, fields: dict[str, int], sep: str = ";",
                    value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Pick fields of delimited lines by zero-based position, honouring quotes.

    One trailing carriage return is dropped first; empty fields are null.
    Adds ``n_fields``, the number of fields on the line; Spark computes it
    only for rows whose later use needs it.
    """
    line = strip_trailing_cr(value)
    record = parse_delimited(line, max(fields.values()) + 1, sep)
    return lines.select(*keep,
                        *[F.nullif(record[f"f{i}"], F.lit("")).alias(name) for name, i in fields.items()],
                        count_fields(line, sep).alias("n_fields"))


def read_word_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Distinct strings of the JSON arrays stored one per line: ``word``."""
    lines = spark.read.format(fmt).load(path)
    return lines.select(F.explode(json_string_array("value")).alias("word")).distinct()
