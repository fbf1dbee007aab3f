"""Batch writers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from millrace.operators.ordering import single_partition
from millrace.sources.files import read_csv_typed

# CSV as spreadsheets expect it: quotes doubled inside quoted fields, and
# leading or trailing blanks kept (Spark trims them on write by default).
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite",
                order: Sequence[Column] | None = None, single_file: bool = False) -> None:
    """Write each row as one delimited text line (nulls as empty fields).

    Lines are written in parallel, one file per partition, unless
    ``single_file`` asks for one ordered file.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = df.select(line.alias("value"))
    if single_file:
        out = (single_partition(df, order).select(line.alias("value")) if order
               else out.coalesce(1))
    elif order:
        out = df.orderBy(*order).select(line.alias("value"))
    out.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: Sequence[str] | None = None,
              mode: str = "overwrite") -> None:
    """Write a folder of CSV files, one per partition, that ``read_csv_typed`` reads back unchanged.

    Fields holding the separator, a quote or a line break are quoted with
    inner quotes doubled; an empty string is written as two quotes and a
    null as nothing. ``header`` renames the columns in the header lines.
    """
    out = df.toDF(*header) if header else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("sep", sep).option("header", True).csv(path)


def write_single_csv(df: DataFrame, path: str, order: Sequence[Column], sep: str = ";",
                     header: Sequence[str] | None = None) -> None:
    """Replace ``path`` with exactly one CSV data file, rows in ``order``, as ``write_csv`` writes them."""
    write_csv(single_partition(df, list(order)), path, sep, header)


def read_single_csv(spark: SparkSession, path: str, schema: T.StructType | str,
                    sep: str = ";") -> DataFrame:
    """Read back a file written by ``write_single_csv`` with its types restored."""
    return read_csv_typed(spark, path, schema, sep)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Write a table; Parquet by default, optionally partitioned by columns."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_with_quarantine(df: DataFrame, path: str, kept: str, problem: str = "problem") -> None:
    """Write rows without a ``problem`` to ``path/part=<kept>`` and the others to ``path/part=quarantine``, in one pass."""
    part = F.when(F.col(problem).isNull(), kept).otherwise("quarantine")
    df.withColumn("part", part).write.partitionBy("part").parquet(path)


def write_collection(df: DataFrame, fmt: str = "mongodb", options: Mapping[str, str] | None = None,
                     mode: str = "overwrite", path: str | None = None) -> None:
    """Replace (or append to) a document collection with a batch result.

    With ``fmt="mongodb"`` the options name ``connection.uri``, ``database``
    and ``collection``; any file format (such as ``json``) writes the same
    documents under ``path``.
    """
    writer = df.write.mode(mode).format(fmt).options(**dict(options or {}))
    if path is not None:
        writer.save(path)
    else:
        writer.save()
