"""Row filters and row-expanding projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` anywhere, case-sensitive."""
    return df.filter(F.col(col).contains(text))


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is a non-empty string."""
    return df.filter(F.length(col) > 0)


def first_line(lines: DataFrame, value: str = "value", order: str = "line_id") -> DataFrame:
    """The line with the smallest ``order``, as a one-row DataFrame of ``value``.

    The smallest position is a scalar subquery that reads only the position
    column; the line itself is fetched through a filter pushed into the scan,
    so other row groups are skipped.
    """
    first = lines.agg(F.min(order)).scalar()
    return lines.filter(F.col(order) == first).agg(F.min(value).alias(value))


def drop_header(lines: DataFrame, value: str = "value", order: str = "line_id") -> DataFrame:
    """Drop every line equal to the first line (smallest ``order``).

    The header is evaluated once as a scalar subquery; concatenated exports
    lose every copy of it.
    """
    header = first_line(lines, value, order).scalar()
    return lines.filter(F.col(value) != header)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (default: all)."""
    return df.dropna(how="any", subset=subset)


def filter_groups(df: DataFrame, size_col: str, min_size: int = 2) -> DataFrame:
    """Keep aggregated groups of at least ``min_size`` (a HAVING clause)."""
    return df.filter(F.col(size_col) >= min_size)


def explode_tokens(df: DataFrame, col: str, sep: str = " ", out: str = "token",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per ``sep``-separated piece of ``col``, empty pieces included."""
    from millrace.functions.records import split_fields

    pieces = split_fields(col, sep)
    pieces = F.when(F.col(col) == "", F.array(F.lit(""))).otherwise(pieces)
    return df.select(*(keep or []), F.explode(pieces).alias(out))


def threshold_label(df: DataFrame, col: str, threshold: float = 150,
                    out: str = "label") -> DataFrame:
    """Add ``out`` = 1 when ``col`` is strictly above ``threshold``, else 0 (null gives 0)."""
    return df.withColumn(out, label_above(F.col(col), threshold))


def label_above(col: Column, threshold: float) -> Column:
    """1 when ``col`` > ``threshold``, else 0, as an int; null gives 0."""
    return F.when(col > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
