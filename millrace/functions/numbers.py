"""Strict text-to-number parsing that yields null instead of failing.

Spark 4 runs with ANSI mode on, where a plain cast of ``'oops'`` raises.
These helpers accept only plain decimal notation and use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An optional minus sign, ASCII digits, then optionally a point and more
# digits. ``\z`` (not ``$``) so that a trailing line break does not pass.
DECIMAL_TEXT = "^-?[0-9]+(\\.[0-9]+)?\\z"
DIGITS_TEXT = "^[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_double(c: Column | str) -> Column:
    """Plain decimal text as a double; anything else (words, ``12,50``) is null."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def parse_decimal_float(c: Column | str) -> Column:
    """Plain decimal text as a 32-bit float; ``NaN``, words and blanks are null."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("float"))


def parse_decimal_exact(c: Column | str, scale: int = 2) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    The text is rounded once, as a decimal, so ``1.005`` gives ``1.01``.
    Amounts with more than ``38 - scale`` digits before the point are null.
    """
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(f"decimal(38,{scale})"))


def parse_digits_long(c: Column | str) -> Column:
    """A run of ASCII digits as a long; anything else, or an overflow, is null."""
    col = _col(c)
    return F.when(col.rlike(DIGITS_TEXT), col.try_cast("long"))
