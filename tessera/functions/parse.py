"""Lenient readers for the all-text microdata columns.

Delivered files carry scores such as ``' 498.1 '``, ``'512,3'``, ``'n/d'`` or
``''``.  Every reader here is a plain Column expression, so it stays inside
whole-stage code generation and never raises on bad text: anything that is
not a decimal number becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  Spark's own cast would also accept '1d', 'NaN' or
# 'Infinity', which are not decimal numbers in the delivered files.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Exact type used to sum scores without floating-point drift.
EXACT_TYPE = "decimal(24,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with surrounding blanks removed."""
    return F.trim(_col(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def lenient_double(c: Column | str) -> Column:
    """Text to double after trimming blanks; anything else is NULL, never an error."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def lenient_decimal(c: Column | str, dtype: str = EXACT_TYPE) -> Column:
    """Text to an exact decimal after trimming blanks; anything else is NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def flag(c: Column | str, true_text: str = "1", false_text: str = "0") -> Column:
    """Text to boolean: ``true_text`` is true, ``false_text`` false, anything else NULL."""
    c = _col(c)
    return F.when(c == F.lit(true_text), F.lit(True)).when(c == F.lit(false_text), F.lit(False))


def is_one(c: Column | str) -> Column:
    """True when the text reads as the number 1 (blanks trimmed); NULL-safe false otherwise."""
    return F.coalesce(lenient_double(c) == F.lit(1.0), F.lit(False))
