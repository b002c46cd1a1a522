"""Tests of whether text reads as a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitflow.functions.text import WHITESPACE_CLASS

# A number: optional sign, ASCII digits with at most one decimal point (at least one
# digit), optional exponent; or nan / inf / infinity in any case, optionally signed.
# Surrounding whitespace is allowed.
NUMBER = (
    rf"^{WHITESPACE_CLASS}*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
    rf"{WHITESPACE_CLASS}*$"
)

# A 64-bit integer written without leading zeros (``0`` itself allowed).
INTEGER = r"^[+-]?(?:0|[1-9][0-9]*)$"


def is_number(c: Column) -> Column:
    """Whether non-null text reads as a number; null for null input."""
    return c.rlike(NUMBER)


def is_bigint_text(c: Column) -> Column:
    """Whether text is an integer without leading zeros that fits in 64 bits."""
    return c.rlike(INTEGER) & c.try_cast("bigint").isNotNull()


def is_boolean_text(c: Column) -> Column:
    return c.isin("true", "false")
