"""Whitespace cleanup of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace accepts: tab, newline, vertical tab, form feed,
# carriage return, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. Zero-width space (U+200B) is not whitespace.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def clean_text(c: Column) -> Column:
    """Collapse each whitespace run to one ASCII space and trim both ends.

    Null stays null; a blank value becomes the empty string. Idempotent.
    """
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def strip_text(c: Column) -> Column:
    """Drop white space of any kind at both ends."""
    return F.regexp_replace(c, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def normalize_label(c: Column) -> Column:
    """A category label for grouping: whitespace cleaned, then lower-cased."""
    return F.lower(clean_text(c))
