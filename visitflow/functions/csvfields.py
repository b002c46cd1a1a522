"""Splitting one CSV record's text into fields with native regular expressions.

Two dialects are used for damaged flat exports:

* **salvage** (line by line): comma delimiter, double-quote quoting, a doubled quote
  inside quotes is one quote, backslash is an ordinary character, nothing is trimmed;
* **tolerant**: as salvage, but spaces right after a delimiter are skipped and a
  backslash-escaped quote inside quotes is also one quote.

In both, a quote only opens a quoted field at the start of a field; after the closing
quote, characters up to the next delimiter are kept as written.

Every repeated group matches whole runs of ordinary characters (``[^"]++``), never one
character per iteration: Java's regular expressions recurse once per iteration of an
alternation, and a per-character loop overflows the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that read as null, as pandas reads them by default, plus the empty field.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

_SALVAGE_QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
_SALVAGE_FIELD = rf'({_SALVAGE_QUOTED}|(?!")[^,]*+),'

_TOLERANT_QUOTED = r'"(?:[^"\\]++|""|\\[\s\S])*+"[^,]*+'
_TOLERANT_FIELD = rf' *+({_TOLERANT_QUOTED}|(?!")[^,]*+),'

# Open quoted field running to the end of the text (a record that continues).
_TOLERANT_OPEN_TAIL = r' *+"(?:[^"\\]++|""|\\[\s\S])*+$'
_TOLERANT_COMPLETE = rf'(?: *+(?:{_TOLERANT_QUOTED}|(?!")[^,]*+),)*+'

# Line shapes for record assembly (see :mod:`visitflow.sources.exports`).
OPENS_FROM_START = rf'^{_TOLERANT_COMPLETE}{_TOLERANT_OPEN_TAIL}'
CLOSES_FROM_QUOTED = r'^(?:[^"\\]++|""|\\[\s\S])*+"'
OPEN_AFTER_CLOSE = rf'^(?:[^"\\]++|""|\\[\s\S])*+"[^,]*+,{_TOLERANT_COMPLETE}{_TOLERANT_OPEN_TAIL}'


def _unquote(field: Column, escapes: str) -> Column:
    parts = r'(?s)^ *"((?:[^"\\]++|""|\\[\s\S])*+)"(.*)$' if escapes else r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
    inner = F.regexp_extract(field, parts, 1)
    tail = F.regexp_extract(field, parts, 2)
    unescaped = F.regexp_replace(inner, escapes or '""', '"')
    return F.when(field.rlike(parts), F.concat(unescaped, tail)).otherwise(field)


def salvage_fields(text: Column) -> Column:
    """Field texts of a line in the salvage dialect (array, nulls not applied)."""
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_SALVAGE_FIELD), 1)
    return F.transform(raw, lambda f: _unquote(f, ""))


def plain_fields(text: Column) -> Column:
    """As :func:`salvage_fields`, but spaces right after a delimiter are skipped."""
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(rf" *+({_SALVAGE_QUOTED}|(?!\")[^,]*+),"), 1)
    return F.transform(raw, lambda f: _unquote(f, ""))


def quotes(text: Column) -> Column:
    """Number of double quotes, whatever stands before them."""
    return F.length(text) - F.length(F.replace(text, F.lit('"')))


def tolerant_fields(text: Column) -> Column:
    """Field texts of a record in the tolerant dialect (array, nulls not applied)."""
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_TOLERANT_FIELD), 1)
    return F.transform(raw, lambda f: _unquote(f, r'""|\\"'))


def null_token(c: Column) -> Column:
    """The value, or null when it is a null token."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def unescaped_quotes(text: Column) -> Column:
    """Number of double quotes not preceded by a backslash."""
    return F.size(F.regexp_extract_all(text, F.lit(r'(?<!\\)"'), 0))
