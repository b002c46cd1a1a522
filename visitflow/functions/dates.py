"""Reading visit dates written in mixed formats, day first.

Formats are tried in order, each matching the whole (trimmed) text; the first one that
gives a real calendar date and time wins. Day and month take one or two digits except
in ``yyyyMMdd``. The result is text ``yyyy-MM-dd HH:mm:ss``; text that matches no
format is kept as it was. No time zone applies: the values are wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitflow.functions.bind import let
from visitflow.functions.text import strip_text

# (format name, full-match pattern, meaning of each captured group in order).
DATE_FORMATS = [
    ("d/M/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "dMy"),
    ("yyyy-M-d", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "yMd"),
    ("d-M-yyyy", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "dMy"),
    ("d/M/yyyy H:m:s", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$", "dMyHms"),
    ("yyyy-M-d H:m:s", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$", "yMdHms"),
    ("yyyyMMdd", r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "yMd"),
    ("M/d/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "Mdy"),
    ("yyyy/M/d", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "yMd"),
    ("yyyy-MM-ddTHH:mm:ss", r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$", "yMdHms"),
]


def _attempt(text: Column, pattern: str, order: str) -> Column:
    """Canonical text for one format, or null when it does not match or is no real date."""
    parts = {k: F.regexp_extract(text, pattern, i + 1).try_cast("int") for i, k in enumerate(order)}
    zero = F.lit(0)
    hour, minute, second = (parts.get(k, zero) for k in "Hms")
    day_text = F.format_string("%04d-%02d-%02d", parts["y"], parts["M"], parts["d"])
    real_day = day_text.try_cast("date").isNotNull() & (parts["y"] >= 1)
    real_time = (hour <= 23) & (minute <= 59) & (second <= 59)
    canonical = F.concat(day_text, F.format_string(" %02d:%02d:%02d", hour, minute, second))
    return F.when(text.rlike(pattern) & real_day & real_time, canonical)


def _parse_bound(text: Column, formats=None) -> Column:
    return F.coalesce(*[_attempt(text, pattern, order) for _, pattern, order in (formats or DATE_FORMATS)])


def parse_mixed_date(c: Column, formats=None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text for a date in any of ``formats``, else null.

    The trimmed text is computed once per row and shared by every format attempt."""
    return let(strip_text(c), lambda t: _parse_bound(t, formats))


def clean_date(c: Column, formats=None) -> Column:
    """The canonical date text when ``c`` reads as a date, otherwise ``c`` unchanged."""
    return let(c, lambda v: F.coalesce(let(strip_text(v), lambda t: _parse_bound(t, formats)), v))


def date_ok(c: Column, formats=None) -> Column:
    """Whether ``c`` reads as a date; null for null input."""
    return let(c, lambda v: F.when(v.isNotNull(), parse_mixed_date(v, formats).isNotNull()))


def is_compact_date(c: Column) -> Column:
    """Whether a value's text is a real ``yyyyMMdd`` date (used to decide if a numeric
    column whose name says 'date' really holds dates)."""
    return let(c.cast("string"), lambda t: _attempt(t, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "yMd").isNotNull())
