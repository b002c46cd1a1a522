"""Column expressions that read JSON or Python-literal cell text into Spark variants.

Export cells hold either JSON (``{"a": true}``) or the text of a Python literal
(``{'a': True}``, ``'x\\xa0y'``, ``"O'Hara"``). Both are read into ``VARIANT`` values with
native expressions only:

1. valid JSON is parsed directly (single-quoted strings are accepted);
2. otherwise the bare words True/False/None outside strings become JSON literals and
   Python's own escapes their JSON form, and the result is parsed again;
3. a parse only counts when no text follows the value, because the JSON reader stops
   at the end of the first complete value.

Words inside strings are never rewritten, so ``'True North'`` and ``isTrueDirect``
survive. Repeated object keys keep the last value once
``spark.sql.variant.allowDuplicateKeys`` is on (see :func:`visitflow.session.configure`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.bind import let

# Strings of either quoting style, or outside any string: a bare Python constant, a number that is a key,
# the place before a number without a whole part (``.5``), or that after one without a fraction (``5.``).
STRING_OR_PYTHON = (
    r"""(?s)("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')|\b(True|False|None)\b"""
    r"""|(?<![\w.+-])(-?[0-9]++(?:\.[0-9]++)?)(?=\s*+:)|(?<![\w.])(?=\.[0-9])|(?<=[0-9]\.)(?![0-9])"""
)

# Everything up to the next bare constant, in one match: far faster than stopping at every string.
UP_TO_CONSTANT = r"""(?s)\G((?:[^"'TFN]++|'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)\b(True|False|None)\b"""

# One escape inside a string; matching them from left to right keeps ``\\a`` (a backslash and an a) apart.
ESCAPE = r"(?s)\\(?:x[0-9a-fA-F]{2}|U[0-9a-fA-F]{8}|[0-7]{1,3}|.)"

# Strings, or a bare number with a fraction or an exponent that isn't an object key.
STRING_OR_FRACTION = (
    r"""(?s)("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
    r"""|(?<![\w.+-])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))(?![\w.])(?!\s*:)"""
)
MAY_HOLD_FRACTION = r"[0-9](?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)\s*+[,\]}]"

# A character that never occurs in text: Unicode reserves U+FDD0 as a noncharacter.
_MARK = "\ufdd0"
# Others of that kind: they enclose a number while it is found, and begin the text of one kept as written.
_OPEN, _CLOSE, _NUMBER = "\ufdd1", "\ufdd2", "\ufdd3"

# JSON reader options: single-quoted strings are accepted, which is how Python writes most
# of them, and so are raw tabs inside strings. NaN and Infinity are no JSON values.
_READ_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true", "allowNonNumericNumbers": "false"}


def _json_escape(escape: Column) -> Column:
    """The JSON form of one Python escape. Those that Python doesn't know stay as they are written."""
    kind, code = F.substring(escape, 2, 1), F.upper(F.substring(escape, 3, 8))
    return (
        F.when((kind == "x") & (F.length(escape) == 4), F.concat(F.lit("\\u00"), F.substring(escape, 3, 2)))
        .when(escape.startswith("\\U0000") & (F.length(escape) == 10), F.concat(F.lit("\\u"), F.substring(escape, 7, 4)))
        .when((kind == "U") & (F.length(escape) == 10) & (code <= "0010FFFF"), F.decode(F.unhex(code), "UTF-32"))
        .when(kind.between("0", "7"), F.concat(F.lit("\\u"), F.lpad(F.conv(F.substring(escape, 2, 3), 8, 16), 4, "0")))
        .when(kind == "a", "\\u0007")
        .when(kind == "v", "\\u000b")
        .when(kind == "'", "\\u0027")
        .when(kind == "\n", "")
        .when(kind.isin(*'"\\bfnrtuxUN'), escape)
        .otherwise(F.concat(F.lit("\\"), escape))
    )


def _with_json_escapes(text: Column) -> Column:
    pieces = F.zip_with(
        F.split(text, ESCAPE), F.regexp_extract_all(text, F.lit(ESCAPE), 0),
        lambda plain, escape: F.concat(plain, F.coalesce(_json_escape(escape), F.lit(""))),
    )
    return F.when(F.contains(text, F.lit("\\")) & text.rlike(r"""\\[^"\\bfnrtu]"""), F.array_join(pieces, "")).otherwise(text)


def _numbers_as_text(text: Column) -> Column:
    """Turn numbers whose spelling the reader would change (``1.50``, ``1e3``) into marked strings."""
    found = F.regexp_replace(text, STRING_OR_FRACTION, f"$1{_OPEN}$2{_CLOSE}")
    for old, new in ((_OPEN + _CLOSE, ""), (_OPEN, '"' + _NUMBER), (_CLOSE, '"')):
        found = F.replace(found, F.lit(old), F.lit(new))
    return F.when(text.rlike(MAY_HOLD_FRACTION), found).otherwise(text)


def literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text so the JSON reader accepts it.

    The bare constants True, False and None outside strings become JSON literals, ``.5`` and ``5.``
    get the digit that JSON wants, numbers that are keys get quotes, and escapes that only Python has
    (``\\xNN``, ``\\a``, ``\\0``, ``\\UNNNNNNNN``) become their JSON form. Characters by name (``\\N{DASH}``) aren't read.
    Each string is matched whole first, so words inside strings and keys are never touched.
    Quoting is left alone because the reader accepts single-quoted strings.
    """
    marked = F.regexp_replace(text, STRING_OR_PYTHON, "$1" + _MARK + "$2" + _OPEN + "$3" + _CLOSE)
    changes = {
        _OPEN + _CLOSE: "", _OPEN: '"', _CLOSE: '"', _MARK + "True": "true", _MARK + "False": "false", _MARK + "None": "null",
        _MARK + ".": "0.", "." + _MARK: ".0",
    }
    for found, changed in changes.items():
        marked = F.replace(marked, F.lit(found), F.lit(changed))
    return let(F.replace(marked, F.lit(_MARK), F.lit("")), _with_json_escapes)


def _constants_to_json(text: Column) -> Column:
    """As :func:`literal_to_json` for text whose numbers are all written as in JSON, which most literals are."""
    marked = F.regexp_replace(text, UP_TO_CONSTANT, "$1" + _MARK + "$2")
    for constant, word in (("True", "true"), ("False", "false"), ("None", "null")):
        marked = F.replace(marked, F.lit(_MARK + constant), F.lit(word))
    return let(marked, _with_json_escapes)


def _wrap(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',"' + _MARK + '"]'))


def _whole(items: Column) -> Column:
    return (F.size(items) == 2) & (F.try_element_at(items, F.lit(2)).cast("string") == F.lit(_MARK))


def _read_one_value(text: Column, otherwise: Column | None = None) -> Column:
    """Parse ``text`` as exactly one value; ``otherwise`` (or null) when it does not.

    The reader stops after the first complete value, so the text is wrapped as the
    first element of a two-element list ending in a marker string: any stray text after
    the value either breaks the list or changes its length. The parsed list is bound
    once, and ``otherwise`` is only evaluated for rows that failed.
    """
    items = F.from_json(_wrap(text), "array<variant>", _READ_OPTIONS)
    fallback = otherwise if otherwise is not None else F.lit(None).cast("variant")
    return let(items, lambda a: F.when(_whole(a), F.try_element_at(a, F.lit(1))).otherwise(fallback))


def parse_cell(text: Column, as_written: bool = True) -> Column:
    """Parse a JSON or Python-literal cell to ``VARIANT``; null when it does not parse.

    Valid JSON (single-quoted strings accepted) is read directly; only cells that fail are
    rewritten and read again, first with their constants and escapes changed, then also their numbers. Null input gives null; truncated text, or text
    after the closing bracket, gives null. :func:`value_text` and :func:`json_text` write
    numbers of the result as the cell spelled them, unless ``as_written`` is off, which
    saves a look at the text where numbers don't matter.
    """

    def read(t: Column) -> Column:
        changed = literal_to_json(t)
        fully = _read_one_value(let(changed, _numbers_as_text) if as_written else changed)
        return _read_one_value(t, _read_one_value(_constants_to_json(t), fully))

    return let(_numbers_as_text(text), read) if as_written else read(text)


def parse_columns(df: DataFrame, columns: list[str], suffix: str = "_v", as_written: bool = True) -> DataFrame:
    """Add ``{c}{suffix}`` VARIANT columns holding each cell of ``columns`` parsed.

    The parsed values come out of a one-row generator (``inline``). Catalyst may merge a
    projection into the expressions that use it, repeating an expensive parse once per
    use; a generator's output is computed once per row and then only referenced.
    """
    if not columns:
        return df
    parsed = F.struct(*[parse_cell(F.col(f"`{c}`"), as_written).alias(f"{c}{suffix}") for c in columns])
    return df.select("*", F.inline(F.array(parsed)))


def as_object(v: Column) -> Column:
    """The variant as ``map<string,variant>`` when it is an object, else null."""
    return v.try_cast("map<string,variant>")


def as_list(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is a list, else null."""
    return v.try_cast("array<variant>")


def _unmarked(text: Column) -> Column:
    """Numbers inside JSON text without the marks and quotes that kept their spelling."""
    plain = F.regexp_replace(text, f'"{_NUMBER}([^"]*)"', "$1")
    return F.when(F.contains(text, F.lit(_NUMBER)), F.replace(plain, F.lit(_NUMBER), F.lit(""))).otherwise(text)


def value_text(v: Column) -> Column:
    """Text form of a flattened value: strings as they are, booleans ``true``/``false``,
    numbers as written, JSON null as SQL null, objects and lists as JSON text."""
    return let(v.cast("string"), _unmarked)


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant (strings keep their quotes, numbers their spelling)."""
    return let(F.to_json(v), _unmarked)


def looks_like_json(text: Column) -> Column:
    """Cell shape test without parsing: starts and ends with matching brackets."""
    return (text.startswith("{") & text.endswith("}")) | (text.startswith("[") & text.endswith("]"))
