"""Hand-worked cases for the column functions: cells, whitespace, dates, numbers, CSV."""

import json

import pytest
from pyspark.sql import functions as F

from visitflow.functions import csvfields as CF
from visitflow.functions.dates import clean_date, date_ok
from visitflow.functions.jsoncells import json_text, parse_cell
from visitflow.functions.numbers import is_number
from visitflow.functions.text import clean_text
from visitflow.session import configure


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).collect()[0]["r"]


CELLS = [
    ('{"browser": "Chrome"}', {"browser": "Chrome"}),
    ("{'isMobile': True, 'os': None}", {"isMobile": True, "os": None}),
    ("{'name': 'True North'}", {"name": "True North"}),
    ("{'isTrueDirect': True}", {"isTrueDirect": True}),
    ("""{'name': "O'Hara"}""", {"name": "O'Hara"}),
    ("{'t': 'a\\xa0b', 'q': 'say \"hi\"', 'e': 'it\\'s'}", {"t": "a\xa0b", "q": 'say "hi"', "e": "it's"}),
    ('{"a": {"b": 1}}', {"a": {"b": 1}}),
    ('{"a": 1, "a": 2}', {"a": 2}),
    ('[{"k": "x"}, {"k": "y"}]', [{"k": "x"}, {"k": "y"}]),
    ("[7, {'time': 9}]", [7, {"time": 9}]),
    ("[]", []),
    ("{}", {}),
    ('{"a":', None),
    ("[1] x", None),
    ('{"a": 1}] x', None),
    ("[1], [2]", None),
    ("", None),
]


@pytest.mark.parametrize("cell,expected", CELLS)
def test_parse_cell(spark, cell, expected):
    configure(spark)
    got = _one(spark, lambda c: json_text(parse_cell(c)), cell)
    assert (None if got is None else json.loads(got)) == expected


def test_parse_cell_null(spark):
    assert _one(spark, lambda c: parse_cell(c).isNull(), None) is True


@pytest.mark.parametrize(
    "text,expected",
    [("  a \t b\n", "a b"), ("a\xa0b", "a b"), ("a\x1fb", "a b"), ("   ", ""), (None, None),
     ("a​b", "a​b"), ("x　 y", "x y"), ("Ab  C", "Ab C")],
)
def test_clean_text(spark, text, expected):
    assert _one(spark, clean_text, text) == expected


def test_clean_text_idempotent(spark):
    once = _one(spark, clean_text, "  a   b\u0085 ")
    assert _one(spark, clean_text, once) == once == "a b"


@pytest.mark.parametrize(
    "text,expected,ok",
    [
        ("03/04/2024", "2024-04-03 00:00:00", True),
        ("3/4/2024", "2024-04-03 00:00:00", True),
        ("2024-04-03", "2024-04-03 00:00:00", True),
        ("03-04-2024", "2024-04-03 00:00:00", True),
        ("03/04/2024 10:05:00", "2024-04-03 10:05:00", True),
        ("2024-04-03 10:05:00", "2024-04-03 10:05:00", True),
        ("2024-04-03T10:05:00", "2024-04-03 10:05:00", True),
        ("12/25/2024", "2024-12-25 00:00:00", True),
        ("20170801", "2017-08-01 00:00:00", True),
        ("  2024/4/3 ", "2024-04-03 00:00:00", True),
        ("31/02/2024", "31/02/2024", False),
        ("sin fecha", "sin fecha", False),
        ("", "", False),
        ("00000000", "00000000", False),
        (None, None, None),
    ],
)
def test_dates(spark, text, expected, ok):
    assert _one(spark, clean_date, text) == expected
    assert _one(spark, date_ok, text) == ok


@pytest.mark.parametrize(
    "text,valid",
    [("1e3", True), (" 7 ", True), ("3.0", True), ("NaN", True), ("-inf", True), (".5", True),
     ("1,5", False), ("12abc", False), ("1d", False), ("0x1A", False), ("-", False), ("١٢", False)],
)
def test_is_number(spark, text, valid):
    assert _one(spark, is_number, text) is valid


def test_salvage_fields(spark):
    got = _one(spark, CF.salvage_fields, '10,"x ""q"" y",NA,"p,q",, z')
    assert got == ["10", 'x "q" y', "NA", "p,q", "", " z"]


def test_tolerant_fields(spark):
    got = _one(spark, CF.tolerant_fields, '11, "p,q",z,"a\\"b",  c')
    assert got == ["11", "p,q", "z", 'a"b', "c"]


def test_long_quoted_field_does_not_overflow(spark):
    # A made-up note far longer than any real one, to exercise deep regex matching.
    line = 'a,"' + ("x, " * 20000) + '",b'
    got = _one(spark, CF.salvage_fields, line)
    assert len(got) == 3 and got[2] == "b"
