"""Hand-worked JSON and Python-literal cells."""

import ast
import json

from pyspark.sql import functions as F

from visitflow.functions.jsoncells import _constants_to_json, json_text, parse_columns
from visitflow.operators.flatten import object_pairs


def _pairs(spark, cells):
    parsed = parse_columns(spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string"), ["c"])
    rows = parsed.select("i", object_pairs(F.col("c_v"), "c").alias("p"), json_text(F.col("c_v")).alias("j")).orderBy("i").collect()
    return [{p.name[2:]: p.value for p in r.p} if r.j is not None else None for r in rows], [r.j for r in rows]


def test_numbers_keep_their_spelling(spark):
    cells = ['{"a": 1.50, "b": 1e3, "c": [2.0, -0.10], "d": "v 1.50, 2.0", "e": 7}', "{'a': 3.140, 'b': None}"]
    found, whole = _pairs(spark, cells)
    assert found[0] == {"a": "1.50", "b": "1e3", "c": "[2.0,-0.10]", "d": "v 1.50, 2.0", "e": "7"}
    assert found[1] == {"a": "3.140", "b": None}
    assert whole[0] == '{"a":1.50,"b":1e3,"c":[2.0,-0.10],"d":"v 1.50, 2.0","e":7}'


def test_python_escapes_are_decoded(spark):
    # Made-up literals, each with an escape that JSON lacks.
    cells = [r"{'a': 'x\a\v\0y'}", r"{'a': '\U0001F600 \xe9 \101'}", r"{'a': 'c:\\a \d O\'H'}", r"{'a': '\U00000022'}", "{'a': 'tab\there'}", "{'a': True, 'b': 'True\\x41'}"]
    found, _ = _pairs(spark, cells)
    expected = [{k: "true" if v is True else v for k, v in ast.literal_eval(c).items()} for c in cells]
    assert found == expected


def test_what_is_no_value_does_not_parse(spark):
    found, _ = _pairs(spark, ['{"a": NaN}', '{"a": 1.5.2}', '{"a": 01.5}', '{"a": 1.5} x', '{"a": 1.5'])
    assert found == [None] * 5


def test_python_numbers(spark):
    # Made-up literals: numbers that JSON writes otherwise and numbers as keys.
    cells = [
        "{'a': .5, 'b': 5., 'c': -.25, 'd': [1., .5], 'e': 1.e3}", "{1: 'x', 2.5: None, 'a': {-3 : 4}}",
        "{'a': '.5, 5., 1: \\x41', 'b': True}",
    ]
    found, whole = _pairs(spark, cells)
    assert found[0] == {"a": "0.5", "b": "5.0", "c": "-0.25", "d": "[1.0,0.5]", "e": "1.0e3"}
    for cell, text in zip(cells, whole, strict=True):
        assert json.loads(text) == json.loads(json.dumps(ast.literal_eval(cell)))
    assert _pairs(spark, [r"{'a': '\N{EM DASH}'}", "{'a': 5..}", "{'a': .}", "{'a': 1.2.}"])[0] == [None] * 4


def test_constants_change_outside_strings_only_however_long_the_cell(spark):
    # Made-up literals: words that look like constants inside strings, and long stretches without any constant.
    values = [{"a": "None, 'b': True", "b": None, "c": "it's False"}] + [{"k": "x", "n": i} for i in range(40_000)] + [{"d": [True, False, None]}]
    cells = [repr(values), repr(values[1:]), repr(values)[:-1]]
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    changed = [r[0] for r in rows.select(_constants_to_json(F.col("c"))).collect()]
    assert changed[0] == cells[0].replace("'b': None", "'b': null").replace("[True, False, None]", "[true, false, null]")
    found = [r[0] for r in parse_columns(rows, ["c"]).select(json_text(F.col("c_v"))).collect()]
    assert [json.loads(t) if t else t for t in found] == [values, values[1:], None]
