"""Hand-worked cases: white space around dates, name clashes, lost records, late files."""

import os
import time

import pytest
from pyspark.sql import functions as F

from visitflow import session
from visitflow.functions.dates import clean_date
from visitflow.operators import flatten


def test_any_white_space_around_a_date_is_ignored(spark):
    rows = [("\t03/04/2024 ",), ("　2024-04-03",), (" x ",)]
    found = spark.createDataFrame(rows, "d string").select(clean_date(F.col("d"))).collect()
    assert [r[0] for r in found] == ["2024-04-03 00:00:00", "2024-04-03 00:00:00", " x "]


def test_name_clash_keeps_the_last_value_in_linear_time(spark):
    pairs = "transform(sequence(1, 6000), i -> named_struct('name', concat('n', i % 5999), 'value', string(i)))"
    began = time.time()
    found = dict(spark.range(1).select(flatten.last_wins(F.expr(pairs)).alias("p")).first().p)
    assert len(found) == 5999 and found["n1"] == "6000"
    assert time.time() - began < 20


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        class _jsc:
            sc = staticmethod(lambda: type("S", (), {"getCheckpointDir": staticmethod(lambda: type("O", (), {"isDefined": staticmethod(lambda: False)}))}))

    fake = type("Session", (), {"conf": {}, "sparkContext": Context})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(fake)
