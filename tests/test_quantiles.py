"""Exact quantiles against numpy, on values made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from visitflow.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy_on_any_partitioning(spark):
    chance = np.random.default_rng(5)
    columns = {"one": [7.5], "two": [1.0, 2.0], "ties": [3.0] * 500 + [9.0], "many": chance.normal(size=3001).tolist(), "whole": chance.integers(0, 50, 1000).astype(float).tolist()}
    rows = [(name, value) for name, values in columns.items() for value in [*values, None]] + [("none", None)]
    long = spark.createDataFrame(rows, "column string, value double").repartition(7, F.rand(1))
    fractions = {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "high": 1.0}
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merged in ("false", "true"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        got = {r["column"]: [r[name] for name in fractions] for r in exact_quantiles(long, fractions).collect()}
        assert set(got) == set(columns)
        for name, values in columns.items():
            assert np.allclose(got[name], np.quantile(values, list(fractions.values())), rtol=1e-12), name
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert exact_quantiles(long.limit(0), fractions).count() == 0
