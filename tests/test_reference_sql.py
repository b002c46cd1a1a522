"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from visitflow.plans import reference_sql, runs

TABLES = ["export_lines", "flat_visits", "events", "lineitem", "documents"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(reference_sql.QUERIES[name]).fetchall()
    got = getattr(runs, name)(spark, folder)
    cols = [d[0] for d in con.execute(reference_sql.QUERIES[name]).description]
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(expected)
