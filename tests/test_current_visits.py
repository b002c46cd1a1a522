"""Loading exports into the table of current visits, with rows made up for the test."""

import os

from visitflow.plans.current_visits import load_current_visits, read_current_visits

SCHEMA = "visit_id string, revenue double, hits string, export_file string, export_row long, exported_at timestamp"


def exports(spark, *rows):
    from datetime import datetime

    return spark.createDataFrame([(i, r, "[]", f, n, datetime(2026, 3, day)) for i, r, f, n, day in rows], SCHEMA)


def test_loads_add_up_and_repeat_safely(spark, tmp_path):
    folder = str(tmp_path / "table")
    first = exports(spark, ("01", 1.0, "a", 1, 1), ("01", 1.0, "a", 1, 1), ("02", 2.0, "a", 2, 1), ("01", 3.0, "b", 1, 2), ("04", None, "b", 2, 2))
    later = exports(spark, ("02", 9.0, "c", 1, 3), ("01", 0.5, "c", 2, 1), ("03", 7.0, "c", 3, 3))

    def table(df):
        return {r.visit_id: (r.revenue, r.export_file, r.versions) for r in df.collect()}

    assert table(load_current_visits(first, folder, buckets=8)) == {"01": (3.0, "b", 2), "02": (2.0, "a", 1), "04": (None, "b", 1)}
    expected = {"01": (3.0, "b", 3), "02": (9.0, "c", 2), "03": (7.0, "c", 1), "04": (None, "b", 1)}
    assert table(load_current_visits(first.union(later), folder, buckets=8)) == expected
    files = {path: os.path.getmtime(os.path.join(path, f)) for path, _, names in os.walk(folder) for f in names}
    assert table(load_current_visits(later, folder, buckets=8)) == expected
    assert {path: os.path.getmtime(os.path.join(path, f)) for path, _, names in os.walk(folder) for f in names} == files
    # The second load wrote no more buckets than it had visits.
    assert len(os.listdir(os.path.join(folder, "data", "load=2"))) <= 3 + 2
    schema = ", ".join(f"{n} {k}" for n, k in first.dtypes) + ", versions bigint"
    assert table(read_current_visits(spark, folder, schema)) == expected
    # All at once gives the same as one after another.
    assert table(load_current_visits(later.union(first), str(tmp_path / "other"), buckets=8)) == expected
