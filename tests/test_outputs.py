"""Every table that a job writes, read back and compared with its rows."""

import csv
import glob
import os

from visitflow.operators import clean, profile
from visitflow.plans import expansion, runs


def _wide(folder):
    """All records of a wide CSV, each as its non-empty fields by name, and the header."""
    header, rows = None, []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            lines = csv.reader(file)
            names = next(lines)
            assert header in (None, names)
            header = names
            for line in lines:
                assert len(line) == len(names)
                rows.append({n: v for n, v in zip(names, line, strict=True) if v})
    return header, rows


def test_expansion_writes_both_wide_tables_and_reports(spark, data_dir, tmp_path):
    for folder in ("sf0.001", "odd"):
        source = runs.table(spark, os.path.join(data_dir, folder), "visit_exports")
        out = str(tmp_path / folder)
        routed = expansion.run_expansion(source, out, threshold=20).collect()
        routed_again = expansion.run_expansion(source, out, threshold=20).collect()
        assert sorted(map(str, routed)) == sorted(map(str, routed_again))
        assert sorted(map(str, routed)) == sorted(map(str, expansion.expand_visits(source, 20).collect()))
        copied = [c for c in source.columns if c not in ("device", "geo", "traffic_src", "dimensions", "hits")]
        cells = {}
        for r in expansion.expand_visits_long(source).collect():
            if r["value"]:
                cells.setdefault((r["export_file"], str(r["export_row"])), set()).add((r["name"], r["value"]))
        for name, outlier in (("normal", False), ("outliers", True)):
            header, rows = _wide(f"{out}/{name}")
            kept = {(r["export_file"], str(r["export_row"])) for r in routed if r["outlier"] == outlier}
            assert header[: len(copied)] == copied and header[len(copied) :] == sorted(header[len(copied) :])
            assert len(rows) == sum(r["outlier"] == outlier for r in routed)
            for row in rows:
                key = (row["export_file"], row["export_row"])
                assert key in kept
                assert {(n, v) for n, v in row.items() if n not in copied} <= cells.get(key, set())
            if folder != "odd":  # There, one position may hold different rows.
                assert sum(len(set(r) - set(copied)) for r in rows) == sum(len(cells.get((r["export_file"], r["export_row"]), ())) for r in rows)
        errors = spark.read.parquet(f"{out}/errors")
        assert errors.count() == expansion.repair_json_cells(source).where("NOT ok").count()
        summary = spark.read.json(f"{out}/reports/summary").first()
        assert summary.rows_processed == len(routed) and summary.copied_columns == len(copied)


def test_empty_tables_are_written_with_a_header(spark, tmp_path):
    rows = spark.createDataFrame([("f", 1, "v", '[{"a, b": "x\ny"}]', 'say "hi" ')], "export_file string, export_row int, visit_id string, hits string, note string")
    expansion.run_expansion(rows, str(tmp_path / "out"))
    assert _wide(tmp_path / "out" / "outliers") == (["export_file", "export_row", "visit_id", "note"], [])
    found = {"export_file": "f", "export_row": "1", "visit_id": "v", "note": 'say "hi" ', "hits_1_a, b": "x\ny", "hits_count": "1"}
    assert _wide(tmp_path / "out" / "normal")[1] == [found]


def test_profiles_of_an_empty_table_have_all_columns(spark):
    empty = spark.createDataFrame([], "n double, t string")
    assert [tuple(r) for r in profile.profile_numeric(empty).collect()] == [("n", 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0)]
    assert [tuple(r) for r in profile.profile_text(empty).collect()] == [("t", 0, 0, 0.0)]
    assert [tuple(r) for r in clean.count_invalid_numbers(empty, ["t"]).collect()] == [("t", 0, 0)]
