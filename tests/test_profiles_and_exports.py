"""Profiles on hand-worked numbers, and the no-record-lost laws of the export readers."""

import os

import pytest

from visitflow.operators.clean import iqr_outliers
from visitflow.operators.profile import boxplot_stats, hits_distribution, profile_numeric, profile_text, top_values
from visitflow.plans import runs
from visitflow.sources.exports import conform_columns, quarantine_lines, read_salvage, read_tolerant


def _nums(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")


def test_distribution_and_iqr(spark):
    df = _nums(spark, [1, 2, 3, 4, 100])
    d = hits_distribution(df, "v", threshold=4).collect()[0]
    assert (d["q1"], d["median"], d["q3"], d["mean"]) == (2.0, 3.0, 4.0, 22.0)
    assert d["stddev"] == pytest.approx(39.012818, abs=1e-6)
    q = iqr_outliers(df, ["v"], k=1.5).collect()[0]
    assert (q["lower"], q["upper"], q["outliers"]) == (-1.0, 7.0, 1)
    q3 = iqr_outliers(df, ["v"]).collect()[0]
    assert (q3["lower"], q3["upper"], q3["outliers"]) == (-4.0, 10.0, 1)
    assert iqr_outliers(_nums(spark, [1, 2, 3, 4, 10]), ["v"]).collect()[0]["outliers"] == 0
    assert iqr_outliers(_nums(spark, [5, 5, 5, 5, 6]), ["v"]).collect()[0]["outliers"] == 1


def test_profile_numeric(spark):
    p = profile_numeric(_nums(spark, [1, 2, 3, 4, 100, None, 0.0])).collect()[0]
    assert p["nulls"] == 1 and p["zeros"] == 1 and p["min"] == 0.0 and p["max"] == 100.0
    one = profile_numeric(_nums(spark, [7.0])).collect()[0]
    assert one["stddev"] is None
    empty = profile_numeric(spark.createDataFrame([(None,)], "v double")).collect()[0]
    assert (empty["mean"], empty["median"], empty["stddev"], empty["min"], empty["max"]) == (0.0,) * 5


def test_profile_text_and_top_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("bb",), ("",), (None,)], "t string")
    p = profile_text(df).collect()[0]
    assert (p["nulls"], p["empties"], p["avg_length"]) == (1, 1, 0.8)
    top = top_values(df).orderBy("rank").collect()
    assert [(r["value"], r["count"], r["rank"]) for r in top] == [("a", 2, 1), ("", 1, 2), ("bb", 1, 3)]


def test_boxplot(spark):
    df = _nums(spark, [1, 2, 3, 4, 100]).selectExpr("cast(v as bigint) as hits_count")
    b = boxplot_stats(df).collect()[0]
    assert (b["iqr"], b["lower_whisker"], b["upper_whisker"], b["fliers"]) == (2.0, 1, 4, 1)


def _lines(spark, text_lines, name="f.csv"):
    rows = [(name, i + 1, t.encode("latin-1") if isinstance(t, str) else t) for i, t in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_tolerant_and_salvage_on_hand_file(spark):
    # A small made-up damaged export: short, long, quoted, escaped and multi-line records.
    lines = _lines(spark, ["a,b,c", "4,5", "6,7,8,9", '10,"x ""q"" y",NA', '11, "p,q",z', '12,"two', 'lines",w', "", "Espa\xf1a,1,2"])
    kept, rejects = read_tolerant(lines)
    k = {r["record"]: (r["a"], r["b"], r["c"]) for r in kept.collect()}
    assert k[1] == ("4", "5", None)
    assert k[3] == ("10", 'x "q" y', None)
    assert k[4] == ("11", "p,q", "z")
    assert k[5] == ("12", "two\nlines", "w")
    assert k[6] == ("España", "1", "2")
    assert [r["record"] for r in rejects.collect()] == [2]
    salvage = {r["line_no"]: r for r in read_salvage(lines).collect()}
    assert salvage[9]["a"] == "Espa\ufffda"
    assert set(salvage) == {2, 4, 9}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_record_is_lost(spark, data_dir, folder):
    for r in runs.record_reconciliation(spark, os.path.join(data_dir, folder)).collect():
        assert r["kept"] + r["rejected"] == r["records"]
        assert r["salvage_kept"] + r["quarantined"] + r["blank_lines"] == r["lines"] - 1


def test_record_assembly_does_not_depend_on_blocks(spark, data_dir):
    from visitflow.sources.exports import assemble_records, decoded_lines

    lines = runs.table(spark, os.path.join(data_dir, "sf0.01"), "export_lines")
    decoded = decoded_lines(lines)
    whole = sorted(tuple(r) for r in assemble_records(decoded).collect())
    tiny = sorted(tuple(r) for r in assemble_records(decoded, block_rows=2).collect())
    assert whole == tiny and len(whole) > 900


def test_salvage_reads_each_file_by_its_own_header(spark):
    # Made-up exports: the same columns in two orders, and one file with a column more.
    files = {"a": ["x,y", "1,2", "3", "4,5,6"], "b": ["y,x\r", "2,1", "7,8,9"], "c": ["\ufeffz,x,y", "0,1,2", "0,1,2,3"]}
    rows = [(name, n, bytearray(text.encode())) for name, texts in files.items() for n, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    kept = {(r.file_name, r.line_no): (r.x, r.y, r.z) for r in read_salvage(lines).collect()}
    assert kept == {("a", 2): ("1", "2", None), ("a", 3): ("3", None, None), ("b", 2): ("1", "2", None), ("c", 2): ("1", "2", "0")}
    assert {(r.file_name, r.line_no, r.reason) for r in quarantine_lines(lines).collect()} == {(f, n, "too_many_fields") for f, n in (("a", 4), ("b", 3), ("c", 3))}
    assert {(r.file_name, r.line_no): (r.extra_fields, r.x) for r in conform_columns(lines).where("extra_fields > 0").collect()} == {("a", 4): (1, "4"), ("b", 3): (1, "8"), ("c", 3): (1, "1")}
