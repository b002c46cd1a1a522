"""Expansion checked against a brute-force flattener written with Python's own parsers."""

import ast
import json
import os

import pytest
from pyspark.sql import functions as F

from visitflow.plans import expansion as X
from visitflow.plans import runs

OBJECT_COLUMNS = ["device", "geo", "traffic_src"]


def _parse(cell):
    if cell is None:
        return None
    try:
        return json.loads(cell)
    except ValueError:
        pass
    try:
        return ast.literal_eval(cell)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ("json", v)
    return str(v)


def _expand(row):
    out = {}
    hits = _parse(row["hits"])
    if isinstance(hits, list):
        out["hits_count"] = str(len(hits))
        fields, objects, lists = {}, {}, {}
        for i, h in enumerate(hits, start=1):
            if not isinstance(h, dict):
                continue
            for k, v in h.items():
                if isinstance(v, dict):
                    for sk, sv in v.items():
                        objects[f"hits_{i}_{k}_{sk}"] = _text(sv)
                elif isinstance(v, list) and v:
                    lists[f"hits_{i}_{k}_count"] = str(len(v))
                    if isinstance(v[0], dict):
                        for sk, sv in v[0].items():
                            lists[f"hits_{i}_{k}_1_{sk}"] = _text(sv)
                elif isinstance(v, list):
                    fields[f"hits_{i}_{k}"] = "[]"
                else:
                    fields[f"hits_{i}_{k}"] = _text(v)
        out.update(fields)
        out.update(objects)
        out.update(lists)
    for c in OBJECT_COLUMNS:
        v = _parse(row[c])
        if isinstance(v, dict):
            for k, sv in v.items():
                out[f"{c}_{k}"] = _text(sv)
    d = _parse(row["dimensions"])
    if isinstance(d, list) and d:
        out["dimensions_list_length"] = str(len(d))
        if isinstance(d[0], dict):
            for k, sv in d[0].items():
                out[f"dimensions_item1_{k}"] = _text(sv)
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return json.dumps(v[1], sort_keys=True)
    if v.startswith(("{", "[")):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_long_form_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    raw = runs.table(spark, path, "visit_exports")
    expected = {}
    for r in raw.collect():
        key = (r["export_file"], r["export_row"])
        for name, value in _expand(r).items():
            expected.setdefault((key, name), []).append(_norm(value))
    got = {}
    for r in runs.expand_visits_long(spark, path).collect():
        got.setdefault(((r["export_file"], r["export_row"]), r["name"]), []).append(_norm(r["value"]))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in expected.items()}


def test_counts_and_routing(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    raw = runs.table(spark, path, "visit_exports")
    counts = {}
    for r in raw.collect():
        h = _parse(r["hits"])
        counts.setdefault((r["export_file"], r["export_row"]), []).append(len(h) if isinstance(h, list) else None)
    got = {}
    for r in runs.expand_visits(spark, path).collect():
        got.setdefault((r["export_file"], r["export_row"]), []).append(r["hits_count"])
        assert r["outlier"] == ((r["hits_count"] or 0) > 250)
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in counts.items()}


def test_distribution_threshold_edges(spark):
    rows = [(f"f{i}", i, f"v{i}", json.dumps([{"n": str(j)} for j in range(n)])) for i, n in enumerate([250, 251, 1, 0])]
    df = spark.createDataFrame(rows, "export_file string, export_row long, visit_id string, hits string")
    out = X.hits_summary(df).collect()[0]
    assert out["visits"] == 4 and out["outliers"] == 1 and out["max_hits"] == 251 and out["min_hits"] == 0


def test_number_rows_is_gapless(spark, data_dir):
    df = runs.number_rows(spark, os.path.join(data_dir, "sf0.01"))
    rows = df.orderBy("row_number").collect()
    assert [r["row_number"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["export_file"], r["export_row"]) for r in rows]
    assert keys == sorted(keys)


def test_current_visits_pick_latest(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    raw = runs.table(spark, path, "visit_exports").collect()
    best = {}
    for r in raw:
        k = (r["exported_at"], r["export_file"], r["export_row"])
        if r["visit_id"] not in best or k > best[r["visit_id"]][0]:
            best[r["visit_id"]] = (k, r)
    got = {r["visit_id"]: r for r in runs.load_current_visits(spark, path).collect()}
    assert set(got) == set(best)
    for vid, (_, r) in best.items():
        assert (got[vid]["export_file"], got[vid]["export_row"]) == (r["export_file"], r["export_row"])
    assert F is not None
