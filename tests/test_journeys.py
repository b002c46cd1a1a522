"""Returning visitors, funnels, credited sales, unusual values and the data model, against plain Python models."""

import ast
import json
import math
import os
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitflow.plans import combined, journeys, runs, star
from visitflow.sources.exports import read_tolerant


def _parse(cell):
    for read in (json.loads, ast.literal_eval):
        try:
            return read(cell)
        except (ValueError, SyntaxError, TypeError):
            pass
    return None


def _clean(text):
    return None if text is None else " ".join(text.split())


def _label(text):
    return None if text is None else _clean(text).lower()


def _day(seconds):
    return datetime.fromtimestamp(seconds, UTC).date()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def visits(spark, folder):
    """The latest version of each visit."""
    latest = {}
    for row in runs.table(spark, folder, "visit_exports").collect():
        place = (row["exported_at"], row["export_file"], row["export_row"])
        if row["visit_id"] not in latest or place > latest[row["visit_id"]][0]:
            latest[row["visit_id"]] = (place, row)
    return [row for _, row in latest.values()]


def test_retention(spark, folder, visits):
    weeks = defaultdict(set)
    for row in visits:
        day = _day(row["visit_start_time"])
        weeks[row["visitor_id"]].add(day - timedelta(days=day.weekday()))
    expected = Counter((min(found), (week - min(found)).days // 7) for found in weeks.values() for week in found)
    got = runs.visitor_retention(spark, folder).collect()
    assert {(r["first_week"], r["weeks_later"]): r["visitors"] for r in got} == expected
    assert all(r["share"] == r["visitors"] / expected[r["first_week"], 0] for r in got)


def _credits(rows):
    """Credited visit and channel of each sale; rows are (visit_id, visitor_id, seconds, channel, revenue)."""
    found, brought = {}, {}
    for visit, visitor, _, channel, revenue in sorted(rows, key=lambda r: (r[2], r[0])):
        if _label(channel) not in (None, "", "direct"):
            brought[visitor] = (visit, _label(channel))
        if revenue is not None and revenue > 0:
            found[visit] = brought.get(visitor, (visit, _label(channel)))
    return found


def test_credited_sales(spark, folder, visits):
    expected = _credits([(r["visit_id"], r["visitor_id"], r["visit_start_time"], r["channel"], r["revenue"]) for r in visits])
    got = runs.credit_sales_to_channels(spark, folder).collect()
    assert len(got) == len(expected)
    assert {r["visit_id"]: (r["credited_visit_id"], r["credited_channel"]) for r in got} == expected


def test_credit_reaches_back_over_days_and_ties(spark):
    # Made-up visits of two visitors: many on few days, some at the same second.
    rng = np.random.default_rng(5)
    channels = [None, "", " Direct ", "direct", "Social", "Display"]
    rows = [
        (f"v{i}", f"p{i % 7 == 0}", int(rng.integers(0, 9)) * 43_200, channels[int(c)], float(rng.choice([0, 5, math.nan])))
        for i, c in enumerate(rng.choice(6, 300, p=[0.3, 0.2, 0.2, 0.28, 0.01, 0.01]))
    ]
    table = spark.createDataFrame(rows, "visit_id string, visitor_id string, visit_start_time long, channel string, revenue double").withColumns(
        {"exported_at": F.lit(0), "export_file": F.lit("f"), "export_row": F.lit(1)}
    )
    got = {r["visit_id"]: (r["credited_visit_id"], r["credited_channel"]) for r in journeys.credit_sales(table).collect()}
    assert got == _credits(rows)
    assert any(visit != credited for visit, (credited, _) in got.items())


def test_funnel(spark, folder, visits):
    expected = defaultdict(lambda: [0] * 5)
    for row in visits:
        hits, step = _parse(row["hits"]), 0
        for hit in hits if isinstance(hits, list) else []:
            action = hit.get("eCommerceAction") if isinstance(hit, dict) else None
            if isinstance(action, dict) and step < 4 and str(action.get("action_type")) == "2356"[step]:
                step += 1
        for reached in range(step + 1):
            expected[_label(row["channel"])][reached] += 1
    assert {r["channel"]: list(r)[1:] for r in runs.shopping_funnel(spark, folder).collect()} == expected


def test_funnel_needs_the_steps_in_order(spark):
    # Made-up lists of actions, as text and as numbers.
    lists = [[2, 3, 5, 6], ["2", "9", "3", "2", "5", "6"], [6, 5, 3, 2], [2, 3, 6], [3, 5, 6], []]
    rows = [(str(i), json.dumps([{"eCommerceAction": {"action_type": a}} for a in actions] + [None, {}, 7])) for i, actions in enumerate(lists)]
    table = spark.createDataFrame([*rows, ("none", None)], "visit_id string, hits string").withColumns(
        {"exported_at": F.lit(0), "export_file": F.lit("f"), "export_row": F.lit(1), "channel": F.lit(None).cast("string")}
    )
    assert [tuple(r) for r in journeys.shopping_funnel(table).collect()] == [(None, 7, 4, 3, 2, 2)]


def test_unusual_values(spark, folder):
    groups = defaultdict(list)
    for row in runs.table(spark, folder, "flat_visits").collect():
        for name in runs.MEASURES:
            if row[name] is not None and not math.isnan(row[name]):
                groups[_label(row["channel"]), name].append((row["visit_id"], float(row[name])))
    expected = Counter()
    for (channel, name), values in groups.items():
        low, high = np.percentile([v for _, v in values], [25, 75])
        expected.update((visit, channel, name, v) for visit, v in values if v < low - 3 * (high - low) or v > high + 3 * (high - low))
    got = runs.flag_unusual_visits(spark, folder).collect()
    assert Counter(tuple(r)[:4] for r in got) == expected
    assert all(r["value"] < r["lower"] or r["value"] > r["upper"] for r in got)


def test_model(spark, folder, visits, tmp_path):
    exports = runs.table(spark, folder, "visit_exports")
    half = star.load_model(exports.where("export_row % 2 = 0"), str(tmp_path)).collect()
    got = star.load_model(exports, str(tmp_path)).collect()
    again = star.load_model(exports, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    expected = {}
    for row in visits:
        hits = _parse(row["hits"])
        count = len(hits) if isinstance(hits, list) else None
        values = []
        for cell, columns in star.DIMENSIONS.values():
            found = _parse(row[cell])
            values += [_clean(found.get(key)) if isinstance(found, dict) else None for key in columns.values()]
        expected[row["visit_id"]] = (_day(row["visit_start_time"]), _label(row["channel"]), count, (count or 0) > 250, *values)
    columns = ["day", "channel", "hits_count", "outlier", *[c for _, names in star.DIMENSIONS.values() for c in names]]
    assert len(got) == len(expected)
    assert {r["visit_id"]: tuple(r[c] for c in columns) for r in got} == expected
    for name, (_, names) in star.DIMENSIONS.items():
        keys = {tuple(r[c] for c in names): r[f"{name}_key"] for r in got}
        assert len(set(keys.values())) == len(keys) == len({r[f"{name}_key"] for r in got})
        assert all(keys.get(tuple(r[c] for c in names), r[f"{name}_key"]) == r[f"{name}_key"] for r in half)
        table = star.read_dimension(spark, str(tmp_path), name)
        assert table.count() == table.select(*names).distinct().count() == table.select(f"{name}_key").distinct().count()


def _date(text):
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def _seen(visits, system, key, seconds, channel, place, view):
    """Expected rows of visits that carry their hits."""
    for row in visits:
        hits, where = _parse(row["hits"]), _parse(row[place])
        count = sum(isinstance(h, dict) and h.get("type") == view for h in hits) if isinstance(hits, list) else None
        country = _clean(where.get("country")) if isinstance(where, dict) else None
        yield system, str(row[key]), None if row[seconds] is None else _day(row[seconds]), _label(row[channel]) if channel else None, country, count


def test_combined_sources(spark, folder, visits, tmp_path):
    exports, lines, sessions = (runs.table(spark, folder, name) for name in ("visit_exports", "export_lines", "app_sessions"))
    combined.combine_visits(exports, lines, sessions, str(tmp_path))
    got = Counter(tuple(r) for r in combined.combine_visits(exports, lines, sessions, str(tmp_path)).collect())
    expected = Counter(_seen(visits, "web", "visit_id", "visit_start_time", "channel", "geo", "PAGE"))
    expected.update(_seen(sessions.collect(), "app", "session_id", "started_at", None, "place", "SCREEN"))
    kept, rejects = read_tolerant(lines)
    legacy = [r for r in kept.collect() if r["visit_id"] != "visit_id"]
    assert Counter(r for r in got.elements() if r[0] != "legacy") == expected
    found = [r for r in got.elements() if r[0] == "legacy"]
    views = [(r["visit_id"], _label(r["channel"]), int(p) if (p := (r["pageviews"] or "").strip()).isascii() and p.isdigit() else None) for r in legacy]
    assert Counter((r[1], r[3], r[5]) for r in found) == Counter(views)
    iso = {(r["visit_id"], _date(r["fecha_visita"][:10])) for r in legacy if r["fecha_visita"] and r["fecha_visita"][:5] in ("2026-", "2025-")}
    assert iso and iso <= {(r[1], r[2]) for r in found}
    written = spark.read.parquet(str(tmp_path / "rejects"))
    assert written.count() == rejects.count() and {"file_name", "record", "raw", "reason"} <= set(written.columns)
