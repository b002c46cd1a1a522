"""Dashboard tables against a plain Python model of the same visits."""

import ast
import json
import os
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from visitflow.plans import runs


def _parse(cell):
    for read in (json.loads, ast.literal_eval):
        try:
            return read(cell)
        except (ValueError, SyntaxError, TypeError):
            pass
    return None


def _whole(value):
    text = str(value)
    return int(text) if text.lstrip("-").isdigit() and not isinstance(value, bool) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def visits(spark, folder):
    """The latest version of each visit, with its hits: (place, hit) of every object."""
    latest = {}
    for row in runs.table(spark, folder, "visit_exports").collect():
        place = (row["exported_at"], row["export_file"], row["export_row"])
        if row["visit_id"] not in latest or place > latest[row["visit_id"]][0]:
            latest[row["visit_id"]] = (place, row)
    found = []
    for _, row in latest.values():
        hits = _parse(row["hits"])
        found.append((row, [(i, h) for i, h in enumerate(hits, 1) if isinstance(h, dict)] if isinstance(hits, list) else []))
    return found


def test_hit_table(spark, folder, visits):
    expected = {}
    for row, hits in visits:
        for place, hit in hits:
            time = _whole(hit.get("time"))
            moment = None if time is None else datetime.fromtimestamp(row["visit_start_time"], UTC).replace(tzinfo=None) + timedelta(milliseconds=time)
            sale = hit.get("transaction") or {}
            page = hit.get("page") or {}
            expected[row["visit_id"], place] = (moment, hit.get("type"), page.get("pagePath"), sale.get("transactionId"), _whole(sale.get("transactionRevenue")))
    got = runs.build_hit_table(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r["visit_id"], r["hit_index"]): (r["hit_time"], r["type"], r["page_path"], r["transaction_id"], r["transaction_revenue"]) for r in got} == expected


def test_daily_kpis(spark, folder, visits):
    days = defaultdict(Counter)
    for row, hits in visits:
        day = days[datetime.fromtimestamp(row["visit_start_time"], UTC).date()]
        day["visits"] += 1
        for _, hit in hits:
            day[hit.get("type")] += 1
    got = defaultdict(Counter)
    for r in runs.dashboard_daily_kpis(spark, folder).collect():
        got[r["day"]].update({"visits": r["visits"], "PAGE": r["pageviews"], "TRANSACTION": r["transactions"]})
        assert 1 <= r["visitors"] <= r["visits"]
    assert {d: (c["visits"], c["PAGE"], c["TRANSACTION"]) for d, c in got.items()} == {d: (c["visits"], c["PAGE"], c["TRANSACTION"]) for d, c in days.items()}


def test_page_report(spark, folder, visits):
    pages = defaultdict(lambda: [0, set(), 0, 0, []])
    for row, hits in visits:
        views = [h for _, h in hits if h.get("type") == "PAGE"]
        for i, hit in enumerate(views):
            page = pages[(hit.get("page") or {}).get("pagePath")]
            page[0] += 1
            page[1].add(row["visit_id"])
            page[2] += i == 0
            page[3] += i == len(views) - 1
            if i + 1 < len(views):
                times = _whole(hit.get("time")), _whole(views[i + 1].get("time"))
                if None not in times:
                    page[4].append(times[1] - times[0])
    got = {r["page_path"]: tuple(r)[1:] for r in runs.page_report(spark, folder).collect()}
    assert got == {k: (p[0], len(p[1]), p[2], p[3], pytest.approx(sum(p[4]) / len(p[4]) / 1000) if p[4] else None) for k, p in pages.items()}


def test_product_sales(spark, folder, visits):
    products = defaultdict(lambda: [set(), 0, 0, 0])
    for row, hits in visits:
        for _, hit in hits:
            for item in hit.get("product") or []:
                if isinstance(item, dict):
                    found = products[item.get("productSKU")]
                    found[0].add(row["visit_id"])
                    found[1] += item.get("isImpression") is True
                    if hit.get("type") == "TRANSACTION":
                        quantity, price = _whole(item.get("productQuantity")), _whole(item.get("productPrice"))
                        found[2] += quantity or 0
                        found[3] += (quantity or 0) * (price or 0)
    got = {r["sku"]: tuple(r)[1:] for r in runs.product_sales(spark, folder).collect()}
    assert got == {k: (len(p[0]), *p[1:]) for k, p in products.items()}


def test_change_feed_leads_from_each_version_to_the_next(spark, folder):
    versions = defaultdict(dict)
    for row in runs.table(spark, folder, "visit_exports").collect():
        versions[row["visit_id"]][row["exported_at"], row["export_file"], row["export_row"]] = row
    expected = set()
    for visit, places in versions.items():
        rows = [places[p] for p in sorted(places)]
        for number, (old, new) in enumerate(zip(rows, rows[1:], strict=False), 2):
            for name in ("visitor_id", "visit_start_time", "visit_date", "channel"):
                if old[name] != new[name]:
                    expected.add((visit, number, name, old[name] and str(old[name]), new[name] and str(new[name])))
            before, after = (_parse(r["device"]) if isinstance(_parse(r["device"]), dict) else {} for r in (old, new))
            for key in before.keys() | after.keys():
                if before.get(key) != after.get(key):
                    expected.add((visit, number, f"device_{key}"))
    got = [tuple(r) for r in runs.visit_change_feed(spark, folder).collect()]
    assert len(got) == len({r[:3] for r in got})
    plain = {r for r in got if r[2] in ("visitor_id", "visit_start_time", "visit_date", "channel")}
    assert plain | {r[:3] for r in got if r[2].startswith("device_")} == expected


def test_sessions_of_thousands_of_hits(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sessions = {r["session_id"]: _parse(r["hits"]) for r in runs.table(spark, folder, "app_sessions").collect()}
    counts = {k: len(v) for k, v in sessions.items() if isinstance(v, list)}
    width = runs.session_hits_width(spark, folder).first()
    assert (width["visits"], width["max_hits"], width["outliers"]) == (len(counts), max(counts.values()), sum(n > 250 for n in counts.values()))
    names = runs.expand_app_sessions(spark, folder).where("name = 'hits_count'").collect()
    assert {r["session_id"]: (int(r["value"]), r["outlier"]) for r in names} == {k: (n, n > 250) for k, n in counts.items()}
