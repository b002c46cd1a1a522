"""One visit table over web exports, damaged legacy exports and app sessions.

``system`` tells where a visit comes from; equal identifiers in two systems are different visits.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.dates import parse_mixed_date
from visitflow.functions.jsoncells import as_list, as_object, value_text
from visitflow.functions.text import clean_text, normalize_label, strip_text
from visitflow.operators.flatten import parse_visit_cells
from visitflow.plans.dashboards import current_visits, replace_table, utc_day
from visitflow.sources.exports import read_tolerant_into


def _with_hits(df: DataFrame, system: str, key: str, seconds: str, channel: Column, place: str, view: str) -> DataFrame:
    """Visits whose page views are the hits of type ``view``; unknown where the hits can't be read."""
    parsed = parse_visit_cells(df, [place, "hits"], as_written=False)
    views = F.filter(as_list(F.col("hits_v")), lambda hit: value_text(as_object(hit)["type"]) == view)
    return parsed.select(
        F.lit(system).alias("system"), F.col(key).cast("string").alias("visit_id"), utc_day(F.col(seconds)).alias("day"), channel.alias("channel"),
        clean_text(value_text(as_object(F.col(f"{place}_v"))["country"])).alias("country"),
        F.when(views.isNotNull(), F.size(views)).cast("bigint").alias("pageviews"),
    )


def web_visits(exports: DataFrame) -> DataFrame:
    """The current version of every visit of the web exports."""
    current = current_visits(exports, ["visit_start_time", "channel", "geo", "hits"])
    return _with_hits(current, "web", "visit_id", "visit_start_time", normalize_label(F.col("channel")), "geo", "PAGE")


def app_visits(sessions: DataFrame) -> DataFrame:
    """Every app session; apps have no channel."""
    return _with_hits(sessions, "app", "session_id", "started_at", F.lit(None).cast("string"), "place", "SCREEN")


def legacy_visits(records: DataFrame) -> DataFrame:
    """Records of the legacy exports, without header lines that were repeated among them."""
    views = strip_text(F.col("pageviews"))
    return records.where("visit_id IS DISTINCT FROM 'visit_id'").select(
        F.lit("legacy").alias("system"), "visit_id", F.substring(parse_mixed_date(F.col("fecha_visita")), 1, 10).try_cast("date").alias("day"),
        normalize_label(F.col("channel")).alias("channel"), clean_text(F.col("country")).alias("country"),
        F.when(views.rlike("^[0-9]+$"), views.try_cast("bigint")).alias("pageviews"),
    )


def combine_visits(exports: DataFrame, lines: DataFrame, sessions: DataFrame, folder: str) -> DataFrame:
    """Write all visits to ``folder``/visits in place of what it held, and legacy records that can't be read to ``folder``/rejects."""
    records = read_tolerant_into(lines, os.path.join(folder, "rejects"))
    visits = web_visits(exports).unionByName(legacy_visits(records)).unionByName(app_visits(sessions))
    return replace_table(visits, os.path.join(folder, "visits"))
