"""A data model for dashboards: one narrow fact row per visit, and small tables of devices, places and sources.

Each of those tables holds every distinct combination of its values once, under a key that it keeps for
good. A load only adds combinations that are new. The fact table is replaced as a whole. A load that
fails half-way may leave combinations without visits, and the next one uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from visitflow.functions.jsoncells import as_object, value_text
from visitflow.functions.text import clean_text, normalize_label
from visitflow.operators.flatten import hits_count, parse_visit_cells
from visitflow.operators.numbering import numbered
from visitflow.operators.profile import DEFAULT_THRESHOLD
from visitflow.operators.routing import outlier_flag
from visitflow.plans.dashboards import current_visits, replace_table, utc_day
from visitflow.session import stored

#: Per table: the cell that it is taken from, and its columns with their names in the cell.
DIMENSIONS = {
    "device": ("device", {"browser": "browser", "operating_system": "operatingSystem", "device_category": "deviceCategory"}),
    "place": ("geo", {"continent": "continent", "country": "country", "city": "city"}),
    "source": ("traffic_src", {"source": "source", "medium": "medium", "campaign": "campaign"}),
}


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Rows agree in all columns, nulls included."""
    condition = F.lit(True)
    for name in columns:
        condition &= left[name].eqNullSafe(right[name])
    return condition


def read_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of combinations with their keys; empty before the first load."""
    schema = f"{name}_key long, " + ", ".join(f"{c} string" for c in DIMENSIONS[name][1])
    try:
        return spark.read.schema(schema).parquet(os.path.join(folder, name))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def extend_dimension(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Give each combination in ``rows`` that the table lacks the next free key; returns the whole table."""
    spark, columns = rows.sparkSession, list(DIMENSIONS[name][1])
    known = read_dimension(spark, folder, name)
    last = known.agg(F.coalesce(F.max(f"{name}_key"), F.lit(0))).first()[0]
    found = rows.select(columns).distinct()
    new = numbered(found.join(known, _same(found, known, columns), "left_anti"), columns, "place_in_load")
    new.select((F.col("place_in_load") + last).alias(f"{name}_key"), *columns).write.mode("append").parquet(os.path.join(folder, name))
    return read_dimension(spark, folder, name)


def load_model(df: DataFrame, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Write the fact table and its three dimensions from all exports; returns the facts with their dimensions.

    ``outlier`` marks visits with more than ``threshold`` hits. Absent values and unreadable cells are null.
    """
    cells = [cell for cell, _ in DIMENSIONS.values()]
    current = current_visits(df, ["visitor_id", "visit_start_time", "channel", "revenue", *cells, "hits"])
    parsed = parse_visit_cells(current, [*cells, "hits"])
    values = [
        clean_text(value_text(as_object(F.col(f"{cell}_v"))[key])).alias(column)
        for cell, columns in DIMENSIONS.values() for column, key in columns.items()
    ]
    visits = stored(parsed.select(
        "visit_id", "visitor_id", utc_day(F.col("visit_start_time")).alias("day"), normalize_label(F.col("channel")).alias("channel"),
        hits_count(F.col("hits_v")).alias("hits_count"), F.nanvl("revenue", F.lit(None).cast("double")).alias("revenue"), *values,
    ).withColumn("outlier", outlier_flag("hits_count", threshold)), "model-visits")
    tables, keyed = {}, visits
    for name, (_, columns) in DIMENSIONS.items():
        tables[name] = extend_dimension(visits, folder, name)
        keyed = keyed.join(tables[name], _same(keyed, tables[name], list(columns))).drop(*[tables[name][c] for c in columns])
    facts = keyed.select("visit_id", "visitor_id", "day", "channel", "hits_count", "outlier", "revenue", *[f"{name}_key" for name in DIMENSIONS])
    model = replace_table(facts, os.path.join(folder, "visits"))
    for name in DIMENSIONS:
        model = model.join(tables[name], f"{name}_key")
    return model.select(*facts.columns[:7], *[c for name, (_, columns) in DIMENSIONS.items() for c in (f"{name}_key", *columns)])
