"""Step one: expand raw visit rows whose cells hold JSON or Python-literal text.

Each function takes a raw visit DataFrame (columns as exported: ``visit_id``, ...,
``hits``, ``export_file``, ``export_row``) and returns a lazily planned DataFrame.
Only the cells a query needs are parsed, and parsing happens after column pruning so
the scan reads just those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.jsoncells import as_list, as_object, json_text, looks_like_json, parse_columns
from visitflow.functions.numbers import is_bigint_text, is_boolean_text, is_number
from visitflow.functions.text import normalize_label
from visitflow.operators import flatten as FL
from visitflow.operators.numbering import number_rows
from visitflow.operators.profile import DEFAULT_THRESHOLD, boxplot_stats, hits_distribution, hits_histogram
from visitflow.operators.routing import list_outliers, outlier_flag, top_outliers
from visitflow.session import configure, stored
from visitflow.sources.sinks import write_reports
from visitflow.sources.wide_csv import write_wide_csv

ROW_KEYS = ["export_file", "export_row"]


def _prepared(df: DataFrame, keep: list[str], cells: tuple[str, ...], as_written: bool = True) -> DataFrame:
    configure(df.sparkSession)
    present = [c for c in cells if c in df.columns]
    narrow = df.select(*dict.fromkeys([*keep, *present]))
    return FL.parse_visit_cells(narrow, present, as_written)


def count_hits(df: DataFrame) -> DataFrame:
    """``export_file, export_row, visit_id, hits_count`` for every raw row."""
    p = _prepared(df, [*ROW_KEYS, "visit_id"], ("hits",), as_written=False)
    return p.select(*ROW_KEYS, "visit_id", FL.hits_count(F.col("hits_v")).alias("hits_count"))


def parse_hits(df: DataFrame) -> DataFrame:
    """One row per hit of every list-valued hits cell, in list order from 1."""
    p = _prepared(df, ROW_KEYS, ("hits",))
    exploded = p.select(*ROW_KEYS, F.posexplode(as_list(F.col("hits_v"))).alias("pos", "h"))
    return exploded.select(
        *ROW_KEYS,
        (F.col("pos") + 1).cast("bigint").alias("hit_index"),
        json_text(F.col("h")).alias("hit"),
        as_object(F.col("h")).isNotNull().alias("is_object"),
    )


def repair_json_cells(df: DataFrame, columns=FL.JSON_COLUMNS) -> DataFrame:
    """One row per non-null JSON cell: its parsed value as JSON text, and whether it parsed."""
    configure(df.sparkSession)
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in columns]
    long = df.select(*ROW_KEYS, F.explode(F.array(*cells)).alias("x")).select(*ROW_KEYS, "x.column", "x.cell")
    parsed = parse_columns(long.where(F.col("cell").isNotNull()), ["cell"], suffix="_v")
    return parsed.select(
        *ROW_KEYS, "column", json_text(F.col("cell_v")).alias("json"), F.col("cell_v").isNotNull().alias("ok")
    )


def _long(df: DataFrame, cells: tuple[str, ...], pairs_of) -> DataFrame:
    p = _prepared(df, ROW_KEYS, cells)
    return FL.explode_pairs(p, ROW_KEYS, pairs_of(p))


def flatten_objects(df: DataFrame, columns=FL.OBJECT_COLUMNS) -> DataFrame:
    """``{column}_{key}`` values of the object cells, one level deep."""
    return _long(df, tuple(columns), lambda p: F.concat(*[FL.object_pairs(F.col(f"{c}_v"), c) for c in columns]))


def flatten_list_head(df: DataFrame, columns=FL.LIST_COLUMNS, index_base: int = 1) -> DataFrame:
    """Length and first-element fields of the list cells."""
    return _long(
        df, tuple(columns), lambda p: F.concat(*[FL.list_head_pairs(F.col(f"{c}_v"), c, index_base) for c in columns])
    )


def flatten_hit_fields(df: DataFrame, index_base: int = 1) -> DataFrame:
    return _long(df, ("hits",), lambda p: FL.hit_field_pairs(F.col("hits_v"), index_base))


def flatten_hit_objects(df: DataFrame, index_base: int = 1) -> DataFrame:
    return _long(df, ("hits",), lambda p: FL.hit_object_pairs(F.col("hits_v"), index_base))


def flatten_hit_lists(df: DataFrame, index_base: int = 1) -> DataFrame:
    return _long(df, ("hits",), lambda p: FL.hit_list_pairs(F.col("hits_v"), index_base))


def expanded(df: DataFrame, index_base: int = 1, keep: list[str] | None = None, cells=FL.JSON_COLUMNS) -> DataFrame:
    """Rows with ``hits_count``, the deduplicated ``pairs`` array, and ``failed``: the cells
    that didn't parse, with their text."""
    keep = keep or ROW_KEYS
    cells = [c for c in cells if c in df.columns]
    p = _prepared(df, keep, tuple(cells))
    count = FL.hits_count(F.col("hits_v")) if "hits" in cells else F.lit(None).cast("bigint")
    bad = [F.when(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}_v`").isNull(), F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("raw"))) for c in cells]
    failed = F.array_compact(F.array(*bad)) if bad else F.array().cast("array<struct<column: string, raw: string>>")
    row = F.struct(count.alias("hits_count"), FL.expanded_pairs(cells, index_base).alias("pairs"), failed.alias("failed"))
    return p.select(*[f"`{c}`" for c in keep], F.inline(F.array(row)))


def expand_visits_long(df: DataFrame, index_base: int = 1) -> DataFrame:
    """Every generated (name, value) of every raw row."""
    e = expanded(df, index_base)
    return FL.explode_pairs(e, ROW_KEYS, F.col("pairs"))


def expand_visits(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, index_base: int = 1) -> DataFrame:
    """Per raw row: its hit count, outlier flag and number of generated names."""
    e = expanded(df, index_base, keep=[*ROW_KEYS, "visit_id"])
    return e.select(
        *ROW_KEYS,
        "visit_id",
        "hits_count",
        outlier_flag("hits_count", threshold).alias("outlier"),
        F.size("pairs").cast("bigint").alias("generated"),
    )


def discover_columns(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, index_base: int = 1) -> DataFrame:
    """Every generated name with how many normal and outlier rows carry it."""
    e = expanded(df, index_base)
    flagged = e.select(outlier_flag("hits_count", threshold).alias("outlier"), F.explode("pairs.name").alias("name"))
    return flagged.groupBy("name").agg(
        F.count_if(~F.col("outlier")).cast("bigint").alias("normal_rows"),
        F.count_if(F.col("outlier")).cast("bigint").alias("outlier_rows"),
    )


def max_hits(df: DataFrame) -> DataFrame:
    """Largest hit count (0 when none) and how many rows have a count."""
    c = count_hits(df)
    return c.agg(
        F.coalesce(F.max("hits_count"), F.lit(0)).cast("bigint").alias("max_hits"),
        F.count("hits_count").cast("bigint").alias("counted"),
    )


def hits_summary(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, approx: bool = False) -> DataFrame:
    return hits_distribution(count_hits(df), "hits_count", threshold, approx=approx)


def hits_summary_by_channel(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    configure(df.sparkSession)
    narrow = df.select(*ROW_KEYS, "channel", "hits")
    p = FL.parse_visit_cells(narrow, ["hits"], as_written=False)
    counted = p.select(normalize_label(F.col("channel")).alias("channel"), FL.hits_count(F.col("hits_v")).alias("hits_count"))
    return hits_distribution(counted, "hits_count", threshold, by=["channel"])


def hits_summary_per_file(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return hits_distribution(count_hits(df), "hits_count", threshold, by=["export_file"])


def hits_boxplot(df: DataFrame) -> DataFrame:
    return boxplot_stats(count_hits(df), "hits_count")


def hits_count_histogram(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return hits_histogram(count_hits(df), "hits_count", threshold)


def list_hit_outliers(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    ranked = list_outliers(count_hits(df), "hits_count", threshold, tie_cols=ROW_KEYS)
    return ranked.select("rank", *ROW_KEYS, "visit_id", "hits_count")


def top_hit_outliers(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, k: int = 10) -> DataFrame:
    counts = stored(count_hits(df).where(F.col("hits_count") > threshold), "outliers")
    return top_outliers(counts, "hits_count", threshold, ROW_KEYS, k).select("rank", *ROW_KEYS, "visit_id", "hits_count", "remaining")


def expand_summary(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, index_base: int = 1) -> DataFrame:
    """Rows processed and routed, maximum hits, and copied / generated column counts."""
    copied = len([c for c in df.columns if c not in FL.JSON_COLUMNS])
    return summary_of(stored(expanded(df, index_base).select("hits_count", "pairs.name"), "expanded"), copied, threshold)


def summary_of(rows: DataFrame, copied: int, threshold: int) -> DataFrame:
    """The run summary of rows with ``hits_count`` and ``name``, the generated names of each."""
    flag = outlier_flag("hits_count", threshold)
    counts = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_processed"),
        F.count_if(~flag).cast("bigint").alias("normal_rows"),
        F.count_if(flag).cast("bigint").alias("outlier_rows"),
        F.coalesce(F.max("hits_count"), F.lit(0)).cast("bigint").alias("max_hits"),
    ).first()
    generated = rows.select(F.explode("name").alias("name")).distinct().count()
    schema = (
        "rows_processed bigint, normal_rows bigint, outlier_rows bigint, max_hits bigint, "
        "copied_columns bigint, generated_columns bigint, total_columns bigint"
    )
    return rows.sparkSession.createDataFrame([(*counts, copied, generated, copied + generated)], schema)


def error_summary(df: DataFrame, columns=FL.JSON_COLUMNS) -> DataFrame:
    """One row per raw row with a cell that failed to parse: how many failed, and the
    last failing column in ``columns`` order."""
    p = _prepared(df, [*ROW_KEYS, "visit_id"], tuple(columns), as_written=False)
    failed = [F.when(F.col(c).isNotNull() & F.col(f"{c}_v").isNull(), F.lit(c)) for c in columns]
    fails = p.select(*ROW_KEYS, "visit_id", F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("f"))
    return fails.where(F.size("f") > 0).select(
        *ROW_KEYS, "visit_id", F.size("f").cast("bigint").alias("failed_cells"), F.try_element_at("f", F.lit(-1)).alias("last_column")
    )


def detect_json_columns(df: DataFrame) -> DataFrame:
    """Per string column: non-null cells, cells shaped like an object or list (not
    parsed), and whether such cells are more than half of the non-null ones."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"n_{c}"), F.count_if(looks_like_json(F.col(c))).alias(f"j_{c}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("non_null"), F.col(f"j_{c}").alias("json_cells")) for c in cols]))
    long = wide.select(rows.alias("x")).select("x.*")
    return long.select(
        "column",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("json_cells").cast("bigint").alias("json_cells"),
        ((F.col("non_null") > 0) & (F.col("json_cells") * 2 > F.col("non_null"))).alias("is_json"),
    )


def infer_column_types(long: DataFrame) -> DataFrame:
    """One type per generated name over all its non-null values: bigint, double,
    boolean or string (identifiers with leading zeros stay string)."""
    v = F.col("value")
    present = v.isNotNull()
    stats = long.groupBy("name").agg(
        F.count(v).cast("bigint").alias("non_null"),
        F.bool_and(F.when(present, is_bigint_text(v))).alias("ints"),
        F.bool_and(F.when(present, is_number(v))).alias("nums"),
        F.bool_and(F.when(present, is_boolean_text(v))).alias("bools"),
    )
    kind = (
        F.when(F.col("non_null") == 0, "string")
        .when(F.col("ints"), "bigint")
        .when(F.col("nums"), "double")
        .when(F.col("bools"), "boolean")
        .otherwise("string")
    )
    return stats.select("name", kind.alias("type"), "non_null")


def dedupe_deliveries(df: DataFrame) -> DataFrame:
    """Positions (file, row) that occur more than once, with their copy count and
    whether all copies are equal in every column (nulls equal, NaN equal)."""
    everything = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (
        df.groupBy(*ROW_KEYS)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct(everything).alias("__variants"),
            F.first("visit_id").alias("visit_id"),
        )
        .where(F.col("copies") > 1)
        .select(*ROW_KEYS, "visit_id", "copies", (F.col("__variants") == 1).alias("identical"))
    )


def numbered_rows(df: DataFrame) -> DataFrame:
    """``row_number`` 1..n in (export_file, export_row) order, independent of splits."""
    return number_rows(df.select(*ROW_KEYS, "visit_id")).select("row_number", *ROW_KEYS, "visit_id")


def json_columns(df: DataFrame) -> list[str]:
    """The columns that hold JSON cells by :func:`detect_json_columns`, known ones first."""
    found = {r["column"] for r in detect_json_columns(df).where("is_json").collect()}
    return [c for c in FL.JSON_COLUMNS if c in found] + [c for c in df.columns if c in found and c not in FL.JSON_COLUMNS]


def copied_pairs(row: str, columns: list[str]) -> Column:
    """The given fields of a struct column as pairs of name and text."""
    return F.array(*[F.struct(F.lit(c).alias("name"), F.col(row)[c].cast("string").alias("value")) for c in columns])


def run_expansion(
    df: DataFrame, out_dir: str, threshold: int = DEFAULT_THRESHOLD, index_base: int = 1, keys: tuple[str, ...] = (*ROW_KEYS, "visit_id"),
    compression: str = "none",
) -> DataFrame:
    """Expand raw visits and write every output under ``out_dir``; returns the per-row routing table.

    ``normal/`` and ``outliers/`` are wide CSV tables: the copied columns, then one column for
    every name generated among their own rows. ``errors/`` holds cells that didn't parse, with
    their text; ``reports/`` the hit distribution, its box plot, the top outliers and the run
    summary. Cells are parsed once. Outputs are overwritten, so a rerun replaces them whole.
    ``keys`` are the columns that identify a row in errors, reports and the routing table.
    ``compression`` (such as ``gzip``) is that of the wide tables.
    """
    return _run_expansion(df, out_dir, threshold, index_base, keys, compression).select(*keys, "hits_count", "outlier", "generated")


def run_expansion_cells(df: DataFrame, out_dir: str, key: str, threshold: int = DEFAULT_THRESHOLD, index_base: int = 1) -> DataFrame:
    """As :func:`run_expansion`, but returns the filled cells of both wide tables: key, outlier, name, value."""
    rows = _run_expansion(df, out_dir, threshold, index_base, (key,))
    return rows.select(key, "outlier", F.inline("pairs")).where((F.col("value") != "") & (F.col("name") != key))


def _run_expansion(df: DataFrame, out_dir: str, threshold: int, index_base: int, keys: tuple[str, ...], compression: str = "none") -> DataFrame:
    cells = json_columns(df)
    copied = [c for c in df.columns if c not in cells]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in copied]).alias("copied_row"), *[F.col(f"`{c}`") for c in cells])
    rows = stored(expanded(packed, index_base, ["copied_row"], cells), "expanded")
    # Generated names are distinct already; only a copied column may clash with one of them.
    kept = F.filter(copied_pairs("copied_row", copied), lambda p: ~F.array_contains("pairs.name", p["name"]))
    named = [F.col("copied_row")[c].alias(c) for c in keys]
    routed = rows.select(
        *named, "hits_count", outlier_flag("hits_count", threshold).alias("outlier"),
        F.size("pairs").cast("bigint").alias("generated"), F.concat(kept, F.col("pairs")).alias("pairs"),
    )
    for name, chosen in (("normal", "NOT outlier"), ("outliers", "outlier")):
        write_wide_csv(routed.where(chosen).select("pairs"), os.path.join(out_dir, name), copied, compression)
    rows.select(*named, F.inline("failed")).write.mode("overwrite").parquet(os.path.join(out_dir, "errors"))
    write_reports(
        {
            "hits_distribution": hits_distribution(routed, "hits_count", threshold),
            "hits_boxplot": boxplot_stats(routed, "hits_count"),
            "top_outliers": top_outliers(routed.drop("pairs"), "hits_count", threshold, list(keys)),
            "summary": summary_of(rows.select("hits_count", F.col("pairs.name").alias("name")), len(copied), threshold),
        },
        os.path.join(out_dir, "reports"),
    )
    return routed


def outlier_width(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, index_base: int = 1) -> DataFrame:
    """The hits summary, and how many columns the hits of all outliers generate (``outlier_columns``)."""
    configure(df.sparkSession)
    parsed = FL.parse_visit_cells(df.select("hits"), ["hits"], as_written=False)
    counted = parsed.select("hits_v", FL.hits_count(F.col("hits_v")).alias("hits_count"))
    names = counted.where(F.col("hits_count") > threshold).select(F.explode(FL.hit_pairs(F.col("hits_v"), index_base)["name"]).alias("name"))
    summary = hits_distribution(counted, "hits_count", threshold)
    return summary.withColumn("outlier_columns", F.coalesce(names.agg(F.count_distinct("name")).scalar(), F.lit(0)))
