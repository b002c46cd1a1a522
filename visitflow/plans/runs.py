"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and a folder holding ``{table}.parquet`` datasets
(``visit_exports``, ``flat_visits``, ``export_lines``, ``export_manifest`` and the shared
``events``, ``orders``, ``lineitem``, ``part``, ``documents``) and returns the job's
result DataFrame over the whole of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.plans import combined, current_visits, dashboards, journeys, star
from visitflow.plans import expansion as X
from visitflow.session import configure, scratch_dir


# Numeric columns of flat_visits in which outliers are looked for.
MEASURES = ["update_count", "revenue", "session_seconds", "hits_count"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return table(spark, tables_dir, "visit_exports")


# Step one over visit_exports -------------------------------------------------------


def count_hits(spark, tables_dir):
    return X.count_hits(_visits(spark, tables_dir))


def parse_hits(spark, tables_dir):
    return X.parse_hits(_visits(spark, tables_dir))


def repair_json_cells(spark, tables_dir):
    return X.repair_json_cells(_visits(spark, tables_dir))


def flatten_objects(spark, tables_dir):
    return X.flatten_objects(_visits(spark, tables_dir))


def flatten_list_head(spark, tables_dir):
    return X.flatten_list_head(_visits(spark, tables_dir))


def flatten_hit_fields(spark, tables_dir):
    return X.flatten_hit_fields(_visits(spark, tables_dir))


def flatten_hit_objects(spark, tables_dir):
    return X.flatten_hit_objects(_visits(spark, tables_dir))


def flatten_hit_lists(spark, tables_dir):
    return X.flatten_hit_lists(_visits(spark, tables_dir))


def expand_visits_long(spark, tables_dir):
    return X.expand_visits_long(_visits(spark, tables_dir))


def discover_expanded_columns(spark, tables_dir):
    return X.discover_columns(_visits(spark, tables_dir))


def expand_visits(spark, tables_dir):
    return X.run_expansion(_visits(spark, tables_dir), scratch_dir(spark, "expand-visits"), compression="gzip")


def max_hits(spark, tables_dir):
    return X.max_hits(_visits(spark, tables_dir))


def hits_distribution(spark, tables_dir):
    return X.hits_summary(_visits(spark, tables_dir))


def approx_hits_distribution(spark, tables_dir):
    return X.hits_summary(_visits(spark, tables_dir), approx=True)


def hits_boxplot_stats(spark, tables_dir):
    return X.hits_boxplot(_visits(spark, tables_dir))


def hits_count_histogram(spark, tables_dir):
    return X.hits_count_histogram(_visits(spark, tables_dir))


def hits_distribution_by_channel(spark, tables_dir):
    return X.hits_summary_by_channel(_visits(spark, tables_dir))


def hits_distribution_per_file(spark, tables_dir):
    return X.hits_summary_per_file(_visits(spark, tables_dir))


def list_hit_outliers(spark, tables_dir):
    return X.list_hit_outliers(_visits(spark, tables_dir))


def top_hit_outliers(spark, tables_dir):
    return X.top_hit_outliers(_visits(spark, tables_dir))


def expand_summary(spark, tables_dir):
    return X.expand_summary(_visits(spark, tables_dir))


def error_summary(spark, tables_dir):
    return X.error_summary(_visits(spark, tables_dir))


def detect_json_columns(spark, tables_dir):
    return X.detect_json_columns(_visits(spark, tables_dir))


def infer_column_types(spark, tables_dir):
    return X.infer_column_types(X.expand_visits_long(_visits(spark, tables_dir)))


def dedupe_deliveries(spark, tables_dir):
    return X.dedupe_deliveries(_visits(spark, tables_dir))


def load_current_visits(spark, tables_dir):
    """Load all exports into a new table of current visits."""
    return current_visits.load_current_visits(_visits(spark, tables_dir), scratch_dir(spark, "current-visits"))


def number_rows(spark, tables_dir):
    return X.numbered_rows(_visits(spark, tables_dir))


def parse_mixed_dates(spark, tables_dir):
    from visitflow.functions.dates import clean_date, date_ok

    v = _visits(spark, tables_dir)
    d = F.col("visit_date")
    return v.select("export_file", "export_row", "visit_date", clean_date(d).alias("visit_date_clean"), date_ok(d).alias("ok"))


# Step two over flat_visits --------------------------------------------------------

FLAT_NUMERIC_TEXT = ["pageviews_text"]


def _flat(spark, tables_dir):
    return table(spark, tables_dir, "flat_visits")


def _cleaned(spark, tables_dir):
    from visitflow.plans.cleaning import clean_table

    return clean_table(_flat(spark, tables_dir), FLAT_NUMERIC_TEXT)


def select_by_role(spark, tables_dir):
    from visitflow.operators.clean import column_roles

    return column_roles(_flat(spark, tables_dir))


def clean_text_whitespace(spark, tables_dir):
    from visitflow.operators.clean import clean_text_columns
    from visitflow.operators.profile import text_columns

    df = _flat(spark, tables_dir)
    cols = text_columns(df)
    return clean_text_columns(df.select(*cols), cols)


def count_invalid_numbers(spark, tables_dir):
    from visitflow.operators.clean import count_invalid_numbers as count

    return count(_flat(spark, tables_dir), FLAT_NUMERIC_TEXT)


def iqr_outlier_counts(spark, tables_dir):
    from visitflow.operators.clean import iqr_outliers

    return iqr_outliers(_flat(spark, tables_dir), MEASURES)


def flag_unusual_visits(spark, tables_dir):
    """Values far outside what is normal for their own channel."""
    from visitflow.functions.text import normalize_label
    from visitflow.operators.clean import unusual_values

    visits = _flat(spark, tables_dir).withColumn("channel", normalize_label(F.col("channel")))
    return unusual_values(visits, MEASURES, "channel", ["visit_id"])


def normalize_categories(spark, tables_dir):
    from visitflow.operators.clean import MAX_CATEGORY_VALUES, clean_text_columns, exact_distinct_counts, is_date_name
    from visitflow.operators.profile import text_columns

    df = _flat(spark, tables_dir)
    cols = [c for c in text_columns(df) if not is_date_name(c)]
    cleaned = clean_text_columns(df.select(*cols), cols)
    before = exact_distinct_counts(cleaned, cols)
    lowered = cleaned.select(*[F.lower(F.col(c)).alias(c) for c in cols])
    after = exact_distinct_counts(lowered, cols).withColumnRenamed("distinct_values", "lowered_values")
    normalized = F.col("distinct_values") < MAX_CATEGORY_VALUES
    return before.join(after, "column").select(
        "column",
        "distinct_values",
        normalized.alias("normalized"),
        F.when(normalized, F.col("lowered_values")).otherwise(F.col("distinct_values")).alias("distinct_after"),
    )


def clean_flat_visits(spark, tables_dir):
    from visitflow.plans.cleaning import run_cleaning

    return run_cleaning(_flat(spark, tables_dir), scratch_dir(spark, "clean-flat"), FLAT_NUMERIC_TEXT)


def profile_numeric_columns(spark, tables_dir):
    return _cleaned(spark, tables_dir).numeric_profile


def approx_numeric_profile(spark, tables_dir):
    from visitflow.operators.profile import profile_numeric

    clean = _cleaned(spark, tables_dir).clean
    return profile_numeric(clean, ["update_count", "revenue", "session_seconds", "hits_count", "is_mobile"], approx=True)


def profile_text_columns(spark, tables_dir):
    return _cleaned(spark, tables_dir).text_profile


def top_values(spark, tables_dir):
    return _cleaned(spark, tables_dir).top_values


def cleaning_change_ledger(spark, tables_dir):
    return _cleaned(spark, tables_dir).ledger


def approx_category_cardinality(spark, tables_dir):
    from visitflow.operators.clean import MAX_CATEGORY_VALUES, clean_text_columns, distinct_counts
    from visitflow.operators.profile import text_columns

    df = _flat(spark, tables_dir)
    cols = text_columns(df)
    counts = distinct_counts(clean_text_columns(df.select(*cols), cols), cols, rsd=0.02)
    return counts.select("column", "approx_distinct", (F.col("approx_distinct") < MAX_CATEGORY_VALUES).alias("likely_category"))


def split_hit_outliers(spark, tables_dir):
    from visitflow.operators.routing import write_split

    return write_split(_flat(spark, tables_dir), scratch_dir(spark, "split")).select("visit_id", "hits_count", "outlier")


# Checks on the shared tables ------------------------------------------------------


def clean_document_text(spark, tables_dir):
    from visitflow.functions.text import clean_text

    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", clean_text(F.col("text")).alias("text"))


def profile_lineitem_numeric(spark, tables_dir):
    from visitflow.operators.profile import numeric_columns, profile_numeric

    li = table(spark, tables_dir, "lineitem")
    return profile_numeric(li, numeric_columns(li))


def normalize_part_types(spark, tables_dir):
    from visitflow.plans.cleaning import apply_cleaning, plan_cleaning

    part = table(spark, tables_dir, "part").select("p_partkey", "p_name", "p_brand", "p_type")
    plan = plan_cleaning(part)
    return apply_cleaning(part, plan)


def iqr_outliers_events_value(spark, tables_dir):
    from visitflow.operators.clean import iqr_outliers

    return iqr_outliers(table(spark, tables_dir, "events"), ["value"])


def top_values_documents(spark, tables_dir):
    from visitflow.operators.profile import top_values as top

    return top(table(spark, tables_dir, "documents"), ["lang", "source"])


# Damaged flat exports over export_lines --------------------------------------------


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "export_lines")


def count_file_lines(spark, tables_dir):
    from visitflow.sources.exports import count_lines

    return count_lines(_lines(spark, tables_dir))


def detect_file_encoding(spark, tables_dir):
    from visitflow.sources.exports import file_encodings

    return file_encodings(_lines(spark, tables_dir))


def read_export_salvage(spark, tables_dir):
    from visitflow.sources.exports import read_salvage

    return read_salvage(_lines(spark, tables_dir))


def quarantine_bad_lines(spark, tables_dir):
    from visitflow.sources.exports import quarantine_lines

    return quarantine_lines(_lines(spark, tables_dir))


def conform_columns(spark, tables_dir):
    from visitflow.sources.exports import conform_columns as conform

    return conform(_lines(spark, tables_dir))


def read_export_tolerant(spark, tables_dir):
    from visitflow.sources.exports import read_tolerant

    kept, _ = read_tolerant(_lines(spark, tables_dir))
    return kept


def encoding_mismatch_report(spark, tables_dir):
    from visitflow.operators.reconcile import encoding_mismatches
    from visitflow.sources.exports import file_encodings

    detected = file_encodings(_lines(spark, tables_dir))
    return encoding_mismatches(table(spark, tables_dir, "export_manifest"), detected)


def manifest_reconciliation(spark, tables_dir):
    from visitflow.operators.reconcile import reconcile_manifest

    return reconcile_manifest(
        table(spark, tables_dir, "export_manifest"), table(spark, tables_dir, "visit_exports"), _lines(spark, tables_dir)
    )


def record_reconciliation(spark, tables_dir):
    from visitflow.operators.reconcile import reconcile_records

    return reconcile_records(_lines(spark, tables_dir))


def clean_damaged_export_tolerant(spark, tables_dir):
    from visitflow.plans.exports import run_tolerant

    return run_tolerant(_lines(spark, tables_dir), scratch_dir(spark, "clean-tolerant"))


def clean_damaged_export_salvage(spark, tables_dir):
    from visitflow.plans.exports import run_salvage

    return run_salvage(_lines(spark, tables_dir), scratch_dir(spark, "clean-salvage"))


def clean_summary(spark, tables_dir):
    from visitflow.plans.exports import clean_summary as summary
    from visitflow.sources.exports import header_names, read_tolerant

    lines = _lines(spark, tables_dir)
    names = header_names(lines)
    kept, rejects = read_tolerant(lines, names)
    return summary(kept, rejects, names, names)


def write_clean_csv(spark, tables_dir):
    from visitflow.sources.sinks import read_csv_text, write_csv

    clean = _cleaned(spark, tables_dir).clean
    target = scratch_dir(spark, "clean-csv")
    write_csv(clean, target)
    return read_csv_text(spark, target, clean.columns)


def write_audit_reports(spark, tables_dir):
    """Persist the audit of a cleaning run over flat_visits and a tolerant run over the
    damaged exports, one dataset per report, and return what was written: report name,
    folder and row count read back from storage."""
    from visitflow.plans.exports import clean_summary as summary
    from visitflow.sources.exports import header_names, read_tolerant
    from visitflow.sources.sinks import write_reports

    result = _cleaned(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    names = header_names(lines)
    kept, rejects = read_tolerant(lines, names)
    clean = result.clean
    reports = {
        "summary": summary(kept, rejects, names, names),
        "original_columns": spark.createDataFrame([(c,) for c in _flat(spark, tables_dir).columns], "column string"),
        "final_columns": spark.createDataFrame([(c,) for c in clean.columns], "column string"),
        "numeric_profile": result.numeric_profile,
        "text_profile": result.text_profile,
        "top_values": result.top_values,
        "changes": result.ledger,
        "errors": rejects,
    }
    written = write_reports(reports, scratch_dir(spark, "audit"))
    rows = [(name, path, spark.read.json(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


# Dashboards and other exports --------------------------------------------------------


def build_hit_table(spark, tables_dir):
    """One typed row per hit of every current visit, written as a table."""
    return dashboards.replace_table(dashboards.hit_table(_visits(spark, tables_dir)), scratch_dir(spark, "hit-table"))


def dashboard_daily_kpis(spark, tables_dir):
    """Daily figures by channel and country, written as a table."""
    return dashboards.replace_table(dashboards.daily_kpis(_visits(spark, tables_dir)), scratch_dir(spark, "daily-kpis"))


def page_report(spark, tables_dir):
    return dashboards.page_report(_visits(spark, tables_dir))


def product_sales(spark, tables_dir):
    return dashboards.product_sales(_visits(spark, tables_dir))


def visit_change_feed(spark, tables_dir):
    return dashboards.change_feed(_visits(spark, tables_dir))


def visitor_retention(spark, tables_dir):
    return journeys.visitor_retention(_visits(spark, tables_dir))


def shopping_funnel(spark, tables_dir):
    return journeys.shopping_funnel(_visits(spark, tables_dir))


def credit_sales_to_channels(spark, tables_dir):
    return journeys.credit_sales(_visits(spark, tables_dir))


def build_dashboard_model(spark, tables_dir):
    """Facts and dimensions of all current visits, written as tables and joined."""
    return star.load_model(_visits(spark, tables_dir), scratch_dir(spark, "dashboard-model"))


def combine_visit_sources(spark, tables_dir):
    """Web, legacy and app visits side by side, written as one table."""
    sessions = table(spark, tables_dir, "app_sessions")
    return combined.combine_visits(_visits(spark, tables_dir), _lines(spark, tables_dir), sessions, scratch_dir(spark, "all-visits"))


def expand_app_sessions(spark, tables_dir):
    """Filled cells of the wide session tables; their JSON columns are found in the data."""
    sessions = table(spark, tables_dir, "app_sessions")
    return X.run_expansion_cells(sessions, scratch_dir(spark, "app-sessions"), "session_id")


def session_hits_width(spark, tables_dir):
    """Hits summary and generated width of sessions with up to thousands of hits."""
    return X.outlier_width(table(spark, tables_dir, "app_sessions"))
