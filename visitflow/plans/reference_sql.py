"""Reference SQL (DuckDB dialect) stating what some jobs return, over the same tables
registered as views under their names. Tests compare the Spark jobs with these."""

from __future__ import annotations

# Python's str.isspace characters as a regular-expression class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

FILE_LINE_COUNTS = """
SELECT file_name, count(*)::BIGINT AS lines, (count(*) - 1)::BIGINT AS data_lines
FROM export_lines GROUP BY file_name
"""

HIT_COUNT_ROUTING = """
SELECT visit_id, hits_count, coalesce(hits_count, 0) > 250 AS outlier FROM flat_visits
"""

EVENTS_VALUE_IQR = """
WITH q AS (
  SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM events WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT 'value' AS "column", q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       (SELECT count(*) FROM events, q q2 WHERE NOT isnan(value) AND (value < q2.q1 - 3 * (q2.q3 - q2.q1)
          OR value > q2.q3 + 3 * (q2.q3 - q2.q1)))::BIGINT AS outliers
FROM q
"""

LINEITEM_NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", avg({c}::DOUBLE) AS mean, quantile_cont({c}::DOUBLE, 0.5) AS median,
       stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max,
       count_if({c} IS NULL)::BIGINT AS nulls, count_if({c} = 0)::BIGINT AS zeros FROM lineitem"""
    for c in ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]
)

DOCUMENT_TOP_VALUES = """
SELECT "column", rank::INTEGER AS rank, value, count FROM (
  SELECT "column", value, count,
         row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rank
  FROM (
    SELECT 'lang' AS "column", lang AS value, count(*)::BIGINT AS count FROM documents WHERE lang IS NOT NULL GROUP BY lang
    UNION ALL
    SELECT 'source', source, count(*)::BIGINT FROM documents WHERE source IS NOT NULL GROUP BY source
  )
) WHERE rank <= 5
"""

DOCUMENT_TEXT_CLEANUP = f"""
SELECT doc_id, trim(regexp_replace(text, '{_WS}+', ' ', 'g'), ' ') AS text FROM documents
"""

PAGEVIEWS_INVALID_NUMBERS = f"""
SELECT 'pageviews_text' AS "column", count(pageviews_text)::BIGINT AS non_null,
       count_if(pageviews_text IS NOT NULL AND NOT regexp_matches(pageviews_text,
         '^{_WS}*[+-]?((([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)|([nN][aA][nN])|([iI][nN][fF]([iI][nN][iI][tT][yY])?)){_WS}*$'))::BIGINT AS invalid
FROM flat_visits
"""

FLAT_VISIT_IQR = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       (SELECT count(*) FROM flat_visits WHERE NOT isnan({c}::DOUBLE) AND ({c} < q1 - 3 * (q3 - q1) OR {c} > q3 + 3 * (q3 - q1)))::BIGINT AS outliers
    FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3
          FROM flat_visits WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"""
    for c in ["update_count", "revenue", "session_seconds", "hits_count"]
)

QUERIES = {
    "count_file_lines": FILE_LINE_COUNTS,
    "split_hit_outliers": HIT_COUNT_ROUTING,
    "iqr_outliers_events_value": EVENTS_VALUE_IQR,
    "profile_lineitem_numeric": LINEITEM_NUMERIC_PROFILE,
    "top_values_documents": DOCUMENT_TOP_VALUES,
    "clean_document_text": DOCUMENT_TEXT_CLEANUP,
    "count_invalid_numbers": PAGEVIEWS_INVALID_NUMBERS,
    "iqr_outlier_counts": FLAT_VISIT_IQR,
}
