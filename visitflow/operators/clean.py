"""Step two operators: whitespace, dates, invalid numbers, outliers and categories.

Findings are computed as small aggregates (one row per column); the cleaned table is one
projection over the input, so cleaning never adds, drops or reorders rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.dates import clean_date, is_compact_date
from visitflow.functions.numbers import is_number
from visitflow.functions.text import clean_text
from visitflow.operators.profile import for_every_column, text_columns, unpivot_numeric, unpivot_text
from visitflow.operators.quantiles import exact_quantiles

MAX_CATEGORY_VALUES = 20
IQR_FACTOR = 3.0


def _q(name: str):
    return F.col(f"`{name}`")


def is_date_name(name: str) -> bool:
    low = name.lower()
    return "fecha" in low or "date" in low


def column_roles(df: DataFrame) -> DataFrame:
    """Per column: text (string), numeric (integer or floating, not boolean) and date
    (lower-cased name contains 'fecha' or 'date', whatever the type)."""
    rows = [
        (
            f.name,
            isinstance(f.dataType, T.StringType),
            isinstance(f.dataType, (T.IntegralType, T.FractionalType)),
            is_date_name(f.name),
        )
        for f in df.schema.fields
    ]
    return df.sparkSession.createDataFrame(rows, "column string, is_text boolean, is_numeric boolean, is_date boolean")


def select_by_role(df: DataFrame, role: str) -> DataFrame:
    """Project the ``text``, ``numeric`` or ``date`` columns."""
    pick = {
        "text": lambda f: isinstance(f.dataType, T.StringType),
        "numeric": lambda f: isinstance(f.dataType, (T.IntegralType, T.FractionalType)),
        "date": lambda f: is_date_name(f.name),
    }[role]
    return df.select(*[_q(f.name) for f in df.schema.fields if pick(f)])


def clean_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Whitespace-clean every text column (or ``columns``); other columns untouched."""
    cols = set(columns if columns is not None else text_columns(df))
    return df.select(*[clean_text(_q(c)).alias(c) if c in cols else _q(c) for c in df.columns])


def numeric_date_columns(df: DataFrame) -> list[str]:
    """Numeric columns with a date name whose non-null values are all real yyyyMMdd
    dates (and which have at least one value); only these are converted."""
    cands = [f.name for f in df.schema.fields if is_date_name(f.name) and isinstance(f.dataType, T.IntegralType)]
    if not cands:
        return []
    aggs = [F.bool_and(F.when(_q(c).isNotNull(), is_compact_date(_q(c)))).alias(c) for c in cands]
    row = df.agg(*aggs).collect()[0]
    return [c for c in cands if row[c] is True]


def parse_date_columns(df: DataFrame, formats=None) -> tuple[DataFrame, list[str]]:
    """Read date-named text columns as mixed-format dates (keeping unparsed values) and
    convert date-named numeric columns that hold only yyyyMMdd dates."""
    text_dates = [f.name for f in df.schema.fields if is_date_name(f.name) and isinstance(f.dataType, T.StringType)]
    numeric_dates = numeric_date_columns(df)
    out = df.select(
        *[
            clean_date(_q(c).cast("string") if c in numeric_dates else _q(c), formats).alias(c)
            if c in text_dates or c in numeric_dates
            else _q(c)
            for c in df.columns
        ]
    )
    return out, text_dates + numeric_dates


def count_invalid_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per declared-numeric text column: non-null values and those not reading as a number."""
    long = unpivot_text(df, columns)
    v = F.col("value")
    stats = long.groupBy("column").agg(
        F.count(v).cast("bigint").alias("non_null"),
        F.count_if(v.isNotNull() & ~is_number(v)).cast("bigint").alias("invalid"),
    )
    return for_every_column(stats, columns)


def iqr_bounds(df: DataFrame, columns: list[str], k: float = IQR_FACTOR) -> DataFrame:
    """Exact quartiles and ``[q1 - k*IQR, q3 + k*IQR]`` bounds per numeric column."""
    q = exact_quantiles(unpivot_numeric(df, columns), {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("column", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def iqr_outliers(df: DataFrame, columns: list[str], k: float = IQR_FACTOR) -> DataFrame:
    """Per numeric column: quartiles, bounds and how many values lie strictly outside.

    The bounds table has one row per column, so it is broadcast to the counting pass.
    Rows are never removed.
    """
    bounds = iqr_bounds(df, columns, k)
    long = unpivot_numeric(df, columns)
    v = F.col("value")
    flagged = long.join(F.broadcast(bounds.select("column", "lower", "upper")), "column", "left")
    counts = flagged.groupBy("column").agg(
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).cast("bigint").alias("outliers")
    )
    everything = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (
        everything.join(bounds, "column", "left")
        .join(counts, "column", "left")
        .select("column", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))
    )


def unusual_values(df: DataFrame, columns: list[str], by: str, keep: list[str], k: float = IQR_FACTOR) -> DataFrame:
    """Every value strictly outside the bounds of its own group: ``keep``, ``by``, column, value, lower, upper.

    ``by`` names the column of the groups; rows where it is null are one of them. Nulls and NaN are
    neither counted nor listed. Rows are never removed, and copies of a row are listed each.
    """
    cells = [F.struct(F.lit(c).alias("column"), F.nanvl(_q(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in columns]
    long = df.select(*keep, by, F.inline(F.array(*cells))).where("value IS NOT NULL")
    group = F.struct(F.col(by).alias("part_of"), "column")
    q = exact_quantiles(long.select(group.alias("column"), "value"), {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(F.col("column").alias("group"), (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))
    judged = long.withColumn("group", group).join(bounds, "group")
    return judged.where("value < lower OR value > upper").select(*keep, by, "column", "value", "lower", "upper")


def distinct_counts(
    df: DataFrame, columns: list[str], exact_below: int = 2 * MAX_CATEGORY_VALUES, rsd: float = 0.05
) -> DataFrame:
    """``(column, approx_distinct, exact)`` per text column: distinct non-null values.

    One pass estimates every column with HyperLogLog++ (relative error ``rsd``); a second
    pass counts exactly only the columns whose estimate is below ``exact_below``. For few
    distinct values the sketch uses linear counting over m registers: n values fill at
    most n registers, so the estimate is at most m*ln(m/(m-n)), about n*(1 + n/2m). With
    rsd 0.05 (m = 512) a column with fewer than 20 values estimates below 19.4, far under
    ``exact_below`` = 40, so every small column is counted exactly and the exact pass
    only shuffles low-cardinality columns. Larger sketches (smaller ``rsd``) cost far
    more per row; 0.05 is enough for the decision.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, approx_distinct bigint, exact bigint")
    est = df.agg(*[F.approx_count_distinct(_q(c), rsd).alias(c) for c in columns]).collect()[0]
    small = [c for c in columns if est[c] < exact_below]
    exact = {}
    if small:
        counted = unpivot_text(df, small).where(F.col("value").isNotNull()).distinct().groupBy("column").count().collect()
        exact = {r["column"]: r["count"] for r in counted}
    rows = [(c, int(exact.get(c, est[c])) if c in small else int(est[c]), exact.get(c, 0) if c in small else None) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column string, approx_distinct bigint, exact bigint")


def category_columns(df: DataFrame, columns: list[str], max_distinct: int = MAX_CATEGORY_VALUES) -> DataFrame:
    """``(column, distinct_values, approx_distinct, normalized)``: exact distinct non-null counts
    for the candidate columns, ``normalized`` when fewer than ``max_distinct``. Columns whose
    estimate is far above the limit aren't counted exactly: ``distinct_values`` is null there."""
    counts = distinct_counts(df, columns, exact_below=2 * max_distinct)
    return counts.select(
        "column",
        F.col("exact").alias("distinct_values"),
        "approx_distinct",
        (F.col("approx_distinct") < max_distinct).alias("normalized"),
    )


def exact_distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, distinct_values)``: exact distinct non-null values per text column, in
    one shuffle of the distinct ``(column, value)`` pairs."""
    counted = unpivot_text(df, columns).where(F.col("value").isNotNull()).distinct().groupBy("column").count()
    everything = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return everything.join(counted, "column", "left").select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("distinct_values")
    )


def lower_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    cols = set(columns)
    return df.select(*[F.lower(_q(c)).alias(c) if c in cols else _q(c) for c in df.columns])


def change_counts(df_before_after: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """``(step, column, count)`` from columns ``(step, before_col, after_col)`` of one
    DataFrame: cells whose value changed; nulls never count."""
    aggs = [
        F.count_if(_q(b).isNotNull() & _q(a).isNotNull() & (_q(b) != _q(a))).cast("bigint").alias(f"c{i}")
        for i, (_, b, a) in enumerate(pairs)
    ]
    if not aggs:
        return df_before_after.sparkSession.createDataFrame([], "step string, column string, count bigint")
    row = df_before_after.agg(*aggs)
    items = [F.struct(F.lit(s).alias("step"), F.lit(b.rsplit("__", 1)[0]).alias("column"), F.col(f"c{i}").alias("count")) for i, (s, b, _) in enumerate(pairs)]
    return row.select(F.explode(F.array(*items)).alias("x")).select("x.step", "x.column", "x.count")
