"""Summaries of hits per visit and of table columns.

Quartiles of hit counts use Spark's ``percentile`` aggregate (linear interpolation between
order statistics, position ``p*(n-1)``), which combines partial buffers of distinct
values: few for hit counts. Other columns may have as many values as rows, so their
quantiles come from :mod:`visitflow.operators.quantiles`. Many-column profiles unpivot once and group
by column name, so the work is one shuffle whatever the width of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.operators.quantiles import exact_quantiles

DEFAULT_THRESHOLD = 250

DISTRIBUTION_COLUMNS = ["visits", "min_hits", "q1", "median", "mean", "q3", "max_hits", "stddev", "outliers"]


def _distribution_aggs(v: Column, threshold: int, approx: bool) -> list[Column]:
    def q(p: float) -> Column:
        if approx:
            return F.percentile_approx(v, p, 10000).cast("double")
        return F.percentile(v, F.lit(p))

    return [
        F.count(v).cast("bigint").alias("visits"),
        F.min(v).cast("bigint").alias("min_hits"),
        q(0.25).alias("q1"),
        q(0.5).alias("median"),
        F.avg(v).cast("double").alias("mean"),
        q(0.75).alias("q3"),
        F.max(v).cast("bigint").alias("max_hits"),
        F.stddev_pop(v).cast("double").alias("stddev"),
        F.count_if(v > F.lit(threshold)).cast("bigint").alias("outliers"),
    ]


def hits_distribution(
    df: DataFrame, count_col: str = "hits_count", threshold: int = DEFAULT_THRESHOLD, by: list[str] | None = None, approx: bool = False
) -> DataFrame:
    """Hits-per-visit summary: count, extremes, quartiles, mean, population standard
    deviation and the number of values strictly above ``threshold``.

    Rows with a null count are left out. ``by`` gives one row per group; ``approx``
    swaps exact quartiles for ``percentile_approx`` (rank error about 1/10000).
    """
    v = F.col(count_col)
    aggs = _distribution_aggs(v, threshold, approx)
    if by:
        return df.where(v.isNotNull()).groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def hits_histogram(df: DataFrame, count_col: str = "hits_count", threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """How many rows carry each non-null hit count, flagging counts above the threshold."""
    v = F.col(count_col)
    return (
        df.where(v.isNotNull())
        .groupBy(v.alias("hits_count"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("visits"))
        .withColumn("outlier", F.col("hits_count") > threshold)
    )


def boxplot_stats(df: DataFrame, count_col: str = "hits_count", whisker: float = 1.5) -> DataFrame:
    """Numbers behind a box plot: quartiles, IQR, whiskers at the furthest values within
    ``whisker * IQR`` of the box, and the count of points beyond them.

    Works on the histogram of values, which is as small as the number of distinct
    counts, so the second pass never re-reads the visits.
    """
    spark = df.sparkSession
    hist = hits_histogram(df, count_col).select("hits_count", "visits")
    hist = hist.persist()
    stats = hist.agg(
        F.percentile("hits_count", F.lit(0.25), F.col("visits")).alias("q1"),
        F.percentile("hits_count", F.lit(0.5), F.col("visits")).alias("median"),
        F.percentile("hits_count", F.lit(0.75), F.col("visits")).alias("q3"),
    ).collect()[0]
    schema = "q1 double, median double, q3 double, iqr double, lower_whisker bigint, upper_whisker bigint, fliers bigint"
    if stats["q1"] is None:
        hist.unpersist()
        return spark.createDataFrame([(None, None, None, None, None, None, 0)], schema)
    q1, med, q3 = float(stats["q1"]), float(stats["median"]), float(stats["q3"])
    iqr = q3 - q1
    lo, hi = q1 - whisker * iqr, q3 + whisker * iqr
    v = F.col("hits_count")
    out = hist.agg(
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.min(F.when(v >= lo, v)).cast("bigint").alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).cast("bigint").alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("visits"))), F.lit(0)).cast("bigint").alias("fliers"),
    )
    return out


def _numeric_value(df: DataFrame, c: str) -> Column:
    """Numeric value of a column for profiling: booleans read 1/0 and NaN reads null."""
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.BooleanType):
        col = col.cast("int")
    col = col.cast("double")
    return F.when(~F.isnan(col), col)


def numeric_columns(df: DataFrame, include_boolean: bool = False) -> list[str]:
    kinds = (T.IntegralType, T.FractionalType) + ((T.BooleanType,) if include_boolean else ())
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value double)`` rows, one per cell of the given columns."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value double")
    items = [F.struct(F.lit(c).alias("column"), _numeric_value(df, c).alias("value")) for c in columns]
    return df.select(F.explode(F.array(*items)).alias("x")).select("x.column", "x.value")


def for_every_column(stats: DataFrame, columns: list[str]) -> DataFrame:
    """``stats`` (one row per ``column``) with a row of zeros for each of ``columns`` that it lacks,
    as when the table is empty."""
    spark = stats.sparkSession
    everything = spark.createDataFrame([(c,) for c in columns], "column string")
    joined = everything.join(stats.withColumn("__found", F.lit(True)), "column", "left")
    zeros = [F.when(F.col("__found").isNull(), F.lit(0).cast(kind)).otherwise(F.col(c)).alias(c) for c, kind in stats.dtypes if c != "column"]
    return joined.select("column", *zeros)


def profile_numeric(df: DataFrame, columns: list[str] | None = None, approx: bool = False) -> DataFrame:
    """Per numeric column: mean, median, sample standard deviation, min, max, nulls and
    zeros. Booleans read 1/0, NaN reads null; a column without values reports 0 for the
    first five. ``approx`` uses ``percentile_approx`` for the median."""
    cols = columns if columns is not None else numeric_columns(df, include_boolean=True)
    long = unpivot_numeric(df, cols)
    v = F.col("value")
    has_values = F.count(v) > 0
    zero = F.lit(0.0)
    median = F.percentile_approx(v, 0.5, 10000).cast("double") if approx else F.lit(None).cast("double")
    stats = long.groupBy("column").agg(
        F.when(has_values, F.avg(v)).otherwise(zero).alias("mean"),
        F.when(has_values, median).otherwise(zero).alias("median"),
        F.when(has_values, F.stddev_samp(v)).otherwise(zero).alias("stddev"),
        F.when(has_values, F.min(v)).otherwise(zero).alias("min"),
        F.when(has_values, F.max(v)).otherwise(zero).alias("max"),
        F.count_if(v.isNull()).cast("bigint").alias("nulls"),
        F.count_if(v == 0).cast("bigint").alias("zeros"),
    )
    if not approx:
        exact = exact_quantiles(long, {"exact": 0.5})
        stats = stats.join(exact, "column", "left").withColumn("median", F.coalesce("exact", "median")).drop("exact")
    return for_every_column(stats, cols)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value string)`` rows, one per cell of the given columns."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string")
    items = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*items)).alias("x")).select("x.column", "x.value")


def profile_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: nulls, empty strings and mean length in code points with a null
    counted as length 0."""
    cols = columns if columns is not None else text_columns(df)
    v = F.col("value")
    stats = unpivot_text(df, cols).groupBy("column").agg(
        F.count_if(v.isNull()).cast("bigint").alias("nulls"),
        F.count_if(v == "").cast("bigint").alias("empties"),
        F.avg(F.coalesce(F.char_length(v), F.lit(0))).cast("double").alias("avg_length"),
    )
    return for_every_column(stats, cols)


def top_values(df: DataFrame, columns: list[str] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values of each text column, ranked from 1; ties
    go to the smaller value in code-point order.

    Counting is one map-side-combined aggregate over ``(column, value)``; the ranking
    window only sees distinct values.
    """
    cols = columns if columns is not None else text_columns(df)
    counts = (
        unpivot_text(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.col("value").cast("binary"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column", "rank", "value", "count")
    )
