"""Row numbers that do not depend on how the data is split, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.session import stored


def numbered(df: DataFrame, order: list, out: str) -> DataFrame:
    """Number rows 1..n in the given order.

    Rows are sorted by range into partitions and stored; each takes its place in its own
    partition plus the rows of those before. The only window without a key sees one row per
    partition.
    """
    placed = stored(df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("__id", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    number = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("__part", part).join(offsets, "__part").withColumn(out, number.cast("bigint")).drop("__id", "__part", "__before")


def number_rows(df: DataFrame, file_col: str = "export_file", pos_col: str = "export_row", out: str = "row_number") -> DataFrame:
    """Number rows 1..n in (file, position) order, copies at one position consecutive."""
    return numbered(df, [file_col, pos_col], out)
