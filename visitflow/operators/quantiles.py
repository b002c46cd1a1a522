"""Exact quantiles of columns of any size.

Equal values are counted first. The counts are then sorted across partitions, whose totals tell in
which partition each wanted rank lies, and only those partitions are looked at again. No task holds
all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.session import stored


def exact_quantiles(long: DataFrame, fractions: dict[str, float]) -> DataFrame:
    """One row per ``column`` of ``long`` (column, value) that has values, with a quantile for each name.

    Quantiles lie between two neighbours in proportion, as ``percentile`` does it. Nulls are ignored.
    ``column`` may also be a struct, such as a group and a column's name, for quantiles per group.
    """
    counts = long.where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = stored(counts.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    by_part = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    # One row per column and partition.
    parts = placed.groupBy("column", "part").agg(F.sum("n").alias("held")).select(
        "column", "part", "held", (F.sum("held").over(by_part) - F.col("held")).alias("before"), F.sum("held").over(Window.partitionBy("column")).alias("total")
    )
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), ((F.col("total") - 1) * F.lit(float(p))).alias("rank")) for name, p in fractions.items()])
    ends = F.explode(F.array(F.floor("rank"), F.ceil("rank"))).alias("place")
    ranks = parts.select("column", "part", "held", "before", F.inline(wanted)).select("*", ends).distinct()
    ranks = ranks.where("place >= before AND place < before + held")
    running = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    near = placed.join(ranks.select("column", "part", "before").distinct(), ["column", "part"]).withColumn("upto", F.col("before") + F.sum("n").over(running))
    found = near.join(ranks.drop("before", "held"), ["column", "part"]).where("place < upto AND place >= upto - n")
    low, high = F.min_by("value", "place"), F.max_by("value", "place")
    rank, floor, ceil = F.first("rank"), F.floor(F.first("rank")), F.ceil(F.first("rank"))
    between = F.when(low == high, low).otherwise((ceil - rank) * low + (rank - floor) * high)
    each = found.groupBy("column", "name").agg(between.cast("double").alias("quantile"))
    return each.groupBy("column").agg(*[F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in fractions])
