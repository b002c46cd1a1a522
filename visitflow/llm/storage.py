"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from visitflow.session import scratch_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in ``folder``."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from the table's columns."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    This cuts lineage: a lost executor costs only the tasks it was running.
    """
    spark = table.sparkSession
    path = scratch_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
