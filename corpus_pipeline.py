"""From raw documents to sharded training text, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns
of documents, whatever else they are called. Null texts count as empty, and an empty table gives an
empty result. Rows that share an identifier are one document and stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import decontaminate, mixing, near_dedup, quality, sharding
from visitflow.llm.storage import documents, free_name, stored

MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't reject.

    Texts without words get the same score as each other: they stay or go together.
    """
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    name = free_name(docs, "quality_score")
    return quality.score(docs, quality.train(docs, labels), name).where(F.col(name) >= MIN_QUALITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Texts without words are no copies of each other, and rows without an identifier stay.
    """
    copies = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark. Rows that share an identifier are looked at one by one.

    Benchmark items of fewer than eight words remove nothing: clean documents hold them by chance.
    """
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    leak, version = free_name(docs, "leak_id"), free_name(docs, "leak_version")
    leaks = decontaminate.find_overlaps(docs, benchmark, phrases=False).select(F.col("doc_id").alias(leak), F.col("version").alias(version)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(leak)) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(version))
    return docs.join(leaks, same, "left_anti")


def with_place(docs: DataFrame, name: str) -> DataFrame:
    """Documents with a column ``name``: the slot and block_offset of each in the mixture."""
    placed = free_name(docs, "placed_id")
    order = mixing.interleave(docs).groupBy(F.col("doc_id").alias(placed)).agg(F.min(F.struct("slot", "block_offset")).alias(name))
    return docs.join(order, F.col("doc_id").eqNullSafe(F.col(placed)), "left").drop(placed)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, stored in the order of the mixture."""
    name = free_name(docs, "place")
    return with_place(docs, name).repartitionByRange(name).sortWithinPartitions(name).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their place in the mixture, each shard stored in that order.

    Files may be read back in any order, so whoever reads a shard sorts by slot and block_offset.
    A shard may fill several files. Columns already named shard, slot or block_offset are replaced.
    """
    place, name = ["shard", "slot", "block_offset"], free_name(docs, "place")
    placed = with_place(docs, name).drop("slot", "block_offset").select("*", f"{name}.slot", f"{name}.block_offset").drop(name)
    return sharding.with_shards(placed).repartitionByRange(*place).sortWithinPartitions(*place)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written and read back."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
