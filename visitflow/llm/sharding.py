"""Shards of near-equal size through fixed virtual slots.

Every record hashes to one of a fixed number of slots, for good. A small versioned table says
which shard holds each slot. Rebalancing edits that table and moves whole slots, as few as it can.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, free_name
from visitflow.session import scratch_dir

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; it depends on nothing else."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def with_slots(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add each record's size (UTF-8 bytes of its text plus 1), checksum and virtual slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return rows.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of(F.col("doc_id"), slots))


def assign(loads: dict[int, int], shards: int, current: dict[int, int] | None = None, tolerance: float = 0.001) -> dict[int, int]:
    """A shard for each slot so that shards carry near-equal bytes.

    Slots new to the map go, largest first, to the lightest shard. Then single slots move from
    the heaviest to the lightest shard while that narrows the gap and it is above ``tolerance``
    of the mean. Slots of a current map that need not move stay where they are.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if shard < shards}
    held = [0] * shards
    for slot, shard in placed.items():
        held[shard] += loads.get(slot, 0)
    for slot in sorted(set(loads) - set(placed), key=lambda s: (-loads[s], s)):
        placed[slot] = min(range(shards), key=lambda s: (held[s], s))
        held[placed[slot]] += loads[slot]
    while True:
        heavy, light = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[heavy] - held[light]
        if gap <= tolerance * sum(held) / shards:
            return placed
        movable = [s for s, shard in placed.items() if shard == heavy and 0 < loads.get(s, 0) < gap]
        if not movable:
            return placed
        best = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        placed[best] = light
        held[heavy] -= loads[best]
        held[light] += loads[best]


def save_map(spark: SparkSession, folder: str, version: int, rows: Iterable[tuple[int, int, int, int]]) -> DataFrame:
    """Write one version of the map: slot, its shard, bytes and rows. Earlier versions stay."""
    table = spark.createDataFrame(list(rows), "virtual_slot int, shard int, slot_bytes long, slot_rows long")
    table.coalesce(1).write.parquet(os.path.join(folder, f"version={version}"))
    return read_map(spark, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, slot_bytes long, slot_rows long").parquet(
        os.path.join(folder, f"version={version}")
    )


def build_map(rows: DataFrame, shards: int, folder: str, version: int = 1, previous: int | None = None) -> DataFrame:
    """Measure the slots of ``rows`` and store a map for them, edited from version ``previous`` if given.

    At most one row per slot reaches the driver.
    """
    spark = rows.sparkSession
    measured = rows.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    loads, counts = {r.virtual_slot: r.b for r in measured}, {r.virtual_slot: r.n for r in measured}
    current = None if previous is None else {r.virtual_slot: r.shard for r in read_map(spark, folder, previous).collect()}
    placed = assign(loads, shards, current)
    return save_map(spark, folder, version, ((s, k, loads.get(s, 0), counts.get(s, 0)) for s, k in sorted(placed.items())))


def shard(rows: DataFrame, shards: int = 16, slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """Put every record into a shard and number the records of each shard from 0.

    Needs doc_id and text; other columns are ignored. Null texts have size 1. Repeated
    identifiers share a virtual slot and get numbers of their own. An empty table gives no rows.
    The map goes to ``folder``, or to a new shared folder.
    """
    spark = rows.sparkSession
    placed = with_slots(rows, slots)
    table = build_map(placed, shards, folder or scratch_dir(spark, "slot-map"))
    # One row per slot: numbering the slots of a shard one after another is bounded work.
    offsets = table.selectExpr(
        "virtual_slot", "shard",
        "sum(slot_rows) OVER (PARTITION BY shard ORDER BY virtual_slot) - slot_rows AS before",
    )
    numbered = placed.selectExpr(
        "*", "row_number() OVER (PARTITION BY virtual_slot ORDER BY doc_id, text_crc32, size) - 1 AS place"
    )
    return numbered.join(F.broadcast(offsets), "virtual_slot").selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "before + place AS slot",
        "CAST(NULL AS INT) AS grown_shard", "virtual_slot",
    )


def with_shards(rows: DataFrame, shards: int = 16, slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """All columns of ``rows`` and the shard of each record; a column already named shard is replaced."""
    table = build_map(with_slots(rows, slots), shards, folder or scratch_dir(rows.sparkSession, "slot-map"))
    held = free_name(rows, "held_slot")
    shard_of = F.broadcast(table.select(F.col("virtual_slot").alias(held), "shard"))
    return rows.drop("shard").join(shard_of, slot_of(F.col("doc_id"), slots) == F.col(held), "left").drop(held)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard(documents(spark, folder))
