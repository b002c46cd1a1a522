"""Interleave sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of about equal bytes. With weight w, its block j may run from
time floor(j / w) and must have run by ceil((j + 1) / w). One block runs per time slot: of those
released, the one with the earliest deadline. At every time each source is then less than one
block away from its exact share.

Weights are whole parts of a cycle, so the timetable repeats and only one cycle is ever worked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored

BLOCK_BYTES = 1 << 16
CYCLE = 1024
_BUCKETS = 4096


def root_weights(totals: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """Parts in proportion to the square root of a source's bytes, at least one each.

    This lifts small sources without letting them dominate. Takes source and bytes.
    """
    return totals.selectExpr(
        "source", f"CAST(greatest(1, round({cycle} * sqrt(bytes) / sum(sqrt(bytes)) OVER ())) AS INT) AS parts"
    )


def timetable(parts: DataFrame) -> DataFrame:
    """One cycle of the schedule: source, turn (its how-manyth block of the cycle), slot, and window.

    Takes one row per source with its whole number of parts; the cycle has as many slots as parts.
    The work is the number of sources times the number of parts.
    """
    whole = parts.where("parts > 0").agg(
        F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("s"), F.sum("parts").cast("int").alias("cycle")
    ).where("cycle > 0")
    released = "a.done[i] < s[i].parts AND a.done[i] * cycle DIV s[i].parts <= t"
    due = "((a.done[i] + 1) * cycle + s[i].parts - 1) DIV s[i].parts"
    earliest = f"array_min(transform(filter(sequence(0, size(s) - 1), i -> {released}), i -> struct({due} AS due, i AS i))).i"
    step = (
        f"transform(array({earliest}), p -> named_struct("
        "'done', transform(a.done, (d, i) -> d + IF(i = p, 1, 0)), 'plan', a.plan || array(p)))[0]"
    )
    planned = whole.selectExpr(
        "s", "cycle",
        "aggregate(sequence(0, cycle - 1), "
        "named_struct('done', transform(s, x -> 0), 'plan', CAST(array() AS ARRAY<INT>)), "
        f"(a, t) -> {step}, a -> a.plan) AS plan",
    )
    slots = planned.selectExpr("s", "cycle", "posexplode(plan) AS (slot, i)")
    return slots.selectExpr(
        "s[i].source AS source", "s[i].parts AS parts", "cycle", "slot",
        "CAST(row_number() OVER (PARTITION BY i ORDER BY slot) - 1 AS INT) AS turn",
    )


def blocks(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Number the blocks of each source, in a random but repeatable order of its records.

    A record belongs to the block in which its first byte lies; one longer than a block takes up
    the following ones too, so long texts use up their source's share. A source may hold most
    rows: it is summed in many small buckets, and only the buckets' totals are put in a row.
    """
    sized = rows.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1).cast("long").alias("size"),
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)).cast("int"))
    before = (
        sized.groupBy("source", "bucket").agg(F.sum("size").alias("bytes"))
        .selectExpr("source", "bucket", "sum(bytes) OVER (PARTITION BY source ORDER BY bucket) - bytes AS before")
    )
    within = sized.selectExpr(
        "*", "sum(size) OVER (PARTITION BY source, bucket ORDER BY doc_id, size ROWS UNBOUNDED PRECEDING) - size AS offset"
    )
    return within.join(before, ["source", "bucket"]).selectExpr(
        "doc_id", "source", "size", f"(before + offset) DIV {block_bytes} AS block",
        f"(before + offset) % {block_bytes} AS block_offset",
    )


def interleave(rows: DataFrame, parts: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give every record its place in the mixture: order by slot, then block_offset.

    ``parts`` has source and parts; without it, :func:`root_weights` sets them. Sources it does
    not name, or gives no parts, come after the mixture in slots of their own order. No record is
    dropped or repeated: when a source ends, its slots stay empty and the others keep their ratio.
    Null sources are one source named ''. An empty table gives no rows.
    """
    cut = stored(blocks(rows, block_bytes), "mix-blocks")
    if parts is None:
        parts = root_weights(cut.groupBy("source").agg(F.sum("size").alias("bytes")))
    cycle = stored(timetable(parts).coalesce(1), "mix-timetable")
    lengths = cycle.select("source", "parts", "cycle").distinct()
    # Both tables have at most one row per source or per slot of a cycle.
    timed = cut.join(F.broadcast(lengths), "source", "left").selectExpr("*", "CAST(block % parts AS INT) AS turn")
    timed = timed.join(F.broadcast(cycle.select("source", "turn", F.col("slot").alias("cycle_slot"))), ["source", "turn"], "left")
    return timed.selectExpr(
        "doc_id", "source", "size", "block",
        "block DIV parts * cycle + cycle_slot AS slot",
        "block_offset",
        "block * cycle DIV parts AS release",
        "((block + 1) * cycle + parts - 1) DIV parts AS deadline",
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    return interleave(documents(spark, folder))
