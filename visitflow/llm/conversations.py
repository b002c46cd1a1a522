"""Repair the order of speakers in conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by user and assistant
turns in pairs. Rows may be kept (free), given another role (3), deleted (4) or inserted without
text (3). Blank and repeated rows must go; a row cut off in mid-sentence costs 3 if it stays.

The cheapest edits are found by depth-first branch and bound: an explicit stack of prefixes, a
lower bound for what the remaining rows cost at least, the best solution so far, and for each
place and speaker a table of the best prefix that led there, which rules out all worse ones. Of
equally cheap solutions the one whose letters (D, I, K, R) sort first wins.

Rows reach the search as one letter each. Those letters come from narrow rows sorted across the
cluster, so a long conversation is read by many tasks; only its letters meet in one place.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
BLOCK = 8

# What was said last: nothing yet, the system turn, the user, the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_FINISHED = (NOTHING, ASSISTANT)
_ROLE = {USER: "user", ASSISTANT: "assistant"}

# One letter per row: its speaker (system, user, assistant, other) and its fault.
_SPEAKERS = "suax"
_FAULTS = ("sound", "blank", "duplicate", "truncated")
_LETTERS = {chr(97 + 4 * f + s): (speaker, fault) for f, fault in enumerate(_FAULTS) for s, speaker in enumerate(_SPEAKERS)}


def _least(letter: str) -> int:
    speaker, fault = _LETTERS[letter]
    if fault in ("blank", "duplicate"):
        return DELETE
    return min(DELETE, (REROLE if speaker == "x" else KEEP) + (CUT_OFF if fault == "truncated" else 0))


def _choices(letter: str, last: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row after ``last``: edit, cost, and who spoke last then."""
    speaker, fault = _LETTERS[letter]
    yield "D", DELETE, last
    if fault in ("blank", "duplicate"):
        return
    extra = CUT_OFF if fault == "truncated" else 0
    following = _NEXT[last]
    yield "R", REROLE + extra, following
    if speaker == "s" and last == NOTHING:
        yield "K", KEEP + extra, SYSTEM
    elif speaker == "ua"[following - USER]:
        yield "K", KEEP + extra, following


@lru_cache(maxsize=100_000)
def cheapest(rows: str, start: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """The least cost and its edits for ``rows``, from a last speaker to one of ``goals``."""
    least = [0]
    for letter in reversed(rows):
        least.append(least[-1] + _least(letter))
    least.reverse()
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, last, cost, edits = stack.pop()
        if best is not None and (cost + least[at], edits) > (best[0], best[1][: len(edits)]):
            continue
        if reached.get((at, last), (cost + 1,)) <= (cost, edits):
            continue
        reached[at, last] = (cost, edits)
        if at == len(rows) and last in goals:
            best = min(best or (cost, edits), (cost, edits))
        ways = [(cost + INSERT, edits + "I", at, _NEXT[last])]
        if at < len(rows):
            ways += [(cost + more, edits + edit, at + 1, then) for edit, more, then in _choices(rows[at], last)]
        # The most promising prefix is looked at first.
        ways.sort(key=lambda way: (way[0] + least[way[2]], way[1]), reverse=True)
        stack += [(place, then, total, done) for total, done, place, then in ways]
    return best


def edits_of(rows: str) -> tuple[int, str]:
    """The least cost and its edits for a whole conversation.

    Long ones are searched block by block, with the best way to each last speaker carried along.
    Two equally cheap ways over the same rows never are prefixes of each other, so the order of
    their letters doesn't change with what follows.
    """
    done, ways = [], {NOTHING: (0, "")}
    blocks = [rows[at : at + BLOCK] for at in range(0, len(rows), BLOCK)] or [""]
    for number, block in enumerate(blocks):
        goals = [_FINISHED] if number == len(blocks) - 1 else [(last,) for last in range(4)]
        found: dict[int, tuple[int, str]] = {}
        for last, (cost, edits) in ways.items():
            for goal in goals:
                way = cheapest(block, last, goal)
                if way is not None:
                    total = (cost + way[0], edits + way[1])
                    found[goal[0]] = min(found.get(goal[0], total), total)
        common = os.path.commonprefix([edits for _, edits in found.values()])
        done.append(common)
        ways = {last: (cost, edits[len(common) :]) for last, (cost, edits) in found.items()}
    ((cost, edits),) = ways.values()
    return cost, "".join(done) + edits


def _solid(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+$", "")


def _keyed(rows: DataFrame) -> DataFrame:
    """The columns in use without nulls, and two hashes by which equal texts are known."""
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("hash"), F.xxhash64(text, F.lit(1)).alias("check"),
    )


_ORDER = ["conv_id", "turn", "role", "hash", "check"]  # ascending, nulls first


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One letter per row of sorted rows, joined for every conversation in this partition."""
    conversation, previous, letters, part = None, None, [], None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([part], pa.int32()), pa.array(["".join(letters)])], ["conv_id", "part", "letters"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for row in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "hash", "check", "fault", "part")), strict=True):
            if letters and row[0] != conversation:
                yield out()
                letters = []
            fault = 2 if row[:5] == previous and row[5] != 1 else row[5]
            conversation, previous, part = row[0], row[:5], row[6]
            letters.append(chr(97 + 4 * fault + ("suax".find(row[2][:1]) if row[2] else 3) % 4))
    if letters:
        yield out()


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, without carrying it out.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Returns per conversation:
    conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and
    truncated (rows by their first fault); illegal (neighbours who can't follow each other); cost;
    audit (one letter per edit: Keep, Rerole, Delete, Insert).

    Rows are taken by turn, null turns first, then by role and a hash of the text. Null roles and
    texts count as empty. Rows that repeat role and text are duplicates, wherever they are. Rows
    without a conv_id form one conversation of their own. An empty table gives an empty result.
    """
    keyed = _keyed(rows)
    text = F.col("text")
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 1).when(~_solid(text).rlike(r"[.!?]\z"), 3).otherwise(0)
    narrow = keyed.select("conv_id", "turn", "role", "hash", "check", fault.alias("fault"))
    same = ["role", "hash", "check"]
    # Only texts said more than once are looked up; the smallest turn (nulls first) is the first.
    repeated = (
        narrow.where("fault != 1").groupBy(F.col("conv_id").alias("within"), *same)
        .agg(F.count(F.lit(1)).alias("n"), F.count("turn").alias("numbered"), F.min("turn").alias("first")).where("n > 1")
        .select("within", *(F.col(c).alias(f"same_{c}") for c in same), F.when(F.col("n") == F.col("numbered"), F.col("first")).alias("first"), F.lit(True).alias("again"))
    )
    equal = reduce(and_, (F.col(c) == F.col(f"same_{c}") for c in same), F.col("conv_id").eqNullSafe(F.col("within")))
    marked = narrow.join(repeated, equal, "left").withColumn(
        "fault", F.when(F.col("again") & ~F.col("turn").eqNullSafe(F.col("first")), 2).otherwise(F.col("fault"))
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    # Equal rows of one turn are neighbours after the sort; the second of them is a duplicate too.
    pieces = (
        marked.select(*_ORDER, "fault").repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).withColumn("part", F.spark_partition_id())
        .mapInArrow(_letters, f"conv_id {kind}, part int, letters string")
    )
    whole = pieces.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("part", "letters")))["letters"], "").alias("letters"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for letters in batch.column("letters").to_pylist():
                known = [_LETTERS[letter] for letter in letters]
                said = "".join(speaker for speaker, _ in known)
                faults = [fault for _, fault in known]
                illegal = sum(said[i : i + 2] not in ("su", "ua", "au") for i in range(len(said) - 1))
                found.append((*(faults.count(f) for f in _FAULTS[1:]), illegal, *edits_of(letters)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), [pa.int64()] * 5 + [pa.string()], strict=True)] if found else []
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    solved = whole.mapInArrow(solve, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    turns = keyed.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    joined = solved.join(turns.withColumnRenamed("conv_id", "same"), F.col("conv_id").eqNullSafe(F.col("same")))
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_rows(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Carry out planned repairs: conv_id, place (from 0), role, text, edit (K, R or I) of what is said then.

    The rows of a conversation stay together and in order within a partition, and are read one
    after another. A conversation of which nothing is left has no rows.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    # The plan of a conversation comes right before its rows.
    texts = _keyed(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).cast("long").alias("hash"), F.lit(0).cast("long").alias("check"), "audit")

    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, NOTHING
        for batch in batches:
            out = []
            conversation = batch.column("conv_id").to_pylist()
            for conv_id, role, text, plan in zip(conversation, *(batch.column(n).to_pylist() for n in ("role", "text", "audit")), strict=True):
                if plan is not None:
                    audit, at, place, last = plan, 0, 0, NOTHING
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        last = SYSTEM if edit == "K" and last == NOTHING and role[:1] == "s" else _NEXT[last]
                        out.append((conv_id, place, role if edit == "K" else _ROLE[last], text, edit))
                        place += 1
                while audit[at : at + 1] == "I":
                    last, at = _NEXT[last], at + 1
                    out.append((conv_id, place, _ROLE[last], "", "I"))
                    place += 1
            if out:
                types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["conv_id", "place", "role", "text", "edit"])

    together = heads.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
    return together.select("conv_id", "role", "text", "audit").mapInArrow(carry_out, f"conv_id {kind}, place long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation = digest = kind = None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, place, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "place", "role", "text")), strict=True):
            if place == 0:
                if digest is not None:
                    yield out()
                conversation, digest = conv_id, hashlib.sha256()
            digest.update((f"{role}:{text}" if place == 0 else f"\n{role}:{text}").encode())
    if digest is not None:
        yield out()


def repair_digests(rows: DataFrame) -> DataFrame:
    """Every conversation's planned repair and the SHA-256 of what it says then (``role:text`` lines)."""
    plans = stored(plan_repairs(rows), "repair-plans")
    kind = rows.schema["conv_id"].dataType.simpleString()
    digests = repaired_rows(rows, plans).mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "same")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("same")), "left").drop("same")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())))
