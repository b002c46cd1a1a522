"""Find benchmark passages in documents, also where some words were replaced.

A spaced seed is a fixed mask over neighbouring words: places marked 0 are ignored. Wherever a
document and a benchmark item agree on the marked words, their hashes meet in a join, whatever
stands in the ignored places. Around every such hit the two texts are then compared word by word.
The masks are chosen so that at least one fits into every passage, wherever its replaced words stand.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import mix, slices, flat, words

WINDOW = 10
EQUAL = 0.8
LEAST_WORDS = 8
#: Fit into any 10 words of which 2 are replaced, and any 8 or 9 of which 1 is.
MASKS = ("1111011", "11001111", "111111", "110101011", "110110011")
_FILTER_BITS = 1 << 25


def masks_for(window: int, equal: float) -> tuple[str, ...]:
    """Masks that miss no passage of ``window`` words (or of a shorter item) with the share ``equal`` of equal words.

    Away from the defaults this is one mask without gaps: the longest run of equal words that is
    left however the replaced words are spread. The more may be replaced, the shorter and slower it is.
    """
    if window == WINDOW and equal >= EQUAL:
        return MASKS
    runs = []
    for width in range(min(LEAST_WORDS, window), window + 1):
        same = int(np.ceil(equal * width))
        runs.append(-(-same // (width - same + 1)))
    return ("1" * max(1, min(runs)),)


def seeds(hashes: np.ndarray, edges: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all masked places of all texts, and the word each begins at; none crosses a text's edge."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    room = np.repeat(edges[1:], np.diff(edges))
    for mask in masks:
        count = len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        value = np.full(count, int(mask, 2), np.uint64)
        for place, mark in enumerate(mask):
            if mark == "1":
                value = mix(value + hashes[place : place + count])
        inside = np.flatnonzero(np.arange(count) + len(mask) <= room[:count])
        found.append(value[inside])
        places.append(inside)
    return np.concatenate(found), np.concatenate(places)


def _bit(seed: str, turn: int) -> str:
    return f"pmod(shiftright({seed}, {25 * turn}), {_FILTER_BITS}L)"


def _seed_filter(found: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the benchmark's seeds; only its words reach the driver."""
    marked = (
        found.selectExpr(f"explode(array({_bit('seed', 0)}, {_bit('seed', 1)})) AS bit")
        .groupBy(F.expr("bit DIV 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 32 AS INT)))").alias("bits"))
    )
    table = marked.toArrow()
    bits = np.zeros(_FILTER_BITS // 32, np.uint32)
    bits[table.column("word").to_numpy()] = table.column("bits").to_numpy().astype(np.uint32)
    return bits


def _passes(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
    ok = np.ones(len(found), bool)
    for turn in (0, 1):
        bit = (found.view(np.int64) >> (25 * turn)) & (_FILTER_BITS - 1)
        ok &= (bits[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1
    return ok


def _item_seeds(masks: tuple[str, ...], phrases: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Seeds of every item. One of fewer than eight words has a single seed, all its words: ``phrase`` is their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, edges, _ = words(*flat(part.column("text")))
            length = np.diff(edges)
            for phrase in range(LEAST_WORDS if phrases else 1):
                found, places = seeds(hashes, edges, ("1" * phrase,) if phrase else masks)
                row = np.searchsorted(edges, places, "right") - 1
                wanted = length[row] == phrase if phrase else length[row] >= LEAST_WORDS
                found, places, row = found[wanted], places[wanted], row[wanted]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(row)), pa.array(found.view(np.int64)), pa.array((places - edges[row]).astype(np.int32)),
                     pa.array(np.full(len(row), phrase, np.int32))],
                    ["item_id", "seed", "item_word", "phrase"],
                )

    return run


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, edges, _ = words(*flat(part.column("text")))
        yield pa.RecordBatch.from_arrays(
            [part.column("item_id"), pa.array([hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())], ["item_id", "item_words"]
        )


def _overlap(document: np.ndarray, item: np.ndarray, shift: int, window: int, equal: float) -> tuple[int, int, int] | None:
    """First and last equal word in the document, and how many, over all good windows of an alignment."""
    first, last = max(0, shift), min(len(document), shift + len(item))
    width = min(window, len(item))
    if last - first < width:
        return None
    same = document[first:last] == item[first - shift : last - shift]
    sums = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero(sums[width:] - sums[:-width] >= equal * width)
    if len(good) == 0:
        return None
    inside = np.zeros(len(same) + 1, np.int64)
    np.add.at(inside, good, 1)
    np.add.at(inside, good + width, -1)
    hit = np.flatnonzero(same & (np.cumsum(inside[:-1]) > 0))
    return first + int(hit[0]), first + int(hit[-1]), len(hit)


def find_overlaps(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW, equal: float = EQUAL, phrases: bool = True) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage: doc_id, item_id, version, first_word, last_word, equal_words.

    A passage is any ``window`` words side by side (all words of a shorter item) of which at least
    the share ``equal`` agree. Letters A-Z match in either case. Items of fewer than eight words are
    found where all their words stand side by side unchanged, or not at all without ``phrases``, since
    so few words also turn up by chance. Null and empty texts are never reported. ``version`` is a hash of the
    document's text, which tells apart rows that share an identifier. Other columns are ignored.
    """
    masks = masks_for(window, equal)
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    item_seeds = stored(items.mapInArrow(_item_seeds(masks, phrases), "item_id long, seed long, item_word int, phrase int"), "benchmark-seeds")
    lengths = [r.phrase for r in item_seeds.where("phrase > 0").select("phrase").distinct().collect()]
    looked_for = tuple(dict.fromkeys([*masks, *("1" * n for n in sorted(lengths))]))
    shared = rows.sparkSession.sparkContext.broadcast(_seed_filter(item_seeds))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, edges, _ = words(*flat(part.column("text")))
            found, places = seeds(hashes, edges, looked_for)
            passed = _passes(shared.value, found)
            found, places = found[passed], places[passed]
            row = np.searchsorted(edges, places, "right") - 1
            order = np.argsort(row, kind="stable")
            found, places, row = found[order].view(np.int64), places[order], row[order]
            some, begins = np.unique(row, return_index=True)
            ends = np.append(begins, len(row))[1:]
            spans = [(hashes[edges[r] : edges[r + 1]].tobytes(), found[a:b], (places[a:b] - edges[r]).astype(np.int32)) for r, a, b in zip(some, begins, ends, strict=True)]
            who = pa.array(some)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(who), part.column("version").take(who), pa.array([s[0] for s in spans], pa.binary()),
                 pa.array([s[1] for s in spans], pa.list_(pa.int64())), pa.array([s[2] for s in spans], pa.list_(pa.int32()))],
                ["doc_id", "version", "doc_words", "seeds", "places"],
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                document, item = (np.frombuffer(batch.column(n)[row].as_py(), np.uint64) for n in ("doc_words", "item_words"))
                if (overlap := _overlap(document, item, batch.column("shift")[row].as_py(), window, equal)) is not None:
                    found.append((row, *overlap))
            keep = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n).take(keep) for n in ("doc_id", "version", "item_id")), *(pa.array([f[k] for f in found], pa.int64()) for k in (1, 2, 3))],
                ["doc_id", "version", "item_id", "first_word", "last_word", "equal_words"],
            )

    texts = rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    hit = stored(texts.mapInArrow(hits, "doc_id long, version long, doc_words binary, seeds array<long>, places array<int>"), "seed-hits")
    met = (
        hit.select("doc_id", "version", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
        .selectExpr("doc_id", "version", "hit.seeds AS seed", "hit.places AS place").join(item_seeds, "seed")
    )
    aligned = met.where("phrase = 0").selectExpr("doc_id", "version", "item_id", "place - item_word AS shift").distinct()
    same = aligned["version"].eqNullSafe(hit["version"]) & aligned["doc_id"].eqNullSafe(hit["doc_id"])
    pairs = aligned.join(hit.select("doc_id", "version", "doc_words"), same).select(aligned["*"], "doc_words")
    compared = pairs.join(items.mapInArrow(_item_words, "item_id long, item_words binary"), "item_id").select(
        "doc_id", "version", "item_id", "shift", "doc_words", "item_words"
    ).mapInArrow(verify, "doc_id long, version long, item_id long, first_word long, last_word long, equal_words long")
    if lengths:
        whole = met.where("phrase > 0").selectExpr("doc_id", "version", "item_id", "CAST(place AS LONG)", "CAST(place + phrase - 1 AS LONG)", "CAST(phrase AS LONG)")
        compared = compared.union(whole)
    return compared.groupBy("doc_id", "item_id", "version").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("equal_words").alias("equal_words")
    )


def find_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    return find_overlaps(documents(spark, folder), spark.read.parquet(os.path.join(folder, "benchmark.parquet")))
