"""Drop lines that recur across documents, given back as one small bitmap per document.

Hashes of the candidate lines are range-partitioned by (hash, document) and sorted, largest
document first. Each partition is then read as a stream: a run of equal hashes keeps its first
document's lines and drops the rest. A run may go on in the next partitions, so that a line found
in a third of all documents spreads over many tasks. Only the runs at a partition's two ends wait
for a summary, which has two rows per partition.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import SPACE, flat, prefix_hash, slices, span_hash

MIN_POINTS = 40
MIN_DOCUMENTS = 5
_LINES = "hash long, check long, doc long, version long, line int"
_SUMMARY = -1


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number within the row, start and end of every line; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, offsets[rows + 1], np.append(starts[1:], 0) - 1)
    return rows, np.arange(len(rows)) - np.searchsorted(rows, rows), starts, ends


def _hashed_lines(min_points: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Two hashes of every line that is long enough once stripped and lower-cased (A-Z)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = flat(part.column("text"))
            rows, numbers, starts, ends = split_lines(data, offsets)
            solid = np.flatnonzero(~SPACE[data])
            first, after = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
            some = after > first
            rows, numbers, starts, ends = rows[some], numbers[some], solid[first[some]], solid[after[some] - 1] + 1
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = points[ends] - points[starts] >= min_points
            rows, numbers, starts, ends = rows[long], numbers[long], starts[long], ends[long]
            hashes = [span_hash(prefix_hash(data, True, seed), starts, ends).view(np.int64) for seed in (0, 1)]
            who = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, hashes), part.column("doc").take(who), part.column("version").take(who), pa.array(numbers.astype(np.int32))],
                ["hash", "check", "doc", "version", "line"],
            )

    return run


def _first_occurrences(min_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream sorted lines; give out those to drop, those still open, and summaries of open runs.

    Held back are only the lines of a run's first few documents, until it is known to be frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["hash", "check", "doc", "version", "line"]
        held = [np.zeros(0, np.int32 if n == "line" else np.int64) for n in names]
        first_key, key, first_doc, last_doc, seen = None, None, 0, 0, 0  # of the run that is going on

        def out(columns: list[np.ndarray], open_: bool, docs: int = 0) -> pa.RecordBatch:
            size = len(columns[0])
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(np.full(size, open_)), pa.array(np.full(size, docs, np.int64))],
                [*names, "open", "docs"],
            )

        def closed(rows: list[np.ndarray], at_end: bool) -> Iterator[pa.RecordBatch]:
            """The run ``key`` ends here; ``rows`` are those held back of it."""
            edge = key == first_key or at_end
            if edge:
                summary = [np.array([v], np.int32 if n == "line" else np.int64) for n, v in zip(names, (*key, first_doc, 0, _SUMMARY), strict=True)]
                yield out(summary, True, seen)
                if len(rows[0]):
                    yield out(rows, True)

        for batch in batches:
            if batch.num_rows == 0:
                continue
            new = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
            changes = np.flatnonzero((new[0][1:] != new[0][:-1]) | (new[1][1:] != new[1][:-1])) + 1
            edges = np.concatenate([[0], changes, [batch.num_rows]])
            # Runs that begin and end inside this batch need no state.
            other_doc = np.concatenate([[0], np.cumsum((new[2][1:] != new[2][:-1]).astype(np.int64))])
            for which in sorted({0, len(edges) - 2}):
                begin, end = edges[which], edges[which + 1]
                now = (int(new[0][begin]), int(new[1][begin]))
                if which > 0 or now != key:
                    if key is not None:
                        yield from closed(held, False)
                    key, seen, first_doc, last_doc = now, 0, int(new[2][begin]), None
                    first_key = first_key or now
                    held = [c[:0] for c in new]
                rows = [np.concatenate([h, c[begin:end]]) for h, c in zip(held, new, strict=True)]
                seen += int(other_doc[end - 1] - other_doc[begin]) + (int(new[2][begin]) != last_doc)
                last_doc = int(new[2][end - 1])
                held = rows
                if key == first_key:
                    yield out(rows, True)
                    held = [c[:0] for c in rows]
                elif seen >= min_documents:
                    drop = rows[2] != first_doc
                    yield out([c[drop] for c in rows], False)
                    held = [c[:0] for c in rows]
            if len(edges) > 3:
                begin, end = edges[1], edges[-2]
                run_of = np.searchsorted(edges, np.arange(begin, end), "right") - 1
                docs = other_doc[edges[1:] - 1] - other_doc[edges[:-1]] + 1
                drop = (docs[run_of] >= min_documents) & (new[2][begin:end] != new[2][edges[run_of]])
                yield out([c[begin:end][drop] for c in new], False)
        if key is not None:
            yield from closed(held, True)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps = []
        for numbers in batch.column("lines"):
            gone = np.asarray(numbers.as_py(), np.int64)
            bits = np.ones((gone.max() // 8 + 1) * 8, np.uint8)
            bits[gone] = 0
            keeps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("version"), pa.array(keeps, pa.binary())], ["doc", "version", "keep"])


def identified(rows: DataFrame) -> DataFrame:
    """doc_id, text, and what tells texts apart: doc (null identifiers smallest) and version, a hash of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    smallest = F.lit(-(2**63)).cast("long")
    return rows.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc"), F.xxhash64(text).alias("version"))


def keep_bitmaps(rows: DataFrame, min_points: int = MIN_POINTS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each text that loses lines (doc, version): a zlib-compressed bitmap, bit 1 = line stays.

    Bits count from the lowest of each byte; lines beyond the bitmap stay. ``rows`` come from
    :func:`identified`. Lines match when equal after stripping ASCII white space and lower-casing
    A-Z. Keys of at least ``min_points`` code points in at least ``min_documents`` documents
    lose their lines everywhere but in the largest document.
    """
    lines = rows.select("text", "doc", "version").mapInArrow(_hashed_lines(min_points), _LINES)
    by = ["hash", "check", F.desc("doc")]
    found = stored(
        lines.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(_first_occurrences(min_documents), _LINES + ", open boolean, docs long"),
        "line-runs",
    )
    summary = found.where(F.col("line") == _SUMMARY).groupBy("hash", "check").agg(F.sum("docs").alias("total"), F.max("doc").alias("keeper"))
    late = (
        found.where((F.col("line") != _SUMMARY) & F.col("open"))
        .join(F.broadcast(summary), ["hash", "check"]).where((F.col("total") >= min_documents) & (F.col("doc") != F.col("keeper")))
    )
    dropped = found.where("NOT open").select("doc", "version", "line").union(late.select("doc", "version", "line"))
    return dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "doc long, version long, keep binary")


def without_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """What a bitmap leaves of a text, its number of lines before, and how many went."""
    lines = text.split(b"\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.ones(len(lines), bool)
    known = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[: len(lines)]
    bits[: len(known)] = known
    return b"\n".join(line for line, stays in zip(lines, bits, strict=True) if stays), len(lines), int((~bits).sum())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keeps = batch.column("text").cast(pa.large_binary()), batch.column("keep")
        left = [without_lines(t.as_py(), k.as_py()) for t, k in zip(texts, keeps, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x[1] for x in left], pa.int64()), pa.array([x[2] for x in left], pa.int64()),
             pa.array([hashlib.sha256(x[0]).hexdigest() for x in left], pa.string()), keeps],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256", "keep"],
        )


def dedupe_lines(rows: DataFrame, min_points: int = MIN_POINTS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped, kept_sha256 (of what stays) and the bitmap, null if all stays.

    Null and empty texts are one empty line. Rows that share an identifier count as one document.
    """
    texts = identified(rows)
    joined = texts.join(keep_bitmaps(texts, min_points, min_documents), ["doc", "version"], "left")
    return joined.select("doc_id", "text", "keep").mapInArrow(
        _digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, keep binary"
    )


def dedupe_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all documents that recur in five or more of them, dropped but once."""
    return dedupe_lines(documents(spark, folder))
