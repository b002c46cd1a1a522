"""Remove byte strings of a given length that occur more than once in a corpus.

Every window of ``length`` bytes gets an anchor: the place in its first half with the smallest
hash. Equal windows have equal anchors, wherever they stand, so windows only need to meet where
the bytes behind their anchors agree. Neighbouring windows share an anchor and are treated as one
group: if the whole group recurs, so does each of its windows. Only where groups agree behind the
anchor but differ elsewhere, at the edges of repeats, are single windows compared.

Texts are packed into compressed chunks. A chunk asks the partition that owns a hash whether it
recurs, once per distinct hash, and gets back a small answer of its own. So only hashes are
shuffled, and a passage found in every text costs one entry per chunk, not one per occurrence.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import flat, prefix_hash, runs, slices, span_hash

LENGTH = 200
_GRAM = 8
_PLACE_BITS = 24
_REPEATED, _OPEN = 1, 2


def window_groups(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, and anchor, of all groups of neighbouring windows, by text."""
    reach = length // 2
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    sums = prefix_hash(data)
    places = np.arange(len(data) - _GRAM + 1)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (span_hash(sums, places, places + _GRAM) & ~low) | (places.astype(np.uint64) & low)
    span = 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[: span - reach], least[reach - span :])
    starts = places[: len(least)]
    row = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[row + 1]
    starts, row = starts[inside], row[inside]
    if len(starts) == 0:
        return (np.zeros(0, np.int64),) * 3
    anchors = starts + (((least[starts] & low).astype(np.int64) - starts) & int(low))
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], anchors[new]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = flat(part.column("text"))
        name = int.from_bytes(os.urandom(8), "little", signed=True)
        yield pa.RecordBatch.from_pylist(
            [{"chunk": name, "doc_ids": part.column("doc_id").to_pylist(), "offsets": offsets.tobytes(), "text": zlib.compress(data.tobytes(), 1)}],
            pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.binary()), ("text", pa.binary())]),
        )


class _Questions:
    """Hashes dealt to the partitions that own them."""

    def __init__(self, owners: np.ndarray, parts: int):
        owners = owners % np.uint64(parts)
        self.order = np.argsort(owners, kind="stable")
        self.edges = np.searchsorted(owners[self.order], np.arange(parts + 1, dtype=np.uint64))

    def ask(self, chunk: int, **columns: np.ndarray) -> pa.RecordBatch:
        """One row per partition asked; a column without values is empty in each."""
        asked = np.flatnonzero(np.diff(self.edges))
        cells = {n: pa.array([v[self.order[self.edges[p] : self.edges[p + 1]]].tobytes() if len(v) else b"" for p in asked], pa.binary()) for n, v in columns.items()}
        return pa.RecordBatch.from_pydict({"part": pa.array(asked, pa.int32()), "chunk": pa.array([chunk] * len(asked), pa.int64()), **cells})

    def told(self, answers: list[dict] | None) -> np.ndarray:
        values = np.zeros(len(self.order), np.uint8)
        for answer in answers or ():
            part = answer["part"]
            values[self.order[self.edges[part] : self.edges[part + 1]]] = np.frombuffer(zlib.decompress(answer["answer"]), np.uint8)
        return values


def _answer(table: pa.Table) -> pa.Table:
    """For each hash asked about: whether it recurs, and whether this is the first of several kinds with one core."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
    key, often = np.concatenate(keys), np.concatenate([np.frombuffer(c.as_py(), np.uint8) for c in table.column("often")])
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    state = (np.bincount(which, often) > 1).astype(np.uint8)[which] * np.uint8(_REPEATED)
    core = np.frombuffer(b"".join(c.as_py() for c in table.column("cores")), np.uint64)
    if len(core):
        _, of_core, kinds = np.unique(core[first], return_inverse=True, return_counts=True)
        state[first[kinds[of_core] > 1]] |= np.uint8(_OPEN)
    edges = np.cumsum([0, *map(len, keys)])
    answers = [zlib.compress(state[a:b].tobytes(), 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({"chunk": table.column("chunk"), "part": table.column("part"), "answer": pa.array(answers, pa.binary())})


class _Chunk:
    """The texts of one chunk and their groups of windows."""

    def __init__(self, batch: pa.RecordBatch, row: int, length: int, parts: int):
        self.name, self.doc_ids = batch.column("chunk")[row].as_py(), batch.column("doc_ids")[row].as_py()
        self.offsets = np.frombuffer(batch.column("offsets")[row].as_py(), np.int64)
        self.data = np.frombuffer(zlib.decompress(batch.column("text")[row].as_py()), np.uint8)
        self.length, self.parts = length, parts
        self.first, self.last, anchors = window_groups(self.data, self.offsets, length)
        self.sums = prefix_hash(self.data)
        core = span_hash(self.sums, anchors, anchors + length - length // 2 + 1)
        whole = span_hash(self.sums, self.first, self.last + length) + (anchors - self.first).astype(np.uint64)
        self.kinds, self.speakers, self.kind, self.often = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        self.cores = core[self.speakers]
        self.groups = _Questions(self.cores, parts)

    def ask_groups(self) -> pa.RecordBatch:
        return self.groups.ask(self.name, keys=self.kinds, cores=self.cores, often=np.minimum(self.often, 2).astype(np.uint8))

    def windows(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the windows of open groups; their distinct hashes, which each has, and how many have it."""
        groups = self.speakers[state & _OPEN > 0]
        sizes = self.last[groups] - self.first[groups] + 1
        starts = np.repeat(self.first[groups] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return starts, *np.unique(span_hash(self.sums, starts, starts + self.length), return_inverse=True, return_counts=True)

    def ask_windows(self, groups: list[dict] | None) -> pa.RecordBatch:
        _, hashes, _, often = self.windows(self.groups.told(groups))
        return _Questions(hashes, self.parts).ask(self.name, keys=hashes, cores=hashes[:0], often=np.minimum(often, 2).astype(np.uint8))

    def cut(self, groups: list[dict] | None, windows: list[dict] | None) -> pa.RecordBatch:
        state = self.groups.told(groups)
        starts, hashes, which, _ = self.windows(state)
        starts = starts[(_Questions(hashes, self.parts).told(windows) > 0)[which]]
        again = (state & _REPEATED > 0)[self.kind]
        change = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(change, np.concatenate([self.first[again], starts]), 1)
        np.add.at(change, np.concatenate([self.last[again], starts]) + self.length, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins, ends = runs(gone, self.offsets)
        results = []
        for doc_id, start, end in zip(self.doc_ids, self.offsets[:-1], self.offsets[1:], strict=True):
            mine = slice(*np.searchsorted(begins, [start, end]))
            removed = [{"start": int(a - start), "end": int(b - start)} for a, b in zip(begins[mine], ends[mine], strict=True)]
            kept = self.data[start:end][~gone[start:end]]
            results.append({
                "doc_id": doc_id, "n_bytes": int(end - start), "n_removed": int(end - start) - len(kept), "n_spans": len(removed),
                "kept_sha256": hashlib.sha256(kept.tobytes()).hexdigest(), "removed": removed,
            })
        return pa.RecordBatch.from_pylist(results, _RESULT)


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def remove_repeats(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per text: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed spans.

    A byte goes if any string of ``length`` bytes that covers it starts anywhere else too, in the
    same text or another; every copy goes. Strings never cross texts. Null texts are empty; texts
    shorter than ``length`` stay whole. Other columns are ignored.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = stored(texts.mapInArrow(_chunks, "chunk long, doc_ids array<long>, offsets binary, text binary"), "chunks")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Chunk, dict]]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _Chunk(batch, row, length, parts), {n: batch.column(n)[row].as_py() for n in ("groups", "windows") if n in batch.schema.names}

    def answered(questions: DataFrame, name: str) -> DataFrame:
        answers = stored(questions.groupBy("part").applyInArrow(_answer, "chunk long, part int, answer binary"), name)
        return answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "answer")).alias(name))

    asked = "part int, chunk long, keys binary, cores binary, often binary"
    groups = answered(chunks.mapInArrow(lambda b: (c.ask_groups() for c, _ in each(b)), asked), "groups")
    informed = chunks.join(groups, "chunk", "left")
    windows = answered(informed.mapInArrow(lambda b: (c.ask_windows(**told) for c, told in each(b)), asked), "windows")
    return informed.join(windows, "chunk", "left").mapInArrow(
        lambda b: (c.cut(**told) for c, told in each(b)),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, end: long>>",
    )


def remove_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without any string of 200 bytes that the corpus holds twice."""
    return remove_repeats(documents(spark, folder))
