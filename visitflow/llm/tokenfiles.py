"""Token ids of a corpus in compact binary files that open at any document.

A file holds the ids of consecutive documents end to end (16 bits each where the vocabulary
allows, else 32) and two Elias-Fano coded sequences: where each document ends, and the document
identifiers. A sequence of n values below u takes about n * (2 + log2(u / n)) bits: the low bits of
every value packed side by side, the high bits in unary. The position of the i-th set bit in the
unary part gives value i, so no table of 64-bit offsets is stored.

Layout, little-endian: ``EFTOKENS``, then six 64-bit numbers (documents, ids, bytes per id,
null identifiers, smallest identifier, length of the first coded sequence), the two coded
sequences, the ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import SPACE, flat, prefix_hash, slices, span_hash
from visitflow.session import scratch_dir

_MAGIC = b"EFTOKENS"
_HEAD = struct.Struct("<8s6q")
_REMEMBERED = 4_000_000
END_ID = 0


class EliasFano:
    """A non-decreasing sequence of numbers from 0, in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self._ones: np.ndarray | None = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        if count == 0:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        values = values.astype(np.uint64)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places, each from one set bit and its own low bits."""
        if self._ones is None:
            self._ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        index = np.asarray(index, np.int64)
        values = (self._ones[index] - index) << self.low_bits
        for place in range(self.low_bits):
            bit = index * self.low_bits + place
            values |= ((self.low[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(np.int64) << place
        return values

    def to_bytes(self) -> bytes:
        return struct.pack("<4q", self.count, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high = struct.unpack_from("<4q", data)
        parts = np.frombuffer(data, np.uint8, low + high, 32)
        return cls(count, low_bits, parts[:low], parts[low:])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return Encoder(path)


class Encoder:
    """Encodes whole texts with a tokenizer, asking it about each distinct word once.

    Byte-level tokenizers never join a word to the next across a single blank between two other
    characters, so texts are cut there; the blank belongs to the word behind it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.width == 2 else np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for ids in found for i in ids), self.ids.dtype, int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths + len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.lengths = (
            np.insert(old, at, more) for old, more in ((self.hashes, hashes), (self.starts, starts), (self.lengths, lengths))
        )
        self.ids = np.concatenate([self.ids, new])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin."""
        data, offsets = flat(column)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = SPACE[data]
        # Characters beyond ASCII may be white space too, so they don't make a cut.
        plain = ~space & (data < 128)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & plain[:-2] & plain[2:]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hash(prefix_hash(data), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        unknown = np.ones(len(distinct), bool) if len(self.hashes) == 0 else self.hashes[at] != distinct
        if unknown.any():
            raw = data.tobytes()
            self._learn(distinct[unknown], [raw[a:b].decode() for a, b in zip(starts[first[unknown]], ends[first[unknown]], strict=True)])
        at = np.searchsorted(self.hashes, distinct)[which]
        lengths = self.lengths[at]
        total = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at] - (total - lengths), lengths) + np.arange(total[-1])]
        return ids, np.concatenate([[0], total])[np.searchsorted(starts, offsets)]


def write_file(path: str, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
    """Write one file whole or not at all; ``doc_ids`` ascend, nulls first."""
    known = doc_ids.drop_null().to_numpy().astype(np.int64)
    base = int(known[0]) if len(known) else 0
    bounds = EliasFano.encode(ends).to_bytes()
    names = EliasFano.encode(known.astype(np.uint64) - np.uint64(base % (1 << 64))).to_bytes()
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(place))
    unfinished = f"{place}.{os.getpid()}.part"
    with store.open_output_stream(unfinished) as out:
        out.write(_HEAD.pack(_MAGIC, len(ends), len(ids), ids.dtype.itemsize, doc_ids.null_count, base, len(bounds)))
        out.write(bounds)
        out.write(names)
        out.write(ids.tobytes())
    store.move(unfinished, place)


def read_file(path: str) -> tuple[pa.Array, EliasFano, np.ndarray]:
    """Document identifiers, where each document ends, and the ids of one file."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place) as source:
        data = source.read()
    magic, count, size, width, nulls, base, length = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError(f"{path} is not a token file")
    bounds, names = (EliasFano.from_bytes(data[at:]) for at in (_HEAD.size, _HEAD.size + length))
    known = names.select(np.arange(names.count)) + base
    ids = np.frombuffer(data, f"<u{width}", size, len(data) - size * width)
    return pa.concat_arrays([pa.nulls(nulls, pa.int64()), pa.array(known, pa.int64())]), bounds, ids


def write_tokens(rows: DataFrame, tokenizer: str, folder: str, ids_per_file: int = 1 << 24) -> DataFrame:
    """Write all texts in ascending doc_id order; returns a stored list of files: part, file, path, documents, ids.

    Every document ends with id 0. Null and empty texts hold that id alone; null identifiers come
    first and rows that share one follow each other. A task that is repeated writes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        kept: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        number = held = 0
        part = None

        def finish() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{number:05d}.bin"
            ends = np.cumsum(np.concatenate([lengths for _, lengths, _ in kept]))
            write_file(path, pa.concat_arrays([names for names, _, _ in kept]), np.concatenate([ids for _, _, ids in kept]), ends)
            return pa.RecordBatch.from_pylist([{"part": part, "file": number, "path": path, "documents": len(ends), "ids": int(ends[-1])}])

        for piece in slices(batches):
            part = piece.column("part")[0].as_py()
            ids, bounds = words.encode(piece.column("text"))
            ids = np.insert(ids, bounds[1:], END_ID).astype(f"<u{words.width}")
            kept.append((piece.column("doc_id"), np.diff(bounds) + 1, ids))
            held += len(ids)
            if held >= ids_per_file:
                yield finish()
                kept, number, held = [], number + 1, 0
        if kept:
            yield finish()

    ordered = (
        rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    return stored(ordered.mapInArrow(write, "part long, file long, path string, documents long, ids long"), "token-manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                names, bounds, ids = read_file(path)
                ends = bounds.select(np.arange(bounds.count))
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([names, pa.array(starts + before), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file of many documents.
    placed = manifest.selectExpr("part", "file", "path", "sum(ids) OVER (ORDER BY part, file) - ids AS before")
    return placed.repartition("part", "file").select("path", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token files of all documents, read back. The tokenizer is byte_bpe_50k.json in TOKENIZER_DIR unless named."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(write_tokens(documents(spark, folder), path, scratch_dir(spark, "tokens")))
