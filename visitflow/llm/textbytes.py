"""Whole texts as flat byte arrays: bounded slices of Arrow batches, words, and hashes of byte spans.

Texts are UTF-8. A word is a maximal run of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), so multi-byte characters are never cut. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache
def _codes(fold_case: bool, seed: int) -> np.ndarray:
    codes = mix(np.arange(1 + 256 * seed, 257 + 256 * seed, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``length + 1`` of each."""
    return _powers(max(SLICE_BYTES * 2, 1 << int(length + 1).bit_length()))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in one array, and where each row begins and ends."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = flat(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def prefix_hash(data: np.ndarray, fold_case: bool = False, seed: int = 0) -> np.ndarray:
    """Running sums from which :func:`span_hash` gets the hash of any span of ``data``.

    Another seed gives hashes of their own: two together make 128 bits.
    """
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_codes(fold_case, seed)[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``; equal bytes give equal hashes anywhere."""
    values = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(values + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of true values that don't cross a row's edge."""
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-folded hashes (A-Z) of all words, with the row where each row's words begin, and word starts."""
    starts, ends = runs(~SPACE[data], offsets)
    hashes = span_hash(prefix_hash(data, fold_case=True), starts, ends)
    return hashes, np.searchsorted(starts, offsets), starts


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words of one text, sorted.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    joined = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        joined = mix(joined + hashes[place : place + count])
    return np.unique(joined + np.uint64(width))
