"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut the same bytes, so each gives a sparse matrix of tokens by bytes. The product
of one with the other's transpose has an entry for every pair of tokens that overlap: how many
bytes they share. Where tokens of both end together, the text falls into groups; the product of
the two matrices of tokens by groups links all tokens of a group. Matrices are in compressed
sparse row form, and products are formed row by row, as in Gustavson's algorithm.

Words repeat, so the distinct words of a slice of texts are aligned once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import SPACE, flat, prefix_hash, slices, span_hash

_REMEMBERED = 1_000_000
_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


@dataclass
class Rows:
    """A sparse matrix by rows: row i has ``values`` in ``columns``, both from ``edges[i]`` to ``edges[i + 1]``."""

    edges: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def transposed(self) -> Rows:
        row = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        order = np.argsort(self.columns, kind="stable")
        edges = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(edges, row[order], self.values[order], len(self.edges) - 1)

    def times(self, other: Rows) -> Rows:
        """Row i of the product adds up the other matrix's rows at row i's columns."""
        reach = np.diff(other.edges)[self.columns]
        total = int(reach.sum())
        step = np.arange(total) - np.repeat(np.cumsum(reach) - reach, reach)
        taken = np.repeat(other.edges[:-1][self.columns], reach) + step
        row = np.repeat(np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges)), reach)
        keys, place = np.unique(row * other.width + other.columns[taken], return_inverse=True)
        values = np.bincount(place, np.repeat(self.values, reach) * other.values[taken], len(keys)).astype(np.int64)
        edges = np.searchsorted(keys, np.arange(len(self.edges)) * other.width)
        return Rows(edges, keys % other.width, values, other.width)


def tokens_by_bytes(ends: np.ndarray) -> Rows:
    """Tokens that lie end to end: each covers the bytes up to its own end."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]), np.arange(size), np.ones(size, np.int64), size)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that overlap, and how many bytes they share."""
    shared = tokens_by_bytes(ends_a).times(tokens_by_bytes(ends_b).transposed())
    return np.repeat(np.arange(len(ends_a)), np.diff(shared.edges)), shared.columns, shared.values


def tokens_by_groups(ends: np.ndarray, cuts: np.ndarray) -> Rows:
    """The group of each token; ``cuts`` are the ends of the groups."""
    return Rows(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), np.ones(len(ends), np.int64), len(cuts))


def group_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens of one group; a group of m and n tokens has m * n, so use it on short texts."""
    cuts = np.intersect1d(ends_a, ends_b)
    shared = tokens_by_groups(ends_a, cuts).times(tokens_by_groups(ends_b, cuts).transposed())
    return np.repeat(np.arange(len(ends_a)), np.diff(shared.edges)), shared.columns


@lru_cache
def _byte_of_character() -> dict[str, int]:
    """The character by which byte-level tokenizers write each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevel:
    """A byte-level tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        known = _byte_of_character()
        size = self.tokenizer.get_vocab_size()
        pieces = (self.tokenizer.id_to_token(i) or "" for i in range(size))
        self.bytes = [bytes(known[c] for c in piece) if all(c in known for c in piece) else piece.encode() for piece in pieces]

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class Pieces:
    """A sentence-piece model that puts a blank before each text; the texts given here begin with it."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode([w[1:] for w in words], num_threads=1)


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return Aligner(ByteLevel(path_a), Pieces(path_b))


class Aligner:
    """Aligns whole texts, looking at each distinct word once.

    Neither tokenizer joins a word to the next across a single blank between two other characters,
    so texts are cut there; the blank belongs to the word behind it.
    """

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b = a, b
        self.sizes = [np.fromiter(map(len, t.bytes), np.int64, len(t.bytes)) for t in (a, b)]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.groups = np.zeros(0, np.uint64), np.zeros(0, object)
        # Per word: tokens of a, tokens of b, groups, links, where its links begin, 1 if its bytes differ.
        self.figures = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)

    def _align(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Figures, groups and links of words that aren't known yet."""
        found, ends, counts = [], [], []
        same = np.ones(len(words), bool)
        raw = [w.encode() for w in words]
        for tokenizer in (self.a, self.b):
            ids = tokenizer.encode(words)
            for n, (word, tokens) in enumerate(zip(raw, ids, strict=True)):
                if b"".join([tokenizer.bytes[i] for i in tokens]) != word:
                    same[n] = False
            found.append(ids)
        for side, ids in enumerate(found):
            ids = [tokens if fits else [] for tokens, fits in zip(ids, same, strict=True)]
            counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found[side] = np.fromiter((i for tokens in ids for i in tokens), np.int64, int(counts[side].sum()))
            ends.append(np.cumsum(self.sizes[side][found[side]]))
        # All words lie end to end, and both tokenizers end where a word ends.
        left, right, _ = overlaps(*ends)
        together = ends[0][left] == ends[1][right]
        left, right = left[together], right[together]
        owner = np.repeat(np.arange(len(words)), counts[0])[left]
        links = np.bincount(owner, minlength=len(words))
        cuts = np.unique(ends[0][left])
        groups: list[str] = []
        text_a, text_b = (list(map(str, ids.tolist())) for ids in found)
        stop_a, stop_b = (np.searchsorted(e, cuts, "right").tolist() for e in ends)
        begin_a = begin_b = 0
        for a, b in zip(stop_a, stop_b, strict=True):
            groups.append(f"{','.join(text_a[begin_a:a])}|{','.join(text_b[begin_b:b])}")
            begin_a, begin_b = a, b
        first_of = np.cumsum(counts[0]) - counts[0]
        of_word = np.searchsorted(first_of, np.searchsorted(ends[0], cuts), "right") - 1
        grouped = np.bincount(of_word, minlength=len(words)) if len(cuts) else np.zeros(len(words), np.int64)
        edges = np.concatenate([[0], np.cumsum(grouped)]).tolist()
        joined = [";".join(groups[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        figures = np.stack([counts[0], counts[1], grouped, links, np.cumsum(links) - links, ~same], axis=1)
        return figures, joined, found[0][left] * len(self.b.bytes) + found[1][right]

    def texts(self, column: pa.Array) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For each text behind its added blank: tokens of a and b, groups and links; the groups; the linked ids."""
        data, offsets = flat(column)
        size = len(offsets) - 1
        if len(data) == 0:
            return np.zeros((size, 4), np.int64), [""] * size, [np.zeros(0, np.int64)] * size
        plain = ~SPACE[data] & (data < 128)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & plain[:-2] & plain[2:]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(span_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > _REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool) if len(self.hashes) == 0 else self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct
        if new.any():
            raw = data.tobytes()
            figures, groups, links = self._align([raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
            figures[:, 4] += len(self.links)
            more = np.empty(len(groups), object)
            more[:] = groups
            self.figures, self.groups = np.insert(self.figures, at[new], figures, axis=0), np.insert(self.groups, at[new], more)
            self.hashes, self.links = np.insert(self.hashes, at[new], distinct[new]), np.concatenate([self.links, links])
        at = np.searchsorted(self.hashes, distinct)[which]
        figures = self.figures[at]
        edges = np.searchsorted(starts, offsets)
        before = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(figures, axis=0)])
        # What a tokenizer doesn't give back byte for byte spoils the whole text.
        spoilt = before[edges[1:], 5] > before[edges[:-1], 5]
        totals = np.where(spoilt[:, None], 0, before[edges[1:], :4] - before[edges[:-1], :4])
        texts = self.groups[at].tolist()
        groups = ["" if bad else ";".join(texts[a:b]) for bad, a, b in zip(spoilt, edges[:-1], edges[1:], strict=True)]
        counts = figures[:, 3]
        taken = np.repeat(figures[:, 4] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        linked, edge = self.links[taken], before[edges, 3]
        return totals, groups, [linked[:0] if bad else linked[a:b] for bad, a, b in zip(spoilt, edge[:-1], edge[1:], strict=True)]


def align(rows: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of every text: doc_id, n_a, n_b, n_groups, n_links, groups, links.

    Both tokenizers see the text behind one added blank. ``groups`` lists the ids of each group
    (``a1,a2|b1;a3|b2``); ``links`` packs the pairs that end together, each as 32 or 64 bits that
    hold id a times the size of vocabulary b plus id b. Null and empty texts, and those that a
    tokenizer doesn't give back byte for byte, have no tokens. Other columns are ignored.
    """
    texts = rows.select(F.col("doc_id").cast("long"), F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(path_a, path_b)
        packed = link_type(len(both.a.bytes), len(both.b.bytes))
        for part in slices(batches):
            totals, groups, links = both.texts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(totals[:, i]) for i in range(4)), pa.array(groups, pa.string()), pa.array([x.astype(packed).tobytes() for x in links], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    return texts.mapInArrow(run, _DOCUMENT)


def link_type(size_a: int, size_b: int) -> np.dtype:
    return np.dtype("<u4" if size_a * size_b <= 1 << 32 else "<u8")


def count_links(aligned: DataFrame, packed: np.dtype) -> DataFrame:
    """How often each pair of ids is linked in all texts: pair, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.int64), np.zeros(0, np.int64))

        for batch in batches:
            pairs, n = np.unique(np.frombuffer(flat(batch.column("links"))[0].tobytes(), packed), return_counts=True)
            keys, place = np.unique(np.concatenate([total[0], pairs.astype(np.int64)]), return_inverse=True)
            total = keys, np.bincount(place, np.concatenate([total[1], n]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, total)], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """Replace the links by n_best (those whose pair is the most frequent of its id b) and count_sum.

    Of two tokens that end together one is the end of the other. So there are no more different
    pairs than the vocabularies' tokens have bytes, whatever the size of the corpus, and the table
    of their counts can go to every task.
    """
    packed = link_type(size_a, size_b)
    table = count_links(aligned, packed).orderBy("pair").toArrow()
    pairs, counts = (table.column(n).to_numpy().astype(np.int64) for n in ("pair", "n"))
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs.astype(packed), counts, counts == highest[pairs % size_b]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for part in slices(batches, "links"):
            data, offsets = flat(part.column("links"))
            at = np.searchsorted(pairs, np.frombuffer(data.tobytes(), packed))
            edges = offsets // packed.itemsize
            good, total = (np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)]) for values in (best, counts))
            names = [n for n in part.schema.names if n != "links"]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in names), *(pa.array(sums[edges[1:]] - sums[edges[:-1]]) for sums in (good, total))],
                [*names, "n_best", "count_sum"],
            )

    schema = ", ".join(f"{name} {kind}" for name, kind in aligned.dtypes if name != "links")
    return aligned.mapInArrow(rate, f"{schema}, n_best long, count_sum long")


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    The folder ``tokenizers`` (TOKENIZER_DIR unless named) holds byte_bpe_50k.json and piece_bpe_32k.model.
    """
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(place, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = stored(align(documents(spark, folder), *paths).select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned")
    sizes = [len(t.bytes) for t in (ByteLevel(paths[0]), Pieces(paths[1]))]
    return rate_links(found, *sizes).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
