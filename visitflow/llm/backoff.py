"""Katz back-off language model over word pairs: learn from some texts, score all.

Texts are packed into chunks that hold each distinct word once. For every distinct word, and then
for every distinct pair of words, a chunk asks the partition that owns it, and gets an answer of its
own: a word found in every text costs one entry per chunk, never one per occurrence.

All pairs that begin with one word lie in one partition, which answers with their counts and with a
few sums for each first word. Counts are discounted by Good-Turing, from the counts of counts of all
partitions together, so scores don't depend on how words are dealt out. What the discounts free is
spread over the words never seen behind a word, in proportion to their own probability. The back-off
weight makes the probabilities of each context sum to one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import flat, slices, words

CHUNK_TOKENS = 1_500_000
DISCOUNTED = 5
_END = np.uint64(0x656E64206F662074)
_CHUNK = "chunk long, doc_ids array<long>, learns array<boolean>, lengths binary, vocabulary binary, tokens binary"


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with all their lowest bytes first, then all the next: high bytes are mostly alike."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes, size = np.frombuffer(zlib.decompress(data), np.uint8), np.dtype(kind).itemsize
    return planes.reshape(size, len(planes) // size).T.copy().view(kind).ravel()


def _by_frequency(counts: np.ndarray) -> np.ndarray:
    """The rank of each count, the largest first."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[list, list, np.ndarray, np.ndarray]] = []

    def finish() -> pa.RecordBatch:
        tokens = np.concatenate([h[3] for h in held])
        distinct, local, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        ranks = _by_frequency(counts)
        vocabulary = np.empty_like(distinct)
        vocabulary[ranks] = distinct
        columns = [
            int.from_bytes(os.urandom(8), "little", signed=True), [i for h in held for i in h[0]], [i for h in held for i in h[1]],
            np.concatenate([h[2] for h in held]).astype(np.int32).tobytes(), vocabulary.tobytes(), _pack(ranks[local].astype(np.int32)),
        ]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in _CHUNK.split(", ")])

    for part in slices(batches):
        hashes, edges, _ = words(*flat(part.column("text")))
        held.append((part.column("doc_id").to_pylist(), part.column("learns").to_pylist(), np.diff(edges) + 1, np.insert(hashes, edges[1:], _END)))
        if sum(len(h[3]) for h in held) >= CHUNK_TOKENS:
            yield finish()
            held = []
    if held:
        yield finish()


class _Chunk:
    """One chunk's words, pairs, and how often the texts to learn from have them."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        value = {n: batch.column(n)[row].as_py() for n in ("doc_ids", "learns", "lengths", "vocabulary", "tokens")}
        self.doc_ids, self.learns = value["doc_ids"], np.array(value["learns"], bool)
        self.lengths = np.frombuffer(value["lengths"], np.int32)
        self.vocabulary = np.frombuffer(value["vocabulary"], np.uint64)
        self.tokens = _unpack(value["tokens"], np.int32).astype(np.int64)
        self.learnt = np.repeat(self.learns, self.lengths)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.learnt], minlength=len(self.vocabulary)).astype(np.uint32)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and second word and count of each distinct pair; which pair each token ends. Texts begin behind an end."""
        before = np.concatenate([np.flatnonzero(self.vocabulary == _END), self.tokens[:-1]])
        size = len(self.vocabulary)
        codes, which = np.unique(before * size + self.tokens, return_inverse=True)
        return codes // size, codes % size, np.bincount(which[self.learnt], minlength=len(codes)).astype(np.uint32), which


def _gather(answers: list[dict], owners: np.ndarray, kind: type, field: str = "answer") -> np.ndarray:
    """Put the answers of all partitions back into the order of the questions."""
    values = np.zeros(len(owners), kind)
    for answer in answers:
        values[owners == answer["part"]] = _unpack(answer[field], kind)
    return values


def _count_words(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Answer every chunk with the counts of its words, and with a number for each: small for frequent words."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        counts = np.concatenate([_unpack(c.as_py(), np.uint32) for c in table.column("counts")])
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
        edges = np.cumsum([0, *map(len, keys)])
        part = table.column("part")[0].as_py()
        numbers = _by_frequency(totals) * parts + part

        def answers(values: np.ndarray) -> pa.Array:
            return pa.array([*(_pack(values[which[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)), None], pa.binary())

        return pa.table({
            "chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(keys) + 1), pa.int32()),
            "answer": answers(totals), "numbers": answers(numbers),
            "tokens": pa.array([0] * len(keys) + [int(totals.sum())]), "types": pa.array([0] * len(keys) + [int((totals > 0).sum())]),
        })

    return run


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many pairs occur 0, 1, 2, ... times; the last number is of all that occur more than DISCOUNTED + 1 times."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)


def discounts(having: np.ndarray) -> np.ndarray:
    """The share of a count that stays, for counts from 0 to DISCOUNTED, by the counts of counts; larger ones stay whole."""
    shares = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * having[DISCOUNTED + 1] / max(having[1], 1)
    for count in range(1, DISCOUNTED + 1):
        turing = (count + 1) * having[count + 1] / max(having[count], 1) / count
        share = (turing - rest) / (1 - rest) if rest < 1 else 0.0
        # Too few pairs for an estimate: take half an occurrence off.
        shares[count] = share if 0 < share < 1 else (count - 0.5) / count
    return shares


def contexts(first: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The context of each distinct pair, sorted by first word, and what the back-off weight of each context needs.

    That is its occurrences and how many of its pairs occur 1 to DISCOUNTED times (one column each), and
    the sum of ``lower``, the second word's own probability, over the words seen behind it.
    """
    context = np.cumsum(np.append(False, first[1:] != first[:-1]))
    few = [np.bincount(context, counts == count) for count in range(1, DISCOUNTED + 1)]
    return context, np.stack([np.bincount(context, counts), *few], axis=1).astype(np.int64), np.bincount(context, lower * (counts > 0))


def back_off(context: np.ndarray, sums: np.ndarray, seen: np.ndarray, counts: np.ndarray, lower: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log10 probability of each pair, from what :func:`contexts` gives and the discounts.

    A context's total has one more than its counts, so that some probability is always left.
    """
    totals = sums[:, 0] + 1
    freed = sums[:, 1:] @ (np.arange(1, DISCOUNTED + 1) * (1 - shares[1:]))
    weights = (1 + freed) / totals / (1 - seen)
    direct = counts * np.where(counts <= DISCOUNTED, shares[np.minimum(counts, DISCOUNTED)], 1.0) / totals[context]
    return np.log10(np.where(counts > 0, direct, weights[context] * lower))


def pair_probabilities(first: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Log10 probability of each distinct pair of a whole corpus, sorted by first word; ``lower`` is the second word's own."""
    return back_off(*contexts(first, counts, lower), counts, lower, discounts(counts_of_counts(counts)))


def _count_pairs(tokens: int, types: int) -> Callable[[pa.Table], pa.Table]:
    """Answer every chunk with the counts of its pairs and the sums of their contexts; one more row has the counts of counts."""

    def run(table: pa.Table) -> pa.Table:
        cells = table.to_pylist()
        runs = [_unpack(c["runs"], np.int32) for c in cells]
        first = np.concatenate([np.repeat(_unpack(c["firsts"], np.int64), r) for c, r in zip(cells, runs, strict=True)])
        seconds = [_unpack(c["seconds"], np.int64) for c in cells]
        second, edges = np.concatenate(seconds), np.cumsum([0, *map(len, seconds)])
        counts = np.concatenate([_unpack(c["counts"], np.uint32) for c in cells]).astype(np.int64)
        known = np.concatenate([_unpack(c["known"], np.int64) for c in cells])
        order = np.lexsort((second, first))
        new = np.append(True, (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1]))
        begins = np.flatnonzero(new)
        totals = np.add.reduceat(counts[order], begins)
        context, sums, seen = contexts(first[order][begins], totals, (known[order][begins] + 1) / (tokens + types + 1))
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        asked = [context[pair[a + np.cumsum(r) - r]] for a, r in zip(edges[:-1], runs, strict=True)]
        return pa.table({
            "chunk": pa.array([*(c["chunk"] for c in cells), None], pa.int64()), "part": pa.array([*(c["part"] for c in cells), None], pa.int32()),
            "answer": pa.array([*(_pack(totals[pair[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)), None], pa.binary()),
            "sums": pa.array([*(_pack(sums[c].T.ravel()) for c in asked), None], pa.binary()),
            "seen": pa.array([*(_pack(seen[c]) for c in asked), None], pa.binary()),
            "having": pa.array([*(None for _ in cells), counts_of_counts(totals).tolist()], pa.list_(pa.int64())),
        })

    return run


def score(rows: DataFrame, learns: Column) -> DataFrame:
    """Score every text with a model of those for which ``learns`` is true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score (log10). Tokens are
    words with A-Z in lower case and one end per text, so null and empty texts have one token. All
    unknown words are one event. Other columns are ignored; an empty table gives no rows.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(
        rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(True)).alias("learns")).mapInArrow(_chunks, _CHUNK),
        "chunks",
    )

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row)
                owners, counts = chunk.vocabulary % np.uint64(parts), chunk.word_counts()
                for part in np.unique(owners):
                    mine = owners == part
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part)], pa.int32()), batch.column("chunk").slice(row, 1), pa.array([chunk.vocabulary[mine].tobytes()]), pa.array([_pack(counts[mine])])],
                        ["part", "chunk", "keys", "counts"],
                    )

    counted = stored(
        chunks.mapInArrow(ask_words, "part int, chunk long, keys binary, counts binary").groupBy("part")
        .applyInArrow(_count_words(parts), "chunk long, part int, answer binary, numbers binary, tokens long, types long"),
        "word-counts",
    )
    total = counted.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types = total.tokens or 0, total.types or 0
    known = counted.where("chunk IS NOT NULL").groupBy("chunk").agg(F.collect_list(F.struct("part", "answer", "numbers")).alias("words"))
    informed = chunks.join(known, "chunk")

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row)
                owners = chunk.vocabulary % np.uint64(parts)
                answers = batch.column("words")[row].as_py()
                known, numbers = _gather(answers, owners, np.int64), _gather(answers, owners, np.int64, "numbers")
                first, second, counts, _ = chunk.pairs()
                for part in np.unique(owners[first]):
                    mine = owners[first] == part
                    firsts, runs = np.unique(first[mine], return_counts=True)
                    values = [_pack(numbers[firsts]), _pack(runs.astype(np.int32)), _pack(numbers[second[mine]]), _pack(counts[mine]), _pack(known[second[mine]])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part)], pa.int32()), batch.column("chunk").slice(row, 1), *(pa.array([v], pa.binary()) for v in values)],
                        ["part", "chunk", "firsts", "runs", "seconds", "counts", "known"],
                    )

    paired = stored(
        informed.mapInArrow(ask_pairs, "part int, chunk long, firsts binary, runs binary, seconds binary, counts binary, known binary")
        .groupBy("part").applyInArrow(_count_pairs(tokens, types), "chunk long, part int, answer binary, sums binary, seen binary, having array<long>"),
        "pair-counts",
    )
    # One short row per partition.
    having = sum((np.array(r.having) for r in paired.where("chunk IS NULL").select("having").collect()), np.zeros(DISCOUNTED + 3))
    shares = discounts(having)
    answers = paired.where("chunk IS NOT NULL").groupBy("chunk").agg(F.collect_list(F.struct("part", "answer", "sums", "seen")).alias("pairs"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row)
                owners = chunk.vocabulary % np.uint64(parts)
                words_known = _gather(batch.column("words")[row].as_py(), owners, np.int64)
                known = words_known[chunk.tokens]
                first, second, _, which = chunk.pairs()
                pairs, (firsts, context) = batch.column("pairs")[row].as_py(), np.unique(first, return_inverse=True)
                sums = np.zeros((len(firsts), DISCOUNTED + 1), np.int64)
                for answer in pairs:
                    sums[owners[firsts] == answer["part"]] = _unpack(answer["sums"], np.int64).reshape(DISCOUNTED + 1, -1).T
                seen, counts = _gather(pairs, owners[firsts], float, "seen"), _gather(pairs, owners[first], np.int64)
                scores = back_off(context, sums, seen, counts, (words_known[second] + 1) / (tokens + types + 1), shares)[which]
                text = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
                size = len(chunk.lengths)
                base = np.bincount(text, np.log10((known + 1) / (tokens + types + 1)), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk.doc_ids, pa.int64()), pa.array(~chunk.learns), pa.array(chunk.lengths.astype(np.int64)),
                     pa.array(np.bincount(text, known > 0, size).astype(np.int64)), pa.array(np.full(size, tokens)), pa.array(base), pa.array(np.bincount(text, scores, size))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return informed.join(answers, "chunk").mapInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, scored by a model of six sevenths of them (crc32 of the identifier modulo 7 is not 2)."""
    return score(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
