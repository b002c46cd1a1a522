"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Words and runs of punctuation are tokens; single tokens and pairs hash to a fixed number of
weights. A text's features are damped counts scaled to unit length, so its length doesn't decide.
Training follows the regularised leader one text after another and leaves most weights at
exactly zero; scoring is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from visitflow.llm.storage import documents
from visitflow.llm.textbytes import flat, mix, prefix_hash, runs, slices, span_hash

WEIGHTS = 1 << 20
TRAINING_ROWS = 20_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = ~_LETTER[33:127]
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1


def features(column: pa.Array, size: int = WEIGHTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's begin."""
    data, offsets = flat(column)
    sums = prefix_hash(data)
    letters, marks = runs(_LETTER[data], offsets), runs(_MARK[data], offsets)
    starts, ends = np.concatenate([letters[0], marks[0]]), np.concatenate([letters[1], marks[1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    tokens = span_hash(sums, starts, ends)
    rows = np.searchsorted(offsets, starts, "right") - 1
    # The shape of a token (all capitals or not, its kind and length) says what rare words can't.
    capitals = np.concatenate([[0], np.cumsum(_UPPER[data])])
    upper = np.minimum(capitals[ends] - capitals[starts], 2)
    shapes = mix(((_MARK[data[starts]].astype(np.int64) * 3 + upper) * 32 + np.minimum(ends - starts, 31)).astype(np.uint64) + np.uint64(1))
    same = rows[1:] == rows[:-1]
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    pairs[tokens[:-1] == tokens[1:]] = 1  # any word said twice in a row is one feature
    hashes = np.concatenate([tokens, shapes, pairs[same], mix(shapes[:-1] * np.uint64(5) + shapes[1:])[same]])
    owner = np.concatenate([rows, rows, rows[1:][same], rows[1:][same]])
    keys, counts = np.unique(owner.astype(np.uint64) * np.uint64(size) + hashes % np.uint64(size), return_counts=True)
    owner, values = (keys // np.uint64(size)).astype(np.int64), np.log1p(counts)
    norms = np.sqrt(np.bincount(owner, values * values, len(offsets) - 1))
    return (keys % np.uint64(size)).astype(np.int64), values / norms[owner], np.searchsorted(owner, np.arange(len(offsets)))


@dataclass
class Model:
    """Weights by feature number, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        numbers, values, edges = features(column, len(self.weights))
        sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers] * values)])
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[edges[1:]] - sums[edges[:-1]], -35, 35)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], size: int = WEIGHTS, rounds: int = 5, rate: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> Model:
    """Follow the regularised leader over the texts' features, in a fixed random order each round."""
    z, n = np.zeros(size), np.zeros(size)
    bias_z = bias_n = 0.0

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / rate + l2))

    for turn in range(rounds):
        for row in np.random.default_rng(turn).permutation(len(labels)):
            at, x = texts[row]
            w, bias = weight(z[at], n[at]), -bias_z / ((beta + np.sqrt(bias_n)) / rate)
            error = 1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - labels[row]
            gradient = error * x
            seen = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(seen) - np.sqrt(n[at])) / rate * w
            n[at] = seen
            bias_z += error - (np.sqrt(bias_n + error * error) - np.sqrt(bias_n)) / rate * bias
            bias_n += error * error
    return Model(weight(z, n).astype(np.float32), float(-bias_z / ((beta + np.sqrt(bias_n)) / rate)))


def train(rows: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most ``max_rows`` labelled texts, chosen by a hash of their identifier.

    ``labels`` has doc_id and quality (0 or 1; null rows are skipped). One task learns; only the
    weights reach the driver. Without any labelled text every score is 0.5.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for part in slices(batches):
            numbers, values, edges = features(part.column("text"))
            numbers, values = numbers.astype(np.int32), values.astype(np.float32)
            spans = zip(edges[:-1], edges[1:], strict=True)
            known += zip(part.column("doc_id").to_pylist(), part.column("quality").to_pylist(), ((numbers[a:b], values[a:b]) for a, b in spans), strict=True)
        if not known:
            return
        known.sort(key=lambda row: row[:2])
        model = fit([x for _, _, x in known], [label for _, label, _ in known])
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays([pa.array([used.astype(np.int32).tobytes()]), pa.array([model.weights[used].tobytes()]), pa.array([model.bias])], ["used", "weights", "bias"])

    # The sample is bounded, so it may be broadcast and meet in one task.
    sample = (
        rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("long"))), "doc_id")
    )
    found = sample.repartition(1).mapInArrow(learn, "used binary, weights binary, bias double").first()
    weights = np.zeros(WEIGHTS, np.float32)
    if found is not None:
        weights[np.frombuffer(found.used, np.int32)] = np.frombuffer(found.weights, np.float32)
    return Model(weights, found.bias if found is not None else 0.0)


def score(rows: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add a column with the probability that a text is good. Null and empty texts get the bias alone.

    All columns stay; one that already has that name is replaced.
    """
    used = np.flatnonzero(model.weights).astype(np.int32)
    shared = rows.sparkSession.sparkContext.broadcast((used, model.weights[used], len(model.weights), model.bias))
    kept = rows.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, size, bias = shared.value
        weights = np.zeros(size, np.float32)
        weights[used] = values
        for part in slices(batches):
            yield part.append_column(name, pa.array(Model(weights, bias).score(part.column("text"))))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, never learnt from: crc32 of the identifier as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document; labels of held-out documents aren't looked at."""
    rows = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score(rows.select("doc_id", "text"), train(rows, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
