"""Language identification by character language models with interpolated Kneser-Ney smoothing.

Each language has a model of its words, character by character: how likely a character is after
up to four others of the same word. Its statistics lie in sorted arrays of hashes, one per length.
A text belongs to the language whose model needs the fewest bits a character. Texts that this
language's own texts would hardly ever look like are marked as unknown.

Words repeat, so every distinct word is scored once and its bits are looked up from then on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from visitflow.llm.quality import held_out
from visitflow.llm.storage import documents
from visitflow.llm.textbytes import flat, mix, prefix_hash, runs, slices, span_hash

ORDER = 5
TEXTS_PER_LANGUAGE = 4_000
UNKNOWN = "und"
_REMEMBERED = 2_000_000
_START, _END = 1, 2

# Words are runs of ASCII letters and of characters beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _grams(words: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1 to ``order`` characters up to each place of each word, its end included.

    Returns one array per length and the word of every place. Words begin with start marks, so
    what comes before a word is never looked at.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(3)
    width = lengths + order  # order - 1 start marks, the word, an end mark
    owner = np.repeat(np.arange(len(words)), width)
    begins = np.cumsum(width) - width
    place = np.arange(int(width.sum())) - begins[owner]
    codes = np.full(len(owner), _START, np.uint64)
    inside = (place >= order - 1) & (place < width[owner] - 1)
    codes[inside] = letters
    codes[place == width[owner] - 1] = _END
    scored = np.flatnonzero(place >= order - 1)
    hashes = [mix(codes)]
    for _ in range(order - 1):
        longer = hashes[-1].copy()
        longer[1:] = mix(hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:])
        hashes.append(longer)
    # The hash of n characters up to a place is at [n - 1]; contexts end one place earlier.
    return [np.stack([h[scored], np.append(np.uint64(0), h[:-1])[scored]]) for h in hashes], owner[scored]


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), max(0, len(sorted_hashes) - 1))
    return at, sorted_hashes[at] == wanted if len(sorted_hashes) else np.zeros(len(wanted), bool)


@dataclass
class CharacterModel:
    """For each length n: sorted hashes of n characters with their discounted share of what follows
    the first n - 1, and sorted hashes of those with the weight left for shorter histories."""

    shares: list[tuple[np.ndarray, np.ndarray]]
    weights: list[tuple[np.ndarray, np.ndarray]]
    characters: int

    @classmethod
    def fit(cls, words: list[str], counts: np.ndarray, order: int = ORDER) -> CharacterModel:
        """Learn from distinct words and how often each is said.

        The longest sequences count as often as they are said; shorter ones count the different
        characters that come before them. Each length has one absolute discount, n1 / (n1 + 2 n2).
        """
        grams, owner = _grams(words, order)
        shares, weights = [], []
        known = []
        for length in range(order, 0, -1):
            now, before = grams[length - 1][0], grams[length - 2][1] if length > 1 else np.zeros(len(owner), np.uint64)
            hashes, first, which = np.unique(now, return_index=True, return_inverse=True)
            if length == order:
                seen = np.bincount(which, counts[owner], len(hashes))
            else:
                # Each distinct longer sequence is one character before this one.
                longer_first = known[-1]
                seen = np.bincount(which[longer_first], minlength=len(hashes)).astype(float)
            known.append(first)
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, group = np.unique(before[first], return_inverse=True)
            total = np.bincount(group, seen)
            shares.append((hashes, (np.maximum(seen - discount, 0) / total[group]).astype(np.float64)))
            weights.append((contexts, np.bincount(group, np.minimum(seen, discount)) / total))
        return cls(shares[::-1], weights[::-1], len(shares[-1][0]))

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each word takes, its end included."""
        order = len(self.shares)
        grams, owner = _grams(words, order)
        likely = np.full(len(owner), 1 / (self.characters + 1))
        for length in range(1, order + 1):
            at, found = _find(self.shares[length - 1][0], grams[length - 1][0])
            share = np.where(found, self.shares[length - 1][1][at], 0.0)
            context = grams[length - 2][1] if length > 1 else np.zeros(len(owner), np.uint64)
            at, found = _find(self.weights[length - 1][0], context)
            likely = share + np.where(found, self.weights[length - 1][1][at], 1.0) * likely
        return np.bincount(owner, -np.log2(likely), len(words))


class WordScores:
    """The bits of every word under every model, worked out once a word."""

    def __init__(self, models: list[CharacterModel]):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.bits, self.sizes = np.zeros(0, np.uint64), np.zeros((0, len(self.models)), np.float32), np.zeros(0, np.int32)

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each model, and its characters, word ends included. Texts are in lower case."""
        data, offsets = flat(column)
        starts, ends = runs(_LETTER[data], offsets)
        hashes = span_hash(prefix_hash(data), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _REMEMBERED:
            self._forget()
        new = ~_find(self.hashes, distinct)[1]
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)]
            at = np.searchsorted(self.hashes, distinct[new])
            bits = np.stack([model.bits(words) for model in self.models], axis=1).astype(np.float32)
            self.bits = np.insert(self.bits, at, bits, axis=0)
            self.sizes = np.insert(self.sizes, at, [len(w) + 1 for w in words])
            self.hashes = np.insert(self.hashes, at, distinct[new])
        at = np.searchsorted(self.hashes, distinct)[which]
        rows = np.searchsorted(offsets, starts, "right") - 1
        size = len(offsets) - 1
        bits = np.stack([np.bincount(rows, self.bits[at, k], size) for k in range(len(self.models))], axis=1)
        return bits, np.bincount(rows, self.sizes[at], size)


@dataclass
class Languages:
    """One model per language, and how its own texts spread: their mean bits a character, and twice
    the excess over it, times the root of the length, that one text in a thousand has."""

    names: list[str]
    models: list[CharacterModel]
    means: np.ndarray
    limits: np.ndarray


def _learn(names_texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One language's texts, in one task: their number is bounded."""
    counted: dict[str, dict[bytes, int]] = {}
    kept: dict[str, list[pa.Array]] = {}
    for part in slices(names_texts):
        data, offsets = flat(part.column("text"))
        raw = data.tobytes()
        names, held = part.column("lang").to_pylist(), part.column("held").to_pylist()
        starts, ends = runs(_LETTER[data], offsets)
        edges = np.searchsorted(starts, offsets)
        for row, name in enumerate(names):
            if held[row]:
                kept.setdefault(name, []).append(part.column("text").slice(row, 1))
                continue
            counts = counted.setdefault(name, {})
            for a, b in zip(starts[edges[row] : edges[row + 1]].tolist(), ends[edges[row] : edges[row + 1]].tolist(), strict=True):
                word = raw[a:b]
                counts[word] = counts.get(word, 0) + 1
    for name in sorted(counted):
        if not counted[name]:
            continue
        words = sorted(counted[name])
        model = CharacterModel.fit([w.decode() for w in words], np.array([counted[name][w] for w in words], float))
        mean, limit = 0.0, np.inf
        if name in kept:
            bits, sizes = WordScores([model]).texts(pa.concat_arrays(kept[name]))
            some = sizes > 0
            if some.any():
                each = bits[some, 0] / sizes[some]
                mean = float(bits.sum() / sizes.sum())
                limit = max(0.0, 2 * float(np.quantile((each - mean) * np.sqrt(sizes[some]), 0.999)))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([pickle.dumps((model, mean, limit))])], ["lang", "model"])


def train(rows: DataFrame, max_texts: int = TEXTS_PER_LANGUAGE) -> Languages:
    """Learn every language in the column ``lang`` from at most ``max_texts`` of its texts.

    They are chosen by a hash of their doc_id. An eighth of them only serves to find out how far a
    language's texts lie from its model. Rows without language or text aren't learnt from.
    """
    known = rows.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("lang"), "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_texts)
    sample = known.join(chosen, ["lang", "doc_id"]).select("lang", F.lower("text").alias("text"), (F.col("place") % 8 == 0).alias("held"))
    found = sample.repartition("lang").mapInArrow(_learn, "lang string, model binary").orderBy("lang").collect()
    parts = [pickle.loads(row.model) for row in found]
    return Languages([r.lang for r in found], [p[0] for p in parts], np.array([p[1] for p in parts]), np.array([p[2] for p in parts]))


def identify(rows: DataFrame, languages: Languages) -> DataFrame:
    """Add lang_pred, score (0 to 1) and familiar to every row; columns of these names are replaced.

    ``score`` is the probability of the language among those learnt, if all were equally common.
    ``familiar`` is false for texts unlike any of the language's own. Null texts and those
    without any letter are ``und`` with score 0, as are all texts if nothing was learnt. Of
    equally likely languages the first by name wins.
    """
    shared = rows.sparkSession.sparkContext.broadcast(languages)
    kept = rows.drop("lang_pred", "score", "familiar")
    name = "text in lower case"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        scores = WordScores(known.models)
        for part in slices(batches, name):
            texts = part.column(name)
            lettered = ~texts.is_null().to_numpy(zero_copy_only=False)
            best, sure, familiar = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if known.names:
                bits, sizes = scores.texts(texts)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(texts)), best]
                sure = 1 / np.exp2(-np.minimum(bits - least[:, None], 1000)).sum(axis=1)
                far = (least / np.maximum(sizes, 1) - known.means[best]) * np.sqrt(sizes)
                familiar = lettered & (far <= known.limits[best])
            names = [known.names[b] if some and known.names else UNKNOWN for b, some in zip(best, lettered, strict=True)]
            columns = [part.column(i) for i, f in enumerate(part.schema) if f.name != name]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(np.where(lettered, sure, 0.0)), pa.array(familiar)],
                [*(f.name for f in part.schema if f.name != name), "lang_pred", "score", "familiar"],
            )

    # Texts without a letter become null here.
    lettered = kept.withColumn(name, F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))
    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("familiar", BooleanType())]
    return lettered.mapInArrow(run, StructType([*kept.schema, *new]))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; that of held-out documents isn't looked at."""
    rows = documents(spark, folder)
    found = identify(rows.select("doc_id", "text"), train(rows.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "familiar")
