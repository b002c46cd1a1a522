"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Every distinct set of word shingles gets a signature of minima under random permutations. Sets
that agree on all minima of some band are candidates. Their signatures are compared batch by batch;
a pair is dropped as soon as the posterior probability that it is similar enough falls below a
chosen miss probability. The full shingle sets of the survivors decide.

Buckets of any size stay linear. First every member is only compared with the bucket's hub, the
member that shares most buckets with others; among edited copies of one text that is the text
itself. What is linked then is one component. A member that isn't linked to the hub can only be
linked to one that differs from the hub in the same places, so the rest meet by their differences:
shingles that the hub doesn't have, or that only the hub has. How many of them two texts must share
follows from their numbers, which leaves few to look up. Parities of the sets, whose difference
never exceeds that of the sets themselves, then rule out most pairs before anything else is read.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.components import connected
from visitflow.llm.storage import documents, stored
from visitflow.llm.textbytes import flat, mix, shingles, slices, words

BANDS, ROWS = 32, 5
BATCH = 32
MISS = 1e-6
# Members of smaller buckets are compared directly.
SMALL_BUCKET = 12
PARITIES = 8

_random = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_random[: BANDS * ROWS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_random[BANDS * ROWS :] >> np.uint64(32)).astype(np.uint32)


def signature(members: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each permutation."""
    low = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        least = np.minimum(least, (np.multiply.outer(_FACTORS, low[start : start + 4096]) + _SHIFTS[:, None]).min(axis=1))
    return least


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """For 1, 2, ... batches: the fewest equal minima with which a pair may still be similar enough."""
    similarity = (np.arange(4000) + 0.5) / 4000
    # Only one byte of each minimum is compared, so others agree one time in 256.
    agree = similarity + (1 - similarity) / 256
    limits = []
    for seen in range(BATCH, len(_FACTORS) + 1, BATCH):
        for equal in range(seen + 1):
            weight = equal * np.log(agree) + (seen - equal) * np.log1p(-agree)
            weight = np.exp(weight - weight.max())
            if weight[similarity >= percent / 100].sum() >= miss * weight.sum():
                limits.append(equal)
                break
    return limits


def _identity(members: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return struct.unpack("<qq", hashlib.blake2b(members.tobytes(), digest_size=16).digest())


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    hashes, edges, _ = words(*flat(column))
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        yield shingles(hashes[begin:end], width)


def _survivors(candidates: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    limits = least_matches(percent)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            left, right = (flat(batch.column(n))[0].reshape(batch.num_rows, -1) for n in ("signature_a", "signature_b"))
            alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for turn, limit in enumerate(limits):
                part = slice(turn * BATCH, (turn + 1) * BATCH)
                equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
                stays = equal >= limit
                alive, equal = alive[stays], equal[stays]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    joined = candidates.join(signatures.selectExpr("node AS a", "signature AS signature_a"), "a").join(
        signatures.selectExpr("node AS b", "signature AS signature_b"), "b"
    )
    return joined.select("a", "b", "signature_a", "signature_b").mapInArrow(prune, "a long, b long")


def _with_sets(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Stored pairs a, b with the full sets of both: members_a, members_b."""
    needed = pairs.selectExpr("explode(array(a, b)) AS node").distinct().join(nodes.select("node", "high", "low"), "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [(row, members, _identity(members)) for row, members in enumerate(_sets(part.column("text"), width))]
            # Rows that share an identifier may hold other texts.
            expected = list(zip(part.column("high").to_pylist(), part.column("low").to_pylist(), strict=True))
            found = [(row, members) for row, members, identity in found if identity == expected[row]]
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n).take(rows) for n in ("node", "high", "low")), pa.array([m.tobytes() for _, m in found], pa.binary())], ["node", "high", "low", "members"]
            )

    members = texts.join(needed, texts.doc_id == needed.node).select("node", "high", "low", "text").mapInArrow(sets, "node long, high long, low long, members binary")
    members = stored(members.dropDuplicates(["node", "high", "low"]), "sets")
    return pairs.join(members.selectExpr("node AS a", "members AS members_a"), "a").join(members.selectExpr("node AS b", "members AS members_b"), "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(n)[row].as_py(), np.uint64) for n in ("members_a", "members_b"))
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    keep.append(row)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    joined = _with_sets(stored(pairs, "survivors"), texts, nodes, width)
    return stored(joined.select("a", "b", "members_a", "members_b").mapInArrow(check, "a long, b long"), "links")


def _apart(buckets: DataFrame, component: DataFrame) -> DataFrame:
    """Members, hubs left out, of buckets whose members are in different components: key, size, node, hub, component, main."""
    placed = buckets.join(component, "node", "left").withColumn("component", F.coalesce("component", "node")).where("node != hub")
    shares = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = shares.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
    return placed.join(mixed.where("parts > 1").select("key", "main"), "key")


def _pairs(members: DataFrame) -> DataFrame:
    """All pairs of members of one small bucket that are in different components."""
    few = members.where("component != main").selectExpr("key", "node AS a", "component AS of_a")
    met = few.join(members, "key").where("component != of_a AND (component = main OR a < node)")
    return met.selectExpr("least(a, node) AS a", "greatest(a, node) AS b")


def _differences(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """How texts b differ from their hub a, as far as others must share it.

    Columns: hub, shingle, node, left, weight, spare, size (of the text's set) and its parities,
    which say for 64 * PARITIES classes of shingles whether the text has an odd number of them.

    Let a text lack D shingles of a hub with H and have A others. Two texts with ``weight``
    100 D + p A each are similar by p percent only if they share at least
    (weight + weight - spare) / (100 + p) of their differences, where ``spare`` is (100 - p) H. A
    text whose weight exceeds ``spare`` isn't linked to the hub, and one of the two is such a text.
    Differences are taken in one order; ``left`` counts them from this one on. Two texts that share
    n of them share one that has at least n left in both, so the last ones aren't needed.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                hub, text = (np.frombuffer(batch.column(n)[row].as_py(), np.uint64) for n in ("members_a", "members_b"))
                more, less = np.setdiff1d(text, hub, assume_unique=True), np.setdiff1d(hub, text, assume_unique=True)
                weight, spare = 100 * len(less) + percent * len(more), (100 - percent) * len(hub)
                least = -(-(weight - spare) // 100) if weight > spare else weight // (100 + percent) + 1
                # What the hub lacks is rarer than what it has, so it comes first.
                order = np.concatenate([more, less])
                size = max(0, len(order) - least + 1)
                odd = np.bincount((text % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES) & 1
                figures = [weight, spare, len(text), *np.packbits(odd.astype(np.uint8)).view(np.int64)]
                found.append((size, order[:size].view(np.int64), len(order) - np.arange(size), figures))
            if not found:
                continue
            sizes = [f[0] for f in found]
            rows = np.repeat(np.arange(len(sizes)), sizes)
            shared, left = (np.concatenate([f[i] for f in found]) for i in (1, 2))
            figures = np.array([f[3] for f in found], np.int64)[rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(pa.array(rows)), pa.array(shared), batch.column("b").take(pa.array(rows)), pa.array(left), *map(pa.array, figures.T)], names
            )

    names = ["hub", "shingle", "node", "left", "weight", "spare", "size", *(f"parity{i}" for i in range(PARITIES))]
    joined = _with_sets(stored(pairs, "around-hubs"), texts, nodes, width).select("a", "b", "members_a", "members_b")
    return stored(joined.mapInArrow(differ, ", ".join(f"{name} long" for name in names)), "differences")


def _families(differences: DataFrame, met: DataFrame) -> DataFrame:
    """Compare texts apart from their hub with the hubs of those that share a difference: one linked to it, one not."""
    ranked = differences.join(met, "node").withColumn("far", F.expr("weight > spare"))
    best = ranked.groupBy("hub", "shingle", "far").agg(F.max(F.struct("met", "node"))["node"].alias("other"))
    far = ranked.where("far").select("hub", "shingle", "node").join(best.drop("far"), ["hub", "shingle"]).where("node != other")
    return far.selectExpr("least(node, other) AS a", "greatest(node, other) AS b")


def _by_differences(differences: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts in different components that may share enough of their differences from a hub."""
    placed = differences.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    own = ["left", "weight", "size", "component", *(f"parity{i}" for i in range(PARITIES))]
    far = placed.where("weight > spare").selectExpr("hub", "shingle", "node AS a", *(f"{name} AS {name}_a" for name in own))
    enough = f"{100 + percent} * least(left, left_a) >= weight + weight_a - spare"
    apart = " + ".join(f"bit_count(parity{i} ^ parity{i}_a)" for i in range(PARITIES))
    close = f"{100 + percent} * ({apart}) <= {100 - percent} * (size + size_a)"
    met = far.join(placed, ["hub", "shingle"]).where(f"component != component_a AND {enough} AND {close}")
    return met.selectExpr("least(a, node) AS a", "greatest(a, node) AS b")


def near_duplicates(rows: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose word shingles overlap by ``percent`` of their union: doc_id, n_shingles, component_id, kept.

    Links are transitive. ``component_id`` is the smallest doc_id of the group, and that document
    is kept. Texts of fewer than ``width`` words have their whole sequence as one shingle. Null,
    empty and blank texts link with nothing. Rows that share an identifier are one document when
    any of them links. Rows without an identifier are always kept. Other columns are ignored.
    """
    texts = rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(BANDS, dtype=np.uint64)
        for part in slices(batches):
            identities, sizes, keys, signatures = [], [], [], []
            for members in _sets(part.column("text"), width):
                minima = signature(members)
                key = salt.copy()
                for column in minima.reshape(BANDS, ROWS).T:
                    key = mix(key * np.uint64(31) + column)
                identities.append(_identity(members) if len(members) else (None, None))
                sizes.append(len(members))
                keys.append(key.view(np.int64))
                signatures.append(minima.astype(np.uint8).tobytes())
            high, low = (pa.array([i[n] for i in identities], pa.int64()) for n in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), high, low, pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "high", "low", "n_shingles", "keys", "signature"],
            )

    signed = stored(texts.mapInArrow(sign, "doc_id long, high long, low long, n_shingles long, keys array<long>, signature binary"), "signatures")
    # Equal sets are one node from here on, named by their smallest doc_id.
    nodes = stored(
        signed.where("high IS NOT NULL AND doc_id IS NOT NULL").groupBy("high", "low")
        .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"), F.first("signature").alias("signature")),
        "nodes",
    )
    banded = nodes.select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(banded.join(shared, "key"), "shared-bands")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    buckets = stored(members.join(hubs, "key"), "buckets")

    def linked(pairs: DataFrame) -> DataFrame:
        return _confirmed(_survivors(pairs.where("a != b").distinct(), nodes, percent), texts, nodes, width, percent)

    links = linked(buckets.selectExpr("hub AS a", "node AS b"))
    component = stored(connected(links), "components")
    apart = stored(_apart(buckets, component), "apart")
    crowded = apart.where(F.col("size") > SMALL_BUCKET).selectExpr("hub AS a", "node AS b").distinct()
    differences = _differences(crowded, texts, nodes, width, percent)
    late = linked(_pairs(apart.where(F.col("size") <= SMALL_BUCKET)).union(_families(differences, met)))
    if not late.isEmpty():
        component = stored(connected(late.union(component.selectExpr("node AS a", "component AS b"))), "components")
    last = linked(_by_differences(differences, component, percent))
    if not last.isEmpty():
        component = stored(connected(last.union(component.selectExpr("node AS a", "component AS b"))), "components")
    named = nodes.join(component, "node", "left").select("high", "low", F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, ["high", "low"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share four fifths of their word pairs."""
    return near_duplicates(documents(spark, folder), width=2)
