"""Corpus operators against brute force, on small tables made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from visitflow.llm import (
    backoff,
    decontaminate,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    repeats,
    sharding,
    tokenfiles,
)

SCHEMA = "doc_id long, text string, source string, score double, slot int, shard string, row string"
rng = np.random.default_rng(7)
VOCABULARY = ["the", "of", "été", "日本", *(f"w{i}" for i in range(300))]


def prose(count: int) -> str:
    return " ".join(VOCABULARY[i] for i in rng.integers(0, len(VOCABULARY), count))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, long and degenerate texts."""
    base, passage = prose(120), prose(60)
    edited = base.split()
    edited[50] = "changed"
    texts = [base, base, " ".join(edited), base.upper(), passage + "\n" + prose(40), prose(30) + "\n" + passage, "", None, " \n ", "a" * 900, "x", prose(9000)]
    line = "This line of more than forty characters stands in many texts"
    texts += [f"{prose(8)}\n  {line.upper() if i % 2 else line}\t\n{prose(5)}" for i in range(7)]
    rows = [(i * 3 - 5, text) for i, text in enumerate(texts)]
    return [*rows, rows[4], rows[0]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "big" if n % 3 else None, 1.0, 2, "s", "r") for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_match_brute_force(documents, nothing, rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(text[k : k + 200] for text in texts for k in range(len(text) - 199))
    expected = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected.append((doc_id, len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(documents).collect()]
    assert sorted(found) == sorted(expected)
    assert repeats.remove_repeats(nothing).count() == 0


def test_recurring_lines_match_brute_force(documents, nothing, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert last
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), doc_id) == doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.dedupe_lines(documents).collect()]
    assert sorted(found) == sorted(expected)
    assert line_dedup.dedupe_lines(nothing).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(documents, nothing, rows, width):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        runs = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        sets[doc_id] = runs
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_dedup.near_duplicates(documents, width).collect()}
    assert found == {i: (group[i], len(sets[i]), group[i] == i) for i in sets}
    assert near_dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: exact_dedup.sha256(text).substr(1, 1)])
def test_exact_copies_even_when_digests_collide(documents, rows, tmp_path, digest):
    path = str(tmp_path / "documents.parquet")
    documents.write.parquet(path)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = exact_dedup.find_copies(documents.sparkSession, path, digest).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        assert (r.keep_id, r.group_size) == (max(by_digest[r.text_sha256]), len(by_digest[r.text_sha256]))


def test_dedup_state_takes_late_files(spark, tmp_path):
    path, state = tmp_path / "in", str(tmp_path / "state")
    for turn, age in enumerate((0, 40 * 86400)):
        spark.createDataFrame([(turn, "a")], "doc_id long, text string").write.mode("append").parquet(str(path))
        for file in path.glob("*.parquet"):
            if age and file.stat().st_mtime > newest:
                os.utime(file, (newest - age, newest - age))
        newest = max(file.stat().st_mtime for file in path.glob("*.parquet"))
        entries = exact_dedup.fold_into_state(spark, str(path), state).collect()
    assert [r.rows for r in entries] == [2]


def test_special_tokens_in_texts_keep_their_ids(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenfiles.Encoder(path)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>\n\ny"]
    ids, edges = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert 50256 in ids


def test_dedup_state_takes_only_new_files(spark, tmp_path):
    path, state = str(tmp_path / "in"), str(tmp_path / "state")
    for turn, rows in enumerate(([(1, "a"), (2, "b")], [(3, "a")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.mode("append").parquet(path)
        entries = {r.keeper.id: r.rows for r in exact_dedup.fold_into_state(spark, path, state).collect()}
        assert entries == ({1: 1, 2: 1}, {3: 2, 2: 1})[turn]


def test_benchmark_passage_with_replaced_words(spark, documents, nothing):
    item = prose(30).split()
    altered = [w if k % 7 else "other" for k, w in enumerate(item)]
    rows = [(1, prose(50) + " " + " ".join(altered) + " " + prose(5)), (2, prose(90)), (3, None), (4, " ".join(item[:9]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_overlaps(table, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found] == [(1, 7, 51, 79)]
    assert decontaminate.find_overlaps(nothing, items).count() == 0
    assert decontaminate.find_overlaps(documents, items.limit(0)).count() == 0


@pytest.mark.parametrize(("window", "equal"), [(10, 0.8), (12, 0.75)])
def test_benchmark_passage_wherever_words_are_replaced(spark, window, equal):
    # Made up: no word occurs twice. Every item is altered in every way that still counts.
    items, rows = [], [(0, "s0 s1 s2 s3 s4 s5 s6")]
    for length in range(8, window + 1):
        item = [f"i{length}w{k}" for k in range(length)]
        items.append((length, " ".join(item)))
        for places in combinations(range(length), length - int(np.ceil(equal * length))):
            altered = ["other" if k in places else w for k, w in enumerate(item)]
            rows.append((len(rows), " ".join(["before", *altered, "behind"])))
    table, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_overlaps(table, benchmark, window, equal).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, len(rows)))


def test_short_benchmark_items_are_found_unchanged(spark):
    # Made up: items of one to seven words, whole, altered, cut off and repeated.
    items = [(n, " ".join(f"I{n}w{k}" for k in range(n))) for n in range(1, 8)] + [(8, ""), (9, None)]
    rows = [(n, f"before {text} behind {text.lower()}") for n, text in items[:7]]
    rows += [(10 + n, text.rsplit(" ", 1)[0] + " other") for n, text in items[1:7]] + [(20, ""), (21, None), (22, "i3w0 i3w1"), (23, "i3w2")]
    table, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_overlaps(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word, r.equal_words) for r in found) == [(n, n, 1, 2 * n + 1, n) for n in range(1, 8)]
    assert decontaminate.find_overlaps(table, benchmark, phrases=False).count() == 0


def test_mixture_keeps_every_source_within_one_block(spark, documents, nothing):
    parts = spark.createDataFrame([("a", 7), ("b", 3), ("c", 1)], "source string, parts int")
    plan = mixing.timetable(parts).orderBy("slot").collect()
    assert [r.slot for r in plan] == list(range(11))
    for source, share in (("a", 7), ("b", 3), ("c", 1)):
        run = np.cumsum([r.source == source for r in plan])
        assert (np.abs(run - share * np.arange(1, 12) / 11) < 1).all()
    placed = mixing.interleave(documents, block_bytes=100)
    assert placed.count() == documents.count()
    assert placed.where("slot < release OR slot >= deadline").count() == 0
    assert mixing.interleave(nothing).count() == 0


def test_shards_are_even_and_rebalancing_moves_little(spark, documents, nothing, tmp_path):
    rows = spark.range(5000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 97 AS INT)) AS text")
    found = sharding.shard(rows, folder=str(tmp_path / "map")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 0.01 * sizes.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    grown = sharding.build_map(sharding.with_slots(rows), 17, str(tmp_path / "map"), version=2, previous=1)
    before = {r.virtual_slot: r.shard for r in sharding.read_map(spark, str(tmp_path / "map"), 1).collect()}
    moved = [r for r in grown.collect() if before[r.virtual_slot] != r.shard]
    assert 0 < len(moved) < len(before) / 8
    assert sharding.shard(documents).count() == documents.count()
    assert sharding.shard(nothing).count() == 0


def test_classifier_on_held_out_texts(spark, documents, nothing):
    # Made up: bad texts repeat words or shout.
    bad = lambda k: " ".join(f"{w.upper()}!!" for w in prose(20).split()) if k % 2 else (prose(1) + " ") * 20
    rows = [(k, bad(k) if k % 3 == 0 else prose(20), int(k % 3 > 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "quality"))
    scored = quality.score(table, model).where("doc_id >= 400").toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() > 0.97
    odd = quality.score(documents, model).toPandas()
    assert odd.score.between(0, 1).all() and len(odd) == documents.count()
    assert quality.score(nothing, model).count() == 0
    assert quality.train(documents, table.select("doc_id", "quality").limit(0)).bias == 0


def test_token_files_give_back_what_the_tokenizer_says(documents, nothing, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc_id, text in sorted(((i, t or "") for i, t in rows)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    conf, coalesce = documents.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    conf.set(coalesce, "false")
    try:
        manifest = tokenfiles.write_tokens(documents, path, f"{tmp_path}/tokens", ids_per_file=500)
    finally:
        conf.unset(coalesce)
    assert manifest.count() > 1
    assert sorted(tuple(r) for r in tokenfiles.read_tokens(manifest).collect()) == sorted(expected)
    assert tokenfiles.read_tokens(tokenfiles.write_tokens(nothing, path, f"{tmp_path}/none")).count() == 0


def test_words_are_only_cut_where_the_tokenizer_would():
    # Blanks of all kinds, made up to test where texts are cut.
    texts = ["a  b c  d  ", " x", "it's don't ' s", "é a e", "1 2  3\n 4 \t5", "", " ", "日本 語 x", "x  y z", "a　 b"]
    encoder = tokenfiles.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, edges = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert list(ids[edges[k] : edges[k + 1]]) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_elias_fano_round_trip():
    for values in ([], [0], [0, 0, 5, 5, 1 << 40], np.sort(rng.integers(0, 1 << 33, 1000))):
        coded = tokenfiles.EliasFano.from_bytes(tokenfiles.EliasFano.encode(np.array(values, np.int64)).to_bytes())
        assert list(coded.select(np.arange(coded.count))) == list(values)


def test_pair_probabilities_sum_to_one():
    # One context with all words of a vocabulary, some unseen; the last stands for unknown words.
    counts = np.array([0, 1, 1, 2, 9, 0, 3, 0])
    lower = np.array([4, 1, 2, 3, 9, 1, 3, 1]) / 24
    assert np.isclose((10 ** backoff.pair_probabilities(np.zeros(8, np.uint64), counts, lower)).sum(), 1)


def test_likelihood_base_matches_formula(documents, nothing, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [(i, [*(t or "").translate(lower).split(), None]) for i, t in rows]
    counts = Counter(w for i, text in tokens for w in text if i % 2)
    total, types = sum(counts.values()), len(counts)
    expected = sorted((i, len(t), sum(counts[w] > 0 for w in t), round(sum(np.log10((counts[w] + 1) / (total + types + 1)) for w in t), 6)) for i, t in tokens)
    from pyspark.sql import functions as F

    found = backoff.score(documents, F.col("doc_id") % 2 != 0).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in found)
    assert backoff.score(nothing, F.lit(True)).count() == 0


def test_likelihood_does_not_depend_on_partitions(spark, documents, rows):
    from pyspark.sql import functions as F

    name, found = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(name)
    try:
        for parts in ("1", "7"):
            spark.conf.set(name, parts)
            found.append(sorted((r.doc_id, r.n_tokens, r.score) for r in backoff.score(documents, F.col("doc_id") % 2 != 0).collect()))
    finally:
        spark.conf.set(name, before)
    assert len(found[0]) == len(rows)
    assert np.allclose(*found, rtol=1e-9)
