"""Sparse products against dense ones, and aligned texts against both tokenizers run on whole texts."""

import os
from collections import Counter

import numpy as np
import pytest

from visitflow.llm.alignment import ByteLevel, Pieces, align, group_links, overlaps, rate_links

TEXTS = [
    "Plain words, and more words: don't 12,345!", "Crème brûlée 日本語 🙂\n\n\tindented  twice ", " ", "", None, "a▁b", "<|endoftext|> is text here, <s> too", "x" * 3000,
    "word " * 30_000, " odd　spaces\r\n", "Plain words, and more words: don't 12,345!", "\x00\x01",
]


def test_products_equal_dense_ones():
    a, b = np.array([2, 5, 6, 10]), np.array([1, 5, 8, 10])
    dense = [np.array([[begin <= i < end for i in range(10)] for begin, end in zip([0, *e[:-1]], e, strict=True)], int) for e in (a, b)]
    shared = dense[0] @ dense[1].T
    left, right, bytes_ = overlaps(a, b)
    assert [*zip(left, right, bytes_, strict=True)] == [(i, j, shared[i, j]) for i, j in zip(*np.nonzero(shared), strict=True)]
    # Both end at 5 and 10, which makes two groups of two tokens each.
    assert [*zip(*group_links(a, b), strict=True)] == [(i, j) for i in range(4) for j in range(4) if i // 2 == j // 2]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_texts_equal_whole_encodings(spark, paths):
    both = ByteLevel(paths[0]), Pieces(paths[1])
    rows = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string, links string")
    aligned = align(rows, *paths)
    got = {r.doc_id: r for r in aligned.collect()}
    linked = {}
    for i, text in enumerate(TEXTS):
        ids = [t.encode([f" {text}"])[0] if text else [] for t in both]
        spelt = [[t.bytes[n] for n in found] for t, found in zip(both, ids, strict=True)]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            assert tuple(got[i])[:6] == (i, 0, 0, 0, 0, "")
            linked[i] = []
            continue
        ends = [np.cumsum([len(b) for b in s]).tolist() for s in spelt]
        cuts = sorted({*ends[0]} & {*ends[1]})
        groups, linked[i] = [], []
        for begin, end in zip([0, *cuts[:-1]], cuts, strict=True):
            parts = [[n for n, e in zip(found, e_, strict=True) if begin < e <= end] for found, e_ in zip(ids, ends, strict=True)] if len(cuts) < 3000 else None
            if parts:
                groups.append("|".join(",".join(map(str, p)) for p in parts))
            linked[i].append((ids[0][ends[0].index(end)], ids[1][ends[1].index(end)]) if len(cuts) < 3000 else None)
        assert tuple(got[i])[1:5] == (len(ids[0]), len(ids[1]), len(cuts), len(cuts))
        assert not groups or got[i].groups == ";".join(groups)
    # Frequencies are checked without the very long text.
    counts = Counter(pair for i, pairs in linked.items() if TEXTS[i] != "word " * 30_000 for pair in pairs)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    short = rows.where("length(text) < 100000 OR text IS NULL")
    rated = {r.doc_id: (r.n_best, r.count_sum) for r in rate_links(align(short, *paths), *(len(t.bytes) for t in both)).collect()}
    for i, found in rated.items():
        assert found == (sum(counts[p] == highest[p[1]] for p in linked[i]), sum(counts[p] for p in linked[i]))


def test_empty_table(spark, paths):
    empty = align(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert rate_links(empty, 50_257, 32_000).count() == 0
