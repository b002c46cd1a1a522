"""Character models against a plain dictionary version, and accuracy on documents that weren't learnt from."""

import math
import os
from collections import Counter, defaultdict

import numpy as np

from visitflow.llm.language import CharacterModel, identify, identify_documents, train

ORDER = 3
WORDS = {"banana": 3, "band": 1, "an": 5, "née": 2, "": 1}


def plain_bits(word: str) -> float:
    """Interpolated Kneser-Ney with dictionaries of character sequences."""
    counts = [Counter() for _ in range(ORDER + 1)]
    for known, n in WORDS.items():
        marked = "^" * (ORDER - 1) + known + "$"
        for end in range(ORDER, len(marked) + 1):
            counts[ORDER][marked[end - ORDER : end]] += n
    for length in range(ORDER - 1, 0, -1):
        counts[length].update(gram[1:] for gram in counts[length + 1])

    def chance(gram: str) -> float:
        if not gram:
            return 1 / (len(counts[1]) + 1)
        table = counts[len(gram)]
        ones, twos = (sum(n == k for n in table.values()) for k in (1, 2))
        discount = ones / (ones + 2 * twos) if ones else 0.5
        same = [n for other, n in table.items() if other[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        return max(table[gram] - discount, 0) / sum(same) + sum(min(n, discount) for n in same) / sum(same) * chance(gram[1:])

    marked = "^" * (ORDER - 1) + word + "$"
    return -sum(math.log2(chance(marked[end - ORDER : end])) for end in range(ORDER, len(marked) + 1))


def test_model_equals_the_plain_one():
    model = CharacterModel.fit([*WORDS], np.array([*WORDS.values()], float), ORDER)
    for word in (*WORDS, "bandana", "zé", "日本"):
        assert math.isclose(model.bits([word])[0], plain_bits(word), rel_tol=1e-9), word


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    right = defaultdict(list)
    for r in identify_documents(spark, folder).collect():
        right[r.held_out].append(r.lang_pred == known[r.doc_id])
        assert 0 <= r.score <= 1
    assert np.mean(right[True]) > 0.97 and len(right[True]) + len(right[False]) == len(known)


def test_odd_texts(spark):
    schema = "doc_id long, lang string, text string, score string"
    # Sentences made up for the test.
    rows = [(i, "en", "the cat and the dog that there sat with this", "x") for i in range(20)] + [(i, "de", "die katze und der hund der dort schlief", "x") for i in range(20, 40)]
    odd = [(50, None, None, None), (51, "en", "", None), (52, None, "12 + 7 !", None), (None, None, "Und Der Hund", None), (53, None, "THE DOG " * 40_000, None), (54, None, "日本語", None)]
    languages = train(spark.createDataFrame(rows + odd, schema))
    assert languages.names == ["de", "en"]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(odd, schema), languages).collect()}
    assert [got[i].lang_pred for i in (50, 51, 52, None, 53)] == ["und", "und", "und", "de", "en"]
    assert got[50].score == 0 and not got[50].familiar and got[54].lang_pred in ("de", "en")
    nothing = train(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in identify(spark.createDataFrame(odd, schema), nothing).collect()} == {"und"}
    assert identify(spark.createDataFrame([], schema), languages).count() == 0
