"""Conversation repair against an exhaustive search, and whole tables of turns made up for the tests."""

import hashlib
import random

import pytest

from visitflow.llm.conversations import _LETTERS, edits_of, plan_repairs, repair_digests, repaired_rows

TURNS = "conv_id long, turn long, role string, text string, edit string, place string"


def every_repair(rows: str):
    """All ways to edit a conversation with at most three insertions in a row, in no clever order."""
    found = []

    def go(at: int, said: str, cost: int, edits: str, inserted: int) -> None:
        core = said[1:] if said[:1] == "s" else said
        if core != ("ua" * len(core))[: len(core)]:
            return
        if at == len(rows) and len(core) % 2 == 0 and (core or not said):
            found.append((cost, edits))
        if inserted < 3:
            for who in "ua":
                go(at, said + who, cost + 3, edits + "I", inserted + 1)
        if at == len(rows):
            return
        speaker, fault = _LETTERS[rows[at]]
        go(at + 1, said, cost + 4, edits + "D", 0)
        if fault not in ("blank", "duplicate"):
            more = 3 if fault == "truncated" else 0
            go(at + 1, said + speaker, cost + more, edits + "K", 0)
            for who in "ua":
                go(at + 1, said + who, cost + more + 3, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_search_finds_the_cheapest_repair():
    chance = random.Random(3)
    for letters in [*_LETTERS, *("".join(chance.choices([*_LETTERS, *"abc"], k=n)) for n in (2, 3, 4) for _ in range(12))]:
        assert edits_of(letters) == every_repair(letters), letters


def test_long_conversations_are_searched_in_blocks():
    assert edits_of("") == (0, "")
    assert edits_of("a" + "bc" * 5000) == (0, "K" * 10001)
    # Ten assistants in a row: every other one becomes a user turn.
    assert edits_of("c" * 10) == (15, "RK" * 5)


@pytest.fixture(scope="module")
def turns(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hello?"), (1, 6, "user", "Bye."),
        (2, None, "user", "One."), (2, None, "user", "One."), (2, 3, "assistant", " \n"),
        (3, 0, None, None), (None, 0, "user", "Who?"), (None, 1, "user", "Who?"), (4, 0, "user", "cut off "), (4, 1, "assistant", "x" * 70_000 + "."),
    ]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], TURNS)


def test_plans_and_repaired_rows(spark, turns):
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert plans[1] == (2, 0, 1, 0, 1, 7, "KKKDKI")
    assert plans[2] == (0, 1, 1, 0, 1, 11, "KDDI")
    assert plans[3] == (0, 1, 0, 0, 0, 4, "D")
    assert plans[4] == (0, 0, 0, 1, 0, 3, "KK")
    assert plans[None] == (0, 0, 1, 0, 1, 7, "KDI")
    said = {}
    for r in repaired_rows(turns, plan_repairs(turns)).orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).append((r.place, r.role, r.text, r.edit))
    assert said[1] == [(0, "system", "Be brief.", "K"), (1, "user", "Hello?", "K"), (2, "assistant", "Hello.", "K"), (3, "user", "Bye.", "K"), (4, "assistant", "", "I")]
    assert said[2] == [(0, "user", "One.", "K"), (1, "assistant", "", "I")]
    assert 3 not in said and len(said[4][1][2]) == 70_001


def test_digests_cover_empty_conversations(spark, turns):
    got = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns).collect()}
    assert got[2] == hashlib.sha256(b"user:One.\nassistant:").hexdigest()
    assert got[3] == hashlib.sha256(b"").hexdigest()
    assert repair_digests(turns.limit(0)).count() == 0
