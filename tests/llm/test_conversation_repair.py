"""Conversation repair against trying all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from sparkledger.llm import conversation_repair
from sparkledger.llm.conversation_repair import Turn, cheapest_edits, repair_conversations, repaired_turns

LAYOUT = "conv_id bigint, turn bigint, role string, text string"


def all_repairs(turns: list[Turn], state: str = "", inserts: int = 0):
    """Every edit sequence with at most two inserts between turns, with its cost."""
    if not turns and state in ("", "a"):
        yield 0, ""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
    if inserts < 2:
        yield from ((cost + 2, "I" + edits) for cost, edits in all_repairs(turns, after, inserts + 1))
    if turns:
        turn, rest = turns[0], turns[1:]
        yield from ((cost + 3, "D" + edits) for cost, edits in all_repairs(rest, state))
        if turn.fault not in ("blank", "duplicate"):
            extra = int(turn.fault is not None)
            yield from ((cost + 2 + extra, "R" + edits) for cost, edits in all_repairs(rest, after))
            first = turn.role[:1]
            if first == after or (first == "s" and state == ""):
                yield from ((cost + extra, "K" + edits) for cost, edits in all_repairs(rest, first))


def some_turns(r: random.Random, n: int) -> list[Turn]:
    return [Turn(r.choice(["user", "assistant", "system", "user", " ", ""]), "text", r.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_search_finds_the_cheapest_and_first_edits():
    r = random.Random(3)
    for _ in range(300):
        turns = some_turns(r, r.randint(0, 5))
        assert cheapest_edits(turns) == min(all_repairs(turns))


def test_blocks_give_the_same_repair(monkeypatch):
    """A conversation searched in blocks of any length gets the repair of one search."""
    r = random.Random(4)
    for _ in range(100):
        turns = some_turns(r, r.randint(0, 40))
        monkeypatch.setattr(conversation_repair, "BLOCK", r.randint(1, 9))
        repair = conversation_repair.Repair()
        for i, turn in enumerate(turns):
            repair.add(i, turn)
        *_, cost, audit, _ = repair.result()
        assert (cost, audit) == cheapest_edits(turns)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!  \n"),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 3, "user", "So"), (2, 4, "assistant", None),
        (3, None, None, None), (3, 1, "assistant", " \t\n"),
        (None, 1, "assistant", "Well."), (None, None, "user", "Who?"),
        (4, 1, "user", "x" * 300_000 + "." + " " * 300_000),
    ]
    return spark.createDataFrame(rows, LAYOUT).selectExpr("*", "'x' as audit", "'y' as fault", "7 as copy").repartition(4)


def test_counts_and_edits(turns):
    found = {r["conv_id"]: tuple(r)[1:-1] for r in repair_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 9, "KDRD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
    }


def test_digest_is_that_of_the_repaired_turns(turns):
    lines: dict = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r["turn"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in repair_conversations(turns).collect():
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(lines.get(r["conv_id"], [])).encode()).hexdigest()
    assert lines[2] == ["user:Hello.", "assistant:So"] and 3 not in lines


def test_no_rows_and_nothing_known(spark):
    nothing = spark.createDataFrame([(None, None, None, None)] * 2, LAYOUT)
    assert repair_conversations(nothing.limit(0)).collect() == [] and repaired_turns(nothing).collect() == []
