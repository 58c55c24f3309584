"""Repair conversations with the cheapest edits, found by branch and bound.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
Edits are written as one letter each: keep a turn (K), change its role (R), delete it (D) or insert an
empty one (I).
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkledger.llm.common import BLANKS

#: What each edit costs. Keeping a turn costs nothing, and a faulty one that stays adds one.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: Initials of the roles that may follow each state of a conversation: nothing yet, or the initial of the last turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}

#: States in which a conversation may end.
ENDS = frozenset({"", "a"})

ROLES = {"u": "user", "a": "assistant"}

#: Turns that are searched at once. Longer conversations are searched in blocks, from and to every state.
BLOCK = 32


class Turn(NamedTuple):
    """A turn's role and text, and what is wrong with it: blank, duplicate, truncated or nothing."""

    role: str
    text: str
    fault: str | None

    @property
    def doomed(self) -> bool:
        return self.fault in ("blank", "duplicate")


class Prefix(NamedTuple):
    """Edits of the first turns, the newest first in a chain that prefixes share."""

    turns: int
    state: str
    cost: int
    edit: str
    before: Prefix | None

    def audit(self) -> str:
        edits, at = [], self
        while at:
            edits.append(at.edit)
            at = at.before
        return "".join(reversed(edits))


def least_costs(turns: list[Turn]) -> list[int]:
    """For each place, what all edits from there on cost at least.

    Every doomed turn is deleted, and every truncated one costs something. Two neighbours that can't follow
    each other need one more edit; counted are only pairs that share no turn.
    """
    costs, total, free = [0], 0, None
    for turn in reversed(turns):
        if turn.doomed:
            total += DELETE
        else:
            total += CUT_OFF if turn.fault else 0
            if free is not None and free not in FOLLOWS.get(turn.role[:1], ""):
                total, free = total + min(INSERT, RENAME, DELETE - CUT_OFF), None
            else:
                free = turn.role[:1]
        costs.append(total)
    return costs[::-1]


def steps(turns: list[Turn], at: Prefix) -> Iterator[Prefix]:
    """Prefixes that are one edit longer, in the order of their letters."""
    wanted = "a" if at.state == "u" else "u"
    turn = turns[at.turns] if at.turns < len(turns) else None
    if turn:
        yield Prefix(at.turns + 1, at.state, at.cost + DELETE, "D", at)
    yield Prefix(at.turns, wanted, at.cost + INSERT, "I", at)
    if turn and not turn.doomed:
        cut_off = CUT_OFF if turn.fault else 0
        if turn.role[:1] and turn.role[:1] in FOLLOWS[at.state]:
            yield Prefix(at.turns + 1, turn.role[0], at.cost + cut_off, "K", at)
        yield Prefix(at.turns + 1, wanted, at.cost + RENAME + cut_off, "R", at)


def first_answer(turns: list[Turn], start: str, ends: frozenset[str]) -> int | None:
    """Cost of a simple repair: keep what fits, else change its role, and insert what is missing at the end."""
    at = Prefix(0, start, 0, "", None)
    while at.turns < len(turns):
        at = min((p for p in steps(turns, at) if p.turns > at.turns), key=lambda p: ("KRD".index(p.edit)))
    for _ in range(2):
        if at.state not in ends:
            at = next(p for p in steps(turns, at) if p.edit == "I")
    return at.cost if at.state in ends else None


def cheapest_edits(turns: list[Turn], start: str = "", ends: frozenset[str] = ENDS) -> tuple[int, str] | None:
    """Least cost and its edits, of equal ones the first by their letters; None if no end can be reached.

    A depth-first search tries the edits in the order of their letters, so of two prefixes with equal cost
    the earlier one is the better. A prefix is given up if the least cost of the rest brings it beyond the
    best answer, or if one that was no dearer reached the same place and state before.
    """
    rest = least_costs(turns)
    answer = None
    limit = first_answer(turns, start, ends)
    reached: dict[tuple[int, str], int] = {}
    stack = [Prefix(0, start, 0, "", None)]
    while stack:
        at = stack.pop()
        total = at.cost + rest[at.turns]
        if limit is not None and (total > limit or answer and total == limit):
            continue
        if reached.get((at.turns, at.state), total) <= at.cost and (at.turns, at.state) in reached:
            continue
        reached[at.turns, at.state] = at.cost
        if at.turns == len(turns) and at.state in ends:
            answer, limit = at, at.cost
            continue
        stack += reversed(list(steps(turns, at)))
    return (answer.cost, answer.audit()) if answer else None


def edited(turns: Iterator[Turn], audit: str, state: str = "") -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of what is left of some turns after their edits."""
    for edit in audit:
        turn = None if edit == "I" else next(turns)
        if edit != "D":
            role = turn.role if edit == "K" else ROLES["a" if state == "u" else "u"]
            state = role[0]
            yield edit, role, turn.text if turn else ""


class Repair:
    """The cheapest repair of one conversation whose turns come in order; holds one block of turns at a time."""

    def __init__(self) -> None:
        self.turns: list[Turn] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.numbers = 0
        self.least = self.last_number = self.last_role = None
        self.states = {"": (0, "", hashlib.sha256())}

    def add(self, number: int | None, turn: Turn) -> None:
        if len(self.turns) == BLOCK:
            self.search([frozenset({state}) for state in FOLLOWS])
        self.turns.append(turn)
        if turn.fault:
            self.faults[turn.fault] += 1
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + turn.role[:1] not in ("su", "ua", "au")
        self.last_role = turn.role
        if number is not None and number != self.last_number:
            self.least = number if self.least is None else self.least
            self.last_number, self.numbers = number, self.numbers + 1

    def search(self, ends: list[frozenset[str]]) -> None:
        """Carry the cheapest repairs past the block of turns, one for each of the ``ends`` that can be reached."""
        found = {}
        for wanted in ends:
            ways = []
            for start, (cost, audit, digest) in self.states.items():
                if way := cheapest_edits(self.turns, start, wanted):
                    ways.append((cost + way[0], audit + way[1], way[1], start, digest))
            if ways:
                cost, audit, edits, state, digest = min(ways, key=lambda way: way[:2])
                digest = digest.copy()
                for _, role, text in edited(iter(self.turns), edits, state):
                    digest.update(f"{chr(10) if state else ''}{role}:{text}".encode())
                    state = role[0]
                found[state] = cost, audit, digest
        self.states, self.turns = found, []

    def result(self) -> tuple:
        self.search([ENDS])
        ((cost, audit, digest),) = self.states.values()
        gaps = self.last_number - self.least + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, cost, audit, digest.hexdigest()


def in_order(turns: DataFrame, *others: str) -> DataFrame:
    """Turns with their first fault, all of a conversation in one partition and in order; ``others`` decide before the turn."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    end = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    return (
        turns.repartition("conv_id")
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(*order)))
        .sortWithinPartitions("conv_id", *(F.col(c).asc_nulls_last() for c in others), *order, "copy")
        .select("conv_id", "turn", "role", "text", fault.alias("fault"), *others)
    )


def readable(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def by_conversation(rows: DataFrame, layout: str, work: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Pass the ordered rows of each conversation to ``work`` and return its rows, led by the conversation's id."""
    schema = StructType.fromDDL(f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {layout}")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = ((conv, *row) for conv, group in itertools.groupby(every, key=lambda row: row[0]) for row in work(group))
        for some in itertools.batched(found, 1000):
            yield pa.RecordBatch.from_pydict(dict(zip(fields.names, map(list, zip(*some, strict=True)), strict=True)), fields)

    return rows.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``; ``gaps`` in the numbers of its turns; how many turns are ``blank``, a ``duplicate`` of
    an earlier one or ``truncated`` (without a full stop, question or exclamation mark at the end), the first
    that holds; ``illegal`` neighbours by role; the ``cost`` and letters (``audit``) of the cheapest edits; and
    ``repaired_sha256`` of what :func:`repaired_turns` returns, as lines of role, colon and text.

    Turns are ordered by number, then role and text. NULL numbers come first and don't count for gaps, NULL
    roles and texts count as a space, and rows with a NULL conv_id are one conversation. Blank and duplicate
    turns are always deleted. Other columns are ignored.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        repair = Repair()
        for _, number, *turn in rows:
            repair.add(number, Turn(*turn))
        yield repair.result()

    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return by_conversation(in_order(readable(turns)), f"{counts}, audit string, repaired_sha256 string", work)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair: ``conv_id``, ``turn`` (anew from 0), ``role``, ``text``, ``edit``.

    Rows are read as by :func:`repair_conversations`. Conversations that are deleted whole have no row.
    """
    audits = repair_conversations(turns).select("conv_id", "audit")

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        audit = next(rows)[-1]
        for i, (edit, role, text) in enumerate(edited((Turn(*row[2:5]) for row in rows), audit)):
            yield i, role, text, edit

    rows = readable(turns).unionByName(audits, allowMissingColumns=True)
    return by_conversation(in_order(rows, "audit"), "turn int, role string, text string, edit string", work)
