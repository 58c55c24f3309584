"""Exact copies of texts, found by merging sorted runs of digests in a tree of exchanges."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkledger.llm.common import BLANKS, join_groups
from sparkledger.session import materialize

#: Digests that one task merges at a time, about.
TASK_DIGESTS = 200_000

#: Tasks that exchange runs with each other in one round.
PARTNERS = 8

#: Entries of a row that holds a run. Longer runs are cut.
RUN_ENTRIES = 4096

#: What a run holds for each text, in this order. The best document of a text comes first.
ENTRY = ("text_key", "shorter", "no_id", "doc_id", "place", "copies")

Entry = tuple[bytes, int, bool, "int | str", int, int]


def text_key(text: Column) -> Column:
    """SHA-256 and length in bytes of a text without its white space; both must agree for texts to be equal."""
    return F.concat(F.unhex(F.sha2(text, 256)), F.unhex(F.lpad(F.hex(F.octet_length(text)), 16, "0")))


def merge(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one that has each text once, with its best document and the number of copies."""
    for _, copies in itertools.groupby(heapq.merge(*runs), key=lambda entry: entry[0]):
        best = next(copies)
        yield *best[:-1], best[-1] + sum(entry[-1] for entry in copies)


def columns(entries: Iterable[Entry]) -> dict[str, list]:
    return dict(zip(ENTRY, map(list, zip(*entries, strict=True)), strict=True))


def runs_of(batches: Iterable[pa.RecordBatch]) -> list[Iterator[Entry]]:
    """The runs that a task was sent, one a row."""
    rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ENTRY), strict=True)]
    return [zip(*row, strict=True) for row in rows]


def exchange(df: DataFrame, layout: str, tasks: int, done: int) -> DataFrame:
    """Merge each task's runs and deal the result to the task's partners.

    A text ends up in the task that its digest names. The last digits of a task's number, ``done`` values
    of them, are right already, and this round sets the next digit. ``df`` holds single entries or runs.
    """
    result = StructType.fromDDL(layout)
    fields = to_arrow_schema(result)
    step = done * PARTNERS

    def row(task: int, pile: list[Entry]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"task": [task]} | {c: [v] for c, v in columns(pile).items()}, fields)

    def deal(runs: list[Iterable[Entry]]) -> Iterator[pa.RecordBatch]:
        rest = TaskContext.get().partitionId() % tasks // step * step
        piles = defaultdict(list)
        for entry in merge(runs):
            task = rest + int.from_bytes(entry[0][:8]) % step
            piles[task].append(entry)
            if len(piles[task]) == RUN_ENTRIES:
                yield row(task, piles.pop(task))
        for task, pile in piles.items():
            yield row(task, pile)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if done > 1:
            yield from deal(runs_of(batches))
        else:
            for batch in batches:
                yield from deal([sorted(zip(*(c.to_pylist() for c in batch.columns), strict=True))])

    return df.mapInArrow(run, result).repartitionById(tasks, "task")


def merge_runs(runs: DataFrame, layout: str) -> DataFrame:
    """One row per text, from runs that have all copies of a text in one task."""
    result = StructType.fromDDL(layout)
    fields = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in itertools.batched(merge(runs_of(batches)), RUN_ENTRIES):
            yield pa.RecordBatch.from_pydict(columns(entries), fields)

    return runs.mapInArrow(run, result)


def group_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, from ``doc_id`` and ``text``.

    Of each group, the row with the most characters stays, then the one with the smallest doc_id (NULL
    last), then the first one read. Returns a row per document: ``doc_id``, ``keep_id`` (doc_id of the row
    that stays), ``group_size``, ``kept`` (true for one row a group, also if ids repeat) and
    ``text_sha256`` (of the text without white space). NULL texts count as empty; empty texts are
    equal. Other columns are ignored.

    Each task sorts its texts' digests into runs. In each round, tasks exchange runs with a few
    partners and merge what they get, so after the last one each task has all copies of its texts.
    Every merge leaves one entry per text, so not even a text with very many copies fills a task.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, BLANKS, "")
    digests = materialize(
        docs.select(
            text_key(bare).alias("text_key"), (-F.length(text)).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id",
            F.monotonically_increasing_id().alias("place"), F.lit(1).cast("bigint").alias("copies"),
        )
    )
    id_type = digests.schema["doc_id"].dataType.simpleString()
    types = dict(zip(ENTRY, ["binary", "int", "boolean", id_type, "bigint", "bigint"], strict=True))
    layout = "task int, " + ", ".join(f"{c} array<{t}>" for c, t in types.items())
    runs = digests.fillna("" if id_type == "string" else 0, "doc_id")
    tasks = PARTNERS
    while tasks * TASK_DIGESTS < digests.count():
        tasks *= PARTNERS
    done = 1
    while done < tasks:
        runs = exchange(runs, layout, tasks, done)
        done *= PARTNERS
    texts = materialize(merge_runs(runs, ", ".join(f"{c} {t}" for c, t in types.items())))
    groups = texts.select(
        "text_key", F.when(~F.col("no_id"), F.col("doc_id")).alias("keep_id"), F.col("place").alias("keep_place"), F.col("copies").alias("group_size")
    )
    return join_groups(digests.select("text_key", "doc_id", "place"), groups, "text_key", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept"),
        F.lower(F.hex(F.substring("text_key", 1, 32))).alias("text_sha256"),
    )
