"""Exact copies against plain grouping by the text without white space."""

from __future__ import annotations

import hashlib
import re

import pytest

from sparkledger.llm import exact_copies
from sparkledger.session import read_table

ODD = [
    (5, "a b\tc"),
    (3, "abc"),
    (4, "a  bc "),
    (9, None),
    (8, ""),
    (7, " \n\x0b"),
    (1, "x" * 300_000),
    (1, "x" * 300_000),
    (None, "no id"),
    (None, "noid"),
    (2, "no id"),
    (6, "a bc"),
]


def plain(rows: list[tuple]) -> list[tuple]:
    """doc_id, keep_id, group_size and digest of each row, by sorting."""
    groups: dict[str, list[tuple]] = {}
    for doc_id, text in rows:
        bare = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return sorted(((row[-1], min(group)[-1], len(group), digest) for digest, group in groups.items() for row in group), key=str)


def found(df) -> list[tuple]:
    rows = df.collect()
    assert sum(r["kept"] for r in rows) == len({r["text_sha256"] for r in rows})
    assert all(r["keep_id"] == r["doc_id"] for r in rows if r["kept"])
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows), key=str)


@pytest.mark.parametrize("per_task", [1, 4, 200_000])
def test_odd_rows(spark, monkeypatch, per_task):
    """One, two and more rounds of exchanges give the same groups."""
    monkeypatch.setattr(exact_copies, "TASK_DIGESTS", per_task)
    monkeypatch.setattr(exact_copies, "PARTNERS", 2 if per_task == 4 else 8)
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").repartition(5).selectExpr("*", "'x' as place", "1 as task")
    assert found(exact_copies.group_copies(docs)) == plain(ODD)


def test_whole_table(spark, medium):
    docs = read_table(spark, medium, "documents")
    assert found(exact_copies.group_copies(docs)) == plain([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_text_ids(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x"), (None, "x")], "doc_id string, text string")
    assert {r["keep_id"] for r in exact_copies.group_copies(docs).collect()} == {"a"}


def test_one_text_in_most_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "RUN_ENTRIES", 7)
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id % 10 < 9, 'same text', concat('text ', id)) as text")
    rows = exact_copies.group_copies(docs).collect()
    assert sorted({r["group_size"] for r in rows}) == [1, 4500] and sum(r["kept"] for r in rows) == 501


def test_no_rows(spark):
    assert exact_copies.group_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
