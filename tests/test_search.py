"""Document search on made-up texts: words, phrases and what a search reads."""

from __future__ import annotations

import pytest

from sparkledger.plans import search


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    texts = ["In the END, the end.", "the in", "in\nthe-in THE", "Élan vital 3x", "elan", "...", None, "the the the", "end of the end of it", "the the the"]
    path = f"{tmp_path_factory.mktemp('index')}/index"
    search.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path)
    return path


@pytest.mark.parametrize(
    ("query", "ids"),
    [
        ("END", [0, 8]), ("élan", [3]), ("vital elan", [3, 4]), ("3x", [3]), ('"in the"', [0, 2]), ('"the the"', [7, 9]), ('"the the the the"', []),
        ('"end of it"', [8]), ('"end of the end"', [8]), ("nowhere", []), ("?", []), ('""', []),
    ],
)
def test_matches(spark, index, query, ids):
    assert sorted(r["doc_id"] for r in search.search(spark, index, [query]).collect()) == ids


def test_rare_and_frequent_words_rank_higher(spark, index):
    scores = {(r["query"], r["doc_id"]): r["score"] for r in search.search(spark, index, ["end the", "end the", "end"]).collect()}
    assert scores["end the", 0] > scores["end the", 7] > 0 and scores["end", 0] < scores["end the", 0]
    assert len(scores) == 8


def test_search_reads_only_its_words(spark, index):
    plan = search.search(spark, index, ["vital"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [bucket" in plan or "bucket#" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "PushedFilters" in plan and "EqualTo(word,vital)" in plan
