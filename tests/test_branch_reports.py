"""Stored card summaries against exact counts at every level."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkledger.plans import branch_reports, cards


@pytest.fixture(params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_level_is_within_the_error(spark, folder, scratch):
    """Months are added one after the other, one of them twice."""
    feed, branches = cards.read_transaction_feed(spark, folder), cards.read_branch_feed(spark, folder)
    for months in ("month <= 5", "month > 5 or month is null or year is null", "month = 5"):
        branch_reports.add_card_summaries(feed.where(months), f"{scratch}/cards")
    rows = feed.join(branches.select("branch_code", "branch_state"), "branch_code", "left").persist()
    found = branch_reports.approx_cards_by_level(spark, f"{scratch}/cards", branches).collect()
    columns = ["branch_state", "branch_code", "year", "month"]
    seen = 0
    for level, names in branch_reports.LEVELS.items():
        exact = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*names).agg(F.count_distinct("credit_card_no")).collect()}
        got = {tuple(r[c] for c in names): r["approx_cards"] for r in found if r["level"] == level}
        assert got.keys() == exact.keys()
        assert all(r[c] is None for r in found if r["level"] == level for c in columns if c not in names)
        assert all(abs(got[k] - n) <= (2 if n < 20 else n / 10) for k, n in exact.items())
        seen += len(got)
    assert seen == len(found)


def test_unknown_table_is_an_error(spark, folder, scratch):
    with pytest.raises(ValueError, match="no card summaries"):
        branch_reports.approx_cards_by_level(spark, f"{scratch}/nothing", cards.read_branch_feed(spark, folder))
