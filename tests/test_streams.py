"""Streams split into batches, restarted and repeated give what one batch gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkledger.schemas import TRANSACTION_FEED
from sparkledger.session import read_table
from sparkledger.streaming import event_sessions, spending_alerts

JOBS = {
    "sessions": ("events", event_sessions.event_sessions_stream, event_sessions.run_event_sessions),
    "alerts": ("card_txn_feed", spending_alerts.spending_alerts_stream, spending_alerts.run_card_spending_alerts),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarted_and_repeated_batches_change_nothing(spark, small, scratch, name):
    table, stream, whole = JOBS[name]
    want = sorted(map(tuple, whole(spark, small).collect()))
    rows = read_table(spark, small, table).withColumn("part", F.pmod(F.xxhash64(*read_table(spark, small, table).columns), F.lit(5))).persist()
    stored, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"

    def run() -> list:
        return sorted(map(tuple, stream(spark, f"{scratch}/in", stored, checkpoint, max_files_per_trigger=1).collect()))

    for parts in ("part in (3, 1)", "part in (0, 2, 4)"):  # rows in no order of time; the stream stops and starts in between
        rows.where(parts).drop("part").coalesce(2).write.mode("append").parquet(f"{scratch}/in")
        found = run()
    assert found == want
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    for f in (f"{last}", f".{last}.crc"):  # as if the job had died after the batch's write and before its commit
        if os.path.exists(f"{checkpoint}/commits/{f}"):
            os.remove(f"{checkpoint}/commits/{f}")
    assert run() == want
    rows.unpersist()


def test_late_event_joins_two_sessions(spark, scratch):
    hours = lambda *ts: spark.createDataFrame([(h, h, 1, "purchase") for h in ts], "event_id long, h int, user_id long, event_type string").selectExpr(
        "event_id", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, h) as ts", "user_id", "event_type", "cast(null as double) as value", "cast(null as string) as props"
    )
    for batch, sessions in (((0, 8, 13), 3), ((4,), 2), ((4, 17), 2)):
        hours(*batch).to(event_sessions.EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = event_sessions.event_sessions_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint").collect()
        assert len(found) == sessions
    assert sorted(r["event_count"] for r in found) == [2, 3]


def test_impossible_dates_are_none(spark):
    df = spark.createDataFrame([(2018, 2, 31), (2018, 0, 1), (2018, 12, 31), (None, 1, 1), (2018, 1, 123)], "y int, m int, d int")
    assert [str(r[0]) for r in df.select(spending_alerts.real_date("y", "m", "d")).collect()] == ["None", "None", "2018-12-31", "None", "None"]


def test_alerts_keep_one_state_row_per_purchase(spark, scratch):
    rows = spark.range(40).selectExpr(
        "id as transaction_id", "concat('card-', id div 20) as credit_card_no", "2018 as year", "3 as month", "cast(id % 20 + 1 as int) as day", "if(id < 20, 50D, 10D) as transaction_value"
    )  # made-up purchases
    for some in ("transaction_id % 2 = 0", "transaction_id % 2 = 1"):
        whole = rows.where(some).select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION_FEED])
        whole.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = spending_alerts.spending_alerts_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint").collect()
    assert sorted((r["credit_card_no"], r["alert_date"].day, int(r["spent"])) for r in found) == [("card0", day, 350) for day in range(7, 21)]
    operators = [r["operatorId"] for r in spark.read.format("state-metadata").load(f"{scratch}/checkpoint").select("operatorId").distinct().collect()]
    assert sum(spark.read.format("statestore").option("operatorId", i).load(f"{scratch}/checkpoint").count() for i in operators) == 40
