"""Loads, merges and streams on small hand-made feeds (all identifiers are made up for the tests)."""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from sparkledger.operators import maintain
from sparkledger.plans import cards
from sparkledger.schemas import BRANCH_FEED, CUSTOMER_FEED, TRANSACTION_FEED
from sparkledger.streaming import branch_totals


def customers(spark):
    base = ["first", None, "last", "9000000000000001", "Main St", None, "Town", "ST", "US", "12345", "5551234", "a@b.c"]
    rows = [
        [100000001] + base + ["2019-01-01T10:00:00.000-04:00"],
        # A later delivery with a different offset: 2019-01-01T15:30Z is after 14:00Z.
        [100000001] + base[:4] + ["New St", "7"] + base[6:] + ["2019-01-01T10:30:00.000-05:00"],
        [100000002] + base + ["2020-05-05T00:00:00.000+00:00"],
        [100000002] + base + ["2020-05-05T00:00:00.000+00:00"],
        [100000003] + ["x" * 51] + base[1:] + ["2021-01-01T00:00:00.000+00:00"],
    ]
    return spark.createDataFrame([tuple(r) for r in rows], CUSTOMER_FEED)


def branches(spark):
    return spark.createDataFrame(
        [(1, "B", "S", "C", "ST", None, "5551234567", "2018-01-01T00:00:00.000-05:00"),
         (2, "B2", "S", "C", "ST", "1234", "5559876543", "2018-01-01T00:00:00.000-05:00")],
        BRANCH_FEED,
    )


def transactions(spark):
    t = [
        (1, "9000000000000001", 100000001, 1, 5, 1, 2018, "Gas", 10.0),
        (1, "9000000000000001", 100000001, 1, 5, 1, 2018, "Gas", 10.0),
        (2, "9000000000000001", 100000001, 1, 6, 1, 2018, "Gas", 11.0),
        (2, "9000000000000001", 100000001, 1, 6, 1, 2018, "Gas", 12.0),
        (3, "9000000000000001", 100000001, 2, None, 2, 2018, "Bills", 5.0),
        (4, "9000000000000001", 100000001, 2, 31, 2, 2018, "T" * 51, 5.0),
        (5, "9000-0000-0000-0001", 100000002, 2, 0, 3, 2018, "Test", None),
        (6, "9000000000000001", 100000001, 2, 15, 4, 2018, "Grocery", -3.5),
    ]
    return spark.createDataFrame(t, TRANSACTION_FEED)


def test_warehouse_load_quarantines_and_reruns_without_change(spark, scratch):
    report = cards.load_card_warehouse(spark, customers(spark), branches(spark), transactions(spark), scratch)
    got = {r["table_name"]: (r["rows_read"], r["rows_loaded"], r["rows_quarantined"]) for r in report.collect()}
    assert got == {"customer": (5, 2, 1), "branch": (2, 2, 0), "transaction": (8, 3, 4)}
    tables = {name: maintain.read_table(spark, path, spec) for (name, path), spec in zip(cards.warehouse_paths(scratch).items(), cards.WAREHOUSE_SPECS)}
    cust = {r["ssn"]: r for r in tables["customer"].collect()}
    assert cust[100000001]["street_name"] == "New St" and cust[100000001]["address"] == "New St,7"
    assert cust[100000001]["cust_phone"] == "(XXX)555-1234"
    assert {r["branch_code"]: r["branch_zip"] for r in tables["branch"].collect()} == {1: "99999", 2: "1234"}
    assert sorted(r["transaction_id"] for r in tables["transaction"].collect()) == [1, 5, 6]
    assert {r["transaction_id"]: r["timeid"] for r in tables["transaction"].collect()}[5] == "20180300"
    files_before = {name: sorted(os.listdir(path)) for name, path in cards.warehouse_paths(scratch).items()}
    again = cards.load_card_warehouse(spark, customers(spark), branches(spark), transactions(spark), scratch)
    assert {r["table_name"]: (r["rows_read"], r["rows_loaded"], r["rows_quarantined"]) for r in again.collect()} == got
    assert {name: sorted(os.listdir(path)) for name, path in cards.warehouse_paths(scratch).items()} == files_before
    reasons = spark.read.parquet(f"{scratch}/_quarantine/transaction").select("transaction_id", "reason").collect()
    assert {r["transaction_id"]: r["reason"] for r in reasons} == {
        2: "conflicting rows for transaction_id", 3: "missing date part", 4: "too long: transaction_type",
    }


def test_incremental_load_restarts_after_last_finished_month(spark, scratch):
    feed = transactions(spark)
    partial = cards.incremental_transaction_load(spark, feed, scratch, stop_after=2)
    assert sorted(r["transaction_id"] for r in partial.collect()) == [1]
    assert cards.finished_months(spark, f"{scratch}/_progress/transaction", 2018) == {1, 2}
    final = cards.incremental_transaction_load(spark, feed, scratch)
    whole = cards.loaded_transactions(feed)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, whole.collect()))
    assert cards.finished_months(spark, f"{scratch}/_progress/transaction", 2018) == set(range(1, 13))
    assert final.count() == cards.incremental_transaction_load(spark, feed, scratch).count()


def test_incremental_load_rejects_an_id_corrected_into_another_month(spark, scratch):
    moved = spark.createDataFrame(
        [
            (7, "9000000000000001", 100000001, 1, 9, 5, 2018, "Gas", 20.0),
            (7, "9000000000000001", 100000001, 1, 2, 6, 2018, "Gas", 20.0),
            # Copies of one id in two months' batches that agree still load once.
            (8, "9000000000000001", 100000001, 1, 3, 7, 2018, "Gas", 1.0),
            (8, "9000000000000001", 100000001, 1, 3, 7, 2018, "Gas", 1.0),
            # A NULL-day version conflicts with the dated one and keeps the id out.
            (9, "9000000000000001", 100000001, 1, None, 8, 2018, "Gas", 2.0),
            (9, "9000000000000001", 100000001, 1, 4, 9, 2018, "Gas", 2.0),
        ],
        TRANSACTION_FEED,
    )
    feed = transactions(spark).unionByName(moved)
    final = cards.incremental_transaction_load(spark, feed, scratch)
    assert sorted(r["transaction_id"] for r in final.collect()) == [1, 5, 6, 8]
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, cards.loaded_transactions(feed).collect()))


LOAN = {
    "Application_ID": "AP1", "Gender": "Male", "Married": "No", "Dependents": "3+", "Education": "Graduate",
    "Self_Employed": None, "Credit_History": 1, "Property_Area": "Urban", "Income": "low", "Application_Status": "Y",
}


def loan_feed(spark):
    def body(**changes):
        obj = dict(LOAN)
        for k, v in changes.items():
            if v is ...:
                del obj[k]
            else:
                obj[k] = v
        return json.dumps(obj)

    rows = [
        (1, body(), ), (2, body(Gender="Female")), (2, body(Gender="Female")), (3, body(Application_ID="AP2", Credit_History="1")),
        (4, body(Application_ID="AP3", Credit_History=1.0)), (5, body(Application_ID="AP4", Married=...)),
        (6, body(Application_ID="AP5", Education="E" * 51)), (7, '{"Application_ID": "AP6", "Gender": '), (8, "[1, 2]"),
        (9, body(Application_ID="AP7", Extra="kept out")), (10, body(Application_ID="AP8", Income=5)),
        (11, body(Application_ID=None)),
    ]
    ts = "2024-01-01 00:00:00"
    return spark.createDataFrame([(seq, ts, b) for seq, b in rows], "fetch_seq long, fetched_at string, body string").select(
        "fetch_seq", F.to_timestamp("fetched_at").alias("fetched_at"), "body"
    )


def _write_chunks(df, folder, chunks):
    ordered = df.withColumn("_n", F.monotonically_increasing_id())
    for i in range(chunks):
        ordered.where(F.col("_n") % chunks == i).drop("_n").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_streaming_totals_do_not_depend_on_batches_and_survive_restart(spark, scratch):
    feed = transactions(spark)
    expected = branch_totals.running_totals(feed).collect()
    src = f"{scratch}/src"
    _write_chunks(feed, f"{scratch}/stage", 3)
    os.makedirs(src)
    os.rename(f"{scratch}/stage/part0", f"{src}/part0")
    glob = f"{src}/*/*.parquet"
    first = branch_totals.branch_daily_totals_stream(spark, glob, f"{scratch}/totals", f"{scratch}/ck", max_files_per_trigger=1)
    assert first.count() > 0
    os.rename(f"{scratch}/stage/part1", f"{src}/part1")
    os.rename(f"{scratch}/stage/part2", f"{src}/part2")
    final = branch_totals.branch_daily_totals_stream(spark, glob, f"{scratch}/totals", f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected))


def test_every_version_of_a_rejected_row_is_quarantined(spark, scratch):
    feed = transactions(spark)
    report = {r["table_name"]: r for r in cards.load_card_warehouse(spark, customers(spark), branches(spark), feed, scratch).collect()}
    held = spark.read.parquet(f"{scratch}/_quarantine/transaction")
    assert held.agg(F.sum("input_rows")).first()[0] == report["transaction"]["rows_quarantined"]
    assert held.where("transaction_id = 2").count() == feed.where("transaction_id = 2").distinct().count() == 2


def test_spend_type_map_keeps_customers_with_only_null_types(spark):
    from sparkledger.plans import accounts
    from sparkledger.schemas import TRANSACTION

    loaded = spark.createDataFrame(
        [
            (1, "9000000000000001", 100000001, 1, 5, 1, 2018, "Gas", 10.0, "20180105"),
            (2, "9000000000000001", 100000001, 1, 6, 1, 2018, "Test", 1.0, "20180106"),
            (3, "9000000000000001", 100000001, 1, 7, 1, 2018, "Gas", 2.0, "20180107"),
            (4, "9000000000000001", 100000001, 1, 8, 1, 2018, None, 3.0, "20180108"),
            (5, "9000000000000002", 100000002, 1, 8, 1, 2018, None, 3.0, "20180108"),
        ],
        TRANSACTION.schema,
    )
    got = {r["cust_ssn"]: r for r in accounts.spend_type_map(loaded).collect()}
    assert got[100000001]["type_counts"] == {"Gas": 2, "Test": 1}
    assert got[100000001]["types_by_count"] == ["Gas", "Test"] and got[100000001]["top_type"] == "Gas"
    assert got[100000001]["has_test"] is True
    assert got[100000002]["type_counts"] == {} and got[100000002]["types_by_count"] == []
    assert got[100000002]["top_type"] is None and got[100000002]["has_test"] is False
