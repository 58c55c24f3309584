"""Customer versions, title edits, vector maths, the survival model and typed CSV files on small rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkledger.plans import card_versions, catalog, passengers
from sparkledger.schemas import CUSTOMER_FEED, TRANSACTION


def test_customer_history_lists_changed_columns(spark):
    person = dict.fromkeys(CUSTOMER_FEED.fieldNames()) | {"ssn": 1, "first_name": "ANA", "cust_city": "Rome"}
    rows = [
        person | {"last_updated": "2019-06-24T07:00:00.000-04:00", "first_name": "ana"},
        person | {"last_updated": "2019-06-24T07:00:00.000+00:00"},
        person | {"last_updated": "2019-06-24T07:00:00.000+00:00"},
        person | {"last_updated": "2020-01-01T00:00:00.000+00:00", "cust_city": "Oslo", "cust_zip": "1"},
        person | {"last_updated": "soon", "cust_city": None},
    ]
    got = card_versions.customer_history(spark.createDataFrame(rows, CUSTOMER_FEED)).orderBy("version").collect()
    assert [r["changed_columns"] for r in got] == [[], ["cust_city"], [], ["cust_city", "cust_zip"]]
    assert [r["valid_from"] for r in got][0] is None and [r["valid_to"] for r in got][:3] == [r["valid_from"] for r in got][1:]


def test_a_repeated_correction_run_writes_nothing(spark, small, scratch):
    import os

    first = card_versions.run_apply_txn_corrections(spark, small, scratch)
    rows, stored = sorted(map(str, first.collect())), sorted(os.listdir(f"{scratch}/{card_versions.CORRECTED.name}"))
    again = card_versions.run_apply_txn_corrections(spark, small, scratch)
    assert sorted(map(str, again.collect())) == rows
    assert sorted(os.listdir(f"{scratch}/{card_versions.CORRECTED.name}")) == stored
    assert first.columns == [*TRANSACTION.schema.fieldNames(), "last_correction_seq"]


def test_title_edits(spark):
    books = spark.createDataFrame([(1, 1, "élan VITAL de la vie de", "Ann Lee"), (1, 2, "One", None), (1, 3, None, "x")], "doc_id long, pos int, title string, author string")
    a, b = catalog.title_edits_by_position(books).orderBy("pos").collect()
    assert a["capitalized"] == "Élan vital de la vie de" and a["fourth_set"][3] == "splinter" and a["last_word_count"] == 2
    assert (a["first_deleted"][0], a["taken"], a["rest"][:2], a["extended"][-1]) == ("VITAL", "VITAL", ["élan", "de"], "Lee")
    assert (b["fourth_set"], b["first_deleted"], b["taken"], b["rest"], b["extended"], b["last_word_count"]) == (["One"], [], None, ["One"], ["One"], 1)


def test_held_out_outcomes_have_no_influence(spark, medium):
    rows = passengers.read_passengers(spark, medium)
    scored = passengers.survival_model(rows)
    flipped = passengers.survival_model(rows.withColumn("survived", F.when(F.col("passenger_id") % 5 == 0, 1 - F.col("survived")).otherwise(F.col("survived"))))
    chances = lambda df: {r["passenger_id"]: round(r["survival_probability"], 9) for r in df.collect()}
    assert chances(scored) == chances(flipped)
    share = rows.where("passenger_id % 5 <> 0").agg(F.avg("survived")).first()[0]
    errors = scored.agg(F.avg(F.pow(F.col("survived") - F.col("survival_probability"), 2)), F.avg(F.pow(F.col("survived") - share, 2))).first()
    assert errors[0] <= 0.9 * errors[1]
