"""Erasing customers from a small made-up warehouse, and loading the same feeds again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkledger.operators import maintain
from sparkledger.plans import cards, erasure
from tests.test_pipelines import customers, transactions


def totals(df):
    return sorted(df.groupBy("branch_code").agg(F.count("*"), F.sum("transaction_value")).collect())


def test_monthly_load_leaves_erased_customers_out(spark, scratch):
    cards.create_warehouse(spark, f"{scratch}/before")
    asked = spark.createDataFrame([(100000001,)], "ssn bigint")
    erasure.erase_customers(spark, f"{scratch}/before", asked, f"{scratch}/after")
    loaded = cards.incremental_transaction_load(spark, transactions(spark), f"{scratch}/after")
    assert {r["transaction_id"]: r["cust_ssn"] for r in loaded.collect()} == {1: None, 5: 100000002, 6: None}


def test_a_used_target_is_refused(spark, scratch):
    cards.create_warehouse(spark, f"{scratch}/before")
    nobody = spark.createDataFrame([], "ssn bigint")
    with pytest.raises(Exception, match="already exists"):
        erasure.erase_customers(spark, f"{scratch}/before", nobody, f"{scratch}/before")
    assert maintain.read_table(spark, cards.warehouse_paths(f"{scratch}/before")["customer"], cards.CUSTOMER).isEmpty()
