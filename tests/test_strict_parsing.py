"""Inputs that look right at first sight: trailing text, line ends after a value, large numbers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sparkledger.functions import nested, text
from sparkledger.plans import accounts, catalog, orders
from sparkledger.schemas import CATALOG_DOCS, CUSTOMER_FEED, ORDER_LINES_TEXT


@pytest.mark.parametrize(
    ("body", "keys"),
    [('{"a": 1}', ["a"]), (' {"a": {"b": 1}} ', ["a"]), ("{}", []), ('{"a": 1} trailing', None), ('{"a": 1}, {"b": 2}', None), ("[1]", None), ("", None), ("{", None), (None, None)],
)
def test_object_keys(spark, body, keys):
    assert spark.createDataFrame([(body,)], "body string").select(nested.object_keys(F.col("body"))).first()[0] == keys


def test_line_end_after_a_value_counts(spark):
    stripped = spark.createDataFrame([("ab_\n",), ("ab_",)], "c string").select(text.strip_trailing("c", "_").alias("c")).collect()
    assert [r["c"] for r in stripped] == ["ab_\n", "ab"]
    people = [dict.fromkeys(CUSTOMER_FEED.fieldNames()) | {"ssn": 100000001 + i, "cust_zip": z} for i, z in enumerate(("13554", "13554\n"))]
    failed = accounts.validate_customer_fields(spark.createDataFrame(people, CUSTOMER_FEED)).orderBy("ssn").collect()
    assert [r["failed_rules"] for r in failed] == [[], ["zip"]]
    line = {"product": "Cable", "quantity_ordered": "1", "price_each": "2.50", "order_date": "04/19/19 08:46", "purchase_address": "a", "source_file": "f"}
    lines = [line | {"order_id": "123"}, line | {"order_id": "123\n"}, line | {"order_id": "4", "quantity_ordered": "2000000000", "price_each": "99999999.99"}]
    reasons = orders.parse_order_lines(spark.createDataFrame(lines, ORDER_LINES_TEXT)).select("reason").collect()
    assert [r["reason"] for r in reasons] == [None, "bad order_id", "total_price out of range"]


def test_only_whole_documents_are_well_formed(spark):
    shop = '<bookstore><book category="web"><title>T</title><price>1.00</price></book></bookstore>'
    texts = [shop, f'<?xml version="1.0"?>\n<!-- shop -->{shop}\n<!-- end -->\n', shop + " loose text", shop + shop, f"{shop} text {shop}", shop[:-5], "<bookstore></bookstore>", "<bookstore/>"]
    docs = spark.createDataFrame([(i, "bookstore", x) for i, x in enumerate(texts)], CATALOG_DOCS)
    assert sorted(r["doc_id"] for r in catalog.parse_docs(docs, "bookstore", catalog.BOOKSTORE).where("well_formed").collect()) == [0, 1, 6, 7]
    assert sorted(r["doc_id"] for r in catalog.quarantined_docs(docs, "bookstore", catalog.BOOKSTORE).collect()) == [2, 3, 4, 5]
    assert {r["doc_id"] for r in catalog.book_titles_by_path(docs).collect()} == {0, 1, 6, 7}
    assert all("Appendix" in r["xml"] for r in catalog.reprice_documents(docs).collect())
