"""Find what was paid with a customer's card, whoever the transaction names as the customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators import lookups, relational
from sparkledger.plans import cards
from sparkledger.schemas import TRANSACTION
from sparkledger.session import scratch_path


def write_transactions(loaded: DataFrame, path: str) -> None:
    """Store transactions for lookups by customer, card or transaction id."""
    lookups.write_for_lookups(loaded, path, ["cust_ssn", "transaction_id"], ["credit_card_no", "transaction_id"])


def paid_with_cards_of(customers: DataFrame, transactions: DataFrame, ssns: Sequence[int]) -> DataFrame:
    """Transactions made with the cards that the customers ``ssns`` hold now, one card per customer.

    ``own`` tells whether the transaction names one of these customers; if not, somebody else used the card or the
    row is wrong. Card numbers compare exactly, so those written with dashes aren't found.
    """
    held = [r["credit_card_no"] for r in relational.lookup_by_key(customers, "ssn", ssns).select("credit_card_no").collect()]
    found = lookups.find_keys(transactions, "credit_card_no", held)
    own = F.coalesce(F.col("cust_ssn").isin(list(ssns)), F.lit(False))
    return found.select("transaction_id", "credit_card_no", "cust_ssn", "timeid", "transaction_value", own.alias("own"))


def run_paid_with_cards_of(spark: SparkSession, folder: str, ssns: Sequence[int] = (100000001, 100000002, 999999999)) -> DataFrame:
    path = scratch_path(spark, "transactions-by-customer")
    write_transactions(cards.loaded_transactions(cards.read_transaction_feed(spark, folder)), path)
    customers = cards.current_customers(cards.read_customer_feed(spark, folder))
    return paid_with_cards_of(customers, spark.read.schema(TRANSACTION.schema).parquet(path), ssns)
