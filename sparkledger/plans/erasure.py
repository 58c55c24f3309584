"""Erase customers from the card warehouse, while its branches' totals stay as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkledger.operators import maintain
from sparkledger.operators.erasure import ERASED_SCHEMA, blank_erased, erased_keys, erased_path, fingerprint, without_erased
from sparkledger.plans.cards import PERSONAL, warehouse_paths
from sparkledger.schemas import CUSTOMER, TRANSACTION
from sparkledger.session import materialize, path_exists

#: Folders of a warehouse that hold nothing about card customers, and are copied as they are.
IMPERSONAL = ("branch", "loan_application", "_quarantine/branch", "_quarantine/loan_application", "_progress/transaction")


def erase_customers(spark: SparkSession, root: str, asked: DataFrame, target: str) -> DataFrame:
    """Write the warehouse at ``root`` without the customers in ``asked`` (column ssn) to the new folder ``target``.

    The customer table and the quarantined rows lose them. Their transactions stay, with card and ssn NULL,
    so counts and sums per branch don't change. Loads into ``target`` leave them out from then on, as do
    later erasures. Unknown, repeated and NULL numbers in ``asked`` do no harm.

    Parquet files can't be changed in place, and a run that stops half-way must lose nothing. So ``root``
    is only read: once this returns, use ``target`` and delete ``root``, which still holds the erased rows.
    Returns the transaction table of ``target``.
    """
    before, after = warehouse_paths(root), warehouse_paths(target)
    erased = asked.select(fingerprint("ssn").alias("fingerprint")).where("fingerprint is not null")
    earlier = erased_keys(spark, root)
    erased = materialize((erased if earlier is None else erased.union(earlier)).distinct())

    customers = maintain.read_table(spark, before["customer"], CUSTOMER)
    maintain.write_table(without_erased(customers, "ssn", erased), after["customer"], CUSTOMER, "error")
    transactions = maintain.read_table(spark, before["transaction"], TRANSACTION)
    maintain.write_table(blank_erased(transactions, "cust_ssn", PERSONAL, erased), after["transaction"], TRANSACTION, "error")

    for folder, key in [("_quarantine/customer", "ssn"), ("_quarantine/transaction", "cust_ssn"), *((f, None) for f in IMPERSONAL)]:
        path = f"{root.rstrip('/')}/{folder}"
        if path_exists(spark, path, ERASED_SCHEMA):
            rows = spark.read.parquet(path)
            (without_erased(rows, key, erased) if key else rows).write.parquet(f"{target.rstrip('/')}/{folder}")
    erased.write.parquet(erased_path(target))
    return maintain.read_table(spark, after["transaction"], TRANSACTION)
