"""Declared schemas and table specifications.

A ``TableSpec`` names a table's key and the character limits of its text columns, so the
constraint check and the merge operators can work from one description.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

# Raw feeds --------------------------------------------------------------------------------

CUSTOMER_FEED = _schema(
    ("ssn", L), ("first_name", S), ("middle_name", S), ("last_name", S), ("credit_card_no", S),
    ("street_name", S), ("apt_no", S), ("cust_city", S), ("cust_state", S), ("cust_country", S),
    ("cust_zip", S), ("cust_phone", S), ("cust_email", S), ("last_updated", S),
)

BRANCH_FEED = _schema(
    ("branch_code", L), ("branch_name", S), ("branch_street", S), ("branch_city", S),
    ("branch_state", S), ("branch_zip", S), ("branch_phone", S), ("last_updated", S),
)

TRANSACTION_FEED = _schema(
    ("transaction_id", L), ("credit_card_no", S), ("cust_ssn", L), ("branch_code", L),
    ("day", I), ("month", I), ("year", I), ("transaction_type", S), ("transaction_value", D),
)

LOAN_FEED = _schema(("fetch_seq", L), ("fetched_at", TimestampType()), ("body", S))

PRICE_DAILY = _schema(
    ("ticker", S), ("trade_date", DateType()), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", L), ("adj_close", D),
)

ORDER_LINES_TEXT = _schema(
    ("order_id", S), ("product", S), ("quantity_ordered", S), ("price_each", S),
    ("order_date", S), ("purchase_address", S), ("source_file", S),
)

ORDER_LINES = _schema(
    ("order_id", L), ("product", S), ("quantity_ordered", I), ("price_each", DecimalType(10, 2)),
    ("order_date", TimestampType()), ("purchase_address", S), ("source_file", S),
    ("total_price", DecimalType(12, 2)),
)

PASSENGERS = _schema(
    ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S), ("age", D),
    ("sibsp", I), ("parch", I), ("ticket", S), ("fare", D), ("cabin", S), ("embarked", S),
)

API_PAGES = _schema(
    ("feed", S), ("page", L), ("http_status", I), ("fetched_at", TimestampType()), ("body", S),
)

CATALOG_DOCS = _schema(("doc_id", L), ("kind", S), ("xml", S))

CALL_LIST = _schema(
    ("customer_id", L), ("first_name", S), ("last_name", S), ("phone_number", S), ("address", S),
    ("paying_customer", S), ("do_not_contact", S), ("not_useful_column", S),
)

# Warehouse tables -------------------------------------------------------------------------


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its name, schema, primary key and text length limits (characters).

    With ``newest``, the stored files hold versions of rows: of the rows with equal keys, the one for
    which these SQL expressions are greatest counts.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    newest: tuple[str, ...] = ()


CUSTOMER = TableSpec(
    "customer",
    _schema(
        ("ssn", L), ("first_name", S), ("middle_name", S), ("last_name", S), ("credit_card_no", S),
        ("street_name", S), ("apt_no", S), ("address", S), ("cust_city", S), ("cust_state", S),
        ("cust_country", S), ("cust_zip", S), ("cust_phone", S), ("cust_email", S),
        ("last_updated", S),
    ),
    ("ssn",),
    {
        # Column limits of the customer table, in characters, in declaration order.
        "first_name": 50, "middle_name": 50, "last_name": 50, "credit_card_no": 20,
        "street_name": 100, "apt_no": 10, "cust_city": 50, "cust_state": 50, "cust_country": 50,
        "cust_zip": 10, "cust_phone": 20, "cust_email": 100, "last_updated": 50, "address": 200,
    },
    newest=("try_to_timestamp(last_updated)", "last_updated"),
)

BRANCH = TableSpec(
    "branch",
    BRANCH_FEED,
    ("branch_code",),
    {
        # Column limits of the branch table, in characters.
        "branch_name": 100, "branch_street": 100, "branch_city": 50, "branch_state": 50,
        "branch_zip": 10, "branch_phone": 20, "last_updated": 50,
    },
    newest=("try_to_timestamp(last_updated)", "last_updated"),
)

TRANSACTION = TableSpec(
    "transaction",
    _schema(
        ("transaction_id", L), ("credit_card_no", S), ("cust_ssn", L), ("branch_code", L),
        ("day", I), ("month", I), ("year", I), ("transaction_type", S), ("transaction_value", D),
        ("timeid", S),
    ),
    ("transaction_id",),
    # Column limits of the transaction table, in characters.
    {"credit_card_no": 20, "transaction_type": 50, "timeid": 20},
    # Stored by year and month so monthly queries and loads read only their folders.
    ("year", "month"),
)

LOAN_APPLICATION = TableSpec(
    "loan_application",
    _schema(
        ("application_id", S), ("gender", S), ("married", S), ("dependents", S), ("education", S),
        ("self_employed", S), ("credit_history", I), ("property_area", S), ("income", S),
        ("application_status", S), ("last_fetch_seq", L),
    ),
    ("application_id",),
    {
        # Column limits of the loan application table, in characters.
        "application_id": 20, "gender": 10, "married": 10, "dependents": 10, "education": 50,
        "self_employed": 10, "property_area": 20, "income": 20, "application_status": 5,
    },
    newest=("last_fetch_seq",),
)

WAREHOUSE = (CUSTOMER, BRANCH, TRANSACTION)
