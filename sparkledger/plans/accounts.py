"""Account queries and reports over the card warehouse.

Functions take the warehouse's DataFrames (``loaded`` transactions, ``customers``) so they run
unchanged on stored tables or on tables derived from the feeds; the ``run_*`` jobs derive them
from the feed folder. Aggregations per branch, card or customer are partial aggregates, so the
busiest branch and the corporate card holder are reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.functions import nested, text
from sparkledger.operators import maintain, ordering, relational, stats
from sparkledger.plans import cards

TXN_OUT = ["transaction_id", "credit_card_no", "transaction_type", "transaction_value", "day", "month", "year"]
DATE_ORDER = ["year", "month", "day", "transaction_id"]
EDITABLE_CUSTOMER_FIELDS = [
    # Fields the account console lets an operator edit, in its order.
    "first_name", "middle_name", "last_name", "apt_no", "street_name", "cust_city", "cust_state",
    "cust_zip", "cust_phone", "cust_email",
]


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return cards.loaded_transactions(cards.read_transaction_feed(spark, folder))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return cards.current_customers(cards.read_customer_feed(spark, folder))


# Lookups and filters -----------------------------------------------------------------------


def transactions_by_zip(loaded: DataFrame, customers: DataFrame, zip_code: str, month: int, year: int) -> DataFrame:
    """A month's transactions of customers living in one ZIP (exact text), latest day first."""
    living = customers.where(F.col("cust_zip") == F.lit(zip_code)).select(F.col("ssn").alias("cust_ssn"))
    month_rows = loaded.where((F.col("year") == year) & (F.col("month") == month))
    return month_rows.join(living, "cust_ssn", "left_semi").select(*TXN_OUT).orderBy(F.col("day").desc(), "transaction_id")


def run_transactions_by_zip(spark: SparkSession, folder: str, zip_code: str = "13554", month: int = 6, year: int = 2018) -> DataFrame:
    return transactions_by_zip(_loaded(spark, folder), _customers(spark, folder), zip_code, month, year)


def transactions_between(
    loaded: DataFrame, customer_feed: DataFrame, ssn: int, start: tuple[int, int, int], end: tuple[int, int, int]
) -> DataFrame:
    """A known customer's transactions with (year, month, day) between two bounds inclusive,
    newest first. Bounds are compared as triples, so 31 April is a valid end."""
    known = customer_feed.where(F.col("ssn") == ssn).select(F.col("ssn").alias("cust_ssn")).distinct()
    rows = relational.filter_date_parts(loaded.where(F.col("cust_ssn") == ssn), "year", "month", "day", start, end)
    return rows.join(known, "cust_ssn", "left_semi").select(*TXN_OUT).orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("day").desc(), "transaction_id"
    )


def run_transactions_between(spark: SparkSession, folder: str, ssn: int = 100000001,
                             start: tuple[int, int, int] = (2018, 2, 15), end: tuple[int, int, int] = (2018, 4, 31)) -> DataFrame:
    return transactions_between(_loaded(spark, folder), cards.read_customer_feed(spark, folder), ssn, start, end)


def card_matches_customer(transaction_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Each distinct (card, customer) pair used in transactions, flagged when the customer
    feed holds exactly that pair (no normalisation of dashed card numbers)."""
    pairs = transaction_feed.select("credit_card_no", "cust_ssn").distinct()
    known = customer_feed.select("credit_card_no", F.col("ssn").alias("cust_ssn"))
    return relational.match_exists(pairs, known, ["credit_card_no", "cust_ssn"])


def run_card_matches_customer(spark: SparkSession, folder: str) -> DataFrame:
    return card_matches_customer(cards.read_transaction_feed(spark, folder), cards.read_customer_feed(spark, folder))


def customer_lookup(customers: DataFrame, ssns: Sequence[int]) -> DataFrame:
    """Current rows for requested keys; unknown keys give no row. The key filter is pushed
    below the per-customer aggregate down to the scan."""
    return relational.lookup_by_key(customers, "ssn", ssns).select(
        "ssn", "first_name", "last_name", "address", "cust_zip", "last_updated"
    )


def run_customer_lookup_by_ssn(spark: SparkSession, folder: str, ssns: Sequence[int] = (100000001, 100000002, 999999999)) -> DataFrame:
    return customer_lookup(_customers(spark, folder), ssns)


def exclude_types(loaded: DataFrame, types: Sequence[str]) -> DataFrame:
    """Transactions whose type is not listed (exact text); a NULL type is kept."""
    kept = relational.filter_in(loaded, "transaction_type", types, negate=True)
    return kept.select("transaction_id", "transaction_type", "transaction_value")


def run_exclude_test_transactions(spark: SparkSession, folder: str, types: Sequence[str] = ("Test",)) -> DataFrame:
    return exclude_types(_loaded(spark, folder), types)


# Ordering ----------------------------------------------------------------------------------


def top_transactions(loaded: DataFrame, k: int = 10) -> DataFrame:
    """The k largest transaction values, ties by id, with rank 1..k."""
    rows = loaded.where(F.col("transaction_value").isNotNull())
    top = ordering.top_k(rows, [F.col("transaction_value").desc(), F.col("transaction_id").asc()], k, "rank")
    return top.select(F.col("rank").cast("int"), "transaction_id", "cust_ssn", "transaction_value")


def run_top_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return top_transactions(_loaded(spark, folder))


def oldest_transactions(loaded: DataFrame, n: int = 20) -> DataFrame:
    out = ordering.head(loaded, DATE_ORDER, n, "position")
    return out.select(F.col("position").cast("int"), "transaction_id", "year", "month", "day")


def run_oldest_transactions_head(spark: SparkSession, folder: str) -> DataFrame:
    return oldest_transactions(_loaded(spark, folder))


def newest_transactions(loaded: DataFrame, n: int = 20) -> DataFrame:
    out = ordering.tail(loaded, DATE_ORDER, n, "position")
    return out.select(F.col("position").cast("int"), "transaction_id", "year", "month", "day")


def run_newest_transactions_tail(spark: SparkSession, folder: str) -> DataFrame:
    return newest_transactions(_loaded(spark, folder))


def transaction_at(loaded: DataFrame, position: int = 1000) -> DataFrame:
    return ordering.row_at(loaded, DATE_ORDER, position).select(
        "transaction_id", "cust_ssn", "year", "month", "day", "transaction_value"
    )


def run_transaction_at_position(spark: SparkSession, folder: str, position: int = 1000) -> DataFrame:
    return transaction_at(_loaded(spark, folder), position)


def transaction_types_sorted(transaction_feed: DataFrame) -> DataFrame:
    """Distinct transaction types as exact text, ascending by code point, NULL first."""
    return relational.distinct_values(transaction_feed, "transaction_type")


def run_transaction_types_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_types_sorted(cards.read_transaction_feed(spark, folder))


# Reports -----------------------------------------------------------------------------------


def statement_lines(loaded: DataFrame) -> DataFrame:
    """One console statement line per transaction; amounts rounded half up to cents."""
    amount = text.format_money("transaction_value")
    line = F.concat(
        F.lit("Transaction ID: "), F.col("transaction_id").cast("string"),
        F.lit(", Card No: "), F.coalesce(F.col("credit_card_no"), F.lit("None")),
        F.lit(", Type: "), F.coalesce(F.col("transaction_type"), F.lit("None")),
        F.lit(", Amount: $"), amount,
        F.lit(", Date: "), text.format_us_date("year", "month", "day"),
    )
    return loaded.select("transaction_id", line.alias("line"))


def run_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return statement_lines(_loaded(spark, folder))


def monthly_bill(loaded: DataFrame, year: int = 2018) -> DataFrame:
    """Total per card for each month of ``year``, 0.00 for months without activity.

    One shuffle on the card: twelve conditional sums per card (a partial aggregate, so the
    busiest card is summed map-side), then ``inline`` turns each card's row into twelve.
    Every card among the loaded transactions gets all twelve months.
    """
    sums = [
        F.sum(F.when((F.col("year") == year) & (F.col("month") == m), stats.cents("transaction_value"))).alias(f"m{m}")
        for m in range(1, 13)
    ]
    joined = loaded.groupBy("credit_card_no").agg(*sums)
    months = F.array(
        *[
            F.struct(
                F.lit(year).alias("year"), F.lit(m).alias("month"),
                F.coalesce(F.col(f"m{m}"), F.lit(0)).cast("decimal(18,2)").alias("bill_total"),
            )
            for m in range(1, 13)
        ]
    )
    return joined.select("credit_card_no", F.inline(months))


def run_monthly_bill(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_bill(_loaded(spark, folder))


BILL_SQL = """
SELECT CAST(:card AS STRING) AS credit_card_no, CAST(:year AS INT) AS year, CAST(:month AS INT) AS month,
       CAST(coalesce(sum(CAST(transaction_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS bill_total
FROM loaded_transactions
WHERE credit_card_no = :card AND year = :year AND month = :month
"""


def bill_for_card(spark: SparkSession, loaded: DataFrame, card: str, month: int, year: int,
                  view: str = "loaded_transactions") -> DataFrame:
    """One card's bill for one month through SQL over a registered table, parameters bound."""
    loaded.createOrReplaceTempView(view)
    return spark.sql(BILL_SQL.replace("loaded_transactions", view), args={"card": card, "month": month, "year": year})


def run_bill_for_card_sql(spark: SparkSession, folder: str, card: str = "9100000001354435", month: int = 3, year: int = 2018) -> DataFrame:
    return bill_for_card(spark, _loaded(spark, folder), card, month, year)


def spend_type_map(loaded: DataFrame) -> DataFrame:
    """Per customer: counts per transaction type as a map, types ranked by count (then name),
    the top type, and whether 'Test' occurs. The per-customer list holds one entry per type,
    so it is bounded by the number of types, not by the customer's transactions."""
    per_type = loaded.groupBy("cust_ssn", "transaction_type").agg(F.count(F.lit(1)).alias("n"))
    # A NULL type cannot be a map key; a customer whose types are all NULL keeps a row with
    # an empty map (collect_list skips the NULL entries).
    entry = F.when(F.col("transaction_type").isNotNull(), F.struct(F.col("transaction_type").alias("t"), F.col("n").alias("n")))
    grouped = per_type.groupBy("cust_ssn").agg(F.collect_list(entry).alias("e"))
    counts = F.map_from_entries(F.transform("e", lambda x: F.struct(x["t"], x["n"])))
    return grouped.select("cust_ssn", counts.alias("type_counts")).select(
        "cust_ssn", "type_counts", nested.map_entries_by_value(F.col("type_counts")).alias("types_by_count")
    ).select(
        "cust_ssn", "type_counts", "types_by_count", F.get("types_by_count", 0).alias("top_type"),
        F.map_contains_key("type_counts", "Test").alias("has_test"),
    )


def run_spend_type_map(spark: SparkSession, folder: str) -> DataFrame:
    return spend_type_map(_loaded(spark, folder))


def customer_profile(customers: DataFrame) -> DataFrame:
    """Full name, street line, city line, phone, e-mail and last update per customer."""
    apt = F.col("apt_no")
    street = F.when(apt.isNotNull() & (apt != ""), F.concat(F.col("street_name"), F.lit(", Apt "), apt)).otherwise(F.col("street_name"))
    city = F.concat(
        F.coalesce("cust_city", F.lit("")), F.lit(", "), F.coalesce("cust_state", F.lit("")), F.lit(" "),
        F.coalesce("cust_zip", F.lit("")),
    )
    return customers.select(
        "ssn", F.concat_ws(" ", "first_name", "middle_name", "last_name").alias("full_name"),
        street.alias("street_line"), city.alias("city_line"), "cust_phone", "cust_email", "last_updated",
    )


def run_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return customer_profile(_customers(spark, folder))


def contact_lines(customers: DataFrame) -> DataFrame:
    """'First Last: phone' per customer; a NULL part prints as 'None'."""
    def part(c):
        return F.coalesce(F.col(c), F.lit("None"))

    return customers.select("ssn", F.concat(part("first_name"), F.lit(" "), part("last_name"), F.lit(": "), part("cust_phone")).alias("line"))


def write_contact_lines(customers: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the contact lines as a text file (``mode`` 'overwrite' or 'append') and return them."""
    lines = contact_lines(customers)
    lines.select("line").write.mode(mode).text(path)
    return lines


def run_customer_contact_lines(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    from sparkledger.session import scratch_path

    return write_contact_lines(_customers(spark, folder), path or scratch_path(spark, "contact-lines"))


def edit_customers(customers: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches to the ten editable fields; address and last_updated never change."""
    return maintain.patch_rows(customers, patches, ["ssn"], EDITABLE_CUSTOMER_FIELDS)


# Aggregates --------------------------------------------------------------------------------


def branch_totals(branch_feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count and exact value of transactions for every known branch (NULL when none).

    Transactions are aggregated per branch before the join, so the join carries one row per
    branch and the busiest branch costs nothing extra."""
    totals = loaded.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("txn_count"), stats.sum_cents("transaction_value").alias("total_value")
    )
    known = branch_feed.select("branch_code").where(F.col("branch_code").isNotNull()).distinct()
    return known.join(totals, "branch_code", "left").select("branch_code", "txn_count", "total_value")


def run_branch_totals_all_branches(spark: SparkSession, folder: str) -> DataFrame:
    return branch_totals(cards.read_branch_feed(spark, folder), _loaded(spark, folder))


def branch_type_aggregates(loaded: DataFrame) -> DataFrame:
    return stats.group_aggregate(loaded, ["branch_code", "transaction_type"], "transaction_value")


def run_branch_type_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return branch_type_aggregates(_loaded(spark, folder))


def healthcare_sum_per_branch(loaded: DataFrame, kind: str = "Healthcare") -> DataFrame:
    """Per branch, the exact total of one transaction type; NULL when the branch has none."""
    return stats.filtered_sum(loaded, ["branch_code"], "transaction_value", F.col("transaction_type") == kind, "healthcare_total")


def run_healthcare_sum_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return healthcare_sum_per_branch(_loaded(spark, folder))


def distinct_cards_per_branch(transaction_feed: DataFrame) -> DataFrame:
    return stats.count_distinct_by(
        transaction_feed, ["branch_code"], {"distinct_cards": "credit_card_no", "distinct_customers": "cust_ssn"}
    )


def run_distinct_cards_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_cards_per_branch(cards.read_transaction_feed(spark, folder))


def approx_distinct_cards_per_branch(transaction_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per branch: fixed memory per group and a
    mergeable sketch, so no branch's card list is ever gathered."""
    return transaction_feed.groupBy("branch_code").agg(
        F.greatest(F.approx_count_distinct("credit_card_no", rsd), F.lit(1)).cast("bigint").alias("approx_cards")
    )


def run_approx_distinct_cards_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_cards_per_branch(cards.read_transaction_feed(spark, folder))


def txn_condition_counts(transaction_feed: DataFrame) -> DataFrame:
    """Data-quality counts in one shuffle: rows are grouped by their full content (which also
    yields the distinct-row count) and every condition is summed with the group's weight."""
    cols = transaction_feed.columns
    grouped = transaction_feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))
    w = F.col("_w")
    v, d, m, y = F.col("transaction_value"), F.col("day"), F.col("month"), F.col("year")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("bigint")

    bad_day = d.isNotNull() & ((d < 1) | (d > 31) | ((m == 2) & (d > 29)))
    return grouped.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total_rows"),
        weighted(v.isNull()).alias("null_value_rows"),
        weighted(v < 0).alias("negative_value_rows"),
        weighted(y.isNull() | m.isNull() | d.isNull()).alias("null_date_rows"),
        weighted(bad_day).alias("bad_day_rows"),
        weighted(F.col("credit_card_no").contains("-")).alias("dashed_card_rows"),
        (F.coalesce(F.sum(w), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def run_txn_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return txn_condition_counts(cards.read_transaction_feed(spark, folder))


def txn_value_overview(loaded: DataFrame) -> DataFrame:
    return stats.global_aggregate(loaded, "transaction_value")


def run_txn_value_overview(spark: SparkSession, folder: str) -> DataFrame:
    return txn_value_overview(_loaded(spark, folder))


def txn_type_frequencies(loaded: DataFrame) -> DataFrame:
    """Count and share of each non-NULL type, most frequent first. The total is a scalar
    subquery over the small per-type result, not a window over all rows."""
    counts = loaded.where(F.col("transaction_type").isNotNull()).groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("transaction_type", "n", (F.col("n") / total).alias("share")).orderBy(
        F.col("n").desc(), F.col("transaction_type").asc()
    )


def run_txn_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return txn_type_frequencies(_loaded(spark, folder))


def txn_value_summary(loaded: DataFrame) -> DataFrame:
    """Per type: mean, exact median, population deviation, min and max of non-NULL values."""
    return stats.numeric_summary(loaded, ["transaction_type"], "transaction_value")


def run_txn_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return txn_value_summary(_loaded(spark, folder))


def approx_value_quantiles(loaded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 per type with a mergeable sketch (rank error 1/accuracy)."""
    v = F.col("transaction_value")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return loaded.where(v.isNotNull()).groupBy("transaction_type").agg(q.alias("q")).select(
        "transaction_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def run_approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_value_quantiles(_loaded(spark, folder))


# Validation --------------------------------------------------------------------------------


def validate_txn_dates(transaction_feed: DataFrame) -> DataFrame:
    """Distinct raw rows failing a date rule: four-digit year, month 1-12, day 1-31."""
    rules = {
        "year": F.col("year").between(1000, 9999),
        "month": F.col("month").between(1, 12),
        "day": F.col("day").between(1, 31),
    }
    # Rows are filtered before deduplication, so only failing rows are shuffled.
    failing = transaction_feed.where(F.size(maintain.validate_fields(rules)) > 0).distinct()
    return failing.select(
        "transaction_id", "year", "month", "day", maintain.validate_fields(rules).alias("failed_rules")
    )


def run_validate_txn_dates(spark: SparkSession, folder: str) -> DataFrame:
    return validate_txn_dates(cards.read_transaction_feed(spark, folder))


def validate_customer_fields(customer_feed: DataFrame) -> DataFrame:
    """Distinct raw rows with the account-query rules they fail: nine-digit SSN, five-digit ZIP."""
    rules = {
        "ssn": F.col("ssn").between(100000000, 999999999),
        "zip": F.col("cust_zip").rlike(r"\A[0-9]{5}\z"),
    }
    return customer_feed.distinct().select(
        "ssn", "last_updated", "cust_zip", maintain.validate_fields(rules).alias("failed_rules")
    )


def run_validate_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    return validate_customer_fields(cards.read_customer_feed(spark, folder))


def check_customer_constraints(customer_feed: DataFrame) -> DataFrame:
    from sparkledger.schemas import CUSTOMER

    tagged = maintain.check_constraints(cards.clean_customers(customer_feed), CUSTOMER)
    return tagged.select("ssn", "last_updated", "key_count", "over_length", "ok")


def run_check_customer_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return check_customer_constraints(cards.read_customer_feed(spark, folder))


def update_branch_contacts(branches: DataFrame, updates: DataFrame) -> DataFrame:
    out = maintain.update_by_key(branches, updates, ["branch_code"], ["branch_phone"])
    return out.select("branch_code", "branch_phone", "matched", "changed")


# Cleaning jobs -----------------------------------------------------------------------------


def run_clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cards.clean_customers(cards.read_customer_feed(spark, folder))


def run_clean_branches(spark: SparkSession, folder: str) -> DataFrame:
    return cards.clean_branches(cards.read_branch_feed(spark, folder))


def run_clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cards.clean_transactions(cards.read_transaction_feed(spark, folder))


# Sampling ----------------------------------------------------------------------------------


def run_sample_customers(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    return ordering.sample_rows(cards.read_customer_feed(spark, folder), "ssn", n, seed, "sample_rank")


def run_shuffle_customers(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    return ordering.shuffle_rows(cards.read_customer_feed(spark, folder), "ssn", seed, "shuffle_pos")


# Dashboard reports -------------------------------------------------------------------------


def top_customers_by_spend(loaded: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest exact total of loaded transaction values (ties by
    ssn), with their name when the customer is known. Totals are a partial aggregate per
    customer; only the k winners are joined to the customer table."""
    totals = loaded.groupBy("cust_ssn").agg(
        F.count(F.lit(1)).alias("txn_count"), stats.sum_cents("transaction_value").alias("total_value")
    ).where(F.col("total_value").isNotNull())
    top = ordering.top_k(totals, [F.col("total_value").desc(), F.col("cust_ssn").asc()], k, "rank")
    names = customers.select(
        F.col("ssn").alias("cust_ssn"), F.concat_ws(" ", "first_name", "last_name").alias("full_name")
    )
    return top.join(names, "cust_ssn", "left").select(
        F.col("rank").cast("int"), "cust_ssn", "full_name", "txn_count", "total_value"
    )


def run_top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_spend(_loaded(spark, folder), _customers(spark, folder))


def customers_per_state(customers: DataFrame) -> DataFrame:
    """Warehouse customers per state (NULL state kept as its own group), most first."""
    return customers.groupBy("cust_state").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        F.col("customers").desc(), F.col("cust_state").asc_nulls_last()
    )


def run_customers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return customers_per_state(_customers(spark, folder))


def monthly_txn_volume(loaded: DataFrame, year: int = 2018, busiest: int = 3) -> DataFrame:
    """Loaded transactions and their exact value per month of ``year``, flagging the busiest
    months by count (ties by month). The ranking runs over at most twelve aggregated rows."""
    per_month = loaded.where(F.col("year") == year).groupBy("month").agg(
        F.count(F.lit(1)).alias("txn_count"), stats.sum_cents("transaction_value").alias("total_value")
    )
    rank = F.row_number().over(Window.orderBy(F.col("txn_count").desc(), F.col("month").asc()))
    return per_month.select(
        F.col("month").cast("int"), "txn_count", "total_value", (rank <= busiest).alias("is_busiest")
    )


def run_monthly_txn_volume(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_txn_volume(_loaded(spark, folder))


def state_branch_totals(branch_feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Transaction count and exact value per branch state; NULL stands for branches missing from the
    feed. Transactions are aggregated per branch first, so the join carries one row per branch."""
    per_branch = loaded.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(stats.cents("transaction_value")).alias("v")
    )
    states = cards.current_branches(branch_feed).select("branch_code", "branch_state")
    return per_branch.join(states, "branch_code", "left").groupBy("branch_state").agg(
        F.sum("n").alias("txn_count"), F.sum("v").cast("decimal(18,2)").alias("total_value")
    )


def run_state_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return state_branch_totals(cards.read_branch_feed(spark, folder), _loaded(spark, folder))
