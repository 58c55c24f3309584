"""Versions of card records: customer history, refused transactions and sequenced corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from sparkledger.operators import maintain, stats
from sparkledger.operators.temporal import as_of_join
from sparkledger.plans import cards
from sparkledger.schemas import CUSTOMER, TRANSACTION, TRANSACTION_FEED, TableSpec
from sparkledger.session import materialize, read_table, scratch_path

CORRECTIONS_TABLE = "card_txn_corrections"
CORRECTIONS = StructType([StructField("correction_seq", LongType()), StructField("action", StringType()), *TRANSACTION_FEED.fields])

#: Corrected transactions: the newest correction of an id decides, and a cancelled one leaves no row.
CORRECTED = TableSpec(
    "corrected_transaction",
    StructType([*TRANSACTION.schema.fields, StructField("last_correction_seq", LongType()), StructField("cancelled", BooleanType())]),
    TRANSACTION.key,
    TRANSACTION.limits,
    newest=("last_correction_seq",),
)


def apply_corrections(spark: SparkSession, loaded: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Bring loaded transactions up to date in ``<root>/corrected_transaction`` and return them.

    An action of ``cancel`` removes a transaction; any other replaces it whole, or adds it. Replacements
    without an id or a full date, or with over-long text, go to ``<root>/_quarantine`` with a reason.
    Arrival order doesn't matter, and a rerun adds nothing.
    """
    path = f"{root.rstrip('/')}/{CORRECTED.name}"
    too_long = maintain.over_length(TRANSACTION)
    dateless = F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull()
    reason = (
        F.when(F.col("transaction_id").isNull(), "missing transaction_id")
        .when(F.col("cancelled"), F.lit(None))
        .when(dateless, "missing date part")
        .when(F.size(too_long) > 0, F.concat(F.lit("too long: "), F.array_join(too_long, ",")))
    )
    checked = corrections.dropDuplicates(["correction_seq"]).withColumns(
        {
            "timeid": cards.date_key(F.col("year"), F.col("month"), F.col("day")),
            "cancelled": F.coalesce(F.col("action") == "cancel", F.lit(False)),
            "last_correction_seq": F.col("correction_seq"),
        }
    )
    checked = materialize(checked.withColumn("reason", reason))
    checked.where("reason is not null").write.mode("overwrite").parquet(f"{root.rstrip('/')}/_quarantine/{CORRECTED.name}")
    maintain.create_table(spark, path, CORRECTED)
    columns = CORRECTED.schema.fieldNames()
    base = loaded.withColumns({"last_correction_seq": F.lit(None).cast("long"), "cancelled": F.lit(False)})
    maintain.append_newer(spark, path, CORRECTED, base.select(columns).unionByName(checked.where("reason is null").select(columns)))
    return maintain.read_table(spark, path, CORRECTED).where("not cancelled").drop("cancelled")


def run_apply_txn_corrections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    loaded = cards.loaded_transactions(cards.read_transaction_feed(spark, folder))
    corrections = read_table(spark, folder, CORRECTIONS_TABLE, CORRECTIONS)
    return apply_corrections(spark, loaded, corrections, root or scratch_path(spark, "txn-corrections"))


def rejected_transactions(feed: DataFrame) -> DataFrame:
    """Every distinct row that a warehouse load refuses, with its number of copies and all reasons."""
    rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = rows.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1 and transaction_id is not null")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("versions") > 1, "conflicting id"),
            F.when(F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull(), "missing date part"),
            F.when(F.size(maintain.over_length(TRANSACTION, feed.columns)) > 0, "text too long"),
            F.when(F.col("transaction_id").isNull(), "missing transaction_id"),
        )
    )
    tagged = rows.join(versions, "transaction_id", "left").withColumn("reasons", reasons)
    return tagged.where(F.size("reasons") > 0).select(*feed.columns, "copies", "reasons")


def run_rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_transactions(cards.read_transaction_feed(spark, folder))


HISTORY_COLUMNS = [c for c in CUSTOMER.schema.fieldNames() if c not in ("ssn", "address", "last_updated")]


def customer_history(feed: DataFrame) -> DataFrame:
    """Every version of each customer, when it was valid and which cleaned columns changed with it.

    Versions follow the instant of ``last_updated``, then its text; texts that name no instant come first.
    """
    rows = cards.clean_customers(feed).distinct().withColumn("valid_from", F.try_to_timestamp("last_updated"))
    order = Window.partitionBy("ssn").orderBy("valid_from", "last_updated", *HISTORY_COLUMNS)
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in HISTORY_COLUMNS]
    version = F.row_number().over(order)
    return rows.select(
        "ssn", version.alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        F.when(version > 1, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *HISTORY_COLUMNS,
    )


def run_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(cards.read_customer_feed(spark, folder))


def day_number(year: Column, month: Column, day: Column) -> Column:
    """Days in order by year, month and day; impossible dates have their place too."""
    return (year.cast("long") * 10_000 + month) * 10_000 + day


def txn_customer_as_of(loaded: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Loaded transactions with the customer's address as it was known at the end of their day."""
    valid_from = F.to_utc_timestamp("valid_from", F.current_timezone())
    since = day_number(F.year(valid_from), F.month(valid_from), F.dayofmonth(valid_from))
    versions = customer_history(customer_feed).select("ssn", "version", "valid_from", "cust_city", "cust_state", "cust_zip", since.alias("since"))
    rows = loaded.select("transaction_id", "cust_ssn", "year", "month", "day", day_number(*map(F.col, ("year", "month", "day"))).alias("at"))
    return as_of_join(rows, versions.withColumnRenamed("ssn", "cust_ssn"), ["cust_ssn"], "at", "since", "version").drop("at", "since")


def run_txn_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    loaded = cards.loaded_transactions(cards.read_transaction_feed(spark, folder))
    return txn_customer_as_of(loaded, cards.read_customer_feed(spark, folder))


def bill_adjustments(loaded: DataFrame, corrected: DataFrame) -> DataFrame:
    """Monthly card bills whose total the corrections change, with the amount to credit or charge."""
    keys = ["credit_card_no", "year", "month"]
    value = stats.cents("transaction_value")
    sides = loaded.select(*keys, value.alias("billed"), F.lit(None).alias("corrected")).unionByName(
        corrected.select(*keys, F.lit(None).alias("billed"), value.alias("corrected"))
    )
    total = {side: F.coalesce(F.sum(side), F.lit(0)).cast("decimal(18,2)").alias(f"{side}_total") for side in ("billed", "corrected")}
    bills = sides.where("credit_card_no is not null").groupBy(*keys).agg(*total.values())
    return bills.where("billed_total <> corrected_total").withColumn("adjustment", (F.col("corrected_total") - F.col("billed_total")).cast("decimal(18,2)"))


def run_bill_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    loaded = cards.loaded_transactions(cards.read_transaction_feed(spark, folder))
    return bill_adjustments(loaded, run_apply_txn_corrections(spark, folder))
