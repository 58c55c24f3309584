"""Reports on branches: one text file each, and approximate card counts at several levels from stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from sparkledger.functions.text import format_money, format_percent
from sparkledger.operators.stats import sum_cents
from sparkledger.plans import cards
from sparkledger.session import path_exists, scratch_path
from sparkledger.sources import files

# Text reports ------------------------------------------------------------------------------


def report_texts(branches: DataFrame, loaded: DataFrame) -> DataFrame:
    """Text of each branch's report: totals, then every transaction type with its share of the transactions."""
    types = loaded.groupBy("branch_code", "transaction_type").agg(F.count("*").alias("n"), sum_cents("transaction_value").alias("total"))
    types = types.groupBy("branch_code").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("transaction_type", "n", "total"))).alias("types"),  # one entry a type
    )

    def money(total: Column) -> Column:
        return F.concat(F.lit("$"), format_money(F.coalesce(total, F.lit(0))))

    def line(t: Column) -> Column:
        hundredths = F.floor((t["n"] * 20_000 + F.col("n")) / (F.col("n") * 2))  # of a percent, rounded half up
        return F.concat(t["transaction_type"], F.lit(": "), money(t["total"]), F.lit(", "), format_percent(hundredths.cast("decimal(18,0)") / 10_000))

    head = F.array(
        F.concat(F.lit("Branch "), F.col("branch_code"), F.lit(": "), F.coalesce("branch_name", F.lit("None"))),
        F.concat(F.lit("Transactions: "), F.coalesce("n", F.lit(0)), F.lit(", total "), money(F.col("total"))),
    )
    lines = F.concat(head, F.coalesce(F.transform("types", line), F.array().cast("array<string>")))
    return branches.select("branch_code", "branch_name").join(types, "branch_code", "left").select("branch_code", F.array_join(lines, "\n").alias("report"))


def write_reports(reports: DataFrame, folder: str) -> None:
    """One text file per branch, in a folder named after it; every line ends with a line feed."""
    reports.repartition("branch_code").write.partitionBy("branch_code").option("lineSep", "\n").text(folder)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report as one row with its whole text."""
    code = F.regexp_extract("path", r"branch_code=(-?\d+)/[^/]*$", 1).cast("long")
    return files.read_text_whole(spark, folder).select(code.alias("branch_code"), F.col("text").alias("report"))


def run_branch_report_files(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "branch-reports")
    loaded = cards.loaded_transactions(cards.read_transaction_feed(spark, folder))
    write_reports(report_texts(cards.read_branch_feed(spark, folder), loaded), path)
    return read_reports(spark, path)


# Approximate card counts -------------------------------------------------------------------

#: Size of a summary, as the logarithm of its places. The usual error is 0.8 %.
SUMMARY_SIZE = 14

SUMMARIES = StructType(
    [StructField("branch_code", LongType()), StructField("year", IntegerType()), StructField("month", IntegerType()), StructField("cards", BinaryType())]
)

#: Levels by the columns that name their groups.
LEVELS = {
    "branch month": ["branch_code", "year", "month"],
    "branch": ["branch_code"],
    "state": ["branch_state"],
    "month": ["year", "month"],
    "all": [],
}


def add_card_summaries(transactions: DataFrame, table: str) -> None:
    """Add a summary of the cards seen per branch and month to the table at ``table``.

    Pass new transactions only; earlier ones aren't read again. Summaries of late rows for a known month
    are merged when the table is read, and adding the same rows twice changes no count.
    """
    summary = F.hll_sketch_agg("credit_card_no", SUMMARY_SIZE).alias("cards")
    transactions.groupBy("branch_code", "year", "month").agg(summary).write.mode("append").parquet(table)


def approx_cards_by_level(spark: SparkSession, table: str, branches: DataFrame) -> DataFrame:
    """Approximate distinct cards per group of every level, from the stored summaries alone."""
    if not path_exists(spark, table, SUMMARIES):
        raise ValueError(f"no card summaries at {table}")
    stored = spark.read.schema(SUMMARIES).parquet(table)
    columns = ["branch_state", "branch_code", "year", "month"]
    rows = stored.join(branches.select("branch_code", "branch_state"), "branch_code", "left")
    groups = rows.groupingSets([[F.col(c) for c in names] for names in LEVELS.values()], *columns).agg(
        F.grouping_id(*columns).alias("_level"), F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards")
    )
    level = F.lit(None)
    for name, names in LEVELS.items():
        left_out = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in names)
        level = F.when(F.col("_level") == left_out, name).otherwise(level)
    return groups.select(level.alias("level"), *columns, "approx_cards")


def run_approx_cards_by_level(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_path(spark, "card-summaries")
    add_card_summaries(cards.read_transaction_feed(spark, folder), table)
    return approx_cards_by_level(spark, table, cards.read_branch_feed(spark, folder))
