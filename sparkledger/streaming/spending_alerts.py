"""Watch the transaction stream and raise one alert per card and day when a week's spending passes a limit.

The stream drops exact copies and each micro-batch stores what every card newly spent on each day, beside
the stream's own state. Then it adds up the weeks that hold those days, so late rows simply raise their weeks.
Only sums that the micro-batch changed reach the alerts table, which takes an alert only if it is new or its
amount has risen: a batch that is repeated after a failure raises nothing twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from sparkledger.functions.text import row_hash
from sparkledger.operators import maintain
from sparkledger.operators.stats import cents
from sparkledger.schemas import TRANSACTION_FEED, TableSpec
from sparkledger.session import scratch_path
from sparkledger.streaming.common import parquet_stream, run_until_caught_up, single_file_glob

ALERTS = TableSpec(
    "card_spending_alerts",
    StructType([StructField("credit_card_no", StringType()), StructField("alert_date", DateType()), StructField("spent", DecimalType(18, 2))]),
    ("credit_card_no", "alert_date"),
    newest=("spent",),
)

#: What a card newly spent on a day, by micro-batch. A repeated batch adds equal rows, which count once.
DAILY = TableSpec(
    "card_daily_spending",
    StructType([StructField("credit_card_no", StringType()), StructField("date", DateType()), StructField("batch_id", LongType()), StructField("value", DecimalType(28, 2))]),
    ("credit_card_no", "date", "batch_id"),
)

LIMIT = Decimal("300.00")
DAYS = 7


def real_date(year: str, month: str, day: str) -> Column:
    """The date of three numbers, NULL if there is none, such as 31 February."""
    text = F.concat_ws("-", *(F.lpad(F.col(c).cast("string"), n, "0") for c, n in ((year, 4), (month, 2), (day, 2))))
    return F.when(F.col(year).between(1, 9999) & F.col(month).between(1, 12) & F.col(day).between(1, 31), F.try_to_date(text, "yyyy-MM-dd"))


def purchases(transactions: DataFrame) -> DataFrame:
    """Card, date and value of the transactions that count, exact copies once."""
    columns = transactions.columns
    rows = transactions.withColumns({"date": real_date("year", "month", "day"), **{f"_h{seed}": row_hash(seed, columns) for seed in (1, 2)}})
    rows = rows.where("date is not null and transaction_value > 0").dropDuplicates(["transaction_id", "_h1", "_h2"])
    return rows.select(F.replace("credit_card_no", F.lit("-"), F.lit("")).alias("credit_card_no"), "date", cents("transaction_value").alias("value"))


def weekly_spending(daily: DataFrame) -> DataFrame:
    """Per card and day with a purchase: the spending of that day and the six before it, and the last batch that changed it."""
    each = daily.repartition("credit_card_no").distinct()  # rows of one card stay together through all that follows
    days = each.groupBy("credit_card_no", "date").agg(F.sum("value").alias("value"), F.max("batch_id").alias("batch_id"))
    week = Window.partitionBy("credit_card_no").orderBy(F.unix_date("date")).rangeBetween(1 - DAYS, 0)
    return days.select(
        "credit_card_no", F.col("date").alias("alert_date"), F.sum("value").over(week).cast("decimal(18,2)").alias("spent"), F.max("batch_id").over(week).alias("batch_id")
    )


def raise_alerts(table: str, daily: str, limit: Decimal):
    """A ``foreachBatch`` function that stores a batch's purchases by day in the table at ``daily``, then adds
    new and risen alerts to the table at ``table``."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        sums = batch.groupBy("credit_card_no", "date").agg(F.sum("value").cast("decimal(28,2)").alias("value"))
        maintain.write_table(sums.withColumn("batch_id", F.lit(epoch_id).cast("long")), daily, DAILY, "append")
        stored = maintain.read_table(spark, daily, DAILY)
        first, last = stored.where(F.col("batch_id") == epoch_id).agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        near = stored.where(F.col("date").between(F.date_sub(F.lit(first), DAYS - 1), F.date_add(F.lit(last), DAYS - 1)))
        changed = weekly_spending(near).where((F.col("batch_id") == epoch_id) & (F.col("spent") > limit))
        maintain.append_newer(spark, table, ALERTS, changed.drop("batch_id"))

    return merge


def spending_alerts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, limit: Decimal = LIMIT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the transaction files under ``source`` into the alerts table at ``table`` until caught up.

    Resumes from ``checkpoint`` and returns the alerts. Exact copies count once, amounts of zero or less and rows
    without a real date not at all, and card numbers are compared without dashes.
    """
    maintain.create_table(spark, table, ALERTS)
    spent = purchases(parquet_stream(spark, source, TRANSACTION_FEED, max_files_per_trigger))
    merge = raise_alerts(table, f"{checkpoint.rstrip('/')}/daily", limit)
    writer = spent.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return maintain.read_table(spark, table, ALERTS)


def run_card_spending_alerts(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "spending-alerts")
    source = single_file_glob(f"{folder.rstrip('/')}/card_txn_feed.parquet")
    return spending_alerts_stream(spark, source, f"{root}/alerts", f"{root}/_checkpoint")
