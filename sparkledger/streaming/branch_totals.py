"""Running per-branch daily transaction counts and totals over the transaction feed as a stream.

Rows with a NULL date part are left out; impossible dates are kept as given. Exact copies count
once through streaming deduplication (its state holds one entry per distinct row; use the
RocksDB state store provider when that state outgrows executor memory). The streaming
aggregate emits changed groups in update mode, and each micro-batch adds those groups to the
totals table, of which reads take the newest, so a replayed batch changes nothing and late rows
simply update their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StructField, StructType

from sparkledger.operators import maintain
from sparkledger.functions.text import row_hash
from sparkledger.operators.stats import cents
from sparkledger.schemas import TRANSACTION_FEED, TableSpec
from sparkledger.session import scratch_path
from sparkledger.streaming.common import parquet_stream, run_until_caught_up, single_file_glob

KEYS = ["branch_code", "year", "month", "day"]
TOTALS = TableSpec(
    "branch_daily_totals",
    StructType(
        [
            StructField("branch_code", LongType()), StructField("year", IntegerType()), StructField("month", IntegerType()),
            StructField("day", IntegerType()), StructField("txn_count", LongType()),
            StructField("total_value", DecimalType(18, 2)),
        ]
    ),
    tuple(KEYS),
)


#: Each micro-batch stores the groups it changed; the newest batch's row counts.
STORED = TableSpec(TOTALS.name, StructType([*TOTALS.schema.fields, StructField("batch_id", LongType())]), TOTALS.key, newest=("batch_id",))


def running_totals(transactions: DataFrame) -> DataFrame:
    """Per (branch, year, month, day): distinct rows and their exact value total.

    On a stream every late row counts, so the state keeps a key per distinct row: its transaction id and
    two hashes of the whole row.
    """
    dated = transactions.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    keyed = dated.select(*KEYS, "transaction_value", "transaction_id", *(row_hash(seed, dated.columns).alias(f"_h{seed}") for seed in (1, 2)))
    return keyed.dropDuplicates(["transaction_id", "_h1", "_h2"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(cents("transaction_value")), F.lit(0)).cast("decimal(18,2)").alias("total_value"),
    )


def store_groups(table: str):
    """A ``foreachBatch`` function that adds the batch's groups to the table at ``table``.

    A batch that is repeated after a failure adds equal rows under the same number, which changes nothing.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        maintain.write_table(batch.withColumn("batch_id", F.lit(epoch_id).cast("long")), table, STORED, "append")

    return merge


def branch_daily_totals_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the transaction files under ``source`` into the totals table at ``table`` until
    caught up, resuming from ``checkpoint``; returns the totals table."""
    stream = parquet_stream(spark, source, TRANSACTION_FEED, max_files_per_trigger)
    writer = (
        running_totals(stream).writeStream.outputMode("update")
        .foreachBatch(store_groups(table)).option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
    maintain.create_table(spark, table, STORED)
    return maintain.read_table(spark, table, STORED).drop("batch_id")


def run_streaming_branch_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "branch-totals")
    source = single_file_glob(f"{folder.rstrip('/')}/card_txn_feed.parquet")
    return branch_daily_totals_stream(spark, source, f"{root}/totals", f"{root}/_checkpoint")
