"""Keep the loan table current while fetched loan records arrive as a stream.

Each micro-batch is checked like a batch load; rejected records are written per batch id (so a
replay overwrites rather than duplicates them) and accepted ones are upserted by
Application_ID, where a stored row is replaced only by a record with a greater fetch_seq. The
merge is idempotent, so at-least-once replays after a restart change nothing, and the final
table equals one batch upsert of the whole feed whatever the split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkledger.operators import maintain
from sparkledger.plans import loans
from sparkledger.schemas import LOAN_APPLICATION, LOAN_FEED
from sparkledger.session import materialize, scratch_path
from sparkledger.streaming.common import parquet_stream, run_until_caught_up, single_file_glob


def upsert_batch(table: str, quarantine: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checked = materialize(loans.check_records(batch))
        loans.rejected(checked).write.mode("overwrite").parquet(f"{quarantine}/batch={epoch_id}")
        maintain.create_table(spark, table, LOAN_APPLICATION)
        maintain.append_newer(spark, table, LOAN_APPLICATION, loans.latest(checked))

    return merge


def loan_upsert_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream loan feed files under ``source`` into ``<root>/loan_application`` until caught up."""
    table = f"{root.rstrip('/')}/{LOAN_APPLICATION.name}"
    quarantine = f"{root.rstrip('/')}/_quarantine/{LOAN_APPLICATION.name}"
    stream = parquet_stream(spark, source, LOAN_FEED, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upsert_batch(table, quarantine)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    maintain.create_table(spark, table, LOAN_APPLICATION)
    return maintain.read_table(spark, table, LOAN_APPLICATION)


def run_streaming_loan_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "loan-stream")
    source = single_file_glob(f"{folder.rstrip('/')}/loan_feed.parquet")
    return loan_upsert_stream(spark, source, root, f"{root}/_checkpoint")
