"""Group each user's events into sessions while the events arrive as a stream.

No event is too late: one that falls between two sessions joins them. Each micro-batch merges its
events with the stored sessions of the same users and adds the result as these users' newest version, so
no stored file is replaced. A batch that is repeated after a failure starts from the versions before it
and adds the same rows, which changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from sparkledger.functions.text import row_hash
from sparkledger.session import materialize, path_exists, scratch_path
from sparkledger.streaming.common import parquet_stream, run_until_caught_up, single_file_glob

EVENTS = StructType(
    [
        StructField("event_id", LongType()), StructField("ts", TimestampNTZType()), StructField("user_id", LongType()),
        StructField("event_type", StringType()), StructField("value", DoubleType()), StructField("props", StringType()),
    ]
)

SESSIONS = StructType(
    [
        StructField("user_id", LongType()), StructField("session_start", TimestampNTZType()), StructField("session_end", TimestampNTZType()),
        StructField("event_count", LongType()), StructField("purchases", LongType()),
    ]
)

#: Stored sessions carry the batch that wrote them; of each user, those of the newest batch count.
STORED = StructType([*SESSIONS.fields, StructField("batch_id", LongType())])

GAP = timedelta(hours=4)


def merge_sessions(sessions: DataFrame, gap: timedelta, *keys: str) -> DataFrame:
    """Join the sessions of equal ``keys`` that lie at most ``gap`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > earlier + F.lit(gap), F.lit(True))
    numbered = sessions.withColumn("_begins", begins).withColumn("_run", F.count_if("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"), F.sum("purchases").alias("purchases"),
    ).drop("_run")


def sessions_of(events: DataFrame, gap: timedelta) -> DataFrame:
    """Sessions of distinct events. Each day's events are merged first, so a very busy user fills no task."""
    single = events.select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("event_count"),
        F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("long").alias("purchases"), F.to_date("ts").alias("_day"),
    )
    return merge_sessions(merge_sessions(single, gap, "user_id", "_day").drop("_day"), gap, "user_id")


def read_sessions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The sessions stored at ``table``, or those that were there before a batch."""
    if not path_exists(spark, table, STORED):
        return spark.createDataFrame([], SESSIONS)
    rows = spark.read.schema(STORED).parquet(table)
    rows = rows if before is None else rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["user_id", "batch_id"], "left_semi").select(SESSIONS.fieldNames()).distinct()


def store_sessions(table: str, gap: timedelta):
    """A ``foreachBatch`` function that merges a batch's events into the sessions at ``table``."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        fresh = materialize(sessions_of(batch, gap).select(SESSIONS.fieldNames()))
        stored = read_sessions(batch.sparkSession, table, before=epoch_id).join(fresh.select("user_id").distinct(), "user_id", "left_semi")
        merged = merge_sessions(stored.unionByName(fresh), gap, "user_id")
        merged.withColumn("batch_id", F.lit(epoch_id).cast("long")).write.mode("append").parquet(table)

    return merge


def event_sessions_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, gap: timedelta = GAP, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the event files under ``source`` into the sessions table at ``table`` until caught up.

    Resumes from ``checkpoint`` and returns the sessions: ``user_id``, first and last event, number of events
    and of purchases. Events without a time or user are left out, and exact copies count once; for that, the
    stream's state keeps a key per distinct event.
    """
    events = parquet_stream(spark, source, EVENTS, max_files_per_trigger).where("ts is not null and user_id is not null")
    keyed = events.select("event_id", "ts", "user_id", "event_type", *(row_hash(seed, events.columns).alias(f"_h{seed}") for seed in (1, 2)))
    writer = keyed.dropDuplicates(["event_id", "_h1", "_h2"]).writeStream.foreachBatch(store_sessions(table, gap))
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))
    return read_sessions(spark, table)


def run_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "event-sessions")
    return event_sessions_stream(spark, single_file_glob(f"{folder.rstrip('/')}/events.parquet"), f"{root}/sessions", f"{root}/_checkpoint")
