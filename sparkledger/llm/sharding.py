"""Shards by jump consistent hashing: stable keys, no ring table, minimal movement on growth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sparkledger.session import materialize

#: Rows of a shard are numbered in this many independent blocks.
NUMBERING_BLOCKS = 64


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, 2014).

    A key jumps from shard to shard; with one more shard it either stays or jumps to the new one.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    following = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = following[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        stride = float(1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1.0)
        following[live] = ((shard[live] + 1) * stride).astype(np.int64)
        live = live[following[live] < shards]
    return shard


def shard_of(key, shards: int):
    """Column expression: the shard of a 64-bit key column."""

    @F.pandas_udf(IntegerType())
    def jump(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jump(key)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` shards and number the places in each.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard, slot (0, 1, ... within
    the shard) and grown_shard, the shard if there were one more. Only the id and the number of shards
    decide, so repeated ids share a shard. Rows without an id are placed by their text. A NULL text
    counts as empty; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = (
        docs.select(
            "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
        )
        .withColumn("key", F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id")))
        .select(
            "doc_id", "size", "text_crc32",
            shard_of(F.col("key"), shards).alias("shard"), shard_of(F.col("key"), shards + 1).alias("grown_shard"),
        )
    )
    # Row positions of the written copy are fixed, so blocks stay even whatever the keys are.
    placed = materialize(placed).withColumn("block", F.monotonically_increasing_id() % NUMBERING_BLOCKS)
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    offsets = placed.groupBy("shard", "block").agg(F.count("*").alias("rows")).select("shard", "block", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"), "grown_shard"
        )
    )
