"""Sorting, top-k, positional access, seeded sampling and exact distributed row numbering.

Small results (top-k, head, tail) use ``orderBy().limit()``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition. Whole-table numbering never uses a window
without a partition (that would move every row into one task); ``global_row_number`` instead
range-partitions the rows, counts each partition and adds a per-partition offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.session import materialize

OrderSpec = Sequence[str | Column]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order: OrderSpec, name: str = "row_number") -> DataFrame:
    """Add the exact 1-based position of every row in ``order``.

    The rows are range-partitioned and sorted; each partition's rows are counted and the
    running total of earlier partitions becomes that partition's offset. The tagged rows are
    checkpointed first so the counts and the numbering see the same partitions even if an
    executor is lost. Only one row per partition reaches the offset table, so it is broadcast
    with a bound set by the partition count, not by the data. ``order`` should end in a unique
    tiebreak when the numbering of equal rows matters.
    """
    tagged = (
        df.orderBy(*_cols(order))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    offsets = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = offsets.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    )
    return numbered.drop("_part", "_mono", "_first", "_offset")


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank.

    Each partition keeps at most k rows before the merge, and one task ranks k rows. For a k near the
    size of the table, filter :func:`global_row_number` instead.
    """
    first = df.orderBy(*_cols(order)).limit(k)
    return first.withColumn(rank_name, F.row_number().over(Window.orderBy(*_cols(order))))


def head(df: DataFrame, order: OrderSpec, n: int, position: str = "position") -> DataFrame:
    """First ``n`` rows in ``order`` with positions 1..n; ``order`` must end in a unique key."""
    return top_k(df, order, n, position)


def tail(df: DataFrame, order: Sequence[str], n: int, position: str = "position") -> DataFrame:
    """Last ``n`` rows of an ascending ``order``, returned in forward order with positions 1..n."""
    last = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return last.withColumn(position, F.row_number().over(Window.orderBy(*[F.col(c) for c in order])))


def row_at(df: DataFrame, order: OrderSpec, position: int) -> DataFrame:
    """The row at a zero-based ``position`` of ``order`` (no row past the end).

    Each partition keeps its first ``position + 1`` rows. For a position far into a large table, filter
    :func:`global_row_number` instead. ``order`` should end in a unique key.
    """
    return df.orderBy(*_cols(order)).offset(position).limit(1)


def seeded_uniform_key(key: str | Column, seed: int | str) -> Column:
    """Lower-case hex MD5 of the text '<seed>:<key>' - a repeatable random sort key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def seeded_uniform(key: str | Column, seed: int | str) -> Column:
    """Uniform number in [0, 1) from the first 13 hex digits of the seeded MD5 of the key."""
    digits = F.substring(seeded_uniform_key(key, seed), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(float(16**13))


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 42, rank_name: str = "sample_rank") -> DataFrame:
    """Exactly ``n`` distinct keys without replacement (all when fewer), repeatable by seed.

    Keys are deduplicated first, so repeated rows never give a key more chances.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn("_h", seeded_uniform_key(key, seed))
    return top_k(keys, ["_h", key], n, rank_name).select(key, F.col(rank_name).cast("int"))


def shuffle_rows(df: DataFrame, key: str, seed: int = 7, position: str = "shuffle_pos") -> DataFrame:
    """Every distinct key with its 1-based position in a repeatable random order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn("_h", seeded_uniform_key(key, seed))
    return global_row_number(keys, ["_h", key], position).select(key, position)
