"""Joins by time: the version valid at a moment, and intervals that overlap.

Both cut time into slices and join on the slice, so a range condition becomes an equality that Spark
can shuffle, and a key or period with very many rows is spread over the slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices into which an as-of join cuts the time that its left side covers.
SLICES = 64


def slice_of(at: Column, first: int, width: int) -> Column:
    return F.floor((at - first) / width).cast("int")


def as_of_join(left: DataFrame, right: DataFrame, key: Sequence[str], at: str, since: str, order: str) -> DataFrame:
    """Add to each left row the newest right row of its key that was valid at the time ``at``.

    A right row is valid from ``since`` (NULL: always) until the next one in ``order`` is. Both times are
    whole numbers, such as days. Left rows without a match stay, with NULLs. ``order`` must rise with
    ``since``. The right side's other columns must have names of their own.
    """
    key = list(key)
    first, last = left.agg(F.min(at), F.max(at)).first()
    if first is None:
        first = last = 0
    width = (last - first) // SLICES + 1
    start = F.greatest(F.coalesce(F.col(since), F.lit(first)), F.lit(first))
    following = F.lead(start, 1, last + 1).over(Window.partitionBy(*key).orderBy(order))
    spans = right.withColumns({"_from": start, "_until": F.least(following, F.lit(last + 1))}).where("_from < _until")
    slices = F.sequence(slice_of(F.col("_from"), first, width), slice_of(F.col("_until") - 1, first, width))
    spans = spans.withColumn("_slice", F.explode(slices)).withColumnsRenamed({k: f"_k_{k}" for k in key})
    rows = left.withColumn("_at_slice", slice_of(F.col(at), first, width))
    matches = (F.col("_at_slice") == F.col("_slice")) & (F.col(at) >= F.col("_from")) & (F.col(at) < F.col("_until"))
    for k in key:
        matches &= F.col(k) == F.col(f"_k_{k}")
    return rows.join(spans, matches, "left").drop("_at_slice", "_slice", "_from", "_until", *(f"_k_{k}" for k in key))


def overlap_join(a: DataFrame, b: DataFrame, start: str, end: str, width: int, condition: Column | None = None) -> DataFrame:
    """Pairs of rows whose intervals have a moment in common, as structs ``a`` and ``b``.

    ``start`` and ``end`` are whole numbers, such as days, and both belong to the interval. Rows meet in the
    slices of ``width`` that both reach into; the slice of the later start reports the pair, so it
    comes once. ``condition`` on ``a`` and ``b`` is part of the join. Choose a width near the usual length.
    """

    def sliced(df: DataFrame, name: str) -> DataFrame:
        reached = F.sequence(slice_of(F.col(start), 0, width), slice_of(F.col(end), 0, width))
        return df.where(F.col(start) <= F.col(end)).select(F.struct(*df.columns).alias(name), F.explode(reached).alias("_slice"))

    later = F.greatest(F.col(f"a.{start}"), F.col(f"b.{start}"))
    meet = (F.col("_slice") == slice_of(later, 0, width)) & (later <= F.least(F.col(f"a.{end}"), F.col(f"b.{end}")))
    pairs = sliced(a, "a").join(sliced(b, "b"), "_slice").where(meet)
    return (pairs if condition is None else pairs.where(condition)).select("a", "b")
