"""Reshaping for charts: wide measures to long series, and stacked-layer edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "series", value: str = "value") -> DataFrame:
    """Wide measure columns as (ids..., series, value) rows; NULL values keep their row."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), name, value)


def stack_series(df: DataFrame, x: str, layer: str, value: str) -> DataFrame:
    """Lower and upper edge of each layer of a stacked bar at every x, layers ascending (NULL last).

    The window is partitioned by x, so only one x's already-aggregated layers share a task.
    """
    w = Window.partitionBy(x).orderBy(F.col(layer).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upper = F.sum(value).over(w)
    return df.withColumn("upper_edge", upper).withColumn("lower_edge", F.col("upper_edge") - F.col(value))
