"""Projections, filters, lookups, joins and set operations.

Filters are written on bare columns so Catalyst pushes them into the Parquet scan; lookups by
a list of keys are semi-joins rather than per-key queries; joins leave the strategy to Spark,
which broadcasts a side only when its measured size is under the broadcast threshold and
otherwise sort-merges, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = str | Column


def filter_in(df: DataFrame, col: str, values: Sequence[object], negate: bool = False) -> DataFrame:
    """Keep rows whose value is listed; negated, keep the others, NULL rows included."""
    member = F.col(col).isin(list(values))
    return df.where(~F.coalesce(member, F.lit(False)) if negate else member)


def lookup_by_key(df: DataFrame, key: str, values: Sequence[object], collation: str | None = None) -> DataFrame:
    """Rows with one of the given keys (pushed to the scan as an IN filter).

    Text keys compare exactly unless a collation such as ``UNICODE_CI_AI`` (case- and
    accent-insensitive) is given.
    """
    if collation is None:
        return df.where(F.col(key).isin(list(values)))
    wanted = [F.collate(F.lit(v), collation) for v in values]
    return df.where(F.collate(F.col(key), collation).isin(*wanted))


def filter_date_parts(df: DataFrame, y: str, m: str, d: str, start: tuple[int, int, int], end: tuple[int, int, int]) -> DataFrame:
    """Rows whose (year, month, day) lies between two triples inclusive; impossible days such
    as 31 April are valid bounds. A plain year range is added so files can be skipped."""
    key = F.col(y) * 10000 + F.col(m) * 100 + F.col(d)
    lo = start[0] * 10000 + start[1] * 100 + start[2]
    hi = end[0] * 10000 + end[1] * 100 + end[2]
    return df.where(F.col(y).between(start[0], end[0]) & key.between(lo, hi))


def match_exists(
    probes: DataFrame, table: DataFrame, cols: Sequence[str], flag: str = "matched", collation: str | None = None
) -> DataFrame:
    """Every probe row flagged by whether some table row matches it on all columns.

    The table side is reduced to its distinct key combinations first, so the join cannot
    multiply probe rows. With a ``collation`` text columns compare under it (for example
    ``UNICODE_CI_AI``); by default they compare exactly.
    """
    def keyed(df: DataFrame, prefix: str) -> list:
        out = []
        for c in cols:
            col = df[c]
            if collation is not None and dict(df.dtypes)[c] == "string":
                col = F.collate(col, collation)
            out.append(col.alias(f"{prefix}{c}"))
        return out

    keys = table.select(*keyed(table, "_k_")).distinct().withColumn("_hit", F.lit(True))
    probe_keys = probes.select("*", *keyed(probes, "_p_"))
    cond = [probe_keys[f"_p_{c}"] == keys[f"_k_{c}"] for c in cols]
    joined = probe_keys.join(keys, cond, "left")
    return joined.select(*[probes[c] for c in probes.columns], F.coalesce("_hit", F.lit(False)).alias(flag))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct values, NULL first."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())
