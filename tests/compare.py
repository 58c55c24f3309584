"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "card_customer_feed", "card_branch_feed", "card_txn_feed", "card_txn_corrections", "loan_feed", "price_daily", "shop_order_lines",
    "passenger_manifest", "api_pages", "catalog_docs", "call_list", "documents", "pages", "conversations",
    "embeddings", "lineitem", "events",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return "" if v is None else v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def same_rows(got: Counter, want: Counter) -> bool:
    """Multiset equality, with floats equal within a relative 1e-9 (summation order differs)."""
    if got == want:
        return True
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, folder: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset, else a description."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} sql {cols}"
    got = normalize(spark_df.collect())
    want = normalize(expected)
    if same_rows(got, want):
        return None
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}"
