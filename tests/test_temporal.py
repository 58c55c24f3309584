"""Joins by time against comparing all rows, on made-up rows with ties and NULLs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkledger.operators.temporal import as_of_join, overlap_join


def test_as_of_join_equals_trying_all_versions(spark):
    rng = random.Random(1)
    versions = {}
    for key in range(8):
        times = sorted(rng.choices([None, *range(0, 900, 7)], k=rng.randint(1, 12)), key=lambda t: (t is not None, t or 0))
        versions[key] = list(enumerate(times, start=1))
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 5, 7, 99, None]), rng.choice([None, *range(100, 800)])) for i in range(2000)]
    right = spark.createDataFrame([(k, v, t) for k, each in versions.items() for v, t in each], "k int, version int, since long")
    left = spark.createDataFrame(rows, "id int, k int, at long")
    want = {}
    for i, k, at in rows:
        valid = [v for v, t in versions.get(k, []) if at is not None and (t is None or t <= at)]
        want[i] = max(valid, default=None)
    got = as_of_join(left, right, ["k"], "at", "since", "version").collect()
    assert len(got) == len(rows) and {r["id"]: r["version"] for r in got} == want


def test_as_of_join_spreads_a_hot_key(spark):
    left = spark.range(6400).selectExpr("id", "1 as k", "id as at")
    right = spark.createDataFrame([(1, 1, 0)], "k int, version int, since long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = as_of_join(left, right, ["k"], "at", "since", "version").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 6400 / 2


def test_nothing_to_join(spark):
    left = spark.createDataFrame([], "k int, at long")
    right = spark.createDataFrame([(1, 1, None)], "k int, version int, since long")
    assert as_of_join(left, right, ["k"], "at", "since", "version").collect() == []
    assert [r["version"] for r in as_of_join(spark.createDataFrame([(1, None)], left.schema), right, ["k"], "at", "since", "version").collect()] == [None]


def test_overlap_join_reports_each_pair_once(spark):
    rng = random.Random(2)
    spans = [(i, s := rng.randint(-300, 300), s + rng.choice([0, 0, 3, 40, 500, -1])) for i in range(150)]
    df = spark.createDataFrame(spans, "id int, start int, end int")
    pairs = overlap_join(df, df, "start", "end", width=10, condition=F.col("a.id") < F.col("b.id"))
    got = sorted((r["a"]["id"], r["b"]["id"]) for r in pairs.collect())
    whole = [s for s in spans if s[1] <= s[2]]
    assert got == sorted((a[0], b[0]) for a in whole for b in whole if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2])
    assert "Cartesian" not in pairs._jdf.queryExecution().toString() and "NestedLoop" not in pairs._jdf.queryExecution().toString()
