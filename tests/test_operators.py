"""Ordering, statistics and maintenance operators on small hand-made rows."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkledger.operators import maintain, ordering, relational, stats
from sparkledger.schemas import TableSpec, TRANSACTION


def interpolated(values, q):
    s = sorted(values)
    pos = (len(s) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (pos - lo) * (s[hi] - s[lo])


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_row_number_is_exact_for_any_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, k int").repartition(partitions)
    got = {r["id"]: r["rn"] for r in ordering.global_row_number(df, ["k", "id"], "rn").collect()}
    want = {rid: pos for pos, (rid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert got == want


@pytest.mark.parametrize(("accuracy", "room", "sorted_values"), [(10_000, 3e-4, 100_000), (20, 0.15, 10), (20, 0.001, 7)])
def test_exact_quantiles_equal_sorting(spark, monkeypatch, accuracy, room, sorted_values):
    """Coarse brackets, too narrow ones and repeated narrowing give what sorting gives, ties and NULL keys included."""
    monkeypatch.setattr(stats, "ACCURACY", accuracy)
    monkeypatch.setattr(stats, "ROOM", room)
    monkeypatch.setattr(stats, "SORTED_VALUES", sorted_values)
    rng = random.Random(5)
    draw = {"ties": lambda: rng.choice([1.5, 2.5, 2.5, 7.0]), "wide": lambda: 10 ** rng.uniform(-5, 300), None: lambda: rng.gauss(0, 1), "one": lambda: 4.0}
    sizes = {"ties": 700, "wide": 1500, None: 900, "one": 1}
    rows = [(g, draw[g]()) for g, n in sizes.items() for _ in range(n)] + [("ties", None), ("nothing", None)]
    rng.shuffle(rows)
    probs = {"least": 0.0, "low": 0.013, "mid": 0.5, "high": 0.77, "most": 1.0}
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in stats.exact_quantiles(df, "v", probs, by=["g"], extra={"n": F.count}).collect()}
    assert got.keys() == sizes.keys()
    for g, r in got.items():
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert r["n"] == len(values)
        assert [r[name] for name in probs] == pytest.approx(list(np.quantile(values, list(probs.values()))), rel=1e-12)


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert [tuple(r) for r in stats.exact_quantiles(df, "v", {"q": 0.5}, extra={"n": F.count}).collect()] == [(None, 0)]


def test_exact_quantiles_with_a_hot_value(spark):
    rng = random.Random(7)
    rows = [("a", 5.0)] * 400 + [("a", rng.uniform(0, 10)) for _ in range(100)] + [("b", float(v)) for v in (1, 2, 3, 4)]
    rows += [("c", 9.5), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in stats.exact_quantiles(df, "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g and v is not None]
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert got[g][name] == pytest.approx(interpolated(vals, q))
    assert got["b"]["q25"] == pytest.approx(1.75)


def test_numeric_summary_median_and_population_deviation(spark):
    vals = [2, 4, 4, 4, 5, 5, 7, 9]
    df = spark.createDataFrame([("t", float(v)) for v in vals] + [("t", None)], "k string, v double")
    r = stats.numeric_summary(df, ["k"], "v").first()
    assert (r["mean_value"], r["median_value"], r["std_pop"]) == (5.0, 4.5, 2.0)


def test_histogram_edges_and_constant_columns(spark):
    ages = [0.0, 10.0, 5.0, 10.0, None, 2.5]
    h = {r["bin"]: r for r in stats.histogram(spark.createDataFrame([(a,) for a in ages], "age double"), "age", 10).collect()}
    assert len(h) == 10 and sum(r["n"] for r in h.values()) == 5
    assert h[10]["n"] == 2 and h[6]["n"] == 1 and h[1]["n"] == 1 and h[3]["n"] == 1
    const = stats.histogram(spark.createDataFrame([(3.0,), (3.0,)], "age double"), "age", 10).orderBy("bin").collect()
    assert const[0]["lower"] == pytest.approx(2.5) and const[-1]["upper"] == pytest.approx(3.5)
    assert sum(r["n"] for r in const) == 2
    empty = stats.histogram(spark.createDataFrame([(None,)], "age double"), "age", 10)
    assert empty.count() == 0


def test_describe_has_null_deviation_for_one_value(spark):
    r = stats.describe(spark.createDataFrame([(1.0,)], "x double"), ["x"]).first()
    assert r["n"] == 1 and r["std"] is None


def test_box_stats_match_python(spark):
    rng = random.Random(3)
    fares = [round(rng.expovariate(0.05), 2) for _ in range(200)] + [500.0, 0.0]
    df = spark.createDataFrame([(1, f) for f in fares] + [(None, 3.0)], "pclass int, fare double")
    r = stats.box_stats(df, "fare", ["pclass"]).first()
    q1, q3 = interpolated(fares, 0.25), interpolated(fares, 0.75)
    lo_w = min(f for f in fares if f >= q1 - 1.5 * (q3 - q1))
    hi_w = max(f for f in fares if f <= q3 + 1.5 * (q3 - q1))
    assert (r["q1"], r["q3"]) == (pytest.approx(q1), pytest.approx(q3))
    assert (r["lower_whisker"], r["upper_whisker"]) == (lo_w, hi_w)
    assert r["outliers"] == sum(1 for f in fares if f < lo_w or f > hi_w)


def test_top_tail_and_position(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, k int")
    top = ordering.top_k(df, [F.col("k").desc(), F.col("id").asc()], 3, "rank").orderBy("rank").collect()
    assert [r["id"] for r in top] == [6, 13, 20]
    last = ordering.tail(df, ["k", "id"], 2).orderBy("position").collect()
    assert [(r["id"], r["position"]) for r in last] == [(90, 1), (97, 2)]
    assert ordering.row_at(df, ["id"], 42).first()["id"] == 42
    assert ordering.row_at(df, ["id"], 100).count() == 0


def test_seeded_sample_and_shuffle_are_stable(spark):
    df = spark.createDataFrame([(i % 50,) for i in range(200)], "ssn long")
    a = ordering.sample_rows(df.repartition(4), "ssn", 10, 42).orderBy("sample_rank").collect()
    b = ordering.sample_rows(df.repartition(1), "ssn", 10, 42).orderBy("sample_rank").collect()
    assert a == b and len({r["ssn"] for r in a}) == 10
    shuffled = ordering.shuffle_rows(df, "ssn", 7).collect()
    assert sorted(r["shuffle_pos"] for r in shuffled) == list(range(1, 51))


def test_lenient_average_counts_unparsable_rows(spark):
    df = spark.createDataFrame([("p", "10"), ("p", " 20 "), ("p", "two"), ("q", "x")], "product string, price string")
    got = {r["product"]: r for r in stats.lenient_average(df, ["product"], "price").collect()}
    assert (got["p"]["lenient_mean"], got["p"]["valid_mean"], got["p"]["skipped"]) == (10.0, 15.0, 1)
    assert (got["q"]["lenient_mean"], got["q"]["valid_mean"], got["q"]["skipped"]) == (0.0, None, 1)


def test_filter_in_negated_keeps_nulls(spark):
    df = spark.createDataFrame([("Test",), ("Gas",), (None,), ("test",)], "t string")
    assert sorted(r["t"] or "" for r in relational.filter_in(df, "t", ["Test"], negate=True).collect()) == ["", "Gas", "test"]


SPEC = TableSpec("t", TRANSACTION.schema, ("transaction_id",), {"credit_card_no": 20})


def test_upsert_keeps_newer_rows_and_is_idempotent(spark, scratch):
    target = spark.createDataFrame([("a", 1, 5), ("b", 2, 1)], "k string, v int, seq int")
    rows = spark.createDataFrame([("a", 9, 3), ("b", None, 4), ("c", 3, 1), ("c", 4, 2)], "k string, v int, seq int")
    spec, path = TableSpec("versions", target.schema, ("k",), newest=("seq",)), f"{scratch}/versions"
    maintain.write_table(target, path, spec, "append")
    for _ in range(2):
        maintain.append_newer(spark, path, spec, rows)
        assert {tuple(r) for r in maintain.read_table(spark, path, spec).collect()} == {("a", 1, 5), ("b", None, 4), ("c", 4, 2)}


def test_insert_ignore_keeps_existing_and_earliest(spark):
    target = spark.createDataFrame([("a", 1, 5)], "k string, v int, seq int")
    rows = spark.createDataFrame([("a", 9, 1), ("c", 3, 7), ("c", 4, 2)], "k string, v int, seq int")
    assert {tuple(r) for r in maintain.insert_ignore(target, rows, ["k"], "seq").collect()} == {("c", 4, 2)}


def test_patch_rows_strips_and_keeps_blank(spark):
    target = spark.createDataFrame([(1, "Main St", "Old"), (2, "Elm", "Town")], "ssn long, street string, city string")
    patches = spark.createDataFrame([(1, "   ", " New "), (3, "X", "Y")], "ssn long, street string, city string")
    got = {r["ssn"]: (r["street"], r["city"]) for r in maintain.patch_rows(target, patches, ["ssn"], ["street", "city"]).collect()}
    assert got == {1: ("Main St", "New"), 2: ("Elm", "Town")}


def test_update_by_key_flags(spark):
    target = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "code long, phone string")
    updates = spark.createDataFrame([(1, "a"), (2, None), (3, "z"), (9, "q")], "code long, phone string")
    got = {r["code"]: (r["phone"], r["matched"], r["changed"]) for r in maintain.update_by_key(target, updates, ["code"], ["phone"]).collect()}
    assert got == {1: ("a", True, False), 2: (None, True, False), 3: ("z", True, True)}


def test_check_constraints_and_required_keys(spark):
    spec = TableSpec("c", None, ("ssn",), {"name": 3})
    df = spark.createDataFrame([(1, "abcd"), (1, "ab"), (2, None), (None, "x")], "ssn long, name string")
    got = sorted((r["ssn"] or 0, r["key_count"], r["over_length"], r["ok"]) for r in maintain.check_constraints(df, spec).collect())
    assert got == [(0, 1, [], False), (1, 2, [], False), (1, 2, ["name"], False), (2, 1, [], True)]
    bodies = spark.createDataFrame([('{"a": null, "b": 1}',), ('{"b": 1',), ('[1]',)], "body string")
    is_obj, missing = maintain.require_keys(F.col("body"), ["a", "b", "c"])
    assert [tuple(r) for r in bodies.select(is_obj, missing).collect()] == [
        (True, ["c"]), (False, ["a", "b", "c"]), (False, ["a", "b", "c"]),
    ]


def test_append_batch_rejects_repeated_or_existing_keys(spark, scratch):
    path = f"{scratch}/t"
    maintain.create_table(spark, path, SPEC)
    row = (1, "9", 2, 3, 1, 1, 2018, "Gas", 1.0, "20180101")
    batch = spark.createDataFrame([row, (2,) + row[1:]], TRANSACTION.schema)
    assert maintain.append_batch(path, batch, SPEC)
    assert not maintain.append_batch(path, batch, SPEC)
    repeated = spark.createDataFrame([(5,) + row[1:], (5,) + row[1:]], TRANSACTION.schema)
    assert not maintain.append_batch(path, repeated, SPEC)
    assert maintain.read_table(spark, path, SPEC).count() == 2


def test_statistics_helpers_agree_with_python(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = stats.describe(df, ["v"]).first()
    assert r["mean"] == pytest.approx(statistics.mean(vals)) and r["std"] == pytest.approx(statistics.stdev(vals))


def test_limits_and_numbering_agree(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, k int").repartition(3)
    order = [F.col("k").desc(), F.col("id").asc()]
    first = [tuple(r) for r in ordering.top_k(df, order, 5, "rank").orderBy("rank").collect()]
    assert [tuple(r) for r in ordering.global_row_number(df, order, "rank").where("rank <= 5").orderBy("rank").select("id", "k", "rank").collect()] == first
    assert ordering.row_at(df, ["id"], 42).first()["id"] == 42 and ordering.row_at(df, ["id"], 100).count() == 0
    last = ordering.tail(df, ["k", "id"], 2).orderBy("position").collect()
    assert [(r["id"], r["position"]) for r in last] == [(90, 1), (97, 2)]


def test_collation_is_opt_in(spark):
    users = spark.createDataFrame([("Zoë@Mail.com", "pw")], "email string, password string")
    probes = spark.createDataFrame([("zoe@mail.com", "pw"), ("Zoë@Mail.com", "pw"), ("zoë@mail.com", "PW")], "email string, password string")
    exact = [r["matched"] for r in relational.match_exists(probes, users, ["email", "password"]).orderBy("email").collect()]
    loose = relational.match_exists(probes, users, ["email"], collation="UNICODE_CI_AI").collect()
    assert sorted(exact) == [False, False, True]
    assert all(r["matched"] for r in loose)
    assert relational.lookup_by_key(users, "email", ["zoe@mail.com"]).count() == 0
    assert relational.lookup_by_key(users, "email", ["zoe@mail.com"], collation="UNICODE_CI_AI").count() == 1


def test_several_patches_for_one_key_leave_one_row(spark):
    target = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "k int, x string, y string")
    patches = spark.createDataFrame([(1, 2, "new", " "), (1, 1, "old", "kept"), (1, 3, None, ""), (9, 1, "z", "z")], "k int, seq int, x string, y string")
    got = maintain.patch_rows(target, patches, ["k"], ["x", "y"], seq="seq")
    assert sorted(map(tuple, got.collect())) == [(1, "new", "kept"), (2, "c", "d")]


def test_several_updates_for_one_key_leave_one_row(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, x string")
    updates = spark.createDataFrame([(1, 2, None), (1, 1, "z"), (9, 1, "z")], "k int, seq int, x string")
    got = maintain.update_by_key(target, updates, ["k"], ["x"], seq="seq")
    assert sorted(map(tuple, got.collect())) == [(1, None, True, True), (2, "b", False, False)]
    assert maintain.update_by_key(target, updates, ["k"], ["x"]).where("k = 1").first()["x"] == "z"
