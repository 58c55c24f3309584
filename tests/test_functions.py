"""Column expressions on small hand-made rows, compared with plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkledger.functions import nested, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def collect(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_title_case_splits_on_spaces_only(spark):
    df = one_col(spark, ["mary-ann o'brien", "  élise\tDURAND ", "", None])
    assert collect(df, text.title_case("v")) == ["Mary-ann O'brien", "  Élise\tdurand ", "", None]


def test_format_phone_takes_what_exists(spark):
    df = one_col(spark, ["1234567", "12", "1234567890", None])
    assert collect(df, text.format_phone("v")) == ["(XXX)123-4567", "(XXX)12-", "(XXX)123-4567", None]


def test_strip_helpers(spark):
    df = one_col(spark, ["..//Smith__", "./x_", " \t pad\u00a0 ", None])
    lead = text.strip_leading(text.strip_leading("v", "."), "/")
    assert collect(df, text.strip_trailing(lead, "_")) == ["Smith", "x", " \t pad\u00a0 ", None]
    assert collect(df, text.strip_whitespace("v"))[2] == "pad"
    assert collect(one_col(spark, ["(123) 456-7890", "N/a"]), text.keep_alphanumeric("v")) == ["1234567890", "Na"]


def test_slices_match_python(spark):
    names = ["", "a", "ab", "abc", "banana", "ñandú", "a\U0001F600b"]
    df = one_col(spark, names)
    assert collect(df, text.char_at("v", 1)) == [n[:1] for n in names]
    assert collect(df, text.last_chars("v", 3)) == [n[-3:] for n in names]
    assert collect(df, text.every_other_char("v")) == [n[::2] for n in names]
    assert collect(df, F.reverse("v")) == [n[::-1] for n in names]
    assert collect(df, text.replace_first("v", "a", "A")) == [n.replace("a", "A", 1) for n in names]


def test_regex_group_is_null_without_match(spark):
    pattern = r"^([a-z]+)://([^/]+)"
    df = one_col(spark, ["http://x.org/a", "nope", None])
    assert collect(df, text.regex_group("v", pattern, 2)) == ["x.org", None, None]


def test_words_and_identifiers(spark):
    samples = ["  hello, world again ", "", "   ", "_id9 rest", "9lives", "a\x1cb"]
    df = one_col(spark, samples)
    assert collect(df, text.split_words("v")) == [s.split() for s in samples]
    assert collect(df, text.starts_with_identifier("v")) == [False, False, False, True, False, True]
    assert collect(df, text.count_occurrences("v", "l")) == [s.count("l") for s in samples]


def test_list_edits_match_python(spark):
    lists = [[], ["a"], ["a", "b", "a", "c"], ["x", "y", "z", "y"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>")

    def py_insert(xs, i, v):
        ys = list(xs)
        ys.insert(i, v)
        return ys

    def py_delete(xs, i):
        ys = list(xs)
        if -len(ys) <= i < len(ys):
            del ys[i]
        return ys

    def py_remove(xs, v):
        ys = list(xs)
        if v in ys:
            ys.remove(v)
        return ys

    for i in (0, 2, 10, -1, -10):
        assert collect(df, nested.insert_at(F.col("v"), i, "N")) == [py_insert(x, i, "N") for x in lists]
        assert collect(df, nested.delete_at(F.col("v"), i)) == [py_delete(x, i) for x in lists]
    for start, stop in ((0, 2), (1, 10), (-3, -1), (-10, 2), (3, 1)):
        assert collect(df, nested.slice_list(F.col("v"), start, stop)) == [x[start:stop] for x in lists]
    assert collect(df, nested.remove_first(F.col("v"), F.lit("a"))) == [py_remove(x, "a") for x in lists]
    assert collect(df, nested.stable_sort_by(F.col("v"), F.length)) == [sorted(x, key=len) for x in lists]
    assert collect(df, nested.set_at(F.col("v"), 1, "S")) == [[("S" if j == 1 else e) for j, e in enumerate(x)] for x in lists]


def test_map_entries_by_value(spark):
    df = spark.createDataFrame([(0, {"b": 2, "a": 2, "c": 5})], "i int, v map<string,bigint>")
    assert collect(df, nested.map_entries_by_value(F.col("v"))) == [["c", "a", "b"]]


def test_report_formats(spark):
    df = spark.createDataFrame([(0, 2.675, 0.1234, 2018, 3, 7), (1, -5.0, 1.0, 2018, 12, 31), (2, None, 0.0, 999, 2, 31)],
                               "i int, v double, p double, y int, m int, d int")
    assert collect(df, text.format_money("v")) == ["2.68", "-5.00", "n/a"]
    assert collect(df, text.format_percent("p")) == ["12.34%", "100.00%", "0.00%"]
    assert collect(df, text.format_us_date("y", "m", "d")) == ["03/07/2018", "12/31/2018", "02/31/0999"]


def test_xpath_helpers(spark):
    xml = '<a><b k="x">one &amp; two</b><b k="y">three</b><c><b k="x">four</b></c></a>'
    df = spark.createDataFrame([(0, xml)], "i int, v string")
    assert collect(df, nested.xpath_texts(F.col("v"), "/a/b[@k='x']/text()")) == [["one & two"]]
    assert collect(df, nested.xpath_count(F.col("v"), "//b[@k='x']")) == [2]
