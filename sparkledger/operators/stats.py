"""Aggregations and profiling statistics.

Everything here is one or a few ``groupBy().agg()`` passes, which Spark runs as a partial
(map-side) aggregate, a shuffle of one row per group per partition, and a final aggregate, so
a group that holds a third of the rows never lands whole in one task. Exact quantiles are the
exception: they narrow the values down to the few around a wanted position, so no pass sorts or
stores them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.session import materialize


def cents(c: str | Column) -> Column:
    """A money amount as an exact decimal with two places (half-up from the double's digits)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(18,2)")


def sum_cents(c: str | Column) -> Column:
    """Exact sum of money amounts, as decimal(18,2); NULL when no value is present."""
    return F.sum(cents(c)).cast("decimal(18,2)")


def share_where(condition: Column, within: Column | None = None) -> Column:
    """Fraction of rows meeting ``condition`` among those meeting ``within``; NULL when none."""
    within = F.lit(True) if within is None else within
    hits = F.count_if(F.coalesce(within & condition, F.lit(False)))
    base = F.count_if(F.coalesce(within, F.lit(False)))
    return F.try_divide(hits.cast("double"), base.cast("double"))


def rate_by_group(df: DataFrame, keys: Sequence[str], flag: str, count_name: str, rate_name: str) -> DataFrame:
    """Mean of a 0/1 outcome per group; groups with a NULL key are dropped."""
    keyed = df.where(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)) == F.lit(False))
    return keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(F.col(flag).cast("double")).alias(rate_name)
    )


def cross_counts(df: DataFrame, row: str, hue: str, values: dict[str, object]) -> DataFrame:
    """Two-way counts: one row per non-NULL ``row`` value, one zero-filled column per hue value."""
    return (
        df.where(F.col(row).isNotNull())
        .groupBy(row)
        .agg(*[F.count_if(F.col(hue) == F.lit(v)).alias(name) for name, v in values.items()])
    )


def describe(df: DataFrame, cols: Sequence[str], with_position: bool = False) -> DataFrame:
    """Per column: n, mean, sample standard deviation, min and max, all as doubles.

    One aggregate pass computes every statistic of every column; ``inline`` then turns the
    single wide row into one row per column.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            *([F.lit(i + 1).alias("position")] if with_position else []),
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


#: Approximate quantiles are off by at most one in so many values; brackets leave room for three such errors.
ACCURACY = 10_000
ROOM = 3 / ACCURACY

#: Distinct values that one task sorts to find a rank, at most. More are narrowed down first.
SORTED_VALUES = 100_000

#: Groups whose brackets are sent to all executors, at most. More are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: dict[str, float],
    by: Sequence[str] = (),
    extra: Mapping[str, object] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group, NULL values ignored.

    With a group's n values sorted ascending and indexed from 0, quantile q lies at position
    (n - 1) * q between its two neighbours. The values are never sorted as a whole: a first pass brackets
    each wanted position by approximate quantiles, a second one counts the values below the bracket and
    keeps only those inside, a few in ten thousand. Should a position lie outside its bracket, both
    passes are repeated with wider ones.
    Returns the ``by`` columns and one double column per entry of ``probs``, plus any
    ``extra`` aggregates (name -> function of the value column) computed in the first pass.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(F.struct(F.lit(0).alias("_all"), *by).alias("_g"), v.cast("double").alias("_v")).where("_v is not null")
    room = ROOM
    while True:
        ends = [min(max(q + d, 0.0), 1.0) for q in probs.values() for d in (-room, room)]
        aggs = [fn(F.col("_v")).alias(name) for name, fn in (extra or {}).items()]
        groups = vals.groupBy("_g").agg(F.count("*").alias("_n"), F.percentile_approx("_v", ends, ACCURACY).alias("_ends"), *aggs)
        groups = materialize(groups)
        found = materialize(_at_positions(_count_inside(vals, groups, len(probs)), groups, list(probs.values())))
        if found.where("_low is null or _high is null").isEmpty():
            break
        room *= 10
    between = F.col("_low") + (F.col("_position") - F.floor("_position")) * (F.col("_high") - F.col("_low"))
    interpolated = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between)
    columns = [F.max(F.when(F.col("_q") == i, interpolated)).alias(name) for i, name in enumerate(probs)]
    result = found.groupBy("_g").agg(*columns).join(groups.select("_g", *(extra or {})), "_g")
    if not by and found.isEmpty():  # without values there is one row of NULLs, as for any aggregate
        return vals.agg(*(F.max("_v").alias(name) for name in probs), *aggs)
    return result.select(*(F.col(f"_g.{c}") for c in by), *probs, *(extra or {}))


def _count_inside(vals: DataFrame, groups: DataFrame, quantiles: int) -> DataFrame:
    """How often each value inside a bracket occurs, by group and quantile; values below it count as NULL."""
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    brackets = groups.select("_g", "_ends")
    rows = vals.join(F.broadcast(brackets) if few else brackets, "_g")
    v, ends = F.col("_v"), F.col("_ends")
    held = [
        F.when(v <= ends[2 * i + 1], F.struct(F.lit(i).alias("_q"), F.when(v >= ends[2 * i], v).alias("_v"))) for i in range(quantiles)
    ]
    return rows.select("_g", F.inline(F.array_compact(F.array(*held)))).groupBy("_g", "_q", "_v").agg(F.count("*").alias("_times"))


def _at_positions(counted: DataFrame, groups: DataFrame, probs: Sequence[float]) -> DataFrame:
    """The values just below and above each group's position (n - 1) * q, NULL where they aren't among those counted."""
    share = F.element_at(F.array(*map(F.lit, map(float, probs))), F.col("_q") + 1)
    wanted = groups.select("_g", "_n", F.explode(F.sequence(F.lit(0), F.lit(len(probs) - 1))).alias("_q"))
    wanted = wanted.select("_g", "_q", ((F.col("_n") - 1) * share).alias("_position"))
    counted = materialize(counted)
    while not counted.groupBy("_g", "_q").count().where(F.col("count") > SORTED_VALUES).isEmpty():
        counted = materialize(_narrow(counted, wanted))
    upto = F.sum("_times").over(Window.partitionBy("_g", "_q").orderBy("_v"))
    ranked = wanted.join(counted.withColumn("_upto", upto), ["_g", "_q"], "left")
    return ranked.groupBy("_g", "_q", "_position").agg(*(F.max(F.when(_covers(k), F.col("_v"))).alias(name) for name, k in _NEIGHBOURS.items()))


_NEIGHBOURS = {"_low": F.floor, "_high": F.ceil}


def _covers(k) -> Column:
    """Whether the values counted in a row, of ``_upto`` so far, include the lower or upper neighbour of the position."""
    at = k(F.col("_position"))
    return (at < F.col("_upto")) & (at >= F.col("_upto") - F.col("_times"))


def _narrow(counted: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep only the values in the bins that hold a wanted position; those below count as NULL from now on."""
    keys = ["_g", "_q"]
    cuts = counted.groupBy(*keys).agg(F.percentile_approx("_v", [i / 100 for i in range(1, 100)], ACCURACY).alias("_cuts"))
    binned = counted.join(cuts, keys).withColumn("_bin", F.when(F.col("_v").isNotNull(), F.size(F.filter("_cuts", lambda c: c < F.col("_v")))))
    bins = binned.groupBy(*keys, "_bin").agg(F.sum("_times").alias("_times"))
    bins = bins.withColumn("_upto", F.sum("_times").over(Window.partitionBy(*keys).orderBy("_bin"))).join(wanted, keys)
    first = F.min(F.when(_covers(F.floor), F.col("_bin"))).alias("_first")
    last = F.max(F.when(_covers(F.ceil), F.col("_bin"))).alias("_last")
    kept = binned.join(bins.groupBy(*keys).agg(first, last), keys).where("_bin is null or _bin <= _last")
    return kept.groupBy(*keys, F.when(F.col("_bin") >= F.col("_first"), F.col("_v")).alias("_v")).agg(F.sum("_times").alias("_times"))


def describe_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample deviation, min, interpolated quartiles and max."""
    base = describe(df, cols)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])))
    q = exact_quantiles(long, "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["column_name"])
    return base.join(q, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, short type name, non-NULL count, row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over the observed range; the last bin is closed; empty bins are kept.

    The range comes from a one-row aggregate used as a scalar subquery. Each value's bin is
    computed arithmetically and then corrected against the bin's own edges, so a value that
    sits exactly on an edge lands where ``lower <= v < upper`` says.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / F.lit(bins)

    def lower(b: Column) -> Column:
        return lo + (b - 1) * w

    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when((guess > 1) & (F.col("v") < lower(guess)), guess - 1)
        .when((guess < bins) & (F.col("v") >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = vals.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = rng.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi"
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins)).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count per group."""
    vals = df.select(*by, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    for k in by:
        vals = vals.where(F.col(k).isNotNull())
    q = exact_quantiles(vals, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    few = q.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    v, low, high = F.col("v"), F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    return vals.join(F.broadcast(q) if few else q, list(by)).groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(v >= low, v)).alias("lower_whisker"), F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.count_if((v < low) | (v > high)).alias("outliers"),
    )


def lenient_average(df: DataFrame, by: Sequence[str], text_col: str) -> DataFrame:
    """Mean of numbers held as text, with unparsable rows kept in the divisor.

    Returns ``lenient_mean`` (sum of parsed values over all rows, 0 when none parses),
    ``valid_mean`` (mean of parsed values) and ``skipped`` (rows that did not parse).
    """
    from sparkledger.functions.text import strip_whitespace

    stripped = strip_whitespace(F.col(text_col))
    parsed = F.when(stripped.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), stripped.cast("double"))
    return df.withColumn("_p", parsed).groupBy(*by).agg(
        (F.coalesce(F.sum("_p"), F.lit(0.0)) / F.count(F.lit(1))).alias("lenient_mean"),
        F.avg("_p").alias("valid_mean"),
        F.count_if(F.col("_p").isNull()).alias("skipped"),
    )


def global_aggregate(df: DataFrame, col: str) -> DataFrame:
    """Whole-table count, mean, min, max and exact (cents) sum of one column."""
    v = F.col(col)
    return df.agg(
        F.count(v).alias("n_values"), F.avg(v).alias("mean_value"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"), sum_cents(v).alias("total_value"),
    )


def group_aggregate(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows, exact sum, max and mean of one column per group; NULL keys form their own group."""
    v = F.col(col)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), sum_cents(v).alias("total_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def count_distinct_by(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Exact distinct counts per group: output name -> counted column."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(name) for name, c in cols.items()])


def filtered_sum(df: DataFrame, keys: Sequence[str], col: str, condition: Column, name: str) -> DataFrame:
    """Exact sum of rows meeting a condition per group; groups without a match keep NULL."""
    return df.groupBy(*keys).agg(F.sum(F.when(condition, cents(col))).cast("decimal(18,2)").alias(name))


def row_of_max(value: str | Column, label: str | Column) -> Column:
    """Aggregate: the label at which a value peaks over non-NULL values; the latest label wins ties."""
    v = F.col(value) if isinstance(value, str) else value
    lab = F.col(label) if isinstance(label, str) else label
    return F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), lab.alias("label"))))["label"]


def numeric_summary(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group: mean, exact median, population deviation, min and max of non-NULL values.

    All statistics come from one evaluation of the input: the moments are computed in the
    same grouped pass that numbers the sorted values for the median.
    """
    out = exact_quantiles(
        df, col, {"median_value": 0.5}, by=keys,
        extra={"mean_value": F.avg, "std_pop": F.stddev_pop, "min_value": F.min, "max_value": F.max},
    )
    return out.select(*keys, "mean_value", "median_value", "std_pop", "min_value", "max_value")
