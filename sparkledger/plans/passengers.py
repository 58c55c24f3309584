"""Passenger manifest: filters, defaults, profiles, survival rates, histograms, box plots and a
JSON Lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators import stats
from sparkledger.schemas import PASSENGERS
from sparkledger.session import read_table, scratch_path
from sparkledger.sources import files

PASSENGER_TABLE = "passenger_manifest"
NUMERIC_COLUMNS = ["age", "fare", "sibsp", "parch"]


def read_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PASSENGER_TABLE, PASSENGERS)


def third_class_queenstown(p: DataFrame) -> DataFrame:
    return p.where((F.col("pclass") == 3) & (F.col("embarked") == "Q")).select("passenger_id", "name", "pclass", "embarked")


def complete_rows(p: DataFrame) -> DataFrame:
    """Passengers whose age and port are both known (an empty string counts as known)."""
    return p.na.drop(subset=["age", "embarked"]).select("passenger_id", "age", "embarked")


def fill_defaults(p: DataFrame, text_default: str = "NA") -> DataFrame:
    """Missing text becomes ``text_default``; missing numbers stay NULL."""
    strings = [f.name for f in p.schema.fields if f.dataType.simpleString() == "string"]
    return p.na.fill(text_default, subset=strings).select("passenger_id", "name", "sex", "age", "ticket", "cabin", "embarked")


def nonempty_cabins(p: DataFrame) -> DataFrame:
    return p.where(F.col("cabin").isNotNull() & (F.col("cabin") != "")).select("passenger_id", "cabin")


def survival_rate_by_group(p: DataFrame) -> DataFrame:
    return stats.rate_by_group(p, ["sex", "pclass"], "survived", "passengers", "survival_rate")


def class_survival_crosstab(p: DataFrame) -> DataFrame:
    return stats.cross_counts(p, "pclass", "survived", {"died": 0, "survived": 1})


def survival_shares(p: DataFrame) -> DataFrame:
    """Share of survivors overall, and among female first-class passengers (NULL when none)."""
    survived = F.col("survived") == 1
    return p.agg(
        stats.share_where(survived).alias("share_all"),
        stats.share_where(survived, (F.col("sex") == "female") & (F.col("pclass") == 1)).alias("share_female_first"),
    )


def age_histogram(p: DataFrame, bins: int = 10) -> DataFrame:
    return stats.histogram(p, "age", bins)


def fare_box_stats(p: DataFrame) -> DataFrame:
    return stats.box_stats(p, "fare", ["pclass"]).select(
        "pclass", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def column_profile(p: DataFrame) -> DataFrame:
    return stats.profile_columns(p)


def describe_quartiles(p: DataFrame) -> DataFrame:
    return stats.describe_quartiles(p, NUMERIC_COLUMNS)


def export_json_round_trip(p: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with every column present (NULL as null) and read back with the schema."""
    files.write_json_lines(p, path, keep_nulls=True)
    return files.read_json_lines(p.sparkSession, path, PASSENGERS)


def run_third_class_queenstown(spark: SparkSession, folder: str) -> DataFrame:
    return third_class_queenstown(read_passengers(spark, folder))


def run_complete_passenger_rows(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(read_passengers(spark, folder))


def run_fill_passenger_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return fill_defaults(read_passengers(spark, folder))


def run_nonempty_cabins(spark: SparkSession, folder: str) -> DataFrame:
    return nonempty_cabins(read_passengers(spark, folder))


def run_survival_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return survival_rate_by_group(read_passengers(spark, folder))


def run_class_survival_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return class_survival_crosstab(read_passengers(spark, folder))


def run_survival_share_among_women(spark: SparkSession, folder: str) -> DataFrame:
    return survival_shares(read_passengers(spark, folder))


def run_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return age_histogram(read_passengers(spark, folder))


def run_fare_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fare_box_stats(read_passengers(spark, folder))


def run_passenger_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_passengers(spark, folder))


def run_passenger_describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return describe_quartiles(read_passengers(spark, folder))


def run_export_passengers_json(spark: SparkSession, folder: str) -> DataFrame:
    return export_json_round_trip(read_passengers(spark, folder), scratch_path(spark, "passengers-json"))


def survival_model(passengers: DataFrame) -> DataFrame:
    """Survival chances of the held-out fifth (ids divisible by 5), learned from all other passengers.

    Logistic regression on sex, class, port, title, deck, relatives, and age and fare with their medians
    for unknown ones. Unseen text values count as a value of their own.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    named = lambda c: F.when(c != "", c).otherwise("-")  # a value of its own for unknown and empty text
    texts, numbers = ["sex", "port", "deck", "title", "class"], ["age", "fare", "sibsp", "parch"]
    rows = passengers.select(
        "passenger_id", "survived", *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in numbers],
        named(F.col("sex")).alias("sex"), named(F.col("embarked")).alias("port"), named(F.substring("cabin", 1, 1)).alias("deck"),
        named(F.col("pclass").cast("string")).alias("class"), named(F.regexp_extract("name", r",\s*([^.]+)\.", 1)).alias("title"),
    )
    held_out = F.col("passenger_id") % 5 == 0
    learned = rows.where(~held_out & F.col("survived").isNotNull())
    known = learned.agg(F.count_distinct("survived").alias("outcomes"), F.avg("survived").alias("share"), *[F.count_if(~F.isnan(c)).alias(c) for c in numbers]).first()
    if known["outcomes"] < 2:  # nothing to tell apart: every chance is the share of the others
        chance = F.lit(float(known["share"] if known["share"] is not None else 0.5))
        return rows.where(held_out).select("passenger_id", "survived", chance.alias("survival_probability"), (chance >= 0.5).cast("int").alias("predicted"))
    numbers = [c for c in numbers if known[c]]
    stages = [
        *([Imputer(inputCols=numbers, outputCols=[f"{c}_full" for c in numbers], strategy="median")] if numbers else []),
        StringIndexer(inputCols=texts, outputCols=[f"{c}_at" for c in texts], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_at" for c in texts], outputCols=[f"{c}_hot" for c in texts], handleInvalid="keep"),
        VectorAssembler(inputCols=[*(f"{c}_full" for c in numbers), *(f"{c}_hot" for c in texts)], outputCol="features"),
        LogisticRegression(labelCol="survived", regParam=0.02),
    ]
    scored = Pipeline(stages=stages).fit(learned).transform(rows.where(held_out))
    chance = vector_to_array("probability")[1]
    return scored.select("passenger_id", "survived", chance.alias("survival_probability"), (chance >= 0.5).cast("int").alias("predicted"))


def run_passenger_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    return survival_model(read_passengers(spark, folder))
