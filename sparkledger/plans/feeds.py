"""Landed pages of paged web feeds: flatten records, summarise them, report failed fetches.

Each landed row is one fetch attempt. Rows equal in (feed, page, fetched_at) are copies and
count once. Bodies are parsed with declared schemas; element lists are first read as raw JSON
text when a job must tell an absent key from a null one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.nested import object_keys
from sparkledger.schemas import API_PAGES
from sparkledger.session import read_table

API_PAGES_TABLE = "api_pages"

CLINIC_RECORD = (
    "id bigint, timestamp string, diagnosis struct<id int, name string, severity string>,"
    " vitals struct<bodyTemperature double>, doctor struct<id bigint, name string>, userName string, userId bigint"
)
CHARACTER = "id bigint, name string, status string, species string, episode array<string>, url string"


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, API_PAGES_TABLE, API_PAGES)


def attempts(pages: DataFrame) -> DataFrame:
    """One row per fetch attempt."""
    return pages.dropDuplicates(["feed", "page", "fetched_at"])


def good_pages(pages: DataFrame, feed: str) -> DataFrame:
    """Successful attempts of one feed whose body is a JSON object."""
    return attempts(pages).where(
        (F.col("feed") == feed) & (F.col("http_status") == 200) & object_keys(F.col("body")).isNotNull()
    )


def flatten_pages(pages: DataFrame, field: str, element_schema: str, keep: list[str]) -> DataFrame:
    """One row per element of each page body's ``field`` list, with its 0-based ``pos``.

    Bodies are parsed with a declared element schema; a missing or empty list gives no rows
    and an absent key inside an element gives NULL. ``keep`` columns of the page are carried.
    """
    parsed = pages.select(*keep, F.from_json("body", f"{field} array<struct<{element_schema}>>").alias("b"))
    return parsed.select(*keep, F.posexplode(f"b.{field}").alias("pos", "r"))


def flatten_clinic_pages(pages: DataFrame) -> DataFrame:
    """One row per medical record of each good clinic page, ordered by (page, fetched_at, pos)."""
    rec = flatten_pages(good_pages(pages, "clinic"), "data", CLINIC_RECORD, ["page", "fetched_at"])
    return rec.select(
        "page", "fetched_at", F.col("pos").cast("int"), F.col("r.id").alias("record_id"),
        F.col("r.diagnosis.id").alias("diagnosis_id"), F.col("r.diagnosis.name").alias("diagnosis_name"),
        F.col("r.doctor.name").alias("doctor_name"), F.col("r.vitals.bodyTemperature").alias("body_temperature"),
        F.col("r.userId").alias("user_id"),
    )


def body_temperature_range(records: DataFrame) -> DataFrame:
    """Whole-degree min and max body temperature per (doctor, diagnosis), NULL keys included."""
    t = F.col("body_temperature")
    return records.groupBy("doctor_name", "diagnosis_id").agg(
        F.min(t).cast("int").alias("min_temp"), F.max(t).cast("int").alias("max_temp")
    )


def characters(pages: DataFrame) -> DataFrame:
    """Character elements of good 'characters' pages, parsed, with ``has_species`` telling
    whether the element holds a species key at all (null or not)."""
    raw = good_pages(pages, "characters").select(F.from_json("body", "results array<string>").alias("b"))
    elems = raw.select(F.explode("b.results").alias("e"))
    return elems.select(
        F.from_json("e", CHARACTER).alias("c"),
        F.coalesce(F.array_contains(F.json_object_keys("e"), "species"), F.lit(False)).alias("has_species"),
    ).select("c.*", "has_species")


def episode_count_range(chars: DataFrame) -> DataFrame:
    """Per (species, status): characters, and the fewest and most episodes (a missing list is 0)."""
    n = F.coalesce(F.size("episode"), F.lit(0))
    return chars.where("has_species").groupBy("species", "status").agg(
        F.count(F.lit(1)).alias("characters"), F.min(n).cast("int").alias("min_episodes"), F.max(n).cast("int").alias("max_episodes")
    )


def first_character_by_name(chars: DataFrame) -> DataFrame:
    """Per lower-cased name, the character with the smallest id."""
    keyed = chars.where(F.col("name").isNotNull()).withColumn("name_key", F.lower("name"))
    first = F.min(F.struct(F.col("id").isNull().alias("_noid"), "id", "name", "status"))
    return keyed.groupBy("name_key").agg(first.alias("w")).select("name_key", "w.id", "w.name", "w.status")


def failed_page_report(pages: DataFrame) -> DataFrame:
    """Pages with at least one failed attempt: attempts, failures, latest status, recovered."""
    a = attempts(pages)
    ok = F.col("http_status") == 200
    report = a.groupBy("feed", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failed_attempts"),
        F.max_by("http_status", "fetched_at").alias("last_status"),
        F.bool_or(ok).alias("recovered"),
    )
    return report.where(F.col("failed_attempts") > 0)


def run_flatten_clinic_pages(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_clinic_pages(read_pages(spark, folder))


def run_body_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    return body_temperature_range(flatten_clinic_pages(read_pages(spark, folder)))


def run_episode_count_range(spark: SparkSession, folder: str) -> DataFrame:
    return episode_count_range(characters(read_pages(spark, folder)))


def run_find_character_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return first_character_by_name(characters(read_pages(spark, folder)))


def run_failed_page_report(spark: SparkSession, folder: str) -> DataFrame:
    return failed_page_report(read_pages(spark, folder))
