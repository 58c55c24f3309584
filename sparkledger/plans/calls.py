"""Customer call list: cleaning, name slicing, delimited-text and workbook reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions import text
from sparkledger.schemas import CALL_LIST
from sparkledger.session import read_table

CALL_LIST_TABLE = "call_list"
CALL_LIST_COLUMNS = CALL_LIST.fieldNames()


def read_call_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CALL_LIST_TABLE, CALL_LIST)


def clean_call_list(calls: DataFrame) -> DataFrame:
    """In order: drop exact repeats, drop the unused column, strip leading '.', then leading
    '/', then trailing '_' from surnames, and keep only ASCII letters and digits in phones."""
    out = calls.distinct().drop("not_useful_column")
    surname = text.strip_trailing(text.strip_leading(text.strip_leading("last_name", "."), "/"), "_")
    return out.withColumns({"last_name": surname, "phone_number": text.keep_alphanumeric("phone_number")})


def name_slices(calls: DataFrame) -> DataFrame:
    """Indexing, slicing, a stride of two, reversal and first-only replacement of first names."""
    name = F.col("first_name")
    return calls.distinct().select(
        "customer_id", text.char_at(name, 1).alias("first_char"), text.last_chars(name, 3).alias("last_three"),
        text.every_other_char(name).alias("every_second"), F.reverse(name).alias("reversed_name"),
        text.replace_first(name, "a", "A").alias("replaced"),
    )


def run_clean_call_list(spark: SparkSession, folder: str) -> DataFrame:
    return clean_call_list(read_call_list(spark, folder))


def run_name_slices(spark: SparkSession, folder: str) -> DataFrame:
    return name_slices(read_call_list(spark, folder))
