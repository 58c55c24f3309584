"""Shared streaming helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single file can be a streaming file source
    (which needs a directory or a pattern rather than a file path)."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def parquet_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """Parquet files arriving in ``source`` (a folder or a glob) as a stream, in file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(writer) -> None:
    """Process every available input in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
