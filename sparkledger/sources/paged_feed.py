"""Numbered pages of a web feed as a Spark data source that remembers which pages it has read.

    spark.dataSource.register(PagedFeed)
    spark.readStream.format("paged_feed").option("url", "https://example.com/items?page={page}").load()

Each partition fetches a range of pages. As a stream, the offset is the number of pages read, so a later
run with the same checkpoint fetches only pages that are new.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sparkledger.session import path_exists
from sparkledger.sources.web import http_get
from sparkledger.streaming.common import run_until_caught_up

PAGES = "page bigint, http_status int, body string"


#: Where ``pages_per_partition`` isn't set: pages of a partition, at least, and partitions of one read, at most.
LEAST_PAGES, MOST_PARTITIONS = 20, 64


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class Feed:
    """Where the pages of a feed are; its first page tells how many there are."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.pages_key = options.get("pages_key", "total_pages").split(".")
        self.pages_at_once = int(options.get("pages_per_partition", "0"))

    def count_pages(self) -> int:
        status, body = http_get(self.url.format(page=1))
        if status != 200:
            raise OSError(f"{self.url.format(page=1)}: status {status}")
        found = json.loads(body)
        for key in self.pages_key:
            found = found[key]
        return int(found)

    def ranges(self, before: int, last: int) -> list[PageRange]:
        step = self.pages_at_once or max(LEAST_PAGES, math.ceil((last - before) / MOST_PARTITIONS))
        return [PageRange(start, min(start + step - 1, last)) for start in range(before + 1, last + 1, step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            yield page, *http_get(self.url.format(page=page))


class PageReader(Feed, DataSourceReader):
    def partitions(self) -> list[PageRange]:
        return self.ranges(0, self.count_pages())


class PageStream(Feed, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        return {"pages": self.count_pages()}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return self.ranges(start["pages"], end["pages"])


class PagedFeed(DataSource):
    """Options: ``url`` with ``{page}``; ``pages_key``, the dotted key of the number of pages; ``pages_per_partition``,
    by default 20, or more where a feed has so many new pages that starting tasks would take longer than fetching.

    A page that can't be fetched is a row with its status; 0 means no connection.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return PAGES

    def reader(self, schema: StructType) -> PageReader:
        return PageReader(self.options)

    def streamReader(self, schema: StructType) -> PageStream:
        return PageStream(self.options)


def land_new_pages(spark: SparkSession, url: str, table: str, checkpoint: str, pages_key: str = "total_pages") -> DataFrame:
    """Fetch the pages that are new since the last run into the table at ``table``, and return the table."""
    spark.dataSource.register(PagedFeed)
    stream = spark.readStream.format("paged_feed").option("url", url).option("pages_key", pages_key).load()
    run_until_caught_up(stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint))
    schema = StructType.fromDDL(PAGES)
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table, schema) else spark.createDataFrame([], schema)
