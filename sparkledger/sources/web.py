"""Paged web feeds fetched inside Spark tasks.

Pages are numbered, so the page numbers are a Spark range spread over tasks and each task
fetches its pages with a plain HTTP client; the request rate is bounded by the number of
partitions. Fetches are repeatable reads, so a retried task simply fetches again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Fetch = Callable[[str], tuple[int, str]]
PAGE_SCHEMA = "feed string, page bigint, http_status int, body string"


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """GET a URL and return (status, body text). Errors are returned, not raised: 0 for a failed connection."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status or 200, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except OSError as err:  # no connection, or none in time
        return 0, str(err)


def fetch_pages(
    spark: SparkSession,
    feed: str,
    url_template: str,
    pages: int,
    fetch: Fetch = http_get,
    partitions: int = 8,
) -> DataFrame:
    """Fetch pages 1..``pages`` of a feed in parallel as (feed, page, http_status, body) rows.

    ``url_template`` holds ``{page}``. Failed fetches are kept as rows with their status so a
    landing table records them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page in batch["page"].tolist():
                status, body = fetch(url_template.format(page=page))
                out.append((feed, int(page), int(status), body))
            yield pd.DataFrame(out, columns=["feed", "page", "http_status", "body"])

    numbers = spark.range(1, pages + 1, numPartitions=max(1, min(partitions, pages))).select(F.col("id").alias("page"))
    return numbers.mapInPandas(run, PAGE_SCHEMA)


def fetch_details(df: DataFrame, url_col: str, schema: StructType, fetch: Fetch = http_get, partitions: int = 8) -> DataFrame:
    """Follow each row's URL to its JSON detail record and join the parsed record back.

    Each distinct URL is fetched once, whatever the number of rows naming it. Every task fetches a range of
    URLs in order, so that neighbours, which a server often keeps together, are asked for together.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["_url"].tolist():
                status, body = fetch(url)
                out.append((url, int(status), body))
            yield pd.DataFrame(out, columns=["_url", "_status", "_body"])

    urls = df.select(F.col(url_col).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    fetched = urls.repartitionByRange(partitions, "_url").sortWithinPartitions("_url").mapInPandas(run, "_url string, _status int, _body string")
    details = fetched.select(
        "_url", F.col("_status").alias("detail_status"),
        F.when(F.col("_status") == 200, F.from_json("_body", schema)).alias("detail"),
    )
    return df.join(details, df[url_col] == details["_url"], "left").drop("_url")
