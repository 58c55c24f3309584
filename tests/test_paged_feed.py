"""The paged feed source on page files, which it reads like web pages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from sparkledger.sources.paged_feed import Feed, PagedFeed, land_new_pages
from sparkledger.sources.web import fetch_details


def write_pages(folder, pages: int) -> None:
    for page in range(1, pages + 1):
        (folder / f"{page}.json").write_text(json.dumps({"info": {"pages": pages}, "page": page}))


def test_second_run_fetches_only_new_pages(spark, tmp_path):
    url = f"file://{tmp_path}/{{page}}.json"
    run = lambda: land_new_pages(spark, url, f"{tmp_path}/landed", f"{tmp_path}/checkpoint", pages_key="info.pages").collect()
    write_pages(tmp_path, 25)
    assert sorted(r["page"] for r in run()) == list(range(1, 26))
    write_pages(tmp_path, 27)
    rows = {r["page"]: json.loads(r["body"])["info"]["pages"] for r in run()}
    assert rows == {page: 25 if page <= 25 else 27 for page in range(1, 28)}  # the first 25 are as they were
    assert len(run()) == 27


def test_batch_read_keeps_failed_pages(spark, tmp_path):
    write_pages(tmp_path, 5)
    (tmp_path / "3.json").unlink()
    spark.dataSource.register(PagedFeed)
    options = {"url": f"file://{tmp_path}/{{page}}.json", "pages_key": "info.pages", "pages_per_partition": "2"}
    pages = spark.read.format("paged_feed").options(**options).load()
    assert pages.rdd.getNumPartitions() == 3
    assert {r["page"]: r["http_status"] for r in pages.collect()} == {1: 200, 2: 200, 3: 0, 4: 200, 5: 200}


def test_unreachable_feed_is_an_error(spark, tmp_path):
    spark.dataSource.register(PagedFeed)
    with pytest.raises(Exception, match="status 0"):
        spark.read.format("paged_feed").option("url", f"file://{tmp_path}/{{page}}.json").load().collect()


def test_long_feeds_are_read_in_few_partitions():
    for before, last in ((0, 100_000), (99_990, 100_000), (0, 1300), (5, 5)):
        ranges = Feed({"url": "{page}"}).ranges(before, last)
        assert [page for r in ranges for page in range(r.first, r.last + 1)] == list(range(before + 1, last + 1))
        assert len(ranges) <= 64


def test_details_are_fetched_in_the_order_of_their_urls(spark):
    urls = [f"item/{i}" for i in range(300)]
    asked = []

    def fetch(url: str) -> tuple[int, str]:
        asked.append(url)
        return 200, json.dumps({"in_order": asked == sorted(asked)})

    links = spark.createDataFrame([(u,) for u in [*urls, *urls[:9], None]], "url string")
    found = fetch_details(links, "url", StructType.fromDDL("in_order boolean"), fetch=fetch, partitions=1).collect()
    assert sorted(r["url"] for r in found if r["url"]) == sorted([*urls, *urls[:9]])
    assert all(r["detail"]["in_order"] for r in found if r["url"])
