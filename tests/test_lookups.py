"""Lookups give the right rows and read few of the others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkledger.operators import lookups

ROWS = 200_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Owner 0 has a third of the rows; codes are in no order."""
    rows = spark.range(ROWS).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("owner"), F.sha2(F.col("id").cast("string"), 256).alias("code")
    )
    path = str(tmp_path_factory.mktemp("lookups") / "table")
    lookups.write_for_lookups(rows.repartition(3), path, ["owner", "id"], ["code"])
    return spark.read.parquet(path)


def rows_read(found):
    """The rows that a query's scan took from the files."""
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_by_the_ordering_column_reads_its_surroundings(table):
    found = lookups.find_keys(table, "owner", [4001])
    assert found.count() == table.where("owner = 4001").count() > 0
    assert rows_read(found) < ROWS / 4


def test_lookup_by_another_column_skips_by_bloom_filter(spark, table):
    codes = [r["code"] for r in table.where("id in (7, 8)").collect()]
    found = lookups.find_keys(table, "code", [codes[0], codes[0], None])
    assert [r["code"] for r in found.collect()] == codes[:1]
    assert 0 < rows_read(found) < ROWS / 2
    unknown = [f"{i:064x}" for i in range(2**250, 2**250 + 15)]
    assert rows_read(lookups.find_keys(table, "code", unknown)) == 0
    assert lookups.find_keys(table, "code", []).count() == lookups.find_keys(table, "code", [None]).count() == 0


def test_a_value_with_many_rows_is_split_between_files(table):
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < ROWS / 4
