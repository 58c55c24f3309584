"""Tables laid out so that looking up a few keys reads little of them.

Parquet files keep the least and greatest value of each column per row group, and Bloom filters where asked.
A lookup by the column that the table is ordered by reads only the row groups around the key. Lookups by
other columns skip nearly all row groups by their Bloom filters.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_for_lookups(rows: DataFrame, path: str, order: Sequence[str], others: Sequence[str] = ()) -> None:
    """Write ``rows`` to the new folder ``path``, ordered by ``order``, with Bloom filters on the columns ``others``.

    Name a unique column last in ``order``: a first column's value that many rows share is then split
    between files. A Bloom filter takes up to a megabyte per row group, so ask only for columns with many
    different values that lookups use.
    """
    files = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # without a number, Spark merges small ranges
    writer = rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write
    for column in others:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.option("parquet.bloom.filter.adaptive.enabled", True).parquet(path)


def find_keys(table: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose ``column`` has one of the few ``values``; NULL finds nothing.

    The values are compared one by one, because a list of more than ten reaches the files only as a range,
    which Bloom filters can't answer. Join instead of passing more than some hundred values.
    """
    wanted = [F.col(column) == F.lit(v) for v in dict.fromkeys(values) if v is not None]
    return table.where(functools.reduce(operator.or_, wanted, F.lit(False)))
