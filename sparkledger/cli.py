"""Command-line entry point for the warehouse run.

    python -m sparkledger.cli --input <folder of feed tables> --warehouse <table root>

Creates the warehouse tables if missing, loads the card feeds and then the loan feed. The
process exits with status 1 when a step fails; later steps do not run. Repeated runs with the
same inputs leave every table unchanged.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sparkledger.plans.warehouse import WarehouseJobError, run_warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Load the card and loan feeds into the warehouse.")
    parser.add_argument("--input", required=True, help="folder holding the feed tables")
    parser.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sparkledger-warehouse").getOrCreate()
    try:
        run_warehouse(spark, args.input, args.warehouse).show(truncate=False)
    except WarehouseJobError as err:
        print(err, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
