"""sparkledger: DataFrame jobs for loading, cleaning, maintaining and querying tables with Spark.

Every public function takes and returns Spark DataFrames (or takes a SparkSession and paths),
so work stays lazy and is planned by Catalyst. Subpackages:

- ``sources``: readers and writers (CSV dialects, JSON, text, XML, JDBC, workbooks, paged web feeds)
- ``operators``: relational, maintenance (merge, upsert, constraints), ordering and statistics
- ``functions``: column-level text, numeric, array, JSON and XML expressions
- ``plans``: end-to-end jobs per domain (card warehouse, loans, prices, orders, passengers,
  feeds, XML catalogs, call lists, documents)
- ``streaming``: Structured Streaming jobs
"""

__all__ = ["session", "schemas"]
