"""Readers and writers. Everything is a Spark data source except workbooks and web fetches,
which run small per-file or per-page Python steps inside Spark tasks."""
