"""End-to-end jobs per domain. Each module offers DataFrame-level functions plus ``run_*`` jobs
that take a SparkSession and the folder holding the input tables."""
