"""Structured Streaming jobs. Each keeps its progress in a checkpoint folder and writes its
result table from ``foreachBatch`` with an idempotent merge, so a micro-batch replayed after
a restart changes nothing it has already applied."""
