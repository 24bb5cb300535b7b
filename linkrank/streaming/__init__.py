"""Structured Streaming jobs: citation counts, incremental ranking, run-log
ingest and the article change feed."""
