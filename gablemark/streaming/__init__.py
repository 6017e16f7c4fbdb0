"""Structured Streaming jobs. Each run processes the files that have arrived since the last run, then stops.

Use the same ``output_dir`` for every run of a job: it holds both the checkpoint and the tables. ``sql/`` contains
DuckDB reference queries that the tests use to verify the final results.
"""
