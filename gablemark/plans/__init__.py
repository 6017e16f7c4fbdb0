"""Batch jobs, one module per subject area.

A job takes ``(spark, data_dir)`` and keyword options, and returns its result as a DataFrame. Jobs that write
output also take ``output_dir``. The other functions are DataFrame transformations, so they can be composed and
tested without file I/O. ``sql/`` contains DuckDB reference implementations of the jobs, used in tests.
"""
