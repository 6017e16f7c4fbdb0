"""Readers that parse raw tables, HTML pages and API responses into typed DataFrames."""
