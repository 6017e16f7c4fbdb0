"""Filters shared across jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.dates import timestamp_literal

_MAX_IN_LIST_VALUES = 500


def filter_by_location(
    listings: DataFrame, city: str | None, postal_code: str | None = None
) -> DataFrame:
    """Filter by city (case-insensitive) if given, otherwise by postal code. Return all listings if neither is set."""
    if city:
        return listings.filter(F.lower("city") == city.lower())
    return (
        listings.filter(F.col("postal_code") == postal_code)
        if postal_code
        else listings
    )


def snapshot_as_of(listings: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return a point-in-time snapshot: drop later listings and null out later sale dates. No-op if `as_of` is None."""
    if as_of is None:
        return listings
    snapshot = listings.filter(
        F.coalesce("listed_date", "scraped_at") < timestamp_literal(as_of)
    )
    return snapshot.withColumn(
        "sold_date",
        F.when(F.col("sold_date") < timestamp_literal(as_of), F.col("sold_date")),
    )


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter `stored_df` for a join with `batch_df` on the non-null `join_key`, preserving all matches.

    Uses an IN list for small batches and a min/max range otherwise. Unlike a join, the predicate is pushed down to
    the scan, which can then skip non-matching row groups and pages in sorted files.
    """
    key_values = [
        value for (value,) in batch_df.select(join_key).take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_VALUES:
        return stored_df.filter(F.col(join_key).isin(list(set(key_values))))
    return stored_df.filter(
        F.col(join_key).between(*batch_df.agg(F.min(join_key), F.max(join_key)).first())
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for conditions on columns just parsed from text.

    Spark pushes a plain filter below the projection, inlining the parsing expression at every column reference.
    Exploding an array that is null for rejected rows drops the same rows, but is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
