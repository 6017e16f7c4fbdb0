"""Prepare scraped records for loading: validate, standardize and deduplicate them by advert."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME
from gablemark.functions.dates import timestamp_literal
from gablemark.functions.listing import advert_surrogate_key
from gablemark.functions.validation import (
    REQUIRED_TEXT_COLUMNS,
    implausible_record_reason,
    missing_column_reason,
    stored_price,
)
from gablemark.operators.upsert import DEFAULTS
from gablemark.sources.schemas import ADVERT_KEY, LISTINGS
from gablemark.sources.tables import read_table
from gablemark.storage.table import Warehouse

STANDARD_COLUMNS = (
    "source",
    "source_id",
    "address",
    "postal_code",
    "city",
    "price",
    "price_currency",
    "size_m2",
    "rooms",
    "property_type",
    "listing_type",
    "build_year",
    "has_garden",
    "has_balcony",
    "has_parking",
    "scraped_at",
)


def record_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check each scraped record for its required fields and a plausible price.

    Valid records are written to `records/valid`, and invalid ones are quarantined with a rejection reason. Returns
    the validation result for every record.
    """
    warehouse = Warehouse(spark, output_dir)
    records = read_table(spark, data_dir, "scraped_records").withColumn(
        "reason", implausible_record_reason()
    )
    is_valid = F.col("reason").isNull()
    valid_table = warehouse.table("records/valid").replace(
        records.filter(is_valid).drop("reason").distinct()
    )
    quarantine_table = warehouse.table("quarantine/invalid_records").replace(
        records.filter(~is_valid).distinct()
    )
    results = valid_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return results.select(
        "record_id", *ADVERT_KEY, is_valid.alias("is_valid"), "reason"
    )


def standardize(records: DataFrame, now: datetime) -> DataFrame:
    """Conform records from any source to the common schema. Missing columns get their default value or null."""
    defaults = {
        **DEFAULTS,
        "listing_type": "sale",
        "scraped_at": timestamp_literal(now),
    }
    source_columns = {name: F.col(name) for name in records.columns} | {
        "price": stored_price()
    }

    def standardize_column(name: str) -> Column:
        value = F.coalesce(F.lit(source_columns.get(name)), F.lit(defaults.get(name)))
        return value.cast(LISTINGS[name]).alias(name)

    return records.select(
        "record_id",
        advert_surrogate_key().alias("listing_key"),
        *map(standardize_column, STANDARD_COLUMNS)
    )


def record_standardization(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Conform scraped records to the common listing schema, and add a deterministic surrogate key.

    The output is written to `records/standardized`. Records missing a required value are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    records = read_table(spark, data_dir, "scraped_records").withColumn(
        "reason", missing_column_reason(REQUIRED_TEXT_COLUMNS)
    )
    is_complete = F.col("reason").isNull()
    warehouse.table("quarantine/incomplete_records").replace(
        records.filter(~is_complete).distinct()
    )
    standardized = standardize(records.filter(is_complete), now).distinct()
    return warehouse.table("records/standardized").replace(standardized).read()


def latest_record_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scraped record for each advert by arrival order, with the advert's distinct record count."""
    record_columns = ["record_id", "address", "city", "price", "size_m2", "scraped_at"]
    return (
        read_table(spark, data_dir, "scraped_records")
        .select(*ADVERT_KEY, *record_columns)
        .filter(F.col("source_id").isNotNull())
        .distinct()
        .groupBy(*ADVERT_KEY)
        .agg(
            F.max_by(F.struct(*record_columns), "record_id").alias("latest"),
            F.count("*").alias("record_count"),
        )
        .select(*ADVERT_KEY, "latest.*", "record_count")
    )
