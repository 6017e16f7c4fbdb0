"""Maintain the listings table: load scraped records and drop expired weekly partitions."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, REPORT_TIME
from gablemark.functions.dates import first_of_month, timestamp_literal
from gablemark.functions.validation import (
    REQUIRED_COLUMNS,
    REQUIRED_TEXT_COLUMNS,
    unstorable_record_reason,
)
from gablemark.operators.filters import prefilter_by_batch_keys
from gablemark.operators.upsert import (
    INSERTED_COLUMNS,
    UPDATED_COLUMNS,
    count_load_outcomes,
    new_listings,
    record_load_id,
)
from gablemark.sources.schemas import ADVERT_KEY
from gablemark.sources.tables import read_table
from gablemark.storage.listing_table import WEEK_COLUMN, ListingTable
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

LOADED_COLUMNS = (
    "url",
    "address",
    "postal_code",
    "city",
    "price",
    "size_m2",
    "rooms",
    "property_type",
    "listing_type",
    "scraped_at",
)


def validate_and_quarantine(
    records: DataFrame,
    warehouse: Warehouse,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return the valid records, and quarantine each invalid record once with its rejection reason."""
    with_reason = records.withColumn(
        "reason", unstorable_record_reason(required_columns)
    )
    rejected = with_reason.filter(F.col("reason").isNotNull()).distinct()
    warehouse.table("quarantine/rejected_records").append_unseen(
        rejected, ["record_id"]
    )
    return with_reason.filter(F.col("reason").isNull()).drop("reason")


def load_records(listings: ListingTable, records: DataFrame, now: datetime) -> None:
    """Upsert valid records that have not been applied yet, in arrival order, and quarantine invalid records."""
    applied_log = listings.load_log("state/applied_records", sort_by="record_id")
    valid_records = validate_and_quarantine(records, listings.warehouse)
    pending_ids = valid_records.select("record_id").distinct()
    if applied_log.last_run():
        pending_ids = materialize(
            pending_ids.join(
                prefilter_by_batch_keys(applied_log.read(), records, "record_id"),
                "record_id",
                "left_anti",
            )
        )
        if pending_ids.isEmpty():
            return
        valid_records = prefilter_by_batch_keys(
            valid_records, pending_ids, "record_id"
        ).join(pending_ids, "record_id", "left_semi")
    load_id = f"{record_load_id(now)}-{uuid4().hex}"
    applied_log.append(pending_ids, load_id)
    listings.upsert(valid_records, F.col("record_id"), now, load_id, all_new=True)


def listing_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert scraped records into the listings table.

    A new listing is inserted with the values of its first record. Subsequent records update only the price and
    the last-seen timestamp. Returns the full table with each listing's load outcome. The job is idempotent,
    including when rerun after an interruption.
    """
    listings = ListingTable(Warehouse(spark, output_dir), data_dir)
    load_records(listings, read_table(spark, data_dir, "scraped_records"), now)
    return listings.read_with_outcome(now).select(
        *ADVERT_KEY, "id", *LOADED_COLUMNS, "updated_at", "outcome"
    )


def listing_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that `listing_upsert` would insert, update and reject, per city and in total."""
    listings, records = (
        read_table(spark, data_dir, name) for name in ("listings", "scraped_records")
    )
    return count_load_outcomes(
        listings,
        records,
        F.col("record_id"),
        is_error=unstorable_record_reason().isNotNull(),
    )


def listing_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert the first record of each listing that is not yet in the table, and return the inserted listings.

    Existing listings are never updated, so a rerun is a no-op. A null `scraped_at` defaults to `now`.
    """
    warehouse = Warehouse(spark, output_dir)
    table = ListingTable(warehouse, data_dir)
    records = read_table(spark, data_dir, "scraped_records")
    first_record = F.min_by(
        F.struct("record_id", *INSERTED_COLUMNS, *UPDATED_COLUMNS), "record_id"
    )
    new_records = (
        validate_and_quarantine(records, warehouse, REQUIRED_TEXT_COLUMNS)
        .withColumn("scraped_at", F.coalesce("scraped_at", timestamp_literal(now)))
        .groupBy(*ADVERT_KEY)
        .agg(first_record.alias("first"))
        .join(table.read(), ADVERT_KEY, "left_anti")
        .select(*ADVERT_KEY, "first.*")
    )
    inserts = materialize(new_listings(new_records, now, record_load_id(now)))
    table.insert(inserts)
    attribute_columns = (
        "address",
        "postal_code",
        "city",
        "property_type",
        "price",
        "price_currency",
        "size_m2",
        "rooms",
    )
    return inserts.select(
        *ADVERT_KEY,
        F.col("last_record_id").alias("record_id"),
        *attribute_columns,
        "scraped_at",
    )


def listing_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    keep_years: int = 2,
) -> DataFrame:
    """Drop the weekly partitions of the listings table that fall entirely before the retention period.

    Only whole partitions are dropped, so the drop reads and rewrites no rows. Returns each week's row count before
    and after. The dropped partitions' files remain on disk, listed in the table's `unused_folders`.
    """
    listings = ListingTable(Warehouse(spark, output_dir), data_dir)
    listings.create()
    table = listings.table
    listings_before = table.read()
    cutoff = first_of_month(now, -12 * keep_years).date() + timedelta(days=now.day - 1)
    max_expired_week_start = cutoff - timedelta(weeks=1)
    table.drop_partitions(
        {
            week
            for week in table.partitions()
            if date.fromisoformat(week) <= max_expired_week_start
        }
    )

    def count_rows_per_week(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(F.col(WEEK_COLUMN).alias("week_start")).agg(
            F.count("*").alias(count_column)
        )

    return (
        count_rows_per_week(listings_before, "rows_before")
        .join(count_rows_per_week(table.read(), "rows_after"), "week_start", "left")
        .fillna({"rows_after": 0})
        .withColumn("dropped", F.col("rows_after") == 0)
    )
