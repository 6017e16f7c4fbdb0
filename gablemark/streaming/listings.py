"""Streaming jobs that maintain the listing tables: upserts, deduplication and staging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, REPORT_TIME
from gablemark.plans.listings import LOADED_COLUMNS, validate_and_quarantine
from gablemark.plans.staging import SUMMARY_COLUMNS, build_staged_listings
from gablemark.sources.schemas import ADVERT_KEY, ddl
from gablemark.sources.tables import stream_table
from gablemark.storage.listing_table import ListingTable
from gablemark.storage.table import Warehouse
from gablemark.streaming.batches import for_each_batch, run_available_now, stored_rows

OBSERVATION_COLUMNS = ("record_id", "address", "city", "price", "scraped_at")


def stream_listing_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the stream of scraped records into the listings table, committing each batch atomically.

    Each listing tracks the last record applied to it, so a redelivered record cannot restore a stale price,
    no matter how late it arrives. Returns the full table.
    """
    warehouse = Warehouse(spark, output_dir)
    listing_table = ListingTable(warehouse, data_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        listing_table.upsert(
            validate_and_quarantine(batch_df, warehouse),
            F.col("record_id"),
            now,
            batch_id,
        )

    records_df = stream_table(spark, data_dir, "scraped_records", files_per_batch)
    for_each_batch(records_df, warehouse, "listing_upsert", upsert_batch)
    return (
        listing_table.read()
        .select(*ADVERT_KEY, *LOADED_COLUMNS)
        .drop("property_type", "listing_type")
    )


def stream_record_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the first record seen for each advert to a table that also serves as the deduplication state."""
    warehouse = Warehouse(spark, output_dir)
    first_seen_table = warehouse.table("records/first_sightings", sort_by="source_id")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = batch_df.groupBy(*ADVERT_KEY).agg(
            F.min_by(F.struct(*OBSERVATION_COLUMNS), "record_id").alias("first")
        )
        first_seen_table.append_unseen(
            deduped_df.select(*ADVERT_KEY, "first.*"), ADVERT_KEY, batch_id
        )

    columns = [*ADVERT_KEY, *OBSERVATION_COLUMNS]
    records_df = stream_table(
        spark, data_dir, "scraped_records", files_per_batch
    ).select(*columns)
    for_each_batch(
        records_df.filter(F.col("source_id") != ""),
        warehouse,
        "first_sightings",
        write_batch,
    )
    return stored_rows(first_seen_table, ddl("scraped_records", columns))


def stream_staging_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load new listing files into `staging/arrivals`, then stop.

    Progress is tracked by file rather than by `scraped_at`, so late-arriving listings are still staged.
    """
    warehouse = Warehouse(spark, output_dir)
    staging_path = (warehouse.path / "staging/arrivals").uri
    staged_df = build_staged_listings(
        stream_table(spark, data_dir, "listings", files_per_batch), now
    )
    run_available_now(
        staged_df.writeStream.format("parquet").option("path", staging_path),
        warehouse,
        "staging_arrivals",
    )
    arrivals_df = spark.read.schema(staged_df.schema).parquet(staging_path)
    return arrivals_df.select(
        *SUMMARY_COLUMNS, "property_age", "price_category", "size_category"
    )
