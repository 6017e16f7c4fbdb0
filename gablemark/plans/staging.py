"""The staging table: usable listings with the derived columns that marts and reports share."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, REPORT_TIME
from gablemark.functions.dates import timestamp_literal, truncate_to_month
from gablemark.functions.listing import (
    has_price_and_size,
    per_m2,
    price_category,
    property_age,
    size_category,
)
from gablemark.plans.listings import load_records
from gablemark.sources.schemas import ADVERT_KEY
from gablemark.sources.tables import read_table
from gablemark.storage.listing_table import (
    ListingTable,
    get_source_version,
    filter_scraped_since,
)
from gablemark.storage.table import Table, Warehouse

COPIED_COLUMNS = (
    "source",
    "source_id",
    "address",
    "postal_code",
    "city",
    "province",
    "latitude",
    "longitude",
    "property_type",
    "listing_type",
    "price",
    "size_m2",
    "rooms",
    "bedrooms",
    "bathrooms",
    "build_year",
    "energy_label",
    "listed_date",
    "scraped_at",
    "raw_data",
)
SUMMARY_COLUMNS = (
    "listing_id",
    "city",
    "price",
    "size_m2",
    "scraped_at",
    "price_per_m2",
)
MONTH = "scraped_month"


def build_staged_listings(listings: DataFrame, now: datetime) -> DataFrame:
    """Keep listings with a price and size, adding price per square metre, age and categories. Supports streaming."""
    return listings.filter(has_price_and_size()).select(
        F.col("id").alias("listing_id"),
        *COPIED_COLUMNS,
        per_m2("price").alias("price_per_m2"),
        property_age(now.year).alias("property_age"),
        price_category().alias("price_category"),
        size_category().alias("size_category"),
    )


def staging_table(warehouse: Warehouse) -> Table:
    return warehouse.table("staging/listings", partition_by=MONTH)


def rebuild_staging(
    table: Table, listings: DataFrame, now: datetime, run_id: str | None = None
) -> Table:
    return table.replace(_with_staging_metadata(table, listings, now), run_id)


def stage_increment(table: Table, listings: DataFrame, now: datetime) -> Table:
    """Merge listings scraped strictly after the table's high-water mark (its maximum `scraped_at`).

    Late-arriving listings with older timestamps are missed; `late_record_audit` counts them, and
    `stream_staging_load` handles them. Raises `SchemaMismatchError` before writing if the schema has changed.
    """
    if not table.exists():
        return rebuild_staging(table, listings, now)
    table.check_schema(_with_staging_metadata(table, listings, now))
    (high_water_mark,) = (
        table.read(table.partitions()[-1:]).agg(F.max("scraped_at")).first()
    )
    if high_water_mark:
        listings = filter_scraped_since(listings, high_water_mark).filter(
            F.col("scraped_at") > timestamp_literal(high_water_mark)
        )
    updates = _with_staging_metadata(table, listings, now)
    return table if updates.isEmpty() else table.merge(updates, ["listing_id"])


def restage_changes(table: Table, listings: ListingTable, now: datetime) -> Table:
    """Sync staging with the stored listings by rebuilding the monthly partitions that overlap rewritten source weeks.

    Unlike `stage_increment`, this handles late-arriving listings and removes those that no longer have a price.
    A new calendar year changes every property's age, so it triggers a full rebuild.
    """
    source_version = get_source_version(table, str(now.year))
    run_id = listings.derivation_id(str(now.year))
    if not source_version:
        return rebuild_staging(table, listings.read(), now, run_id)

    def get_months_for_week(week: str) -> set[str]:
        return {
            str((date.fromisoformat(week) + timedelta(days=days)).replace(day=1))
            for days in (0, 6)
        }

    months = set().union(
        *map(
            get_months_for_week, listings.table.partitions_changed_since(source_version)
        )
    )
    source_rows = listings.table.read(
        {
            week
            for week in listings.table.partitions()
            if get_months_for_week(week) & months
        }
    )
    staged_rows = _with_staging_metadata(table, source_rows, now).filter(
        F.col(MONTH).cast("string").isin(sorted(months))
    )
    return table.replace_partitions(months, staged_rows, run_id) if months else table


def _with_staging_metadata(
    table: Table, listings: DataFrame, now: datetime
) -> DataFrame:
    """Build staged rows and add the next table version (`staged_in`) and the month partition column."""
    metadata_columns = {
        "staged_in": F.lit(table.version() + 1),
        MONTH: truncate_to_month("scraped_at"),
    }
    return build_staged_listings(listings, now).withColumns(metadata_columns)


def staging_full_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME
) -> DataFrame:
    """Build the staging table from all listings, including rentals and outliers."""
    table = staging_table(Warehouse(spark, output_dir))
    return (
        rebuild_staging(table, read_table(spark, data_dir, "listings"), now)
        .read()
        .drop("staged_in", MONTH)
    )


def staging_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Stage the stored listings, load the scraped records, then merge listings newer than the high-water mark.

    Returns the staging table; `staged_in` is the staging run that last wrote a row.
    """
    warehouse = Warehouse(spark, output_dir)
    listings = ListingTable(warehouse, data_dir)
    staging = staging_table(warehouse)
    stage_increment(staging, listings.read(), now)
    load_records(listings, read_table(spark, data_dir, "scraped_records"), now)
    stage_increment(staging, listings.read(), now)
    return staging.read().select(
        *ADVERT_KEY, *SUMMARY_COLUMNS, "price_category", "size_category", "staged_in"
    )
