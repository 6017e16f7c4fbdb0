"""Upsert scraped records into listings, with the same result as applying them sequentially.

Only two records per advert matter: the first supplies the inserted values, and the last sets the final price.
Both are computed as aggregates, so adverts with many records are reduced map-side before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.clock import run_id
from gablemark.functions.dates import timestamp_literal
from gablemark.functions.listing import new_listing_id
from gablemark.functions.validation import stored_price
from gablemark.operators.aggregates import aggregate_grouping_sets
from gablemark.sources.schemas import ADVERT_KEY, LISTINGS
from gablemark.storage.scratch import materialize

# Columns set only on insert, and columns overwritten by every record.
INSERTED_COLUMNS = (
    "url",
    "address",
    "postal_code",
    "city",
    "size_m2",
    "rooms",
    "property_type",
    "listing_type",
)
UPDATED_COLUMNS = ("price", "scraped_at")

# Insert defaults for columns that records do not supply. Any others default to null.
DEFAULTS = {
    "price_currency": "EUR",
    "has_garden": False,
    "has_balcony": False,
    "has_parking": False,
}

# Audit columns: the last record applied to a listing, the load that last changed it, and that load's outcome.
LOAD_COLUMNS = {
    "last_record_id": "bigint",
    "loaded_by": "string",
    "load_outcome": "string",
}


def record_load_id(now: datetime) -> str:
    """Return the ID of the scraped-record load at `now`."""
    return f"records-{run_id(now)}"


def get_first_and_last_records(records: DataFrame, order_by: Column) -> DataFrame:
    """Return each advert's `first` and `last` record, materialized so that join planning knows the result's size."""
    last = F.struct(stored_price().alias("price"), "scraped_at", "record_id")
    first = F.min_by(F.struct(*INSERTED_COLUMNS), order_by).alias("first")
    return materialize(
        records.groupBy(*ADVERT_KEY).agg(first, F.max_by(last, order_by).alias("last"))
    )


def upsert(
    listings: DataFrame,
    changes: DataFrame,
    now: datetime,
    load_id: str,
    all_new: bool = False,
) -> DataFrame:
    """Merge `changes` from `get_first_and_last_records` into `listings`, which must have the `LOAD_COLUMNS`.

    Inserted and updated rows are tagged with `load_id`. Unless `all_new` is set, a record whose `record_id` is at or
    below the listing's `last_record_id` is skipped as a duplicate. Records with a null `record_id` always apply.
    """
    is_duplicate = F.coalesce(
        F.col("last.record_id") <= F.col("last_record_id"), F.lit(False)
    ) & F.lit(not all_new)
    should_update = F.col("last").isNotNull() & ~is_duplicate
    new_values = {
        **{name: F.col(f"last.{name}") for name in UPDATED_COLUMNS},
        "updated_at": timestamp_literal(now),
        "last_record_id": F.coalesce("last.record_id", "last_record_id"),
        "loaded_by": load_id,
        "load_outcome": "updated",
    }
    # Unlike a full outer join, this avoids shuffling the wide listings when the changes are small enough to broadcast.
    existing = listings.join(changes, ADVERT_KEY, "left").withColumns(
        {
            name: F.when(should_update, value).otherwise(F.col(name))
            for name, value in new_values.items()
        }
    )
    inserts = changes.join(listings, ADVERT_KEY, "left_anti").select(
        *ADVERT_KEY, "first.*", "last.*"
    )
    return existing.select(*LISTINGS, *LOAD_COLUMNS).unionByName(
        new_listings(inserts, now, load_id)
    )


def new_listings(records: DataFrame, now: datetime, load_id: str) -> DataFrame:
    """Convert records to the listings schema. Expects one valid record per new advert."""
    values = {
        **{
            name: F.col(name)
            for name in (*ADVERT_KEY, *INSERTED_COLUMNS, *UPDATED_COLUMNS)
        },
        **DEFAULTS,
        "id": new_listing_id(),
        "updated_at": timestamp_literal(now),
        "last_record_id": F.col("record_id"),
        "loaded_by": load_id,
        "load_outcome": "inserted",
    }
    schema = LISTINGS | LOAD_COLUMNS
    return records.select(
        *(
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def count_load_outcomes(
    listings: DataFrame, records: DataFrame, order_by: Column, is_error: Column
) -> DataFrame:
    """Count a load's inserts, updates and errors, per city and in total. Duplicates share an `order_by` value."""
    flagged = records.select(
        *ADVERT_KEY, "city", order_by.alias("place"), is_error.alias("fails")
    )
    insert_counts = (
        flagged.filter("NOT fails")
        .groupBy(*ADVERT_KEY)
        .agg(F.min_by("city", "place").alias("city"))
        .join(listings, ADVERT_KEY, "left_anti")
        .groupBy("city")
        .agg(F.count("*").alias("inserted"))
    )
    count_exprs = (
        F.count_if(~F.col("fails")).alias("accepted"),
        F.count_if("fails").alias("errors"),
    )
    record_counts = (
        flagged.select("city", "place", "fails")
        .distinct()
        .groupBy("city")
        .agg(*count_exprs)
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    counts = aggregate_grouping_sets(
        record_counts.unionByName(insert_counts, allowMissingColumns=True),
        {"city": ["city"], "total": []},
        sum_or_zero("inserted").alias("inserted"),
        (sum_or_zero("accepted") - sum_or_zero("inserted")).alias("updated"),
        sum_or_zero("errors").alias("errors"),
    )
    return counts.select(
        (F.col("scope") == "total").alias("is_total"),
        "city",
        "inserted",
        "updated",
        "errors",
    )
