"""The warehouse listings table, which is the target of every load."""

import re
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.dates import timestamp_literal, truncate_to_week
from gablemark.operators.upsert import (
    LOAD_COLUMNS,
    get_first_and_last_records,
    record_load_id,
    upsert,
)
from gablemark.sources.schemas import ADVERT_KEY, LISTINGS
from gablemark.sources.tables import read_table
from gablemark.storage.table import Table, Warehouse

WEEK_COLUMN = "scraped_week"


class ListingTable:
    """A warehouse's listings table, partitioned by `scraped_at` week.

    Until the first write, reads fall back to the listings in `data_dir`, which are not needed afterwards. Later
    updates rewrite only the partitions for the weeks in which the changed adverts were last scraped. These are
    mostly recent, so historical partitions are left untouched.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.warehouse = warehouse
        self.table = warehouse.table(
            "listings", partition_by=WEEK_COLUMN, sort_by="source_id"
        )
        self._data_dir = data_dir

    def read(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        input_df = read_table(self.warehouse.spark, self._data_dir, "listings")
        missing_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in LOAD_COLUMNS.items()
            if name not in input_df.columns
        }
        return _with_week_partition(input_df.withColumns(missing_cols))

    def read_with_outcome(self, load_time: datetime) -> DataFrame:
        """Read all listings with their `outcome` for the record load at `load_time`: inserted, updated or unchanged."""
        outcome = F.when(
            F.col("loaded_by").startswith(record_load_id(load_time)),
            F.col("load_outcome"),
        )
        return self.read().withColumn(
            "outcome", F.coalesce(outcome, F.lit("unchanged"))
        )

    def create(self) -> None:
        """Create the table from the input listings if it does not exist."""
        if not self.table.exists():
            self.table.replace(self.read())

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        run_id: str | None = None,
    ) -> None:
        """Atomically apply `transform`, which must only update or insert listings that match `keys`."""
        if self.table.exists():
            self.table.update(
                keys, lambda listings: _with_week_partition(transform(listings)), run_id
            )
        else:
            self.table.replace(_with_week_partition(transform(self.read())), run_id)

    def insert(self, listings: DataFrame) -> None:
        """Append listings. Their keys must not already exist in the table."""
        new_listings = _with_week_partition(listings)
        self.table.append(
            new_listings
            if self.table.exists()
            else self.read().unionByName(new_listings)
        )

    def upsert(
        self,
        records: DataFrame,
        order_by: Column,
        load_time: datetime,
        load_id: str,
        all_new: bool = False,
    ) -> None:
        """Upsert validated records in ascending `order_by` order. Idempotent per `load_id`. See `operators.upsert`."""
        changes = get_first_and_last_records(records, order_by)
        self.update(
            changes.select(*ADVERT_KEY),
            lambda target: upsert(target, changes, load_time, load_id, all_new),
            load_id,
        )

    def load_log(self, name: str, sort_by: str | None = None) -> Table:
        """Return a log table that a load appends to before committing the listings, using the same run id for both.

        If the previous load failed between the two commits, this method rolls back its log rows.
        """
        log_table = self.warehouse.table(name, sort_by=sort_by)
        if (load_id := log_table.last_run()) and not self.table.has_run(load_id):
            log_table.drop_run(load_id)
        return log_table.compact()

    def derivation_id(self, settings: str = "") -> str:
        """Generate a run id for refreshing a derived table to the current listings version."""
        return f"{self.table.version()} {uuid4().hex} {settings}"


def get_source_version(table: Table, settings: str = "") -> int | None:
    """Return the listings version `table` was last refreshed from, or None if not refreshed with these `settings`."""
    match = re.fullmatch(
        rf"(\d+) \w+ {re.escape(settings)}", table.last_changed_by() or ""
    )
    return int(match[1]) if match else None


def _with_week_partition(listings: DataFrame) -> DataFrame:
    return listings.select(
        *LISTINGS, *LOAD_COLUMNS, truncate_to_week("scraped_at").alias(WEEK_COLUMN)
    )


def filter_scraped_since(listings: DataFrame, start: datetime) -> DataFrame:
    """Return listings last scraped at or after `start`, pruning earlier partitions if the input is partitioned."""
    if WEEK_COLUMN in listings.columns:
        listings = listings.filter(
            F.col(WEEK_COLUMN) >= F.trunc(F.lit(start.date()), "week")
        )
    return listings.filter(F.col("scraped_at") >= timestamp_literal(start))
