"""Incrementally refresh the daily and weekly marts from the listings table, so cost scales with the changed data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, RUN_INTERVAL
from gablemark.functions.dates import truncate_to_day, timestamp_literal
from gablemark.functions.listing import has_price, has_price_and_size
from gablemark.operators.joins import join_lookup
from gablemark.plans.listings import load_records
from gablemark.plans.marts import daily_prices, weekly_prices, with_weekly_change
from gablemark.session import run_in_parallel
from gablemark.sources.tables import read_table
from gablemark.storage.listing_table import (
    WEEK_COLUMN,
    ListingTable,
    get_source_version,
)
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse


class ListingMarts:
    """The `daily_prices` and `weekly_prices` marts, partitioned by day and by week.

    A state table stores a checksum of each period's source listings, as of one version of the listings table. A
    refresh reads only the weekly partitions rewritten since then, and replaces the periods whose checksum changed.
    This detects both the old and the new period of a listing that moved, after any number of loads. Checksums are
    written last, so an interrupted refresh is retried on the next run.
    """

    def __init__(self, listings: ListingTable):
        self._listings = listings.table
        self._new_id = listings.derivation_id
        warehouse = listings.warehouse
        self.daily = warehouse.table(
            "marts/daily_price_stats", partition_by="stat_date"
        )
        self.weekly = warehouse.table("marts/weekly_trends", partition_by="week_start")
        self._checksums = warehouse.table("state/mart_checksums")

    def refresh(self) -> None:
        current_version = self._listings.version()
        checksum_version = get_source_version(self._checksums)
        # Checksums are invalid for a mart written by another job or by an interrupted refresh of an earlier version.
        mart_versions = [get_source_version(mart) for mart in (self.daily, self.weekly)]
        if not (
            checksum_version
            and all(
                version and (version <= checksum_version or version == current_version)
                for version in mart_versions
            )
        ):
            self._checksums.replace(self._build(), self._new_id())
        elif checksum_version != current_version:
            self._checksums.replace(self._catch_up(checksum_version), self._new_id())

    def _build(self) -> DataFrame:
        listings = self._listings.read()
        steps = [
            lambda: self.daily.replace(daily_prices(listings), self._new_id()),
            lambda: self.weekly.replace(
                with_weekly_change(weekly_prices(listings)), self._new_id()
            ),
        ]
        run_in_parallel(listings.sparkSession, steps)
        return _checksums(listings)

    def _catch_up(self, since_version: int) -> DataFrame:
        rewritten_weeks = self._listings.partitions_changed_since(since_version)
        listings = self._listings.read(rewritten_weeks)
        stored_checksums = self._checksums.read()
        new_checksums = materialize(_checksums(listings))
        was_rewritten = _is_in_days(F.col(WEEK_COLUMN), rewritten_weeks)
        unmatched = (
            new_checksums.union(stored_checksums.filter(was_rewritten))
            .groupBy(*new_checksums.columns)
            .count()
            .filter("count = 1")
        )
        # Safe to collect: the row count scales with calendar days and weeks, not with the number of listings.
        changed_periods = unmatched.select(
            "mart", F.col("period").cast("string")
        ).collect()
        days, weeks = (
            {period for mart, period in changed_periods if mart == name}
            for name in ("daily", "weekly")
        )

        def refresh_days() -> None:
            if days:
                daily_stats = daily_prices(
                    listings.filter(_is_in_days(truncate_to_day("scraped_at"), days))
                )
                self.daily.replace_partitions(days, daily_stats, self._new_id())

        run_in_parallel(
            listings.sparkSession, [refresh_days, lambda: self._refresh_weeks(weeks)]
        )
        return new_checksums.union(stored_checksums.filter(~was_rewritten))

    def _refresh_weeks(self, weeks: set[str]) -> None:
        """Replace the given weekly partitions, and any later ones where a postal code's `prev_week_price` changes."""
        if not weeks:
            return
        recomputed = materialize(weekly_prices(self._listings.read(weeks)))
        stored = self.weekly.read()
        is_replaced = _is_in_days(F.col("week_start"), weeks)
        postal_codes = materialize(
            recomputed.union(stored.filter(is_replaced)[recomputed.columns])
            .select("postal_code")
            .distinct()
        )
        other_weeks = stored.filter(~is_replaced)
        history = join_lookup(other_weeks, postal_codes, ["postal_code"], "left_semi")
        history = history.withColumnRenamed("prev_week_price", "compared_with")
        trends = materialize(
            with_weekly_change(
                recomputed.unionByName(history, allowMissingColumns=True)
            )
        )
        affected_weeks = weeks | self.weekly.partitions_of(
            trends.filter("NOT prev_week_price <=> compared_with")
        )
        merged = trends.select(*stored.columns).union(
            join_lookup(other_weeks, postal_codes, ["postal_code"], "left_anti")
        )
        self.weekly.replace_partitions(
            affected_weeks,
            merged.filter(_is_in_days(F.col("week_start"), affected_weeks)),
            self._new_id(),
        )


def listing_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME
) -> DataFrame:
    """Load the scraped records and refresh both marts, rewriting only the partitions that each load affects.

    Records load in two batches: the backlog that landed before the run preceding `now`, then the rest. Returns both
    marts, which match a full rebuild from the loaded listings. The job is idempotent.
    """
    listings = ListingTable(Warehouse(spark, output_dir), data_dir)
    listings.create()
    marts = ListingMarts(listings)
    marts.refresh()
    records = read_table(spark, data_dir, "scraped_records")
    in_backlog = F.col("landed_at") < timestamp_literal(now - RUN_INTERVAL)
    for batch in (records.filter(in_backlog), records.filter(~in_backlog)):
        load_records(listings, batch, now)
        marts.refresh()

    daily = marts.daily.read().withColumnRenamed("stat_date", "period_start")
    weekly = marts.weekly.read().withColumnsRenamed(
        {"week_start": "period_start", "new_listings": "listing_count"}
    )
    return daily.select(F.lit("daily").alias("mart"), "*").unionByName(
        weekly.withColumn("mart", F.lit("weekly")), allowMissingColumns=True
    )


def _checksums(listings: DataFrame) -> DataFrame:
    """Compute a checksum per mart and period by summing the row hashes of its input columns."""

    def build_hash_struct(
        mart: str, period: Column, condition: Column, *columns: str
    ) -> Column:
        # Include null flags: Spark's hash skips nulls, so a value shifting to the next column would go undetected.
        row_hash = F.xxhash64(
            *(part for name in columns for part in (F.col(name).isNull(), F.col(name)))
        )
        return F.when(
            condition,
            F.struct(
                F.lit(mart).alias("mart"),
                period.alias("period"),
                row_hash.alias("hash"),
            ),
        )

    daily_inputs = ("postal_code", "city", "property_type", "price", "size_m2")
    daily = build_hash_struct(
        "daily", truncate_to_day("scraped_at"), has_price_and_size(), *daily_inputs
    )
    weekly = build_hash_struct(
        "weekly", F.col(WEEK_COLUMN), has_price(), "postal_code", "price"
    )
    hashes = listings.select(
        WEEK_COLUMN, F.inline(F.array_compact(F.array(daily, weekly)))
    )
    return hashes.groupBy(WEEK_COLUMN, "mart", "period").agg(
        F.sum(F.col("hash").cast("decimal(20,0)")).alias("checksum")
    )


def _is_in_days(day: Column, days: set[str]) -> Column:
    return day.cast("string").isin(sorted(days))
