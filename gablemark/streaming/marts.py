"""Streaming jobs that incrementally aggregate scraped records: prices, trends, quality and freshness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import RUN_HOURS
from gablemark.functions.dates import (
    truncate_to_day,
    truncate_to_run_interval,
    truncate_to_week,
)
from gablemark.functions.listing import has_price
from gablemark.functions.numbers import is_finite
from gablemark.plans.marts import REFRESH_START, daily_prices, with_weekly_change
from gablemark.plans.quality import quality_conditions
from gablemark.sources.tables import stream_table
from gablemark.storage.table import Table, Warehouse
from gablemark.streaming.batches import for_each_batch, stored_rows

DAILY_COLUMNS = (
    "stat_date date, postal_code string, city string, property_type string, listing_count bigint, "
    "avg_price double, median_price double, avg_price_per_m2 double, avg_size_m2 double"
)
WEEKLY_COLUMNS = (
    "week_start date, postal_code string, new_listings bigint, price_sum double"
)
QUALITY_COLUMNS = (
    "period_start timestamp_ntz, source string, total bigint, with_price bigint, with_size bigint, "
    "with_postal bigint, outlier_count bigint"
)
FRESHNESS_COLUMNS = (
    "period_start timestamp_ntz, source string, deliveries bigint, stale_deliveries bigint, "
    "timed_deliveries bigint, delay_seconds bigint, max_delay_seconds bigint"
)

_DELIVERY_KEYS = ("week", "period_start", "source")


def maintain_aggregate_mart(
    records_df: DataFrame,
    warehouse: Warehouse,
    mart_name: str,
    group_keys: Sequence[str],
    sum_exprs: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
    count_repeats: bool = False,
) -> Table:
    """Incrementally aggregate a stream into a mart of sums and maxima, grouped by `group_keys`.

    The first key is the time period used for partitioning. Each batch is merged with the stored totals of the
    affected partitions, so no record is reprocessed and late data is never dropped. Unless `count_repeats` is set,
    records are deduplicated by `record_id` against a state table.
    """
    period_column, max_exprs = group_keys[0], max_exprs or {}
    state_table = warehouse.table(f"state/{mart_name}", partition_by=period_column)
    mart = warehouse.table(f"marts/{mart_name}", partition_by=period_column)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not count_repeats:
            batch_df = state_table.append_unseen(
                batch_df.distinct(), ["record_id"], batch_id
            ).read_run(batch_id)
        partials_df = batch_df.drop("record_id")
        affected_partitions = ()
        if mart.exists():
            affected_partitions = mart.partitions_of(partials_df)
            partials_df = partials_df.unionByName(mart.read(affected_partitions))
        totals_df = partials_df.groupBy(*group_keys).agg(
            *(F.sum(c).alias(c) for c in sum_exprs),
            *(F.max(c).alias(c) for c in max_exprs),
        )
        mart.replace_partitions(affected_partitions, totals_df, batch_id)

    metrics_df = records_df.withColumns({**sum_exprs, **max_exprs}).select(
        "record_id", *group_keys, *sum_exprs, *max_exprs
    )
    for_each_batch(metrics_df, warehouse, mart_name, write_batch)
    return mart


def stream_daily_price_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily price statistics from the record stream, accepting each day's records for three days.

    Lateness is based on each record's own `landed_at`. A watermark advances with other records, which would make
    the result depend on batch boundaries. An exact median requires the underlying rows, so each batch recomputes
    the few days it affects.
    """
    warehouse = Warehouse(spark, output_dir)
    state_table = warehouse.table("state/live_daily_prices", partition_by="stat_date")
    mart = warehouse.table("marts/live_daily_prices", partition_by="stat_date")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        state_table.append_unseen(batch_df.distinct(), ["record_id"], batch_id)
        affected_partitions = state_table.partitions_of(state_table.read_run(batch_id))
        mart.replace_partitions(
            affected_partitions,
            daily_prices(state_table.read(affected_partitions)),
            batch_id,
        )

    records_df = (
        stream_table(spark, data_dir, "scraped_records", files_per_batch)
        .withColumn("stat_date", truncate_to_day("scraped_at"))
        .filter(_has_valid_price() & (F.col("size_m2") > 0))
        .filter(
            F.datediff(truncate_to_day("landed_at"), "stat_date") < REFRESH_START.days
        )
        .select(
            "record_id",
            "stat_date",
            "scraped_at",
            "postal_code",
            "city",
            "property_type",
            "price",
            "size_m2",
        )
    )
    for_each_batch(records_df, warehouse, "live_daily_prices", write_batch)
    return stored_rows(mart, DAILY_COLUMNS)


def stream_weekly_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly prices per postal code from the record stream, accepting arbitrarily late records.

    The week-over-week change is computed at read time, so a late record only rewrites its own week's partition.
    """
    records_df = (
        stream_table(spark, data_dir, "scraped_records", files_per_batch)
        .filter(_has_valid_price() & F.col("scraped_at").isNotNull())
        .withColumn("week_start", truncate_to_week("scraped_at"))
    )
    sum_exprs = {"new_listings": F.lit(1), "price_sum": F.col("price")}
    mart = maintain_aggregate_mart(
        records_df,
        Warehouse(spark, output_dir),
        "live_weekly_prices",
        ["week_start", "postal_code"],
        sum_exprs,
    )
    weekly_df = stored_rows(mart, WEEKLY_COLUMNS).withColumn(
        "avg_price", F.col("price_sum") / F.col("new_listings")
    )
    return with_weekly_change(weekly_df.drop("price_sum"))


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track completeness and outlier counts for incoming records, per source and six-hour delivery window."""
    records_df = _read_delivery_stream(spark, data_dir, files_per_batch).withColumn(
        "price", F.nanvl("price", F.lit(None))
    )
    count_exprs = {
        name: _indicator(condition) for name, condition in quality_conditions().items()
    }
    mart = maintain_aggregate_mart(
        records_df,
        Warehouse(spark, output_dir),
        "live_quality",
        _DELIVERY_KEYS,
        count_exprs,
    )
    return stored_rows(mart, QUALITY_COLUMNS)


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track scrape-to-delivery latency per source and six-hour delivery window.

    A delivery is stale if its latency exceeds the run interval. Every delivery is counted, including duplicates,
    regardless of file arrival order.
    """
    delay_seconds = (F.col("landed_at") - F.col("scraped_at")).cast("bigint")
    sum_exprs = {
        "deliveries": F.lit(1),
        "stale_deliveries": _indicator(delay_seconds > RUN_HOURS * 3600),
        "timed_deliveries": _indicator(delay_seconds.isNotNull()),
        "delay_seconds": delay_seconds,
    }
    records_df = _read_delivery_stream(spark, data_dir, files_per_batch)
    warehouse = Warehouse(spark, output_dir)
    max_exprs = {"max_delay_seconds": delay_seconds}
    mart = maintain_aggregate_mart(
        records_df,
        warehouse,
        "live_freshness",
        _DELIVERY_KEYS,
        sum_exprs,
        max_exprs,
        count_repeats=True,
    )
    return stored_rows(mart, FRESHNESS_COLUMNS).select(
        "period_start",
        "source",
        "deliveries",
        "stale_deliveries",
        (F.try_divide("delay_seconds", "timed_deliveries") / 3600).alias(
            "avg_delay_hours"
        ),
        (F.col("max_delay_seconds") / 3600).alias("max_delay_hours"),
    )


def _read_delivery_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    records_df = stream_table(spark, data_dir, "scraped_records", files_per_batch)
    return records_df.withColumns(
        {
            "week": truncate_to_week("landed_at"),
            "period_start": truncate_to_run_interval("landed_at"),
        }
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _has_valid_price() -> Column:
    return has_price() & is_finite(F.col("price"))
