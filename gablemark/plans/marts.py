"""The price marts: daily statistics, weekly trends and market metrics per postal code.

Each mart aggregates before applying window functions, so a window partition holds one row per day or week
regardless of how many listings a postal code has.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME
from gablemark.functions.dates import (
    truncate_to_day,
    timestamp_literal,
    truncate_to_week,
)
from gablemark.functions.listing import (
    days_on_market,
    has_price,
    has_price_and_size,
    is_active,
    per_m2,
)
from gablemark.functions.numbers import is_finite, mean, percent_change
from gablemark.operators.aggregates import aggregate_with_quantiles
from gablemark.plans.regional import with_postal_area
from gablemark.sources.statistics import neighborhood_incomes
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

# The refresh window starts three days and ends one hour before the run time.
REFRESH_START = timedelta(days=3)
REFRESH_END = timedelta(hours=1)
FIRST_BUILD_TIME = datetime(2024, 11, 9, 12)


def daily_prices(listings: DataFrame) -> DataFrame:
    """Compute price and size statistics per last-seen date, postal code, city and property type."""
    keys = ["stat_date", "postal_code", "city", "property_type"]
    return aggregate_with_quantiles(
        listings.filter(has_price_and_size()).withColumn(
            "stat_date", truncate_to_day("scraped_at")
        ),
        keys,
        F.col("price"),
        {"median_price": 0.5},
        F.count("*").alias("listing_count"),
        mean("price").alias("avg_price"),
        F.avg(per_m2("price")).alias("avg_price_per_m2"),
        F.avg("size_m2").alias("avg_size_m2"),
    ).select(
        *keys,
        "listing_count",
        "avg_price",
        "median_price",
        "avg_price_per_m2",
        "avg_size_m2",
    )


def daily_price_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the daily price mart from the listings that have a price and a size. The median is exact."""
    mart = Warehouse(spark, output_dir).table("marts/daily_price_stats")
    return mart.replace(daily_prices(read_table(spark, data_dir, "listings"))).read()


def daily_sightings(records: DataFrame) -> DataFrame:
    """Compute the count and mean prices of deduplicated records per day, postal code and property type."""
    keys = [
        truncate_to_day("scraped_at").alias("stat_date"),
        "postal_code",
        "property_type",
    ]
    finite_price = F.when(is_finite(F.col("price")), F.col("price")).alias("price")
    return (
        records.filter(F.col("scraped_at").isNotNull())
        .select("record_id", *keys, finite_price, "size_m2")
        .distinct()
        .groupBy("stat_date", "postal_code", "property_type")
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("price").alias("avg_price"),
            F.avg(per_m2("price")).alias("avg_price_per_m2"),
        )
    )


def days_to_refresh(now: datetime) -> list[date]:
    """Return the days that fall entirely within the refresh window."""
    start = now - REFRESH_START
    end = now - REFRESH_END
    first_day = (
        start.date() if start.time() == time() else start.date() + timedelta(days=1)
    )
    return [
        first_day + timedelta(days=offset)
        for offset in range((end.date() - first_day).days)
    ]


def daily_price_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
    first_built_at: datetime = FIRST_BUILD_TIME,
) -> DataFrame:
    """Refresh recent partitions of the daily scraped records mart to include late-arriving records.

    Only days in the refresh window are recomputed and replaced; late records for earlier days are ignored.
    If the mart does not exist, it is first built from the records that landed before `first_built_at`.
    """
    mart = Warehouse(spark, output_dir).table(
        "marts/daily_sightings", partition_by="stat_date"
    )
    records = read_table(spark, data_dir, "scraped_records")
    if not mart.exists():
        mart.replace(
            daily_sightings(
                records.filter(F.col("landed_at") < timestamp_literal(first_built_at))
            )
        )
    days = days_to_refresh(now)
    records_in_window = records.filter(
        (F.col("landed_at") < timestamp_literal(now))
        & truncate_to_day("scraped_at").between(days[0], days[-1])
    )
    mart.replace_partitions(
        {day.isoformat() for day in days}, daily_sightings(records_in_window)
    )
    return mart.read().withColumn("refreshed", F.col("stat_date").isin(days))


def weekly_prices(listings: DataFrame) -> DataFrame:
    """Compute the count and mean price of priced listings per last-seen week and postal code."""
    return (
        listings.filter(has_price())
        .groupBy(truncate_to_week("scraped_at").alias("week_start"), "postal_code")
        .agg(F.count("*").alias("new_listings"), mean("price").alias("avg_price"))
    )


def with_weekly_change(weekly_stats: DataFrame) -> DataFrame:
    """Add the mean price of each postal code's previous available week and the percentage change from it."""
    previous_price = F.lag("avg_price").over(
        Window.partitionBy("postal_code").orderBy("week_start")
    )
    change = percent_change(F.col("avg_price"), F.col("prev_week_price"))
    return weekly_stats.withColumn("prev_week_price", previous_price).withColumn(
        "price_change_pct", change
    )


def weekly_trends(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the weekly mart: listing count, mean price and week-over-week price change per postal code."""
    trends = with_weekly_change(weekly_prices(read_table(spark, data_dir, "listings")))
    return (
        Warehouse(spark, output_dir).table("marts/weekly_trends").replace(trends).read()
    )


def market_metrics(listings: DataFrame) -> DataFrame:
    """Compute supply, sales, inventory and prices per postal code, for each day with a new listing or sale.

    Each listing produces one listing event and at most one sale event. Listings sold before their listed date are
    excluded, so the running inventory is never negative.
    """
    is_new = F.col("movement") == 0
    events = (
        listings.dropna(subset=["postal_code", "listed_date"])
        .filter(is_active() | days_on_market().isNotNull())
        .select(
            "*",
            F.posexplode(
                F.array(truncate_to_day("listed_date"), truncate_to_day("sold_date"))
            ).alias("movement", "metric_date"),
        )
        .filter(F.col("metric_date").isNotNull())
        .withColumn("price", F.when(is_new & has_price(), F.col("price")))
    )
    daily_stats = aggregate_with_quantiles(
        events,
        ["postal_code", "metric_date"],
        F.col("price"),
        {"median_price": 0.5},
        F.min("city").alias("city"),
        F.count_if(is_new).alias("new_listings_count"),
        F.count_if(~is_new).alias("sold_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.when(has_price_and_size(), per_m2("price"))).alias("avg_price_per_m2"),
        F.avg(F.when(~is_new, days_on_market())).alias("avg_days_on_market"),
    )
    cumulative_window = (
        Window.partitionBy("postal_code")
        .orderBy("metric_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inventory = (
        F.sum(F.col("new_listings_count") - F.col("sold_count"))
        .over(cumulative_window)
        .alias("total_inventory")
    )
    count_columns = ["new_listings_count", "sold_count", inventory]
    price_columns = ["min_price", "max_price", "median_price", "avg_price_per_m2"]
    return daily_stats.select(
        "postal_code",
        "metric_date",
        "city",
        *count_columns,
        *price_columns,
        "avg_days_on_market",
    )


def market_metrics_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the market metrics mart, which has one row per postal code and day."""
    metrics = market_metrics(read_table(spark, data_dir, "listings"))
    return (
        Warehouse(spark, output_dir)
        .table("marts/market_metrics")
        .replace(metrics)
        .read()
    )


def new_prices_by_day(listings: DataFrame) -> DataFrame:
    """Compute the count and total price of priced listings per postal code and listed date."""
    return (
        listings.filter(
            has_price()
            & F.col("postal_code").isNotNull()
            & F.col("listed_date").isNotNull()
        )
        .groupBy("postal_code", truncate_to_day("listed_date").alias("metric_date"))
        .agg(
            F.count("*").alias("listing_count"),
            F.sum("price").cast("double").alias("price_sum"),
        )
    )


def postal_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling 30- and 90-day mean prices with the preceding periods, per postal code and listed date."""
    return _with_day_number(
        new_prices_by_day(read_table(spark, data_dir, "listings"))
    ).select(
        "postal_code",
        "metric_date",
        "listing_count",
        _rolling_price(30).alias("avg_price_30d"),
        _trend(30),
        _trend(90),
    )


def market_metrics_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Write the complete market metrics table: prices, trends, volumes and demand per postal code and day.

    Enriches `market_metrics` with rolling price trends, months of inventory based on the last 30 days of sales,
    and the ratio of median price to neighborhood income. A rerun overwrites the table.
    """
    listings, areas, responses = (
        read_table(spark, data_dir, name)
        for name in ("listings", "postal_areas", "stat_responses")
    )
    incomes = materialize(
        areas.join(neighborhood_incomes(responses), "neighborhood_code")
    )
    # Trends also include listings sold before their listed date, whose dates may have no row in `market_metrics`.
    daily_stats = _with_day_number(
        market_metrics(listings).unionByName(
            new_prices_by_day(listings), allowMissingColumns=True
        )
    )
    metrics = with_postal_area(
        daily_stats, incomes, "neighborhood_avg_income", how="left"
    ).select(
        F.concat_ws(" ", "metric_date", "postal_code").alias("id"),
        *(
            "postal_code",
            "city",
            "metric_date",
            "avg_price_per_m2",
            "median_price",
            "min_price",
            "max_price",
        ),
        _trend(30),
        _trend(90),
        *("new_listings_count", "sold_count", "total_inventory", "avg_days_on_market"),
        (F.col("median_price") / F.col("neighborhood_avg_income")).alias(
            "price_to_income_ratio"
        ),
        F.try_divide("total_inventory", _rolling_sum("sold_count", 30)).alias(
            "inventory_months"
        ),
        timestamp_literal(now).alias("calculated_at"),
    )
    table = Warehouse(spark, output_dir).table("marts/market_metrics_complete")
    return table.replace(metrics.dropna(subset="total_inventory")).read()


def _with_day_number(daily_stats: DataFrame) -> DataFrame:
    return daily_stats.withColumn("day_number", F.unix_date("metric_date"))


def _rolling_sum(column: str, days: int, skip: int = 0) -> Column:
    window = Window.partitionBy("postal_code").orderBy("day_number")
    return F.sum(column).over(window.rangeBetween(1 - days - skip, -skip))


def _rolling_price(days: int, skip: int = 0) -> Column:
    return _rolling_sum("price_sum", days, skip) / _rolling_sum(
        "listing_count", days, skip
    )


def _trend(days: int) -> Column:
    return percent_change(_rolling_price(days), _rolling_price(days, skip=days)).alias(
        f"price_trend_{days}d"
    )
