"""Asking price trends by day, season, month and neighborhood."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import (
    Period,
    truncate_to_day,
    last_days,
    last_months,
    timestamp_literal,
    truncate_to_month,
)
from gablemark.functions.listing import has_price, is_plausible, per_m2, report_city
from gablemark.functions.numbers import (
    mean,
    mean_rounded_to_cents,
    percent_change,
    rounded_percent_change,
)
from gablemark.operators.aggregates import aggregate_with_quantiles
from gablemark.operators.filters import filter_by_location
from gablemark.plans.regional import with_postal_area
from gablemark.sources.schemas import MONEY_TYPE
from gablemark.sources.tables import read_table


def daily_asking_prices(listings: DataFrame, period: Period) -> DataFrame:
    """Compute the listing count and mean price, rounded to cents, per city and listing date.

    Listings without a price or outside `period` are grouped under a null `trend_date`.
    """
    is_eligible = has_price() & period.holds("listed_date")
    by_day = listings.groupBy(
        report_city(),
        F.when(is_eligible, truncate_to_day("listed_date")).alias("trend_date"),
    )
    return by_day.agg(
        F.count("*").alias("listing_count"),
        mean_rounded_to_cents("price").alias("avg_price"),
    )


def price_trend_series(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    days: int = 30,
    city: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Return the daily mean asking price per city, including days without listings so that charts show the gaps."""
    period = last_days(now, days)
    listings = filter_by_location(
        read_table(spark, data_dir, "listings"), city, postal_code
    )
    point = F.when(
        F.col("trend_date").isNotNull(),
        F.struct("trend_date", F.struct("listing_count", "avg_price")),
    )
    date_spine = F.sequence(
        F.lit(period.start.date()), F.lit(period.end.date() - timedelta(days=1))
    )
    return (
        daily_asking_prices(listings, period)
        .groupBy("city")
        # The collected list is bounded: each city has at most one point per day in the period.
        .agg(F.map_from_entries(F.collect_list(point)).alias("points"))
        .withColumn("trend_date", F.explode(date_spine))
        .withColumn("point", F.try_element_at("points", "trend_date"))
        .select("city", "trend_date", "point.*")
        .fillna({"listing_count": 0})
    )


def price_trend_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    days: int = 30,
    city: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Return each city's first and last daily mean asking price in the lookback period, and the change between them."""
    period = last_days(now, days)
    listings = filter_by_location(
        read_table(spark, data_dir, "listings"), city, postal_code
    )
    start_price = F.col("start_price")
    end_price = F.col("end_price")
    return (
        daily_asking_prices(
            listings.filter(has_price() & period.holds("listed_date")), period
        )
        .groupBy("city")
        .agg(
            F.min("trend_date").alias("start_date"),
            F.max("trend_date").alias("end_date"),
            F.min_by("avg_price", "trend_date").alias("start_price"),
            F.max_by("avg_price", "trend_date").alias("end_price"),
        )
        .withColumn("change_absolute", (end_price - start_price).cast(MONEY_TYPE))
        .withColumn("change_percentage", rounded_percent_change(end_price, start_price))
    )


def monthly_seasonal_factors(listings: DataFrame) -> DataFrame:
    """Compute the mean asking price per calendar month across all years, and its ratio to the overall mean."""
    global_window = Window.partitionBy()
    overall_mean = F.sum("price_sum").over(global_window) / F.sum("listing_count").over(
        global_window
    )
    return (
        listings.filter(has_price() & F.col("listed_date").isNotNull())
        .groupBy(F.month("listed_date").alias("month_no"))
        .agg(
            F.count("*").alias("listing_count"),
            F.sum("price").cast("double").alias("price_sum"),
        )
        .withColumn("avg_price", F.col("price_sum") / F.col("listing_count"))
        .withColumn("seasonal_factor", F.col("avg_price") / overall_mean)
        .drop("price_sum")
    )


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calendar month's mean asking price with the overall mean."""
    return monthly_seasonal_factors(read_table(spark, data_dir, "listings"))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month volatility of each city's median price per square metre."""
    listings = read_table(spark, data_dir, "listings").filter(
        is_plausible() & F.col("listed_date").isNotNull()
    )
    listings = listings.withColumns(
        {"city": report_city(), "month": truncate_to_month("listed_date")}
    )
    monthly_medians = aggregate_with_quantiles(
        listings, ["city", "month"], per_m2("price"), {"level": 0.5}
    )
    city_window = Window.partitionBy("city").orderBy("month")
    is_consecutive_month = F.lag("month").over(city_window) == F.add_months("month", -1)
    change = F.when(
        is_consecutive_month,
        percent_change(F.col("level"), F.lag("level").over(city_window)),
    )
    return (
        monthly_medians.withColumn("change", change)
        .groupBy("city")
        .agg(
            F.count("*").alias("month_count"),
            F.count("change").alias("change_count"),
            F.stddev_samp("change").alias("volatility"),
            F.min("change").alias("worst_change"),
        )
    )


def neighborhood_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    months: int = 3,
    city: str | None = None,
    limit: int = 10,
    metric: str = "price_growth",
) -> DataFrame:
    """Return each city's top neighborhoods by `metric`.

    Only neighborhoods with new listings in both the last `months` months and the preceding period are ranked.
    `metric` is `price_growth` (change in mean asking price between the periods), or the recent period's `avg_price`,
    `price_per_m2` or `sold_share` (the percentage of its new listings that have sold).
    """
    listings = read_table(spark, data_dir, "listings")
    eligible_listings = listings.filter(
        has_price() & last_months(now, 2 * months).holds("listed_date")
    )
    areas = filter_by_location(read_table(spark, data_dir, "postal_areas"), city)
    is_recent = last_months(now, months).holds("listed_date")
    recent_price = F.when(is_recent, F.col("price"))
    prior_price = F.when(~is_recent, F.col("price"))
    # Cross-multiply the ratio of the two means to avoid intermediate rounding.
    growth = rounded_percent_change(
        F.sum(recent_price) * F.count(prior_price),
        F.sum(prior_price) * F.count(recent_price),
        decimals=1,
    )
    metrics = {
        "price_growth": growth,
        "avg_price": mean(recent_price),
        "price_per_m2": F.avg(
            F.when(is_recent & (F.col("size_m2") > 0), per_m2("price"))
        ),
        "sold_share": F.try_divide(
            100 * F.count_if(is_recent & (F.col("sold_date") < timestamp_literal(now))),
            F.count(recent_price),
        ),
    }
    if metric not in metrics:
        raise ValueError(f"The metric must be one of {', '.join(metrics)}.")
    rank_window = Window.partitionBy("city").orderBy(F.desc(metric), "neighborhood")
    return (
        with_postal_area(eligible_listings, areas, "city", "neighborhood")
        .groupBy("city", "neighborhood")
        .agg(
            metrics[metric].alias(metric),
            F.count(recent_price).alias("recent_count"),
            F.count(prior_price).alias("earlier_count"),
        )
        .filter("recent_count > 0 AND earlier_count > 0")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= limit)
        .select(
            "city", "neighborhood", "rank_no", metric, "recent_count", "earlier_count"
        )
    )
