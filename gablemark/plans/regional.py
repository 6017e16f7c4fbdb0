"""Official sale prices and incomes per region, and how asking prices compare with them.

`postal_areas` is joined without a broadcast hint: Spark auto-broadcasts it because its files are small. If it
outgrows the threshold, Spark falls back to a shuffle join and splits skewed partitions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import last_months
from gablemark.functions.listing import (
    area_code,
    has_plausible_price,
    has_price,
    is_active,
)
from gablemark.functions.numbers import mean, percent_change
from gablemark.operators.aggregates import aggregate_with_quantiles
from gablemark.operators.filters import snapshot_as_of
from gablemark.sources import statistics
from gablemark.sources.statistics import (
    house_price_records,
    neighborhood_incomes,
    official_prices,
)
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

LARGE_CITIES = ("Amsterdam", "Rotterdam", "Utrecht", "Den Haag")

# National baseline used when there are no house price records.
FALLBACK_BASELINE_PRICE = 350_000

# Granularity -> (regex for the period code suffix after the year, months per period).
GRANULARITIES = {
    "year": ("JJ00", 12),
    "quarter": ("KW0[1-4]", 3),
    "month": ("MM(0[1-9]|1[0-2])", 1),
}
_YEAR_PATTERN = "^[1-9][0-9]{3}"


def decode_period(period: Column) -> Column:
    """Parse a code like 2023JJ00, 2023KW02 or 2023MM11 into `granularity` and `period_start`; null if invalid."""
    year, period_number = (
        F.substring(period, start, length).try_cast("int")
        for start, length in ((1, 4), (7, 2))
    )
    period_offset = F.greatest(period_number - 1, F.lit(0))

    def decode_granularity(name: str, suffix: str, months: int) -> Column:
        start = F.add_months(
            F.make_date(year, F.lit(1), F.lit(1)), period_offset * months
        )
        fields = F.struct(F.lit(name).alias("granularity"), start.alias("period_start"))
        return F.when(period.rlike(rf"{_YEAR_PATTERN}{suffix}\z"), fields)

    return F.coalesce(
        *(decode_granularity(name, *rule) for name, rule in GRANULARITIES.items())
    )


def regional_statistics_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load house price responses into a typed regional statistics table, skipping failed and malformed ones."""
    records = house_price_records(read_table(spark, data_dir, "stat_responses"))
    typed_records = records.withColumn(
        "decoded", decode_period(F.col("period"))
    ).select(
        "response_id",
        "record_no",
        "region",
        "period",
        "decoded.*",
        "avg_sale_price",
        "transaction_count",
        F.lit(statistics.SOURCE).alias("source"),
        "collected_at",
    )
    return (
        Warehouse(spark, output_dir)
        .table("statistics/regional")
        .replace(typed_records)
        .read()
    )


def mean_prices_by_region(responses: DataFrame) -> DataFrame:
    """Return the house price record count and mean price per raw region code, including null."""
    by_region = house_price_records(responses).groupBy(
        F.col("padded_region").alias("region")
    )
    return by_region.agg(
        F.count("*").alias("record_count"), F.avg("avg_sale_price").alias("region_mean")
    )


def national_baseline(regions: DataFrame) -> Column:
    """Average `mean_prices_by_region` in a scalar subquery, unweighted so that large regions do not dominate."""
    mean_of_means = F.avg(F.when(F.col("region").isNotNull(), F.col("region_mean")))
    default = F.when(F.count("*") == 0, FALLBACK_BASELINE_PRICE).otherwise(
        statistics.DEFAULT_SALE_PRICE
    )
    return regions.agg(F.coalesce(mean_of_means, default)).scalar()


def regional_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's mean official sale price across all periods, with the national baseline."""
    regions = materialize(
        mean_prices_by_region(read_table(spark, data_dir, "stat_responses"))
    )
    return regions.filter(F.col("region").isNotNull()).withColumn(
        "national_baseline", national_baseline(regions)
    )


def regional_statistics_for_cities(
    spark: SparkSession, data_dir: str, *, cities: Sequence[str] = LARGE_CITIES
) -> DataFrame:
    """Return the latest official price and transaction count per period for the regions containing `cities`."""
    areas = read_table(spark, data_dir, "postal_areas").filter(
        F.col("city").isin(list(cities))
    )
    regions = areas.select("city", F.col("region_code").alias("region")).distinct()
    metrics = F.struct("avg_sale_price", "transaction_count", "collected_at")
    return (
        house_price_records(read_table(spark, data_dir, "stat_responses"))
        .filter(F.col("period").isNotNull())
        .join(regions, "region")
        .groupBy("city", "region", "period")
        .agg(F.max_by(metrics, statistics.arrival_order()).alias("latest"))
        .select("city", "region", "period", "latest.*")
    )


def regional_coverage_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = statistics.FALLBACK_PERIODS,
) -> DataFrame:
    """Return the official price for every known region in each period, filling missing prices with a default."""
    regions = (
        read_table(spark, data_dir, "postal_areas")
        .select(F.col("region_code").alias("region"))
        .distinct()
    )
    return (
        regions.withColumn("period", F.explode(F.lit(list(periods))))
        .join(
            official_prices(read_table(spark, data_dir, "stat_responses")),
            ["region", "period"],
            "left",
        )
        .select(
            "region",
            "period",
            F.coalesce("official_price", F.lit(statistics.DEFAULT_SALE_PRICE)).alias(
                "avg_sale_price"
            ),
            F.col("official_price").isNull().alias("is_default"),
        )
    )


def regional_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each region's official price for every year, quarter and month."""
    # Each window partition is bounded to one row per four-digit year.
    period_window = Window.partitionBy("region", F.substring("period", 5, 4))
    prior_year_window = period_window.orderBy(
        F.substring("period", 1, 4).try_cast("int")
    ).rangeBetween(-1, -1)
    return (
        official_prices(read_table(spark, data_dir, "stat_responses"))
        .filter(
            F.col("region").isNotNull()
            & F.col("period").rlike(rf"{_YEAR_PATTERN}(JJ|KW|MM)[0-9]{{2}}\z")
        )
        .withColumnRenamed("official_price", "avg_sale_price")
        .withColumn("previous_price", F.max("avg_sale_price").over(prior_year_window))
        .withColumn(
            "year_over_year_change",
            percent_change(F.col("avg_sale_price"), F.col("previous_price")),
        )
    )


def with_postal_area(
    listings: DataFrame, areas: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the postal area `columns` onto each listing, replacing existing columns with the same names."""
    keyed_listings = listings.drop(*columns).withColumn("area_code", area_code())
    return keyed_listings.join(areas.select("area_code", *columns), "area_code", how)


def asking_vs_official_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean plausible asking price with the official sale price, per region and year of listing."""
    listings = (
        read_table(spark, data_dir, "listings")
        .filter(has_plausible_price())
        .dropna(subset="listed_date")
    )
    asking_prices = (
        with_postal_area(
            listings, read_table(spark, data_dir, "postal_areas"), "region_code"
        )
        .groupBy(
            F.col("region_code").alias("region"),
            F.year("listed_date").alias("listed_year"),
        )
        .agg(
            F.count("*").alias("listing_count"), mean("price").alias("avg_asking_price")
        )
    )
    return (
        asking_prices.withColumn("period", F.format_string("%dJJ00", "listed_year"))
        .join(
            official_prices(read_table(spark, data_dir, "stat_responses")),
            ["region", "period"],
            "left",
        )
        .withColumn(
            "price_vs_market", F.col("avg_asking_price") / F.col("official_price")
        )
        .drop("period")
    )


def price_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affordability per neighborhood: exact median asking price divided by official per capita income."""
    listings = read_table(spark, data_dir, "listings").filter(has_price())
    areas = read_table(spark, data_dir, "postal_areas").filter(
        F.col("neighborhood_code").isNotNull()
    )
    prices = aggregate_with_quantiles(
        with_postal_area(listings, areas, "neighborhood_code"),
        ["neighborhood_code"],
        F.col("price"),
        {"median_price": 0.5},
        F.count("*").alias("listing_count"),
    )
    incomes = neighborhood_incomes(read_table(spark, data_dir, "stat_responses"))
    ratio = F.col("median_price") / F.col("neighborhood_avg_income")
    return prices.join(incomes, "neighborhood_code", "left").withColumn(
        "price_to_income_ratio", ratio
    )


def postal_demand_indicators(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Compute current months of inventory and the price-to-income ratio for each postal code.

    Monthly sales per postal code are too sparse, so the sales rate is averaged over the last 12 months.
    If `now` is given, inventory is calculated as of that time.
    """
    metrics = aggregate_with_quantiles(
        snapshot_as_of(read_table(spark, data_dir, "listings"), now).filter(
            F.col("postal_code") != ""
        ),
        ["postal_code"],
        F.when(is_active() & has_plausible_price(), F.col("price")),
        {"median_price": 0.5},
        F.count_if(is_active()).alias("total_inventory"),
        (F.count_if(last_months(now or REPORT_TIME, 12).holds("sold_date")) / 12).alias(
            "sales_per_month"
        ),
    )
    metrics_with_area = with_postal_area(
        metrics,
        read_table(spark, data_dir, "postal_areas"),
        "neighborhood_code",
        how="left",
    )
    incomes = neighborhood_incomes(read_table(spark, data_dir, "stat_responses"))
    return metrics_with_area.join(incomes, "neighborhood_code", "left").select(
        *metrics.columns,
        F.try_divide("total_inventory", "sales_per_month").alias("inventory_months"),
        (F.col("median_price") / F.col("neighborhood_avg_income")).alias(
            "price_to_income_ratio"
        ),
    )
