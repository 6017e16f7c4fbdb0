"""What is on the market: stock, its make-up, how fast it sells, and what that means for a buyer.

Given `now`, a report takes the stock of that moment. Without, it takes the listings as stored, on the default date.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import last_days, last_months
from gablemark.functions.listing import (
    days_on_market,
    has_price,
    is_active,
    is_for_sale,
    is_plausible,
    is_rental,
    per_m2,
    report_city,
    report_property_type,
)
from gablemark.functions.numbers import (
    bucketize,
    clamp,
    mean,
    percent_change,
    rounded_percentage,
)
from gablemark.ml.home_traits import normalized_city
from gablemark.operators.aggregates import aggregate_grouping_sets, aggregate_with_total
from gablemark.operators.filters import snapshot_as_of, filter_by_location
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize

# Labels with their exclusive upper bounds: of prices, of sizes, and of months of inventory.
PRICE_RANGES = {
    "0-300k": 300_000,
    "300k-500k": 500_000,
    "500k-750k": 750_000,
    "750k+": None,
}
SIZE_RANGES = {"0-75m²": 75, "75-120m²": 120, "120-200m²": 200, "200m²+": None}
MARKET_TEMPERATURES = {"Hot": 2, "Balanced": 6, "Cool": None}

# The signs of demand: each one's weight in the score, and the values that mean no demand and the most.
DEMAND_INDICATORS = {
    "absorption_rate": (0.5, 0.0, 0.6),
    "avg_days_on_market": (0.3, 120.0, 14.0),
    "price_growth": (0.2, -5.0, 5.0),
}
DEMAND_MONTHS = 3

# A sign that rests on this many homes lies halfway between its own value and that of the country.
SMALL_SAMPLE_THRESHOLD = 5

# The market that a demand score stands for, with its exclusive upper bound, and the advice in each.
MARKET_TYPES = {"buyer's market": 4, "balanced market": 7, "seller's market": None}
ADVICE = {
    "buyer's market": "Supply outweighs demand: take your time and bid below the asking price.",
    "balanced market": "Supply and demand are in balance: bid close to the asking price.",
    "seller's market": "Homes sell fast: arrange financing first and expect to bid the asking price or more.",
}
NOTABLE_GROWTH_PERCENT = 2
LOW_SALES_THRESHOLD = 10


def inventory_headline(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Stock, the week's new and sold homes, and days on market, for every choice of city and property type."""
    week = last_days(now or REPORT_TIME, 7)
    listings = snapshot_as_of(read_table(spark, data_dir, "listings"), now)
    return aggregate_grouping_sets(
        listings.select(
            report_city(),
            report_property_type(),
            "listed_date",
            "sold_date",
            is_active().alias("active"),
        ),
        {
            "city_type": ["city", "property_type"],
            "city": ["city"],
            "type": ["property_type"],
            "all": [],
        },
        F.count_if("active").alias("total_listings"),
        F.count_if(week.holds("listed_date")).alias("new_this_week"),
        F.count_if(week.holds("sold_date")).alias("sold_this_week"),
        mean(days_on_market()).alias("avg_days_on_market"),
    )


def inventory_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    property_type: str | None = None,
) -> DataFrame:
    """Split each city's unsold listings by price range and by size range. Empty ranges have a row too."""

    def bars(dimension: str, ranges: Mapping[str, int | None]) -> list[Column]:
        return [
            F.struct(
                F.lit(dimension).alias("dimension"),
                F.lit(label).alias("bucket"),
                F.count_if(F.col(dimension) == label).alias("listing_count"),
                F.count(dimension).alias("total"),
            )
            for label in ranges
        ]

    stock = filter_by_location(read_table(spark, data_dir, "listings"), city).filter(
        is_active()
    )
    if property_type:
        stock = stock.filter(report_property_type() == property_type)
    price, size = F.col("price"), F.col("size_m2")
    return (
        stock.select(
            report_city(),
            F.when(price > 0, bucketize(price, PRICE_RANGES)).alias("price"),
            F.when(size > 0, bucketize(size, SIZE_RANGES)).alias("size"),
        )
        .groupBy("city")
        .agg(
            F.array(*bars("price", PRICE_RANGES), *bars("size", SIZE_RANGES)).alias(
                "bars"
            )
        )
        .select("city", F.inline_outer("bars"))
        .withColumn(
            "percentage", rounded_percentage(F.col("listing_count"), F.col("total"))
        )
        .drop("total")
    )


def property_type_shares(listings: DataFrame) -> DataFrame:
    """Count, mean price and market share in percent of each property type in the priced stock; null city is all."""
    stock = listings.filter(is_active() & has_price()).select(
        report_city(), report_property_type(), "price"
    )
    city_total = F.sum("listing_count").over(Window.partitionBy("city"))
    return (
        stock.groupingSets(
            [["city", "property_type"], ["property_type"]], "city", "property_type"
        )
        .agg(F.count("*").alias("listing_count"), mean("price").alias("avg_price"))
        .withColumn("market_share", 100 * F.col("listing_count") / city_total)
    )


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market share and mean price of each property type among a city's unsold listings."""
    return property_type_shares(read_table(spark, data_dir, "listings")).dropna(
        subset="city"
    )


def sales_pace_metrics(stock: str, monthly_sales: str) -> dict[str, Column]:
    """How long the stock would last, the reverse of that, and the market's temperature."""
    months = F.try_divide(stock, monthly_sales)
    return {
        "months_of_inventory": months,
        "absorption_rate": F.try_divide(monthly_sales, stock),
        "market_temperature": bucketize(months, MARKET_TEMPERATURES),
    }


def supply_and_demand(listings: DataFrame, now: datetime) -> DataFrame:
    """Stock against last month's sales, and the direction of new supply, per city and for the country."""
    this_week, week_before = (
        F.count_if(last_days(now, 7, skip).holds("listed_date")) for skip in (0, 7)
    )
    direction = F.when(this_week > week_before, "Increasing").when(
        this_week < week_before, "Decreasing"
    )
    counts = aggregate_with_total(
        listings.select(
            report_city(), "listed_date", "sold_date", is_active().alias("active")
        ),
        "city",
        F.count_if("active").alias("active_listings"),
        F.count_if(last_months(now, 1).holds("sold_date")).alias("sold_last_month"),
        direction.otherwise("Stable").alias("new_listings_trend"),
    )
    pace = sales_pace_metrics("active_listings", "sold_last_month")
    return counts.withColumns(pace).select(
        "city", "active_listings", "sold_last_month", *pace, "new_listings_trend"
    )


def supply_demand_report(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Months of inventory, absorption, temperature and the direction of new supply; null city is the country."""
    return supply_and_demand(
        snapshot_as_of(read_table(spark, data_dir, "listings"), now), now or REPORT_TIME
    )


def compute_demand_indicators(listings: DataFrame, now: datetime) -> DataFrame:
    """The `DEMAND_SIGNS` of homes for sale over the last months. All spellings of a city share their figures.

    `absorption_rate` is the sales per month over the stock, and `price_growth` the percentage change of the price per
    square metre against the months before. Each is drawn towards the country's as far as its sample is thin.
    """
    recent = last_months(now, DEMAND_MONTHS)
    earlier = last_months(now, DEMAND_MONTHS, skip=DEMAND_MONTHS)
    is_sale = ~is_rental() & recent.holds("sold_date")
    rate = F.when(~is_rental() & is_plausible(), per_m2("price"))
    samples = {
        "stock": F.when(is_for_sale(), 1),
        "sales": F.when(is_sale, 1),
        "days": F.when(is_sale, days_on_market()),
        "new_rate": F.when(recent.holds("listed_date"), rate),
        "old_rate": F.when(earlier.holds("listed_date"), rate),
    }
    sums = {
        f"{name}_{total.__name__}": total(value)
        for name, value in samples.items()
        for total in (F.sum, F.count)
    }
    cities = materialize(
        listings.groupBy(report_city()).agg(
            *(total.alias(name) for name, total in sums.items())
        )
    )
    cities = cities.withColumn("place", normalized_city())
    own = F.struct(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums))
    places = aggregate_with_total(cities, "place", own.alias("own"))
    places = places.withColumn(
        "country", places.filter(F.col("place").isNull()).select("own").scalar()
    )

    def signs(totals: Column) -> dict[str, tuple[Column, Column]]:
        """Each sign, and the size of the sample behind it."""
        means = {
            name: F.try_divide(totals[f"{name}_sum"], totals[f"{name}_count"])
            for name in samples
        }
        stock = totals["stock_count"]
        sales = totals["sales_count"]
        compared = F.least(totals["new_rate_count"], totals["old_rate_count"])
        return {
            "absorption_rate": (
                sales / DEMAND_MONTHS / F.greatest(stock, F.lit(1)),
                stock + sales,
            ),
            "avg_days_on_market": (means["days"], totals["days_count"]),
            "price_growth": (
                percent_change(means["new_rate"], means["old_rate"]),
                compared,
            ),
        }

    national = {name: value for name, (value, _) in signs(F.col("country")).items()}
    shrunk = (
        F.coalesce(
            (size * value + SMALL_SAMPLE_THRESHOLD * national[name])
            / (size + SMALL_SAMPLE_THRESHOLD),
            national[name],
        ).alias(name)
        for name, (value, size) in signs(F.col("own")).items()
    )
    counts = F.col("own.stock_count").alias("active_listings"), F.col(
        "own.sales_count"
    ).alias("recent_sales")
    return places.join(cities.select("city", "place"), "place", "left").select(
        "city", *counts, *shrunk
    )


def build_demand_advice(listings: DataFrame, now: datetime) -> DataFrame:
    """Per city, and with null city the country: the `demand_signs`, their score from 0 to 10, and advice.

    A sign that is unknown counts as neutral.
    """
    score = sum(
        10
        * weight
        * F.coalesce(clamp((F.col(sign) - none) / (most - none), 0.0, 1.0), F.lit(0.5))
        for sign, (weight, none, most) in DEMAND_INDICATORS.items()
    )
    growth = F.col("price_growth")
    recommendations = F.array(
        *(
            F.when(F.col("market") == market, advice)
            for market, advice in ADVICE.items()
        ),
        F.when(
            growth >= NOTABLE_GROWTH_PERCENT,
            "Prices are rising: waiting is likely to cost money.",
        ),
        F.when(
            growth <= -NOTABLE_GROWTH_PERCENT,
            "Prices are falling: there is no need to hurry.",
        ),
        F.when(
            F.col("recent_sales") < LOW_SALES_THRESHOLD,
            "Few homes were sold lately, so these figures are uncertain.",
        ),
    )
    return (
        compute_demand_indicators(listings, now)
        .withColumn("demand_score", F.round(score, 1))
        .withColumn("market", bucketize(F.col("demand_score"), MARKET_TYPES))
        .withColumn("recommendations", F.array_compact(recommendations))
    )


def market_demand_advice(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Score the demand in each city from 0 to 10, and say what that means for someone who wants to buy there."""
    return build_demand_advice(
        snapshot_as_of(read_table(spark, data_dir, "listings"), now), now or REPORT_TIME
    ).dropna(subset="city")
