"""Forecast prices per square metre and property investment returns."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import (
    Period,
    first_of_month,
    timestamp_literal,
    truncate_to_month,
)
from gablemark.functions.listing import (
    PLAUSIBLE_PRICE_RANGE,
    has_plausible_size,
    is_for_sale,
    is_plausible,
    per_m2,
    report_city,
)
from gablemark.functions.numbers import clamp
from gablemark.ml.home_traits import normalized_city
from gablemark.ml.market_trend import fit_market_trend, month_offset
from gablemark.ml.price_model import fit_price_model
from gablemark.operators.joins import broadcast_or_salt, join_lookup
from gablemark.plans.price_history import filter_valid_messages
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize

FORECAST_START = first_of_month(REPORT_TIME, -3)

# Plausible range of monthly rent, in euros per square metre.
PLAUSIBLE_RENT_PER_M2 = (2, 100)

# Prior weight, in number of rentals, for shrinking a city's mean rent toward the national mean.
RENT_SHRINKAGE = 3

# Fraction of the gap between asking price and estimated value that is assumed to close by resale.
GAP_CLOSURE_FRACTION = 0.5


def market_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = FORECAST_START,
    months: int = 3,
) -> DataFrame:
    """Forecast each city's monthly price per square metre from `start`, using only earlier listings.

    Actuals are included for months that already have data.
    """
    horizon = Period(first_of_month(start), first_of_month(start, months))
    listings = read_table(spark, data_dir, "listings").filter(is_plausible())
    trend = fit_market_trend(listings, before=horizon.start)
    cities = (
        listings.filter(F.col("listed_date") < timestamp_literal(horizon.start))
        .select(report_city())
        .distinct()
    )
    actuals = (
        listings.filter(horizon.holds("listed_date"))
        .groupBy(report_city(), truncate_to_month("listed_date").alias("month_start"))
        .agg(
            F.count("*").alias("listing_count"),
            F.avg(per_m2("price")).alias("actual_price_per_m2"),
        )
    )
    forecast = F.col("level") * trend.index(month_offset("month_start", horizon.start))
    return (
        join_lookup(
            cities.withColumn("place", normalized_city()), trend.levels, ["place"]
        )
        .withColumn(
            "month_start",
            F.explode(F.lit([first_of_month(start, n).date() for n in range(months)])),
        )
        .select("city", "month_start", forecast.alias("forecast_price_per_m2"))
        .join(actuals, ["city", "month_start"], "left")
        .fillna({"listing_count": 0})
    )


def homes_for_sale(
    listings: DataFrame, price_updates: DataFrame, now: datetime
) -> DataFrame:
    """Return unsold sale listings with `asking_price`: the latest plausible price update, or else the listed price."""
    latest_prices = (
        filter_valid_messages(price_updates)
        .filter(
            (F.col("event_time") <= timestamp_literal(now))
            & F.col("new_price").between(*PLAUSIBLE_PRICE_RANGE)
        )
        .groupBy(F.col("property_id").alias("id"))
        .agg(
            F.max_by("new_price", F.struct("event_time", "event_id")).alias(
                "reported_price"
            )
        )
    )
    homes = listings.filter(is_for_sale()).join(latest_prices, "id", "left")
    return homes.withColumn("asking_price", F.coalesce("reported_price", "price"))


def with_yearly_rent(homes: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `yearly_rent`, estimated from the rentals in each home's city. It is 0 if there are no rentals at all."""
    rentals = listings.filter(
        (F.col("listing_type") == "rent")
        & per_m2("price").between(*PLAUSIBLE_RENT_PER_M2)
    )
    by_city = rentals.groupBy(normalized_city().alias("place"))
    rent_stats = materialize(
        by_city.agg(
            F.count("*").alias("rentals"), F.sum(per_m2("price")).alias("rent_sum")
        )
    )
    national_mean = rent_stats.agg(
        F.coalesce(F.sum("rent_sum") / F.sum("rentals"), F.lit(0.0))
    ).scalar()
    rent_per_m2 = (F.col("rent_sum") + RENT_SHRINKAGE * national_mean) / (
        F.col("rentals") + RENT_SHRINKAGE
    )
    joined = broadcast_or_salt(
        homes.withColumn("place", normalized_city()),
        rent_stats,
        ["place"],
        "id",
        "left",
    )
    return joined.fillna({"rentals": 0, "rent_sum": 0.0}).withColumn(
        "yearly_rent", 12 * rent_per_m2 * F.col("size_m2")
    )


def investment_return_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    years: int = 5,
    purchase_costs: float = 0.10,
    yearly_upkeep: float = 0.012,
    max_mispricing: float = 2.0,
) -> DataFrame:
    """Forecast the return on buying each home for sale at its asking price, renting it out and reselling it.

    The resale value partially converges from the asking price to the price model's estimate, and grows with the
    market trend. Returns also include rent net of upkeep. `purchase_costs` and `yearly_upkeep` are fractions of the
    asking price, and returns are percentages of that price plus the purchase costs.

    Homes with an implausible size or price get a `reason` instead of a forecast. A price that differs from the
    estimate by more than a factor of `max_mispricing`, in either direction, is likely a data error: the ratio is
    clamped to that factor and the row is flagged as `mispricing_capped`.
    """
    listings = read_table(spark, data_dir, "listings")
    reason = F.when(
        ~F.coalesce(has_plausible_size(), F.lit(False)), "implausible_size"
    ).when(
        ~F.coalesce(
            F.col("asking_price").between(*PLAUSIBLE_PRICE_RANGE), F.lit(False)
        ),
        "implausible_price",
    )
    is_valid = F.col("reason").isNull()
    homes = homes_for_sale(
        listings, read_table(spark, data_dir, "price_updates"), now
    ).withColumn("reason", reason)
    homes = with_yearly_rent(
        homes.withColumn("size_m2", F.when(is_valid, F.col("size_m2"))), listings
    )
    model = fit_price_model(listings.filter(is_plausible()))
    growth_rate = fit_market_trend(listings, before=now).yearly_growth

    price = F.when(is_valid, F.col("asking_price").cast("double"))
    predictions = (
        model.predict(homes) if model else homes.withColumn("predicted_price", price)
    )
    value_ratio = F.col("predicted_price") / price
    capped_ratio = clamp(value_ratio, 1 / max_mispricing, max_mispricing)
    resale_value = (
        price * capped_ratio**GAP_CLOSURE_FRACTION * (1 + growth_rate) ** years
    )
    net_rent = years * (F.col("yearly_rent") - yearly_upkeep * price)
    return_multiple = (resale_value + net_rent) / (price * (1 + purchase_costs))
    return predictions.select(
        "id",
        "city",
        "asking_price",
        F.col("predicted_price").alias("estimated_value"),
        (100 * F.col("yearly_rent") / price).alias("gross_rental_yield_pct"),
        F.lit(100 * growth_rate).alias("market_growth_pct"),
        F.lit(years).alias("holding_years"),
        resale_value.alias("forecast_resale_value"),
        (100 * (return_multiple - 1)).alias("total_return_pct"),
        (100 * (clamp(return_multiple, 0.0, math.inf) ** (1 / years) - 1)).alias(
            "yearly_return_pct"
        ),
        (capped_ratio != value_ratio).alias("mispricing_capped"),
        "reason",
    )
