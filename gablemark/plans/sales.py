"""Land registry deed analytics: comparable sales valuation, overbidding and a repeat-sales price index."""

import sys
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import truncate_to_day, last_months, timestamp_literal
from gablemark.functions.listing import (
    PLAUSIBLE_PRICE_RANGE,
    has_plausible_price,
    is_active,
    is_for_sale,
    is_rental,
    per_m2,
    report_city,
)
from gablemark.operators.aggregates import aggregate_with_quantiles
from gablemark.operators.joins import salted_join
from gablemark.operators.nearest import find_nearest_places
from gablemark.operators.ordered_groups import OrderedGroups, previous_value
from gablemark.plans.regional import with_postal_area
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Homes that match on these columns share the same comparables, apart from their own sales.
_COMPARABLE_KEY_COLUMNS = ["latitude", "longitude", "property_type", "size_m2"]


def filter_market_deeds(deeds: DataFrame) -> DataFrame:
    """Keep deeds with a sale date and a plausible price, excluding gifts and typos. Does not deduplicate."""
    return deeds.where(
        F.col("sale_price").between(*PLAUSIBLE_PRICE_RANGE)
        & F.col("sale_date").isNotNull()
    )


def comparable_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    months: int = 12,
    count: int = 5,
    max_metres: int = 1000,
) -> DataFrame:
    """Value each home for sale using the median price per square metre of its nearest recent comparable sales.

    A sale is comparable if it belongs to another listing of the same type whose size differs by at most 25%. Distance
    ties are broken by most recent sale. Homes without comparables get empty arrays and a null estimate.
    """
    listings, deeds = (
        read_table(spark, data_dir, name) for name in ("listings", "sale_deeds")
    )
    deeds = (
        filter_market_deeds(deeds)
        .where(last_months(now, months).holds("sale_date"))
        .dropna(subset="property_id")
    )
    age = (timestamp_literal(now) - F.col("sale_date")).alias("age")
    deeds = deeds.select(age, "deed_id", "property_id", "sale_price").distinct()
    sold_homes = listings.where(_is_comparable()).select(
        F.col("id").alias("property_id"), *_COMPARABLE_KEY_COLUMNS
    )
    sales = _get_latest_sales(deeds, ["property_id"], count).join(
        sold_homes, "property_id"
    )
    # A home has at most `count` sales of its own, so `2 * count` candidates leave enough after excluding them.
    sales = _get_latest_sales(sales, _COMPARABLE_KEY_COLUMNS, 2 * count)
    sales = sales.select(
        "age",
        "deed_id",
        "property_id",
        per_m2("sale_price").alias("rate"),
        *_COMPARABLE_KEY_COLUMNS,
    )

    homes = listings.where(is_for_sale()).select("id", *_COMPARABLE_KEY_COLUMNS)
    distinct_keys = homes.where(_is_comparable()).drop("id").distinct()
    is_similar_size = 4 * F.abs(
        F.col("place.size_m2") - F.col("size_m2").cast("bigint")
    ) <= F.col("size_m2")
    nearest_sales = find_nearest_places(
        distinct_keys, sales, ["property_type"], is_similar_size, 2 * count, max_metres
    )

    other_home_sales = F.filter(
        F.coalesce("nearest", F.array()),
        lambda sale: sale["place"]["property_id"] != F.col("id"),
    )
    sorted_rates = F.sort_array("nearest.place.rate")
    last_index = F.size("nearest") - 1
    median = (
        F.get(sorted_rates, F.floor(last_index / 2).cast("int"))
        + F.get(sorted_rates, F.ceil(last_index / 2).cast("int"))
    ) / 2
    homes_with_comparables = salted_join(
        homes, nearest_sales, _COMPARABLE_KEY_COLUMNS, "id", "left"
    ).withColumn("nearest", F.slice(other_home_sales, 1, count))
    return homes_with_comparables.select(
        "id",
        F.col("nearest.place.deed_id").alias("deed_ids"),
        F.col("nearest.metres").alias("distances_m"),
        (F.col("size_m2") * median).alias("estimated_price"),
    )


def sale_to_asking_ratio(
    spark: SparkSession, data_dir: str, *, max_days: int = 90
) -> DataFrame:
    """Compute the exact median sale-to-asking ratio and the percentage sold above asking, per city and quarter.

    Later resales reference the same listing, so each listing is matched to the earliest deed on or after its listing
    date that is within `max_days` of the date it was marked as sold.
    """
    listings, deeds = (
        read_table(spark, data_dir, name) for name in ("listings", "sale_deeds")
    )
    sold_listings = listings.where(~is_active() & ~is_rental() & has_plausible_price())
    sold_listings = sold_listings.select(
        F.col("id").alias("property_id"),
        report_city(),
        "price",
        "listed_date",
        "sold_date",
    )
    sale_day = truncate_to_day("sale_date")
    sale = F.struct(
        "city",
        F.trunc(sale_day, "quarter").alias("quarter_start"),
        "sale_price",
        "price",
    )
    sales = (
        salted_join(
            filter_market_deeds(deeds), sold_listings, ["property_id"], "deed_id"
        )
        .where(
            (sale_day >= truncate_to_day("listed_date"))
            & (F.abs(F.datediff(sale_day, truncate_to_day("sold_date"))) <= max_days)
        )
        .groupBy("property_id")
        .agg(F.min_by(sale, F.struct("sale_date", "deed_id")).alias("sale"))
    )
    return aggregate_with_quantiles(
        materialize(sales.select("sale.*")),
        ["city", "quarter_start"],
        F.col("sale_price").cast("double") / F.col("price"),
        {"median_ratio": 0.5},
        F.count("*").alias("sale_count"),
        (100 * F.count_if(F.col("sale_price") > F.col("price")) / F.count("*")).alias(
            "above_asking_pct"
        ),
    )


def resale_pairs(deeds: DataFrame) -> DataFrame:
    """Pair consecutive sales of a parcel that fall in different quarters.

    Returns the `start` and `end` quarters, the `log_return` and the later sale's `postal_code`.
    """
    deeds = deeds.dropna(subset="parcel_id").select(
        "parcel_id", "sale_date", "deed_id", "sale_price", "postal_code"
    )
    parcels = OrderedGroups(deeds, ["parcel_id"], ["sale_date", "deed_id"])
    quarter = F.trunc(truncate_to_day("sale_date"), "quarter")
    pairs = parcels.scan(
        parcels.gather(deeds).distinct(),
        start=previous_value(quarter),
        paid=previous_value(F.col("sale_price")),
    )
    log_return = F.log(F.col("sale_price").cast("double") / F.col("paid")).alias(
        "log_return"
    )
    return pairs.select("start", quarter.alias("end"), log_return, "postal_code").where(
        "start != end"
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index per region and nationally (null region).

    Uses the Bailey, Muth and Nourse (1963) regression, which is unaffected by the mix of homes sold. A region's first
    quarter is the base period (100). Quarters not connected to it through resale pairs have no index.

    Pairs are pre-aggregated by start and end quarter, so the size of a region's fit does not grow with the deed count.
    """
    deeds, areas = (
        read_table(spark, data_dir, name) for name in ("sale_deeds", "postal_areas")
    )
    pairs = with_postal_area(
        resale_pairs(filter_market_deeds(deeds)), areas, "region_code", how="left"
    )
    return (
        pairs.withColumn(
            "region", F.explode(F.array_distinct(F.array("region_code", F.lit(None))))
        )
        .groupBy("region", "start", "end")
        .agg(F.count("*").alias("pairs"), F.sum("log_return").alias("log_return"))
        .groupBy("region")
        .applyInPandas(
            _fit_index,
            "region string, quarter_start date, pair_count bigint, price_index double",
        )
    )


def _is_comparable() -> Column:
    latitude = F.abs("latitude")
    longitude = F.abs("longitude")
    has_valid_coordinates = (
        (latitude <= 90) & (longitude <= 180) & (latitude + longitude > 0)
    )
    return (
        has_valid_coordinates
        & F.col("property_type").isNotNull()
        & (F.col("size_m2") > 0)
    )


def _get_latest_sales(sales: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return the latest `limit` sales per group. Spark applies the group limit in each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("age", "deed_id"))
    return sales.withColumn("rank", rank).where(F.col("rank") <= limit).drop("rank")


def _fit_index(links: pd.DataFrame) -> pd.DataFrame:
    quarters, quarter_indices = np.unique(
        np.concatenate([links["start"], links["end"]]), return_inverse=True
    )
    start, end = quarter_indices.reshape(2, -1)
    pair_counts = np.zeros((len(quarters), len(quarters)), np.int64)
    pair_counts[start, end] = pair_counts[end, start] = links["pairs"]
    net_log_returns = np.bincount(
        quarter_indices, np.concatenate([-links["log_return"], links["log_return"]])
    )

    connected = np.arange(len(quarters)) == 0
    while (
        reachable := connected | pair_counts[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]
    log_levels = np.where(connected, 0.0, np.nan)
    normal_matrix = np.diag(pair_counts.sum(axis=1)) - pair_counts
    log_levels[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], net_log_returns[free_indices]
    )
    columns = {
        "quarter_start": quarters,
        "pair_count": pair_counts.sum(axis=1),
        "price_index": 100 * np.exp(log_levels),
    }
    return pd.DataFrame({"region": links["region"].iloc[0], **columns})
