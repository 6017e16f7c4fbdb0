"""Feature tables for price models.

Reference data is aggregated first and broadcast-joined to the listings when it is small enough. The listings are
shuffled only when the aggregate is too large to broadcast.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gablemark.clock import REPORT_TIME, run_id
from gablemark.functions import listing
from gablemark.functions.dates import last_months, timestamp_literal
from gablemark.functions.geo import distance_km
from gablemark.functions.listing import per_m2, property_age
from gablemark.functions.numbers import bucketize
from gablemark.operators.encoding import encode_by_first_appearance
from gablemark.operators.filters import snapshot_as_of
from gablemark.plans.regional import (
    national_baseline,
    mean_prices_by_region,
    with_postal_area,
)
from gablemark.plans.trends import monthly_seasonal_factors
from gablemark.sources.statistics import neighborhood_incomes
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

FEATURE_STORE = "features/store"
LABELLED_STORE = "features/labelled"
HYBRID_TABLE = "features/hybrid"
FEATURE_VERSION = "1.0"

APPEARANCE_ORDER = ("scraped_at", "id")
RAW_FEATURES = ("size_m2", "rooms", "build_year", "latitude", "longitude")
LOCATION_FEATURES = ("distance_to_center_km", "neighborhood_avg_income")
MARKET_FEATURES = ("local_price_trend_30d", "local_inventory_level")
NEW_CONSTRUCTION_YEARS = 5

# Inventory levels with their exclusive upper bounds, in months of supply.
INVENTORY_LEVELS = {"low": 2, "normal": 6, "high": None}


def build_hybrid_features(
    listings: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    """Build each listing's raw features, ratios, categorical encodings and price relative to the market baseline.

    Uses the official national baseline, falling back to a fixed price when the statistics are missing.
    """
    encoded = encode_by_first_appearance(
        listings, ["city", "property_type"], APPEARANCE_ORDER, encode_null=True
    )
    return encoded.withColumn(
        "market_baseline", national_baseline(mean_prices_by_region(responses))
    ).select(
        "id",
        F.col("source_id").alias("property_id"),
        "price",
        *RAW_FEATURES,
        per_m2("price").alias("price_per_m2"),
        property_age(now.year, listing.DEFAULT_BUILD_YEAR).alias("property_age"),
        per_m2("rooms").alias("rooms_per_m2"),
        "market_baseline",
        F.try_divide(F.col("price").cast("double"), "market_baseline").alias(
            "price_vs_market"
        ),
        "city_encoded",
        "property_type_encoded",
        F.col("has_garden").cast("int").alias("has_garden_int"),
        F.col("has_parking").cast("int").alias("has_parking_int"),
        F.lit(now.year).alias("collection_year"),
        F.lit(now.month).alias("collection_month"),
    )


def hybrid_feature_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Write the feature table that combines listings with official statistics. Returns the derived features."""
    listings, responses = (
        read_table(spark, data_dir, name) for name in ("listings", "stat_responses")
    )
    table = Warehouse(spark, output_dir).table(HYBRID_TABLE)
    return (
        table.replace(build_hybrid_features(listings, responses, now))
        .read()
        .drop(*RAW_FEATURES)
    )


def model_inputs(features: DataFrame, target: str = "price") -> list[str]:
    """Return the numeric column names of a feature table, excluding the target and IDs."""
    numeric_columns = (
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    )
    return [
        name for name in numeric_columns if name != target and not name.endswith("_id")
    ]


def feature_matrix(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Assemble each listing's model inputs into an array, with its price as the label. Missing values stay null."""
    listings, responses = (
        read_table(spark, data_dir, name) for name in ("listings", "stat_responses")
    )
    features = build_hybrid_features(listings, responses, now)
    vector = F.array(*(F.col(name).cast("double") for name in model_inputs(features)))
    return features.select(
        "id", F.col("price").cast("double").alias("label"), vector.alias("features")
    )


def intrinsic_features(now: datetime) -> dict[str, Column]:
    """Return expressions for the features derived from a home's own columns. Null flags default to false."""

    def null_as_false(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    return {
        "price_per_m2": per_m2("price"),
        "property_age": property_age(now.year),
        "size_category": listing.size_category(),
        "rooms_per_m2": per_m2("rooms"),
        "is_luxury": listing.price_category() == "luxury",
        "is_new_construction": null_as_false(
            property_age(now.year) <= NEW_CONSTRUCTION_YEARS
        ),
        "has_premium_features": null_as_false(
            F.col("has_garden") & F.col("has_parking")
        ),
    }


def build_property_features(
    listings: DataFrame, now: datetime, version: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build feature store rows for the listings that have a price and a size."""
    valid = listings.filter(listing.has_price_and_size())
    return encode_by_first_appearance(
        valid, ["postal_code", "city"], APPEARANCE_ORDER, encode_null=False
    ).select(
        F.col("id").alias("property_id"),
        "postal_code_encoded",
        "city_encoded",
        *(value.alias(name) for name, value in intrinsic_features(now).items()),
        *extra_cols,
        F.lit(version).alias("feature_version"),
        timestamp_literal(now).alias("created_at"),
    )


def store_features(
    listings: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    version: str = FEATURE_VERSION,
    run: str | None = None,
) -> DataFrame:
    """Append the features at `now` to the feature store and return them. Skip the write if the run already exists."""
    store = warehouse.table(FEATURE_STORE)
    run = f"{version}-{run or run_id(now)}"
    if not store.has_run(run):
        store.append(build_property_features(listings, now, version), run)
    return store.read_run(run)


def read_recent_features(
    warehouse: Warehouse, now: datetime, days: int = 30, store: str = FEATURE_STORE
) -> DataFrame:
    """Read the rows added to a feature store table in the last `days` days."""
    is_recent = F.col("created_at").between(
        timestamp_literal(now - timedelta(days=days)), timestamp_literal(now)
    )
    return warehouse.table(store).read().filter(is_recent)


def feature_store_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    version: str = FEATURE_VERSION,
) -> DataFrame:
    """Append a versioned set of property features to the store. Earlier sets are kept, and retries are idempotent."""
    return store_features(
        read_table(spark, data_dir, "listings"),
        Warehouse(spark, output_dir),
        now,
        version,
    )


def with_local_market(
    listings: DataFrame, now: datetime, market: DataFrame | None = None
) -> DataFrame:
    """Add `area_code` and the `MARKET_FEATURES`, aggregated per area from `market`, which defaults to `listings`."""
    listings = listings.withColumn("area_code", listing.numeric_area_code())
    market = (
        listings
        if market is None
        else market.withColumn("area_code", listing.numeric_area_code())
    )
    last_month = last_months(now, 1)
    months_of_supply = F.try_divide(
        F.count_if(listing.is_active()), F.count_if(last_month.holds("sold_date"))
    )
    area_stats = (
        market.filter(F.col("area_code").isNotNull())
        .groupBy("area_code")
        .agg(
            listing.asking_price_change(last_months(now, 1, skip=1), last_month).alias(
                "local_price_trend_30d"
            ),
            bucketize(months_of_supply, INVENTORY_LEVELS).alias(
                "local_inventory_level"
            ),
        )
    )
    # An area code is four digits, so there are at most 10,000 areas to broadcast.
    return listings.join(F.broadcast(area_stats), "area_code", "left")


def local_market_features(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Return the price trend and inventory level of each listing's postal area, as of `now` if given."""
    listings = snapshot_as_of(read_table(spark, data_dir, "listings"), now)
    return with_local_market(listings, now or REPORT_TIME).select(
        "id", "area_code", *MARKET_FEATURES
    )


def with_location(
    listings: DataFrame, areas: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add `neighborhood` and the `LOCATION_FEATURES`. They are null for listings with no matching postal area."""
    areas = materialize(
        areas.join(neighborhood_incomes(responses), "neighborhood_code", "left")
    )
    area_cols = (
        "neighborhood",
        "neighborhood_avg_income",
        "center_latitude",
        "center_longitude",
    )
    distance = distance_km(
        *map(F.col, ("latitude", "longitude", "center_latitude", "center_longitude"))
    )
    return with_postal_area(listings, areas, *area_cols, how="left").withColumn(
        "distance_to_center_km", distance
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's neighborhood, neighborhood income per capita and distance to the city centre."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("listings", "postal_areas", "stat_responses")
    )
    return with_location(*tables).select("id", "neighborhood", *LOCATION_FEATURES)


def with_stored_features(homes: DataFrame, data_dir: str, now: datetime) -> DataFrame:
    """Compute and add the feature store's features for `homes`, which do not need a listing or a price."""
    table_names = ("listings", "postal_areas", "stat_responses")
    listings, areas, responses = (
        read_table(homes.sparkSession, data_dir, name) for name in table_names
    )
    return with_location(
        with_local_market(homes, now, listings), areas, responses
    ).withColumns(intrinsic_features(now))


def build_labelled_features(
    listings: DataFrame,
    areas: DataFrame,
    responses: DataFrame,
    now: datetime,
    version: str,
) -> DataFrame:
    """Build training rows: `build_property_features` plus location, local market, size, type and the price label."""
    enriched = with_location(
        with_local_market(listings, now).withColumnRenamed("area_code", "market"),
        areas,
        responses,
    )
    extra_cols = [
        "city",
        "postal_code",
        "neighborhood",
        *LOCATION_FEATURES,
        "area_code",
        *MARKET_FEATURES,
    ]
    enriched = enriched.withColumn("area_code", F.col("market"))
    return build_property_features(
        enriched, now, version, [*extra_cols, "size_m2", "property_type", "price"]
    )


def property_feature_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    version: str = FEATURE_VERSION,
) -> DataFrame:
    """Write one row of intrinsic, location, market and seasonal features per listing that has a price and a size.

    The denormalized table saves consumers from joining four listing-sized tables. Earlier versions and runs are kept.
    """
    listings, areas, responses = (
        read_table(spark, data_dir, name)
        for name in ("listings", "postal_areas", "stat_responses")
    )
    seasonal_factors = F.broadcast(
        monthly_seasonal_factors(listings).select("month_no", "seasonal_factor")
    )
    geo_enriched = with_location(with_local_market(listings, now), areas, responses)
    enriched = geo_enriched.withColumn("month_no", F.month("listed_date")).join(
        seasonal_factors, "month_no", "left"
    )
    rows = build_property_features(
        enriched,
        now,
        version,
        [*LOCATION_FEATURES, *MARKET_FEATURES, "seasonal_factor"],
    )
    run = f"{version}-{run_id(now)}"
    return (
        Warehouse(spark, output_dir)
        .table("features/complete")
        .append(rows, run)
        .read_run(run)
    )
