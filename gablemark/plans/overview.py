"""Market overview reports: price statistics by location, and data coverage."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import truncate_to_week
from gablemark.functions.json_values import json_integer, json_string, with_parsed_json
from gablemark.functions.listing import has_price, per_m2, report_city
from gablemark.functions.numbers import (
    round_to_cents,
    mean,
    mean_rounded_to_cents,
    null_if_zero,
    rounded_ratio_half_even,
)
from gablemark.operators.aggregates import (
    row_count,
    aggregate_grouping_sets,
    aggregate_with_total,
)
from gablemark.sources.tables import read_table
from gablemark.storage.listing_table import filter_scraped_since

QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Maximum number of partial quantile sketches that a single task has to merge.
MAX_QUANTILE_SKETCHES = 8_192

# HyperLogLog distinct counts use 2**14 registers, for a standard error below 1%.
DISTINCT_COUNT_BITS = 14


def aggregate_by_location(
    listings: DataFrame, city: str | None, postal_code: str | None, *measures: Column
) -> DataFrame:
    """Aggregate the measures for `city` if given, else for `postal_code`, else nationally and for every location."""
    for scope, location in (("city", city), ("postal_code", postal_code)):
        if location:
            labels = (F.lit(scope).alias("scope"), F.lit(location).alias("place"))
            return listings.filter(F.col(scope) == location).agg(*labels, *measures)
    aggregated = aggregate_grouping_sets(
        listings,
        {"all": [], "city": ["city"], "postal_code": ["postal_code"]},
        *measures,
    )
    measure_columns = aggregated.drop("scope", "city", "postal_code").columns
    labelled = aggregated.select(
        "scope", F.coalesce("city", "postal_code").alias("place"), *measure_columns
    )
    return labelled.filter(
        ~((F.col("scope") == "postal_code") & (F.coalesce("place", F.lit("")) == ""))
    )


def market_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Summarize priced listings by location, with means rounded to cents. City matching is case-insensitive."""
    return aggregate_by_location(
        read_table(spark, data_dir, "listings")
        .filter(has_price())
        .withColumn("city", report_city()),
        city and city.lower(),
        postal_code,
        F.count("price").alias("total_listings"),
        mean_rounded_to_cents("price").alias("avg_price"),
        round_to_cents(null_if_zero(F.avg(per_m2("price")))).alias("avg_price_per_m2"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def market_overview_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    days: int = 7,
    city: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Summarize recently scraped listings by location, without filtering on price or normalizing locations.

    Price statistics of zero are not meaningful and are returned as null.
    """
    overview = aggregate_by_location(
        filter_scraped_since(
            read_table(spark, data_dir, "listings"), now - timedelta(days=days)
        ),
        city,
        postal_code,
        F.count("scraped_at").alias("total_listings"),
        null_if_zero(mean("price")).alias("avg_price"),
        null_if_zero(F.avg(per_m2("price"))).alias("avg_price_per_m2"),
        null_if_zero(F.min("price")).alias("min_price"),
        null_if_zero(F.max("price")).alias("max_price"),
    )
    return overview.filter(~F.col("place").eqNullSafe(""))


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listing count, sources and mean price per raw city value and overall."""
    rounded_avg_price = rounded_ratio_half_even(F.sum("price"), F.count("price"))
    return aggregate_with_total(
        read_table(spark, data_dir, "listings"),
        "city",
        row_count().alias("listing_count"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        mean("price").alias("avg_price"),
        F.concat(F.lit("€"), F.format_number(rounded_avg_price, 0)).alias(
            "avg_price_text"
        ),
    )


def views_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand per postal code from the view counts and agents in the listings' raw JSON."""
    listings = read_table(spark, data_dir, "listings").filter(
        F.col("postal_code").isNotNull()
    )
    schema = "struct<stats: struct<views: variant>, agent: struct<name: variant>>"
    valid_views = F.when(F.col("views") >= 0, F.col("views"))
    return (
        with_parsed_json(listings, "raw", F.col("raw_data"), schema)
        .select(
            "postal_code",
            F.coalesce(json_string(F.col("raw.agent.name")), F.lit("Unknown")).alias(
                "agent"
            ),
            json_integer(F.col("raw.stats.views"), "int").alias("views"),
        )
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("listing_count"),
            F.count(valid_views).alias("with_views"),
            mean(valid_views).alias("views_per_listing"),
            F.count_distinct("agent").alias("agent_count"),
        )
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per city and nationally with mergeable sketches, in one pass without sorting."""
    prices = (
        read_table(spark, data_dir, "listings")
        .filter(has_price())
        .select(report_city(), "price")
    )
    estimates = F.percentile_approx(
        F.col("price").cast("double"), list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    quartiles = (estimates[index].alias(name) for index, name in enumerate(QUARTILES))
    return (
        prices.coalesce(MAX_QUANTILE_SKETCHES)
        .rollup("city")
        .agg(F.count("*").alias("listing_count"), *quartiles)
    )


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct advert and postal code counts for each source, per week and overall.

    The overall counts come from merging the weekly sketches, which avoids a second scan of the records.
    """
    columns_by_metric = {
        "advert_count": "source_id",
        "postal_code_count": "postal_code",
    }

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so add a suffix to every value to count them too.
        return F.hll_sketch_agg(F.concat(column, F.lit(".")), DISTINCT_COUNT_BITS)

    def estimate_distinct_count(sketch_column: str) -> Column:
        # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
        merged = F.hll_union_agg(sketch_column)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(sketch_column)

    return (
        read_table(spark, data_dir, "scraped_records")
        .groupBy("source", truncate_to_week("landed_at").alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in columns_by_metric.items()
            ),
        )
        .groupingSets([["source", "week_start"], ["source"]], "source", "week_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *map(estimate_distinct_count, columns_by_metric),
        )
    )
