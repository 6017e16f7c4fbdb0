"""Rule-based property valuation, with backtesting and calibration against asking prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions import pricing_rule
from gablemark.functions.listing import is_plausible, report_city, report_property_type
from gablemark.functions.numbers import mean
from gablemark.functions.pricing_rule import (
    RULE_INPUTS,
    lookup_factor,
    is_modern,
    price_band,
    rule_based_price,
)
from gablemark.functions.validation import missing_column_reason
from gablemark.operators.balancing import fit_balanced_rates
from gablemark.sources.tables import read_table
from gablemark.storage.table import Warehouse

REQUIRED_FIELDS = ["address", "postal_code", "city", "size_m2"]

# Prediction metadata: the model versions of the two rules and the nominal coverage of their prediction interval.
BASIC_VERSION = "demo_v1.0"
CITY_VERSION = "v1.0"
NOMINAL_COVERAGE = 0.95


def filter_complete_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated `request_id` and `columns` for requests that have all required fields."""
    return (
        requests.dropna(subset=REQUIRED_FIELDS)
        .select("request_id", *columns)
        .distinct()
    )


def valuation_basic(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate a price and prediction interval for each valuation request using the basic rule.

    Requests missing a required field are quarantined with the name of that field.
    """
    requests = read_table(spark, data_dir, "valuation_requests")
    incomplete_requests = requests.withColumn(
        "reason", missing_column_reason(REQUIRED_FIELDS)
    ).dropna(subset="reason")
    Warehouse(spark, output_dir).table("quarantine/valuation_requests").replace(
        incomplete_requests.distinct()
    )
    return filter_complete_requests(requests, *RULE_INPUTS).select(
        "request_id",
        *_estimate_with_interval(rule_based_price(), "double"),
        F.lit(NOMINAL_COVERAGE).alias("confidence_interval"),
        F.lit(BASIC_VERSION).alias("model_version"),
        F.lit(list(RULE_INPUTS)).alias("features_used"),
    )


def valuation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price valuation requests with an additional multiplier for the largest cities, rounded to cents."""
    requests = filter_complete_requests(
        read_table(spark, data_dir, "valuation_requests"), *RULE_INPUTS, "city"
    )
    estimate_cols = _estimate_with_interval(
        rule_based_price() * lookup_factor("city", pricing_rule.CITY_FACTORS),
        "decimal(18,2)",
    )
    return requests.select(
        "request_id", *estimate_cols, F.lit(CITY_VERSION).alias("model_version")
    )


def valuation_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the base price of each request for room condition and natural light."""
    requests = read_table(spark, data_dir, "valuation_requests")
    light_score = F.col("natural_light_score")
    return (
        filter_complete_requests(
            requests, "size_m2", "room_condition", "natural_light_score"
        )
        .select(
            "request_id",
            pricing_rule.base_price().cast("double").alias("base_price"),
            lookup_factor("room_condition", pricing_rule.CONDITION_FACTORS)
            .cast("double")
            .alias("condition_multiplier"),
            F.when(
                light_score.between(0, 1), pricing_rule.MAX_LIGHT_BOOST * light_score
            )
            .otherwise(0.0)
            .alias("light_boost"),
        )
        .withColumn(
            "predicted_price",
            F.expr("base_price * condition_multiplier * (1 + light_boost)"),
        )
    )


def valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the basic rule on plausible asking prices, reporting MAE, MAPE and within-interval counts per city."""
    price = F.col("price")
    estimate = F.col("estimate")
    abs_error = F.abs(estimate - price)
    return (
        read_table(spark, data_dir, "listings")
        .filter(is_plausible())
        .select(report_city(), "price", rule_based_price().alias("estimate"))
        .groupBy("city")
        .agg(
            F.count("*").alias("listing_count"),
            mean(abs_error).alias("mae"),
            (100 * F.avg(abs_error.cast("double") / price)).alias("mape"),
            F.count_if(price.between(*price_band(estimate))).alias("within_band"),
        )
    )


def valuation_factor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the rule's factors so that total estimates match total asking prices at every level of every feature.

    Returns the rate per square metre for each feature combination. The listings are scanned once, and fitting
    runs on the aggregates per combination.
    """
    features = {
        "has_garden": F.col("has_garden"),
        "has_parking": F.col("has_parking"),
        "is_modern": is_modern(),
    }
    flag_cols = (
        F.coalesce(has_feature, F.lit(False)).alias(name)
        for name, has_feature in features.items()
    )
    segment_totals = (
        read_table(spark, data_dir, "listings")
        .filter(is_plausible())
        .groupBy(report_city(), report_property_type(), *flag_cols)
        .agg(
            F.count("*").alias("listing_count"),
            F.sum("size_m2").alias("exposure"),
            F.sum("price").cast("double").alias("total"),
        )
    )
    fitted_rates = fit_balanced_rates(
        segment_totals, "city", ["property_type", *features]
    )
    return fitted_rates.drop("exposure", "total").withColumnRenamed(
        "rate", "rate_per_m2"
    )


def _estimate_with_interval(estimate: Column, data_type: str) -> list[Column]:
    amounts = zip(
        ("predicted_price", "confidence_lower", "confidence_upper"),
        (estimate, *price_band(estimate)),
    )
    return [amount.cast(data_type).alias(name) for name, amount in amounts]
