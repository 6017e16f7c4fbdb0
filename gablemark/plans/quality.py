"""Data quality checks that gate a run, and diagnostic reports on data issues."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME, RUN_INTERVAL, run_id
from gablemark.functions.dates import timestamp_literal, truncate_to_run_interval
from gablemark.functions.listing import outlier_rules
from gablemark.functions.validation import REQUIRED_COLUMNS, price_does_not_fit
from gablemark.operators.joins import join_lookup, salted_join
from gablemark.sources.schemas import ADVERT_KEY
from gablemark.sources.tables import read_table, create_small_dataframe, table_path
from gablemark.storage.listing_table import filter_scraped_since
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Table, Warehouse

log = logging.getLogger(__name__)

# A check fails when its value exceeds its threshold. Checks without a threshold are informational.
THRESHOLDS = {"duplicate_count": 100}
MAX_IDS_IN_DETAILS = 20

# Maximum length in characters of each length-limited string column in the listings table.
MAX_LENGTHS = {
    "source": 50,
    "source_id": 255,
    "postal_code": 10,
    "city": 100,
    "property_type": 50,
    "listing_type": 20,
}


class QualityGateFailed(RuntimeError):
    """A quality check exceeded its threshold."""


def is_outlier() -> Column:
    return reduce(or_, outlier_rules().values())


def quality_conditions() -> dict[str, Column]:
    """Return the predicates for the total, completeness and outlier counts of recent rows, keyed by check name."""
    return {
        "total": F.lit(True),
        "with_price": F.col("price").isNotNull(),
        "with_size": F.col("size_m2").isNotNull(),
        "with_postal": F.col("postal_code").isNotNull(),
        "outlier_count": is_outlier(),
    }


def run_listing_checks(listings: DataFrame, now: datetime) -> DataFrame:
    """Return one row per check: completeness and outliers since the last run, and duplicate source IDs overall.

    For the duplicate check, `details` lists the most duplicated IDs as JSON.
    """
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in quality_conditions().items()
    )
    recent_checks = (
        filter_scraped_since(listings, now - RUN_INTERVAL)
        .agg(*counts)
        .unpivot([], None, "check_name", "metric_value")
    )
    duplicates = materialize(
        listings.groupBy("source_id")
        .agg(F.count("*").alias("listings"))
        .filter("listings > 1")
    )
    top_duplicates = duplicates.orderBy(F.desc("listings"), "source_id").limit(
        MAX_IDS_IN_DETAILS
    )
    details = top_duplicates.agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("source_id", "listings"))))
    ).scalar()
    duplicate_check = duplicates.agg(
        F.lit("duplicate_count").alias("check_name"), F.count("*").alias("metric_value")
    )
    threshold_cases = (
        F.when(F.col("check_name") == name, limit) for name, limit in THRESHOLDS.items()
    )
    threshold = F.coalesce(*threshold_cases).cast("bigint")
    return recent_checks.unionByName(
        duplicate_check.withColumn("details", details), allowMissingColumns=True
    ).select(
        "check_name",
        F.lit("listings").alias("table_name"),
        "metric_value",
        threshold.alias("threshold_value"),
        F.coalesce(F.col("metric_value") <= threshold, F.lit(True)).alias(
            "check_result"
        ),
        timestamp_literal(now).alias("checked_at"),
        "details",
    )


def store_checks(
    listings: DataFrame, warehouse: Warehouse, now: datetime, run: str | None = None
) -> DataFrame:
    """Append the check results at `now` to the quality table, once per run, and return them without `details`."""
    quality_table = warehouse.table("monitoring/data_quality")
    run = run or run_id(now)
    if not quality_table.has_run(run):
        quality_table.append(run_listing_checks(listings, now), run)
    return quality_table.read_run(run).drop("details")


def data_quality_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Check the listings for completeness, outliers and duplicates, store the results, and gate the run.

    The run status is written to `monitoring/quality_runs`. A failure is also logged as an error or, with
    `raise_on_failure`, raised so that a scheduler stops downstream tasks.
    """
    warehouse = Warehouse(spark, output_dir)
    checks = store_checks(read_table(spark, data_dir, "listings"), warehouse, now)
    failed = sorted(
        check.check_name for check in checks.filter(~F.col("check_result")).collect()
    )
    schema = "checked_at timestamp_ntz, status string, failed_checks array<string>"
    run_status = create_small_dataframe(
        spark, [(now, "failed" if failed else "ok", failed)], schema
    )
    warehouse.table("monitoring/quality_runs").append(run_status, run_id(now))
    if failed:
        message = f"The run at {now} failed these quality checks: {', '.join(failed)}"
        if raise_on_failure:
            raise QualityGateFailed(message)
        log.error(message)
    return checks


def append_listings_count(
    listings: DataFrame, warehouse: Warehouse, now: datetime, run: str | None = None
) -> Table:
    """Idempotently append the number of listings scraped since the run before `now` to the metrics table."""
    metric = filter_scraped_since(listings, now - RUN_INTERVAL).agg(
        timestamp_literal(now).alias("check_time"),
        F.lit("listings_count").alias("metric_name"),
        F.count("*").alias("metric_value"),
    )
    return warehouse.table("monitoring/metrics").append(metric, run or run_id(now))


def quality_metric_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    runs: int = 4,
) -> DataFrame:
    """Record the count of newly scraped listings for each of the last `runs` runs. Returns the full metrics table.

    Missed runs are backfilled, and runs already in the table are left unchanged.
    """
    warehouse = Warehouse(spark, output_dir)
    listings = read_table(spark, data_dir, "listings")
    for runs_ago in reversed(range(runs)):
        check_time = now - runs_ago * RUN_INTERVAL
        append_listings_count(
            listings.filter(F.col("scraped_at") < timestamp_literal(check_time)),
            warehouse,
            check_time,
        )
    return warehouse.table("monitoring/metrics").read()


def run_constraint_checks(
    df: DataFrame, unique_keys: Sequence[Sequence[str]], required_columns: Sequence[str]
) -> DataFrame:
    """Return one row per unique or not-null constraint, with its violation count.

    For a unique key, each row after the first per value is a violation, and `details` holds the most duplicated value.
    """
    null_counts = df.agg(
        *(
            F.count_if(F.col(name).isNull()).alias(f"not_null({name})")
            for name in required_columns
        )
    )
    checks = null_counts.unpivot([], None, "check_name", "violations")
    for key in unique_keys:
        duplicates = (
            df.groupBy(*key).agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
        )
        uniqueness_check = duplicates.agg(
            F.lit(f"unique({', '.join(key)})").alias("check_name"),
            F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("violations"),
            F.to_json(F.max(F.struct("rows", *key))).alias("details"),
        )
        checks = checks.unionByName(uniqueness_check, allowMissingColumns=True)
    return checks.withColumn("check_result", F.col("violations") == 0)


def listing_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unique and not-null constraints on the listings, since file storage does not enforce them."""
    listings = read_table(spark, data_dir, "listings")
    return run_constraint_checks(
        listings, [["id"], ADVERT_KEY], ["id", "source", *REQUIRED_COLUMNS]
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the advert keys that would be duplicated if the scraped records were appended directly to the listings."""
    existing = read_table(spark, data_dir, "listings").select(*ADVERT_KEY, "address")
    incoming = (
        read_table(spark, data_dir, "scraped_records")
        .filter(F.col("source_id").isNotNull())
        .groupBy(*ADVERT_KEY, "address", "record_id")
        .agg(F.count("*").alias("copies"))
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ADVERT_KEY)
        .agg(
            F.count_if(F.col("record_id").isNull()).alias("stored_rows"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("batch_rows"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("redelivered_rows"),
            F.count_distinct("address").alias("address_count"),
        )
        .filter(F.col("stored_rows") + F.col("batch_rows") > 1)
    )


def listing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with an implausible price or size, along with the rules they violate."""
    reasons = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in outlier_rules().items()))
    )
    outliers = read_table(spark, data_dir, "listings").filter(is_outlier())
    return outliers.select("id", "source", "price", "size_m2", reasons.alias("reasons"))


def compare_schemas(listings: DataFrame, records: DataFrame) -> DataFrame:
    """For each column in either input, report schema drift and how many records violate the listings' constraints."""
    expected = dict(listings.dtypes)
    actual = dict(records.dtypes)
    null_rules = {name: F.col(name).isNull() for name in ("source", *REQUIRED_COLUMNS)}
    size_rules = {name: F.length(name) > limit for name, limit in MAX_LENGTHS.items()}
    size_rules["price"] = price_does_not_fit()

    def classify_drift(name: str) -> str:
        if name not in actual:
            return "missing"
        if name not in expected:
            return "extra"
        return "same" if expected[name] == actual[name] else "type_differs"

    def count_violations(rules: dict[str, Column]) -> Column:
        names = [name for name in rules if name in actual]
        return F.map_from_arrays(
            F.lit(names), F.array(*(F.count_if(rules[name]) for name in names))
        )

    names = list(expected | actual)
    drift_by_column = F.map_from_arrays(
        F.lit(names), F.lit([classify_drift(name) for name in names])
    )
    counts = {
        "null_violations": count_violations(null_rules),
        "size_violations": count_violations(size_rules),
    }
    return (
        records.agg(
            *(counts_by_column.alias(name) for name, counts_by_column in counts.items())
        )
        .select(F.explode(drift_by_column).alias("column_name", "finding"), *counts)
        .withColumns(
            {
                name: F.coalesce(F.try_element_at(name, "column_name"), F.lit(0))
                for name in counts
            }
        )
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check scraped records against the listings for missing or extra columns, type mismatches and invalid values.

    Both schemas are inferred from the Parquet files, since a declared schema would hide the drift.
    """
    listings, records = (
        spark.read.parquet(table_path(spark, data_dir, name).uri)
        for name in ("listings", "scraped_records")
    )
    return compare_schemas(listings, records)


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late records that each scheduled load drops because they are at or before its high-water mark."""
    records = (
        read_table(spark, data_dir, "scraped_records")
        .filter(F.col("scraped_at").isNotNull())
        .select(
            "record_id",
            "scraped_at",
            (truncate_to_run_interval("landed_at") + F.lit(RUN_INTERVAL)).alias(
                "load_time"
            ),
        )
    )
    # An unpartitioned window is safe here because there are only four loads per day.
    earlier_loads = Window.orderBy("load_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        records.groupBy("load_time")
        .agg(F.max("scraped_at").alias("newest"))
        .select(
            "load_time", F.max("newest").over(earlier_loads).alias("high_water_mark")
        )
    )
    late_scraped_at = F.when(
        F.col("scraped_at") <= F.col("high_water_mark"), F.col("scraped_at")
    )
    return (
        join_lookup(records.distinct(), high_water_marks, ["load_time"])
        .groupBy("load_time")
        .agg(
            F.count("*").alias("record_count"),
            F.max("high_water_mark").alias("high_water_mark"),
            F.count(late_scraped_at).alias("lost_count"),
            F.min(late_scraped_at).alias("oldest_lost"),
        )
    )


def prediction_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored prediction references an existing listing, and add that listing's attributes.

    Predictions may be skewed towards a single property or a null key, so the join is salted.
    """
    attributes = ["city", "postal_code", "price"]
    listings = read_table(spark, data_dir, "listings").selectExpr(
        "id AS property_id", "id AS listing_id", *attributes
    )
    link_state = (
        F.when(F.col("property_id").isNull(), "unlinked")
        .when(F.col("listing_id").isNull(), "orphan")
        .otherwise("linked")
    )
    joined = salted_join(
        read_table(spark, data_dir, "predictions"),
        listings,
        ["property_id"],
        "id",
        "left",
    )
    return joined.select(
        "id",
        "property_id",
        "model_name",
        "model_version",
        link_state.alias("link_state"),
        *attributes,
    )
