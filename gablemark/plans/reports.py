"""Published reports: the market summary and the three reports produced by each scheduled run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import truncate_to_day, last_days, last_months
from gablemark.functions.listing import (
    has_price,
    has_price_and_size,
    is_active,
    per_m2,
    report_city,
    report_property_type,
)
from gablemark.functions.numbers import bucketize, mean, percent_change
from gablemark.operators.aggregates import quantiles_from_counts
from gablemark.operators.filters import snapshot_as_of, filter_by_location
from gablemark.operators.joins import join_lookup
from gablemark.plans.inventory import (
    PRICE_RANGES,
    build_demand_advice,
    supply_and_demand,
    property_type_shares,
)
from gablemark.plans.overview import QUARTILES
from gablemark.sources.tables import read_table, create_small_dataframe
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Table, Warehouse

COUNTRY = "netherlands"
TREND_DAYS = 30

_ADVICE_COLUMNS = ("demand_score", "recommendations")
_SECTIONS = {
    "executive_summary": (
        "total_active_listings",
        "average_price",
        "price_trend_30d",
        "market_temperature",
    ),
    "price_analysis": ("price_per_m2", *QUARTILES, "year_over_year_change"),
    "supply_demand": (
        "months_of_inventory",
        "absorption_rate",
        "new_listings_trend",
        "demand_score",
    ),
}


def summarize_prices(
    listings: DataFrame,
    always: DataFrame,
    active: Column,
    listed_in: Sequence[Column],
    **extra_counts: Column,
) -> DataFrame:
    """Summarize `active` inventory prices and asking price trends per group, with a national rollup (null `city`).

    The columns of `always` are the grouping keys, and its rows appear in the result even without listings.
    `listed_in` holds three predicates: listed in the last month, the month before, and the last month a year earlier.

    Listings are scanned once and pre-aggregated by group and inventory price. The rollup reuses those aggregates.
    """
    keys = always.columns
    price = F.when(has_price(), F.col("price"))
    count_conditions = {"total_active_listings": active, **extra_counts}
    avg_inputs = {
        "stock": F.when(active, price),
        "rate": F.when(active & has_price_and_size(), per_m2("price")),
        **{
            month: F.when(is_new, price)
            for month, is_new in zip(("last", "before", "year_ago"), listed_in)
        },
    }
    agg_exprs = {
        name: F.count_if(condition) for name, condition in count_conditions.items()
    }
    for name, value in avg_inputs.items():
        agg_exprs |= {f"{name}_sum": F.sum(value), f"{name}_count": F.count(value)}
    by_price = listings.groupBy(*keys, avg_inputs["stock"].alias("stock_price"))
    by_price = materialize(
        by_price.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    by_price = by_price.withColumn("city", F.explode(F.array("city", F.lit(None))))

    def average(name: str) -> Column:
        return F.try_divide(F.col(f"{name}_sum").cast("double"), f"{name}_count")

    groups = by_price.unionByName(always, allowMissingColumns=True).groupBy(*keys)
    totals = groups.agg(*(F.sum(name).alias(name) for name in agg_exprs))
    quartiles = quantiles_from_counts(
        by_price.filter("stock_count > 0"),
        keys,
        "stock_price",
        "stock_count",
        QUARTILES,
    )
    return join_lookup(
        totals.fillna(0, list(count_conditions)), quartiles, keys
    ).select(
        *keys,
        "total_active_listings",
        average("stock").alias("average_price"),
        *QUARTILES,
        average("rate").alias("price_per_m2"),
        percent_change(average("last"), average("before")).alias("price_trend_30d"),
        percent_change(average("last"), average("year_ago")).alias(
            "year_over_year_change"
        ),
        *extra_counts,
    )


def price_summary(listings: DataFrame, now: datetime) -> DataFrame:
    """Run `summarize_prices` per city and nationally, using the calendar months before `now`."""
    national_row = create_small_dataframe(
        listings.sparkSession, [(None,)], "city string"
    )
    month_conditions = [
        last_months(now, 1, offset).holds("listed_date") for offset in (0, 1, 12)
    ]
    return summarize_prices(
        listings.withColumn("city", report_city()),
        national_row,
        is_active(),
        month_conditions,
    )


def market_summary_report(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    city: str | None = None,
) -> DataFrame:
    """Report inventory, mean price, exact quartiles, monthly trend and year-over-year change per city and nationally.

    If `now` is given, inventory is calculated as of that time. If `city` is given, only that city is read and returned.
    """
    summary = price_summary(
        filter_by_location(
            snapshot_as_of(read_table(spark, data_dir, "listings"), now), city
        ),
        now or REPORT_TIME,
    )
    return summary.dropna(subset="city") if city else summary


def market_summary_document(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime | None = None,
    city: str | None = None,
) -> DataFrame:
    """Export the full market summary as one nested JSON document per city, plus one for the country.

    If `now` is given, inventory is calculated as of that time. If `city` is given, only that city's document is
    built and upserted into the export.
    """
    all_listings = snapshot_as_of(read_table(spark, data_dir, "listings"), now)
    now = now or REPORT_TIME
    listings = filter_by_location(all_listings, city)
    share = F.struct("market_share", "property_type", "avg_price")
    type_shares = (
        property_type_shares(listings)
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(share), asc=False).alias("types"))
    )
    metrics = price_summary(listings, now)
    for lookup in (
        supply_and_demand(listings, now),
        build_demand_advice(all_listings, now).select("city", *_ADVICE_COLUMNS),
        type_shares,
    ):
        metrics = join_lookup(metrics, lookup, ["city"])
    documents = (metrics.dropna(subset="city") if city else metrics).select(
        F.lit(now.date()).alias("report_date"),
        F.when(F.col("city").isNull(), "country").otherwise("city").alias("scope"),
        F.coalesce("city", F.lit(COUNTRY)).alias("location"),
        *(F.struct(*columns).alias(name) for name, columns in _SECTIONS.items()),
        F.coalesce("types", F.array()).alias("property_types"),
        "recommendations",
    )
    export = Warehouse(spark, output_dir).table(
        f"exports/market_summaries/{now.date()}", file_format="json"
    )
    if not (city and export.exists()):
        return export.replace(documents).read()
    is_target_city = (F.col("scope") == "city") & (F.col("location") == city.lower())
    return (
        export.replace(documents.unionByName(export.read().filter(~is_target_city)))
        .read()
        .filter(is_target_city)
    )


def build_report_lines(listings: DataFrame, now: datetime) -> DataFrame:
    """Build the daily summary, price trend and inventory report rows for every city in a single scan."""

    def build_line(report: str, condition: Column, label: Column) -> Column:
        return F.struct(
            F.lit(report).alias("report"), F.when(condition, label).alias("label")
        )

    lines = F.array(
        build_line(
            "daily_summary",
            last_days(now, 1).holds("scraped_at"),
            report_property_type(),
        ),
        build_line(
            "price_trends",
            last_days(now, TREND_DAYS).holds("listed_date"),
            truncate_to_day("listed_date").cast("string"),
        ),
        build_line("inventory", is_active(), bucketize(F.col("price"), PRICE_RANGES)),
    )
    return (
        listings.filter(has_price())
        .select(report_city(), "price", F.inline(lines))
        .filter(F.col("label").isNotNull())
        .groupBy("report", "city", "label")
        .agg(F.count("*").alias("listing_count"), mean("price").alias("avg_price"))
    )


def publish_reports(
    listings: DataFrame, warehouse: Warehouse, now: datetime, run_id: str | None = None
) -> Table:
    """Overwrite `reports/<date>` with the reports for the day before `now`, partitioned by report."""
    reports = warehouse.table(
        f"reports/{last_days(now, 1).start.date()}", partition_by="report"
    )
    return reports.replace(build_report_lines(listings, now), run_id)


def market_reports_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Publish the daily summary, price trend and inventory reports for every city and return their rows.

    If `now` is given, inventory is calculated as of that time.
    """
    listings = snapshot_as_of(read_table(spark, data_dir, "listings"), now)
    return publish_reports(
        listings, Warehouse(spark, output_dir), now or REPORT_TIME
    ).read()
