"""Point-in-time market summaries for historical report dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME
from gablemark.functions.dates import truncate_to_day, first_of_month
from gablemark.functions.listing import report_city
from gablemark.operators.filters import filter_by_location
from gablemark.plans.inventory import sales_pace_metrics
from gablemark.plans.reports import TREND_DAYS, summarize_prices
from gablemark.sources.tables import read_table, create_small_dataframe

MONTH_ENDS = tuple(
    str(first_of_month(REPORT_TIME, months).date() - timedelta(days=1))
    for months in range(-32, 1)
)


def listing_snapshots_by_date(
    listings: DataFrame, price_updates: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return one row per listing and `report_date` on or after its listing date, with the end-of-day `price`.

    Uses the latest price update as of that date, falling back to the stored price. `dates` must be sorted ascending.
    """
    date_array = F.lit(list(dates)).cast("array<date>")

    def dates_on_or_after(column: str) -> Column:
        return F.filter(
            date_array, lambda report_date: report_date >= truncate_to_day(column)
        )

    # Keep only the latest update per property and report date, which bounds the size of the collected array.
    price_history = (
        price_updates.filter(
            (F.col("new_price") > 0)
            & (truncate_to_day("event_time") <= F.array_max(date_array))
        )
        .groupBy(
            F.col("property_id").alias("id"),
            F.get(dates_on_or_after("event_time"), 0).alias("known_by"),
        )
        .agg(F.max_by("new_price", F.struct("event_time", "event_id")).alias("price"))
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("known_by", "price")), asc=False
            ).alias("quotes")
        )
    )
    latest_update = F.get(
        F.filter("quotes", lambda update: update["known_by"] <= F.col("report_date")), 0
    )
    return (
        listings.join(price_history, "id", "left")
        .withColumn("report_date", F.explode(dates_on_or_after("listed_date")))
        .withColumn("price", F.coalesce(latest_update["price"], "price"))
        .drop("quotes")
    )


def market_summary_history(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dates: Sequence[str] = MONTH_ENDS,
    city: str | None = None
) -> DataFrame:
    """Backfill the market summary with inventory and asking prices as of the end of each report date.

    Returns one row per date and city, plus a national row per date with a null city. If `city` is given, only its
    rows are returned. Trends and sales cover the 30 days ending on the report date. All dates are computed in one
    pass over the listings.
    """
    dates = sorted(
        {date.fromisoformat(str(report_date)) for report_date in report_dates}
    )
    listings = filter_by_location(
        read_table(spark, data_dir, "listings"), city
    ).withColumn("city", report_city())

    def is_in_trend_window(column: str, offset_days: int = 0) -> Column:
        return (
            F.datediff("report_date", truncate_to_day(column)) - offset_days
        ).between(0, TREND_DAYS - 1)

    summary = summarize_prices(
        listing_snapshots_by_date(
            listings, read_table(spark, data_dir, "price_updates"), dates
        ),
        always=create_small_dataframe(
            spark, [(day, None) for day in dates], "report_date date, city string"
        ),
        active=F.col("sold_date").isNull()
        | (truncate_to_day("sold_date") > F.col("report_date")),
        listed_in=[
            is_in_trend_window("listed_date", offset_days)
            for offset_days in (0, TREND_DAYS, 365)
        ],
        sold_last_month=is_in_trend_window("sold_date"),
    )
    summary = summary.withColumns(
        sales_pace_metrics("total_active_listings", "sold_last_month")
    )
    return summary.dropna(subset="city") if city else summary
