"""Derive price changes, validity periods and point-in-time prices from the full history of price messages.

Messages are ordered by event time to handle late arrivals. The data can be heavily skewed towards a single
property, so these jobs scan with `OrderedGroups` instead of plain window functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.numbers import rounded_percent_change
from gablemark.operators.ordered_groups import (
    OrderedGroups,
    next_value,
    previous_value,
    row_number,
)
from gablemark.sources.tables import read_table
from gablemark.storage.table import Warehouse


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a property ID, an event time and a positive price. Does not deduplicate."""
    return messages.filter(
        F.col("property_id").isNotNull()
        & F.col("event_time").isNotNull()
        & (F.col("new_price") > 0)
    )


def detect_price_changes(messages: DataFrame, old_price: Column) -> DataFrame:
    """Return the messages whose price differs from `old_price`, with the percentage change."""
    new_price = F.col("new_price")
    return messages.filter(new_price != old_price).select(
        "event_id",
        "property_id",
        "address",
        old_price.alias("old_price"),
        "new_price",
        rounded_percent_change(new_price, old_price).alias("change_percent"),
        "event_time",
        "source",
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all asking price changes for each property, excluding its initial price."""
    messages = filter_valid_messages(read_table(spark, data_dir, "price_updates")).drop(
        "received_at"
    )
    groups = OrderedGroups(messages, ["property_id"], ["event_time", "event_id"])
    with_previous = groups.scan(
        groups.gather(messages).distinct(),
        previous_price=previous_value(F.col("new_price")),
    )
    return detect_price_changes(with_previous, F.col("previous_price"))


def price_history_snapshot(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each property's asking prices as versioned validity periods (SCD Type 2), without gaps or overlaps.

    If a property has several messages with the same event time, the last to arrive is used.
    """
    messages = filter_valid_messages(read_table(spark, data_dir, "price_updates"))
    groups = OrderedGroups(messages, ["property_id"], ["event_time"])
    by_event_time = groups.gather(messages).groupBy("property_id", "event_time")
    prices = by_event_time.agg(F.max_by("new_price", "event_id").alias("price"))
    with_previous = groups.scan(prices, previous_price=previous_value(F.col("price")))
    period_starts = with_previous.filter(
        ~F.col("price").eqNullSafe(F.col("previous_price"))
    )
    periods = groups.scan(
        period_starts, version_no=row_number(), valid_to=next_value(F.col("event_time"))
    ).select(
        "property_id",
        F.col("version_no").cast("int"),
        "price",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return Warehouse(spark, output_dir).table("prices/history").replace(periods).read()


def price_at_prediction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the asking price in effect at each prediction time, and its difference from the predicted price.

    This as-of join unions predictions and prices into one timeline per property and forward-fills the
    price, so each prediction matches at most one price.
    """
    messages = filter_valid_messages(read_table(spark, data_dir, "price_updates"))
    predictions = read_table(spark, data_dir, "predictions").select(
        "id",
        "property_id",
        "predicted_price",
        F.col("prediction_date").alias("event_time"),
    )
    price_event = F.struct("event_id", F.col("new_price").alias("price")).alias("ask")
    timeline = predictions.unionByName(
        messages.select("property_id", "event_time", price_event),
        allowMissingColumns=True,
    )
    # Nulls sort first, so a price (null `id`) precedes a prediction with the same timestamp, and a
    # prediction with a null date precedes every price.
    groups = OrderedGroups(timeline, ["property_id"], ["event_time", "id"])
    deduplicated = (
        groups.gather(timeline)
        .groupBy(*predictions.columns)
        .agg(F.max("ask").alias("ask"))
    )
    return (
        groups.scan(deduplicated, in_force=previous_value(F.col("ask")))
        .filter(F.col("id").isNotNull())
        .select(
            "id",
            "property_id",
            "predicted_price",
            "in_force.event_id",
            F.col("in_force.price").alias("asking_price"),
            (F.col("predicted_price") - F.col("in_force.price")).alias("price_gap"),
        )
    )
