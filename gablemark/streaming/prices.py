"""Streaming jobs for the price topic: ingestion, change detection, market alerts and user notifications."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.dates import truncate_to_day, truncate_to_month
from gablemark.functions.validation import invalid_price_message_reason
from gablemark.operators.filters import prefilter_by_batch_keys
from gablemark.operators.joins import broadcast_or_salt, match_fragments, join_lookup
from gablemark.operators.ordered_groups import OrderedGroups, preceding_max
from gablemark.plans.price_history import detect_price_changes, filter_valid_messages
from gablemark.sources.schemas import MONEY_TYPE
from gablemark.sources.tables import read_table, stream_table
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Table, Warehouse
from gablemark.streaming.batches import for_each_batch, stored_rows

ALERT_PERCENT = 5

_ID_COLUMNS = "event_id bigint, property_id string"
_PRICE_CHANGE_FIELDS = f"old_price {MONEY_TYPE}, new_price {MONEY_TYPE}, change_percent decimal(18,2), event_time timestamp_ntz"
EVENT_COLUMNS = f"{_ID_COLUMNS}, address string, new_price {MONEY_TYPE}, event_time timestamp_ntz, source string, event_date date"
CHANGE_COLUMNS = f"{_ID_COLUMNS}, address string, {_PRICE_CHANGE_FIELDS}, source string"
ALERT_COLUMNS = f"{_ID_COLUMNS}, alert_type string, {_PRICE_CHANGE_FIELDS}, city string, postal_code string"
NOTIFICATION_COLUMNS = (
    "event_id bigint, user_id bigint, search_id bigint, property_id string, city string, "
    f"new_price {MONEY_TYPE}, change_percent decimal(18,2)"
)


class LatestPriceState:
    """Table-backed streaming state holding the last accepted message per property. Entries never expire.

    A message is accepted only if its (event_time, event_id) is greater than that of every preceding message for
    the property, so the last accepted message is always the maximum. The strict comparison drops both
    out-of-order messages and duplicates.
    """

    # Each batch appends state for its own properties only. Every N batches, compact to one row per property.
    COMPACT_EVERY = 32

    def __init__(self, table: Table):
        self._table = table

    def changes_in(self, batch_df: DataFrame) -> DataFrame:
        """Return the price changes in a batch of valid messages, processed in `event_id` order."""
        groups = OrderedGroups(batch_df, ["property_id"], ["event_id"])
        messages_df = self._with_quote(batch_df)
        if self._table.exists():
            # State rows have a null `event_id`, so they sort before the batch's rows.
            candidates_df = prefilter_by_batch_keys(
                self._table.read(), batch_df, "property_id"
            )
            state_df = candidates_df.join(
                batch_df.select("property_id").distinct(), "property_id", "left_semi"
            )
            messages_df = messages_df.unionByName(state_df, allowMissingColumns=True)
        with_previous_df = groups.scan(
            groups.gather(messages_df).distinct(), last=preceding_max(F.col("quote"))
        )
        accepted_df = with_previous_df.filter(
            F.col("event_id").isNotNull() & (F.col("quote") > F.col("last"))
        )
        return detect_price_changes(accepted_df, F.col("last.new_price"))

    def remember(self, batch_df: DataFrame, batch_id: str) -> None:
        def get_latest_quotes(df: DataFrame) -> DataFrame:
            return df.groupBy("property_id").agg(F.max("quote").alias("quote"))

        quotes_df = self._with_quote(batch_df).select("property_id", "quote")
        if (self._table.version() + 1) % self.COMPACT_EVERY:
            self._table.append(get_latest_quotes(quotes_df), batch_id)
        else:
            self._table.replace(
                get_latest_quotes(quotes_df.unionByName(self._table.read())).orderBy(
                    "property_id"
                ),
                batch_id,
            )

    @staticmethod
    def _with_quote(messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumn(
            "quote", F.struct("event_time", "event_id", "new_price")
        )


def process_price_changes(
    messages_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Detect price changes in a message stream, apply `transform`, and append the result to `prices/<name>`."""
    output_table = warehouse.table(f"prices/{name}")
    price_state = LatestPriceState(
        warehouse.table(f"state/last_prices_for_{name}", sort_by="property_id")
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Write the output before the state: after a failure in between, the replay still sees the pre-batch prices.
        if not output_table.has_run(batch_id):
            output_table.compact().append(
                transform(price_state.changes_in(batch_df)), batch_id
            )
        price_state.remember(batch_df, batch_id)

    for_each_batch(
        filter_valid_messages(messages_df).drop("received_at"),
        warehouse,
        f"price_{name}",
        write_batch,
    )
    return output_table


def build_market_alerts(
    changes_df: DataFrame, listings_df: DataFrame, threshold: float
) -> DataFrame:
    """Return price rises and drops of at least `threshold` percent, enriched with the listing's location if known."""
    change_percent = F.col("change_percent")
    alerts_df = materialize(changes_df.filter(F.abs(change_percent) >= threshold))
    # A left join cannot broadcast its left side. Semi join first to avoid shuffling the listings for a few alerts.
    locations_df = listings_df.select(
        F.col("id").alias("property_id"), "city", "postal_code"
    )
    locations_df = locations_df.join(
        alerts_df.select("property_id").distinct(), "property_id", "left_semi"
    )
    alert_type = F.when(change_percent > 0, "price_rise").otherwise("price_drop")
    return join_lookup(alerts_df, locations_df, ["property_id"]).withColumn(
        "alert_type", alert_type
    )


def build_notifications(alerts_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return one row per alert and user subscribed to its city, with the user's lowest matching `search_id`."""
    city_alerts_df = alerts_df.filter(F.col("city").isNotNull()).withColumn(
        "city_text", F.lower("city")
    )
    city_alerts_df = materialize(
        city_alerts_df.select(
            "event_id",
            "property_id",
            "city",
            "city_text",
            "new_price",
            "change_percent",
        )
    )
    subscriptions_df = searches_df.filter("wants_alerts AND city != ''").withColumn(
        "fragment", F.lower("city")
    )
    subscribers_df = (
        match_fragments(
            city_alerts_df.select("city_text"), subscriptions_df.select("fragment")
        )
        .join(subscriptions_df, "fragment")
        .groupBy("city_text", "user_id")
        .agg(F.min("search_id").alias("search_id"))
    )
    return broadcast_or_salt(
        city_alerts_df, materialize(subscribers_df), ["city_text"], "event_id"
    ).drop("city_text")


def ingest_messages(messages_df: DataFrame, warehouse: Warehouse) -> Table:
    """Deduplicate a message stream, appending valid messages to `prices/events` and quarantining invalid ones."""
    events_table = warehouse.table("prices/events", partition_by="event_month")
    quarantine_table = warehouse.table("quarantine/price_messages")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        date_exprs = {
            "event_date": truncate_to_day("event_time"),
            "event_month": truncate_to_month("event_time"),
        }
        events_table.append_unseen(
            filter_valid_messages(batch_df).withColumns(date_exprs).distinct(),
            ["event_id"],
            batch_id,
        )
        invalid_df = batch_df.withColumn(
            "reason", invalid_price_message_reason()
        ).dropna(subset="reason")
        quarantine_table.append_unseen(invalid_df.distinct(), ["event_id"], batch_id)

    for_each_batch(messages_df, warehouse, "price_events", write_batch)
    return events_table


def stream_price_update_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each valid message from the price topic into the event table exactly once, even if late or redelivered."""
    messages_df = stream_table(spark, data_dir, "price_updates", files_per_batch)
    return stored_rows(
        ingest_messages(messages_df, Warehouse(spark, output_dir)), EVENT_COLUMNS
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect price changes as messages arrive, ignoring messages older than the property's latest price."""
    messages_df = stream_table(spark, data_dir, "price_updates", files_per_batch)
    changes_table = process_price_changes(
        messages_df, Warehouse(spark, output_dir), "changes", lambda df: df
    )
    return stored_rows(changes_table, CHANGE_COLUMNS)


def stream_market_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = ALERT_PERCENT,
) -> DataFrame:
    """Emit an alert whenever an asking price changes by `threshold` percent or more."""

    def to_alerts(changes_df: DataFrame) -> DataFrame:
        return build_market_alerts(
            changes_df, read_table(spark, data_dir, "listings"), threshold
        )

    messages_df = stream_table(spark, data_dir, "price_updates", files_per_batch)
    return stored_rows(
        process_price_changes(
            messages_df, Warehouse(spark, output_dir), "alerts", to_alerts
        ),
        ALERT_COLUMNS,
    )


def stream_user_notifications(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = ALERT_PERCENT,
) -> DataFrame:
    """Write one notification to the outbox per market alert and user subscribed to its city."""

    def to_notifications(changes_df: DataFrame) -> DataFrame:
        alerts_df = build_market_alerts(
            changes_df, read_table(spark, data_dir, "listings"), threshold
        )
        return build_notifications(
            alerts_df, read_table(spark, data_dir, "saved_searches")
        )

    messages_df = stream_table(spark, data_dir, "price_updates", files_per_batch)
    outbox_table = process_price_changes(
        messages_df, Warehouse(spark, output_dir), "outbox", to_notifications
    )
    return stored_rows(outbox_table, NOTIFICATION_COLUMNS)
