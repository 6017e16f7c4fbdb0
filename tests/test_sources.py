"""Test message serialisation and schema conversion for external systems."""

from pyspark.sql import functions as F

from gablemark.functions.dates import ntz_to_instant
from gablemark.functions.validation import invalid_price_message_reason
from gablemark.sources.connectors import (
    conform_to_listings_schema,
    decode_price_messages,
    encode_messages,
)
from gablemark.sources.schemas import LISTINGS
from gablemark.sources.tables import read_table, create_small_dataframe
from tests.support import values


def test_price_messages_round_trip_and_malformed_messages_fail_validation(
    spark, tables
):
    message = {
        "new_price": 465_000.01,
        "event_time": "2024-01-01 08:00:00.000001",
        "address": "Brûnelweg 1",
    }
    updates_df = read_table(
        spark, tables.add("price_updates", message).dir, "price_updates"
    )
    encoded_df = encode_messages(updates_df, "property_id").withColumns(
        {
            "value": F.col("value").cast("binary"),
            "timestamp": ntz_to_instant(F.lit("2024-09-01").cast("timestamp_ntz")),
        }
    )
    assert values(encoded_df, "key") == ["l1"]
    assert values(decode_price_messages(encoded_df)) == values(updates_df)

    truncated_df = decode_price_messages(
        encoded_df.withColumn("value", F.substring("value", 1, 20))
    )
    assert (
        truncated_df.select(invalid_price_message_reason()).first()[0]
        == "missing_property_id"
    )


def test_database_rows_are_conformed_to_listings_schema(spark):
    listings_df = conform_to_listings_schema(
        create_small_dataframe(
            spark, [(7, 450_000.0, "x")], "id int, price double, extra string"
        )
    )
    assert dict(listings_df.dtypes) == LISTINGS
    assert values(listings_df, "id", "price", "city") == [("7", 450_000, None)]
