"""Connectors for external systems: a listings database and the Kafka price topic.

They require the database's JDBC driver and spark-sql-kafka, respectively, on Spark's classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.dates import Period, instant_to_ntz
from gablemark.functions.json_values import JSON_TIMESTAMP_OPTIONS
from gablemark.sources.schemas import LISTINGS, PRICE_UPDATES, ddl

PRICE_TOPIC = "property-price-updates"


def read_database_listings(
    spark: SparkSession,
    url: str,
    table: str,
    scraped_period: Period,
    num_partitions: int = 32,
    **options: str,
) -> DataFrame:
    """Read a full listings table over JDBC and conform it to the declared schema, e.g. for an initial load.

    `scraped_period` is the table's approximate time range. It only sets the partition bounds and filters no rows.
    """
    df = spark.read.load(
        format="jdbc",
        url=url,
        dbtable=table,
        partitionColumn="scraped_at",
        lowerBound=str(scraped_period.start),
        upperBound=str(scraped_period.end),
        numPartitions=num_partitions,
        preferTimestampNTZ=True,
        fetchsize=10_000,
        **options,
    )
    return conform_to_listings_schema(df)


def conform_to_listings_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match the listings schema exactly, filling missing columns with null."""
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in LISTINGS
    }
    return df.select(
        *(
            columns[name].cast(data_type).alias(name)
            for name, data_type in LISTINGS.items()
        )
    )


def stream_price_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str = PRICE_TOPIC
) -> DataFrame:
    """Read the price topic as a stream, for use with `ingest_messages` and `process_price_changes`."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return decode_price_messages(spark.readStream.load(format="kafka", **options))


def decode_price_messages(records: DataFrame) -> DataFrame:
    """Deserialize each Kafka record's JSON `value` to a `price_updates` row, with its timestamp as `received_at`.

    Unparseable values become null, so a malformed message is quarantined downstream instead of failing the stream.
    """
    payload_fields = [name for name in PRICE_UPDATES if name != "received_at"]
    message = F.from_json(
        F.col("value").cast("string"), ddl("price_updates", payload_fields)
    ).alias("message")
    received_at = instant_to_ntz(F.col("timestamp")).alias("received_at")
    return records.select(message, received_at).select("message.*", "received_at")


def encode_messages(df: DataFrame, key_col: str) -> DataFrame:
    """Serialize rows, such as alerts or notifications, to the `key` and JSON `value` that the Kafka sink expects."""
    return df.select(
        F.col(key_col).cast("string").alias("key"),
        F.to_json(F.struct("*"), JSON_TIMESTAMP_OPTIONS).alias("value"),
    )
