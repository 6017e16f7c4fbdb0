"""Parse records from raw responses of the official statistics API.

A response is a JSON object with its records in the 'value' array. Failed or malformed responses yield no records
and never fail a job. Non-object array elements are skipped but still count towards record positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.json_values import (
    json_integer,
    json_number,
    nan_as_null,
    quote_json_numbers,
    with_parsed_json,
)
from gablemark.sources.tables import ensure_min_partitions

SOURCE = "official"
DATA_ENDPOINT = "TypedDataSet"

# API field names that are referenced explicitly.
REGION = "RegioS"
PERIOD = "Perioden"
MEAN_SALE_PRICE = "GemiddeldeVerkoopprijs_1"
HOMES_SOLD = "AantalVerkopen_2"
NEIGHBORHOOD = "WijkenEnBuurten"
INCOME_IN_THOUSANDS = "GemiddeldInkomenPerInwoner_66"

# Fallback regions, periods and mean sale price (in euros) for when the API returns no data.
FALLBACK_REGIONS = ("Amsterdam", "Rotterdam", "Utrecht", "Den Haag", "Eindhoven")
FALLBACK_PERIODS = ("2020JJ00", "2021JJ00", "2022JJ00", "2023JJ00")
DEFAULT_SALE_PRICE = 300_000

VARIANT_MAP_SCHEMA = "map<string, variant>"


def arrival_order() -> Column:
    """Return a sort key that orders records by arrival. Figures get revised, so the latest takes precedence."""
    return F.struct("response_id", "record_no")


def filter_data_responses(responses: DataFrame, dataset_col: str) -> DataFrame:
    """Return the data endpoint responses that have a non-null dataset identifier in `dataset_col`."""
    return responses.filter(
        (F.col("endpoint") == DATA_ENDPOINT) & F.col(dataset_col).isNotNull()
    )


def with_entries(
    responses: DataFrame, record_schema: str = VARIANT_MAP_SCHEMA
) -> DataFrame:
    """Add `entries`, the response's array parsed with `record_schema`. Non-object elements become null."""
    payload = F.when(F.col("status") == 200, nan_as_null(F.col("payload")))
    return with_parsed_json(
        ensure_min_partitions(responses),
        "entries",
        payload,
        f"array<{record_schema}>",
        ".value",
    )


def records(responses: DataFrame, record_schema: str = VARIANT_MAP_SCHEMA) -> DataFrame:
    """Return one row per record, with the response columns, `record_no` (1-based array position) and `record`."""
    return explode_entries(
        with_entries(responses.filter(F.col("status") == 200), record_schema)
    )


def parse_text_records(responses: DataFrame) -> DataFrame:
    """Like `records`, but `record` is JSON text whose fields, parsed as strings, can be passed to `raw_json_text`."""
    return explode_entries(with_text_entries(responses.filter(F.col("status") == 200)))


def with_text_entries(responses: DataFrame) -> DataFrame:
    """Like `with_entries`, but each record is JSON text, as described in `parse_text_records`."""
    # The strict parser identifies valid records. The lenient parser preserves key order in nested values.
    json_texts = F.from_json(
        quote_json_numbers(nan_as_null(F.col("payload"))), "value array<string>"
    )["value"]
    entries = F.zip_with(
        "entries", json_texts, lambda entry, text: F.when(entry.isNotNull(), text)
    )
    return with_entries(responses, "struct<>").withColumn("entries", entries)


def explode_entries(responses: DataFrame) -> DataFrame:
    """Explode the `entries` of parsed responses into rows with `record_no` and `record`."""
    # With plain posexplode, Spark would infer a filter on `entries` and parse each payload two more times.
    exploded = responses.select(
        "*", F.posexplode_outer("entries").alias("record_no", "record")
    )
    numbered = exploded.filter(F.col("record").isNotNull()).withColumn(
        "record_no", F.col("record_no") + 1
    )
    return numbered.drop("entries", "payload")


def house_price_records(responses: DataFrame) -> DataFrame:
    """Parse the records of the house price dataset. `padded_region` and `period` keep the raw API values."""
    record_schema = f"struct<{REGION}: string, {PERIOD}: string, {MEAN_SALE_PRICE}: variant, {HOMES_SOLD}: variant>"
    record = F.col("record")
    return _parse_dataset_records(responses, "house_prices", record_schema).select(
        "response_id",
        "record_no",
        record[REGION].alias("padded_region"),
        F.trim(record[REGION]).alias("region"),
        record[PERIOD].alias("period"),
        json_number(record[MEAN_SALE_PRICE]).alias("avg_sale_price"),
        json_integer(record[HOMES_SOLD]).alias("transaction_count"),
        "collected_at",
    )


def official_prices(responses: DataFrame) -> DataFrame:
    """Return the latest positive mean sale price per `region` and `period` as `official_price`."""
    valid_prices = house_price_records(responses).filter(F.col("avg_sale_price") > 0)
    latest_price = F.max_by("avg_sale_price", arrival_order())
    return valid_prices.groupBy("region", "period").agg(
        latest_price.alias("official_price")
    )


def neighborhood_incomes(responses: DataFrame) -> DataFrame:
    """Return the latest positive per capita income for each `neighborhood_code`, in euros."""
    record_schema = f"struct<{NEIGHBORHOOD}: string, {INCOME_IN_THOUSANDS}: variant>"
    record = F.col("record")
    return (
        _parse_dataset_records(responses, "demographics", record_schema)
        .withColumn("income", json_number(record[INCOME_IN_THOUSANDS]) * 1000)
        .filter(F.col("income") > 0)
        .groupBy(F.trim(record[NEIGHBORHOOD]).alias("neighborhood_code"))
        .agg(F.max_by("income", arrival_order()).alias("neighborhood_avg_income"))
    )


def _parse_dataset_records(
    responses: DataFrame, dataset_key: str, record_schema: str
) -> DataFrame:
    return records(
        filter_data_responses(responses, "dataset_key").filter(
            F.col("dataset_key") == dataset_key
        ),
        record_schema,
    )
