"""Discover housing datasets and their endpoints in the statistics service catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.json_values import nan_as_null, with_parsed_json
from gablemark.operators.ordered_groups import OrderedGroups, row_number
from gablemark.sources import statistics
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

# Housing keywords. NAME_KEYWORDS are matched against the dataset name; KEYWORDS also against title and description.
NAME_KEYWORDS = ("huis", "woning", "house", "price", "verkoop")
KEYWORDS = (
    *NAME_KEYWORDS,
    "vastgoed",
    "real estate",
    "koop",
    "woningmarkt",
    "prijzen",
    "transacties",
    "bouw",
)

# The endpoints that a dataset can expose.
DATASET_ENDPOINTS = (
    "TypedDataSet",
    "DataProperties",
    "CategoryGroups",
    "UntypedDataSet",
    "Dimensions",
)

_URL_BUCKETS = 64


def find_housing_datasets(responses: DataFrame) -> DataFrame:
    """Return each dataset's first catalog entry and its position, if that entry matches a housing keyword."""
    schema = (
        "struct<name: string, title: string, description: string, Modified: string>"
    )
    entry = F.struct(
        "response_id",
        "record_no",
        "record.title",
        "record.description",
        "record.Modified",
    )
    return (
        statistics.records(responses.filter(F.col("endpoint") == "catalog"), schema)
        .filter(F.col("record.name").isNotNull())
        .groupBy("endpoint", F.col("record.name").alias("dataset_id"))
        .agg(F.min(entry).alias("entry"))
        .select("endpoint", "dataset_id", "entry.*")
        .filter(_contains_keywords(KEYWORDS, "dataset_id", "title", "description"))
    )


def catalog_keyword_search(
    spark: SparkSession, data_dir: str, *, limit: int | None = None
) -> DataFrame:
    """Search the catalog for housing datasets by keyword and number them in discovery order.

    If `limit` is set, return only the first `limit` datasets.
    """
    datasets = materialize(
        find_housing_datasets(read_table(spark, data_dir, "stat_responses"))
    )
    ordered_groups = OrderedGroups(datasets, ["endpoint"], ["response_id", "record_no"])
    numbered = ordered_groups.scan(datasets, discovery_no=row_number())
    return (
        numbered.filter(F.col("discovery_no") <= limit) if limit else numbered
    ).select(
        "dataset_id",
        "title",
        F.coalesce("Modified", F.lit("")).alias("updated"),
        _contains_keywords(NAME_KEYWORDS, "dataset_id").alias("name_match"),
        "discovery_no",
    )


def catalog_working_endpoints(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the URLs to fetch housing data from, and export them as JSON.

    Assumes that any base URL with an HTTP 200 catalog response serves all available endpoints of all housing datasets.
    """
    responses = read_table(spark, data_dir, "stat_responses")
    ok_responses = responses.filter(F.col("status") == 200)
    endpoint = F.col("endpoint")
    available_endpoints = (
        ok_responses.filter(endpoint.isin("metadata", *DATASET_ENDPOINTS))
        .groupBy("dataset_id")
        .agg(F.collect_set("endpoint").alias("endpoints"))
        .filter(F.array_contains("endpoints", "metadata"))
    )
    # Cross join datasets and base URLs by hashing the datasets into buckets and replicating the base URLs to each
    # bucket, so neither side has to fit in one task.
    datasets = find_housing_datasets(responses).join(available_endpoints, "dataset_id")
    base_urls = ok_responses.filter(endpoint == "catalog").select("base_url").distinct()
    urls = (
        datasets.withColumn("bucket", F.pmod(F.hash("dataset_id"), _URL_BUCKETS))
        .join(
            base_urls.withColumn(
                "bucket", F.explode(F.sequence(F.lit(0), F.lit(_URL_BUCKETS - 1)))
            ),
            "bucket",
        )
        .withColumn("endpoint", F.explode(F.array_remove("endpoints", "metadata")))
        .withColumn("url", F.concat_ws("/", "base_url", "dataset_id", "endpoint"))
        .select(
            "base_url",
            "dataset_id",
            "endpoint",
            "url",
            F.col("title").alias("dataset_title"),
        )
    )
    return (
        Warehouse(spark, output_dir)
        .table("exports/working_endpoints", file_format="json")
        .replace(urls)
        .read()
    )


def statistics_dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's tables, using only its latest metadata response, even if that response is an error."""
    latest = (
        read_table(spark, data_dir, "stat_responses")
        .filter((F.col("endpoint") == "metadata") & F.col("dataset_id").isNotNull())
        .groupBy("dataset_id")
        .agg(
            F.max_by(
                F.struct("status", "payload", "collected_at"), "response_id"
            ).alias("answer")
        )
        .select("dataset_id", "answer.*")
    )
    payload = F.when(F.col("status") == 200, nan_as_null(F.col("payload")))
    succeeded = F.col("document").isNotNull()
    table_names = F.when(succeeded, F.coalesce("document.value.name", F.array()))
    return with_parsed_json(
        latest, "document", payload, "struct<value: array<struct<name: string>>>"
    ).select(
        "dataset_id",
        F.when(succeeded, "success").otherwise("error").alias("outcome"),
        F.nullif("status", F.lit(200)).alias("error_code"),
        F.array_size(table_names).alias("table_count"),
        F.array_compact(table_names).alias("table_names"),
        "collected_at",
    )


def _contains_keywords(keywords: Sequence[str], *columns: str) -> Column:
    text = F.concat_ws(" ", *(F.coalesce(column, F.lit("")) for column in columns))
    return F.lower(text).rlike("|".join(keywords))
