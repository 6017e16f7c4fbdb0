"""Store, union, profile and sample official datasets whose schemas are not known in advance."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, REPORT_TIME, RUN_INTERVAL
from gablemark.functions.advert_text import null_if_empty
from gablemark.functions.binding import let
from gablemark.functions.dates import (
    Period,
    timestamp_literal,
    truncate_to_run_interval,
)
from gablemark.functions.json_values import raw_json_text, json_type, last_of_each_name
from gablemark.operators.filters import prefilter_by_batch_keys
from gablemark.session import run_in_parallel
from gablemark.sources import statistics
from gablemark.sources.statistics import (
    FALLBACK_PERIODS,
    FALLBACK_REGIONS,
    filter_data_responses,
)
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize
from gablemark.storage.table import WRITE_COLUMN, SchemaMismatchError, Table, Warehouse

# Columns that identify the origin of a stored record.
LINEAGE_COLUMNS = (
    "response_id",
    "record_no",
    "dataset_key",
    "dataset_id",
    "source",
    "collected_at",
)

# Placeholders for missing numeric values. The service pads them with spaces.
MISSING_VALUE_MARKERS = ("", ".")

WIDE_PREFIX = "stat_"
MAX_FOLDER_NAME_LENGTH = 200

# The most frequent fields get their own columns, up to this limit. The rest go into a single map column.
MAX_COLUMNS = 500
OTHER_FIELDS = "other_fields"

# Parsed responses are hash-partitioned by dataset key, so building one dataset's table scans few other datasets.
_DATASET_BUCKETS = 64


def dataset_table(warehouse: Warehouse, dataset_key: str) -> Table:
    """Return the table for a dataset. The key comes from input data, so it is escaped before use in a path."""
    name = quote(dataset_key, safe="")
    if len(name) > MAX_FOLDER_NAME_LENGTH:
        name = sha256(name.encode()).hexdigest()
    return warehouse.table(f"statistics/dataset_{name}")


def store_datasets(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append records from new responses to one table per dataset, inferring its schema. Returns counts per dataset.

    Each response is parsed once, into `statistics/answers`. Dataset tables are loaded incrementally, or rebuilt from
    the parsed responses if new records change the schema. The counts cover all stored data.
    """

    def parse(new_responses: DataFrame) -> DataFrame:
        records = F.array_compact("entries")
        return statistics.with_entries(new_responses).withColumns(
            {
                "held": F.coalesce(F.array_size(records), F.lit(0)),
                "fields": _distinct_fields(records),
            }
        )

    parsed = _parse_new_responses(
        responses, warehouse.table("statistics/answers", partition_by="shelf"), parse
    ).read()
    record_count = F.col("held")
    counts = parsed.groupBy("dataset_key").agg(
        F.count("*").alias("response_count"),
        F.count_if(record_count == 0).alias("skipped_responses"),
        F.sum(record_count).alias("record_count"),
        F.max(F.when(record_count > 0, F.col("collected_at"))).alias(
            "last_collected_at"
        ),
        F.max(F.when(record_count > 0, F.col("load_no"))).alias("last_load"),
    )
    datasets = materialize(
        counts.join(
            _infer_dataset_columns(parsed.filter(record_count > 0)), "dataset_key"
        )
    )

    def store_dataset(dataset: Row) -> None:
        bucket_responses = parsed.filter(
            F.col("shelf") == _dataset_bucket(F.lit(dataset.dataset_key))
        )
        records = statistics.explode_entries(
            bucket_responses.filter(F.col("dataset_key") == dataset.dataset_key)
        )
        table = dataset_table(warehouse, dataset.dataset_key)
        _catch_up(
            table,
            records,
            dict(dataset.columns),
            dataset.field_count,
            dataset.last_load,
        )

    pending = datasets.toLocalIterator()
    while batch := list(islice(pending, _DATASET_BUCKETS)):
        run_in_parallel(
            warehouse.spark, (partial(store_dataset, dataset) for dataset in batch)
        )
    return datasets.select(
        "dataset_key",
        "response_count",
        "skipped_responses",
        "record_count",
        "field_count",
        "last_collected_at",
    )


def statistics_collect(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store every official dataset as a typed table with lineage. Failed, malformed and empty responses are skipped.

    Tables are loaded incrementally, and responses that are already stored are not parsed again.
    """
    return store_datasets(
        read_table(spark, data_dir, "stat_responses"), Warehouse(spark, output_dir)
    )


def statistics_wide_union(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union all collected datasets into a wide table with one string column per field. Returns its non-null cells.

    New responses are parsed into `statistics/cells`, and the wide table is built from there.
    """

    def parse_cells(record: Column) -> Column:
        fields = let(F.from_json(record, "map<string, string>"), last_of_each_name)
        string_fields = F.transform_values(
            fields,
            lambda _, value: F.when(
                ~F.trim(value).isin("", "nan"), raw_json_text(value)
            ),
        )
        return F.transform_keys(
            string_fields, lambda name, _: F.concat(F.lit(WIDE_PREFIX), name)
        )

    def parse(new_responses: DataFrame) -> DataFrame:
        return statistics.with_text_entries(new_responses).withColumn(
            "entries", F.transform("entries", parse_cells)
        )

    warehouse = Warehouse(spark, output_dir)
    parsed = _parse_new_responses(
        read_table(spark, data_dir, "stat_responses"),
        warehouse.table("statistics/cells"),
        parse,
    )
    records = statistics.explode_entries(parsed.read())
    cells = records.select("*", F.explode("record").alias("column_name", "cell_value"))
    top_fields = (
        cells.groupBy("column_name")
        .count()
        .orderBy(F.desc("count"), "column_name")
        .take(MAX_COLUMNS + 1)
    )
    column_types = dict.fromkeys(
        sorted(name for name, _ in top_fields[:MAX_COLUMNS]), "string"
    )
    _catch_up(
        warehouse.table("statistics/wide"),
        records,
        column_types,
        len(top_fields),
        parsed.version(),
    )
    non_null_cells = cells.dropna(subset="cell_value")
    return non_null_cells.select(
        "response_id", "record_no", "column_name", "dataset_key", "cell_value"
    )


def statistics_price_region_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each dataset's price and region fields by name, and count their non-empty values."""
    records = statistics.parse_text_records(
        filter_data_responses(
            read_table(spark, data_dir, "stat_responses"), "dataset_id"
        )
    )
    name = F.lower("field_name")
    is_price = name.contains("prijs") | name.contains("price")
    is_region = name.contains("regio")
    return (
        records.withColumn("members", F.from_json("record", "map<string, string>"))
        .select(
            "dataset_id",
            F.explode(last_of_each_name(F.col("members"))).alias("field_name", "value"),
        )
        .filter(is_price | is_region)
        .withColumn("text", null_if_empty(raw_json_text(F.col("value"))))
        .groupBy("dataset_id", "field_name")
        .agg(
            is_price.alias("is_price"),
            is_region.alias("is_region"),
            F.count("text").alias("value_count"),
            F.count_distinct("text").alias("distinct_values"),
        )
    )


def statistics_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each non-empty dataset, returning its columns, row count and first record."""
    responses = statistics.with_entries(
        filter_data_responses(
            read_table(spark, data_dir, "stat_responses"), "dataset_id"
        )
    )
    names = F.array_distinct(F.flatten(F.transform("records", F.map_keys)))
    sample = F.struct("response_id", F.to_json(F.get("records", 0)).alias("record"))
    # Each response explodes to one row per column name. Take its count and sample from the first row only.
    is_first = F.coalesce("place", F.lit(0)) == 0
    column_stats = (
        responses.withColumn("records", F.array_compact("entries"))
        .select(
            "dataset_id",
            F.array_size("records").alias("held"),
            sample.alias("sample"),
            names.alias("names"),
        )
        .select("*", F.posexplode_outer("names").alias("place", "name"))
        .groupBy("dataset_id", "name")
        .agg(
            F.sum(F.when(is_first, F.col("held"))).alias("held"),
            F.min(F.when(is_first & (F.col("held") > 0), F.col("sample"))).alias(
                "sample"
            ),
        )
    )
    return (
        column_stats.groupBy("dataset_id")
        .agg(
            F.sum("held").alias("row_count"),
            F.sort_array(F.collect_list("name")).alias("column_names"),
            F.count("name").cast("int").alias("column_count"),
            F.min("sample")["response_id"].alias("sample_response_id"),
            F.min("sample")["record"].alias("sample_record"),
        )
        .filter(F.col("row_count") > 0)
    )


def get_first_records(responses: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records of each dataset as JSON. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("dataset_id").orderBy("response_id", "record_no")
    )
    non_null_values = F.filter(
        F.map_values("record"), lambda value: ~F.is_variant_null(value)
    )
    return (
        statistics.records(filter_data_responses(responses, "dataset_id"))
        .withColumn("sample_no", row_number)
        .filter(F.col("sample_no") <= limit)
        .select(
            "dataset_id",
            "sample_no",
            "response_id",
            "record_no",
            F.array_size(non_null_values).alias("filled_fields"),
            F.to_json("record").alias("record_json"),
            "collected_at",
        )
    )


def statistics_sample_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sample_size: int = 3,
) -> DataFrame:
    """Export the first records of every dataset as JSON, each with its dataset ID and collection timestamp."""
    samples = get_first_records(
        read_table(spark, data_dir, "stat_responses"), sample_size
    )
    export_table = Warehouse(spark, output_dir).table(
        "exports/statistics_samples", file_format="json"
    )
    return export_table.replace(samples).read().drop("collected_at")


def statistics_collect_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_run: datetime = REPORT_TIME,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Store the regions and periods that each scheduled run from `first_run` to `now` collected prices for.

    Runs with no data from the service get a fixed set of rows flagged as fallback, so downstream steps never
    receive empty input. Returns the coverage of each run.
    """
    responses = read_table(spark, data_dir, "stat_responses").filter(
        Period(first_run, now).holds("collected_at")
    )
    official_counts = (
        statistics.house_price_records(responses)
        .select(
            truncate_to_run_interval("collected_at").alias("run_start"),
            F.col("padded_region").alias("region"),
            "period",
        )
        .fillna("Unknown")
        .groupBy("run_start", "region", "period")
        .agg(F.count("*").alias("record_count"))
    )
    run_starts = F.sequence(
        timestamp_literal(first_run), timestamp_literal(now), F.lit(RUN_INTERVAL)
    )
    runs = (
        spark.tvf.explode(run_starts)
        .toDF("run_start")
        .filter(F.col("run_start") < timestamp_literal(now))
    )
    is_official = F.col("record_count").isNotNull()

    def explode_with_fallback(column: str, fallback: Iterable[str]) -> Column:
        return F.explode(
            F.when(is_official, F.array(column)).otherwise(F.lit(list(fallback)))
        )

    coverage = (
        runs.join(official_counts, "run_start", "left")
        .withColumn("region", explode_with_fallback("region", FALLBACK_REGIONS))
        .withColumn("period", explode_with_fallback("period", FALLBACK_PERIODS))
        .withColumn(
            "data_source", F.when(is_official, statistics.SOURCE).otherwise("fallback")
        )
        .fillna({"record_count": 1})
    )
    stored = (
        Warehouse(spark, output_dir)
        .table("statistics/run_coverage")
        .replace(coverage)
        .read()
    )
    return stored.groupBy("run_start", "data_source").agg(
        F.sum("record_count").alias("records_collected"),
        F.count_distinct("region").alias("regions_covered"),
        F.count_distinct("period").alias("periods_covered"),
    )


def _dataset_bucket(dataset_key: Column) -> Column:
    return F.pmod(F.xxhash64(dataset_key), F.lit(_DATASET_BUCKETS))


def _parse_new_responses(
    responses: DataFrame, table: Table, parse: Callable[[DataFrame], DataFrame]
) -> Table:
    """Parse the data responses not yet in `table` and append them with the current load number."""
    data_responses = filter_data_responses(responses, "dataset_key")
    if table.exists():
        new_ids = materialize(
            data_responses.select("response_id").join(
                table.read(), "response_id", "left_anti"
            )
        )
        if new_ids.isEmpty():
            return table
        data_responses = prefilter_by_batch_keys(
            data_responses, new_ids, "response_id"
        ).join(new_ids, "response_id", "left_semi")
    metadata_columns = {
        "load_no": F.lit(table.version() + 1),
        "shelf": _dataset_bucket(F.col("dataset_key")),
    }
    return table.append(
        parse(data_responses).drop("payload").withColumns(metadata_columns)
    )


def _catch_up(
    table: Table,
    records: DataFrame,
    types: Mapping[str, str],
    field_count: int,
    last_load: int,
) -> None:
    """Append pending loads through `last_load`, with one column per field in `types`. Rebuild on a schema change."""
    if table.has_run(str(last_load)):
        return
    record = F.col("record")
    columns = [
        record[field].try_cast(types[field]).alias(name)
        for field, name in zip(types, _disambiguate_column_names(types))
    ]
    if field_count > len(types):
        other_fields = F.map_filter(record, lambda field, _: ~field.isin(list(types)))
        columns.append(other_fields.cast("map<string, string>").alias(OTHER_FIELDS))
    records = records.withColumn("source", F.lit(statistics.SOURCE))
    new_records = records.filter(F.col("load_no") > int(table.last_run() or 0))
    try:
        table.append(new_records.select(*columns, *LINEAGE_COLUMNS), str(last_load))
    except SchemaMismatchError:
        table.replace(records.select(*columns, *LINEAGE_COLUMNS), str(last_load))


def _distinct_fields(records: Column) -> Column:
    """Return the records' distinct fields as "<JSON type>:<name>" strings. The type is empty for missing values."""

    def format_field(field: Column) -> Column:
        has_value = ~F.trim(field["value"].try_cast("string")).isin(
            *MISSING_VALUE_MARKERS
        )
        return F.concat(
            F.when(has_value, json_type(field["value"])).otherwise(""),
            F.lit(":"),
            field["key"],
        )

    return F.array_distinct(
        F.transform(F.flatten(F.transform(records, F.map_entries)), format_field)
    )


def _infer_dataset_columns(responses: DataFrame) -> DataFrame:
    """Return each dataset's `field_count` and `columns`: its most frequent fields, each with its narrowest type."""

    def all_types_in(*allowed_types: str) -> Column:
        return F.bool_and(F.col("kind").isin(*allowed_types))

    narrowest_type = (
        F.when(all_types_in("BIGINT"), "bigint")
        .when(all_types_in("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(all_types_in("BOOLEAN"), "boolean")
        .otherwise("string")
    )
    field_type, field_name = (F.split("field", ":", 2)[index] for index in (0, 1))
    frequency_rank = F.row_number().over(
        Window.partitionBy("dataset_key").orderBy(F.desc("uses"), "name")
    )
    is_top_field = (F.col("place") <= MAX_COLUMNS) & F.col("name").isNotNull()
    return (
        responses.select("dataset_key", F.explode_outer("fields").alias("field"))
        .select(
            "dataset_key",
            field_name.alias("name"),
            null_if_empty(field_type).alias("kind"),
        )
        .groupBy("dataset_key", "name")
        .agg(narrowest_type.alias("type"), F.count("name").alias("uses"))
        .withColumn("place", frequency_rank)
        .groupBy("dataset_key")
        .agg(
            F.count("name").alias("field_count"),
            F.sort_array(
                F.collect_list(F.when(is_top_field, F.struct("name", "type")))
            ).alias("columns"),
        )
    )


def _disambiguate_column_names(names: Iterable[str]) -> Sequence[str]:
    """Append underscores to duplicate or reserved names, comparing case-insensitively as Spark does."""
    used_names = {*LINEAGE_COLUMNS, OTHER_FIELDS, WRITE_COLUMN, ""}
    unique_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
