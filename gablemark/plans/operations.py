"""Operational reports on statistics service availability and task success rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.json_values import (
    is_json_true,
    json_integer,
    json_number,
    with_parsed_json,
)
from gablemark.functions.numbers import rounded_percentage
from gablemark.operators.aggregates import row_count, aggregate_grouping_sets
from gablemark.operators.filters import filter_without_pushdown
from gablemark.sources.tables import read_table
from gablemark.storage.table import Warehouse

# Schemas for the sections of an investigation report: results keyed by URL and by dataset ID.
_RESULT_SCHEMA = "struct<status: variant, working: variant, content_type: string, error: string, data_records: variant>"
_RESULTS_BY_URL_SCHEMA = f"map<string, {_RESULT_SCHEMA}>"
_RESULTS_BY_DATASET_SCHEMA = f"map<string, {_RESULTS_BY_URL_SCHEMA}>"


def probe_results_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten investigation reports into one row per probe of a dataset at a base URL."""
    reports = read_table(spark, data_dir, "probe_reports")
    return (
        with_parsed_json(
            reports,
            "datasets",
            F.col("report"),
            _RESULTS_BY_DATASET_SCHEMA,
            ".dataset_results",
        )
        .select("report_id", F.explode_outer("datasets").alias("dataset_id", "results"))
        .select(
            "report_id", "dataset_id", F.explode("results").alias("base_url", "result")
        )
        .withColumns(
            {
                "status": F.col("result.status").try_cast("string"),
                "status_code": json_integer(F.col("result.status"), "int"),
                "working": is_json_true(F.col("result.working")),
                "content_type": F.col("result.content_type"),
                "error": F.col("result.error"),
                "data_records": json_integer(F.col("result.data_records")),
            }
        )
        .withColumn(
            "is_usable", F.col("working") & (F.coalesce("data_records", F.lit(0)) > 0)
        )
        .drop("result")
    )


def probe_investigation_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Summarize the working endpoints and datasets in each parseable report, and export the summaries as JSON."""

    def is_working(result: Column) -> Column:
        return is_json_true(result["working"])

    def has_data(result: Column) -> Column:
        return is_working(result) & (json_number(result["data_records"]) > 0)

    def count_elements(values: Column) -> Column:
        return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")

    schema = f"struct<endpoint_results: {_RESULTS_BY_URL_SCHEMA}, dataset_results: {_RESULTS_BY_DATASET_SCHEMA}>"
    parsed = with_parsed_json(
        read_table(spark, data_dir, "probe_reports"), "report", F.col("report"), schema
    )
    valid_reports = filter_without_pushdown(parsed, F.col("report").isNotNull())

    working_urls = F.map_keys(
        F.map_filter("report.endpoint_results", lambda _, result: is_working(result))
    )
    dataset_results = F.transform(F.map_values("report.dataset_results"), F.map_values)
    summaries = valid_reports.select(
        "report_id",
        F.coalesce(F.sort_array(working_urls), F.array()).alias("working_endpoints"),
        count_elements(working_urls).alias("total_working_endpoints"),
        count_elements(dataset_results).alias("datasets_probed"),
        count_elements(
            F.filter(dataset_results, lambda results: F.exists(results, is_working))
        ).alias("datasets_reachable"),
        count_elements(
            F.filter(F.flatten(F.array_compact(dataset_results)), has_data)
        ).alias("total_working_datasets"),
    )
    export_table = Warehouse(spark, output_dir).table(
        "exports/investigation_summaries", file_format="json"
    )
    return export_table.replace(summaries).read()


def task_success_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task success rates per run and track, per run, and overall. A null `success` counts as a failure."""
    counts = aggregate_grouping_sets(
        read_table(spark, data_dir, "task_runs"),
        {"track": ["run_id", "track"], "run": ["run_id"], "all": []},
        row_count().alias("total_tasks"),
        F.count_if("success").alias("successful_tasks"),
    )
    rate = rounded_percentage(
        F.col("successful_tasks"), F.greatest("total_tasks", F.lit(1))
    )
    return counts.withColumn("success_rate", rate)
