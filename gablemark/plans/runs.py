"""End-to-end pipelines that orchestrate the other jobs against a shared output directory."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, REPORT_TIME, run_id
from gablemark.functions.dates import timestamp_literal
from gablemark.functions.listing import has_price_and_size
from gablemark.functions.numbers import mean
from gablemark.ml.registry import ModelRegistry
from gablemark.plans import features, models, quality
from gablemark.plans.mart_refresh import ListingMarts
from gablemark.plans.reports import publish_reports
from gablemark.plans.search_pages import SearchPageLoader
from gablemark.plans.staging import restage_changes, staging_table
from gablemark.plans.statistics import store_datasets
from gablemark.session import run_in_parallel
from gablemark.sources.tables import read_table, create_small_dataframe
from gablemark.storage.listing_table import ListingTable, filter_scraped_since
from gablemark.storage.table import REVISION_SEPARATOR, Table, Warehouse

log = logging.getLogger(__name__)

RUN_LOG = "monitoring/runs"

# Stages that run only if the quality gate passes.
DERIVED_STAGES = (
    "staging",
    "daily_price_stats",
    "weekly_trends",
    "features",
    "training",
    "monitor",
)


def scheduled_market_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run the six-hourly pipeline: load, validate and, if validation passes, build all outputs derived from listings.

    Only new pages and responses are parsed, and staging and the marts are refreshed incrementally. Retries are
    idempotent: restarting an interrupted run completes it without creating duplicates. If new data has arrived in the
    meantime, the retry supersedes the earlier attempt's output for this `now`, unless a later run has completed.

    Returns the status and row count of each stage, which are also stored in `monitoring/runs`. If `raise_on_failure`
    is set, a failed quality gate raises an error after the run is logged, so that a scheduler detects the failure.
    """
    warehouse = Warehouse(spark, output_dir)
    run_log = warehouse.table(RUN_LOG)
    run_revision = run_log.revision_of(run_id(now))
    if not run_revision or (_last_complete_run(run_log) or now) <= now:
        run_revision = _run_pipeline(spark, data_dir, warehouse, now)
    stage_results = run_log.read_run(run_revision).drop("run_at")
    if (
        raise_on_failure
        and not stage_results.filter(F.col("status") == "failed").isEmpty()
    ):
        raise quality.QualityGateFailed(f"The run at {now} stopped at the quality gate")
    return stage_results


def _run_pipeline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, now: datetime
) -> str:
    """Load new data, run the stages unless this run already processed the same input, and return the run ID."""
    listing_table = ListingTable(warehouse, data_dir)
    run_log = warehouse.table(RUN_LOG)

    def load_pages() -> None:
        SearchPageLoader(listing_table).load(
            read_table(spark, data_dir, "search_pages"), now
        )

    def load_statistics() -> int:
        datasets = store_datasets(
            read_table(spark, data_dir, "stat_responses"), warehouse
        )
        return datasets.agg(F.sum("record_count")).first()[0] or 0

    _, record_count = run_in_parallel(spark, [load_pages, load_statistics])
    run_revision = f"{run_id(now)}{REVISION_SEPARATOR}{listing_table.table.version()}.{record_count}"
    if not run_log.has_run(run_revision):
        stage_results = _run_stages(listing_table, record_count, now, run_revision)
        log_entries = create_small_dataframe(
            spark, stage_results, "stage string, status string, row_count bigint"
        )
        run_log.append(
            log_entries.withColumn("run_at", timestamp_literal(now)), run_revision
        )
    return run_revision


def _run_stages(
    listing_table: ListingTable, record_count: int, now: datetime, run_revision: str
) -> list[tuple]:
    listings = listing_table.read()
    checks = {
        check.check_name: check
        for check in quality.store_checks(
            listings, listing_table.warehouse, now, run_revision
        ).collect()
    }
    passed = all(check.check_result for check in checks.values())
    stage_results = [
        ("listings", "ok", listings.count()),
        ("statistics", "ok", record_count),
        (
            "validation",
            "ok" if passed else "failed",
            checks["duplicate_count"].metric_value,
        ),
    ]
    if not passed:
        log.error("The run at %s stopped at the quality gate", now)
        return stage_results + [(name, "skipped", None) for name in DERIVED_STAGES]
    return stage_results + [
        (name, "ok", count)
        for name, count in zip(
            DERIVED_STAGES,
            _run_derived_stages(listing_table, now, run_revision),
            strict=True,
        )
    ]


def _run_derived_stages(
    listing_table: ListingTable, now: datetime, run_revision: str
) -> list[int]:
    """Run the `DERIVED_STAGES` and return their row counts. Only the last stage waits for the others."""
    listings = listing_table.read()
    warehouse = listing_table.warehouse

    def refresh_staging() -> int:
        return (
            restage_changes(staging_table(warehouse), listing_table, now).read().count()
        )

    def refresh_marts() -> list[int]:
        marts = ListingMarts(listing_table)
        marts.refresh()
        return [marts.daily.read().count(), marts.weekly.read().count()]

    def store_features() -> int:
        return features.store_features(
            listings, warehouse, now, run=run_revision
        ).count()

    def train_model() -> int:
        recent_listings = filter_scraped_since(
            listings, now - timedelta(days=models.TRAINING_DAYS)
        ).filter(has_price_and_size())
        version = models.build_version_name(now, models.TRAINING_DAYS)
        models.run_champion_challenger(
            recent_listings, ModelRegistry(warehouse), version, now
        )
        return recent_listings.count()

    def report_and_monitor() -> int:
        publish_reports(listings, warehouse, now, run_revision)
        return (
            quality.append_listings_count(listings, warehouse, now, run_revision)
            .read_run(run_revision)
            .first()
            .metric_value
        )

    mart_counts, staging_count, *ml_counts = run_in_parallel(
        warehouse.spark, [refresh_marts, refresh_staging, store_features, train_model]
    )
    return [staging_count, *mart_counts, *ml_counts, report_and_monitor()]


def _last_complete_run(run_log: Table) -> datetime | None:
    return (
        run_log.read()
        .filter("stage = 'monitor' AND status = 'ok'")
        .agg(F.max("run_at"))
        .first()[0]
    )


def hybrid_integration_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Store the official datasets, the properties and their combined features, and summarize what was stored.

    Missing or malformed statistics do not fail the run. The summary is returned as one row, and written as one
    nested JSON document to `exports/integration_summary`.
    """
    warehouse = Warehouse(spark, output_dir)
    listings, responses = (
        read_table(spark, data_dir, name) for name in ("listings", "stat_responses")
    )

    def store_statistics() -> tuple[int, int]:
        dataset_count, record_count = (
            store_datasets(responses, warehouse)
            .agg(F.count("*"), F.sum("record_count"))
            .first()
        )
        return dataset_count, record_count or 0

    def store_properties() -> tuple[int, int, float | None]:
        properties = warehouse.table("properties").replace(listings).read()
        return properties.agg(
            F.count("*"), F.count_distinct("city"), mean("price")
        ).first()

    def store_features() -> tuple[int, list[str]]:
        table = warehouse.table(features.HYBRID_TABLE)
        hybrid_features = table.replace(
            features.build_hybrid_features(listings, responses, now)
        ).read()
        return hybrid_features.count(), features.model_inputs(hybrid_features)

    results = run_in_parallel(
        spark, [store_statistics, store_properties, store_features]
    )
    (
        (dataset_count, record_count),
        (property_count, city_count, avg_price),
        (feature_row_count, input_columns),
    ) = results
    table_count = dataset_count + 2
    total_records = record_count + property_count
    summary = create_small_dataframe(
        spark,
        [
            (
                dataset_count,
                record_count,
                property_count,
                feature_row_count,
                table_count,
                total_records,
                len(input_columns),
                city_count,
                avg_price,
            )
        ],
        "stat_datasets bigint, stat_records bigint, properties bigint, feature_rows bigint, tables_created bigint, "
        "total_records bigint, feature_count int, city_count bigint, avg_price double",
    )
    document = summary.select(
        F.struct(
            "stat_datasets", "stat_records", "properties", "city_count", "avg_price"
        ).alias("collection"),
        F.struct("tables_created", "total_records").alias("storage"),
        F.struct(
            "feature_rows", "feature_count", F.lit(input_columns).alias("model_inputs")
        ).alias("features"),
        timestamp_literal(now).alias("run_at"),
    )
    warehouse.table("exports/integration_summary", file_format="json").replace(document)
    return summary
