"""Cross-job tests for empty input handling and query plan scalability."""

import pytest

from gablemark.jobs import discover_jobs
from gablemark.plans import features, overview, price_history, search, statistics
from tests.support import (
    Tables,
    assert_same_rows,
    get_executed_plan,
    precompute_results,
    setting,
)

# Expected row counts for jobs that return rows even on empty input: totals, fixed checks and calendars.
EMPTY_INPUT_ROW_COUNTS = {
    "city_distribution": 1,
    "data_quality_run": 6,
    "hybrid_integration_run": 1,
    "inventory_headline": 1,
    "listing_constraint_check": 8,
    "listing_upsert_counts": 1,
    "market_overview": 1,
    "market_overview_recent": 1,
    "market_summary_document": 1,
    "market_summary_history": 33,
    "market_summary_report": 1,
    "price_model_linear_fit": 6,
    "price_model_retrain_and_deploy": 2,
    "quality_metric_append": 4,
    "scheduled_market_run": 9,
    "schema_check": 33,
    "statistics_collect_with_fallback": 168,
    "supply_demand_report": 1,
    "task_success_summary": 1,
}


@pytest.fixture(scope="module")
def rows_from_empty_tables(request, spark, tmp_path_factory):
    jobs = discover_jobs()
    tables = Tables(tmp_path_factory.mktemp("empty"))
    for table in ("listings", "scraped_records", "price_updates"):
        tables.add(table)
    yield from precompute_results(
        request, lambda name: jobs[name](spark, tables.dir).collect()
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_row_count_on_empty_input(rows_from_empty_tables, name):
    assert len(rows_from_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize(
    "name", ["same_home_clusters", "saved_search_results", "stream_user_notifications"]
)
def test_results_match_with_auto_broadcast_disabled(spark, odd_data, name):
    expected = discover_jobs()[name](spark, odd_data).collect()
    assert expected
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(discover_jobs()[name](spark, odd_data), expected)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_data):
    plan = get_executed_plan(overview.market_overview(spark, odd_data))
    assert "GreaterThan(price,0.00)" in plan
    assert (
        "ReadSchema: struct<postal_code:string,city:string,price:decimal(12,2),size_m2:int>"
        in plan
    )


def test_paginated_search_uses_top_k_without_shuffle(spark, odd_data):
    plan = get_executed_plan(search.property_search(spark, odd_data, offset=10))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [price_history.price_changes, price_history.price_at_prediction_time]
)
def test_price_history_shuffles_once_without_skewed_keys(spark, odd_data, job):
    assert get_executed_plan(job(spark, odd_data)).count("Exchange") == 1


def test_sample_limit_is_applied_before_shuffle(spark, odd_data):
    responses_df = spark.read.parquet(f"{odd_data}/stat_responses.parquet")
    assert "3, Partial" in get_executed_plan(
        statistics.get_first_records(responses_df, 3)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.feature_matrix,
        features.local_market_features,
        features.location_features,
    ],
)
def test_small_lookups_avoid_sort_merge_join(spark, odd_data, job):
    assert "SortMergeJoin" not in get_executed_plan(job(spark, odd_data))
