"""Check every job that has reference SQL against the result of running that SQL in DuckDB."""

from functools import partial

import pytest
from pyspark.sql import SparkSession

from gablemark.jobs import discover_jobs
from gablemark.operators.ordered_groups import SLICE_ROWS_SETTING
from gablemark.plans.search import mid_range_apartment_search
from tests.support import SQL_FILES, assert_matches_sql, precompute_results

JOBS = discover_jobs() | {"property_search": mid_range_apartment_search}


def compare(spark: SparkSession, data_dir: str, name: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_data):
    yield from precompute_results(
        request, partial(compare, spark, str(sample_data / "sf0.001"))
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_data):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "4")
    session.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    yield from precompute_results(request, partial(compare, session, odd_data))


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_sql_on_edge_cases_with_skewed_keys_and_dst(on_odd_rows, name):
    on_odd_rows[name].result()
