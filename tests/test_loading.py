"""Tests for table-loading jobs across multiple runs: retries, failure recovery, quarantine and partial rewrites."""

import logging
from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql import functions as F

from gablemark.plans import (
    features,
    listings,
    marts,
    overview,
    quality,
    records,
    reports,
    staging,
    valuation,
)
from gablemark.sources.schemas import LISTINGS
from gablemark.sources.tables import read_table
from gablemark.storage.table import SchemaMismatchError, Warehouse
from tests.support import (
    Tables,
    index_by_key,
    stop_before_writing,
    read_stored_table,
    values,
)

NEXT_DAY = datetime(2024, 11, 13)


def test_upsert_keeps_original_attributes_and_latest_price_after_interrupted_run(
    spark, tables, output
):
    tables.add(
        "listings", {"source_id": "old", "energy_label": "A"}, {"source_id": "quiet"}
    )
    tables.add(
        "scraped_records",
        {"source_id": "new", "address": "First 1", "price": 100_000},
        {"source_id": "new", "address": "Second 2", "price": 110_000.005},
        {"source_id": "old", "address": "Moved 3", "price": None},
        {"source_id": "old", "price": nan},
        {"source_id": None},
    )
    with stop_before_writing("listings"):
        listings.listing_upsert(spark, tables.dir, output_dir=output)
    first_df = listings.listing_upsert(spark, tables.dir, output_dir=output)

    assert [
        (*row[:2], str(row[2]), row[3])
        for row in values(first_df, "source_id", "address", "price", "outcome")
    ] == [
        ("new", "First 1", "110000.01", "inserted"),
        ("old", "Kade 1", "None", "updated"),
        ("quiet", "Kade 2", "400000.00", "unchanged"),
    ]
    assert values(
        listings.listing_upsert(spark, tables.dir, output_dir=output)
    ) == values(first_df)
    listings_df = read_stored_table(spark, output, "listings")
    assert LISTINGS.items() <= dict(listings_df.dtypes).items()
    assert index_by_key(listings_df, "source_id")["old"].energy_label == "A"
    rejected_df = read_stored_table(spark, output, "quarantine/rejected_records")
    assert values(rejected_df, "record_id", "reason") == [
        (4, "price_does_not_fit"),
        (5, "missing_source_id"),
    ]


def test_incremental_load_rewrites_only_affected_partitions_and_is_readable_by_reports(
    spark, tables, output, tmp_path
):
    tables.add(
        "listings",
        {"source_id": "history", "scraped_at": "2023-01-04"},
        {"source_id": "live"},
    )
    listings.listing_upsert(spark, tables.dir, output_dir=output)
    (history_file,) = (
        file
        for file in read_stored_table(spark, output, "listings").inputFiles()
        if "2023-01-02" in file
    )

    next_batch = Tables(tmp_path / "next delivery")
    next_batch.add(
        "scraped_records",
        {"source_id": "live", "price": 500_000, "scraped_at": "2024-11-12"},
    )
    loaded_df = listings.listing_upsert(
        spark, next_batch.dir, output_dir=output, now=NEXT_DAY
    )

    assert values(loaded_df, "source_id", "outcome") == [
        ("history", "unchanged"),
        ("live", "updated"),
    ]
    assert history_file in loaded_df.inputFiles()
    assert (
        overview.market_overview_recent(spark, output, now=NEXT_DAY, city="Delft")
        .first()
        .avg_price
        == 500_000
    )


def test_insert_if_absent_is_idempotent(spark, tables, output):
    tables.add("listings", {"source_id": "old"})
    tables.add("scraped_records", {"source_id": "old", "price": 1})
    tables.add(
        "scraped_records", {"source_id": "new"}, {"source_id": "new", "price": 1}
    )
    assert values(
        listings.listing_insert_if_absent(spark, tables.dir, output_dir=output),
        "record_id",
    ) == [2]
    assert listings.listing_insert_if_absent(
        spark, tables.dir, output_dir=output
    ).isEmpty()
    assert values(
        read_stored_table(spark, output, "listings"), "source_id", "price"
    ) == [("new", 400_000), ("old", 400_000)]


def test_retention_drops_expired_weekly_partitions_and_is_idempotent(
    spark, tables, output
):
    tables.add(
        "listings", {"scraped_at": "2022-09-25 23:59:59"}, {"scraped_at": "2022-09-26"}
    )
    first_df = listings.listing_retention(spark, tables.dir, output_dir=output)
    files = read_stored_table(spark, output, "listings").inputFiles()
    second_df = listings.listing_retention(spark, tables.dir, output_dir=output)

    assert values(first_df) == [
        (date(2022, 9, 19), 1, 0, True),
        (date(2022, 9, 26), 1, 1, False),
    ]
    assert values(second_df) == values(first_df)[1:]
    assert read_stored_table(spark, output, "listings").inputFiles() == files


def test_staging_merges_only_rows_after_watermark_and_skips_empty_increment(
    spark, tables, output
):
    tables.add("listings", {"source_id": "stale"}, {"source_id": "fresh"})
    record_at_watermark = {
        "source_id": "stale",
        "price": 1,
        "scraped_at": "2024-09-30 12:00",
    }
    tables.add(
        "scraped_records", record_at_watermark, {"source_id": "fresh", "price": 2}
    )
    staged_df = staging.staging_incremental_merge(spark, tables.dir, output_dir=output)
    assert values(staged_df, "source_id", "price", "staged_in") == [
        ("fresh", 2, 2),
        ("stale", 400_000, 1),
    ]

    table = staging.staging_table(Warehouse(spark, output))
    assert (
        staging.stage_increment(
            table, read_stored_table(spark, output, "listings"), NEXT_DAY
        ).version()
        == 2
    )


def test_staging_without_watermark_loads_all_rows(spark, tables):
    tables.add("scraped_records", {"scraped_at": "2001-01-01"})
    assert values(
        staging.staging_incremental_merge(spark, tables.dir), "staged_in"
    ) == [2]


def test_staging_fails_on_schema_mismatch(spark, tables, output):
    df = read_table(spark, tables.add("listings", {}).dir, "listings")
    table = staging.stage_increment(
        staging.staging_table(Warehouse(spark, output)), df, NEXT_DAY
    )
    with pytest.raises(SchemaMismatchError):
        staging.stage_increment(
            table, df.withColumn("rooms", F.col("rooms").cast("string")), NEXT_DAY
        )
    assert table.version() == 1


def test_refresh_overwrites_only_target_days_and_is_idempotent(spark, tables, output):
    on_time = {"landed_at": "2024-11-09 11:00"}
    late = {"landed_at": "2024-11-11"}
    tables.add(
        "scraped_records",
        *(
            {"scraped_at": f"2024-11-0{day}"} | t
            for day in (8, 9)
            for t in (on_time, late)
        ),
    )
    first_df = marts.daily_price_stats_refresh(spark, tables.dir, output_dir=output)
    second_df = marts.daily_price_stats_refresh(spark, tables.dir, output_dir=output)

    assert values(first_df, "stat_date", "listing_count") == [
        (date(2024, 11, 8), 1),
        (date(2024, 11, 9), 2),
    ]
    assert values(second_df) == values(first_df)
    assert [
        "2024-11-08" in file
        for file in set(first_df.inputFiles()) & set(second_df.inputFiles())
    ] == [True]


@pytest.mark.parametrize(
    "now, days", [("12 00:00", [9, 10]), ("12 00:30", [10]), ("12 01:00", [10, 11])]
)
def test_only_complete_days_are_refreshed(now, days):
    assert [
        day.day
        for day in marts.days_to_refresh(datetime.fromisoformat(f"2024-11-{now}"))
    ] == days


def test_quality_run_fails_when_duplicates_exceed_threshold(
    spark, tables, output, caplog
):
    tables.add(
        "listings",
        *(
            {"source": source, "source_id": str(n)}
            for source in "ab"
            for n in range(100)
        ),
    )
    assert all(
        values(
            quality.data_quality_run(spark, tables.dir, output_dir=output),
            "check_result",
        )
    )

    tables.add(
        "listings", {"source": "a", "source_id": "x"}, {"source": "b", "source_id": "x"}
    )
    with caplog.at_level(logging.ERROR):
        checks_df = quality.data_quality_run(
            spark, tables.dir, output_dir=output, now=NEXT_DAY
        )
    assert values(
        checks_df.filter("NOT check_result"), "check_name", "metric_value"
    ) == [("duplicate_count", 101)]
    assert "duplicate_count" in caplog.text
    with pytest.raises(quality.QualityGateFailed):
        quality.data_quality_run(
            spark, tables.dir, output_dir=output, now=NEXT_DAY, raise_on_failure=True
        )
    assert values(
        read_stored_table(spark, output, "monitoring/quality_runs"), "status"
    ) == ["failed", "ok"]
    assert read_stored_table(spark, output, "monitoring/data_quality").count() == 12


def test_metrics_from_previous_runs_are_immutable(spark, tables, output):
    tables.add("listings", {"scraped_at": "2024-09-30 18:00"})
    quality.quality_metric_append(spark, tables.dir, output_dir=output, runs=1)
    tables.add(
        "listings",
        {"scraped_at": "2024-09-30 19:00"},
        *[{"scraped_at": "2024-10-01"}] * 3,
    )
    metrics_df = quality.quality_metric_append(
        spark, tables.dir, output_dir=output, now=datetime(2024, 10, 1, 6), runs=2
    )
    assert values(metrics_df, "metric_value") == [1, 3]


def test_feature_store_update_is_idempotent_per_version_and_run(spark, tables, output):
    tables.add("listings", {})
    for options in ({}, {}, {"version": "2.0"}, {"now": NEXT_DAY}):
        assert (
            features.feature_store_update(
                spark, tables.dir, output_dir=output, **options
            ).count()
            == 1
        )
    assert values(
        read_stored_table(spark, output, features.FEATURE_STORE), "feature_version"
    ) == ["1.0", "1.0", "2.0"]
    assert values(
        features.read_recent_features(Warehouse(spark, output), NEXT_DAY), "created_at"
    ) == [NEXT_DAY]


def test_republishing_overwrites_only_reports_for_same_date(spark, tables, output):
    tables.add("listings", {"listed_date": "2024-09-02"})
    reports.market_reports_publish(spark, tables.dir, output_dir=output, now=NEXT_DAY)
    reports.market_reports_publish(spark, tables.dir, output_dir=output)
    published_df = reports.market_reports_publish(
        spark, tables.add("listings", {}).dir, output_dir=output
    )

    assert values(published_df, "report", "listing_count") == [
        ("daily_summary", 2),
        ("inventory", 2),
        ("price_trends", 1),
    ]
    assert len({file.rpartition("/")[0] for file in published_df.inputFiles()}) == 3
    assert values(
        read_stored_table(spark, output, "reports/2024-11-12"),
        "report",
        "listing_count",
    ) == [("inventory", 1)]


@pytest.mark.parametrize(
    "job, table, bad_row, quarantine, reason",
    [
        (
            records.record_validation,
            "scraped_records",
            {"price": 900},
            "invalid_records",
            "price_out_of_range",
        ),
        (
            records.record_standardization,
            "scraped_records",
            {"city": None},
            "incomplete_records",
            "missing_city",
        ),
        (
            valuation.valuation_basic,
            "valuation_requests",
            {"size_m2": None},
            "valuation_requests",
            "missing_size_m2",
        ),
    ],
)
def test_invalid_rows_are_quarantined_with_reason(
    spark, tables, output, job, table, bad_row, quarantine, reason
):
    job(spark, tables.add(table, {}, bad_row).dir, output_dir=output)
    assert values(
        read_stored_table(spark, output, f"quarantine/{quarantine}"), "reason"
    ) == [reason]
