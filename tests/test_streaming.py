"""Streaming results are independent of micro-batch boundaries, interruptions and restarts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from gablemark.sources.tables import read_table, create_small_dataframe
from gablemark.streaming import listings, marts, prices
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    setting,
    stop_before_writing,
    read_stored_table,
    values,
)

# Stream name -> (source table, arrival order column, last table written by each micro-batch).
STREAMS = {
    "stream_listing_upsert": ("scraped_records", "record_id", "listings"),
    "stream_record_dedup": ("scraped_records", "record_id", "records/first_sightings"),
    "stream_daily_price_stats": (
        "scraped_records",
        "landed_at",
        "marts/live_daily_prices",
    ),
    "stream_weekly_trends": ("scraped_records", "address", "marts/live_weekly_prices"),
    "stream_quality_monitor": ("scraped_records", "price", "marts/live_quality"),
    "stream_price_update_ingest": (
        "price_updates",
        "new_price",
        "quarantine/price_messages",
    ),
    "stream_price_changes": (
        "price_updates",
        "event_id",
        "state/last_prices_for_changes",
    ),
    "stream_market_alerts": (
        "price_updates",
        "event_id",
        "state/last_prices_for_alerts",
    ),
    "stream_user_notifications": (
        "price_updates",
        "event_id",
        "state/last_prices_for_outbox",
    ),
}


def test_redelivered_record_does_not_overwrite_newer_price(spark, tables, output):
    old, new = (
        {"record_id": record_id, "source_id": "a", "price": record_id}
        for record_id in (1, 2)
    )
    tables.add("scraped_records", old, new).add("scraped_records", old)
    listings_df = listings.stream_listing_upsert(
        spark, tables.dir, output_dir=output, files_per_batch=1
    )
    assert values(listings_df, "price") == [2]


def test_invalid_messages_are_quarantined_once(spark, tables, output):
    invalid = [
        {"event_id": 1, "new_price": 0},
        {"event_id": 2, "property_id": None, "new_price": 5},
    ]
    tables.add("price_updates", *invalid, *invalid).add("price_updates", *invalid)
    assert prices.stream_price_update_ingest(
        spark, tables.dir, output_dir=output, files_per_batch=1
    ).isEmpty()
    reasons = values(
        read_stored_table(spark, output, "quarantine/price_messages"), "reason"
    )
    assert reasons == ["missing_property_id", "price_not_positive"]


def test_freshness_monitor_counts_late_deliveries(spark, tables, output):
    def ingest_and_count_deliveries(*landing_days: int) -> list[int]:
        tables.add(
            "scraped_records",
            *({"landed_at": f"2024-11-{day}"} for day in landing_days),
        )
        freshness_df = marts.stream_freshness_monitor(
            spark, tables.dir, output_dir=output
        )
        return [
            deliveries
            for _, deliveries in values(freshness_df, "period_start", "deliveries")
        ]

    assert ingest_and_count_deliveries(10, 18, 20) == [1, 1, 1]
    assert ingest_and_count_deliveries(18) == [1, 2, 1]
    assert ingest_and_count_deliveries(10, 20) == [2, 2, 2]


def test_freshness_monitor_is_independent_of_file_order(spark, odd_data, tables):
    rows = pq.read_table(Path(odd_data, "scraped_records.parquet")).sort_by(
        [("landed_at", "descending")]
    )
    for start in range(0, len(rows), 150):
        tables.add_arrow("scraped_records", rows[start : start + 150])
    freshness_df = marts.stream_freshness_monitor(spark, tables.dir, files_per_batch=1)
    assert_matches_sql(freshness_df, "stream_freshness_monitor", odd_data)


def test_small_alert_batch_filters_listings_before_shuffle(spark, sample_data):
    listings_df = read_table(spark, str(sample_data / "sf0.1"), "listings")
    changes_df = create_small_dataframe(
        spark,
        [(listings_df.first().id, -7.0), ("unknown", 9.0)],
        "property_id string, change_percent double",
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        alerts_df = prices.build_market_alerts(changes_df, listings_df, 5)
        assert sorted(row.city is None for row in alerts_df.collect()) == [False, True]
    plan_above_scan = (
        get_executed_plan(alerts_df)
        .partition("listings.parquet")[0]
        .partition("FileScan parquet [id")[0]
    )
    assert (
        "LeftSemi, BuildRight"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_micro_batches_clean_up_checkpoints_and_compact_output(
    spark, tables, output, tmp_path, monkeypatch
):
    monkeypatch.setattr("gablemark.storage.table.MAX_APPENDS", 3)
    for i in range(8):
        tables.add("scraped_records", {"source_id": str(i)}, {"source_id": "0"})
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path / "scratch")):
            deduplicated_df = listings.stream_record_dedup(
                spark, tables.dir, output_dir=output, files_per_batch=1
            )
    assert values(deduplicated_df, "source_id") == list("01234567")
    assert len({Path(file).parent for file in deduplicated_df.inputFiles()}) == 4
    assert not list((tmp_path / "scratch").iterdir())


def test_long_running_stream_keeps_directories_and_batch_ids_bounded(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr("gablemark.storage.table.MAX_APPENDS", 3)
    for price in range(1, 8):
        tables.add("price_updates", {"new_price": price})
    # Interrupt the stream after the third batch's changes are written, just as compaction is due.
    with stop_before_writing("state/last_prices_for_changes", after_writes=2):
        prices.stream_price_changes(
            spark, tables.dir, output_dir=output, files_per_batch=1
        )
    changes_df = prices.stream_price_changes(
        spark, tables.dir, output_dir=output, files_per_batch=1
    )

    assert values(changes_df, "old_price", "new_price") == [
        (price, price + 1) for price in range(1, 7)
    ]
    assert len({Path(file).parent for file in changes_df.inputFiles()}) == 3
    for table in ("prices/changes", "state/last_prices_for_changes"):
        latest_manifest = json.loads(
            max(Path(output, table, "versions").glob("0*.json")).read_text()
        )
        assert len(latest_manifest["writes_by_run"]) == 1


def test_staging_load_resumes_and_keeps_late_rows(spark, tables, output):
    def run_staging_load():
        return listings.stream_staging_load(spark, tables.dir, output_dir=output)

    tables.add("listings", {"id": "first"}, {"id": "unpriced", "price": None})
    assert values(run_staging_load(), "listing_id") == ["first"]
    tables.add("listings", {"id": "late", "scraped_at": "2022-01-01"}, days_old=30)
    resumed_df = run_staging_load()
    assert values(resumed_df, "listing_id") == ["first", "late"]
    assert sorted(run_staging_load().inputFiles()) == sorted(resumed_df.inputFiles())
