"""Test end-to-end pipeline runs and the command-line interface."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from gablemark import cli
from gablemark.jobs import discover_jobs
from gablemark.ml.registry import RULE_VERSION, ModelRegistry
from gablemark.plans import marts
from gablemark.plans.listings import listing_upsert
from gablemark.plans.mart_refresh import ListingMarts, listing_marts_refresh
from gablemark.plans.quality import QualityGateFailed
from gablemark.plans.runs import hybrid_integration_run, scheduled_market_run
from gablemark.storage.listing_table import ListingTable
from gablemark.storage.table import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    python_batches_within,
    stop_before_writing,
    read_stored_table,
    values,
)

# A synthetic search page with one complete listing and one without a price.
PAGE = '<p data-object-id="x">80 m² <b class="object-price">€ 480.000</b></p><p data-object-id="y"></p>'


def test_interrupted_scheduled_run_resumes_without_duplicates(spark, tables, output):
    listings = [
        {"id": f"{n:x}", "size_m2": 50 + n, "price": 6000 * (50 + n)} for n in range(16)
    ]
    recent = [listing | {"scraped_at": "2024-11-01"} for listing in listings]
    tables.add(
        "listings",
        *recent,
        {"scraped_at": "2024-01-01"},
        {"size_m2": None, "scraped_at": "2024-01-08"},
    )
    tables.add("search_pages", {"html": PAGE})
    tables.add("stat_responses", {"payload": '{"value": [{"ID": 1}, {"ID": 2}]}'})

    with stop_before_writing("monitoring/metrics"):
        scheduled_market_run(spark, tables.dir, output_dir=output)
    stages = scheduled_market_run(spark, tables.dir, output_dir=output).collect()

    assert [
        (stage.stage, stage.row_count) for stage in stages if stage.status == "ok"
    ] == [
        ("listings", 20),
        ("statistics", 2),
        ("validation", 0),
        ("staging", 18),
        ("daily_price_stats", 3),
        ("weekly_trends", 4),
        ("features", 18),
        ("training", 17),
        ("monitor", 2),
    ]
    assert (
        scheduled_market_run(spark, tables.dir, output_dir=output).collect() == stages
    )
    expected_counts = {
        "monitoring/data_quality": 6,
        "features/store": 18,
        "monitoring/metrics": 1,
        "monitoring/runs": 9,
    }
    assert {
        name: read_stored_table(spark, output, name).count() for name in expected_counts
    } == expected_counts
    assert set(
        values(read_stored_table(spark, output, "reports/2024-11-11"), "report")
    ) == {"daily_summary", "inventory"}
    assert ModelRegistry(Warehouse(spark, output)).deployed_version() != RULE_VERSION


def test_incremental_run_restages_only_changed_partitions(spark, tables, output):
    tables.add(
        "listings",
        {"source_id": "x"},
        {"source_id": "y"},
        {"source_id": "z", "scraped_at": "2023-01-01"},
    )
    scheduled_market_run(spark, tables.dir, output_dir=output)
    (old_file,) = (
        file
        for file in read_stored_table(spark, output, "staging/listings").inputFiles()
        if "2023-01" in file
    )

    tables.add("search_pages", {"html": PAGE, "fetched_at": "2024-08-01"})
    scheduled_market_run(
        spark, tables.dir, output_dir=output, now=datetime(2024, 11, 12, 6)
    )
    staged_df = read_stored_table(spark, output, "staging/listings")
    assert values(staged_df, "source_id", "price") == [("x", 480_000), ("z", 400_000)]
    assert old_file in staged_df.inputFiles()


def test_rerun_with_same_timestamp_ingests_new_data_and_supersedes_previous_attempt(
    spark, tables, output
):
    tables.add(
        "listings", {"source_id": "x"}, {"source_id": "z", "scraped_at": "2023-01-04"}
    )
    tables.add("stat_responses", {"payload": '{"value": [{"ID": 1}]}'})
    scheduled_market_run(spark, tables.dir, output_dir=output)
    mart_names = ("marts/daily_price_stats", "marts/weekly_trends")
    old_files = {
        file
        for name in mart_names
        for file in read_stored_table(spark, output, name).inputFiles()
        if "=2023-01" in file
    }

    tables.add("search_pages", {"html": PAGE}).add(
        "stat_responses", {"payload": '{"value": [{"ID": 2}]}'}
    )
    stage_counts = dict(
        values(
            scheduled_market_run(spark, tables.dir, output_dir=output),
            "stage",
            "row_count",
        )
    )
    assert (
        stage_counts["listings"],
        stage_counts["statistics"],
        stage_counts["monitor"],
    ) == (3, 2, 2)
    expected_counts = {
        "monitoring/data_quality": 6,
        "features/store": 2,
        "monitoring/metrics": 1,
        "monitoring/runs": 9,
    }
    assert {
        name: read_stored_table(spark, output, name).count() for name in expected_counts
    } == expected_counts
    daily_df, weekly_df = (
        read_stored_table(spark, output, name) for name in mart_names
    )
    assert_same_rows(daily_df, marts.daily_price_stats(spark, output))
    assert_same_rows(weekly_df, marts.weekly_trends(spark, output))
    assert len(old_files) == 2 and old_files < {
        *daily_df.inputFiles(),
        *weekly_df.inputFiles(),
    }


def test_mart_refresh_rewrites_old_new_and_dependent_partitions(spark, tables, output):
    days = {
        "first": "2024-01-01",
        "moved": "2024-01-08",
        "next": "2024-01-15",
        "last": "2024-01-22",
    }
    listings = (
        {"source_id": name, "scraped_at": day, "price": 100 * n}
        for n, (name, day) in enumerate(days.items(), 1)
    )
    tables.add("listings", *listings, {"scraped_at": "2024-01-09", "postal_code": None})
    files_before = set(
        listing_marts_refresh(spark, tables.dir, output_dir=output).inputFiles()
    )

    tables.add(
        "scraped_records",
        {"source_id": "moved", "scraped_at": "2024-02-06", "price": 800},
    )
    with stop_before_writing("marts/weekly_trends"):
        listing_marts_refresh(spark, tables.dir, output_dir=output)
    refreshed_df = listing_marts_refresh(spark, tables.dir, output_dir=output)

    weeks = values(
        refreshed_df.filter("mart = 'weekly' AND postal_code = '1000AA'"),
        "avg_price",
        "prev_week_price",
    )
    assert weeks == [(100, None), (300, 100), (400, 300), (800, 400)]
    assert_matches_sql(refreshed_df, "listing_marts_refresh", tables.dir)
    assert {
        Path(file).parent.name for file in files_before ^ set(refreshed_df.inputFiles())
    } == {
        *("stat_date=2024-01-08", "stat_date=2024-02-06"),
        *("week_start=2024-01-08", "week_start=2024-01-15", "week_start=2024-02-05"),
    }
    assert set(
        listing_marts_refresh(spark, tables.dir, output_dir=output).inputFiles()
    ) == set(refreshed_df.inputFiles())


def test_marts_recover_from_revert_after_partial_refresh_and_from_external_write(
    spark, tables, output
):
    listings = ListingTable(
        Warehouse(spark, output), tables.add("listings", {"source_id": "x"}).dir
    )
    listings.create()
    listing_marts = ListingMarts(listings)
    listing_marts.refresh()

    def upsert_price_and_refresh(price: int) -> None:
        tables.add(
            "scraped_records",
            {"source_id": "x", "price": price, "scraped_at": "2024-09-30 12:00"},
        )
        listing_upsert(spark, tables.dir, output_dir=output)
        listing_marts.refresh()

    with stop_before_writing("state/mart_checksums"):
        upsert_price_and_refresh(1)
    upsert_price_and_refresh(400_000)
    assert values(listing_marts.daily.read(), "avg_price") == [400_000]
    marts.daily_price_stats(
        spark, tables.add("listings", {"price": 7}).dir, output_dir=output
    )
    listing_marts.refresh()
    assert values(listing_marts.daily.read(), "avg_price") == [400_000]


def test_stale_rerun_is_unchanged_and_backdated_load_is_staged(spark, tables, output):
    next_run_at = datetime(2024, 11, 12, 6)
    first_result = scheduled_market_run(
        spark, tables.add("listings", {}).dir, output_dir=output
    ).collect()
    scheduled_market_run(spark, tables.dir, output_dir=output, now=next_run_at)
    listing_upsert(
        spark,
        tables.add("scraped_records", {"source_id": "late"}).dir,
        output_dir=output,
    )
    assert (
        scheduled_market_run(spark, tables.dir, output_dir=output).collect()
        == first_result
    )
    scheduled_market_run(spark, tables.dir, output_dir=output, now=next_run_at)
    assert values(
        read_stored_table(spark, output, "staging/listings"), "source_id"
    ) == ["1", "late"]


def test_failed_quality_gate_stops_scheduled_run(spark, tables, output):
    tables.add(
        "listings",
        *(
            {"source": source, "source_id": str(n)}
            for source in "ab"
            for n in range(101)
        ),
    )
    stages = scheduled_market_run(spark, tables.dir, output_dir=output).collect()
    assert [stage[1:] for stage in stages] == [
        ("ok", 202),
        ("ok", 0),
        ("failed", 101),
        *[("skipped", None)] * 6,
    ]
    assert not Warehouse(spark, output).table("staging/listings").exists()
    (details,) = values(
        read_stored_table(spark, output, "monitoring/data_quality").filter(
            "NOT check_result"
        ),
        "details",
    )
    assert json.loads(details)[0] == {"source_id": "0", "listings": 2}
    with pytest.raises(QualityGateFailed):
        cli.main(
            [
                "scheduled_market_run",
                tables.dir,
                "--output-dir",
                output,
                "--raise-on-failure",
            ]
        )


def test_integration_run_continues_without_statistics(spark, tables, output):
    tables.add("listings", {"price": 700_000}).add(
        "stat_responses", {"payload": "<html>"}
    )
    assert hybrid_integration_run(spark, tables.dir, output_dir=output).first() == (
        0,
        0,
        1,
        1,
        2,
        1,
        16,
        1,
        700_000,
    )
    assert values(
        read_stored_table(spark, output, "features/hybrid"),
        "market_baseline",
        "price_vs_market",
    ) == [(350_000, 2)]
    (summary,) = read_stored_table(
        spark, output, "exports/integration_summary", "json"
    ).collect()
    assert (
        summary.storage.tables_created == 2 and len(summary.features.model_inputs) == 16
    )


def test_cli_passes_options_and_saves_result(spark, tables, output):
    tables.add("listings", {"listed_date": "2023-05-09"})
    cli.main(
        [
            "price_trend_series",
            tables.dir,
            "--now",
            "2023-05-10",
            "--days",
            "2",
            "--save",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "listing_count") == [0, 1]


def test_cli_prints_help_for_every_job(capsys):
    parser = cli.build_parser()
    for arguments in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
    assert "--output-dir" in capsys.readouterr().out


def test_scheduled_run_processes_large_page_in_bounded_batches(spark, tables, output):
    large_page = "".join(
        f'<p data-object-id="{number}">{"ruim " * 2000}</p>' for number in range(300)
    )
    tables.add("search_pages", {"html": large_page})
    with python_batches_within(2_000_000), stop_before_writing(
        "monitoring/data_quality"
    ):
        scheduled_market_run(spark, tables.dir, output_dir=output)
    assert read_stored_table(spark, output, "listings").count() == 300
