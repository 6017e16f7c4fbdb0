"""Test audit, overview and valuation jobs on small inputs with hand-calculated expected results."""

from datetime import datetime
from math import nan

import pytest

from gablemark.plans import (
    listings,
    models,
    operations,
    overview,
    quality,
    records,
    search,
    staging,
    valuation,
)
from tests.support import index_by_key, values


@pytest.fixture
def delivery(tables):
    """Add an existing listing delivered twice, a new listing with three records, and two listings sharing a key."""
    tables.add(
        "listings",
        {"source_id": "old", "address": "A"},
        *[{"source_id": "twin", "address": "A"}] * 2,
    )
    new = {"source_id": "new", "address": "A"}
    tables.add(
        "scraped_records",
        new | {"price": nan},
        new,
        new | {"price": None, "scraped_at": "2020-01-01"},
    )
    return tables.add(
        "scraped_records",
        {"source_id": None},
        *[{"record_id": 9, "source_id": "old", "address": "a"}] * 2,
    )


def test_duplicate_key_report_finds_collisions(spark, delivery):
    actual = [
        row[1:] for row in values(quality.duplicate_key_report(spark, delivery.dir))
    ]
    assert actual == [("new", 0, 3, 0, 1), ("old", 1, 2, 1, 2), ("twin", 2, 0, 0, 1)]


def test_upsert_counts_report_inserts_and_updates(spark, delivery):
    assert values(listings.listing_upsert_counts(spark, delivery.dir)) == [
        (False, "Delft", 1, 2, 2),
        (True, None, 1, 2, 2),
    ]


def test_latest_record_is_selected_by_arrival_order(spark, delivery):
    latest = values(
        records.latest_record_per_listing(spark, delivery.dir),
        "record_id",
        "price",
        "record_count",
    )
    assert latest == [(3, None, 3), (9, 400_000, 1)]


def test_schema_check_reports_mismatched_missing_and_extra_columns(spark, delivery):
    findings_by_column = index_by_key(
        quality.schema_check(spark, delivery.dir), "column_name"
    )
    assert [
        findings_by_column[name][1:]
        for name in ("price", "source_id", "id", "raw_html")
    ] == [
        ("type_differs", 0, 1),
        ("same", 1, 0),
        ("missing", 0, 0),
        ("extra", 0, 0),
    ]


def test_record_at_high_water_mark_counts_as_missed(spark, tables):
    hours = [(3, 5), (3, 6), (1, 6), (4, 11)]
    rows = (
        {
            "scraped_at": datetime(2024, 1, 1, scrape),
            "landed_at": datetime(2024, 1, 1, load),
        }
        for scrape, load in hours
    )
    first, second = sorted(
        quality.late_record_audit(
            spark, tables.add("scraped_records", *rows).dir
        ).collect()
    )
    assert first == (datetime(2024, 1, 1, 6), 1, None, 0, None)
    assert second == (
        datetime(2024, 1, 1, 12),
        3,
        datetime(2024, 1, 1, 3),
        2,
        datetime(2024, 1, 1, 1),
    )


def test_boundary_values_are_not_outliers_and_fall_in_upper_category(spark, tables):
    prices_and_sizes = [(50_000, 1000), (200_000, 120), (49_999.99, 1001), (None, 0)]
    tables.add(
        "listings",
        *(
            {"price": price, "size_m2": size, "build_year": 2025}
            for price, size in prices_and_sizes
        ),
    )
    outliers = values(quality.listing_outliers(spark, tables.dir), "id", "reasons")
    assert outliers == [("l3", ["price_low", "size_high"]), ("l4", ["size_low"])]
    staged = values(staging.staging_full_build(spark, tables.dir))
    assert [row[-3:] for row in staged[:2]] == [
        (-1, "budget", "extra-large"),
        (-1, "mid-range", "large"),
    ]
    assert len(staged) == 3


def test_model_registry_distinguishes_latest_and_best_versions(spark, tables):
    tables.add("listings", {"price": 100_000}, {"price": 300_000})
    preds = [
        ("v1.9", "l1", 150_000),
        ("v1.9", "l2", 250_000),
        ("v1.10", "l1", 200_000),
        ("v1.10", "x", 1),
        ("v1.9", None, 1),
    ]
    rows = (
        {"model_version": version, "property_id": key, "predicted_price": price}
        for version, key, price in preds
    )
    tables.add(
        "predictions",
        *(
            row | {"prediction_date": datetime(2024, 1, day)}
            for day, row in enumerate(rows, 1)
        ),
    )
    assert models.model_registry(spark, tables.dir).first()[2:] == (
        2,
        "v1.10",
        datetime(2024, 1, 3),
        "v1.9",
        0.75,
    )
    links = values(
        quality.prediction_integrity(spark, tables.dir), "id", "link_state", "price"
    )
    assert links[2:] == [
        ("p3", "linked", 100_000),
        ("p4", "orphan", None),
        ("p5", "unlinked", None),
    ]


def test_formatted_mean_price_rounds_half_to_even(spark, tables):
    tables.add(
        "listings",
        {"price": 1_204_500, "source": "b"},
        {"price": 1_204_501, "source": "B"},
    )
    assert index_by_key(overview.city_distribution(spark, tables.dir), "city")["Delft"][
        1:
    ] == (2, ["B", "b"], 1_204_500.5, "€1,204,500")


def test_views_per_listing_ignores_non_integer_values(spark, tables):
    payloads = [
        '{"stats": {"views": 10}, "agent": {"name": "A"}}',
        '{"stats": {"views": 0}}',
        '{"stats": {"views": "9"}}',
        None,
    ]
    tables.add("listings", *({"raw_data": payload} for payload in payloads))
    assert values(overview.views_per_listing(spark, tables.dir)) == [
        ("1000AA", 4, 2, 5, 2)
    ]


def test_latest_listings_break_ties_by_id(spark, tables):
    tables.add(
        "listings",
        *({"id": key} for key in "kjihgfedcba"),
        {"id": "z", "scraped_at": "2024-10-01", "price": 0},
    )
    latest = values(search.latest_listings(spark, tables.dir), "row_no", "id", "price")
    assert "".join(key for _, key, _ in latest) == "zabcdefghi" and latest[0] == (
        1,
        "z",
        None,
    )


def test_success_rate_rounds_half_up(spark, tables):
    tables.add(
        "task_runs", {"success": True}, *[{"success": None, "track": "other"}] * 15
    )
    rates = values(operations.task_success_summary(spark, tables.dir), "success_rate")
    assert list(map(str, rates)) == ["0.0", "6.3", "6.3", "100.0"]


def test_valuation_backtest_band_is_inclusive(spark, tables):
    tables.add("listings", {"price": 385_000}, {"price": 700_000})
    assert valuation.valuation_backtest(spark, tables.dir).first()[1:] == pytest.approx(
        (2, 192_500, (100 / 11 + 50) / 2, 1)
    )


def test_valuation_adjusts_for_room_condition_and_natural_light(spark, tables):
    cases = [("EXCELLENT", 1), ("good ", nan)]
    tables.add(
        "valuation_requests",
        *(
            {"room_condition": label, "natural_light_score": score}
            for label, score in cases
        ),
    )
    assert values(
        valuation.valuation_by_condition(spark, tables.dir), "predicted_price"
    ) == pytest.approx([350_000, 442_750])
