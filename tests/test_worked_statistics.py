"""Test official statistics jobs on synthetic API responses with hand-calculated expected results."""

import json

import pytest

from gablemark.plans import catalog, features, operations, regional, statistics
from tests.support import assert_same_rows, index_by_key, values


def answer(*records: dict, **overrides) -> dict:
    return {"payload": json.dumps({"value": records}), **overrides}


@pytest.fixture
def figures(tables):
    """Add an income record and one region's prices, with 2021 missing and 2023 revised and then suppressed."""
    prices = [
        ("2020JJ00", 100_000),
        ("2022JJ00", 200_000),
        ("2023JJ00", 250_000),
        ("2023JJ00", 210_000),
        ("2023JJ00", " ."),
    ]
    records = (
        {"RegioS": "GM01  ", "Perioden": period, "GemiddeldeVerkoopprijs_1": price}
        for period, price in prices
    )
    income = answer(
        {"WijkenEnBuurten": "WK1", "GemiddeldInkomenPerInwoner_66": 42.0},
        dataset_key="demographics",
    )
    tables.add(
        "stat_responses",
        answer(*records, {"RegioS": "NL", "GemiddeldeVerkoopprijs_1": 410_000}),
        income,
    )
    tables.add("postal_areas", {"city": "Utrecht", "neighborhood_code": "WK1"})
    sold = {
        "price": 440_000,
        "sold_date": "2023-10-01",
        "city": "Breda",
        "scraped_at": "2024-01-01",
    }
    return tables.add(
        "listings",
        {"listed_date": "2023-12-31", "rooms": 4, "has_garden": True},
        sold | {"listed_date": "2023-01-01"},
    )


def test_year_over_year_compares_only_consecutive_years(spark, figures):
    rows = [
        row[1:] for row in values(regional.regional_year_over_year(spark, figures.dir))
    ]
    assert_same_rows(
        rows,
        [
            ("2020JJ00", 1e5, None, None),
            ("2022JJ00", 2e5, None, None),
            ("2023JJ00", 2.1e5, 2e5, 5),
        ],
    )


def test_coverage_grid_imputes_missing_year(spark, figures):
    grid = [
        row[2:] for row in values(regional.regional_coverage_grid(spark, figures.dir))
    ]
    assert grid == [
        (100_000, False),
        (300_000, True),
        (200_000, False),
        (210_000, False),
    ]


def test_price_baseline_is_mean_of_regional_means(spark, figures):
    expected = [("GM01  ", 5, 190_000, 300_000), ("NL", 1, 410_000, 300_000)]
    assert values(regional.regional_price_baseline(spark, figures.dir)) == expected


def test_city_statistics_use_latest_record_even_if_price_is_null(spark, figures):
    actual = values(
        regional.regional_statistics_for_cities(spark, figures.dir),
        "period",
        "avg_sale_price",
    )
    assert actual == [("2020JJ00", 100_000), ("2022JJ00", 200_000), ("2023JJ00", None)]


def test_compares_asking_prices_with_official_prices_and_incomes(spark, figures):
    assert values(regional.asking_vs_official_prices(spark, figures.dir)) == [
        ("GM01", 2023, 2, 420_000, 210_000, 2)
    ]
    assert values(regional.price_to_income(spark, figures.dir)) == [
        ("WK1", 2, 420_000, 42_000, 10)
    ]
    demand = regional.postal_demand_indicators(spark, figures.dir).first()
    assert (demand.inventory_months, demand.price_to_income_ratio) == pytest.approx(
        (12, 400 / 42)
    )


def test_hybrid_feature_values_and_matrix_order(spark, figures):
    expected_features = [4000, 34, 0.04, 300_000, 4 / 3, 1, 0, 1, None, 2024, 10]
    assert (
        list(
            index_by_key(features.hybrid_feature_build(spark, figures.dir), "id")["l1"][
                3:
            ]
        )
        == expected_features
    )
    assert index_by_key(features.feature_matrix(spark, figures.dir), "id")[
        "l1"
    ].features == [100, 4, None, None, None, *expected_features]


def test_run_without_records_uses_fallback(spark, figures):
    runs = [
        row[1:]
        for row in values(
            statistics.statistics_collect_with_fallback(spark, figures.dir)
        )
    ]
    assert runs == [("official", 6, 2, 4), *[("fallback", 20, 5, 4)] * 167]


def test_working_endpoints_require_relevant_dataset_with_metadata(spark, tables):
    entries = [
        {"name": "D1", "title": "Woningen"},
        {"name": "D2", "title": "Bouw"},
        {"name": "D3", "title": "Fietsen"},
    ]
    tables.add(
        "stat_responses",
        answer(
            *entries, {"name": "D3", "title": "Huis"}, endpoint="catalog", base_url="up"
        ),
        answer(endpoint="catalog", base_url="down", status=503),
        *(
            {"endpoint": "metadata", "dataset_id": dataset_id}
            for dataset_id in ("D1", "D3")
        ),
        *(
            {"endpoint": "Dimensions", "dataset_id": dataset_id}
            for dataset_id in ("D1", "D2", "D3")
        ),
        {"endpoint": "TypedDataSet", "status": 404},
    )
    assert values(
        catalog.catalog_working_endpoints(spark, tables.dir), "url", "dataset_title"
    ) == [("up/D1/Dimensions", "Woningen")]


def test_dataset_metadata_uses_latest_response(spark, tables):
    ok_response = answer({"name": "B"}, {}, {"name": "A"}, endpoint="metadata")
    tables.add(
        "stat_responses",
        ok_response,
        ok_response | {"status": 503},
        ok_response | {"dataset_id": "D2"},
    )
    actual = [
        row[:5]
        for row in values(catalog.statistics_dataset_metadata(spark, tables.dir))
    ]
    assert actual == [
        ("D1", "error", 503, None, None),
        ("D2", "success", None, 3, ["B", "A"]),
    ]


def test_probe_working_flag_requires_boolean_true(spark, tables):
    results = {
        "a": {"status": 200, "working": True, "data_records": 5},
        "b": {"status": "error", "working": "true", "data_records": 5},
        "c": {"working": True, "data_records": "5"},
    }
    report = json.dumps(
        {"endpoint_results": results, "dataset_results": {"D1": results, "D2": {}}}
    )
    tables.add("probe_reports", {"report": report}, {"report": report[:-1]})
    actual = values(
        operations.probe_results_flat(spark, tables.dir),
        "base_url",
        "status",
        "status_code",
        "is_usable",
    )
    assert actual == [
        ("a", "200", 200, True),
        ("b", "error", None, False),
        ("c", None, None, False),
    ]
    assert values(operations.probe_investigation_summary(spark, tables.dir)) == [
        (1, ["a", "c"], 2, 2, 1, 1)
    ]
