"""Test reports with no SQL equivalent against brute-force results or invariants, and the options of other reports."""

from collections import defaultdict
from datetime import datetime, timedelta
from math import ceil, floor

import pytest

from gablemark.plans import (
    features,
    homes,
    inventory,
    overview,
    quality,
    reports,
    search,
    trends,
    valuation,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_rows,
    run_reference_sql,
    read_stored_table,
    values,
)


def test_home_clusters_match_connected_components(spark, data_dir):
    listings = {listing["id"]: listing for listing in read_rows(data_dir, "listings")}

    def is_match(*pair: dict) -> bool:
        addresses = [
            [
                (row[name] or "").lower().replace(" ", "")
                for name in ("address", "postal_code")
            ]
            for row in pair
        ]
        geo_keys = [
            [row[name] for name in ("latitude", "longitude", "size_m2")] for row in pair
        ]
        same_address = (
            addresses[0] == addresses[1]
            and all(addresses[0])
            and addresses[0][0] != "unknown"
        )
        return same_address or (
            geo_keys[0] == geo_keys[1]
            and None not in geo_keys[0]
            and any(geo_keys[0][:2])
        )

    expected, unvisited = [], set(listings)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                other
                for other in unvisited
                if is_match(listings[member], listings[other])
            }
            unvisited -= neighbours
            cluster += neighbours
        expected += [
            (
                member,
                min(cluster),
                len(cluster),
                len({listings[m]["source"] for m in cluster}),
            )
            for member in cluster
        ]
    assert_same_rows(homes.same_home_clusters(spark, data_dir), expected)


def test_calibrated_estimates_match_asking_totals_per_factor_level(spark, data_dir):
    rates = {
        row[:5]: row
        for row in valuation.valuation_factor_calibration(spark, data_dir).collect()
    }
    estimated_totals = defaultdict(float)
    asking_totals = defaultdict(float)
    counts = defaultdict(int)
    for listing in read_rows(data_dir, "listings"):
        if (
            50_000 <= (listing["price"] or 0) <= 5_000_000
            and 20 <= (listing["size_m2"] or 0) <= 1000
        ):
            property_type = (
                "unknown"
                if listing["property_type"] is None
                else listing["property_type"]
            )
            flags = (
                bool(listing["has_garden"]),
                bool(listing["has_parking"]),
                (listing["build_year"] or 0) > 2000,
            )
            segment = (listing["city"].lower(), property_type, *flags)
            counts[segment] += 1
            for factor_level in enumerate(segment):
                estimated_totals[factor_level] += (
                    listing["size_m2"] * rates[segment].rate_per_m2
                )
                asking_totals[factor_level] += float(listing["price"])
    assert {segment: row.listing_count for segment, row in rates.items()} == counts
    assert estimated_totals == pytest.approx(asking_totals, rel=1e-9)


def test_approximate_quartiles_are_within_one_percent_in_rank(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    prices = defaultdict(list)
    for listing in read_rows(data_dir, "listings"):
        if (listing["price"] or 0) > 0:
            for city in (listing["city"].lower(), None):
                prices[city].append(float(listing["price"]))
    cities = index_by_key(overview.approx_price_quartiles(spark, data_dir), "city")
    assert {city: row.listing_count for city, row in cities.items()} == {
        city: len(p) for city, p in prices.items()
    }
    for city, (_, count, *estimates) in cities.items():
        sorted_prices = sorted(prices[city])
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            low = max(floor((quantile - 0.01) * count), 1)
            high = min(ceil((quantile + 0.01) * count) + 1, count)
            assert sorted_prices[low - 1] <= estimate <= sorted_prices[high - 1]


def test_approximate_coverage_is_within_five_percent(spark, sample_data, odd_data):
    for data_dir in (str(sample_data / "sf0.1"), odd_data):
        groups = defaultdict(list)
        for record in read_rows(data_dir, "scraped_records"):
            day = record["landed_at"].date()
            for week in (day - timedelta(days=day.weekday()), None):
                groups[record["source"], week].append(record)
        rows = overview.approx_market_coverage(spark, data_dir).collect()
        assert {row[:2]: row.row_count for row in rows} == {
            group: len(records) for group, records in groups.items()
        }
        for row in rows:
            exact = [
                len({r[column] for r in groups[row[:2]]} - {None})
                for column in ("source_id", "postal_code")
            ]
            assert list(row[3:]) == pytest.approx(exact, rel=0.05)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark, tables):
    records = [
        {"record_id": number, "source_id": str(number)} for number in range(20_000)
    ]
    baseline = values(
        overview.approx_market_coverage(
            spark, tables.add("scraped_records", *records).dir
        ),
        "advert_count",
    )
    tables.add("scraped_records", *reversed(records))
    assert (
        values(overview.approx_market_coverage(spark, tables.dir), "advert_count")
        == baseline
    )


def test_demand_is_high_where_homes_sell_fast(spark, tables):
    quick_sale = {
        "city": "Hot",
        "listed_date": "2024-08-01",
        "sold_date": "2024-08-08",
        "price": 440_000,
    }
    earlier_sale = {"listed_date": "2024-04-01", "sold_date": "2024-04-08"}
    slow_sale = {"city": "Cold", "listed_date": "2024-04-01", "sold_date": "2024-09-30"}
    unsold = {"city": "Cold", "listed_date": "2024-08-01", "price": 360_000}
    tables.add(
        "listings",
        *[quick_sale, earlier_sale | {"city": "Hot"}] * 12,
        slow_sale,
        *[unsold] * 60,
    )
    cities = index_by_key(inventory.market_demand_advice(spark, tables.dir), "city")

    # One slow sale is a small sample, so the metric is shrunk toward the national average with weight 5/6.
    assert cities["cold"].avg_days_on_market == pytest.approx((182 + 5 * 266 / 13) / 6)
    assert (cities["hot"].demand_score, cities["hot"].market) == (10, "seller's market")
    assert (cities["cold"].demand_score, cities["cold"].market) == (
        2.1,
        "buyer's market",
    )
    reasons = [advice.split(":")[0] for advice in cities["hot"].recommendations]
    assert reasons == ["Homes sell fast", "Prices are rising"]
    assert "uncertain" in cities["cold"].recommendations[-1]


def test_demand_advice_groups_city_name_variants_and_excludes_rentals(spark, tables):
    sale = {"city": "Den Haag", "listed_date": "2024-08-01", "sold_date": "2024-08-21"}
    tables.add("listings", *[sale] * 6, {"city": "den-haag"}, {"city": "den haag "})
    tables.add("listings", *[{"city": "Den Haag", "listing_type": "rent"}] * 50)
    advice_df = inventory.market_demand_advice(spark, tables.dir)
    assert values(advice_df, "city") == ["den haag", "den haag ", "den-haag"]
    assert (
        values(
            advice_df,
            "active_listings",
            "recent_sales",
            "absorption_rate",
            "avg_days_on_market",
        )
        == [(2, 6, 1, 20)] * 3
    )


def test_city_summary_uses_point_in_time_inventory(spark, tables, output):
    tables.add(
        "listings",
        {"listed_date": "2022-11-01", "sold_date": "2022-12-31"},
        {"listed_date": "2022-11-01", "sold_date": "2023-01-01", "price": 100_000},
        {"listed_date": "2022-12-31", "price": 200_000},
        {"listed_date": "2023-01-01"},
        {"listed_date": "2022-12-01", "city": "Gouda"},
    )
    as_of = datetime(2023, 1, 1)
    assert index_by_key(
        inventory.supply_demand_report(spark, tables.dir, now=as_of), "city"
    )["delft"][1:4] == (2, 1, 2)
    reports.market_summary_document(spark, tables.dir, output_dir=output, now=as_of)
    (document,) = reports.market_summary_document(
        spark, tables.dir, output_dir=output, now=as_of, city="DELFT"
    ).collect()
    assert document.executive_summary == (2, 150_000, pytest.approx(-20), "Balanced")
    assert values(
        read_stored_table(spark, output, "exports/market_summaries/2023-01-01"),
        "location",
    ) == ["delft", "gouda", "netherlands"]


def test_summary_document_matches_individual_reports(spark, odd_data):
    summaries_df = reports.market_summary_document(spark, odd_data)
    documents = index_by_key(summaries_df.filter("scope = 'city'"), "location")
    report_names = (
        "market_summary_report",
        "supply_demand_report",
        "property_type_share",
    )
    prices, supply, shares = (
        run_reference_sql(name, odd_data)[1] for name in report_names
    )
    quartiles = [
        (city, *document.price_analysis[1:4]) for city, document in documents.items()
    ]
    assert_same_rows(
        quartiles, [(row[0], *row[3:6]) for row in prices if row[0] is not None]
    )
    supply_metrics = [
        (city, *document.supply_demand[:2]) for city, document in documents.items()
    ]
    assert_same_rows(
        supply_metrics, [(row[0], *row[3:5]) for row in supply if row[0] is not None]
    )
    type_shares = [
        (city, t.property_type, t.market_share)
        for city, d in documents.items()
        for t in d.property_types
    ]
    assert_same_rows(type_shares, [(*row[:2], row[4]) for row in shares])

    (country,) = summaries_df.filter("scope = 'country'").collect()
    assert_same_rows(
        [country.executive_summary[:2]], [row[1:3] for row in prices if row[0] is None]
    )


def test_feature_set_matches_joined_feature_groups(spark, odd_data):
    base, location, market, seasonal = (
        {row[0]: row for row in run_reference_sql(name, odd_data)[1]}
        for name in (
            "feature_store_update",
            "location_features",
            "local_market_features",
            "seasonal_factors",
        )
    )
    listed_at = {
        listing["id"]: listing["listed_date"]
        for listing in read_rows(odd_data, "listings")
    }
    expected = [
        (
            *row[:-2],
            *location[id_][2:],
            *market[id_][2:],
            listed_at[id_] and seasonal[listed_at[id_].month][3],
            *row[-2:],
        )
        for id_, row in base.items()
    ]
    assert_same_rows(features.property_feature_set(spark, odd_data), expected)


def test_constraint_check_reports_names_and_violation_counts(spark, tables):
    tables.add(
        "listings", *[{"source_id": "x"}] * 3, *[{"source_id": "y"}] * 2, {"city": None}
    )
    failed_df = quality.listing_constraint_check(spark, tables.dir).filter(
        "NOT check_result"
    )
    assert values(failed_df, "check_name", "violations", "details") == [
        ("not_null(city)", 1, None),
        (
            "unique(source, source_id)",
            3,
            '{"rows":3,"source":"portal","source_id":"x"}',
        ),
    ]


def test_price_per_m2_rounds_half_up(spark, tables):
    tables.add("listings", {"price": 228_005.05, "size_m2": 70})
    assert set(
        values(overview.market_overview(spark, tables.dir), "avg_price_per_m2")
    ) == {3257.22}


def test_valuation_matches_hand_computed_values(spark, tables):
    tables.add(
        "valuation_requests",
        {
            "city": "AMSTERDAM",
            "has_garden": True,
            "has_parking": True,
            "build_year": 2010,
        },
    )
    assert valuation.valuation_basic(spark, tables.dir).first()[1:4] == (
        464_887.5,
        418_398.75,
        511_376.25,
    )
    assert (
        str(valuation.valuation_by_city(spark, tables.dir).first().confidence_lower)
        == "543918.38"
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["a", "b", "c"]),
        ({"city": "", "min_price": 0, "max_size": 0}, ["a", "b", "c"]),
        ({"city": "O_DA"}, ["b"]),
        ({"min_price": 400_000, "max_price": 400_000}, ["a", "c"]),
        ({"min_size": 101}, ["c"]),
        ({"max_size": 100, "property_type": "house"}, ["a"]),
        ({"limit": 1, "offset": 1}, ["b"]),
    ],
)
def test_search_filters(spark, tables, options, expected):
    tables.add(
        "listings",
        {"id": "a", "property_type": "house"},
        {"id": "b", "city": "Gouda", "price": 200_000},
        {"id": "c", "size_m2": 150, "property_type": "house"},
        {"id": "unpriced", "price": 0},
    )
    assert (
        values(search.property_search(spark, tables.dir, **options), "id") == expected
    )


def test_location_filters_apply_and_city_overrides_postal_code(spark, tables):
    listing = {"listed_date": "2024-09-30"}
    tables.add(
        "listings",
        listing,
        listing | {"city": "Gouda", "postal_code": "2800AA", "price": 200_000},
    )

    def get_overview(**location) -> tuple:
        return overview.market_overview(spark, tables.dir, **location).first()[:4]

    assert get_overview(city="GOUDA", postal_code="1000AA") == (
        "city",
        "gouda",
        1,
        200_000,
    )
    assert get_overview(postal_code="1000AA") == ("postal_code", "1000AA", 1, 400_000)
    assert get_overview(city="nowhere") == ("city", "nowhere", 0, None)
    histograms_df = inventory.inventory_histograms(
        spark, tables.dir, city="gouda", property_type="unknown"
    )
    assert values(histograms_df.filter("listing_count > 0"), "bucket") == [
        "0-300k",
        "75-120m²",
    ]
    series_df = trends.price_trend_series(
        spark, tables.dir, postal_code="2800AA", days=2
    )
    assert values(series_df, "city", "avg_price") == [
        ("gouda", None),
        ("gouda", 200_000),
    ]
