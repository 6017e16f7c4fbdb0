"""Test mart, trend and price history jobs on small inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gablemark.plans import (
    inventory,
    marts,
    price_history,
    search,
    summary_history,
    trends,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_sql,
    read_stored_table,
    values,
)

DAY = date(2024, 6, 30)


def listed(days_before: int, price: float | None, **overrides) -> dict:
    return {
        "listed_date": DAY - timedelta(days=days_before),
        "price": price,
    } | overrides


def test_market_metrics_count_new_and_sold_listings(spark, tables):
    sold_before_listed = listed(0, 900, sold_date="2024-06-29")
    tables.add(
        "listings",
        listed(10, 100, sold_date=DAY),
        listed(10, 300, size_m2=0),
        listed(0, 0, sold_date=DAY),
    )
    tables.add("listings", sold_before_listed, listed(0, 500, postal_code=None))
    assert [
        row[3:] for row in values(marts.market_metrics_mart(spark, tables.dir))
    ] == [
        (2, 0, 2, 100, 300, 200, 1, None),
        (1, 2, 1, None, None, None, None, 5),
    ]


def test_rolling_trends_at_window_boundaries(spark, tables):
    prices = {
        0: 100,
        29: 200,
        30: 100,
        59: 140,
        60: 60,
        89: 120,
        90: 50,
        179: 110,
        180: 999,
    }
    tables.add("listings", *(listed(*entry) for entry in prices.items()))
    row = index_by_key(marts.postal_price_trends(spark, tables.dir), "metric_date")[DAY]
    assert row[2:] == pytest.approx((1, 150, 25, 50))


def test_metrics_publish_includes_trends_on_sale_dates_and_is_idempotent(
    spark, tables, output
):
    sold_before_listed = listed(40, 100_000, sold_date="2020-01-01")
    tables.add(
        "listings",
        sold_before_listed,
        listed(29, 150_000, sold_date=DAY),
        *[listed(29, 150_000)] * 2,
    )
    tables.add("listings", listed(-29, None), listed(-30, None)).add(
        "postal_areas", {"neighborhood_code": "WK1"}
    )
    income_payload = (
        '{"value": [{"WijkenEnBuurten": "WK1 ", "GemiddeldInkomenPerInwoner_66": 30}]}'
    )
    tables.add(
        "stat_responses", {"dataset_key": "demographics", "payload": income_payload}
    )
    marts.market_metrics_publish(spark, tables.dir, output_dir=output)
    published_df = marts.market_metrics_publish(spark, tables.dir, output_dir=output)
    metrics = values(
        published_df,
        "metric_date",
        "price_trend_30d",
        "inventory_months",
        "price_to_income_ratio",
    )
    assert [row[1:] for row in metrics] == [
        (None, None, 5),
        (50, 2, None),
        (None, 3, None),
        (None, None, None),
    ]
    assert (
        len(
            index_by_key(
                read_stored_table(spark, output, "marts/market_metrics_complete"), "id"
            )
        )
        == 4
    )


def test_published_metrics_match_individual_marts(spark, data_dir):
    published_df = marts.market_metrics_publish(spark, data_dir)
    columns, expected_metrics = run_reference_sql("market_metrics_mart", data_dir)
    assert_same_rows(published_df.select(*columns), expected_metrics)
    expected_trends = {
        row[:2]: row[4:]
        for row in run_reference_sql("postal_price_trends", data_dir)[1]
    }
    actual = values(
        published_df, "postal_code", "metric_date", "price_trend_30d", "price_trend_90d"
    )
    matched_rows = [row for row in actual if row[:2] in expected_trends]
    assert_same_rows(
        matched_rows, [(*row[:2], *expected_trends[row[:2]]) for row in matched_rows]
    )


def test_summary_history_uses_prices_and_inventory_as_of_report_date(spark, tables):
    tables.add(
        "listings",
        listed(0, 100, sold_date="2024-07-01"),
        listed(30, 160),
        listed(0, 1, city="Gouda"),
    )
    end_of_day = {"event_time": "2024-06-30 23:59:59"}
    tables.add(
        "price_updates", *(end_of_day | {"new_price": price} for price in (150, 200, 0))
    )
    tables.add("price_updates", {"event_time": "2024-07-01", "new_price": 320})
    dates = ["2024-07-01", "2024-06-30", "2024-01-01"]
    history_df = summary_history.market_summary_history(
        spark, tables.dir, report_dates=dates, city="Delft"
    )
    assert values(
        history_df,
        "report_date",
        "total_active_listings",
        "q1_price",
        "price_trend_30d",
        "sold_last_month",
    ) == [
        (DAY, 2, 170, 25, 0),
        (date(2024, 7, 1), 1, 160, 100, 1),
    ]


@pytest.fixture
def price_messages(tables):
    """Add price updates covering a reverted price, tied event times, and late, duplicate and invalid messages."""
    history = {
        1: (1, 100),
        2: (3, 150),
        3: (3, 100),
        4: (2, 80),
        5: (4, 100),
        6: (5, 0),
    }
    rows = [
        {"event_id": n, "event_time": datetime(2024, 1, day), "new_price": p}
        for n, (day, p) in history.items()
    ]
    return tables.add("price_updates", *rows, rows[1])


def test_price_changes_follow_event_time(spark, price_messages):
    changes = values(
        price_history.price_changes(spark, price_messages.dir),
        "event_id",
        "old_price",
        "change_percent",
    )
    assert changes == [(2, 80, 87.5), (3, 150, Decimal("-33.33")), (4, 100, -20)]


def test_reverted_price_starts_new_version(spark, price_messages):
    versions = values(price_history.price_history_snapshot(spark, price_messages.dir))
    assert [
        (n, price, start.day, end and end.day, current)
        for _, n, price, start, end, current in versions
    ] == [
        (1, 100, 1, 2, False),
        (2, 80, 2, 3, False),
        (3, 100, 3, None, True),
    ]


def test_looks_up_price_as_of_prediction_time(spark, price_messages):
    timestamps = ["2023-12-31", "2024-01-02 23:59:59", "2024-01-03", "2025-01-01", None]
    price_messages.add(
        "predictions",
        *({"property_id": "l1", "prediction_date": ts} for ts in timestamps),
    )
    actual = values(price_history.price_at_prediction_time(spark, price_messages.dir))
    assert [row[3:5] for row in actual] == [
        (None, None),
        (4, 80),
        (3, 100),
        (5, 100),
        (None, None),
    ]


def test_trend_summary_compares_rounded_means(spark, tables):
    dated_prices = [
        ("08-31", 1),
        ("09-01", 100),
        ("09-01", 100.01),
        ("09-30", 150),
        ("10-01", 1),
    ]
    tables.add(
        "listings",
        *(
            {"listed_date": f"2024-{day}", "price": price}
            for day, price in dated_prices
        ),
    )
    assert list(
        map(str, trends.price_trend_summary(spark, tables.dir).first()[3:])
    ) == ["100.01", "150.00", "49.99", "49.99"]


def test_volatility_skips_non_consecutive_months(spark, tables):
    prices = {1: 100_000, 2: 110_000, 3: 99_000, 5: 500_000}
    tables.add(
        "listings",
        *(
            {"listed_date": date(2024, month, 9), "price": price}
            for month, price in prices.items()
        ),
    )
    assert trends.price_volatility(spark, tables.dir).first()[1:] == pytest.approx(
        (4, 2, 200**0.5, -10)
    )


def test_neighborhoods_are_ranked_by_metric_then_name(spark, tables):
    for code, name, before, after in [
        ("1000", "B", 10_000, 11_004),
        ("2000", "A", 100, 110),
        ("3000", "C", None, 50),
    ]:
        tables.add("postal_areas", {"area_code": code, "neighborhood": name})
        tables.add(
            "listings",
            listed(0, before, postal_code=code),
            listed(-1, after, postal_code=code),
        )

    def get_ranking(**options) -> list:
        return [
            row[1:4]
            for row in values(trends.neighborhood_ranking(spark, tables.dir, **options))
        ]

    assert get_ranking() == [("A", 1, 10), ("B", 2, 10)]
    assert get_ranking(metric="avg_price") == [("A", 2, 110), ("B", 1, 11_004)]
    with pytest.raises(ValueError, match="sold_share"):
        get_ranking(metric="charm")


def test_inventory_headline_uses_one_week_window(spark, tables):
    date_ranges = [
        ("09-23", "09-30"),
        ("09-24", None),
        ("10-01", "09-24"),
        ("09-28", "10-01"),
    ]
    tables.add(
        "listings",
        *(
            {"listed_date": f"2024-{a}", "sold_date": b and f"2024-{b}"}
            for a, b in date_ranges
        ),
    )
    assert index_by_key(inventory.inventory_headline(spark, tables.dir), "scope")[
        "type"
    ] == ("type", None, "unknown", 1, 2, 2, 5)


def test_saved_searches_support_wildcards_and_deep_pagination(spark, tables):
    tables.add(
        "listings",
        *({"id": f"{n:04}", "city": "Amsterdam"} for n in range(1, 1201)),
        {"id": "x", "city": "Edam"},
    )
    tables.add(
        "saved_searches",
        {"city": "A%DAM", "page_offset": 1100, "page_limit": 2},
        {"city": "e_am"},
        {"city": "dam", "page_offset": 1200},
        {"min_price": 400_000, "max_size": 0, "page_limit": 1, "page_offset": -5},
        {"min_size": 101},
    )
    actual = values(
        search.saved_search_results(spark, tables.dir), "search_id", "id", "row_no"
    )
    assert actual == [
        (1, "1101", 1101),
        (1, "1102", 1102),
        (2, "x", 1),
        (3, "x", 1201),
        (4, "0001", 1),
    ]
    last_page_df = search.property_search(spark, tables.dir, offset=1199, limit=5)
    assert values(last_page_df, "id", "row_no") == [("1200", 1200), ("x", 1201)]
