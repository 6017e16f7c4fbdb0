"""Test time to sale against hand-computed examples and a daily Kaplan-Meier reference estimate."""

from datetime import date, timedelta
from fractions import Fraction

import pytest

from gablemark.plans.selling_time import HORIZON_DAYS, time_to_sale
from tests.support import assert_same_rows, index_by_key, read_rows

START = date(2024, 1, 1)


def make_sold_listing(days: int, **overrides) -> dict:
    return {"listed_date": START, "sold_date": START + timedelta(days)} | overrides


def make_unsold_listing(days: int, **overrides) -> dict:
    return {"listed_date": START, "scraped_at": START + timedelta(days)} | overrides


def test_unsold_listing_is_censored_at_last_scrape(spark, tables):
    tables.add(
        "listings",
        make_sold_listing(30),
        make_unsold_listing(30, city="DELFT "),
        make_sold_listing(31),
        make_unsold_listing(90),
    )
    tables.add(
        "listings",
        make_sold_listing(-1),
        make_sold_listing(1, listing_type="rent"),
        make_sold_listing(1, listed_date=None),
    )
    # One of four sells on day 30 and one of the two still at risk on day 31, so the survival probability is 3/8.
    expected = (4, 2, 31, 25.0, 62.5, None, 30.5)
    assert_same_rows(
        time_to_sale(spark, tables.dir), [(None, *expected), ("delft", *expected)]
    )


def test_handles_cities_with_all_or_no_listings_sold(spark, tables):
    tables.add(
        "listings",
        *(make_sold_listing(days) for days in range(6)),
        make_unsold_listing(100, city="Ede")
    )
    assert_same_rows(
        time_to_sale(spark, tables.dir).dropna(subset="city"),
        [
            ("delft", 6, 6, 2, 100.0, 100.0, 100.0, 2.5),
            ("ede", 1, 0, None, 0.0, 0.0, None, None),
        ],
    )


def test_national_estimate_matches_kaplan_meier_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    outcomes = []
    for listing in read_rows(data_dir, "listings"):
        if listing["listed_date"] and listing["listing_type"] != "rent":
            end_date = (listing["sold_date"] or listing["scraped_at"]).date()
            outcomes.append(
                (
                    (end_date - listing["listed_date"].date()).days,
                    bool(listing["sold_date"]),
                )
            )
    survival = {-1: Fraction(1)}
    for day in range(max(HORIZON_DAYS) + 1):
        survival[day] = survival[day - 1] * (
            1
            - Fraction(
                outcomes.count((day, True)),
                sum(duration >= day for duration, _ in outcomes),
            )
        )

    country = index_by_key(time_to_sale(spark, data_dir), "city")[None]
    assert country.median_days == min(
        day for day, probability in survival.items() if probability <= Fraction(1, 2)
    )
    assert country[4:7] == pytest.approx(
        [float(100 * (1 - survival[day])) for day in HORIZON_DAYS]
    )
