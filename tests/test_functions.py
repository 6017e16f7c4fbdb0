"""Test column expressions against known examples and exact arithmetic."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import floor, nan, pi

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gablemark.functions import advert_text, dates, numbers
from gablemark.functions.geo import distance_km
from gablemark.functions.listing import advert_surrogate_key
from gablemark.sources.tables import create_small_dataframe
from tests.support import setting, values


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dict to its value."""

    def assert_expression(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        df = create_small_dataframe(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(df.select("value", expression(F.col("value"))).collect()) == expected
        )

    return assert_expression


def test_parse_price(check):
    amounts = {
        "€ 425.000 k.k.": 425_000,
        "€ 425.000,50": 425_000.5,
        "425,500": 425_500,
        "1,425,000": 1_425_000,
    }
    partial_amounts = {"€ 425.": 425, "€ 735.000,-": 735_000, ",5": 0.5}
    check(
        advert_text.parse_price,
        amounts | partial_amounts | dict.fromkeys(["", ".", ",", "abc", "٤٢", None]),
    )


def test_legacy_price_parser_accepts_only_bare_amounts(check):
    invalid_cases = dict.fromkeys(
        ["€ 425.000 k.k.", "1,425,000", "1e3", "NaN", ",", ""]
    )
    check(
        advert_text.parse_bare_price,
        {"€\xa0425.000": 425_000, "425,500": 425.5} | invalid_cases,
    )


def test_parse_measure_prioritizes_unit_order_over_text_position(check):
    expected = {
        "Woonoppervlakte 85 M² groot": 85,
        "1.250 m²": 250,
        "70 m2, tuin 30\xa0m²": 30,
        "9999999999 m² 5 m2": None,
    }
    check(
        lambda text: advert_text.parse_measure(text, advert_text.SIZE_UNITS), expected
    )


def test_parse_postal_code_requires_word_boundaries(check):
    valid_cases = {"Damweg 1 1012 JS Amsterdam": "1012JS", "(1012js)": "1012js"}
    check(
        advert_text.parse_postal_code,
        valid_cases | dict.fromkeys(["11012 JS", "1012 JSX", "é1012JS", "1012 JS_"]),
    )


def test_iso_timestamp_omits_zero_microseconds(spark, check):
    times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 9, 30, 8, 5, 59, 100),
        datetime(1969, 1, 1, 0, 0, 0, 999_999),
    ]
    with setting(spark, "spark.sql.session.timeZone", "Europe/Amsterdam"):
        check(
            lambda _: dates.format_iso_timestamp("value"),
            {ts: ts.isoformat() for ts in times},
            "timestamp_ntz",
        )
        check(
            lambda ts: dates.instant_to_ntz(dates.ntz_to_instant(ts)),
            dict(zip(times, times)),
            "timestamp_ntz",
        )


def test_periods_cover_complete_days_and_months():
    now = datetime(2024, 1, 15, 6)
    assert dates.last_days(now, 7, skip=7) == dates.Period(
        datetime(2024, 1, 1), datetime(2024, 1, 8)
    )
    assert dates.last_months(now, 3, skip=12) == dates.Period(
        datetime(2022, 10, 1), datetime(2023, 1, 1)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**12)), min_size=20
    )
)
def test_ratio_rounding_matches_exact_arithmetic(spark, pairs):
    tie_cases = [(cents, 2) for cents in (-300, -100, -1, 0, 1, 100, 300, 500)]
    near_tie_cases = [(10**12 - 1, 2 * 10**12)]
    amounts = [
        (Decimal(cents).scaleb(-2), count)
        for cents, count in pairs + tie_cases + near_tie_cases
    ]
    total, count = F.col("total"), F.col("count")
    df = create_small_dataframe(spark, amounts, "total decimal(22,2), count bigint")
    result_df = df.select(
        "*",
        numbers.rounded_ratio(total, count, 2),
        numbers.rounded_ratio_half_even(total, count),
    )
    for total, count, rounded_to_cents, rounded_to_euros in result_df.collect():
        exact = Fraction(total) / count
        assert rounded_to_cents * 100 == floor(abs(exact) * 100 + Fraction(1, 2)) * (
            -1 if exact < 0 else 1
        )
        assert rounded_to_euros == round(exact)


def test_percentages_match_known_values(spark):
    change = numbers.rounded_percent_change(
        F.lit(Decimal(465_000)), F.lit(Decimal(450_000))
    )
    shares = (
        numbers.rounded_percentage(F.lit(part), F.lit(total))
        for part, total in ((320, 1250), (1, 16), (0, 0))
    )
    assert spark.range(1).select(change, *shares).first() == (
        Decimal("3.33"),
        Decimal("25.6"),
        Decimal("6.3"),
        None,
    )


def test_distance_km(spark):
    point_pairs = [
        (0, 0, 0, 90),
        (52.5, 4, -52.5, -176),
        (52, 4, 52, 4),
        (52, 4, nan, 4),
        (52, None, 52, 4),
    ]
    distances = (
        distance_km(*(F.lit(degrees).cast("double") for degrees in pair))
        for pair in point_pairs
    )
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [6371 * pi / 2, 6371 * pi, 0, None, None]
    )


def test_advert_surrogate_key_avoids_concatenation_collisions(spark):
    natural_keys = [("ab", "c"), ("a", "bc"), ("a:", "b"), ("a", ":b"), ("", "")]
    hashed_df = create_small_dataframe(
        spark, natural_keys, "source string, source_id string"
    ).select(advert_surrogate_key())
    assert len(set(values(hashed_df))) == len(natural_keys)
