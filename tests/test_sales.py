"""Test the jobs that process land registry sale deeds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gablemark.operators import nearest
from gablemark.plans.forecasts import investment_return_forecast
from gablemark.plans.sales import (
    comparable_sales,
    repeat_sales_index,
    sale_to_asking_ratio,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    read_rows,
    values,
)

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def house(listing_id: str, metres_north: float, **overrides) -> dict:
    coordinates = {
        "latitude": round(52 + metres_north * DEGREES_PER_METRE, 8),
        "longitude": 5,
    }
    return {
        "id": listing_id,
        "property_type": "house",
        "sold_date": "2024-06-01",
        **coordinates,
    } | overrides


def test_comparables_are_ordered_by_distance_date_and_deed_id(spark, tables):
    tables.add(
        "listings",
        house("asked", 0, sold_date=None),
        house("nowhere", 0, sold_date=None, latitude=0, longitude=0),
        house("near", 10.4, size_m2=125),
        house("edge", -1000.4, size_m2=75),
        house("far", 1000.6),
        house("large", 1, size_m2=126),
        house("flat", 1, property_type="apartment"),
    )
    duplicate_deeds = [{"deed_id": 2, "property_id": "near", "sale_price": 500_000}] * 2
    earlier_deed = {
        "deed_id": 1,
        "property_id": "near",
        "sale_price": 375_000,
        "sale_date": "2023-10-01",
    }
    tables.add(
        "sale_deeds",
        *duplicate_deeds,
        earlier_deed,
        earlier_deed | {"deed_id": 3, "sale_date": "2023-09-30"},
    )
    tables.add(
        "sale_deeds",
        *({"property_id": name} for name in ["far", "large", "flat", *["asked"] * 12]),
    )
    tables.add(
        "sale_deeds",
        *(
            {"deed_id": n, "property_id": "edge", "sale_price": 450_000}
            for n in (91, 90)
        ),
    )
    assert values(comparable_sales(spark, tables.dir)) == [
        ("asked", [2, 1, 90, 91], [10, 10, 1000, 1000], 100 * (4000 + 6000) / 2),
        ("nowhere", [], [], None),
    ]


def test_comparables_match_across_antimeridian_and_pole(spark, tables):
    coords = {
        "east": (10, 179.9999),
        "west": (10, -179.9999),
        "here": (89.9999, 0),
        "there": (89.9999, 180),
    }
    tables.add(
        "listings",
        *(
            house(n, 0, sold_date=None, latitude=lat, longitude=lng)
            for n, (lat, lng) in coords.items()
        ),
    )
    tables.add("sale_deeds", *({"property_id": name} for name in coords))
    assert values(comparable_sales(spark, tables.dir), "distances_m") == [[22]] * 4


def test_comparables_in_dense_area_match_brute_force(spark, tables):
    listings = [
        house(str(n), max(n - 150, 0) ** 1.6, size_m2=70 + n * 7 % 60, sold_date=None)
        for n in range(400)
    ]
    tables.add("listings", *listings).add(
        "sale_deeds", *({"property_id": str(n * n % 400)} for n in range(600))
    )
    assert_matches_sql(
        comparable_sales(spark, tables.dir), "comparable_sales", tables.dir
    )


def test_skewed_radius_join_bounds_pairs_per_task(spark):
    points_df = spark.range(4000, numPartitions=1).selectExpr(
        "52 + id * 1e-9 AS latitude", "5d AS longitude", "1 AS kind"
    )
    pairs_df = nearest._join_within_radius(
        points_df, points_df, ["kind"], F.lit(True), 1000
    )
    pairs_per_task = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(pairs_per_task) == 4000**2 and max(pairs_per_task) <= 4000**2 / 2


def test_comparables_are_unchanged_when_skewed_keys_are_split(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(nearest, "_COMPARISONS_PER_TASK", 1000)
    listings = [
        house(str(n), n**1.4, size_m2=60 + n * 7 % 90, sold_date=None)
        for n in range(200)
    ]
    tables.add("listings", *listings).add(
        "sale_deeds", *({"property_id": str(n * 3 % 200)} for n in range(300))
    )
    assert_matches_sql(
        comparable_sales(spark, tables.dir), "comparable_sales", tables.dir
    )


def test_sale_to_asking_ratio_uses_only_matching_deed(spark, tables):
    sold = {"listed_date": "2024-05-01", "sold_date": "2024-06-01"}
    tables.add("listings", sold, sold, sold, sold | {"sold_date": None})
    deeds = [
        (1, "04-30", 100),
        (1, "06-01", 480),
        (1, "06-02", 900),
        (2, "05-01", 400),
        (3, "08-31", 500),
    ]
    for listing_no, day, price_thousands in [*deeds, (4, "06-01", 500)]:
        deed = {
            "property_id": f"l{listing_no}",
            "sale_date": f"2024-{day}",
            "sale_price": 1000 * price_thousands,
        }
        tables.add("sale_deeds", deed)
    assert_same_rows(
        sale_to_asking_ratio(spark, tables.dir),
        [("delft", date(2024, 4, 1), 2, 50, 1.1)],
    )


def test_return_forecast_growth_matches_repeat_sales_index(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    index = dict(
        values(
            repeat_sales_index(spark, data_dir).filter("region IS NULL"),
            "quarter_start",
            "price_index",
        )
    )
    growth_pct = 100 * ((index[date(2024, 7, 1)] / index[date(2022, 7, 1)]) ** 0.5 - 1)
    assert investment_return_forecast(
        spark, data_dir
    ).first().market_growth_pct == pytest.approx(growth_pct, abs=1)


def test_repeat_sales_index_matches_hand_computed_values(spark, tables):
    sales = [
        (1, "2020-01", 100),
        (1, "2020-04", 110),
        (2, "2020-05", 200),
        (2, "2020-06", 300),
        (2, "2020-07", 330),
    ]
    sales += [(3, "2021-01", 100), (3, "2021-04", 100)]
    deeds = (
        {"parcel_id": parcel, "sale_date": f"{month}-01", "sale_price": 1000 * price}
        for parcel, month, price in sales
    )
    quarters = index_by_key(
        repeat_sales_index(spark, tables.add("sale_deeds", *deeds).dir), "quarter_start"
    )
    assert [quarters[start][2:] for start in sorted(quarters)] == [
        (1, 100),
        (2, pytest.approx(110)),
        (1, pytest.approx(121)),
        (1, None),
        (1, None),
    ]


def test_repeat_sales_index_matches_regression_over_all_pairs(
    spark, data_dir, tiny_slices
):
    regions = {
        area["area_code"]: area["region_code"]
        for area in read_rows(data_dir, "postal_areas")
    }
    parcels = defaultdict(dict)
    pairs_by_region = defaultdict(list)
    for deed in read_rows(data_dir, "sale_deeds"):
        if (
            deed["parcel_id"] is not None
            and (day := deed["sale_date"])
            and 50_000 <= (deed["sale_price"] or 0) <= 5e6
        ):
            quarter = date(day.year, day.month - (day.month - 1) % 3, 1)
            parcels[deed["parcel_id"]][day, deed["deed_id"]] = (
                quarter,
                deed["sale_price"],
                deed["postal_code"] or "",
            )
    for deeds in parcels.values():
        for (start, previous_price, _), (end, price, postal_code) in pairwise(
            map(deeds.get, sorted(deeds))
        ):
            for region in {None, regions.get(postal_code[:4])} if start != end else ():
                pairs_by_region[region].append(
                    (start, end, math.log(price / previous_price))
                )

    expected = []
    for region, pairs in pairs_by_region.items():
        counts = Counter(quarter for pair in pairs for quarter in pair[:2])
        quarters = sorted(counts)
        design_matrix = [
            [(quarter == end) - (quarter == start) for quarter in quarters]
            for start, end, _ in pairs
        ]
        coefs, connected = np.linalg.lstsq(design_matrix, [pair[2] for pair in pairs])[
            0
        ], {quarters[0]}
        for _ in quarters:
            connected.update(*(pair[:2] for pair in pairs if connected & set(pair[:2])))
        for quarter, coef in zip(quarters, coefs - coefs[0]):
            expected.append(
                (
                    region,
                    quarter,
                    counts[quarter],
                    100 * math.exp(coef) if quarter in connected else None,
                )
            )
    assert_same_rows(repeat_sales_index(spark, data_dir), expected)
