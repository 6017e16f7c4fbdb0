"""Tests for ML jobs: accuracy on holdout listings, model versioning and deployment."""

import json
import math
from collections import defaultdict
from datetime import datetime
from statistics import fmean, median

import numpy as np
import pytest

from gablemark.ml.registry import RULE_VERSION, ModelRegistry
from gablemark.plans import forecasts, models
from gablemark.sources.tables import read_table
from gablemark.storage.table import Warehouse
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_rows,
    setting,
    run_reference_sql,
    stop_before_writing,
    read_stored_table,
    values,
)


@pytest.fixture(scope="module")
def market(sample_data) -> str:
    return str(sample_data / "sf0.01")


def read_eligible_homes(data_dir: str) -> list[dict]:
    homes = [
        home | {"price": float(home["price"] or 0)}
        for home in read_rows(data_dir, "listings")
    ]
    return [
        home
        for home in homes
        if 50_000 <= home["price"] <= 5_000_000 and 20 <= (home["size_m2"] or 0) <= 1000
    ]


def split(homes: list[dict]) -> tuple[list[dict], list[dict]]:
    return [home for home in homes if home["id"][0] > "2"], [
        home for home in homes if home["id"][0] <= "2"
    ]


def assert_beats_flat_rate_baseline(
    predictions: dict, training: list[dict], holdout: list[dict]
) -> None:
    price_per_m2 = median(home["price"] / home["size_m2"] for home in training)
    baseline_mae = fmean(
        abs(price_per_m2 * home["size_m2"] - home["price"]) for home in holdout
    )
    model_mae = fmean(
        abs(float(predictions[home["id"]].predicted_price) - home["price"])
        for home in holdout
    )
    assert model_mae < 0.7 * baseline_mae


def make_homes_at_rate(
    price_per_m2: float, id_prefix: str, count: int = 12
) -> list[dict]:
    return [
        {
            "id": f"{id_prefix}-{n}",
            "size_m2": 50 + 9 * n,
            "price": price_per_m2 * (50 + 9 * n),
        }
        for n in range(count)
    ]


def test_trained_model_is_accurate_logged_and_reloadable(spark, market, output):
    predictions_df = models.price_model_train(spark, market, output_dir=output)
    predictions = index_by_key(predictions_df, "id")
    training, holdout = split(
        [
            home
            for home in read_eligible_homes(market)
            if home["scraped_at"] >= datetime(2024, 9, 1)
        ]
    )
    assert predictions.keys() == {home["id"] for home in holdout}
    assert_beats_flat_rate_baseline(predictions, training, holdout)

    registry = ModelRegistry(Warehouse(spark, output))
    (metrics,) = registry.metrics.read().collect()
    assert metrics.mae == pytest.approx(
        fmean(
            abs(row.predicted_price - float(row.price)) for row in predictions.values()
        )
    )
    assert metrics.model_name == "price_predictor" and "ridge_penalty" in json.loads(
        metrics.parameters
    )
    holdout_df = read_table(spark, market, "listings").join(
        predictions_df, "id", "left_semi"
    )
    assert_same_rows(
        registry.load(metrics.model_version)
        .predict(holdout_df)
        .select(predictions_df.columns),
        predictions_df,
    )


def test_holdout_prices_do_not_leak_and_outliers_get_predictions(spark, tables):
    outlier = {
        "id": "1",
        "city": "Elders",
        "postal_code": None,
        "rooms": -4,
        "build_year": 9999,
        "price": 5_000_000,
    }
    tables.add(
        "listings",
        *make_homes_at_rate(3000, "a"),
        {"id": "0", "price": 50_000},
        outlier,
    )
    predictions = values(models.price_model_train(spark, tables.dir), "predicted_price")
    assert predictions == pytest.approx([300_000, 300_000], rel=0.01)


@pytest.mark.parametrize(
    "job", [models.valuation_by_model, forecasts.investment_return_forecast]
)
def test_predictions_are_unchanged_when_locations_cannot_be_broadcast(
    spark, tables, job
):
    other_city_homes = [
        home | {"city": "Ede", "postal_code": None}
        for home in make_homes_at_rate(4500, "b")
    ]
    tables.add(
        "listings",
        *make_homes_at_rate(5000, "a"),
        *make_homes_at_rate(5000, "0", count=2),
        *other_city_homes,
    )
    tables.add("listings", {"listing_type": "rent", "price": 2000})
    tables.add(
        "valuation_requests", {}, {"city": "Ede"}, {"city": "Unseen"}, {"city": None}
    )
    expected = job(spark, tables.dir).collect()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(job(spark, tables.dir), expected)


def test_batch_scoring_has_calibrated_intervals_and_is_idempotent(
    spark, market, output
):
    models.price_model_batch_scoring(spark, market, output_dir=output)
    scores = index_by_key(
        models.price_model_batch_scoring(spark, market, output_dir=output),
        "property_id",
    )

    listings = read_rows(market, "listings")
    assert scores.keys() == {
        home["id"] for home in listings if 20 <= (home["size_m2"] or 0) <= 1000
    }
    assert all(
        0 < row.confidence_lower <= row.predicted_price <= row.confidence_upper
        for row in scores.values()
    )
    training, holdout = split(read_eligible_homes(market))
    assert_beats_flat_rate_baseline(scores, training, holdout)
    covered = [
        scores[h["id"]].confidence_lower
        <= h["price"]
        <= scores[h["id"]].confidence_upper
        for h in holdout
    ]
    assert 0.92 < fmean(covered) < 0.98
    stored_df = read_stored_table(spark, output, "ml/predictions")
    assert stored_df.count() == len(scores)
    assert (
        len(stored_df.first().feature_importance) == 10
        and stored_df.first().model_metrics["r2_score"] > 0.5
    )


def test_candidate_is_deployed_only_if_it_beats_incumbent_and_run_completes(
    spark, tables, output
):
    registry = ModelRegistry(Warehouse(spark, output))

    def retrain(day: int) -> dict:
        now = datetime(2024, 10, day)
        result_df = models.price_model_retrain_and_deploy(
            spark, tables.dir, output_dir=output, now=now
        )
        return index_by_key(result_df, "model_role")

    tables.add(
        "listings",
        *make_homes_at_rate(5000, "a"),
        *make_homes_at_rate(5000, "0", count=2),
    )
    with stop_before_writing("deployment"):
        retrain(1)
    assert registry.deployed_version() == RULE_VERSION

    first_run = retrain(1)
    assert first_run["incumbent"][1:] == (
        12,
        2,
        1500 * 54.5,
        pytest.approx(1500 * math.hypot(50, 59) / 2**0.5),
        False,
    )
    assert (
        first_run["candidate"].deployed
        and registry.deployed_version() == "20241001T000000"
    )
    assert retrain(1) == first_run

    tables.add("listings", *make_homes_at_rate(1000, "b"))
    second_run = retrain(2)
    assert second_run["incumbent"].rmse == pytest.approx(first_run["candidate"].rmse)
    assert second_run["incumbent"].deployed and not second_run["candidate"].deployed
    assert registry.deployed_version() == "20241001T000000" and registry.has_version(
        "20241002T000000"
    )
    assert registry.metrics.read().count() == 4


def test_valuation_is_rule_based_until_model_outperforms_rule(spark, tables, output):
    tables.add(
        "valuation_requests",
        {"request_id": 1},
        {"request_id": 1},
        {"size_m2": 0},
        {"city": None},
    )
    rule_based_rows = [
        (1, 350_000, 315_000, 385_000, RULE_VERSION, None),
        (3, None, None, None, RULE_VERSION, "implausible_size"),
        (4, None, None, None, RULE_VERSION, "missing_city"),
    ]
    assert values(models.valuation_by_model(spark, tables.dir)) == rule_based_rows

    tables.add(
        "listings",
        *make_homes_at_rate(5000, "a"),
        *make_homes_at_rate(5000, "0", count=2),
    )
    predictions = index_by_key(
        models.valuation_by_model(spark, tables.dir, output_dir=output), "request_id"
    )
    assert [predictions[n].predicted_price for n in (1, 3, 4)] == [
        pytest.approx(500_000, abs=5_000),
        None,
        None,
    ]
    assert (
        predictions[1].model_version
        == ModelRegistry(Warehouse(spark, output)).deployed_version()
    )
    assert (
        values(
            models.valuation_by_model(
                spark, tables.dir, output_dir=output, version=RULE_VERSION
            )
        )
        == rule_based_rows
    )


def test_prediction_interval_accounts_for_features_unavailable_in_requests(
    spark, tables
):
    variants = [
        {"has_elevator": True, "price": 600_000},
        {"has_elevator": False},
        {"has_elevator": False},
    ]
    homes = [{"id": f"{n % 16:x}-{n}", **variants[n % 3]} for n in range(96)]
    (row,) = models.valuation_by_model(
        spark, tables.add("listings", *homes).add("valuation_requests", {}).dir
    ).collect()
    assert row.confidence_lower <= 400_000 and 600_000 <= row.confidence_upper


def test_training_from_feature_store(spark, market, tables, output):
    predictions_df = models.feature_store_training(spark, market, output_dir=output)
    predictions, (training, holdout) = index_by_key(
        predictions_df, "property_id"
    ), split(read_eligible_homes(market))
    assert predictions.keys() == {home["id"] for home in holdout}
    assert_beats_flat_rate_baseline(predictions, training, holdout)
    location, local_market = (
        {row[0]: row for row in run_reference_sql(f"{name}_features", market)[1]}
        for name in ("location", "local_market")
    )
    assert_same_rows(
        [row[:4] for row in predictions.values()],
        [(i, *location[i][2:], local_market[i][-1]) for i in predictions],
    )
    (metrics,) = ModelRegistry(Warehouse(spark, output)).metrics.read().collect()
    input_features = set(json.loads(metrics.parameters)["input_features"])
    assert {
        "distance_to_center_km",
        "neighborhood_avg_income",
        "local_inventory_level",
    } < input_features
    assert (
        not {"price", "price_per_m2", "is_luxury", "local_price_trend_30d"}
        & input_features
    )

    def train_from_stored_features(now: datetime):
        return models.feature_store_training(
            spark, tables.dir, output_dir=output, now=now
        )

    assert_same_rows(train_from_stored_features(datetime(2024, 10, 31)), predictions_df)
    assert train_from_stored_features(datetime(2024, 11, 1)).isEmpty()


def test_feature_store_model_scores_listings_and_valuation_requests(
    spark, market, output
):
    holdout_predictions = index_by_key(
        models.feature_store_training(spark, market, output_dir=output), "property_id"
    )
    options = {"output_dir": output, "version": "20241001T000000-30d-features-1.0"}
    scores = index_by_key(
        models.price_model_batch_scoring(spark, market, **options), "property_id"
    )
    assert len(scores) == sum(
        20 <= (home["size_m2"] or 0) <= 1000 for home in read_rows(market, "listings")
    )
    for property_id, row in holdout_predictions.items():
        assert float(scores[property_id].predicted_price) == pytest.approx(
            row.predicted_price, abs=0.01
        )

    valuations = index_by_key(
        models.valuation_by_model(spark, market, **options), "request_id"
    )
    assert valuations.keys() == {
        request["request_id"] for request in read_rows(market, "valuation_requests")
    }
    assert all(
        r.reason or 0 < r.confidence_lower < r.predicted_price < r.confidence_upper
        for r in valuations.values()
    )


def test_linear_fit_matches_numpy_least_squares(spark, market):
    homes = [
        home for home in read_eligible_homes(market) if 1 <= (home["rooms"] or 0) <= 50
    ]
    homes = [
        home
        for home in homes
        if home["build_year"] is None or 1500 <= home["build_year"] <= 2030
    ]
    design_matrix = [
        [
            1,
            h["size_m2"],
            h["rooms"],
            2024 - (h["build_year"] or 1990),
            bool(h["has_garden"]),
            bool(h["has_parking"]),
        ]
        for h in homes
    ]
    expected = np.linalg.lstsq(
        np.array(design_matrix, float), [home["price"] for home in homes]
    )[0]
    coefficient_rows = models.price_model_linear_fit(spark, market).collect()
    assert [row.coefficient for row in coefficient_rows] == pytest.approx(
        expected, rel=1e-8
    )
    assert {row.training_rows for row in coefficient_rows} == {len(homes)}


def test_size_and_city_have_highest_feature_importance(spark, market):
    ranks, names, importances, _ = zip(
        *values(models.price_model_feature_importance(spark, market))
    )
    assert ranks == tuple(range(1, 11)) and names[:2] == ("size_m2", "city")
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 10 / 12 <= sum(importances) <= 1
    )


def test_forecast_beats_historical_city_mean_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    history = defaultdict(list)
    for home in read_eligible_homes(data_dir):
        if home["listed_date"] and home["listed_date"] < datetime(2024, 7, 1):
            history[home["city"].lower()].append(home["price"] / home["size_m2"])
    rows = forecasts.market_trend_forecast(spark, data_dir).collect()
    assert sorted((row.city, row.month_start.month) for row in rows) == sorted(
        (c, m) for c in history for m in (7, 8, 9)
    )

    observed_rows = [row for row in rows if row.listing_count]
    forecast_error = sum(
        row.listing_count * abs(row.forecast_price_per_m2 - row.actual_price_per_m2)
        for row in observed_rows
    )
    baseline_error = sum(
        row.listing_count * abs(fmean(history[row.city]) - row.actual_price_per_m2)
        for row in observed_rows
    )
    assert forecast_error < 0.8 * baseline_error


def test_forecast_extrapolates_trend_without_future_data_leakage(spark, tables):
    monthly_listings = [
        {"listed_date": f"2024-0{month}-15", "price": round(300_000 * 1.01**month, 2)}
        for month in range(1, 7)
    ]
    tables.add(
        "listings", *monthly_listings, {"listed_date": "2024-07-01", "price": 5_000_000}
    )
    forecast = values(forecasts.market_trend_forecast(spark, tables.dir))
    assert [row[2] for row in forecast] == pytest.approx(
        [3000 * 1.01**month for month in (7, 8, 9)]
    )
    assert [row[3:] for row in forecast] == [(1, 50_000), (0, None), (0, None)]


def test_listing_with_outlier_date_is_included_without_biasing_forecast(spark, tables):
    monthly_listings = [
        {
            "listed_date": f"{2021 + m // 12}-{m % 12 + 1:02}-15",
            "price": round(300_000 * 1.01**m),
        }
        for m in range(42)
    ]
    outlier = {"listed_date": "1601-01-01"}
    tables.add("listings", *monthly_listings * 10, outlier, outlier | {"city": "Oud"})
    july_forecast = index_by_key(
        forecasts.market_trend_forecast(spark, tables.dir, months=1), "city"
    )
    assert july_forecast["delft"].forecast_price_per_m2 == pytest.approx(
        3000 * 1.01**42, rel=0.005
    )
    assert 0 < july_forecast["oud"].forecast_price_per_m2 < math.inf


def test_every_home_for_sale_has_return_forecast_or_rejection_reason(spark, tables):
    sold_homes = [
        home | {"sold_date": "2024-05-01"} for home in make_homes_at_rate(4000, "a")
    ]
    edge_cases = [
        {"id": "cheap", "price": 50_000},
        {"id": "tiny", "size_m2": 0},
        {"id": "unpriced", "price": None},
    ]
    returns_df = forecasts.investment_return_forecast(
        spark, tables.add("listings", *sold_homes, *edge_cases, {"id": "fair"}).dir
    )
    assert values(
        returns_df.selectExpr(
            "id", "mispricing_capped", "reason", "yearly_return_pct IS NULL"
        )
    ) == [
        ("cheap", True, None, False),
        ("fair", False, None, False),
        ("tiny", None, "implausible_size", True),
        ("unpriced", None, "implausible_price", True),
    ]


def test_price_cut_increases_expected_return(spark, tables):
    sold_homes = [
        home | {"sold_date": "2024-05-01"} for home in make_homes_at_rate(4000, "a")
    ]
    tables.add(
        "listings",
        *sold_homes,
        {"id": "fair"},
        {"id": "cut"},
        {"listing_type": "rent", "price": 2000},
    )
    price_cut = {"property_id": "cut", "new_price": 256_000}
    tables.add(
        "price_updates",
        price_cut,
        price_cut | {"new_price": 900_000, "event_time": "2025-01-01"},
    )
    options = {"years": 1, "purchase_costs": 0, "yearly_upkeep": 0}
    returns = index_by_key(
        forecasts.investment_return_forecast(spark, tables.dir, **options), "id"
    )

    assert returns.keys() == {"fair", "cut"}
    assert returns["fair"].total_return_pct == pytest.approx(
        100 * 24_000 / 400_000, abs=0.1
    )
    assert returns["cut"].total_return_pct == pytest.approx(
        100 * (320_000 + 24_000 - 256_000) / 256_000, abs=0.1
    )


@pytest.mark.parametrize(
    "job",
    [
        models.price_model_batch_scoring,
        forecasts.market_trend_forecast,
        forecasts.investment_return_forecast,
    ],
)
def test_edge_case_rows_produce_finite_values(spark, odd_data, job):
    non_null_values = [
        value
        for row in job(spark, odd_data).collect()
        for value in row
        if value is not None
    ]
    assert non_null_values and all(
        math.isfinite(value) for value in non_null_values if isinstance(value, float)
    )


def test_model_trains_on_single_listing(spark, tables):
    tables.add("listings", {"id": "a"}, {"id": "0"})
    assert values(
        models.price_model_train(spark, tables.dir), "predicted_price"
    ) == pytest.approx([400_000])
