"""Trained price model: ln(price) = property feature contributions + location effect.

Property features are fitted with ridge regression. The residuals are averaged per city, and then per postal area
within each city. Both averages are shrunk towards zero, so a location with few homes has a small effect and an
unseen one has none. Location effects are joined from a table, which supports any number of locations, and
training takes a fixed, small number of passes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemark.functions.listing import numeric_area_code
from gablemark.functions.numbers import clamp
from gablemark.ml.home_traits import (
    ALL_FEATURES,
    CITY,
    POSTAL_AREA,
    FEATURE_TERMS,
    normalized_city,
)
from gablemark.operators.joins import broadcast_or_salt
from gablemark.storage.scratch import materialize

HYPERPARAMETERS = {
    "ridge_penalty": 0.002,
    # Pseudo-counts: a location's mean residual is shrunk as if it had this many extra homes with zero residual.
    "city_shrinkage": 0.5,
    "area_shrinkage": 3.0,
    "interval_coverage": 0.95,
}

# Keep the prediction and both interval bounds positive and small enough to store, for any feature values.
PRICE_LIMITS = (1_000, 100_000_000)
MAX_INTERVAL_FACTOR = 99

# Sentinel `area` values: one for an unknown or unused postal area, and one for the city-level row.
_NO_AREA = ""
_WHOLE_CITY = "all"


@dataclass(frozen=True)
class PriceModel:
    """A trained price model. Requires a positive `size_m2`; any other feature may be null."""

    intercept: float
    # Regression coefficients, keyed by each term's SQL expression.
    weights: dict[str, float]
    # The `effect` of each `place` and `area` on the log price.
    locations: DataFrame
    # Multipliers that give the lower and upper bounds of the prediction interval.
    interval: Sequence[float]
    # Each feature's share of the variation in predictions.
    importance: dict[str, float]
    parameters: dict
    training_rows: int

    def predict(self, homes: DataFrame, id_column: str = "id") -> DataFrame:
        """Add `predicted_price`, `confidence_lower` and `confidence_upper`. `id_column` salts the location joins."""
        areas = self.locations.toDF("_place", "_area", "_area_effect")
        cities = (
            self.locations.filter(F.col("area") == _WHOLE_CITY)
            .drop("area")
            .toDF("_place", "_city_effect")
        )
        location_effect = F.coalesce("_area_effect", "_city_effect", F.lit(0.0))
        price = F.exp(clamp(F.col("_log_price"), *map(math.log, PRICE_LIMITS)))
        lower, upper = self.interval
        outputs = {
            "predicted_price": price,
            "confidence_lower": price * lower,
            "confidence_upper": price * upper,
        }
        homes_with_location = homes.withColumns(
            {"_place": normalized_city(), "_area": numeric_area_code()}
        )
        homes_with_location = broadcast_or_salt(
            homes_with_location, areas, ["_place", "_area"], id_column, "left"
        )
        return (
            broadcast_or_salt(
                homes_with_location, cities, ["_place"], id_column, "left"
            )
            .withColumn(
                "_log_price",
                self.intercept + _weighted_sum(self.weights) + location_effect,
            )
            .withColumns(outputs)
            .select(*homes.columns, *outputs)
        )

    def widened_for(self, holdout_df: DataFrame) -> "PriceModel":
        """Return a copy with its interval widened to cover labelled holdout data, which may have missing features."""
        errors = self.predict(holdout_df).select(
            F.log(F.col("price") / F.col("predicted_price")).alias("error")
        )
        lower, upper = _compute_interval_factors(errors)
        return replace(
            self, interval=[min(lower, self.interval[0]), max(upper, self.interval[1])]
        )

    def top_features(self, count: int = 10) -> dict[str, float]:
        """Return the top `count` features in descending order of importance."""
        return dict(
            sorted(self.importance.items(), key=lambda item: (-item[1], item[0]))[
                :count
            ]
        )


def fit_price_model(
    homes: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    feature_terms: Mapping[str, list[str]] = FEATURE_TERMS,
) -> PriceModel | None:
    """Train on homes with an `id` and a positive price and size. Return None if empty. City is always a feature."""
    selected = {
        feature: terms
        for feature, terms in feature_terms.items()
        if feature in features
    }
    columns = {
        term: f"{feature}_{index}"
        for feature, terms in selected.items()
        for index, term in enumerate(terms)
    }
    area = (
        F.coalesce(numeric_area_code(), F.lit(_NO_AREA))
        if POSTAL_AREA in features
        else F.lit(_NO_AREA)
    )
    train_df = (
        homes.withColumns(
            {
                "home": F.hash("id"),
                "place": normalized_city(),
                "area": area,
                "label": F.ln("price"),
            }
        )
        .selectExpr(
            "home",
            "place",
            "area",
            "label",
            *(f"{term} AS {name}" for term, name in columns.items()),
        )
        .persist()
    )
    try:
        count = train_df.count()
        if not count:
            return None
        intercept, coefficients = _fit_regression(train_df, list(columns.values()))
        weights = dict(zip(columns, coefficients))
        effects = {
            name: _weighted_sum({columns[t]: weights[t] for t in terms})
            for name, terms in selected.items()
        }
        residual = F.col("label") - intercept - F.expr(" + ".join(selected))
        residuals_df = train_df.withColumns(effects).withColumn("unexplained", residual)

        locations = materialize(_aggregate_by_location(residuals_df, list(selected)))
        importance = _feature_importance(
            locations, [*selected, CITY, *({POSTAL_AREA} & set(features))]
        )
        interval = _prediction_interval(residuals_df, locations)
        parameters = HYPERPARAMETERS | {"input_features": list(importance)}
        return PriceModel(
            intercept,
            weights,
            _location_effects(locations),
            interval,
            importance,
            parameters,
            count,
        )
    finally:
        train_df.unpersist()


def _weighted_sum(weights: Mapping[str, float]) -> Column:
    return F.expr(
        " + ".join(f"{weight!r}D * ({term})" for term, weight in weights.items())
    )


def _fit_regression(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[float, list[float]]:
    size_metadata = {"ml_attr": {"num_attrs": len(columns)}}
    vectors = train_df.select(
        "label",
        array_to_vector(F.array(*columns)).alias("features", metadata=size_metadata),
    )
    # The normal equations take one pass, where an iterative solver would take dozens.
    model = LinearRegression(
        solver="normal", regParam=HYPERPARAMETERS["ridge_penalty"]
    ).fit(vectors)
    return model.intercept, model.coefficients.toArray().tolist()


def _aggregate_by_location(
    residuals_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute home counts, residual sums and feature moments per city and area, with city-level counts and sums."""
    moments = (
        f"sum({name}) AS {name}_sum, sum({name} * {name}) AS {name}_squares"
        for name in features
    )
    # Window partitions are bounded: a city has at most 10,001 areas.
    window = Window.partitionBy("place")
    return (
        residuals_df.groupBy("place", "area")
        .agg(
            F.count("*").alias("area_homes"),
            F.sum("unexplained").alias("area_sum"),
            F.expr(f"struct({', '.join(moments)})").alias("moments"),
        )
        .withColumns(
            {
                "city_homes": F.sum("area_homes").over(window),
                "city_sum": F.sum("area_sum").over(window),
            }
        )
    )


def _shrunk_effects(without: Column | None = None) -> tuple[Column, Column]:
    """Return the shrunk city and area effects. Pass a home's residual as `without` for leave-one-out estimates."""
    own_count, own_sum = (0, 0.0) if without is None else (1, without)
    city = (F.col("city_sum") - own_sum) / (
        F.col("city_homes") - own_count + HYPERPARAMETERS["city_shrinkage"]
    )
    area_count = F.col("area_homes") - own_count
    area = (F.col("area_sum") - own_sum - area_count * city) / (
        area_count + HYPERPARAMETERS["area_shrinkage"]
    )
    return city, F.when(F.col("area") == _NO_AREA, 0.0).otherwise(area)


def _location_effects(locations: DataFrame) -> DataFrame:
    city, area = _shrunk_effects()
    areas = locations.filter(F.col("area") != _NO_AREA).select(
        "place", "area", (city + area).alias("effect")
    )
    cities = locations.groupBy("place").agg(
        F.lit(_WHOLE_CITY).alias("area"), F.max(city).alias("effect")
    )
    return areas.unionByName(cities)


def _feature_importance(
    locations: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return the standard deviation of each feature's log-price contribution across homes, normalized to sum to 1."""
    area_count = F.col("area_homes")
    effects = dict(zip((CITY, POSTAL_AREA), _shrunk_effects()))

    def aggregate_moments(feature: str) -> Column:
        if feature in effects:
            return F.array(
                F.sum(area_count * effects[feature]),
                F.sum(area_count * effects[feature] ** 2),
            )
        return F.expr(
            f"array(sum(moments.{feature}_sum), sum(moments.{feature}_squares))"
        )

    count, *moments = locations.agg(
        F.sum(area_count), *map(aggregate_moments, features)
    ).first()
    stds = [
        math.sqrt(max(sum_squares / count - (total / count) ** 2, 0))
        for total, sum_squares in moments
    ]
    total_std = sum(stds)
    return {
        feature: std / total_std if total_std else 1 / len(features)
        for feature, std in zip(features, stds)
    }


def _prediction_interval(residuals_df: DataFrame, locations: DataFrame) -> list[float]:
    """Estimate the interval from training errors, using leave-one-out location effects to mimic unseen homes."""
    city, area = _shrunk_effects(without=F.col("unexplained"))
    joined_df = broadcast_or_salt(
        residuals_df, locations.drop("moments"), ["place", "area"], "home"
    )
    return _compute_interval_factors(
        joined_df.select((F.col("unexplained") - city - area).alias("error"))
    )


def _compute_interval_factors(errors: DataFrame) -> list[float]:
    tail = (1 - HYPERPARAMETERS["interval_coverage"]) / 2
    low, high = errors.approxQuantile(
        "error", [tail, 1 - tail], relativeError=0.001
    ) or (0, 0)
    return [
        max(math.exp(min(low, 0)), 1 / MAX_INTERVAL_FACTOR),
        min(math.exp(max(high, 0)), MAX_INTERVAL_FACTOR),
    ]
