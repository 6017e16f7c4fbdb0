"""Market trend model: price per square metre = city price level x national trend and seasonality."""

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemark.functions.dates import timestamp_literal
from gablemark.functions.listing import is_plausible, per_m2
from gablemark.ml.home_traits import normalized_city
from gablemark.operators.least_squares import compute_gram_matrix
from gablemark.storage.scratch import materialize

# Training uses the full history, with listing weights decaying exponentially by age at this half-life.
HALF_LIFE_MONTHS = 24

# Month offsets saturate smoothly at this limit, so that an outlier date (e.g. year 1) cannot skew the trend.
HORIZON_MONTHS = 240

# Prior scales of the coefficients and the per-listing noise, in log price. A ridge penalty shrinks the coefficients
# towards zero when the data is too sparse or too noisy to estimate them.
COEFFICIENT_PRIOR_SCALES = {"trend": 0.01, "season_sin": 0.03, "season_cos": 0.03}
NOISE_PRIOR_SCALE = 0.25

# Weight of `NOISE_PRIOR_SCALE` relative to the observed noise. Only matters with no residual degrees of freedom.
_PRIOR_DEGREES_OF_FREEDOM = 1e-9


@dataclass(frozen=True)
class MarketTrend:
    """A fitted market trend model. Months are offsets from the month of the training cutoff, which is 0."""

    coefficients: dict[str, float]
    # One row per city (`place`), with the price `level` that multiplies the national index.
    levels: DataFrame

    @property
    def yearly_growth(self) -> float:
        return math.expm1(12 * self.coefficients["trend"])

    def index(self, month: Column) -> Column:
        return _price_index(self.coefficients, month)


def month_offset(column: str, origin: datetime) -> Column:
    """Return the number of calendar months from `origin` to the date in `column`."""
    return (F.year(column) - origin.year) * 12 + F.month(column) - origin.month


def fit_market_trend(listings: DataFrame, before: datetime) -> MarketTrend:
    """Fit the model on plausible listings with a `listed_date` earlier than `before`. The input is scanned once."""
    month = F.col("month")
    monthly_stats = materialize(
        listings.filter(
            is_plausible() & (F.col("listed_date") < timestamp_literal(before))
        )
        .groupBy(
            normalized_city().alias("place"),
            month_offset("listed_date", before).alias("month"),
        )
        .agg(
            F.count("*").alias("homes"),
            F.sum(per_m2("price")).alias("rate_sum"),
            F.avg(F.log(per_m2("price"))).alias("log_rate"),
        )
    )
    monthly_stats = monthly_stats.withColumn(
        "recency", 2 ** (_damped_trend(month) / HALF_LIFE_MONTHS)
    )
    coefficients = _fit_price_index(monthly_stats)
    recency = F.col("recency")
    level = F.sum(recency * F.col("rate_sum")) / F.sum(
        recency * F.col("homes") * _price_index(coefficients, month)
    )
    return MarketTrend(
        coefficients, monthly_stats.groupBy("place").agg(level.alias("level"))
    )


def _damped_trend(month: Column) -> Column:
    return month / (1 + (month / HORIZON_MONTHS) ** 8) ** (1 / 8)


def _regression_terms(month: Column) -> dict[str, Column]:
    angle = month * (2 * math.pi / 12)
    return {
        "trend": _damped_trend(month),
        "season_sin": F.sin(angle),
        "season_cos": F.cos(angle),
    }


def _price_index(coefficients: dict[str, float], month: Column) -> Column:
    terms = _regression_terms(month)
    return F.exp(
        sum((terms[name] * value for name, value in coefficients.items()), F.lit(0.0))
    )


def _fit_price_index(monthly_stats: DataFrame) -> dict[str, float]:
    """Fit with city fixed effects, so that more listings in expensive cities are not mistaken for price growth."""
    city_window = Window.partitionBy("place")
    weight = F.col("recency") * F.col("homes")
    terms = _regression_terms(F.col("month"))

    def demean(value: Column) -> Column:
        return value - F.sum(value * weight).over(city_window) / F.sum(weight).over(
            city_window
        )

    num_rows, gram = compute_gram_matrix(
        monthly_stats, [*map(demean, terms.values()), demean(F.col("log_rate"))], weight
    )
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    residual_ss = max(gram[-1, -1] - xty @ np.linalg.lstsq(xtx, xty, rcond=1e-12)[0], 0)
    residual_dof = max(
        num_rows - monthly_stats.select("place").distinct().count() - len(terms), 0
    )
    noise_var = (residual_ss + _PRIOR_DEGREES_OF_FREEDOM * NOISE_PRIOR_SCALE**2) / (
        residual_dof + _PRIOR_DEGREES_OF_FREEDOM
    )
    penalty = np.diag(
        [noise_var / COEFFICIENT_PRIOR_SCALES[name] ** 2 for name in terms]
    )
    return dict(zip(terms, np.linalg.solve(xtx + penalty, xty).tolist()))
