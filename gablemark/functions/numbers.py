"""Numeric expressions whose results are independent of partitioning, with exact rounding for monetary values."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above every number, so ``> 0`` does not exclude it."""
    return F.abs(value) < float("inf")


def null_if_zero(value: Column) -> Column:
    return F.nullif(value, F.lit(0))


def mean(value: Column | str) -> Column:
    """Return an aggregate for the mean as a double, or null if there are no values. Decimals are summed exactly."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def percent_change(new: Column, old: Column) -> Column:
    return (F.try_divide(new, old) - 1) * 100


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, precision: int = 18
) -> Column:
    """Divide integers or decimals exactly, rounding half away from zero.

    Dividing first would cause double rounding for quotients just below a midpoint. The denominator must be
    non-negative; a zero denominator yields null.
    """
    scaled_quotient = F.call_function(
        "div",
        F.abs(numerator) * (2 * 10**decimals) + denominator,
        null_if_zero(denominator) * 2,
    )
    signed_quotient = F.when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient)
    return (signed_quotient * F.lit(Decimal(1).scaleb(-decimals))).cast(
        f"decimal({precision},{decimals})"
    )


def rounded_ratio_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide like `rounded_ratio`, but round to an integer using half-even (banker's) rounding."""
    half_up = rounded_ratio(numerator, denominator, 0).cast("bigint")
    is_tie = (
        F.abs(half_up * denominator.cast("decimal(19,0)") - numerator) * 2
        == denominator
    )
    return F.when(is_tie, half_up - half_up % 2).otherwise(half_up)


def mean_rounded_to_cents(price: Column | str) -> Column:
    """Return an aggregate for the exact mean of a monetary amount, rounded to cents."""
    return rounded_ratio(F.sum(price), F.count(price), decimals=2, precision=12)


def round_to_cents(value: Column) -> Column:
    """Round a computed double to cents, removing floating-point error first so that exact halves still round up."""
    return F.round(F.round(value, 8), 2)


def rounded_percent_change(new: Column, old: Column, decimals: int = 2) -> Column:
    return rounded_ratio((new - old) * 100, old, decimals)


def rounded_percentage(part: Column, total: Column) -> Column:
    return rounded_ratio(part * 100, total, decimals=1, precision=4)


def bucketize(value: Column, upper_bounds: Mapping[str, float | None]) -> Column:
    """Return the first label whose upper bound exceeds `value`. The last bucket is unbounded and includes nulls."""
    *bounded, (last_label, _) = upper_bounds.items()
    return F.coalesce(
        *(F.when(value < bound, label) for label, bound in bounded), F.lit(last_label)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
