"""Rule-based pricing in exact decimal arithmetic: a rate per square metre multiplied by a factor per feature."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base rate in euros and adjustment factors.
RATE_PER_M2 = 3500
GARDEN_FACTOR = Decimal("1.1")
PARKING_FACTOR = Decimal("1.05")
MODERN_FACTOR = Decimal("1.15")
MODERN_AFTER_YEAR = 2000
CITY_FACTORS = {
    "amsterdam": Decimal("1.3"),
    "rotterdam": Decimal("1.1"),
    "utrecht": Decimal("1.2"),
}
CONDITION_FACTORS = {
    "excellent": Decimal("1.15"),
    "good": Decimal("1.05"),
    "fair": Decimal("0.95"),
}
MAX_LIGHT_BOOST = 0.1

# Multipliers for the lower and upper bounds of an estimate.
PRICE_BAND_FACTORS = (Decimal("0.9"), Decimal("1.1"))

RULE_INPUTS = ("size_m2", "has_garden", "has_parking", "build_year")


def is_modern() -> Column:
    return F.col("build_year") > MODERN_AFTER_YEAR


def base_price() -> Column:
    return F.col("size_m2").cast("decimal(10,0)") * RATE_PER_M2


def rule_based_price() -> Column:
    """Return the basic price estimate. Null features apply no adjustment."""

    def factor_if(condition: Column, factor: Decimal) -> Column:
        return F.when(condition, factor).otherwise(Decimal(1))

    return (
        base_price()
        * factor_if(F.col("has_garden"), GARDEN_FACTOR)
        * factor_if(F.col("has_parking"), PARKING_FACTOR)
        * factor_if(is_modern(), MODERN_FACTOR)
    )


def lookup_factor(column: str, factors: Mapping[str, Decimal]) -> Column:
    """Look up the factor for a column value case-insensitively, defaulting to 1."""
    matches = (
        F.when(F.lower(column) == key, factor) for key, factor in factors.items()
    )
    return F.coalesce(*matches, F.lit(Decimal(1)))


def price_band(estimate: Column) -> tuple[Column, Column]:
    lower, upper = PRICE_BAND_FACTORS
    return estimate * lower, estimate * upper
