"""Feature definitions for property attributes and location. None of them depend on the price."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROPERTY_TYPES = ("apartment", "house", "studio", "penthouse")
ENERGY_LABELS = ("G", "F", "E", "D", "C", "B", "A", "A+", "A++", "A+++", "A++++")

CITY = "city"
POSTAL_AREA = "postal_area"


def _nullable_terms(expr: str) -> list[str]:
    """Return a zero-imputed value and a missing indicator, so the model can learn a weight for missing values."""
    return [f"coalesce(double({expr}), 0)", f"double(({expr}) IS NULL)"]


def _null_outside_range(column: str, low: int, high: int) -> str:
    return f"if({column} BETWEEN {low} AND {high}, {column}, NULL)"


_BUILD_CENTURY = f"({_null_outside_range('build_year', 1500, 2100)} - 2000) / 100"

# Maps each feature to one or more non-null numeric SQL expressions. Out-of-range values are treated as missing.
# Saved models store the SQL alongside their weights, so changing this mapping does not affect existing models.
FEATURE_TERMS = {
    "size_m2": ["ln(size_m2)"],
    "plot_size_m2": _nullable_terms(
        f"log1p({_null_outside_range('plot_size_m2', 0, 100_000)})"
    ),
    "rooms": _nullable_terms(_null_outside_range("rooms", 1, 20)),
    "bedrooms": _nullable_terms(_null_outside_range("bedrooms", 0, 20)),
    "bathrooms": _nullable_terms(_null_outside_range("bathrooms", 0, 10)),
    "build_year": [
        *_nullable_terms(_BUILD_CENTURY),
        f"greatest({_BUILD_CENTURY} + 0.3, 0)",
    ],
    "property_type": [f"double(property_type <=> '{name}')" for name in PROPERTY_TYPES],
    "energy_label": _nullable_terms(
        f"nullif(find_in_set(upper(energy_label), '{','.join(ENERGY_LABELS)}'), 0)"
    ),
    "has_garden": _nullable_terms("has_garden"),
    "has_balcony": _nullable_terms("has_balcony"),
    "has_parking": _nullable_terms("has_parking"),
    "has_elevator": _nullable_terms("has_elevator"),
}
ALL_FEATURES = (*FEATURE_TERMS, CITY, POSTAL_AREA)

_AGE_IN_CENTURIES = f"{_null_outside_range('property_age', -5, 500)} / 100"

# The equivalent mapping for feature store columns. Price-derived columns are excluded.
STORED_FEATURE_TERMS = {
    "size_m2": FEATURE_TERMS["size_m2"],
    "property_type": FEATURE_TERMS["property_type"],
    "property_age": [
        *_nullable_terms(_AGE_IN_CENTURIES),
        f"greatest(0.55 - {_AGE_IN_CENTURIES}, 0)",
    ],
    "rooms_per_m2": _nullable_terms(_null_outside_range("rooms_per_m2", 0, 1)),
    "is_new_construction": ["double(is_new_construction)"],
    "has_premium_features": ["double(has_premium_features)"],
    "distance_to_center_km": _nullable_terms(
        f"log1p({_null_outside_range('distance_to_center_km', 0, 50)})"
    ),
    "neighborhood_avg_income": _nullable_terms(
        f"ln({_null_outside_range('neighborhood_avg_income', 1_000, 1_000_000)})"
    ),
    "local_inventory_level": [
        f"double(local_inventory_level <=> '{level}')"
        for level in ("low", "normal", "high")
    ],
}


def normalized_city() -> Column:
    """Lowercase the city and remove spaces and hyphens, so that 'Den Haag ' and 'den-haag' map to the same category."""
    return F.replace(F.replace(F.lower("city"), F.lit(" ")), F.lit("-"))
