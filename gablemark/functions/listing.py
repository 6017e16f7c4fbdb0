"""Listing-level business rules shared by batch jobs, streaming jobs and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemark.functions.dates import Period, truncate_to_day
from gablemark.functions.numbers import bucketize, mean, percent_change

# Inclusive ranges for plausible asking prices (euros) and living areas (square metres).
PLAUSIBLE_PRICE_RANGE = (50_000, 5_000_000)
PLAUSIBLE_SIZE_RANGE = (20, 1_000)

# Category names with their exclusive upper bounds.
PRICE_CATEGORIES = {
    "budget": 200_000,
    "mid-range": 400_000,
    "premium": 750_000,
    "luxury": None,
}
SIZE_CATEGORIES = {"small": 75, "medium": 120, "large": 200, "extra-large": None}

# The value that models impute for a missing build year.
DEFAULT_BUILD_YEAR = 1990


def has_price() -> Column:
    return F.col("price") > 0


def has_price_and_size() -> Column:
    return has_price() & (F.col("size_m2") > 0)


def has_plausible_price() -> Column:
    return F.col("price").between(*PLAUSIBLE_PRICE_RANGE)


def has_plausible_size() -> Column:
    return F.col("size_m2").between(*PLAUSIBLE_SIZE_RANGE)


def is_plausible() -> Column:
    """Check that price and size are suitable for model training. Excludes rental prices and typos."""
    return has_plausible_price() & has_plausible_size()


def is_active() -> Column:
    return F.col("sold_date").isNull()


def is_rental() -> Column:
    return F.col("listing_type").eqNullSafe("rent")


def is_for_sale() -> Column:
    return is_active() & ~is_rental()


def outlier_rules() -> dict[str, Column]:
    """Return outlier conditions keyed by rule name. Null values do not trigger any rule."""
    price, size = F.col("price"), F.col("size_m2")
    return {
        "price_low": price < PLAUSIBLE_PRICE_RANGE[0],
        "price_high": price > PLAUSIBLE_PRICE_RANGE[1],
        "size_low": size < PLAUSIBLE_SIZE_RANGE[0],
        "size_high": size > PLAUSIBLE_SIZE_RANGE[1],
    }


def per_m2(column: str) -> Column:
    """Divide a column by the living area. Return null if the area is null or zero."""
    return F.try_divide(F.col(column).cast("double"), "size_m2")


def property_age(year: int, default_build_year: int | None = None) -> Column:
    return year - F.coalesce("build_year", F.lit(default_build_year)).cast("bigint")


def price_category() -> Column:
    return bucketize(F.col("price"), PRICE_CATEGORIES)


def size_category() -> Column:
    return bucketize(F.col("size_m2"), SIZE_CATEGORIES)


def report_city() -> Column:
    """Lowercase the city for case-insensitive grouping in reports."""
    return F.lower("city").alias("city")


def report_property_type() -> Column:
    return F.coalesce("property_type", F.lit("unknown")).alias("property_type")


def area_code() -> Column:
    """Return the postal area: the first four characters of the postal code."""
    return F.substring("postal_code", 1, 4)


def numeric_area_code() -> Column:
    """Return the postal area if it is four digits, otherwise null. Its cardinality is at most 10,000."""
    return F.when(area_code().rlike("^[0-9]{4}"), area_code())


def days_on_market() -> Column:
    """Return the calendar days from listing to sale, or null if unsold or the sale precedes the listing."""
    days = F.datediff(truncate_to_day("sold_date"), truncate_to_day("listed_date"))
    return F.when(days >= 0, days)


def asking_price_change(earlier: Period, later: Period) -> Column:
    """Return an aggregate for the percent change in the mean asking price of new listings between two periods."""
    old, new = (
        mean(F.when(has_price() & p.holds("listed_date"), F.col("price")))
        for p in (earlier, later)
    )
    return percent_change(new, old)


def advert_surrogate_key() -> Column:
    """A stable surrogate for (source, source_id). The length keeps ('ab', 'c') apart from ('a', 'bc')."""
    return F.sha2(F.concat_ws(":", F.length("source"), "source", "source_id"), 256)


def new_listing_id() -> Column:
    """Derive a deterministic UUID-formatted id from the advert key, so task retries assign the same id."""
    return F.regexp_replace(
        advert_surrogate_key(), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
