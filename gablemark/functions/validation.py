"""Row validation rules. Each `*_reason` function returns a rejection reason string, or null for a valid row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemark.functions.advert_text import null_if_empty
from gablemark.functions.listing import has_plausible_price
from gablemark.sources.schemas import MONEY_TYPE

REQUIRED_TEXT_COLUMNS = ("source_id", "address", "city")
REQUIRED_COLUMNS = (*REQUIRED_TEXT_COLUMNS, "scraped_at")


def stored_price() -> Column:
    """Return the price rounded half up to cents, or null if it is NaN or overflows the listings table's type."""
    return F.col("price").try_cast(MONEY_TYPE)


def price_does_not_fit() -> Column:
    return F.col("price").isNotNull() & stored_price().isNull()


def missing_column_reason(required_cols: Sequence[str]) -> Column:
    """Return ``missing_<column>`` for the first required column that is null."""
    return _first_reason(
        {f"missing_{column}": F.col(column).isNull() for column in required_cols}
    )


def unstorable_record_reason(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return the reason a record cannot be stored in the listings table."""
    return F.coalesce(
        missing_column_reason(required_cols),
        F.when(price_does_not_fit(), "price_does_not_fit"),
    )


def implausible_record_reason() -> Column:
    """Return the reason a record is not a valid sale listing. Null, zero and NaN mean 'price on request' and pass."""
    missing_checks = {
        f"missing_{column}": null_if_empty(F.col(column)).isNull()
        for column in REQUIRED_TEXT_COLUMNS
    }
    is_priced = (F.col("price") != 0) & ~F.isnan("price")
    return _first_reason(
        {**missing_checks, "price_out_of_range": is_priced & ~has_plausible_price()}
    )


def invalid_price_message_reason() -> Column:
    """Return the reason a message on the price topic is invalid."""
    missing_reason = missing_column_reason(["property_id", "event_time", "new_price"])
    return F.coalesce(
        missing_reason, F.when(F.col("new_price") <= 0, "price_not_positive")
    )


def _first_reason(checks: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )
