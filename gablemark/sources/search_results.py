"""Extract adverts from raw search result pages in any of the three portal layouts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions import advert_text
from gablemark.functions.advert_text import null_if_empty
from gablemark.functions.numbers import null_if_zero
from gablemark.operators.markup import STRIPPED_TEXT, Field, Selector, select_items
from gablemark.sources.tables import ensure_min_partitions

# Selectors for advert and price elements, in priority order.
ITEM_SELECTORS = (
    Selector("div", attribute="data-test-id", equals="search-result-item"),
    Selector("div", css_class="search-result"),
    Selector(attribute="data-object-id"),
)
PRICE_SELECTORS = (
    Selector("span", css_class="search-result-price"),
    Selector(attribute="data-test-id", equals="price-label"),
    Selector(css_class="object-price"),
    Selector("span", attribute="title", contains="Vraagprijs"),
)

IDENTITY_FIELDS = {
    "object_id": Field(None, "data-object-id"),
    "link": Field(Selector("a"), "href"),
    "heading": Field(Selector("h2"), STRIPPED_TEXT),
    "street": Field(
        Selector(attribute="data-test-id", equals="street-name-house-number"),
        STRIPPED_TEXT,
    ),
}
PRICE_FIELDS = {
    f"price_{position}": Field(selector)
    for position, selector in enumerate(PRICE_SELECTORS, 1)
}
TEXT_FIELDS = {"text": Field(None)}


def was_fetched() -> Column:
    """Return whether a search or detail page has HTTP status 200 and non-null HTML."""
    return F.col("status").eqNullSafe(200) & F.col("html").isNotNull()


def filter_fetched_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and `html` from successfully fetched pages, repartitioning for parsing if needed."""
    return ensure_min_partitions(pages.filter(was_fetched()).select(*columns, "html"))


def extract_result_items(
    pages: DataFrame, fields: Mapping[str, Field], *page_columns: str
) -> DataFrame:
    """Extract one row per advert with its raw `fields`. The first matching selector determines the page layout."""
    return select_items(
        filter_fetched_pages(pages, "page_id", *page_columns), ITEM_SELECTORS, fields
    )


def with_identity(items: DataFrame) -> DataFrame:
    """Add `source_id`, `url` and `address`, derived from `IDENTITY_FIELDS`."""
    link = F.col("link")
    return items.withColumns(
        {
            "source_id": F.coalesce(
                null_if_empty(F.col("object_id")), advert_text.parse_advert_id(link)
            ),
            "url": null_if_empty(link),
            "address": F.coalesce("heading", "street", F.lit("Unknown")),
        }
    )


def with_price(items: DataFrame) -> DataFrame:
    """Add `price`, the first non-zero amount in `PRICE_FIELDS`, and `candidate_no`, its 1-based position."""
    parsed_items = items.withColumns(
        {
            name: null_if_zero(advert_text.parse_price(F.col(name)))
            for name in PRICE_FIELDS
        }
    )
    positions = (
        F.when(F.col(name).isNotNull(), position)
        for position, name in enumerate(PRICE_FIELDS, 1)
    )
    return parsed_items.withColumns(
        {"price": F.coalesce(*PRICE_FIELDS), "candidate_no": F.coalesce(*positions)}
    )


def with_attributes(items: DataFrame) -> DataFrame:
    """Add `size_m2`, `rooms` and `property_type`, parsed from `TEXT_FIELDS`."""
    text = F.col("text")
    return items.withColumns(
        {
            "size_m2": advert_text.parse_measure(text, advert_text.SIZE_UNITS),
            "rooms": advert_text.parse_measure(text, advert_text.ROOM_UNITS),
            "property_type": advert_text.parse_property_type(text),
        }
    )


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract every advert as an unvalidated scraped record, keyed by `page_id` and `item_no`."""
    items = extract_result_items(
        pages,
        IDENTITY_FIELDS | PRICE_FIELDS | TEXT_FIELDS,
        "source",
        "city",
        "fetched_at",
    )
    return with_attributes(with_price(with_identity(items))).select(
        "page_id",
        "item_no",
        "source",
        "source_id",
        "url",
        "address",
        advert_text.parse_postal_code(F.col("address")).alias("postal_code"),
        "city",
        "price",
        "size_m2",
        "rooms",
        "property_type",
        F.lit("sale").alias("listing_type"),
        F.col("fetched_at").alias("scraped_at"),
    )
