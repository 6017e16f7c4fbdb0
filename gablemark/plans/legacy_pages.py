"""Parse search pages in the oldest layout, whose markup labels every listing field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.advert_text import (
    extract_first_match,
    parse_bare_price,
    parse_price,
    strip,
    parse_int,
)
from gablemark.operators.markup import Field, Selector, select_items
from gablemark.sources.search_results import filter_fetched_pages
from gablemark.sources.tables import read_table

# Selectors for a listing and its fields in the legacy layout.
ITEM_SELECTOR = Selector("div", css_class="search-result")
PRICE_SELECTOR = Selector("span", css_class="search-result__price")
FIELDS = {
    "source_id": Field(None, "data-object-id"),
    "url": Field(Selector("a"), "href"),
    "address": Field(Selector("h2")),
    "city": Field(Selector("div", css_class="search-result__location")),
    "price": Field(PRICE_SELECTOR),
    "size": Field(Selector("span", attribute="title", contains="m²")),
    "rooms": Field(Selector("li", attribute="title", contains="kamer")),
}


def legacy_page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract legacy-layout listings that have a URL, address, city and price. Values are not validated."""
    pages = filter_fetched_pages(read_table(spark, data_dir, "search_pages"), "page_id")
    return (
        select_items(pages, [ITEM_SELECTOR], FIELDS)
        .dropna(subset=["url", "address", "city", "price"])
        .select(
            "page_id",
            "item_no",
            "source_id",
            "url",
            strip(F.col("address")).alias("address"),
            strip(F.col("city")).alias("city"),
            parse_price(F.col("price")).alias("price"),
            parse_int(strip(F.replace("size", F.lit("m²")))).alias("size_m2"),
            parse_int(extract_first_match(F.col("rooms"), r"(?U)(\S+)")).alias("rooms"),
        )
    )


def price_parser_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct price string with the old and current parsers, and flag mismatches."""
    pages = filter_fetched_pages(read_table(spark, data_dir, "search_pages"))
    price_text = F.col("price_text")
    return (
        select_items(pages, [PRICE_SELECTOR], {"price_text": Field(None)})
        .groupBy(strip(price_text).alias("price_text"))
        .agg(F.count("*").alias("occurrences"))
        .withColumns(
            {
                "old_price": parse_bare_price(price_text),
                "new_price": parse_price(price_text),
            }
        )
        .withColumn("differs", ~F.col("old_price").eqNullSafe(F.col("new_price")))
    )
