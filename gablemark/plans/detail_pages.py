"""Enrich listings from advert detail pages: coordinates, description, energy label, features and photos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.advert_text import (
    extract_first_match,
    null_if_empty,
    single_spaced,
)
from gablemark.functions.json_values import json_number, with_parsed_json
from gablemark.operators.filters import filter_without_pushdown
from gablemark.operators.markup import Field, Selector, select_fields
from gablemark.sources.schemas import ADVERT_KEY, LISTINGS
from gablemark.sources.search_results import filter_fetched_pages
from gablemark.sources.tables import read_table
from gablemark.storage.listing_table import ListingTable
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

COORDINATES = ("latitude", "longitude")

# HTML selectors for the detail page fields.
MAP_FIELDS = {
    "map": Field(Selector("div", attribute="data-map-config"), "data-map-config")
}
ATTRIBUTE_FIELDS = {
    "description": Field(Selector(css_class="object-description")),
    "energy_label": Field(Selector(css_class="energy-label")),
    "build_year": Field(Selector(css_class="build-year")),
    "features": Field(Selector("li", css_class="feature"), every=True),
    "photo_urls": Field(Selector("img", css_class="photo"), "src", every=True),
}


def extract_page_coordinates(pages: DataFrame) -> DataFrame:
    """Extract coordinates from the JSON config of each fetched page's first map. Ranges are not validated."""
    map_configs = select_fields(
        filter_fetched_pages(pages, "page_id", *ADVERT_KEY), MAP_FIELDS
    )
    return with_parsed_json(
        map_configs, "map", F.col("map"), "struct<lat: variant, lng: variant>"
    ).select(
        "page_id",
        *ADVERT_KEY,
        F.col("map").isNotNull().alias("has_map"),
        json_number(F.col("map.lat")).alias("latitude"),
        json_number(F.col("map.lng")).alias("longitude"),
    )


def detail_page_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the coordinates from the map on each detail page."""
    return extract_page_coordinates(read_table(spark, data_dir, "detail_pages"))


def detail_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description, energy label, build year, features and photos from each detail page."""

    def drop_empty_strings(texts: Column) -> Column:
        return F.filter(texts, lambda text: text != "")

    pages = filter_fetched_pages(read_table(spark, data_dir, "detail_pages"), "page_id")
    return select_fields(pages, ATTRIBUTE_FIELDS).select(
        "page_id",
        null_if_empty(single_spaced(F.col("description"))).alias("description"),
        F.upper(null_if_empty(single_spaced(F.col("energy_label")))).alias(
            "energy_label"
        ),
        extract_first_match(F.col("build_year"), "([0-9]{4})")
        .cast("int")
        .alias("build_year"),
        drop_empty_strings(F.transform("features", single_spaced)).alias("features"),
        drop_empty_strings(F.col("photo_urls")).alias("photo_urls"),
    )


def listing_coordinate_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill both coordinates of listings missing either one, from their latest detail page with valid coordinates.

    Returns every listing that was missing a coordinate, with the ID of the source page, if any.
    """
    table = ListingTable(Warehouse(spark, output_dir), data_dir)
    point = F.struct(
        *(F.col(name).try_cast(LISTINGS[name]).alias(name) for name in COORDINATES)
    )
    is_valid_point = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    latest_points = (
        filter_without_pushdown(
            extract_page_coordinates(read_table(spark, data_dir, "detail_pages")),
            is_valid_point,
        )
        .groupBy(*ADVERT_KEY)
        .agg(
            F.max("page_id").alias("page_id"), F.max_by(point, "page_id").alias("point")
        )
    )
    incomplete = table.read().filter(
        F.col("latitude").isNull() | F.col("longitude").isNull()
    )
    joined = incomplete.join(latest_points, ADVERT_KEY, "left")
    joined = materialize(joined.select("id", "page_id", *COORDINATES, "point"))

    new_values = {name: F.coalesce(f"point.{name}", name) for name in COORDINATES}
    updates = joined.filter(F.col("page_id").isNotNull()).select("id", "point")
    table.update(
        updates.select("id"),
        lambda listings: listings.join(updates, "id", "left").withColumns(new_values),
    )
    return joined.withColumns(new_values).drop("point")
