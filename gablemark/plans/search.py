"""Search listings, newest first, with a single parameterized query or all saved searches in one batch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.functions.advert_text import null_if_empty
from gablemark.functions.dates import format_iso_timestamp, ntz_to_instant
from gablemark.functions.listing import has_price_and_size, report_city
from gablemark.functions.numbers import null_if_zero
from gablemark.operators.joins import (
    broadcast_or_salt,
    contains_fragment,
    match_fragments,
)
from gablemark.operators.ordered_groups import OrderedGroups, row_number
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize

DEFAULT_PAGE_SIZE = 100

# Up to this row limit, Spark keeps only the top-k rows per search in each task before the shuffle.
MAX_TOP_K_ROWS = 1_000


def newest_first() -> list[Column]:
    return [F.desc("scraped_at"), F.asc("id")]


def paginate_listings(listings: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Return one page of listings, with `row_no` as the global row number. Uses top-k except for deep pagination."""
    if offset + limit > MAX_TOP_K_ROWS:
        ranked = _with_sliced_row_number(
            listings.withColumn("search_id", F.lit(0))
        ).drop("search_id")
        page = ranked.filter(F.col("row_no").between(offset + 1, offset + limit))
        return page.withColumn("row_no", F.col("row_no").cast("int")).orderBy("row_no")
    page = listings.orderBy(*newest_first()).offset(offset).limit(limit)
    return page.withColumn(
        "row_no", offset + F.row_number().over(Window.orderBy(*newest_first()))
    )


def property_search(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    min_size: int | None = None,
    max_size: int | None = None,
    property_type: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of listings that have a price and size and match the filters, newest first.

    Bounds are inclusive, and `city` is a case-insensitive substring. Filters that are None, 0 or empty are ignored.
    """
    filters = [
        (city, contains_fragment(F.lower("city"), F.lower(F.lit(city)))),
        (min_price, F.col("price") >= min_price),
        (max_price, F.col("price") <= max_price),
        (min_size, F.col("size_m2") >= min_size),
        (max_size, F.col("size_m2") <= max_size),
        (property_type, F.col("property_type") == property_type),
    ]
    matches = read_table(spark, data_dir, "listings").filter(has_price_and_size())
    for value, condition in filters:
        if value:
            matches = matches.filter(condition)
    return paginate_listings(matches, limit, offset).select(
        "id",
        F.col("row_no").cast("bigint"),
        *_display_columns(F.col("price")),
        format_iso_timestamp("listed_date").alias("listed_date"),
        format_iso_timestamp("scraped_at").alias("scraped_at"),
    )


def mid_range_apartment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preset `property_search` for mid-range apartments of at least 50 m2 in cities with 'dam' in their name."""
    return property_search(
        spark,
        data_dir,
        city="DAM",
        min_price=250_000,
        max_price=750_000,
        min_size=50,
        property_type="apartment",
        offset=10,
    )


def latest_listings(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the most recently scraped listings as a preview of incoming data. Zero prices become null."""
    page = paginate_listings(read_table(spark, data_dir, "listings"), limit)
    return page.select("id", "row_no", *_display_columns(null_if_zero(F.col("price"))))


def match_saved_searches(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each saved search to its matching listings, with the `first` and `last` row numbers of its page.

    City substrings are first resolved against the distinct city names. Listings then need only an equi-join on
    city, so they are never compared with searches for other cities.
    """
    listings = listings.filter(has_price_and_size()).withColumn("city", report_city())
    filters = searches.filter(_page_end_row() > _page_offset()).select(
        "search_id",
        F.lower(F.coalesce("city", F.lit(""))).alias("fragment"),
        *(
            null_if_zero(F.nanvl(bound, F.lit(0.0))).alias(bound)
            for bound in ("min_price", "max_price")
        ),
        *(
            null_if_zero(F.col(bound)).alias(bound)
            for bound in ("min_size", "max_size")
        ),
        null_if_empty(F.col("property_type")).alias("wanted_type"),
        (_page_offset() + 1).alias("first"),
        _page_end_row().alias("last"),
    )
    cities = match_fragments(listings.select("city"), filters.select("fragment"))
    searches_by_city = materialize(cities.join(filters, "fragment"))
    price = F.col("price").cast("double")
    size = F.col("size_m2")
    # Unset filters are null, so their comparisons evaluate to null and do not exclude the listing.
    fails_filter = (
        (price < F.col("min_price"))
        | (price > F.col("max_price"))
        | (size < F.col("min_size"))
        | (size > F.col("max_size"))
        | (F.coalesce("property_type", F.lit("")) != F.col("wanted_type"))
    )
    matches = broadcast_or_salt(listings, searches_by_city, ["city"], "id").filter(
        ~F.coalesce(fails_filter, F.lit(False))
    )
    return matches.select("search_id", "first", "last", "id", "price", "scraped_at")


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in one batch, each with its own filters and pagination.

    An unfiltered search matches every listing, but its matches are never all shuffled to one task: each task emits
    only its top-k rows per search or, for deep pagination, row numbers are computed in slices.
    """
    searches = read_table(spark, data_dir, "saved_searches")
    matches = match_saved_searches(searches, read_table(spark, data_dir, "listings"))
    max_end_row = searches.agg(F.max(_page_end_row())).first()[0] or 0

    is_within_top_k = F.col("last") <= MAX_TOP_K_ROWS
    rank = F.row_number().over(Window.partitionBy("search_id").orderBy(*newest_first()))
    ranked = (
        matches.filter(is_within_top_k)
        .withColumn("row_no", rank)
        .filter(F.col("row_no") <= min(max_end_row, MAX_TOP_K_ROWS))
    )
    if max_end_row > MAX_TOP_K_ROWS:
        ranked = ranked.unionByName(
            _with_sliced_row_number(matches.filter(~is_within_top_k))
        )
    page_rows = ranked.filter(F.col("row_no").between(F.col("first"), F.col("last")))
    return page_rows.select(
        "search_id", "id", F.col("row_no").cast("bigint"), "price", "scraped_at"
    )


def _with_sliced_row_number(matches: DataFrame) -> DataFrame:
    """Add `row_no` per `search_id`, newest first, without shuffling all of a search's rows to one task."""
    with_sort_key = matches.withColumn(
        "age", -F.unix_micros(ntz_to_instant(F.col("scraped_at")))
    )
    return (
        OrderedGroups(with_sort_key, ["search_id"], ["age", "id"])
        .scan(with_sort_key, row_no=row_number())
        .drop("age")
    )


def _page_offset() -> Column:
    return F.greatest("page_offset", F.lit(0)).cast("bigint")


def _page_end_row() -> Column:
    return _page_offset() + F.coalesce("page_limit", F.lit(DEFAULT_PAGE_SIZE))


def _display_columns(price: Column) -> list[Column | str]:
    price = price.cast("double").alias("price")
    return [
        "address",
        "postal_code",
        "city",
        price,
        "size_m2",
        "rooms",
        "property_type",
    ]
