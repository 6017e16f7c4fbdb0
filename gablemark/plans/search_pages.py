"""Parse landed search result pages and load them into the listings table."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import LOAD_TIME, run_id
from gablemark.functions.dates import timestamp_literal
from gablemark.functions.validation import implausible_record_reason
from gablemark.operators.filters import prefilter_by_batch_keys, filter_without_pushdown
from gablemark.operators.joins import join_lookup
from gablemark.operators.markup import MARKUP, Field
from gablemark.operators.upsert import count_load_outcomes
from gablemark.plans.listings import LOADED_COLUMNS
from gablemark.sources import search_results
from gablemark.sources.schemas import ADVERT_KEY
from gablemark.sources.search_results import (
    extract_page_records,
    extract_result_items,
    was_fetched,
)
from gablemark.sources.tables import read_table
from gablemark.storage.listing_table import ListingTable
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

MAX_PAGES = 5
MARKUP_SAMPLE_LENGTH = 1000
LOAD_COUNTS_TABLE = "monitoring/page_load_counts"


def search_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split search pages into one row per advert, with its ID, URL, address and an HTML sample for debugging."""
    fields = search_results.IDENTITY_FIELDS | {"markup": Field(None, MARKUP)}
    items = search_results.with_identity(
        extract_result_items(read_table(spark, data_dir, "search_pages"), fields)
    )
    raw_html = F.substring("markup", 1, MARKUP_SAMPLE_LENGTH).alias("raw_html")
    return items.select(
        "page_id", "item_no", "selector_no", "source_id", "url", "address", raw_html
    )


def search_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advert's asking price and report which of the four candidate locations matched."""
    items = extract_result_items(
        read_table(spark, data_dir, "search_pages"), search_results.PRICE_FIELDS
    )
    return search_results.with_price(items).select(
        "page_id", "item_no", "price", "candidate_no"
    )


def search_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract living area, room count and property type from the full text of each advert."""
    items = extract_result_items(
        read_table(spark, data_dir, "search_pages"), search_results.TEXT_FIELDS
    )
    return search_results.with_attributes(items).select(
        "page_id", "item_no", "size_m2", "rooms", "property_type"
    )


def extract_valid_records(pages: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        extract_page_records(pages), implausible_record_reason().isNull()
    )


def search_page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search pages into complete, valid listing records, skipping invalid adverts without dropping the page."""
    return extract_valid_records(read_table(spark, data_dir, "search_pages"))


def summarize_fetches(pages: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Return the inputs to each fetch's verdict: crawl ID, page number, success flag and valid advert count."""
    counts = valid_records.groupBy("page_id").agg(F.count("*").alias("listing_count"))
    fetches = pages.select(
        "page_id", "crawl_id", "page_no", was_fetched().alias("was_fetched")
    )
    return fetches.join(counts, "page_id", "left").fillna({"listing_count": 0})


def page_verdicts(fetches: DataFrame, max_pages: int) -> DataFrame:
    """Add a `verdict` to the output of `summarize_fetches`, ending each crawl at its first page with no valid advert.

    Only the latest fetch of a page is used. A failed or missing page is skipped and does not end the crawl.
    """
    fetches = materialize(fetches)
    latest_fetches = fetches.groupBy("crawl_id", "page_no").agg(
        F.max("page_id").alias("last_fetch")
    )
    initial_verdict = (
        F.when(F.col("page_id") < F.col("last_fetch"), "superseded")
        .when(~_is_within_page_limit(max_pages), "beyond_limit")
        .when(~F.col("was_fetched"), "error")
        .when(F.col("listing_count") == 0, "empty")
        .otherwise("used")
    )
    classified = (
        join_lookup(fetches, latest_fetches, ["crawl_id", "page_no"])
        .withColumn("verdict", initial_verdict)
        .drop("last_fetch")
    )
    verdict = F.col("verdict")
    stop_pages = (
        classified.filter(verdict == "empty")
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("stop"))
    )
    is_after_stop = verdict.isin("error", "empty", "used") & (
        F.col("page_no") > F.col("stop")
    )
    with_stop_page = join_lookup(classified, stop_pages, ["crawl_id"])
    return with_stop_page.withColumn(
        "verdict", F.when(is_after_stop, "after_stop").otherwise(verdict)
    ).drop("stop")


def search_pagination(
    spark: SparkSession, data_dir: str, *, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Label each fetch in every crawl as used, or with the reason it was excluded."""
    pages = read_table(spark, data_dir, "search_pages")
    return page_verdicts(
        summarize_fetches(pages, extract_valid_records(pages)), max_pages
    ).drop("was_fetched")


class SearchPageLoader:
    """Loads search pages into the listings table, tracking processed pages so each is parsed and applied once."""

    def __init__(self, listings: ListingTable):
        self._listings = listings
        self._verdicts = listings.load_log("state/page_verdicts")
        self._sightings = listings.load_log("state/page_sightings")
        self._counts = listings.load_log(LOAD_COUNTS_TABLE)

    def load(self, pages: DataFrame, now: datetime, max_pages: int = MAX_PAGES) -> None:
        """Upsert valid adverts from new pages with a `used` verdict, and log inserted, updated and invalid counts.

        A crawl may continue in a later batch. Its new fetches are then classified together with those already logged.
        """
        pages, prior_fetches = self._unsettled(
            pages.filter(_is_within_page_limit(max_pages))
        )
        if pages is None:
            return
        records = materialize(
            extract_page_records(pages).withColumn(
                "is_valid", implausible_record_reason().isNull()
            )
        )
        fetches = summarize_fetches(pages, records.filter("is_valid")).withColumn(
            "is_new", F.lit(True)
        )
        if prior_fetches is not None:
            fetches = fetches.unionByName(prior_fetches, allowMissingColumns=True)

        load_id = f"pages-{run_id(now)}-{uuid4().hex}"
        verdicts = self._verdicts.append(
            page_verdicts(fetches, max_pages).filter("is_new").drop("is_new"), load_id
        )
        used_records = records.join(
            verdicts.read_run(load_id).filter(F.col("verdict") == "used"),
            "page_id",
            "left_semi",
        )
        valid_records = used_records.filter("is_valid")
        sort_key = F.struct("page_id", "item_no")
        stored_keys = self._listings.read().select(*ADVERT_KEY)
        matched_keys = materialize(
            stored_keys.join(valid_records, ADVERT_KEY, "left_semi").distinct()
        )
        sightings = valid_records.groupBy("page_id", *ADVERT_KEY).agg(
            F.count("*").alias("sightings")
        )
        self._sightings.append(
            join_lookup(
                sightings, matched_keys.withColumn("was_known", F.lit(True)), ADVERT_KEY
            ),
            load_id,
        )
        counts = count_load_outcomes(
            matched_keys, used_records, sort_key, is_error=~F.col("is_valid")
        )
        self._counts.append(
            counts.withColumn("loaded_at", timestamp_literal(now)), load_id
        )
        self._listings.upsert(
            valid_records.withColumn("record_id", F.lit(None).cast("bigint")),
            sort_key,
            now,
            load_id,
        )

    def touched_by(self, pages: DataFrame) -> DataFrame:
        """Return the advert keys upserted from these loaded pages, with their `outcome` and `sightings` count."""
        outcome = F.when(F.bool_or(F.col("was_known").isNull()), "inserted").otherwise(
            "updated"
        )
        page_sightings = self._sightings.read().join(
            pages.select("page_id"), "page_id", "left_semi"
        )
        return page_sightings.groupBy(*ADVERT_KEY).agg(
            outcome.alias("outcome"), F.sum("sightings").alias("sightings")
        )

    def _unsettled(self, pages: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the pages to parse (None if none are new) and summaries of their crawls' prior fetches, if any.

        An `after_stop` page is re-evaluated when its crawl has new fetches, since they may change the stop page.
        """
        if not self._verdicts.last_run():
            return pages, None
        logged_verdicts = self._verdicts.read()
        new_pages = materialize(
            pages.select("page_id", "crawl_id").join(
                logged_verdicts, "page_id", "left_anti"
            )
        )
        if new_pages.isEmpty():
            return None, None
        prior_verdicts = materialize(
            logged_verdicts.join(new_pages, "crawl_id", "left_semi")
        )
        final_verdicts = prior_verdicts.filter(F.col("verdict") != "after_stop")
        crawl_page_ids = pages.join(new_pages, "crawl_id", "left_semi").select(
            "page_id"
        )
        pending_ids = materialize(
            crawl_page_ids.join(final_verdicts, "page_id", "left_anti")
        )
        prior_fetches = (
            prior_verdicts.drop("verdict")
            .distinct()
            .join(pending_ids, "page_id", "left_anti")
        )
        return (
            prefilter_by_batch_keys(pages, pending_ids, "page_id").join(
                pending_ids, "page_id", "left_semi"
            ),
            prior_fetches,
        )


def search_pages_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = LOAD_TIME,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Run the scrape job end to end: apply pagination rules, then extract, validate and upsert adverts.

    Returns the affected listings as stored after the load. The load is idempotent: a page already loaded into
    `output_dir` has no effect, regardless of its load time.
    """
    listings = ListingTable(Warehouse(spark, output_dir), data_dir)
    pages = read_table(spark, data_dir, "search_pages")
    loader = SearchPageLoader(listings)
    loader.load(pages, now, max_pages)
    return (
        listings.read()
        .select(*ADVERT_KEY, *LOADED_COLUMNS)
        .join(loader.touched_by(pages), ADVERT_KEY)
    )


def _is_within_page_limit(max_pages: int) -> Column:
    return F.col("page_no").between(1, max_pages)
