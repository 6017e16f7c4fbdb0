"""Tests for the search page and detail page jobs. All markup in this file is synthetic."""

import tracemalloc
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from gablemark.operators.markup import (
    MARKUP,
    Field,
    Selector,
    select_fields,
    select_items,
)
from gablemark.plans import detail_pages, legacy_pages, search_pages
from gablemark.plans.listings import listing_upsert
from gablemark.sources import search_results
from gablemark.sources.tables import create_small_dataframe
from tests import plain_pages
from tests.support import (
    assert_matches_dicts,
    assert_same_rows,
    index_by_key,
    python_batches_within,
    read_rows,
    stop_before_writing,
    read_stored_table,
    values,
)

REFERENCE_IMPLEMENTATIONS = [
    (search_pages.search_page_items, "search_pages", plain_pages.adverts),
    (search_pages.search_page_prices, "search_pages", plain_pages.adverts),
    (search_pages.search_page_attributes, "search_pages", plain_pages.adverts),
    (search_pages.search_page_listings, "search_pages", plain_pages.valid_adverts),
    (search_pages.search_pagination, "search_pages", plain_pages.verdicts),
    (legacy_pages.legacy_page_listings, "search_pages", plain_pages.legacy_adverts),
    (detail_pages.detail_page_coordinates, "detail_pages", plain_pages.details),
    (detail_pages.detail_page_attributes, "detail_pages", plain_pages.details),
]


def make_advert_html(
    source_id: str, price: str = "€ 300.000 k.k.", address: str = "Kade 9"
) -> str:
    return f'<li data-object-id="{source_id}"><h2>{address}</h2><b class="object-price">{price}</b></li>'


def round_half_up(number: float | None, decimals: int) -> Decimal | None:
    return (
        None
        if number is None
        else Decimal(str(number)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP)
    )


@pytest.mark.parametrize(
    "job, table, plain",
    REFERENCE_IMPLEMENTATIONS,
    ids=[job.__name__ for job, *_ in REFERENCE_IMPLEMENTATIONS],
)
def test_matches_reference_parser(spark, data_dir, job, table, plain):
    assert_matches_dicts(
        job(spark, data_dir).drop("raw_html"), plain(read_rows(data_dir, table))
    )


def test_load_matches_sequential_upserts(spark, data_dir, output):
    pages = read_rows(data_dir, "search_pages")
    used_page_ids = {
        page["page_id"]
        for page in plain_pages.verdicts(pages)
        if page["verdict"] == "used"
    }
    listings_by_key = {
        (row["source"], row["source_id"]): row
        for row in read_rows(data_dir, "listings")
    }
    for row in sorted(
        plain_pages.valid_adverts(pages),
        key=lambda row: (row["page_id"], row["item_no"]),
    ):
        if row["page_id"] in used_page_ids:
            listing = listings_by_key.setdefault(
                (row["source"], row["source_id"]), row | {"outcome": "inserted"}
            )
            listing.update(
                price=round_half_up(row["price"], 2), scraped_at=row["scraped_at"]
            )
            listing.update(
                outcome=listing.get("outcome", "updated"),
                sightings=listing.get("sightings", 0) + 1,
            )
    upserted = [listing for listing in listings_by_key.values() if "outcome" in listing]

    assert_matches_dicts(
        search_pages.search_pages_load(spark, data_dir, output_dir=output), upserted
    )
    assert read_stored_table(spark, output, "listings").count() == len(listings_by_key)
    total = (
        read_stored_table(spark, output, search_pages.LOAD_COUNTS_TABLE)
        .where("is_total")
        .first()
    )
    assert total.inserted == sum(
        listing["outcome"] == "inserted" for listing in upserted
    )
    assert total.inserted + total.updated == sum(
        listing["sightings"] for listing in upserted
    )


def test_load_records_counts_per_city_and_is_idempotent(spark, tables, output):
    tables.add("listings", {"source_id": "1"})
    tables.add(
        "search_pages",
        {
            "city": "delft",
            "html": make_advert_html("1")
            + make_advert_html("2")
            + make_advert_html("3", price="€ 950 /mnd"),
        },
        {
            "city": "gouda",
            "html": make_advert_html("2", price="€ 310.000", address="Elders 1"),
        },
    )
    first_run = values(
        search_pages.search_pages_load(spark, tables.dir, output_dir=output)
    )

    assert (
        values(search_pages.search_pages_load(spark, tables.dir, output_dir=output))
        == first_run
    )
    assert values(read_stored_table(spark, output, "listings"), "address", "price") == [
        ("Kade 1", 300_000),
        ("Kade 9", 310_000),
    ]
    counts_df = read_stored_table(spark, output, search_pages.LOAD_COUNTS_TABLE)
    expected = [(None, 1, 2, 1), ("delft", 1, 1, 1), ("gouda", 0, 1, 0)]
    assert values(counts_df, "city", "inserted", "updated", "errors") == expected


def test_pages_are_applied_exactly_once_regardless_of_load_time(spark, tables, output):
    def run_load(hour: int) -> list:
        loaded_df = search_pages.search_pages_load(
            spark, tables.dir, output_dir=output, now=datetime(2024, 11, 12, hour)
        )
        return values(loaded_df, "source_id", "price", "outcome", "sightings")

    tables.add(
        "search_pages",
        {"html": make_advert_html("a", "€ 480.000"), "fetched_at": "2024-10-02"},
    )
    assert run_load(0) == [("a", 480_000, "inserted", 1)]
    tables.add(
        "scraped_records",
        {"source_id": "a", "price": 455_000},
        {"source_id": "only a record"},
    )
    listing_upsert(spark, tables.dir, output_dir=output)
    files_before = read_stored_table(spark, output, "listings").inputFiles()
    assert run_load(6) == [("a", 455_000, "inserted", 1)]
    assert read_stored_table(spark, output, "listings").inputFiles() == files_before

    tables.add("search_pages", {"html": make_advert_html("b")})
    assert run_load(0) == [("a", 455_000, "inserted", 1), ("b", 300_000, "inserted", 1)]
    assert (
        index_by_key(listing_upsert(spark, tables.dir, output_dir=output), "source_id")[
            "b"
        ].outcome
        == "unchanged"
    )


def test_crawl_spans_multiple_incremental_loads(spark, tables, output):
    def load_pages(*pages: tuple[int, str]) -> list:
        tables.add(
            "search_pages",
            *(
                {"crawl_id": 1, "page_no": page_no, "html": html}
                for page_no, html in pages
            ),
        )
        return values(
            search_pages.search_pages_load(spark, tables.dir, output_dir=output),
            "source_id",
            "sightings",
        )

    assert load_pages((1, make_advert_html("a")), (2, "<p>Nothing found</p>")) == [
        ("a", 1)
    ]
    assert load_pages((3, make_advert_html("c"))) == [("a", 1)]
    assert load_pages((2, make_advert_html("b"))) == [("a", 1), ("b", 1), ("c", 1)]
    assert load_pages((1, make_advert_html("a"))) == [("a", 2), ("b", 1), ("c", 1)]


def test_load_interrupted_before_listings_write_is_not_double_counted(
    spark, tables, output
):
    tables.add("search_pages", {"html": make_advert_html("a")})
    with stop_before_writing("listings"):
        search_pages.search_pages_load(spark, tables.dir, output_dir=output)
    tables.add("search_pages", {"html": make_advert_html("b")})
    loaded_df = search_pages.search_pages_load(spark, tables.dir, output_dir=output)
    assert values(loaded_df, "source_id", "sightings") == [("a", 1), ("b", 1)]
    assert values(
        read_stored_table(spark, output, search_pages.LOAD_COUNTS_TABLE).where(
            "is_total"
        ),
        "inserted",
    ) == [2]


def test_url_query_parameters_are_not_decoded_as_html_entities(spark):
    page_df = create_small_dataframe(
        spark,
        [('<a href="?a=1&region=west&copy=2&amp;timestamp=5&lt;=&#38;&eacute x">',)],
        "html string",
    )
    (link,) = select_fields(page_df, {"link": Field(Selector("a"), "href")}).first()
    assert link == "?a=1&region=west&copy=2&timestamp=5<=&é x"


def test_items_keep_truncated_raw_html(spark, tables):
    short_html = make_advert_html("1")
    long_html = make_advert_html("2", address="x" * 2000)
    tables.add("search_pages", {"html": f"<ul>{short_html} {long_html}</ul>"})
    items = index_by_key(search_pages.search_page_items(spark, tables.dir), "source_id")
    assert (items["1"].raw_html, items["2"].raw_html) == (short_html, long_html[:1000])
    assert len(items["2"].address) == 2000


def test_price_parsers_are_compared_on_every_distinct_text(spark, data_dir):
    pages = plain_pages.parse_pages(read_rows(data_dir, "search_pages"))
    text_counts = Counter(
        span.text().strip()
        for _, root in pages
        for span in root.all("span.search-result__price")
    )
    expected = []
    for text, occurrences in text_counts.items():
        cleaned_text = text.replace("€", "").replace(".", "").strip()
        legacy_price = (
            float(cleaned_text.replace(",", "."))
            if cleaned_text.replace(",", "", 1).isdecimal()
            else None
        )
        new_price = plain_pages.parse_price(text)
        expected.append(
            (text, occurrences, legacy_price, new_price, legacy_price != new_price)
        )
    assert expected
    assert_same_rows(legacy_pages.price_parser_regression(spark, data_dir), expected)


def test_backfill_uses_both_coordinates_from_latest_valid_page(spark, data_dir, output):
    points = {}
    for page in sorted(
        plain_pages.details(read_rows(data_dir, "detail_pages")),
        key=lambda page: page["page_id"],
    ):
        point = {
            name: round_half_up(page[name], 8) for name in ("latitude", "longitude")
        }
        if (
            None not in point.values()
            and abs(page["latitude"]) <= 90
            and abs(page["longitude"]) <= 180
        ):
            points[page["source"], page["source_id"]] = point | {
                "page_id": page["page_id"]
            }
    complete_rows, backfill_rows = [], []
    for row in read_rows(data_dir, "listings"):
        if None in (row["latitude"], row["longitude"]):
            backfill_rows.append(
                row | points.get((row["source"], row["source_id"]), {"page_id": None})
            )
        else:
            complete_rows.append(row)

    assert any(row["page_id"] for row in backfill_rows)
    assert_matches_dicts(
        detail_pages.listing_coordinate_backfill(spark, data_dir, output_dir=output),
        backfill_rows,
    )
    assert_matches_dicts(
        read_stored_table(spark, output, "listings").select(*complete_rows[0]),
        complete_rows + backfill_rows,
    )


def test_parser_tolerates_malformed_html(spark):
    expected = {
        "<P>a<br>b</P>c": ("ab", "<P>a<br>b</P>"),
        "<div><p>a<b>b</div>c": ("ab", "<p>a<b>b"),
        "<p>a</i></div>b</p>": ("ab", "<p>a</i></div>b</p>"),
        "<p/>a": ("", "<p/>"),
        "<p id=/x/>a</p>": ("a", "<p id=/x/>a</p>"),
        "<p>1 < 2 &lt; 3": ("1 < 2 < 3", "<p>1 < 2 &lt; 3"),
        "<p>a<style>p {}</style><!-- </p> -->b": (
            "ab",
            "<p>a<style>p {}</style><!-- </p> -->b",
        ),
        '<p>cut <a href="/ko': ("cut ", '<p>cut <a href="/ko'),
        "<!-- never closed <p>a</p>": (None, None),
        "<p>&#" + "9" * 5000: ("&#" + "9" * 5000, "<p>&#" + "9" * 5000),
        "<script>'<p>a</p>'": (None, None),
        "<i>" * 50_000 + "</b>" * 50_000 + "<p>deep": ("deep", "<p>deep"),
    }
    pages_df = create_small_dataframe(
        spark, enumerate(expected), "page int, html string"
    )
    parsed_df = select_fields(
        pages_df, {"text": Field(Selector("p")), "markup": Field(Selector("p"), MARKUP)}
    )
    assert [row[1:] for row in values(parsed_df)] == list(expected.values())


def test_invalid_utf8_is_decoded_with_replacement_character(spark):
    pages_df = create_small_dataframe(
        spark, [("<p>café</p>".encode("latin-1"),)], "html binary"
    ).selectExpr("string(html)")
    assert values(select_fields(pages_df, {"text": Field(Selector("p"))}), "text") == [
        "caf\N{REPLACEMENT CHARACTER}"
    ]


def profile_batch_parsing(
    pages: list[str], fields: dict[str, Field]
) -> tuple[int, float]:
    """Run the worker's batch parser in-process and return the advert count and peak Python memory usage in MB."""
    batch = pa.record_batch({"page_id": range(len(pages)), "html": pages})
    mock_df = Mock(
        schema=from_arrow_schema(batch.schema),
        mapInArrow=lambda extract, _: extract(iter([batch])),
    )
    tracemalloc.start()
    try:
        advert_count = sum(
            items.num_rows
            for items in select_items(mock_df, search_results.ITEM_SELECTORS, fields)
        )
        return advert_count, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_memory_is_bounded_for_large_page_batch():
    pages = [
        make_advert_html(str(number), address="Kade 9 " * 1000)
        for number in range(3000)
    ]
    fields = (
        search_results.IDENTITY_FIELDS
        | search_results.PRICE_FIELDS
        | search_results.TEXT_FIELDS
    )
    advert_count, peak_mb = profile_batch_parsing(pages, fields)
    assert advert_count == 3000 and peak_mb < 10


def test_load_processes_large_page_in_small_batches(spark, tables):
    tables.add(
        "search_pages",
        {
            "html": "".join(
                make_advert_html(str(n % 200), address="Kade " * 1000)
                for n in range(400)
            )
        },
    )
    with python_batches_within(2_000_000):
        assert (
            values(search_pages.search_pages_load(spark, tables.dir), "sightings")
            == [2] * 200
        )


def test_memory_is_bounded_for_unique_tags():
    pages = [
        make_advert_html(str(number)) + f'<a href="/koop/{number}/{"x" * 5000}">'
        for number in range(3000)
    ]
    advert_count, peak_mb = profile_batch_parsing(pages, search_results.PRICE_FIELDS)
    assert advert_count == 3000 and peak_mb < 10


def test_memory_is_bounded_for_unclosed_advert_markup():
    page = "".join(f'<div data-object-id="{number}">' for number in range(2000))
    advert_count, peak_mb = profile_batch_parsing(
        [page], {"markup": Field(None, MARKUP)}
    )
    assert advert_count == 2000 and peak_mb < 10


def test_long_adverts_preserve_page_id_and_item_no_across_batches(spark, tables):
    html = "".join(
        make_advert_html("a", address=f"{size} m² " + "ruim " * 2000)
        for size in range(1, 301)
    )
    tables.add(
        "search_pages", *({"page_id": page_id, "html": html} for page_id in (1, 2))
    )
    with python_batches_within(2_000_000):
        actual = values(
            search_pages.search_page_attributes(spark, tables.dir),
            "page_id",
            "item_no",
            "size_m2",
        )
    assert actual == [
        (page_id, size, size) for page_id in (1, 2) for size in range(1, 301)
    ]
