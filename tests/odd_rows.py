"""Small test tables with skewed keys, in which nearly every value is an edge case.

All data is synthetic, including the malformed JSON and HTML.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from tests.support import Tables

INT_MAX = 2**31 - 1
CITIES = ["Amsterdam"] * 5 + [
    "AMSTERDAM",
    "Amsterdam ",
    "Utrecht",
    "den-haag",
    "Súdermolm",
    "a\\b_%",
    "",
    "x",
]
POSTAL_CODES = ["1000AA"] * 5 + [
    "1000 aa",
    "1001AB",
    "2000ZZ",
    "3000",
    "10",
    "abcd",
    "",
    None,
    "1000AA-too-long",
]
PRICES = [
    None,
    0,
    -1,
    0.01,
    49_999.99,
    50_000,
    200_000,
    300_000,
    300_000.01,
    425_000,
    750_000,
    5e6,
    5_000_000.01,
]
SIZES = [None, 0, -80, 19, 20, 75, 75, 100, 120, 200, 1000, 1001, INT_MAX]
TYPES = ["apartment", "apartment", "house", "unknown", "", None]
FLAGS = [True, False, None]
YEARS = [None, 0, 1990, 2000, 2001, 2019, 9999, -INT_MAX - 1]
TIMES = [
    "2022-09-25 23:59:59.999999",
    "2022-09-26",
    "2023-09-15",
    "2024-03-31 02:30",
    "2024-04-01",
    "2024-06-30 23:59:59",
    "2024-07-01",
    "2024-08-02",
    "2024-08-31 23:59:59.999999",
    "2024-09-01",
    "2024-09-17",
    "2024-09-23 23:59:59",
    "2024-09-24",
    *["2024-09-30 18:00"] * 3,
    "2024-09-30 23:59:59.000100",
    "2024-10-01",
]
DELIVERY_TIMES = [
    "2024-10-27 02:30",
    "2024-11-08 23:59:59",
    "2024-11-09",
    "2024-11-09 12:00",
    "2024-11-10 06:00",
    "2024-11-11 23:59:59",
    "2024-11-12",
]
RAW_DATA = [
    None,
    "",
    "[1]",
    '{"stats": {"views": 7',
    '{"stats": {"views": 7}} and more',
    '{"stats": [], "agent": "Jansen"}',
    '{"stats": {"views": 0}, "agent": {"name": 5}}',
    '{"stats": {"views": "9"}, "agent": {"name": "Unknown"}}',
    '{"stats": {"views": 9.0}, "agent": {"name": ""}}',
    '{"stats": {"views": -3}, "agent": null}',
    '{"stats": {"views": 2147483647}, "agent": {"name": "A"}}',
    '{"stats": {"views": 2147483648}, "agent": {"name": "a"}}',
]
PERIODS = [
    "2022JJ00",
    "2023JJ00",
    "2024JJ00",
    "2023KW04",
    "2024KW04",
    "2024KW05",
    "2024MM12",
    "0999JJ00",
    None,
]
BROKEN_PAYLOADS = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{}",
    '{"value": []}',
    '{"value": 3}',
    '{"value": [{"ID": 1}',
]
ADVERT_FRAGMENTS = [
    '<a href="/koop/delft/{id}/?a=1&amp;b=2">link</a>',
    "<A HREF=''>link</A>",
    "<a>",
    "<h2> Kade <b> 1, 1234 ab </b>Delft</h2>",
    "<h2>é1234AB 5678&nbsp;CD</h2>",
    "<h2> </h2>",
    '<span data-test-id="street-name-house-number">Weg 2 9999ZZ',
    '<div class="search-result__location">&nbsp;Delft </div>',
    '<span class="search-result-price search-result__price">&euro; 310.000,50</span>',
    '<span class="search-result__price search-result-price">Prijs op aanvraag</span>',
    '<p data-test-id="price-label">€ 0</p>',
    '<b class="big object-price">EUR 1,250,000 k.k.</b>',
    '<span title="a > Vraagprijs">€ 1.200 /mnd</span>',
    '<li><span title="in m²">1.340 m²</span></li>',
    '<span title="m²"> 85 m² </span>',
    '<li title="Aantal kamers"> 3 KAMERS',
    "<p>99999999999 m<sup>2</sup>, 2 slaapkamers, 70 vierkante meter</p>",
    "<p>Penthouse</p><br/>",
    "<p>HERENHUIS met Studio</p></em>",
    "<!-- villa 999 m² <h2>no</h2> -->",
    "<script>document.write('<h2>flat 9 kamers</h2>')</script>",
    '<aside data-object-id="77">',
]
ADVERT_TAGS = [
    '<div data-test-id="search-result-item" data-object-id="{id}">',
    "<DIV CLASS='new search-result' data-object-id=''>",
    '<div class="search-result">',
    '<div class="search-result" data-object-id={id}>',
    '<div class="search-results" data-object-id="{id}">',
]
DETAIL_FRAGMENTS = [
    """<div data-map-config='{"lat": 52.123456785, "lng": 4}'></div>""",
    '<div data-map-config="{&quot;lat&quot;: -90, &quot;lng&quot;: 1.8e2}"></div>',
    """<div data-map-config='{"lat": 91, "lng": 4}'></div>""",
    """<div data-map-config='{"lat": "52", "view": {"lng": 4}}'></div>""",
    """<div data-map-config='{"lat": 1, "lng": 2}{"lat": 3}'></div>""",
    """<div data-map-config='[1]'></div>""",
    "<div data-map-config></div>",
    """<span data-map-config='{"lat": 1, "lng": 1}'></span>""",
    """<!-- <div data-map-config='{"lat": 2, "lng": 2}'> -->""",
    '<div class="object-description">\n Ruim&nbsp;&amp; <b>licht</b>.<script>x</script></div>',
    '<p class="object-description"> </p>',
    '<span class="badge energy-label"> a+ </span>',
    '<dd class="build-year">ca. 190 of 19301</dd>',
    '<ul><li class="feature"> lift <li class="feature">tuin</ul>',
    '<li class="feature">&nbsp;</li>',
    '<img class="photo" src="/1.jpg?a&amp;b"><img class="photo" src=""><img class="photo" data-src="/2.jpg">',
]


def add_edge_case_rows(tables: Tables, seed: int = 1) -> Tables:
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]

    def add_ids_and_duplicates(rows: list[dict], id_column: str) -> list[dict]:
        rows_with_ids = [
            row | {id_column: row_id} for row_id, row in enumerate(rows, 1)
        ]
        return rows_with_ids + rng.choices(
            rows_with_ids[:20], k=len(rows_with_ids) // 3
        )

    def generate_payload(**choices: list) -> str | None:
        if rng.random() < 0.25:
            return rng.choice(BROKEN_PAYLOADS)
        records = [
            {k: v for k, v in row.items() if rng.random() < 0.9}
            for row in generate_rows(6, **choices)
        ]
        return json.dumps({"value": rng.sample([*records, None, 5, "text", [], {}], 8)})

    def generate_search_page() -> str:
        adverts = (
            rng.choice(ADVERT_TAGS)
            + "".join(rng.sample(ADVERT_FRAGMENTS, 12))
            + rng.choice(["</div>"] * 5 + [""])
            for _ in range(rng.randrange(5))
        )
        return "<main>" + "".join(
            advert.replace("{id}", rng.choice("123456789")) for advert in adverts
        )

    def generate_probe_report() -> str:
        def generate_results() -> dict:
            options = {
                "status": [200, "error", "404", None],
                "working": [True, True, False, "true", 1, None],
                "data_records": [0, 5, "5", None, -1],
                "content_type": ["text/html", None],
            }
            return dict(
                zip(
                    rng.sample(["u", "U", "a.b/c", "é", ""], rng.randrange(4)),
                    generate_rows(5, **options),
                )
            )

        sections = {
            "endpoint_results": generate_results(),
            "dataset_results": {name: generate_results() for name in ("D1", "d1")},
        }
        return json.dumps(
            {name: section for name, section in sections.items() if rng.random() < 0.8},
            indent=1,
        )

    listing_ids = [f"{i % 16:x}-{i}" for i in range(300)]
    skewed_ids = [listing_ids[0]] * 12 + listing_ids[1:20] + [None, "", "gone"]
    property_choices = {
        "postal_code": POSTAL_CODES,
        "size_m2": SIZES,
        "rooms": [None, 0, 1, 4, 51],
        "property_type": TYPES,
    }
    feature_choices = {
        "build_year": YEARS,
        "has_garden": FLAGS,
        "has_parking": FLAGS,
        "has_balcony": FLAGS,
    }
    addresses = [
        "Kade 1",
        " KADE1",
        "Unknown",
        "",
        *(f"Weg {number}" for number in range(60)),
    ]
    listings = generate_rows(
        len(listing_ids),
        **property_choices,
        **feature_choices,
        city=CITIES,
        address=addresses,
        price=[*PRICES, 9_999_999_999.99],
        listing_type=["sale", "sale", "rent", None],
        latitude=[None, 0, 52.1, -89.5],
        longitude=[None, 0, 4.3, 179.9],
        listed_date=[*TIMES, None],
        sold_date=[*TIMES, *[None] * 20],
        scraped_at=TIMES,
        raw_data=RAW_DATA,
    )
    keys = [
        {"id": id_, "source": "ab"[n % 2], "source_id": str(n // 2 if n < 40 else n)}
        for n, id_ in enumerate(listing_ids)
    ]
    tables.add("listings", *(listing | key for listing, key in zip(listings, keys)))
    apartments = generate_rows(
        25,
        city=CITIES[:7],
        property_type=["apartment"],
        listed_date=[*TIMES, None],
        scraped_at=TIMES,
    )
    tables.add("listings", *apartments)

    records = generate_rows(
        300,
        **property_choices,
        source=["a", "a", "b", "s" * 51],
        source_id=["1"] * 8 + ["2", "3", "4", "new", "newer", "", " ", None],
        city=[*CITIES, None],
        address=["Kade 1", "Kade 2", "Kade 3", "", None],
        price=[*PRICES, nan, inf, -inf, 1.005, 9_999_999_999.995, 1e15],
        listing_type=["rent", None],
        scraped_at=[*DELIVERY_TIMES, "2024-09-01", None],
        landed_at=DELIVERY_TIMES,
    )
    tables.add("scraped_records", *add_ids_and_duplicates(records, "record_id"))

    events = generate_rows(
        300,
        property_id=skewed_ids,
        new_price=[*PRICES, 315_000, 285_000, 314_985],
        source=["a", None],
    )
    for i, event in enumerate(events):
        hours = i // 4 + rng.choice([0, 0, 0, -30])
        event["event_time"] = (
            datetime(2024, 3, 30) + timedelta(hours=hours) if i % 25 else None
        )
    tables.add("price_updates", *add_ids_and_duplicates(events, "event_id"))

    requests = generate_rows(
        100,
        **property_choices,
        **feature_choices,
        city=[*CITIES, None],
        address=["Kade 1", "", None],
        room_condition=["excellent", "GOOD", "fair ", "fair", None],
        natural_light_score=[None, nan, -0.1, 0, 0.5, 1, 1.1],
    )
    tables.add("valuation_requests", *add_ids_and_duplicates(requests, "request_id"))

    bounds = [None, 200_000, 300_000, 750_000]
    predictions = generate_rows(
        150,
        property_id=skewed_ids,
        model_name=["a", "a", "a", "A"],
        model_version=["v1.9", "v1.10", "v2"],
        predicted_price=[0, 300_000, 410_000.01, -9_999_999_999.99],
        confidence_lower=bounds,
        confidence_upper=bounds,
        prediction_date=[
            None,
            "2024-03-01",
            "2024-03-30 05:00",
            "2024-03-31 02:00",
            "2024-05-01",
        ],
    )
    tables.add("predictions", *predictions, {"model_name": "never judged"})

    measure_values = [310_000, 295_500.5, 0, -1, None, nan, "       .", "12", True]
    house_prices = {
        "RegioS": ["GM01  ", "GM01  ", "GM01", "GM02  ", "NL01", "", None],
        "Perioden": PERIODS,
        "GemiddeldeVerkoopprijs_1": measure_values,
        "AantalVerkopen_2": measure_values,
    }
    incomes = {
        "WijkenEnBuurten": ["WK1 ", "WK2", None],
        "GemiddeldInkomenPerInwoner_66": [31.5, *measure_values],
    }
    dataset_ids = ["D1", "D2", "D3", "Huis_4", "d1", None]
    catalog_choices = {
        "name": dataset_ids,
        "title": ["Real", "WONINGEN", None],
        "description": ["estate", ""],
        "Modified": ["x", None],
    }
    responses = [
        *({"payload": generate_payload(**house_prices)} for _ in range(40)),
        *(
            {"dataset_key": "demographics", "payload": generate_payload(**incomes)}
            for _ in range(10)
        ),
        *(
            {
                "dataset_key": "../x y",
                "payload": generate_payload(ID=[1], id=["nan", " a "], source=[1.0]),
            }
            for _ in range(4)
        ),
        *(
            {
                "dataset_key": None,
                "endpoint": "catalog",
                "payload": generate_payload(**catalog_choices),
            }
            for _ in range(8)
        ),
        *(
            {
                "dataset_key": None,
                "endpoint": "metadata",
                "payload": generate_payload(name=dataset_ids),
            }
            for _ in range(15)
        ),
        *({"dataset_key": None, "endpoint": "Dimensions"} for _ in range(8)),
    ]
    fetch_metadata = generate_rows(
        len(responses),
        status=[200] * 6 + [503, None],
        dataset_id=dataset_ids,
        base_url=["https://a.example", "https://b.example/"],
        collected_at=["2024-09-30", "2024-10-01", *DELIVERY_TIMES],
    )
    tables.add(
        "stat_responses",
        *(response | metadata for response, metadata in zip(responses, fetch_metadata)),
    )

    statuses = [200] * 8 + [404, None]
    pages = generate_rows(
        80,
        crawl_id=range(14),
        page_no=[0, 1, 1, 2, 3, 5, 6],
        status=statuses,
        source="ab",
        city=CITIES,
    )
    tables.add(
        "search_pages",
        *(page | {"html": generate_search_page()} for page in pages),
        {"html": None},
        {"html": ""},
    )
    pages = generate_rows(80, status=statuses, source="ab", source_id="123456789")
    detail_pages = (
        page | {"html": "".join(rng.sample(DETAIL_FRAGMENTS, 5))} for page in pages
    )
    tables.add("detail_pages", *detail_pages, {"html": None})

    reports = [*BROKEN_PAYLOADS, *(generate_probe_report() for _ in range(20))]
    tables.add("probe_reports", *({"report": report} for report in reports))
    tables.add(
        "task_runs",
        *generate_rows(48, run_id=[1, 1, 2], track=["a", "A", ""], success=FLAGS),
    )
    tables.add(
        "postal_areas",
        {
            "city": "Amsterdam",
            "neighborhood_code": "WK1",
            "center_latitude": 52.0,
            "center_longitude": 4.0,
        },
        {
            "city": "Amsterdam",
            "neighborhood_code": "WK1",
            "area_code": "1001",
            "center_latitude": nan,
        },
        {
            "city": "Amsterdam",
            "neighborhood_code": "WK2",
            "area_code": "2000",
            "neighborhood": "Oost",
        },
        {
            "city": "Utrecht",
            "region_code": "GM02",
            "area_code": "10",
            "center_latitude": inf,
            "center_longitude": 1,
        },
    )
    searches = generate_rows(
        60,
        user_id=[1, 2, 3],
        city=[
            None,
            "",
            "DAM",
            "a%m",
            "_",
            "%",
            "__________",
            "\\",
            "a\\b",
            "SÚDER",
            "dam ",
            "nowhere",
        ],
        min_price=[None, None, 0, nan, 200_000],
        max_price=[None, None, 0, nan, inf, 300_000],
        min_size=[None, None, 0, 75],
        max_size=[None, None, 0, 120, -1],
        property_type=[None, None, "", "house"],
        page_limit=[None, 0, -1, 3, 3, INT_MAX],
        page_offset=[None, 0, -1, 2, 2, INT_MAX],
        wants_alerts=FLAGS,
    )
    deeds = generate_rows(
        400,
        parcel_id=[1] * 6 + [2, 3, 4, None],
        property_id=[*skewed_ids, *listing_ids],
        postal_code=POSTAL_CODES,
        sale_price=PRICES,
        sale_date=[*TIMES, "2023-09-30 23:59:59", "2023-10-01", None],
    )
    return tables.add("saved_searches", *searches).add(
        "sale_deeds", *add_ids_and_duplicates(deeds, "deed_id")
    )
