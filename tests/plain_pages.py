"""Pure-Python reference implementations of the page jobs, parsing one page at a time with `html.parser`."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def __getitem__(self, attribute: str) -> str | None:
        return self.attributes.get(attribute)

    def is_a(self, selector: str) -> bool:
        """Return whether the element matches a 'tag', '.class' or 'tag.class' selector."""
        tag, _, css_class = selector.partition(".")
        return tag in ("", self.tag) and (
            not css_class or css_class in (self["class"] or "").split()
        )

    def all(
        self, selector: str = "", predicate: Callable[["Element"], bool] = bool
    ) -> list["Element"]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (
                    child.is_a(selector) and predicate(child)
                ) + child.all(selector, predicate)
        return matches

    def first(
        self, selector: str = "", predicate: Callable[["Element"], bool] = bool
    ) -> "Element | None":
        return next(iter(self.all(selector, predicate)), None)

    def pieces(self) -> list[str]:
        return [
            text
            for child in self.children
            for text in ([child] if isinstance(child, str) else child.pieces())
        ]

    def text(self) -> str:
        return "".join(self.pieces())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            self.path[-1].children.append(data)


def parse_pages(pages: list[dict]) -> Iterator[tuple[dict, Element]]:
    for page in pages:
        if page["status"] == 200 and page["html"] is not None:
            builder = _TreeBuilder()
            builder.feed(page["html"])
            builder.close()
            yield page, builder.path[0]


def parse_price(text: str) -> float | None:
    groups = "".join(char for char in text if char in "0123456789,").split(",")
    if not "".join(groups):
        return None
    return float(("." if len(groups) == 2 and len(groups[1]) < 3 else "").join(groups))


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**31 else None


def _parse_measurement(text: str, *units: str) -> int | None:
    matches = [
        number for unit in units for number in re.findall(rf"([0-9]+)\s*{unit}", text)
    ]
    return _parse_int(matches[0]) if matches else None


def adverts(pages: list[dict]) -> Iterator[dict]:
    for page, root in parse_pages(pages):
        selector_matches = [
            root.all("div", lambda e: e["data-test-id"] == "search-result-item"),
            root.all("div.search-result"),
            root.all("", lambda e: e["data-object-id"] is not None),
        ]
        selector_no, items = next(
            ((n, items) for n, items in enumerate(selector_matches, 1) if items),
            (None, []),
        )
        for item_no, item in enumerate(items, 1):
            position = {"item_no": item_no, "selector_no": selector_no}
            yield page | position | {
                "listing_type": "sale",
                "scraped_at": page["fetched_at"],
            } | _parse_advert(item)


def _parse_advert(item: Element) -> dict:
    url = (item.first("a") or Element("a", {}))["href"] or None
    heading = item.first("h2") or item.first(
        "", lambda e: e["data-test-id"] == "street-name-house-number"
    )
    address = (
        "".join(text_node.strip() for text_node in heading.pieces())
        if heading
        else "Unknown"
    )
    price_elements = [
        item.first("span.search-result-price"),
        item.first("", lambda e: e["data-test-id"] == "price-label"),
        item.first(".object-price"),
        item.first("span", lambda e: "Vraagprijs" in (e["title"] or "")),
    ]
    prices = [
        (n, parse_price(e.text()))
        for n, e in enumerate(price_elements, 1)
        if e and parse_price(e.text())
    ]
    postal_codes = re.findall(r"(?<!\w)[0-9]{4}\s*[A-Za-z]{2}(?!\w)", address)
    text = item.text().lower()
    type_patterns = {
        "apartment": "appartement|flat|studio",
        "house": "woning|huis|villa|bungalow",
        "penthouse": "penthouse",
    }
    return {
        "source_id": item["data-object-id"]
        or next(iter(re.findall("/([0-9]+)/", url or "")), None),
        "url": url,
        "address": address,
        "postal_code": postal_codes[0].replace(" ", "") if postal_codes else None,
        **dict(zip(("candidate_no", "price"), prices[0] if prices else (None, None))),
        "size_m2": _parse_measurement(text, "m²", "m2", "vierkante meter"),
        "rooms": _parse_measurement(text, "kamer", "room", "slaapkamer"),
        "property_type": next(
            (
                name
                for name, pattern in type_patterns.items()
                if re.search(pattern, text)
            ),
            "unknown",
        ),
    }


def valid_adverts(pages: list[dict]) -> list[dict]:
    complete = (
        advert
        for advert in adverts(pages)
        if advert["source_id"] and advert["address"] and advert["city"]
    )
    return [
        advert
        for advert in complete
        if advert["price"] is None or 50_000 <= advert["price"] <= 5_000_000
    ]


def verdicts(pages: list[dict]) -> Iterator[dict]:
    advert_page_ids = [advert["page_id"] for advert in valid_adverts(pages)]
    seen_pages, stopped_crawls = set(), set()
    for page in sorted(pages, key=lambda page: (page["page_no"], -page["page_id"])):
        conditions = {
            "superseded": (page["crawl_id"], page["page_no"]) in seen_pages,
            "beyond_limit": not 1 <= page["page_no"] <= 5,
            "after_stop": page["crawl_id"] in stopped_crawls,
            "error": page["status"] != 200 or page["html"] is None,
            "empty": page["page_id"] not in advert_page_ids,
        }
        verdict = next(
            (name for name, applies in conditions.items() if applies), "used"
        )
        seen_pages.add((page["crawl_id"], page["page_no"]))
        if verdict == "empty":
            stopped_crawls.add(page["crawl_id"])
        yield page | {
            "listing_count": advert_page_ids.count(page["page_id"]),
            "verdict": verdict,
        }


def legacy_adverts(pages: list[dict]) -> Iterator[dict]:
    for page, root in parse_pages(pages):
        for item_no, item in enumerate(root.all("div.search-result"), 1):
            selectors = (
                "a",
                "h2",
                "div.search-result__location",
                "span.search-result__price",
            )
            link, heading, location, price = map(item.first, selectors)
            size = item.first("span", lambda e: "m²" in (e["title"] or ""))
            rooms = item.first("li", lambda e: "kamer" in (e["title"] or ""))
            if link and link["href"] is not None and heading and location and price:
                yield page | {
                    "item_no": item_no,
                    "source_id": item["data-object-id"],
                    "url": link["href"],
                    "address": heading.text().strip(),
                    "city": location.text().strip(),
                    "price": parse_price(price.text()),
                    "size_m2": size
                    and _parse_int(size.text().replace("m²", "").strip()),
                    "rooms": rooms and _parse_int([*rooms.text().split(), ""][0]),
                }


def details(pages: list[dict]) -> Iterator[dict]:
    def extract_text(element: Element | None) -> str:
        return " ".join(element.text().split()) if element else ""

    for page, root in parse_pages(pages):
        map_element = root.first("div", lambda e: e["data-map-config"] is not None)
        try:
            map_config = json.loads(
                map_element["data-map-config"] if map_element else ""
            )
        except ValueError:
            map_config = None
        has_map = isinstance(map_config, dict)
        numeric_fields = (
            {
                name: float(n)
                for name, n in map_config.items()
                if type(n) in (int, float)
            }
            if has_map
            else {}
        )
        yield page | {
            "has_map": has_map,
            "latitude": numeric_fields.get("lat"),
            "longitude": numeric_fields.get("lng"),
            "description": extract_text(root.first(".object-description")) or None,
            "energy_label": extract_text(root.first(".energy-label")).upper() or None,
            "build_year": next(
                map(
                    int, re.findall("[0-9]{4}", extract_text(root.first(".build-year")))
                ),
                None,
            ),
            "features": list(filter(None, map(extract_text, root.all("li.feature")))),
            "photo_urls": [
                photo["src"] for photo in root.all("img.photo") if photo["src"]
            ],
        }
