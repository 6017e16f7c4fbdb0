"""Extract elements from HTML pages.

Column expressions cannot parse nested elements, so this is the only place where Python runs per row. It returns
raw text and attribute values, and leaves further parsing to Spark.

Parsing is lenient: names are case-insensitive, entities are decoded, comments, scripts and styles are skipped,
an unclosed element ends with its parent, and an unmatched end tag is ignored.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Special values for `Field.read`; any other value is an attribute name.
TEXT = "<text>"
STRIPPED_TEXT = "<pieces of text, each stripped>"
MARKUP = "<markup>"

# As Python objects, tags and items use far more memory than the source HTML. A worker therefore clears its tag
# cache after parsing this many bytes, and flushes its buffered items once they reach this size.
_MAX_BATCH_BYTES = 1 << 20

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TAG = re.compile(
    rf"""(<(?:
        !--.*?(?:-->|\Z)
        | script(?=[\s>]).*?(?:</script\s*>|\Z)
        | style(?=[\s>]).*?(?:</style\s*>|\Z)
        | /?[a-z]{_ATTRIBUTES}>?
        | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_NAMED_ENTITY = re.compile(r"&([a-zA-Z0-9]+;?)((?<!;)=)?")
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPENS, _CLOSES, _STANDS_ALONE = range(3)


@dataclass(frozen=True, eq=False)
class Selector:
    """Matches elements by any combination of tag name, CSS class and attribute (presence, equality or substring)."""

    tag: str | None = None
    css_class: str | None = None
    attribute: str | None = None
    equals: str | None = None
    contains: str = ""

    def matches(self, tag: str, attributes: Mapping[str, str]) -> bool:
        if self.tag not in (None, tag):
            return False
        if self.css_class and self.css_class not in attributes.get("class", "").split():
            return False
        if not self.attribute:
            return True
        value = attributes.get(self.attribute)
        return (
            value is not None
            and self.equals in (None, value)
            and self.contains in value
        )


@dataclass(frozen=True)
class Field:
    """An output column: what to `read` from the first match of `selector` in an item, or from all matches as an
    array if `every` is set. Without a selector, reads the item itself. A scalar field with no match is null.
    """

    selector: Selector | None
    read: str = TEXT
    every: bool = False


def select_items(
    pages: DataFrame, selectors: Sequence[Selector], fields: Mapping[str, Field]
) -> DataFrame:
    """Return one row per matched element, using the first of `selectors` that matches in a page's non-null `html`.

    Each row has the page's other columns, `item_no` and `selector_no` (both 1-based), and the fields. If
    `selectors` is empty, the whole page is treated as a single item.
    """
    passthrough = [column for column in pages.schema if column.name != "html"]
    extracted = [
        StructField("item_no", IntegerType()),
        StructField("selector_no", IntegerType()),
    ]
    extracted += [
        StructField(n, ArrayType(StringType()) if f.every else StringType())
        for n, f in fields.items()
    ]
    schema = StructType(passthrough + extracted)
    arrow_schema = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in _batch_by_size(
                _read_items(batch["html"], selectors, list(fields.values()))
            ):
                row_indices, *extracted_values = map(list, zip(*items))
                columns = [
                    batch[column.name].take(row_indices) for column in passthrough
                ]
                yield pa.record_batch(
                    [*columns, *extracted_values], schema=arrow_schema
                )

    return pages.mapInArrow(extract, schema)


def select_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace each page's non-null `html` with fields extracted from the whole page."""
    return select_items(pages, [], fields).drop("item_no", "selector_no")


def _read_items(
    pages: pa.Array, selectors: Sequence[Selector], fields: Sequence[Field]
) -> Iterator[tuple]:
    """Yield each item's row index in `pages`, item number, selector number and fields, parsing one page at a time."""
    all_selectors = {
        *selectors,
        *(field.selector for field in fields if field.selector),
    }
    tag_cache, parsed_bytes = {}, 0
    for row_index, value in enumerate(pages.cast(pa.large_binary())):
        if parsed_bytes >= _MAX_BATCH_BYTES:
            tag_cache, parsed_bytes = {}, 0
        html = value.as_py()
        parsed_bytes += len(html)
        page = _Page(html.decode(errors="replace"), all_selectors, tag_cache)
        selector_no, starts = page.items(selectors)
        for item_no, start in enumerate(starts, 1):
            yield row_index, item_no, selector_no, *(
                page.field(start, field) for field in fields
            )


def _batch_by_size(items: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch items by their in-memory size rather than page size, because nested items duplicate their inner text."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += sum(map(sys.getsizeof, item))
        batch_bytes += sum(
            sys.getsizeof(text)
            for value in item
            if isinstance(value, list)
            for text in value
        )
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


class _Page:
    """A page tokenized into alternating text and tags. Elements are identified by start tag index; the root is -1."""

    def __init__(self, html: str, selectors: set[Selector], tag_cache: dict):
        self.parts = parts = _TAG.split(html)
        self.known_tags = tag_cache
        self.matches = {selector: [] for selector in selectors}
        self.ends = ends = {}
        open_elements, open_counts = [], defaultdict(int)
        for index in range(1, len(parts), 2):
            tag = parts[index]
            tag_type, name, matched, _ = tag_cache.get(tag) or tag_cache.setdefault(
                tag, _parse_tag(tag, selectors)
            )
            for selector in matched:
                self.matches[selector].append(index)
            if tag_type == _OPENS:
                open_elements.append((name, index))
                open_counts[name] += 1
            elif tag_type == _STANDS_ALONE:
                ends[index] = index
            elif open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = open_elements.pop()
                    open_counts[closed_name] -= 1
                    ends[start] = index if closed_name == name else index - 1

    def items(self, selectors: Sequence[Selector]) -> tuple[int | None, list[int]]:
        for selector_no, selector in enumerate(selectors, 1):
            if self.matches[selector]:
                return selector_no, self.matches[selector]
        return None, [] if selectors else [-1]

    def field(self, item: int, field: Field) -> str | list[str | None] | None:
        if not field.selector:
            return self._read(item, field.read)
        matches = self.matches[field.selector]
        start = bisect_right(matches, item)
        stop = bisect_left(matches, self._end(item))
        if field.every:
            return [self._read(element, field.read) for element in matches[start:stop]]
        return self._read(matches[start], field.read) if start < stop else None

    def _end(self, element: int) -> int:
        return self.ends.get(element, len(self.parts))

    def _read(self, element: int, source: str) -> str | None:
        if source == MARKUP:
            return "".join(self.parts[element : self._end(element) + 1])
        if source in (TEXT, STRIPPED_TEXT):
            text_nodes = self.parts[element + 1 : self._end(element) + 1 : 2]
            decoded = [
                decode_entities(text) if "&" in text else text for text in text_nodes
            ]
            return "".join(decoded if source == TEXT else map(str.strip, decoded))
        *_, attributes = self.known_tags[self.parts[element]]
        return attributes.get(source)


def decode_entities(text: str) -> str:
    """Decode HTML entities. Return the text unchanged if a numeric entity exceeds Python's integer digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _decode_attribute(value: str) -> str:
    """Decode entities in an attribute value. Like browsers, preserve URL parameters such as '&region=' and '&copy='."""

    def escape_non_entity(match: re.Match) -> str:
        return (
            match[0] if match[1] in html5 and not match[2] else "&amp;" + match[0][1:]
        )

    return (
        decode_entities(_NAMED_ENTITY.sub(escape_non_entity, value))
        if "&" in value
        else value
    )


def _parse_tag(
    tag: str, selectors: set[Selector]
) -> tuple[int, str, list[Selector], dict[str, str]]:
    """Return a tag's type, name, matching selectors and attributes."""
    name_match = _TAG_NAME.match(tag)
    name = name_match[2].lower() if name_match else ""
    if name in ("", "script", "style") or not tag.endswith(">"):
        return _STANDS_ALONE, name, [], {}
    if name_match[1]:
        return _CLOSES, name, [], {}
    raw_attrs = _ATTRIBUTE.findall(tag, name_match.end())
    attributes = {
        key.lower(): _decode_attribute("".join(value_groups))
        for key, *value_groups in raw_attrs
    }
    # In <a href=/koop/>, the last slash belongs to the unquoted value.
    self_closing = tag.endswith("/>") and not (
        raw_attrs and raw_attrs[-1][3] and tag.endswith(raw_attrs[-1][3] + ">")
    )
    tag_type = _STANDS_ALONE if self_closing or name in _VOID_ELEMENTS else _OPENS
    return (
        tag_type,
        name,
        [selector for selector in selectors if selector.matches(name, attributes)],
        attributes,
    )
