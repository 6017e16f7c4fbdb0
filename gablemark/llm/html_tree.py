"""Parse HTML into a simplified element tree for visible text extraction.

The parser follows the HTML standard for optional tags, closing elements and non-rendered content. It respects the
`hidden` attribute and the page's embedded and inline styles. Parsing time is linear in the page size.
"""

import re
from collections import Counter

from gablemark.llm.html_styles import Styles
from gablemark.operators.markup import decode_entities

# Elements nested beyond this depth become siblings, as in browsers. No text is lost.
MAX_DEPTH = 128

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p pre search section summary table xmp""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_IGNORED_TAGS = frozenset("body colgroup head html".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_TABLE_SCOPE = frozenset("table template".split())
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"button", "caption", "object"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Start tag -> (tags it closes, scope boundaries). The nearest matching open element is closed unless a boundary is nearer.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    "a": ({"a"}, _INLINE_SCOPE),
    "button": ({"button"}, _SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}


class Element:
    """An HTML element whose `children` are elements and decoded text nodes. It is rendered only if `displayed`."""

    __slots__ = ("tag", "attributes", "style", "children", "displayed", "visible")

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        style: dict[str, str],
        parent: "Element | None",
    ):
        self.tag = tag
        self.attributes = attributes
        self.style = style
        self.children = []
        self.displayed = (
            parent is None or parent.shows(tag) and tag not in _NON_RENDERED_TAGS
        )
        # Unlike `display: none`, `visibility: hidden` can be overridden by descendants.
        self.visible = parent is None or parent.visible
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            self.displayed = False
        if style:
            self.displayed &= style.get("display") != "none"
            self.visible = _VISIBILITY.get(style.get("visibility"), self.visible)

    def shows(self, child_tag: str | None) -> bool:
        """Return whether a child with this tag (None for a text node) is included in the layout."""
        return self.displayed and (
            self.tag != "details" or child_tag == "summary" or "open" in self.attributes
        )


class Page:
    """A parsed page with its `title` (None if missing) and the `root` of its displayed elements and visible text."""

    def __init__(self, html: str):
        self.title = None
        self.root = Element("", {}, {}, None)
        self._styles = Styles(html)
        self._open = [self.root]
        self._open_counts = Counter()
        html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(decode_entities(html[position : match.start()]))
            position = match.end()
            slash, tag, attributes = match.groups()
            if slash:
                self._end(tag.lower())
            elif (
                tag
                and self._start(tag := tag.lower(), attributes)
                and tag in _RAW_TEXT_TAGS
            ):
                position = self._read_raw_text(tag, html, position)
        self._add_text(decode_entities(html[position:]))

    def _start(self, tag: str, attribute_text: str = "") -> bool:
        """Handle a start tag and return whether its element remains open."""
        if (
            tag in _IGNORED_TAGS
            or tag in _TABLE_PART_TAGS
            and not self._make_room_in_table(tag)
        ):
            return False
        if tag in BLOCK_TAGS and self._open_counts["p"]:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        attribute_matches = (
            reversed(_ATTRIBUTE.findall(attribute_text)) if attribute_text else ()
        )
        attributes = {
            name.lower(): "".join(value) for name, *value in attribute_matches
        }
        element = Element(
            tag, attributes, self._styles.of(tag, attributes), self._open[-1]
        )
        if len(self._open) > MAX_DEPTH:
            self._close_from(MAX_DEPTH)
        if element.displayed:
            self._open[-1].children.append(element)
        if tag in _VOID_TAGS or attribute_text.endswith("/") and self._is_foreign(tag):
            return False
        self._open.append(element)
        self._open_counts[tag] += 1
        return True

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close({tag}, _TABLE_SCOPE if tag != "template" else ())
        elif self._open_counts[tag]:
            self._close(
                {tag},
                (
                    _SCOPE
                    if tag in _INLINE_SCOPE or tag in _NON_RENDERED_TAGS
                    else _INLINE_SCOPE
                ),
            )
        elif tag in ("br", "p") and self._start(tag):
            self._end(tag)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close or implicitly open elements to give this table tag a valid parent. Outside a table, only add a space."""
        if not self._open_counts["table"]:
            self._add_text(" ")
            return False
        parents = _TABLE_SCOPE | (
            ROW_GROUP_TAGS | {"tr"}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else set()
        )
        while self._open[-1].tag not in parents:
            self._close_from(len(self._open) - 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start("tr")
        return True

    def _read_raw_text(self, tag: str, html: str, position: int) -> int:
        end_match = _RAW_TEXT_END[tag].search(html, position)
        text = html[position : end_match.start() if end_match else None]
        if tag == "title" and self.title is None and not self._is_foreign(tag):
            self.title = " ".join(decode_entities(text).split())
        self._add_text(decode_entities(text) if tag == "textarea" else text)
        self._end(tag)
        return end_match.end() if end_match else len(html)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.visible and parent.shows(None):
            parent.children.append(text)

    def _is_foreign(self, tag: str) -> bool:
        return any(tag == root or self._open_counts[root] for root in ("math", "svg"))

    def _close(self, tags, boundaries) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                self._close_from(depth)
            if tag in tags or tag in boundaries:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_counts[self._open.pop().tag] -= 1
