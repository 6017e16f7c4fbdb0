"""Extract visible text from web pages, approximating browser layout for paragraphs, lists and aligned tables.

Boilerplate is not removed: menus and footers are treated like any other text. Rendering is a narrow transformation,
so no shuffle is required.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.llm.batches import map_texts
from gablemark.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)

# Cap padding at these widths so one huge cell cannot inflate every other row. Longer text overflows without truncation.
MAX_CELL_WIDTH = 60
MAX_TABLE_WIDTH = 400

_COLUMN_GAP = 2
_MAX_SPAN = 1000
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _PREFORMATTED_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | _PREFORMATTED_TAGS | {"caption", "option", "tr"}
)
# `display` values that make any element a block, and `white-space` values that preserve its line breaks.
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-cell table-row".split()
)
_PRESERVE_WHITESPACE_VALUES = frozenset("break-spaces pre pre-line pre-wrap".split())
_INDENTS = {"blockquote": "  ", "dd": "  "}
_RENDERED_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, and the `title` and visible `text` extracted from the full `html` of each input row.

    Duplicate rows and null ids or URLs are preserved. A missing title is null, and a null or empty page has empty text.
    Malformed markup is repaired as in a browser. Other columns are ignored, and empty input produces no rows.
    """
    return pages.select(
        "page_id", "url", render_html_column(F.col("html")).alias("page")
    ).select("page_id", "url", "page.*")


def render_html_column(html: Column) -> Column:
    """Render an HTML column into a struct of the page's `title` and visible `text`."""
    return map_texts(html, _render_batch, "struct<title: string, text: string>")


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = Page(html)
    return page.title, "\n".join(_Layout(page.root.children).lines)


def _render_batch(pages: Sequence[bytes]) -> pa.Array:
    return pa.array(
        [render_page(html.decode(errors="replace")) for html in pages], _RENDERED_TYPE
    )


class _Layout:
    """Lays out nodes as text `lines`, collapsing whitespace and adjacent margins."""

    def __init__(self, nodes: Iterable[Element | str]):
        self.lines: list[str] = []
        self._inline: list[str] = []
        # `_lead` prefixes the next line and may contain list markers; `_indent` prefixes subsequent lines.
        self._lead = self._indent = ""
        self._wants_blank_line = self._preformatted = False
        self._next_numbers: list[int | None] = []
        self._flow(nodes)
        self._end_line()

    def _flow(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif (
                node.tag in _LINE_BREAK_TAGS
                or node.style.get("display") in _BLOCK_DISPLAYS
            ):
                is_sublist = node.tag in LIST_TAGS and self._next_numbers
                has_margin = node.tag in _MARGIN_TAGS and not is_sublist
                self._end_line(has_margin)
                self._block(node)
                self._end_line(has_margin)
            elif node.tag != "br":
                self._flow(node.children)
            elif self._preformatted:
                self._inline.append("\n")
            elif not self._end_line():
                self._wants_blank_line = True

    def _block(self, element: Element) -> None:
        was_preformatted = self._preformatted
        whitespace = element.style.get("white-space")
        self._preformatted = (
            was_preformatted
            or element.tag in _PREFORMATTED_TAGS
            or whitespace in _PRESERVE_WHITESPACE_VALUES
        )
        if element.tag == "table":
            self._emit(_render_table(element))
        elif element.tag == "li":
            self._indented(element, self._list_marker(element))
        elif element.tag in _INDENTS:
            self._indented(element, _INDENTS[element.tag])
        elif element.tag in LIST_TAGS:
            self._next_numbers.append(
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
            self._flow(element.children)
            self._next_numbers.pop()
        else:
            self._flow(element.children)
        if self._preformatted:
            self._end_line()
        self._preformatted = was_preformatted

    def _list_marker(self, item: Element) -> str:
        if not self._next_numbers or self._next_numbers[-1] is None:
            return "- "
        number = _parse_int_attribute(item, "value", self._next_numbers[-1])
        self._next_numbers[-1] = number + 1
        return f"{number}. "

    def _indented(self, element: Element, marker: str) -> None:
        prefix = self._lead
        indent = self._indent
        prev_line_count = len(self.lines)
        self._lead, self._indent = prefix + marker, indent + " " * len(marker)
        self._flow(element.children)
        self._end_line()
        self._lead, self._indent = (
            prefix if len(self.lines) == prev_line_count else indent
        ), indent

    def _end_line(self, has_margin: bool = False) -> bool:
        """Flush the buffered inline text and return whether anything was emitted."""
        text, self._inline = "".join(self._inline), []
        has_text = bool(text) and not text.isspace()
        if has_text:
            self._emit(
                text.strip("\n").split("\n")
                if self._preformatted
                else [" ".join(text.split())]
            )
        self._wants_blank_line |= has_margin
        return has_text

    def _emit(self, lines: Iterable[str]) -> None:
        for line in lines:
            if self._wants_blank_line and self.lines:
                self.lines.append("")
            self.lines.append((self._lead + line).rstrip())
            self._lead, self._wants_blank_line = self._indent, False


@dataclass(frozen=True)
class _Cell:
    first_column: int
    end_column: int
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render a table's caption and any other content outside its cells, followed by its rows with aligned columns."""
    non_cell_nodes, rows, rowspan_ends = [], [], {}
    for row_number, row in enumerate(_rows(table, non_cell_nodes)):
        cells, column = [], 0
        for node in row.children:
            if isinstance(node, str) or node.tag not in CELL_TAGS:
                non_cell_nodes.append(node)
                continue
            while rowspan_ends.get(column, 0) > row_number:
                column += 1
            end = column + min(
                max(_parse_int_attribute(node, "colspan", 1), 1), _MAX_SPAN
            )
            # Columns beyond the maximum table width are not aligned, so their spans do not need to be tracked.
            spanned_columns = range(column, min(end, MAX_TABLE_WIDTH))
            rowspan_ends |= dict.fromkeys(
                spanned_columns, row_number + _parse_int_attribute(node, "rowspan", 1)
            )
            cells.append(
                _Cell(column, end, list(filter(None, _Layout(node.children).lines)))
            )
            column = end
        rows.append(cells)
    positions = _column_positions(
        [cell for cells in rows for cell in cells if cell.lines]
    )
    return _Layout(non_cell_nodes).lines + [
        line for cells in rows for line in _render_row(cells, positions)
    ]


def _rows(group: Element, non_cell_nodes: list) -> Iterator[Element]:
    for node in group.children:
        if isinstance(node, Element) and node.tag == "tr":
            yield node
        elif isinstance(node, Element) and node.tag in ROW_GROUP_TAGS:
            yield from _rows(node, non_cell_nodes)
        else:
            non_cell_nodes.append(node)


def _column_positions(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset, placing it after all cells that end before it."""
    cells_by_end_column = {
        column: [] for cell in cells for column in (cell.first_column, cell.end_column)
    }
    for cell in cells:
        cells_by_end_column[cell.end_column].append(cell)
    positions, position = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_CELL_WIDTH)
            position = max(position, positions[cell.first_column] + width + _COLUMN_GAP)
        positions[column] = min(position, MAX_TABLE_WIDTH)
    return positions


def _render_row(cells: list[_Cell], positions: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    lines = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        for i, text in enumerate(cell.lines):
            padding = max(
                positions[cell.first_column] - widths[i], _COLUMN_GAP if lines[i] else 0
            )
            lines[i].append(" " * padding + text)
            widths[i] += padding + _display_width(text)
    return ["".join(parts) for parts in lines]


def _display_width(text: str) -> int:
    """Return the number of columns that the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in ("F", "W"))
        for character in text
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = element.attributes.get(attribute, "").strip()
    return int(digits) if digits.isdecimal() and len(digits) < 10 else default
