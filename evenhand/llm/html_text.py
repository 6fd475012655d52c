"""Extract the visible text from web pages, preserving its layout.

Paragraphs are separated by a blank line and other blocks by a line break. List items are indented
and bulleted or numbered, preformatted text keeps its whitespace, and table cells are aligned in
columns. All visible text is kept; boilerplate filtering is left to the quality rules.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from evenhand.llm.batches import map_texts
from evenhand.llm.expressions import text_or_empty, with_struct_fields
from evenhand.llm.html_styles import Styles
from evenhand.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    SECTIONS,
    TABLE_PARTS,
    Element,
    parse,
)

NON_RENDERED_TAGS = frozenset(
    """annotation annotation-xml audio canvas clippath datalist defs desc iframe metadata mphantom
    noembed noframes noscript rp script style symbol template title video""".split()
)
PREFORMATTED = frozenset("listing pre textarea xmp".split())
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | {"optgroup", "option"}
INDENTED = frozenset("blockquote dd".split())
BOXES = frozenset("button input li td th".split())

# Input types that do not display their value.
NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)

# Rendering order of table sections, regardless of their order in the source.
SECTION_ORDER = ("thead", "tbody", "tfoot")

# Fraction of a cell's unused width that is placed before its text, by alignment.
ALIGNMENTS = {"center": 0.5, "right": 1.0, "end": 1.0}

ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

GUTTER = 2

# Minimum padding budget, regardless of page length.
MIN_PADDING = 4096

COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*| [ \t\n\r\f]+")
INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


@dataclass(frozen=True)
class Layout:
    """Padding limits. They never drop text, and table rows always stay on separate lines.

    Attributes:
        max_indent: Maximum indentation of nested lists and quotations.
        max_column_width: Maximum column width. A wider cell shifts only the rest of its own row.
        max_table_depth: Maximum nesting depth of aligned tables. Cells in deeper tables are
            separated but not aligned.
        padding_factor: Budget for indentation and alignment, as a multiple of the page length.
            A table that would exceed it has its cells separated but not aligned. The output is
            thus at most ``padding_factor + 4`` times the page length, plus :data:`MIN_PADDING`.
    """

    max_indent: int = 40
    max_column_width: int = 80
    max_table_depth: int = 16
    padding_factor: int = 8


def extract_text(
    pages: DataFrame, html_col: str = "html", layout: Layout = Layout()
) -> DataFrame:
    """Add each page's ``title`` and visible ``text`` as columns, without a shuffle.

    Text is excluded if it is in a script, style, template, comment or closed dialog, under the
    ``hidden`` attribute, or under ``display: none`` or ``visibility: hidden`` in a ``style``
    attribute or an embedded style sheet; see :mod:`evenhand.llm.html_styles`. Displayed form
    field values are included, as is the collapsed content of ``details`` and ``select``.

    A null or empty page yields empty text, and a missing title is null. Malformed or truncated
    markup is repaired by the rules in :mod:`evenhand.llm.html_tree`. Each row is rendered
    independently and in full, so duplicate rows are preserved and an empty DataFrame stays empty.
    Existing ``title`` and ``text`` columns are overwritten, and other columns pass through.
    """
    render_page = partial(render, layout=layout)
    return with_struct_fields(
        pages,
        map_texts(text_or_empty(html_col), render_page, "title string, text string"),
    )


def render(page: bytes, layout: Layout = Layout()) -> tuple[str | None, str]:
    """Return the title and text of one UTF-8 encoded page.

    Each element's generator yields its children's generators onto a stack to avoid deep recursion.
    """
    body, title, sheets = parse(page.decode(errors="replace"))
    buffer = _TextBuffer(_PaddingBudget(layout, len(page)))
    stack = [_render_element(body, buffer, _Context(Styles(sheets)))]
    while stack:
        if child_renderer := next(stack[-1], None):
            stack.append(child_renderer)
        else:
            stack.pop()
    return title, "\n".join(buffer.finish())


class _Context(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    styles: Styles
    visible: bool = True
    preformatted: bool = False
    indent: int = 0
    alignment: float = 0.0
    markers: _ListMarkers | None = None
    table_depth: int = 0
    in_plain_row: bool = False


class _Cell(NamedTuple):
    """A table cell spanning the columns from ``first`` (inclusive) to ``end`` (exclusive)."""

    element: Element
    context: _Context
    first: int
    end: int
    alignment: float
    canvas: _TextBuffer


class _PaddingBudget:
    """A page's layout settings and remaining padding budget."""

    def __init__(self, layout: Layout, page_length: int) -> None:
        self.layout = layout
        self._left = MIN_PADDING + layout.padding_factor * page_length

    def spend(self, amount: int) -> bool:
        """Deduct ``amount`` if the budget covers all of it, and return whether it did."""
        within_budget = amount <= self._left
        self._left -= amount if within_budget else 0
        return within_budget


class _ListMarkers:
    """Generates the bullets or numbers for one list."""

    def __init__(self, owner: Element) -> None:
        self._kind = owner.attributes.get("type", "1") if owner.tag == "ol" else None
        self._step = -1 if "reversed" in owner.attributes else 1
        item_flags = (
            isinstance(child, Element) and child.tag == "li" for child in owner.children
        )
        self._next = _int_attribute(
            owner, "start", sum(item_flags) if self._step < 0 else 1
        )

    def take(self, item: Element) -> str:
        if self._kind is None:
            return "- "
        number = _int_attribute(item, "value", self._next)
        self._next = number + self._step
        numeral = _format_list_number(number, self._kind.lower())
        return f"{numeral.upper() if self._kind.isupper() else numeral}. "


class _TextBuffer:
    """Accumulates output lines, deferring spaces, blank lines and markers until text follows."""

    def __init__(self, padding: _PaddingBudget) -> None:
        self.padding, self.marker = padding, ""
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._space = self._blank_line = False

    def write(self, text: str, context: _Context) -> None:
        if context.preformatted:
            for line_number, line in enumerate(text.split("\n")):
                if line_number:
                    self.break_line()
                self._put(line, context.indent)
        else:
            text = COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._put(text.strip(" "), context.indent)
            self._space |= text.endswith(" ")

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        if self._parts or self._lines:
            self._lines.append("".join(self._parts).replace("\xa0", " ").rstrip(" "))
        self._parts = []

    def break_block(self, blank_line: bool = False) -> None:
        """Start the next text on a new line. Consecutive block breaks collapse into one."""
        if self._parts:
            self.break_line()
        self._blank_line |= blank_line

    def finish(self) -> list[str]:
        self.break_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _put(self, text: str, indent: int) -> None:
        if not text:
            return
        if not self._parts:
            if self._blank_line and self._lines and self._lines[-1]:
                self._lines.append("")
            indent = min(indent, self.padding.layout.max_indent)
            self._parts.append(
                self.marker.rjust(indent if self.padding.spend(indent) else 0)
            )
            self.marker, self._blank_line = "", False
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._space = False


def _render_element(
    element: Element, buffer: _TextBuffer, parent_context: _Context
) -> Iterator:
    tag = element.tag
    display, context = _compute_style(element, parent_context)
    if display == "none":
        return
    if tag == "br":
        buffer.break_line()
        return
    if tag in CELLS and context.in_plain_row:
        display = "inline"
    is_block = not display.startswith(("inline", "contents"))
    blank_line = tag in PARAGRAPHS and not (tag in LISTS and parent_context.markers)
    # Adjacent inline boxes, such as buttons or menu items, must not merge into one word.
    is_box = tag in BOXES or (
        tag in LINE_BREAKING_TAGS and display.startswith("inline-")
    )

    def write_separator() -> None:
        if is_block:
            buffer.break_block(blank_line)
        elif is_box:
            buffer.write(" ", parent_context)

    write_separator()
    marker = ""
    if tag in LISTS:
        context = context._replace(markers=_ListMarkers(element))
    elif tag in INDENTED:
        context = context._replace(indent=context.indent + GUTTER)
    elif tag == "li" and is_block:
        marker = (context.markers or _ListMarkers(element)).take(element)
        context = context._replace(indent=context.indent + len(marker))
        buffer.marker += marker
    elif (
        tag == "input"
        and element.attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
    ):
        buffer.write(
            element.attributes.get("value", "") if context.visible else "", context
        )

    rows = None
    if tag == "table" and context.table_depth < buffer.padding.layout.max_table_depth:
        rows = _table_rows(element, context, buffer.padding)
    elif tag == "table":
        context = context._replace(in_plain_row=True)
    for index, child in enumerate(element.children):
        if isinstance(child, Element):
            if rows is None or child.tag not in SECTIONS:
                yield _render_element(child, buffer, context)
        elif context.visible:
            strip_newline = index == 0 and tag in PREFORMATTED
            buffer.write(child.removeprefix("\n") if strip_newline else child, context)
        else:
            buffer.write(" ", context)
    if rows:
        yield from (
            _render_element(c.element, c.canvas, c.context) for row in rows for c in row
        )
        buffer.break_block()
        buffer.write(
            "\n".join(_format_table(rows, buffer.padding)),
            context._replace(preformatted=True),
        )

    buffer.marker = buffer.marker.removesuffix(marker)
    write_separator()


def _compute_style(element: Element, parent_context: _Context) -> tuple[str, _Context]:
    """Return an element's ``display`` value and the context its children inherit."""
    tag, attributes = element.tag, element.attributes
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if tag in NON_RENDERED_TAGS or "hidden" in attributes or is_closed_dialog:
        return "none", parent_context
    display = "block" if tag in LINE_BREAKING_TAGS else "inline"
    context = (
        parent_context._replace(preformatted=True)
        if tag in PREFORMATTED
        else parent_context
    )
    properties = parent_context.styles.of(element)
    if tag in TABLE_PARTS and "align" in attributes:
        properties.setdefault("text-align", attributes["align"].lower())
    for prop, value in properties.items():
        if prop == "display":
            display = value
        elif prop == "white-space":
            context = context._replace(preformatted=value.startswith("pre"))
        elif prop == "text-align":
            context = context._replace(alignment=ALIGNMENTS.get(value, 0.0))
        elif value in ("visible", "hidden", "collapse"):
            context = context._replace(visible=value == "visible")
    return display, context


def _table_rows(
    table: Element, context: _Context, padding: _PaddingBudget
) -> list[list[_Cell]]:
    """Assign each row's cells to columns, skipping those occupied by earlier rowspans."""
    table_context = context._replace(
        indent=0, markers=None, table_depth=context.table_depth + 1
    )
    sections = [
        pair
        for pair in _visible_children(table, table_context)
        if pair[0].tag in SECTIONS
    ]
    rows = []
    for section, section_context in sorted(
        sections, key=lambda pair: SECTION_ORDER.index(pair[0].tag)
    ):
        rowspans: list[tuple[int, int, float]] = []
        for row, row_context in _visible_children(section, section_context):
            # Each active rowspan leaves a gap in this row, which counts against the padding budget.
            rowspans = [
                span for span in rowspans if span[2] > len(rows) and padding.spend(1)
            ]
            pending_spans = sorted(rowspans, reverse=True)
            cells = []
            first = 0
            for cell, cell_context in _visible_children(row, row_context):
                while pending_spans and pending_spans[-1][0] <= first:
                    first = max(first, pending_spans.pop()[1])
                end = first + max(_int_attribute(cell, "colspan", 1), 1)
                rowspans.append(
                    (
                        first,
                        end,
                        len(rows) + (_int_attribute(cell, "rowspan", 1) or math.inf),
                    )
                )
                cells.append(
                    _Cell(
                        cell,
                        row_context,
                        first,
                        end,
                        cell_context.alignment,
                        _TextBuffer(padding),
                    )
                )
                first = end
            rows.append(cells)
    # Clamp colspans to the number of columns in the table.
    n_columns = max((row[-1].first + 1 for row in rows if row), default=0)
    return [
        [cell._replace(end=min(cell.end, n_columns)) for cell in row] for row in rows
    ]


def _visible_children(
    parent: Element, parent_context: _Context
) -> Iterator[tuple[Element, _Context]]:
    for child in parent.children:
        if isinstance(child, Element):
            display, context = _compute_style(child, parent_context)
            if display != "none":
                yield child, context


def _format_table(rows: list[list[_Cell]], padding: _PaddingBudget) -> Iterator[str]:
    """Yield the lines of a table, aligning cells in columns if the padding budget allows."""
    starts = _column_starts(rows, padding.layout.max_column_width)
    lines: list[list[tuple[int, int, str]]] = []
    for row in rows:
        row_lines = defaultdict(list)
        for cell in row:
            for line_number, text in enumerate(cell.canvas.finish()):
                segments, width = row_lines[line_number], _display_width(text)
                if text:
                    unused_width = max(
                        starts[cell.end] - starts[cell.first] - GUTTER - width, 0
                    )
                    segments.append(
                        (
                            starts[cell.first] + int(unused_width * cell.alignment),
                            width,
                            text,
                        )
                    )
        lines += row_lines.values()
    align_columns = padding.spend(
        sum(segments[-1][0] for segments in lines if segments)
    )
    for segments in lines:
        parts, line_width = [], 0
        for start, width, text in segments:
            gap = max(
                start - line_width if align_columns else 0, GUTTER if parts else 0
            )
            parts += [" " * gap, text]
            line_width += gap + width
        yield "".join(parts)


def _column_starts(rows: list[list[_Cell]], max_width: int) -> dict[int, int]:
    """Compute each column's start offset from the widths of the cells that end before it."""
    starts, offset = {0: 0}, 0
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.end
    ):
        if lines := cell.canvas.finish():
            width = min(max(map(_display_width, lines)), max_width)
            offset = max(offset, starts[cell.first] + width + GUTTER)
        starts[cell.end] = offset
    return starts


def _display_width(text: str) -> int:
    """Return the display width, counting 2 for a wide character and 0 for a combining mark."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list number as letters (``a``) or Roman numerals (``i``), falling back to digits."""
    numeral = ""
    if list_type == "a":
        while number > 0:
            number, letter_idx = divmod(number - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_idx] + numeral
    elif list_type == "i" and 0 < number < 4000:
        for symbol, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return numeral or str(number)


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
