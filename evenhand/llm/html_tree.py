"""Parse real-world HTML into an element tree, inferring omitted tags.

Implements the parts of the WHATWG parsing rules that affect which text is shown and where: implied
tags, misnested and reopened formatting elements, and the termination of scripts, SVG and MathML.
The parser accepts any input and runs in linear time regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
SECTIONS = frozenset("tbody tfoot thead".split())
CELLS = frozenset("td th".split())
TABLE_FRAME = SECTIONS | {"table", "tr"}
TABLE_PARTS = SECTIONS | CELLS | {"caption", "tr"}
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Foreign content (SVG and MathML): root tags, elements that may contain HTML, and tags that end it.
FOREIGN = ("math", "svg")
HTML_INTEGRATION_POINTS = tuple(
    "annotation-xml desc foreignobject mi mn mo ms mtext title".split()
)
FOREIGN_BREAKOUT_TAGS = (
    (FORMATTING - {"a", "font"})
    | HEADINGS
    | frozenset(
        """blockquote body br center dd div dl dt embed head hr img li listing menu meta ol p pre ruby
    span sub sup table ul""".split()
    )
)

# Unclosed formatting does not propagate into or out of these elements.
FORMATTING_SCOPE = CELLS | {"caption", "object", "template"}

# Reopen only this many of the latest unclosed formatting tags, to avoid quadratic tree growth.
MAX_UNCLOSED = 16

# Scope boundaries: end tags do not match past these elements, and implied ones also stop at buttons.
END_TAG_SCOPE = ("caption", "object", "table", "td", "template", "th")
SCOPE = ("button", *END_TAG_SCOPE)

# Maps a start tag to the open elements it implicitly closes and the scope boundaries it stops at.
IMPLIED_ENDS = {
    "button": (("button",), SCOPE),
    "li": (("li",), (*SCOPE, *LISTS)),
    "dd": (("dd", "dt"), (*SCOPE, "dl")),
    "dt": (("dd", "dt"), (*SCOPE, "dl")),
    "option": (("option",), (*SCOPE, "select")),
    "optgroup": (("optgroup", "option"), (*SCOPE, "select")),
    "rp": (("rp", "rt"), (*SCOPE, "ruby")),
    "rt": (("rp", "rt"), (*SCOPE, "ruby")),
}

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RAW_TEXT_ENDS = {tag: re.compile(rf"(?ai)</{tag}(?=[\s/>])|\Z") for tag in RAW_TEXT}
SCRIPT_MARK = re.compile(r"(?ai)<!(?=--)|-->|</?script(?=[\s/>])")
CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:\]\]>|\Z)", re.DOTALL)
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None) -> None:
        self.tag, self.attributes = tag, attributes or {}
        self.children: list[Element | str] = []


def parse(source: str) -> tuple[Element, str | None, list[Element]]:
    """Return a page's body, title and style sheets. Head elements stay in the body, unrendered."""
    builder, pos = _TreeBuilder(), 0
    source = re.sub("\r\n?", "\n", source.removeprefix("\ufeff")).replace("\0", "")
    while markup := MARKUP.search(source, pos):
        builder.text(_unescape(source[pos : markup.start()]))
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            is_raw = tag in RAW_TEXT and not builder.in_foreign()
            element = builder.start(
                tag, _parse_attributes(markup["rest"]), markup["rest"].endswith("/")
            )
            if element and is_raw:
                content = source[pos : _raw_text_end(source, pos, tag)]
                escapable = tag in ("textarea", "title")
                element.children.append(_unescape(content) if escapable else content)
                pos += len(content)
        elif builder.in_foreign() and (cdata := CDATA.match(source, markup.start())):
            builder.text(cdata[1])
            pos = cdata.end()
    builder.text(_unescape(source[pos:]))
    title = builder.title and " ".join("".join(builder.title.children).split())
    return builder.body, title, builder.sheets


def _raw_text_end(source: str, start: int, tag: str) -> int:
    """Find where raw text ends, skipping the end tag of a script nested inside ``<!-- -->``."""
    if tag != "script":
        return RAW_TEXT_ENDS[tag].search(source, start).start()
    in_comment = in_nested_script = False
    for match in SCRIPT_MARK.finditer(source, start):
        if match[0] == "<!":
            in_comment = True
        elif match[0] == "-->":
            in_comment = in_nested_script = False
        elif not match[0].startswith("</"):
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return match.start()
    return len(source)


def _unescape(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with
    thousands of digits.
    """
    return html.unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of a duplicate name."""
    matches = ATTRIBUTE.findall(source)[::-1]
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid scanning it."""

    def __init__(self) -> None:
        self.body = Element("body")
        self.title: Element | None = None
        self.sheets: list[Element] = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        # Active formatting elements (no end tag seen yet) for each formatting scope.
        self._unclosed: list[list[Element]] = [[]]
        self._formatting_depths: dict[Element, int] = {}

    def in_foreign(self) -> int:
        """Return the depth of the enclosing SVG or MathML root, or 0 if HTML rules apply."""
        return self._innermost(FOREIGN, HTML_INTEGRATION_POINTS)

    def text(self, text: str) -> None:
        if text and not (self._open[-1].tag in TABLE_FRAME and text.isspace()):
            self._reopen_formatting()
            self._attach(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> Element | None:
        """Add an element after handling any implied tags, and return it if it remains open."""
        while tag in FOREIGN_BREAKOUT_TAGS and (depth := self.in_foreign()):
            self._close_from(depth)
        if tag in ("html", "body"):
            self.body.attributes = attributes | self.body.attributes
        if tag in ("html", "head", "body", "colgroup", "col"):
            return None
        if tag in TABLE_PARTS:
            if not self._innermost(("table",), ("template",)):
                return None
            self._make_room_in_table(tag)
        else:
            self._end_implied_by(tag)
            if tag not in BLOCKS and tag not in RAW_TEXT:
                self._reopen_formatting()

        element = Element(tag, attributes)
        if tag == "title" and not self.title and not self._innermost(FOREIGN):
            self.title = element
        if tag == "style" and not self._innermost(("template",)):
            self.sheets.append(element)
        self._attach(element)
        if tag in VOID_TAGS or (self_closing and (tag in FOREIGN or self.in_foreign())):
            return None
        if tag in FORMATTING and not self.in_foreign():
            self._unclosed[-1].append(element)
            del self._unclosed[-1][:-MAX_UNCLOSED]
        self._push(element)
        return element

    def end(self, tag: str) -> None:
        """Close an element and its descendants. Ignore unmatched end tags except ``br`` and ``p``."""
        if tag in FORMATTING and self._end_formatting(tag):
            return
        if tag in TABLE_PARTS or tag in ("table", "template"):
            depth = self._innermost(
                (tag,), () if tag == "template" else ("table", "template")
            )
        else:
            boundary_tags = SCOPE if tag == "p" else END_TAG_SCOPE
            depth = self._innermost(
                HEADINGS if tag in HEADINGS else (tag,), boundary_tags
            )
        is_inline = tag not in BLOCKS and tag not in SCOPE and tag not in TABLE_PARTS
        if depth and not (is_inline and depth < self._block_depths[-1]):
            self._close_from(depth)
        elif tag in ("br", "p") and self.start(tag, {}):
            self.end(tag)

    def _end_formatting(self, tag: str) -> bool:
        """Run the adoption agency algorithm and return whether ``tag`` had an unclosed element.

        Open blocks inside the formatting element are moved out of it and stay open. Their existing
        children are wrapped in a copy of the element to keep the formatting; later content is not.
        """
        unclosed = self._unclosed[-1]
        element = next(
            (element for element in reversed(unclosed) if element.tag == tag), None
        )
        depth = self._formatting_depths.get(element)
        if element is None or (depth and depth < self._innermost(END_TAG_SCOPE)):
            return element is not None
        unclosed.remove(element)
        if not depth:
            return True
        descendants = self._open[depth + 1 : self._block_depths[-1] + 1]
        self._close_from(depth)
        for parent, descendant in pairwise([element, *descendants]):
            if descendant.tag in BLOCKS:
                parent.children.pop()
        for descendant in descendants:
            if descendant.tag in BLOCKS:
                wrapper = Element(tag, element.attributes)
                wrapper.children, descendant.children = descendant.children, [wrapper]
                self._attach(descendant)
                self._push(descendant)
            elif descendant in unclosed:
                self._reopen(unclosed.index(descendant))
        return True

    def _reopen_formatting(self) -> None:
        """Reopen formatting elements that were implicitly closed by the end of a block."""
        unclosed = self._unclosed[-1]
        start = len(unclosed)
        while start and unclosed[start - 1] not in self._formatting_depths:
            start -= 1
        for index in range(start, len(unclosed)):
            self._reopen(index)

    def _reopen(self, index: int) -> None:
        original = self._unclosed[-1][index]
        self._unclosed[-1][index] = copy = Element(original.tag, original.attributes)
        self._attach(copy)
        self._push(copy)

    def _end_implied_by(self, tag: str) -> None:
        if tag in ("a", "nobr") and not self.in_foreign():
            self._end_formatting(tag)
        if tag in IMPLIED_ENDS:
            while depth := self._innermost(*IMPLIED_ENDS[tag]):
                self._close_from(depth)
        if tag in BLOCKS and (depth := self._innermost(("p",), SCOPE)):
            self._close_from(depth)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        if tag == "table" and self._open[-1].tag in TABLE_FRAME:
            self.end("table")

    def _make_room_in_table(self, tag: str) -> None:
        """Pop the stack to the table element that should contain ``tag``, opening it if omitted."""
        if tag in CELLS:
            parent_tags, implied_tag = ("tr",), "tr"
        elif tag == "tr":
            parent_tags, implied_tag = SECTIONS, "tbody"
        else:
            parent_tags, implied_tag = ("table",), "table"
        if depth := self._innermost(parent_tags, ("table",)):
            self._close_from(depth + 1)
        else:
            self.start(implied_tag, {})

    def _attach(self, child: Element | str) -> None:
        """Append a child to the current element.

        Table content outside any cell is attached to the table itself and rendered before the rows.
        """
        parent = self._open[-1]
        if parent.tag in TABLE_FRAME and (
            isinstance(child, str) or child.tag not in TABLE_PARTS
        ):
            parent = self._open[self._innermost(("table",))]
        parent.children.append(child)

    def _innermost(self, tags: Iterable[str], boundary_tags: Iterable[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
        return (
            0
            if depth and boundary_tags and self._innermost(boundary_tags) > depth
            else depth
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        if element.tag in BLOCKS:
            self._block_depths.append(len(self._open))
        elif element.tag in FORMATTING:
            self._formatting_depths[element] = len(self._open)
        elif element.tag in FORMATTING_SCOPE:
            self._unclosed.append([])
        self._open.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCKS:
                self._block_depths.pop()
            elif element.tag in FORMATTING:
                del self._formatting_depths[element]
            elif element.tag in FORMATTING_SCOPE:
                self._unclosed.pop()
