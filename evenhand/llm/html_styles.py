"""Resolve the rules in a page's embedded style sheets that control text visibility and layout.

Supported selectors are a tag, class or id, or a tag combined with a class or id. Any other rule,
such as one with a descendant selector or media query, never hides text. If such a rule might make
an element visible, the style sheets do not hide that element either.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from evenhand.llm.html_tree import Element

HIDDEN_VALUES = frozenset({"none", "hidden", "collapse"})

COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DECLARATION = re.compile(
    r"(?:^|;)\s*(display|text-align|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
SIMPLE_SELECTOR = re.compile(r"([\w-]*)((?:[.#][\w-]+)?)")
ARGUMENT = re.compile(r"\([^()]*\)|\[[^\[\]]*\]")
NAME = re.compile(r"^[\w-]+|[.#][\w-]+")

# Specificity by selector prefix. A tag adds 1, and a ``style`` attribute outranks every selector.
SPECIFICITY = {"": 0, ".": 2, "#": 4}
INLINE_SPECIFICITY = 6


class _CascadeValue(NamedTuple):
    """A declared property value, ordered by cascade precedence: the greater tuple wins."""

    important: bool
    specificity: int
    order: int
    key: str
    value: str


class Styles:
    """CSS rules indexed by selector, so lookup cost per element does not depend on sheet size."""

    def __init__(self, sheets: Iterable[Element]) -> None:
        self._order = count()
        self._rules: dict[str, dict[str, _CascadeValue]] = defaultdict(dict)
        # A page that hides its whole body does so only until a script has run.
        self._may_show = defaultdict(set, body={"display", "visibility"})
        for sheet in sheets:
            unconditional = sheet.attributes.get("media", "").lower() in (
                "",
                "all",
                "screen",
            )
            self._read(
                "".join(part for part in sheet.children if isinstance(part, str)),
                unconditional,
            )

    def of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set by a sheet or the ``style`` attribute."""
        tag, attributes = element.tag, element.attributes
        if not self._rules and "style" not in attributes:
            return {}
        qualifiers = [f".{name}" for name in attributes.get("class", "").split()]
        qualifiers.append(f"#{attributes.get('id', '')}")
        selectors = [
            "*",
            tag,
            *qualifiers,
            *(tag + qualifier for qualifier in qualifiers),
        ]
        maybe_visible = {
            prop for selector in selectors for prop in self._may_show.get(selector, ())
        }
        declarations = [
            decl
            for selector in selectors
            for decl in self._rules.get(selector, {}).values()
        ]
        declarations = [
            decl
            for decl in declarations
            if not (decl.value in HIDDEN_VALUES and decl.key in maybe_visible)
        ]
        for prop, (important, value) in _parse_declarations(
            attributes.get("style", "")
        ).items():
            declarations.append(
                _CascadeValue(important, INLINE_SPECIFICITY, 0, prop, value)
            )
        return {decl.key: decl.value for decl in sorted(declarations)}

    def _read(self, source: str, unconditional: bool) -> None:
        parts = re.split(r"([{}])", COMMENT.sub("", source))
        open_rules = []
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                open_rules.append(text.rpartition(";")[2])
            elif open_rules:
                selectors = open_rules.pop()
                declarations = _parse_declarations(text)
                for selector in (
                    ARGUMENT.sub("()", selectors).split(",") if declarations else ()
                ):
                    self._add(
                        selector.strip(), declarations, unconditional and not open_rules
                    )

    def _add(
        self,
        selector: str,
        declarations: dict[str, tuple[bool, str]],
        unconditional: bool,
    ) -> None:
        if unconditional and (match := SIMPLE_SELECTOR.fullmatch(selector)):
            tag, qualifier = match[1].lower(), match[2]
            rule = self._rules[tag + qualifier]
            specificity = SPECIFICITY[qualifier[:1]] + bool(tag)
            for prop, (important, value) in declarations.items():
                decl = _CascadeValue(
                    important, specificity, next(self._order), prop, value
                )
                rule[prop] = max(decl, rule.get(prop, decl))
        else:
            subject = re.split(r"[\s>+~]", selector)[-1]
            name = (NAME.findall(subject) or ["*"])[-1]
            name = name if name[0] in ".#" else name.lower()
            visible_props = (
                prop
                for prop, (_, value) in declarations.items()
                if value not in HIDDEN_VALUES
            )
            self._may_show[name].update(visible_props)


def _parse_declarations(source: str) -> dict[str, tuple[bool, str]]:
    """Map each property to its last ``(important, value)``, preferring ``!important`` values."""
    matches = sorted(
        DECLARATION.findall(source.lower()), key=lambda groups: bool(groups[2])
    )
    return {prop: (bool(important), value) for prop, value, important in matches}
