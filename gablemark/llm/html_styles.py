"""Resolve the CSS properties that affect text rendering from a page's embedded stylesheets and inline styles.

Only simple selectors are matched: a tag, a class, an id, or a tag with a class or id. Conditional rules, such as those
that depend on ancestors, hover state or screen size, can show an element but never hide it, so no text is lost to them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count

# Also match comments and elements whose content is not markup, so that stylesheets inside them are skipped.
_STYLESHEET_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(noscript|script|style|template|textarea|xmp)(?=[\s>])([^>]*+)>?(.*?)(?:</\1|\Z))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+|)([.#][\w-]++|)")
_ARGUMENTS = re.compile(r"\([^)]*+\)?|\[[^\]]*+\]?")

_HIDDEN_VALUES = frozenset("collapse hidden none".split())
_VISIBLE_DEFAULTS = {"display": "inline", "visibility": "visible"}
_UNIVERSAL_SELECTOR = ""

# Cascade precedence: `!important` first, then higher specificity, then later source order.
_SELECTOR_SPECIFICITY = {"": 0, ".": 2, "#": 4}
_DOUBTFUL_WEIGHT, _INLINE_WEIGHT = 6, 7


class Styles:
    """CSS rules from all `style` elements in a page. External stylesheets are not fetched."""

    def __init__(self, html: str):
        self._declared = defaultdict(dict)
        self._order = count()
        for tag, attributes, stylesheet in _STYLESHEET_PATTERN.findall(html):
            if tag.lower() == "style":
                for selectors, block, is_nested in _parse_css_rules(stylesheet):
                    self._add(
                        selectors, block, is_nested or "media" in attributes.lower()
                    )

    def of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return any `display`, `visibility` and `white-space` values declared for an element, ignoring inheritance."""
        matched = []
        if self._declared:
            names = [
                "",
                "#" + attributes.get("id", ""),
                *("." + name for name in attributes.get("class", "").split()),
            ]
            for selector in (
                prefix + name for prefix in (_UNIVERSAL_SELECTOR, tag) for name in names
            ):
                matched += self._declared.get(selector, {}).values()
        if "style" in attributes:
            matched += self._declarations(attributes["style"], _INLINE_WEIGHT)
        return {name: value for *_, name, value in sorted(matched)}

    def _declarations(self, block: str, specificity: int) -> list[tuple]:
        """Return each property's highest-precedence declaration as (important, specificity, order, property, value)."""
        parsed = _DECLARATION.findall(block.lower())
        ranked = sorted(
            (bool(important), specificity, next(self._order), name, value)
            for name, value, important in parsed
        )
        return list({declaration[-2]: declaration for declaration in ranked}.values())

    def _add(self, selectors: str, block: str, is_conditional: bool) -> None:
        for important, _, order, name, value in self._declarations(block, 0):
            for selector in map(str.strip, _ARGUMENTS.sub("()", selectors).split(",")):
                subject = _SIMPLE_SELECTOR.match(re.split(r"[\s>+~]", selector)[-1])
                tag, qualifier = subject.groups()
                if selector and subject[0] == selector and not is_conditional:
                    declaration = (
                        important,
                        _SELECTOR_SPECIFICITY[qualifier[:1]] + bool(tag),
                        order,
                        name,
                        value,
                    )
                elif name in _VISIBLE_DEFAULTS and value not in _HIDDEN_VALUES:
                    declaration = (
                        important,
                        _DOUBTFUL_WEIGHT,
                        order,
                        name,
                        _VISIBLE_DEFAULTS[name],
                    )
                else:
                    continue
                declared = self._declared[tag.lower() + qualifier]
                declared[name] = max(declaration, declared.get(name, ()))


def _parse_css_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block and whether it is nested, for example in a media query."""
    tokens = re.split(r"([{}])", _COMMENT_OR_STRING.sub("", stylesheet))
    rule_stack = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            rule_stack.append(text.rpartition(";")[2])
        elif rule_stack:
            yield rule_stack.pop(), text, bool(rule_stack)
