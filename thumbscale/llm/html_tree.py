"""Parse possibly malformed HTML into elements and text blocks in a single non-recursive pass."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
# These tags only affect formatting and are often misnested, so they are omitted from the tree.
_STYLE_TAGS = frozenset("b big em font i nobr s strike strong tt u".split())
# The content of raw text elements is neither parsed as markup nor emitted as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Every alternative can terminate at end of input, so a failed match is never retried and the scan stays linear.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``parent`` is an index into ``Page.elements``, where parents precede their children."""

    tag: str
    attributes: dict[str, str]
    parent: int


@dataclass
class Page:
    """A parsed page: elements in document order (root at index 0) and blocks of (element index, text) runs."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", {}, 0)])
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


def parse(markup: str) -> Page:
    """Parse HTML, inferring missing end tags as a browser would and ignoring unmatched ones."""
    builder = _TreeBuilder()
    for kind, value, attributes in _tokens(markup):
        if kind == "text":
            builder.add_text(_decode_entities(value))
        elif value in ("html", "head", "body"):
            builder.end_block()
        elif kind == "start":
            builder.start(value, attributes)
        else:
            builder.end(value)
    return builder.page


def _tokens(markup: str) -> Iterator[tuple[str, str, str]]:
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            yield "text", markup[position : match.start()], ""
        position = match.end()
        slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _STYLE_TAGS:
            continue
        if tag not in _RAW_TEXT_END_PATTERNS:
            yield "end" if slash else "start", tag, attributes
        elif not slash and not _is_self_closing(attributes):
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
    if position < len(markup):
        yield "text", markup[position:], ""


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash. A slash ending an unquoted value, as in ``src=/lib/``, is part of the value."""
    return attributes[-2:] in ("/", " /", '"/', "'/")


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to eight digits, already outside the Unicode range, to avoid Python's integer string conversion limit.
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text
        )
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        self.page.blocks[-1].append((self._open[-1], text))

    def end_block(self) -> None:
        if self.page.blocks[-1]:
            self.page.blocks.append([])

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br" and self._depths["p"]:
                self._close(("p",), ("button", "object", "template"))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS or _is_self_closing(attributes):
            return
        parsed_attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.page.elements.append(Element(tag, parsed_attributes, self._open[-1]))
        self._depths[tag].append(len(self._open))
        self._open.append(len(self.page.elements) - 1)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tuple(HEADINGS) if tag in HEADINGS else (tag,), ())

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                tag = self.page.elements[self._open.pop()].tag
                self._depths[tag].pop()
                if tag in BLOCK_TAGS:
                    self.end_block()
