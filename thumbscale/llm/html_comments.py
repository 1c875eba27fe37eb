"""Detect reader comments from page structure when class and id attributes do not identify them.

A long comment thread can contain more prose than the article itself, so it must be excluded before content scoring.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

from thumbscale.llm.html_tree import HEADINGS, Element, Page

Line = tuple[Element, str]

# Matches the heading of a comment thread.
COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments|responses|replies|kommentare|commentaires|comentarios)( \(\d+\))?"
    r"|(1|one) (comment|response|reply)|leave a (comment|reply)",
    re.IGNORECASE,
)
# Matches a short line at the start or end of a post: an author attribution, relative timestamp or reply link.
_COMMENT_BYLINE_PATTERN = re.compile(
    r"\b(wrote|says|replied|commented|schrieb|sagt|a écrit|escribió|dice) ?:$"
    r"|\b\d+ (minute|hour|day|week|month|year)s? ago($| [^\w\s])|^(reply|antworten|répondre|responder)$",
    re.IGNORECASE,
)
_SHORT_LINE_CHARS = 60
_PROSE_TAGS = HEADINGS | {"p", "pre", "table"}


def mark_comment_lines(page: Page, lines: Sequence[Line]) -> list[bool]:
    """Return whether each line, given as a (block element, text) pair, belongs to a reader comment.

    Comments follow the article, so only elements that start after both the title and the first prose line are marked.
    """
    outline = _Outline(page, lines)
    title_index = next(
        (i for i, (element, _) in enumerate(lines) if element.tag == "h1"), 0
    )
    content_start = max(
        title_index, next((i for i, line in enumerate(lines) if _is_prose(line)), 0)
    )
    depth_changes = [0] * (len(lines) + 1)
    for element in chain(
        outline.signed_posts(), outline.captioned_threads(), outline.inner_articles()
    ):
        if outline.first[element] > content_start:
            depth_changes[outline.first[element]] += 1
            depth_changes[outline.last[element] + 1] -= 1
    return [depth > 0 for depth in accumulate(depth_changes[:-1])]


def _is_prose(line: Line) -> bool:
    element, text = line
    return element.tag not in HEADINGS and len(text) > _SHORT_LINE_CHARS


class _Outline:
    """An index of the elements that contain text, with their ``first`` and ``last`` line numbers and ``children``."""

    def __init__(self, page: Page, lines: Sequence[Line]) -> None:
        self._page, self._lines = page, lines
        self.first = self._earliest(range(len(lines)))
        self.last = self._earliest(range(len(lines) - 1, -1, -1))
        self.children: dict[Element, list[Element]] = defaultdict(list)
        for element in page.elements[1:]:
            if element in self.first:
                self.children[page.elements[element.parent]].append(element)

    def signed_posts(self) -> Iterator[Element]:
        """Yield siblings with a leading or trailing byline, if at least two share the same tag and first class."""
        for siblings in self.children.values():
            posts_by_selector = defaultdict(list)
            for element in filter(
                self._is_signed, siblings if len(siblings) > 1 else ()
            ):
                posts_by_selector[
                    (element.tag, *element.attributes.get("class", "").split()[:1])
                ].append(element)
            yield from (
                post
                for posts in posts_by_selector.values()
                if len(posts) > 1
                for post in posts
            )

    def captioned_threads(self) -> Iterator[Element]:
        """Yield headings such as "3 comments" and the containers that follow them.

        A heading followed by paragraphs starts a regular section instead.
        """
        for siblings in self.children.values():
            heading = None
            for element in siblings:
                if element.tag in HEADINGS and COMMENT_HEADING_PATTERN.fullmatch(
                    self._lines[self.first[element]][1]
                ):
                    heading = element
                elif element.tag in _PROSE_TAGS:
                    heading = None
                elif heading is not None:
                    yield from (heading, element)

    def inner_articles(self) -> Iterator[Element]:
        """Yield each ``<article>`` nested in one with its own title and prose, HTML's suggested markup for comments."""
        nearest_article: dict[Element, Element | None] = {}
        for parent, siblings in self.children.items():
            nearest_article.update(
                (
                    child,
                    child if child.tag == "article" else nearest_article.get(parent),
                )
                for child in siblings
            )
        titled_articles = {
            nearest_article.get(element)
            for element, _ in self._lines
            if element.tag == "h1"
        }
        main_articles = titled_articles.intersection(
            nearest_article.get(line[0]) for line in self._lines if _is_prose(line)
        ) - {None}
        for parent, siblings in self.children.items():
            if nearest_article.get(parent) in main_articles:
                yield from (
                    child
                    for child in siblings
                    if child.tag == "article" and child not in titled_articles
                )

    def _is_signed(self, element: Element) -> bool:
        first = self.first[element]
        last = self.last[element]
        if first == last or self._lines[first][0].tag in ("h1", "h2"):
            return False
        byline_candidates = (self._lines[i][1] for i in (first, first + 1, last))
        return any(
            len(text) <= _SHORT_LINE_CHARS and _COMMENT_BYLINE_PATTERN.search(text)
            for text in byline_candidates
        )

    def _earliest(self, line_indices: range) -> dict[Element, int]:
        line_by_element: dict[Element, int] = {}
        for i in line_indices:
            element = self._lines[i][0]
            while element not in line_by_element:
                line_by_element[element], element = (
                    i,
                    self._page.elements[element.parent],
                )
        return line_by_element
