"""Extract the main article text from a web page by scoring its DOM tree.

Boilerplate is detected by tag, role, class and id, and user comments also by their structure. Each remaining paragraph
adds a score based on its length and comma count to its ancestors, and each container's score is penalised by its link
density. The highest-scoring container is kept, along with any siblings that also look like article content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame

from thumbscale.llm.frames import apply_text_udf, with_struct_fields
from thumbscale.llm.html_comments import COMMENT_HEADING_PATTERN, mark_comment_lines
from thumbscale.llm.html_tree import BLOCK_TAGS, HEADINGS, Element, Page, parse

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Class and id tokens that indicate boilerplate, layout and article content, respectively. Layout tokens are
# ambiguous because they may also describe the whole page, as in "has-sidebar".
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright discussion disqus gdpr login modal newsletter notice pager
    pagination paywall popup promo recommended related replies reply respond share sharing signup social sponsor
    sponsored subscribe teaser toolbar trending""".split()
)
_LAYOUT_NAMES = frozenset(
    "aside foot footer header masthead menu nav navbar navigation side sidebar widget".split()
)
_ARTICLE_NAMES = frozenset(
    "article blog body content entry main post prose story text".split()
)
# Classes such as "has-comments" or "comments-open" describe an element's state, not its type.
_STATE_CLASS_PATTERN = re.compile(
    "(has|with|no|is|tag|category)-.*|.*-(enabled|disabled|free)|comments-(open|closed)"
)
# Matches a name concatenated with a location prefix or component suffix, as in "sitefooter" and "cookiebanner".
_COMPOUND_NAME_PATTERN = re.compile(
    "(?:site|page|main|top|bottom|left|right|user|reader)?"
    f"({'|'.join(sorted(_BOILERPLATE_NAMES | _LAYOUT_NAMES))})"
    "(?:area|banner|bar|block|box|buttons|container|form|links|list|notice|posts|section|thread|wrap|wrapper)?"
)

# Text in these tags is scored as a paragraph of the enclosing container.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure header hgroup li ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
# Ignore letters interleaved with digits, as in the auto-generated name "c3ad9f".
_NAME_PATTERN = re.compile("(?<![A-Za-z0-9])([A-Za-z]+)[0-9]{0,3}(?![A-Za-z0-9])")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# Matches the first line of a comment, related-content or advert section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    rf"{COMMENT_HEADING_PATTERN.pattern}|related (articles|posts|stories)|advertisement|sponsored|anzeige|publicité|publicidad",
    re.IGNORECASE,
)
_SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's score added to its container and each successive ancestor container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_FACTOR = 2
_TITLE_POINTS = 2
# Minimum score for keeping a dissimilar sibling, as a fraction of the best container's score.
_MIN_SIBLING_SCORE_RATIO = 0.5
_FULL_PARAGRAPH_CHARS = 25
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace the ``text`` column with each page's article text, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. A ``<br>`` ends a block. Article
    headings are included. Null and boilerplate-only pages produce an empty string. Score ties go to the first
    container. Pages are processed independently within each partition, so there is no shuffle and duplicate rows
    get identical text.
    """
    return with_struct_fields(
        pages,
        apply_text_udf(
            lambda markup: {"text": extract_page_text(markup)}, "text string", html_col
        ),
    )


def extract_page_text(markup: str) -> str:
    page = parse(markup.removeprefix("\ufeff"))
    for exemptions in _iter_fallback_exemptions(page):
        nodes, blocks = _build_nodes_and_blocks(page, exemptions)
        if any(
            len(block.text) - block.link_chars >= _FULL_PARAGRAPH_CHARS
            or block.owner.marked
            for block in blocks
        ):
            break
    if not blocks:
        return ""
    comment_mask = mark_comment_lines(
        page, [(block.owner.element, block.text) for block in blocks]
    )
    blocks = [
        block
        for block, is_comment in zip(blocks, comment_mask, strict=True)
        if not is_comment
    ]
    _score_nodes(nodes, blocks)
    _mark_content_nodes(nodes)
    return "\n".join(block.text for block in blocks if block.owner.kept)


@dataclass(eq=False, slots=True)
class _Node:
    element: Element
    parent: _Node | None
    # The nearest block element and the nearest paragraph container. Either may be the node itself.
    owner: _Node | None = None
    container: _Node | None = None
    # Whether the node is inside an <article> or <main>, boilerplate, a header or a link, respectively.
    marked: bool = False
    furniture: bool = False
    in_header: bool = False
    in_link: bool = False
    article_like: bool = False
    # Whether one of the node's own paragraphs is an <h1>, and whether it is under a heading such as "Comments".
    headed: bool = False
    captioned: bool = False
    points: float = 0.0
    kept: bool = False
    # Aggregates over the node and its descendants.
    titled: bool = False
    first_line: str | None = None
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    most_points: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        boosts = self.article_like + self.marked + self.headed - 3 * self.captioned
        return self.points * (1 - self.link_density()) * _ARTICLE_FACTOR**boosts


@dataclass(slots=True)
class _Block:
    owner: _Node
    text: str
    link_chars: int


@dataclass(frozen=True)
class _BoilerplateExemptions:
    """Indices of elements exempt from name-based, layout-based or all boilerplate checks, respectively.

    ``trusted`` elements are only traversed to reach the article markup inside them. Their other text is excluded.
    """

    around_article: Set[int]
    around_most_text: Set[int] = frozenset()
    trusted: Set[int] = frozenset()


def _iter_fallback_exemptions(page: Page) -> Iterator[_BoilerplateExemptions]:
    """Yield increasingly permissive boilerplate exemptions, to be tried in order until an article is found.

    The last handles article markup that contains most of the text but is inside an unclosed menu or behind a dialog.
    """
    article_wrappers = _find_article_wrappers(page)
    yield _BoilerplateExemptions(article_wrappers)
    text_wrappers = _find_main_text_wrappers(page)
    yield _BoilerplateExemptions(article_wrappers, text_wrappers)
    article_indices = [
        index
        for index, element in enumerate(page.elements)
        if _has_article_markup(element)
    ]
    if article_indices and article_indices[0] in text_wrappers:
        innermost = max(text_wrappers.intersection(article_indices))
        path = {index for index in text_wrappers if index <= innermost}
        if not any(
            _get_name_tokens(page.elements[index]) & {"comment", "comments"}
            for index in path
        ):
            yield _BoilerplateExemptions(article_wrappers | path, text_wrappers, path)


def _get_role(element: Element) -> str:
    return element.attributes.get("role", "").lower()


def _has_article_markup(element: Element) -> bool:
    has_article_attribute = (
        _get_role(element) in ("main", "article")
        or element.attributes.get("itemprop") == "articleBody"
    )
    return has_article_attribute or element.tag in ("article", "main")


def _find_article_wrappers(page: Page) -> set[int]:
    """Return the indices of elements that clearly wrap the article regardless of name, such as a page-wide form."""
    title_ancestors: set[int] = set()
    for index, element in enumerate(page.elements):
        if element.tag in ("h1", "main"):
            _add_ancestor_path(page, index, title_ancestors)
    article_indices = [
        index for index in title_ancestors if _has_article_markup(page.elements[index])
    ]
    if not article_indices:
        return title_ancestors & _find_main_text_wrappers(page)
    path: set[int] = set()
    _add_ancestor_path(page, min(article_indices), path)
    return path


def _add_ancestor_path(page: Page, index: int, path: set[int]) -> None:
    while index not in path:
        path.add(index)
        index = page.elements[index].parent


def _find_main_text_wrappers(page: Page) -> set[int]:
    """Return the indices of elements that contain multiple paragraphs and over half of the page's text."""
    char_counts = [0] * len(page.elements)
    paragraph_counts = [int(element.tag == "p") for element in page.elements]
    for index, text in (run for block in page.blocks for run in block):
        char_counts[index] += len(text.strip())
    for index in range(len(char_counts) - 1, 0, -1):
        char_counts[page.elements[index].parent] += char_counts[index]
        paragraph_counts[page.elements[index].parent] += paragraph_counts[index]
    return {
        index
        for index, n_chars in enumerate(char_counts)
        if 2 * n_chars > char_counts[0] and paragraph_counts[index] > 1
    }


def _get_name_tokens(element: Element) -> set[str]:
    labels = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    return set().union(*map(_tokenize_label, labels))


@lru_cache(maxsize=4096)
def _tokenize_label(label: str) -> frozenset[str]:
    names = (
        [] if _STATE_CLASS_PATTERN.fullmatch(label) else _NAME_PATTERN.findall(label)
    )
    words = {
        word.lower()
        for name in names
        for word in (name, *_CAMEL_CASE_BOUNDARY.split(name))
    }
    return frozenset(
        words
        | {match[1] for match in map(_COMPOUND_NAME_PATTERN.fullmatch, words) if match}
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _get_role(element) in _BOILERPLATE_ROLES
        or attributes.get("itemprop") == "comment"
        or attributes.get("class") in ("hidden", "hide", "d-none")
        or not _SCREEN_READER_CLASSES.isdisjoint(attributes.get("class", "").split())
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _make_child_node(
    parent: _Node, element: Element, index: int, exemptions: _BoilerplateExemptions
) -> _Node:
    node = _Node(element, parent, furniture=True)
    tag = element.tag
    if parent.furniture or (
        (tag in _BOILERPLATE_TAGS or _is_hidden(element))
        and index not in exemptions.trusted
    ):
        return node
    wraps_article = index in exemptions.around_article
    wraps_main_text = index in exemptions.around_most_text
    # Heading ids are usually slugs of the heading text, and classes in code blocks are only for syntax highlighting.
    names = (
        set()
        if tag in HEADINGS or parent.owner.element.tag == "pre"
        else _get_name_tokens(element)
    )
    is_header = tag == "header" or "header" in names
    is_article_header = is_header and (
        parent.marked or parent.article_like or bool(names & _ARTICLE_NAMES)
    )
    is_layout = tag in ("form", "header") or bool(names & _LAYOUT_NAMES)
    is_likely_boilerplate = bool(names & _BOILERPLATE_NAMES) or (
        is_layout and not wraps_main_text and not is_article_header
    )
    node.furniture = is_likely_boilerplate and not wraps_article
    node.in_header = parent.in_header or (
        is_header and not wraps_article and not wraps_main_text
    )
    node.marked = parent.marked or _has_article_markup(element)
    node.article_like = _has_article_markup(element) or bool(names & _ARTICLE_NAMES)
    node.n_links = int(
        tag == "a" and "href" in element.attributes and not node.furniture
    )
    node.in_link = parent.in_link or node.n_links > 0
    node.owner = node if tag in BLOCK_TAGS else parent.owner
    node.container = (
        node if tag in BLOCK_TAGS and tag not in _PARAGRAPH_TAGS else parent.container
    )
    return node


def _build_nodes_and_blocks(
    page: Page, exemptions: _BoilerplateExemptions
) -> tuple[list[_Node], list[_Block]]:
    """Return one node per element and the non-boilerplate text blocks. Within headers, only headings are kept."""
    root = _Node(page.elements[0], None)
    root.owner = root.container = root
    nodes = [root]
    for index, element in enumerate(page.elements[1:], 1):
        nodes.append(
            _make_child_node(nodes[element.parent], element, index, exemptions)
        )
    blocks = []
    for block in page.blocks:
        content_runs = [
            (nodes[index], text) for index, text in block if not nodes[index].furniture
        ]
        if text := " ".join("".join(text for _, text in content_runs).split()):
            owner = content_runs[0][0].owner
            if (owner.marked or not exemptions.trusted) and (
                not owner.in_header or owner.element.tag in HEADINGS
            ):
                link_chars = sum(
                    len(" ".join(text.split()))
                    for node, text in content_runs
                    if node.in_link
                )
                blocks.append(_Block(owner, text, link_chars))
    return nodes, blocks


def _score_nodes(nodes: list[_Node], blocks: list[_Block]) -> None:
    for block in blocks:
        owner, length = block.owner, len(block.text)
        owner.titled = owner.element.tag == "h1"
        owner.container.headed |= owner.titled
        owner.n_blocks += 1
        owner.chars += length
        owner.link_chars += block.link_chars
        _propagate_first_line(owner, block.text)

        n_commas = sum(map(block.text.count, ",，、،"))
        points = (
            min(length / _FULL_PARAGRAPH_CHARS, 1) ** 2 * (1 + n_commas) + length / 100
        )
        container = owner.container
        for weight in _ANCESTOR_WEIGHTS:
            container.points += weight * (points + _TITLE_POINTS * owner.titled)
            if container.parent is None:
                break
            container = container.parent.container
    for node in reversed(nodes[1:]):
        node.most_points = max(node.most_points, node.points)
        parent = node.parent
        parent.most_points = max(parent.most_points, node.most_points)
        parent.titled |= node.titled
        parent.n_blocks += node.n_blocks
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.n_links += node.n_links


def _propagate_first_line(node: _Node | None, line: str) -> None:
    while node is not None and node.first_line is None:
        node.first_line, node = line, node.parent


def _mark_content_nodes(nodes: list[_Node]) -> None:
    """Set ``kept`` on the best container, its article siblings and their descendants, skipping boilerplate sections."""
    children: dict[_Node, list[_Node]] = defaultdict(list)
    for node in nodes[1:]:
        has_boilerplate_heading = node.chars > 0 and _has_boilerplate_heading(node)
        node.captioned = node.parent.captioned or has_boilerplate_heading
        if node.chars and not has_boilerplate_heading and not _is_link_list(node):
            children[node.parent].append(node)
    for part in _find_article_parts(
        max((node for node in nodes if node.points), key=_Node.score), children
    ):
        part.kept = True
    for node in nodes:
        for child in children[node] if node.kept else ():
            child.kept = True


def _find_article_parts(best: _Node, children: dict[_Node, list[_Node]]) -> list[_Node]:
    """Return the best container and its article siblings, expanding to the parent when all siblings qualify."""
    enclosing = best
    while enclosing is not None and enclosing.element.tag != "article":
        enclosing = enclosing.parent
    best = enclosing or best
    while best in (siblings := children[best.parent]):
        best_index = siblings.index(best)
        parts = [
            node
            for i, node in enumerate(siblings)
            if i == best_index or _is_article_sibling(node, best, before=i < best_index)
        ]
        has_other_text = best.parent.n_blocks > sum(part.n_blocks for part in parts)
        if len(parts) < len(siblings) or (
            has_other_text and (best.titled or best.parent.parent is None)
        ):
            return parts
        best = best.parent
    return [best]


def _has_boilerplate_heading(node: _Node) -> bool:
    return (
        node.container is node
        and not node.titled
        and _BOILERPLATE_HEADING_PATTERN.fullmatch(node.first_line) is not None
    )


def _is_link_list(node: _Node) -> bool:
    is_group = node.container is node or node.element.tag in ("ul", "ol", "dl", "table")
    if is_group and node.element.tag != "td":
        return node.link_density() > _MAX_LINK_DENSITY
    return node.n_links > 2 and node.link_density() > 0.8


def _is_article_sibling(sibling: _Node, best: _Node, before: bool) -> bool:
    element = sibling.element
    tag = sibling.element.tag
    is_top_level = sibling.parent.parent is None
    best_is_article = _has_article_markup(best.element)
    if (before and best.titled) or sibling.link_density() > _MAX_LINK_DENSITY:
        return False
    if tag in HEADINGS or sibling.in_header or (sibling.titled and not is_top_level):
        return before or not (best_is_article or sibling.titled)
    if sibling.article_like and not sibling.titled:
        return (
            tag != "article"
            or sibling.most_points >= _MIN_SIBLING_SCORE_RATIO * best.most_points
        )
    if best_is_article:
        return False
    if tag in _PARAGRAPH_TAGS and tag != "tr":
        return not is_top_level or (
            sibling.chars >= _FULL_PARAGRAPH_CHARS and not best.titled
        )
    same_tag_and_class = tag == best.element.tag and element.attributes.get(
        "class"
    ) == best.element.attributes.get("class")
    if same_tag_and_class and (
        tag == "section"
        or "class" in element.attributes
        or best.n_blocks == sibling.n_blocks == 1
    ):
        return True
    return (
        not best.titled
        and sibling.most_points >= _MIN_SIBLING_SCORE_RATIO * best.most_points
    )
