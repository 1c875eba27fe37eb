import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from thumbscale.llm.html_extraction import extract_main_text, extract_page_text
from thumbscale.sources.tables import load

FIRST_PARAGRAPH = (
    "The ferry left at dawn, slowly, with the post, two goats and a piano on board."
)
SECOND_PARAGRAPH = (
    "Nobody on the island could play it, though several were willing to try."
)
NOISE = (
    "Lorem ipsum dolor sit amet, consectetur, adipiscing elit, sed do eiusmod tempor, incididunt. "
    * 4
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{i}">Another story, with a rather long title, number {i}</a>'
    for i in range(9)
)
BOILERPLATE = f"""
    <header><h1>The Daily Example</h1><p>{NOISE}</p></header><nav>{NOISE}</nav><div class="x1"><ul>{LINKS}</ul></div>
    <div id="cookie-notice">{NOISE}</div><aside><p>{NOISE}</p></aside><div class="right-sidebar"><p>{NOISE}</p></div>
    <section id="comments"><article><p>{NOISE}</p><p>{NOISE}</p></article></section><form><p>{NOISE}</p></form>
    <div style="display: none">{NOISE}</div><script>var p = "<p>{NOISE}</p>";</script><footer>{NOISE}</footer>
"""
HTML_FRAGMENTS = [
    *re.findall("<[^>]*>", BOILERPLATE),
    "<td>",
    "<main>",
    "<",
    "&",
    FIRST_PARAGRAPH,
    "x",
]


@pytest.mark.parametrize(
    "article",
    [
        f"<article><h1>Title</h1>{BODY}</article>",
        f"<div><h1>Title</h1>{BODY}</div>",
        f"<DIV CLASS=a><H2>Title</H2><P>{FIRST_PARAGRAPH}<P>{SECOND_PARAGRAPH}</DIV>",
        f"<div>Title<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>",
        f'<div><h1>Title</h1><div class="k"><div>{BODY}</div></div></div>',
        f"<article><header><h1>Title</h1><p>By A. Writer</p></header>{BODY}<footer>Tags</footer></article>",
        f"<article><h1>Title</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><p>{SECOND_PARAGRAPH}</p></section></article>",
        f'<div><div class="k"><h1>Title</h1><p>{FIRST_PARAGRAPH}</p></div><div class="ad">{NOISE}</div><p>{SECOND_PARAGRAPH}</p></div>',
        f'<main><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><div class="AdSlot">Buy</div><ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</p></main>',
        f'<form><div class="layout-sidebar"><article><h1>Title</h1>{BODY}</article></div></form>',
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}</table>",
        f"<div><h1>Title</h1><div>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<article><h1>Title</h1>{BODY}<div><h3>2 comments</h3><p>{NOISE}</p></div></article>",
        f'<div class="c3ad9f"><h1>Title</h1>{BODY}<div class="userComments">{NOISE}</div></div>',
        f"<div><h1>Title</h1>{BODY}</div><div><h3>Comments</h3><p>{NOISE}</p><p>{NOISE}</p></div>",
        f"<div><h1>Title</h1><blockquote>{FIRST_PARAGRAPH}</blockquote><ul><li>{SECOND_PARAGRAPH}</ul></div>",
    ],
)
def test_extracts_article_across_layouts(article):
    assert extract_page_text(
        f"<html><head><title>Tab</title></head><body>{BOILERPLATE}{article}{BOILERPLATE}"
    ) == (f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")


def test_prefers_short_article_over_unlabelled_notices_and_comments():
    notice = "<div class=q1>This site stores small files, as most sites do. Please agree.</div>"
    comments = (
        "<div class=q3>"
        + "<div><p>Lovely story, thank you for writing it.</p></div>" * 3
        + "</div>"
    )
    page = f"{notice}<div class=q2><h1>Title</h1>{BODY}</div>{comments}<p>Made by Example Ltd, all year round.</p>"
    assert extract_page_text(page) == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "thread",
    [
        "<div>"
        + f'<div class="q"><div><a href="/ann">Ann</a> 2 days ago</div><p>{NOISE}</p></div>'
        * 9
        + "</div>",
        f"<div><div>Ann wrote:</div><p>{NOISE}</p></div>" * 9,
        "<ol>" + f"<li><cite>Ann</cite> says:<p>{NOISE}</p>" * 9 + "</ol>",
        f'<section><p>{NOISE}</p><a href="#answer">Reply</a></section>' * 9,
        "<h3>9 Comments</h3>" + f"<div><p>{NOISE}</p></div>" * 9,
        f'<div itemprop="comment"><p>{NOISE}</p></div>' * 9,
    ],
    ids=["dated", "signed", "listed", "answerable", "captioned", "microdata"],
)
@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Title</h1>{}</div>{}",
        "<article><h1>Title</h1>{}{}</article>",
        "<div><h2>Title</h2>{}{}</div>",
    ],
)
def test_removes_unlabelled_comment_thread_longer_than_article(layout, thread):
    assert (
        extract_page_text(layout.format(BODY, thread))
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_treats_nested_articles_as_comments_unless_parent_is_wrapper():
    replies = f"<article><p>{NOISE}</p></article>" * 3
    assert (
        extract_page_text(
            f"<article><h1>Title</h1>{BODY}<div>{replies}</div></article>"
        )
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<article><h1>Title</h1><article>{BODY}</article></article>")
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "part",
    [
        f"<h2>Comments</h2><p>{SECOND_PARAGRAPH}</p>",
        f"<div><p>The captain wrote:</p><blockquote>{SECOND_PARAGRAPH}</blockquote></div>",
        f"<section><p>That was 20 years ago.</p><p>{SECOND_PARAGRAPH}</p></section>"
        * 2,
    ],
)
def test_keeps_article_sections_that_resemble_comments(part):
    lines = re.findall(">([^<]+)<", part)
    assert extract_page_text(
        f"<article><h1>Title</h1><p>{FIRST_PARAGRAPH}</p>{part}</article>"
    ).split("\n") == ["Title", FIRST_PARAGRAPH, *lines]


@pytest.mark.parametrize(
    "unseen",
    [
        '<p class="a sr-only">{}</p>',
        "<p class=hidden>{}",
        "<script src=/a/>{}</script>",
    ],
)
def test_excludes_hidden_text(unseen):
    assert (
        extract_page_text(f"<article>{BODY}{unseen.format(NOISE)}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = """<p title="a > b">A&amp;amp;B &lt;p&gt; &#233;&#x1F600;\n\t un<b>bro</b>ken <a href="/">link</a>, 1 < 2
        <!-- <p>no</p> --> </p><p> </p><p>Of."""
    assert (
        extract_page_text(page) == "A&amp;B <p> é\U0001f600 unbroken link, 1 < 2\nOf."
    )


def test_keeps_text_of_page_wrapped_in_form():
    assert (
        extract_page_text(f"<form><nav>Home</nav><div>{BODY}</div></form>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="entry-content social-enabled">{}</div>',
        '<div class="post comments-open">{}</div>',
        '<main><article class="post comments-closed">{}</article></main>',
        '<main><div class="page ad-margins"><article>{}</article></div></main>',
        '<div class="modal-root"><article>{}<div class="ad">Buy</div></article></div>',
        '<nav><a href="/">Home</a><article>{}</article>',
        '<div aria-hidden="true"><main>{}</main></div><div role="dialog">Do you accept these small files?</div>',
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(layout):
    assert (
        extract_page_text(layout.format(f"<h2>Title</h2>{BODY}"))
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "layout", ['<div id="comments">{}</div>', "<main></main><aside>{}</aside>"]
)
def test_missing_article_does_not_fall_back_to_comment_or_teaser(layout):
    assert extract_page_text(layout.format(f"<article>{BODY}</article>")) == ""


@pytest.mark.parametrize(
    "mark",
    "class=cookiebanner id=commentsection class=adbox id=rightsidebar role=Navigation class=d-none".split(),
)
def test_detects_boilerplate_attribute_variants(mark):
    assert (
        extract_page_text(f"<div>{BODY}<div {mark}><p>{NOISE}</p></div></div>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("name", ["commentary", "address", "shareholders"])
def test_keeps_element_whose_class_only_shares_boilerplate_prefix(name):
    assert (
        extract_page_text(
            f"<article><p>{FIRST_PARAGRAPH}</p><div class={name}>{SECOND_PARAGRAPH}</div></article>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    ["", "<html><body>", "<nav>Home</nav><script>x", f"<ul>{LINKS}</ul>", BOILERPLATE],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize("unit", ["<div>", "<span>", "<p><b>", "</i>", "<ul><li>"])
def test_handles_deeply_nested_and_very_long_pages(unit):
    assert extract_page_text(
        unit * 30_000 + FIRST_PARAGRAPH + "&#" + "9" * 5000 + ';<a x="' * 30_000
    ).startswith(FIRST_PARAGRAPH)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_returns_trimmed_non_empty_lines(page):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(page).splitlines()
    )


def test_extracts_article_element_text_from_sample_pages(spark, tables):
    for row in extract_main_text(load(spark, tables, "pages")).collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", row.html)[1].replace("<b>", ""),
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
