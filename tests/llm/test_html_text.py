"""Test main-text extraction on synthetic pages with known articles and on the sample pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hourahead.llm import queries
from hourahead.llm.html_text import extract_main_text
from hourahead.llm.kernels.main_text import extract_article_text
from hourahead.llm.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sort_rows,
    add_conflicting_columns,
)
from tests.support.tables import create_df

A, B, C, D = (
    f"Paragraph {name} goes on, as paragraphs do, for a while, with commas, and then it ends."
    for name in "ABCD"
)
MENU = "".join(
    f'<li><a href="/{n}">Section number {n}, with a long name</a>' for n in range(9)
)
COMMENT = (
    "<p>Well, yes, no, maybe, I think, really, that this is, in a way, a remark.</p>"
)
COMMENT_THREAD = COMMENT * 9
ATTRIBUTED_COMMENTS = f'<div class="x7"><b>Someone</b> wrote:{COMMENT_THREAD}</div>'
REPLY = (
    f'<div><div><a href="/ann">Ann</a> today</div>{COMMENT}<a href="#">Reply</a></div>'
)
TEASER = f'<article><h3><a href="/other">Another story</a></h3>{COMMENT}</article>'
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p><p>{D}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <main><article><p>{A}<p>{B}<aside>{COMMENT_THREAD}</aside><p>{C}<p>{D}</p>
        <footer>Filed under things</footer></article></main><footer>{COMMENT_THREAD}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="cookieNotice">{COMMENT_THREAD}</div>
        <div class="post tag-social"><p>{A}<p>{B}
        <div class="ad-slot">Buy now</div><p>{C}<p>{D}</div>
        <div id="comments"><article>{COMMENT_THREAD}</article></div></div>""",
    "no hints": f"""<div><ul>{MENU}</ul></div><div><div><p>{A}<p>{B}<p>{C}<p>{D}</div>
        <div><ul>{MENU}</ul></div></div><div>All rights reserved</div>""",
    "beside main": f"<main><div><p>{A}<p>{B}<p>{C}<p>{D}</div></main><div><p>{A}<p>{A}<p>{A}</div>",
    "small print": f"<div><p>{A}<p>{B}<p>{C}</div><p>{D}<p>&copy; 2020, all of us",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><p>{A}<p>{B}<p>{C}<p>{D}
        <tr><td>All rights reserved</table>""",
    "split in siblings": f"""<div><div><p>{A}<p>{B}<p>{C}</div><div><a href=x>An offer</a></div>
        <div><p>{D}</div></div>""",
    "split in wrappers": f"""<div><div><div><p>{A}<p>{B}<p>{C}</div></div>
        <div><div><p>{D}</div></div></div><div>All rights reserved</div>""",
    "sections": f"<article><section><p>{A}<p>{B}<p>{C}</section><section>{D}</section></article>",
    "divs as paragraphs": f"""<div><ul>{MENU}</ul></div>
        <div><div>{A}</div><div>{B}</div><div>{C}</div><div>{D}</div></div>""",
    "wrapped in a form": f"""<form><main><p>{A}<p>{B}<p>{C}<p>{D}</main></form>
        <form><p>Sign up, now, for more.</p><button>Go</button></form>""",
    "links inside": f"<article><p>{A}<p>{B}<ul>{MENU}</ul><p>{C}<p>{D}</article>",
    "comments by heading": f"""<div><p>{A}<p>{B}<p>{C}<p>{D}</div>
        <div><h3>9 Comments</h3>{COMMENT_THREAD}</div>""",
    "comments by their form": f"<div><p>{A}<p>{B}<p>{C}<p>{D}</div><div>{ATTRIBUTED_COMMENTS * 3}</div>",
    "comments without classes": f"<div><div>{BODY}</div><div>{REPLY * 6}</div></div>",
    "comments as inner articles": f"""<article>{BODY}<section>
        <article><b>Ann</b>{COMMENT}</article><article><b>Bo</b>{COMMENT_THREAD}</article></section>""",
    "teasers": f'<div><div class="story">{BODY}</div><div>{TEASER * 3}</div></div>',
    "layout named after its sidebar": f"""<div class="content-sidebar-wrap">
        <div class="content">{BODY}</div><div class="sidebar">{COMMENT_THREAD}</div></div>""",
    "article in such a layout": f"""<ul>{MENU}</ul><div class="layout sidebar-left">
        <article>{BODY}</article><div class="sidebar">{COMMENT}</div></div>""",
    "layout without a sidebar": f'<div class="nosidebar"><div>{BODY}</div></div>',
    "sidebar with named text": f"""<div>{BODY}</div>
        <div class="sidebar"><div class="text">{COMMENT_THREAD}</div></div>""",
    "content in a form": f'<form><ul>{MENU}</ul><div id="content">{BODY}</div></form>',
    "vague names": f"""<div><div class="alert">{COMMENT}</div><div class="left-side">{BODY}</div>
        <div class="side">{COMMENT}</div></div>""",
    "fused names": f"""<div><div class="cookiebar">{COMMENT_THREAD}</div><div>{BODY}</div>
        <div id="rightsidebar">{COMMENT}</div><div class="sitefooter">{COMMENT}</div></div>""",
    "an advert that is one link": f"""<article><p>{A}<p>{B}</p>
        <div><a href="/shop">Buy cheap shoes now</a></div><p>{C}<p>{D}</article>""",
    "comments in the same container": f"<div>{BODY}{REPLY * 4}</div>",
    "menu without an end tag": f"<nav><ul>{MENU}</ul><article>{BODY}</article>",
    "post in a widget": f'<div class="widget"><div class="post">{BODY}</div></div>',
    "widgets in an article": f"""<article><div class="page-widget"><p>{A}<p>{B}</div>
        <div class="page-widget"><p>{C}<p>{D}</div></article>""",
    "misnested tags": f"<article><b><p>{A[:9]}</b>{A[9:]}</p><p>{B}<p>{C}<p>{D}</article>",
    "hidden": f"""<p>{A}<p hidden>Unseen<p>{B}<span style="display: none">Unseen</span>
        <script>if (a < b) write("</p><p>Unseen")</script><!-- <p>Unseen --><p>{C}<p>{D}<a hre""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>A <b></title><style>p{{}}</style>{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n\n") == [A, B, C, D]


@pytest.mark.parametrize(
    "story",
    [
        f"<main><header><h1>Title</h1></header>{BODY}</main>",
        f'<div class="post"><header><h1>Title</h1></header>{BODY}</div>',
        f'<div><div class="entry-header"><h1>Title</h1></div><div class="entry">{BODY}</div></div>',
        f'<article class="comments-open"><h1>Title</h1>{BODY}</article>',
        f"<form><main><h1>Title</h1>{BODY}</main></form>",
    ],
    ids=["main", "post", "beside the text", "state in a class", "form"],
)
def test_keeps_article_title_and_drops_site_title(story):
    site_header = (
        '<header><h1>Site</h1></header><div class="main-header"><h1>Motto</h1></div>'
    )
    page = f'{site_header}{story}<div id="comments">{COMMENT_THREAD}</div>'
    assert extract_article_text(page).split("\n\n") == ["Title", A, B, C, D]


def test_keeps_short_sections_and_tables_adjacent_to_best_container():
    page = f"""<div><div><h2>One</h2>{BODY}</div><table><tr><td>k<td>v</table>
        <div><h2>Two</h2><p>Short.</div><div><h3>About us</h3><p>We write.</div></div>"""
    assert extract_article_text(page).split("\n\n") == [
        "One",
        A,
        B,
        C,
        D,
        "k",
        "v",
        "Two",
        "Short.",
    ]


@pytest.mark.parametrize("name", ["article", "main"])
def test_prefers_titled_semantic_element_over_longer_sibling(name):
    page = f"<div><{name}><h1>Title</h1><p>{A}</p></{name}><div><h3>About</h3>{COMMENT_THREAD}</div></div>"
    assert extract_article_text(page).split("\n\n") == ["Title", A]


def test_sections_with_bylines_or_linked_titles_are_not_classified_as_comments():
    items = "".join(
        f'<div class="item"><h2><a href=x>It</a></h2><p>{text}</div>'
        for text in (B, C, D)
    )
    page = (
        f"<article><h1>Title</h1><p>{A}<p>{A}</p>{items}</article><div>{COMMENT}</div>"
    )
    assert extract_article_text(page).split("\n\n") == [
        "Title",
        A,
        A,
        "It",
        B,
        "It",
        C,
        "It",
        D,
    ]
    page = f"""<div><div class="col"><div>By Ann</div>{BODY}</div><div class="col"><div>Links</div>
        <p><a href="/a">One</a></div></div><div><p>Made by us, with care.<p>Call us, soon.</div>"""
    assert extract_article_text(page).split("\n\n") == ["By Ann", A, B, C, D]


def test_keeps_content_that_resembles_boilerplate():
    sources = ", ".join(f"<a href=x>the long source number {n}</a>" for n in range(3))
    page = f"""<div><p>{A}<p>See {sources} for more.<blockquote><p>{B}<footer>Ann</footer>
        </blockquote><table><tr class="header"><th>k<tr><td>v</table><h2>Responses</h2><p>{C}"""
    citation = f"See {re.sub('<[^>]*>', '', sources)} for more."
    assert extract_article_text(page).split("\n\n") == [
        A,
        citation,
        B,
        "Ann",
        "k",
        "v",
        "Responses",
        C,
    ]


def test_keeps_comments_in_code_blocks():
    page = f'<article><p>{A}</p><pre>x = 1 <span class="comment"># one</span></pre></article>'
    assert extract_article_text(page).split("\n\n") == [A, "x = 1 # one"]


def test_boilerplate_only_page_returns_empty_text():
    page = f"""<div><ul>{MENU}</ul></div><div class="sidebar">{COMMENT_THREAD}</div><form>{COMMENT}</form>
        <div id="cookies"><div class="text">{COMMENT}</div></div><div>&copy; 2020 Site</div>"""
    assert extract_article_text(page) == ""


def test_comments_only_page_keeps_comments():
    assert (
        extract_article_text(
            f"<ul>{MENU}</ul><div>{ATTRIBUTED_COMMENTS * 3}</div>"
        ).count("a remark")
        == 27
    )


def test_keeps_all_block_types_in_order_regardless_of_length():
    page = f"""<ARTICLE><header><h1>Title</h1></header><p title="a > b">{A}</p><h2>Hm</h2>
        <ul><li>one<li>t<b>w</b>o<ul><li>three</ul></ul><blockquote>Said so.</blockquote>
        <pre>x  =\n 1 < 2</pre><table><tr><th>k<td>v</table>loose<br>text
        <p><a href="/source">A source</a><p>&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp; !"""
    blocks = [
        "Title",
        A,
        "Hm",
        "one",
        "two",
        "three",
        "Said so.",
        "x = 1 < 2",
        "k",
        "v",
    ]
    assert extract_article_text(page).split("\n\n") == [
        *blocks,
        "loose text",
        "A source",
        "<p> &amp; ééé !",
    ]


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "</div>", "<a ", "<!--", '<p a="', "<![x", "9"]
)
def test_pathological_repetition_does_not_hang(piece):
    assert extract_article_text(f"<article><p>{A}</p>&#" + piece * 50_000).startswith(A)


@given(
    st.lists(st.sampled_from(re.findall(r"<[^>]*>|[^<]+", "".join(LAYOUTS.values()))))
)
def test_malformed_html_yields_nonempty_normalised_blocks(fragments):
    text = extract_article_text("".join(fragments))
    blocks = text.split("\n\n") if text else []
    assert all(block and block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_pages(spark):
    long_html = "<p>" + "<p>".join([A] * 5_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, f"<nav>{A}</nav>"),
        (4, long_html),
        (4, long_html),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, "page_id long, html string", rows), "text"
    )
    actual = extract_main_text(pages_df).collect()
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (3, ""),
        *[(4, "\n\n".join([A] * 5_000))] * 2,
    ]
    assert sort_rows((row.page_id, row.text) for row in actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_element_from_sample_pages(spark, sample_tables):
    expected = []
    for page in read_table(spark, sample_tables, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>?", " ", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_tables).collect()) == sorted(
        expected
    )
