"""Tests for HTML article extraction. All pages, including adverts and reader comments, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jobs
from aislewise.llm.corpus import read_corpus_table
from aislewise.llm.html_text import extract_main_text, extract_article
from tests.llm.pages import STYLES, generate_random_page
from tests.llm.support import random_text
from tests.support import data_dir, collect_sorted_rows, table

FIRST, SECOND, COMMENT = (random_text(random.Random(seed), 70) for seed in range(3))
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nSo.\n\n{SECOND}\n\nEnd."
BODY_HTML = f"<p>{FIRST}</p><p>So.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY_HTML}"
MENU_HTML = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 9 + "</ul>"
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
COMMENTS_HTML = (
    f"<div><b>A reader</b> wrote:<p>{COMMENT}</p><a href=#r>Reply</a></div>" * 9
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{COMMENT}</p></aside><footer>{COMMENT}</footer>",
    "labelled boxes": f"<div id=topMenu>Home</div><div class='cookie-notice'>{COMMENT}</div><div>{ARTICLE_HTML}</div>"
    f"<section class=comments>{f'<article><p>{COMMENT}</article>' * 5}</section>",
    "unlabelled boxes": f"<div>{MENU_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div>"
    "<div><div><p>Nice post!</p></div><div><p>I disagree with all of it.</p></div></div><div>(c) Site</div>",
    "long unlabelled comments": f"<div class=a>{ARTICLE_HTML}</div><div>{f'<div class=b><p>{COMMENT}</div>' * 3}</div>",
    "headline apart": f"<div><div class=post-header><h1>Title</h1></div><div>{BODY_HTML}</div></div>",
    "comments within the article": f"<article>{ARTICLE_HTML}<article><p>{COMMENT}</article></article>",
    "flat": f"<div>We use cookies.</div>{MENU_HTML}{ARTICLE_HTML}<div>(c) Site</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>(c) Site</table>",
    "line breaks": f"<div>{MENU_HTML}</div><h1>Title</h1><div class=t>{FIRST}<br><br>So.<br> <br>{SECOND}<br><br>End.</div>",
    "a box per paragraph": "<div>Hello</div><div>"
    + ARTICLE_HTML.replace("p>", "div>")
    + "</div><div>Bye</div>",
    "interrupted": "<div>"
    + ARTICLE_HTML.replace(
        "<p>End", "<div class=ad>Buy</div><form>Join<input></form><p>End"
    ),
    "wrapped in a form": f"<body class=nav-open><form><div class=sidebar-layout><div>{ARTICLE_HTML}</div></div></form>",
    "article with parts": "<article>"
    + ARTICLE_HTML.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>")
    + "<footer>"
    f"Tags</footer><p hidden>x</p></article><article><h2>Read next</h2><p>{COMMENT}</p></article>",
    "unclosed tags": "<title>a<b</title><script>'</p>'</script><![odd]><!-- <p>x -->"
    + ARTICLE_HTML.replace("</p>", "<b></i>"),
    "short last section": "<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div class=a>").replace(
        "<p>End", "</div><div><p>End"
    ),
    "table at the end": "<div>"
    + ARTICLE_HTML.replace("<p>End.</p>", "<table><tr><td>End.</table>")
    + "</div><div>Bye</div>",
    "code at the end": "<div>"
    + ARTICLE_HTML.replace("<p>End.</p>", "<div><pre>End.</pre></div>")
    + "</div><div>Bye</div>",
    "continued after a box": "<div class=t>"
    + ARTICLE_HTML.replace("<p>So", "</div><div>Buy now</div><div class=t><p>So"),
    "sections for layout": f"<section>{MENU_HTML}</section><section>{ARTICLE_HTML}</section><section><p>About us.</section>",
    "site name as headline": f"<div><h1>Site</h1>{MENU_HTML}</div><div>{H2_ARTICLE_HTML}</div><div><h3>Us</h3><p>{COMMENT}</div>",
    "long notice first": f"<div><p>{COMMENT * 3}</p><button>OK</button></div>{MENU_HTML}<div>{ARTICLE_HTML}</div>",
    "announced comments": f"<article>{ARTICLE_HTML}<h2>2 Comments</h2><div><p>{COMMENT}</div><p>{COMMENT}</article>",
    "unannounced thread": f"<article>{H2_ARTICLE_HTML}<div>{COMMENTS_HTML}</div></article>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div>"
    + f"<article><h3><a href=/>Other</a></h3><p>{COMMENT}</article>" * 2,
    "unlabelled adverts": "<div>"
    + ARTICLE_HTML.replace(
        "<p>So", "<div>Advertisement</div><div><a href=/>Buy</a></div><p>So"
    ),
    "header in main": f"<header>{MENU_HTML}</header><main><header><h1>Title</h1></header>{BODY_HTML}</main>",
    "flat copyright note": f"{MENU_HTML}{ARTICLE_HTML}<hr><p>&copy; Site. All rights reserved.</p>",
    "form without a headline": f"<form><div>{MENU_HTML}</div><div>{H2_ARTICLE_HTML}</div><div>Bye</div></form>",
    "wrapper named for the sidebar": f"<div class=content-sidebar-wrap><div>{H2_ARTICLE_HTML}</div><div class=sidebar>Us",
    "wrapper beside many comments": f"<div class=by-sidebar><article>{ARTICLE_HTML}</div><div id=comments>{COMMENTS_HTML}</div>",
    "state in the class": f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("style", STYLES)
def test_extracts_exact_article_from_random_pages(style):
    pages = [generate_random_page(style, seed) for seed in range(200)]
    assert [extract_article(page) for page, _ in pages] == [
        article for _, article in pages
    ]


def test_link_heavy_sentence_is_not_treated_as_menu():
    sentence = (
        "<p>See <a href=a>this long report</a> and <a href=b>that long study</a>.</p>"
    )
    assert (
        extract_article(f"{MENU_HTML}<div>{ARTICLE_HTML}{sentence}</div>")
        == f"{ARTICLE_TEXT}\n\nSee this long report and that long study."
    )


def test_menu_separates_untitled_article_from_long_footer():
    assert extract_article(
        f"<div>{BODY_HTML}</div>{MENU_HTML}<div><p>{COMMENT}</p></div>"
    ) == ARTICLE_TEXT.removeprefix("Title\n\n")


def test_decodes_entities_once_and_does_not_split_on_inline_tags():
    page = "<article><p> a&amp;lt;b &#233;&#x1F33F;\n\tun<b>bro</b>ken<br>line <a href=/>link</a><li>item</article>"
    assert extract_article(page) == "a&lt;b é\U0001f33f unbroken line link\n\nitem"


def test_page_without_article_returns_empty_text():
    assert (
        extract_article(
            f"<head><title>x</title></head><nav>Home</nav>{MENU_HTML}<footer>(c) Site</footer>"
        )
        == ""
    )
    assert (
        extract_article(
            f"<form><h2>Join</h2><p>Get our letter.</form><div class=sidebar><h2>Us</h2><p>{COMMENT}"
        )
        == ""
    )


def test_preserves_text_in_unclosed_divs():
    assert extract_article("<h1>Title</h1>" + "<div>line" * 30_000) == "\n\n".join(
        ["Title", *["line"] * 30_000]
    )


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a href>",
    "</a>",
    "<li>",
    "<td>",
    "<br>",
    "<nav>",
    "<article>",
    "<svg>",
]
HTML_FRAGMENTS += [
    "<h1>",
    "</h1>",
    "<h2>Comments</h2>",
    "<form>",
    "<main>",
    "<div class=a>",
    FIRST,
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<", "<!", "<![", "&#", "&#" + "9" * 5000, "</>"]
        )
        | st.text(max_size=5)
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_sample_page_text_matches_article_element(spark):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(read_corpus_table(spark, data_dir("sf0.01"), "pages"))
    expected = [
        (page_id, url, extract_expected_text(page), len(extract_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(jobs.page_texts(spark, data_dir("sf0.01"))) == expected


def test_preserves_all_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "\U0001f33f", None)] * 2,
        (3, "<b>" * 5000 + long_text, ""),
    ]
    pages = table(spark, rows, "page_id long, html string, text string")
    expected = [
        (1, "", 0),
        (2, "\U0001f33f", 1),
        (2, "\U0001f33f", 1),
        (3, long_text.strip(), len(long_text) - 1),
        (None, "", 0),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages)) == expected
        and extract_main_text(pages.limit(0)).isEmpty()
    )
