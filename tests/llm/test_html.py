"""HTML extraction tests. All pages are synthetic, and malformed markup is intentional."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.html import extract, extract_main_text
from meterlake.llm.html.regions import smooth, two_means_threshold
from meterlake.llm.queries import page_texts
from meterlake.sources.files import read_table
from tests.llm.support import create_corpus_df, generate_text
from tests.support import assert_rows, collect_tuples

ONE = generate_text(1, 70)
TWO = generate_text(2, 50)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
BODY_HTML = ARTICLE_HTML.partition("</h1>")[2]
ARTICLE_TEXT = f"Title {ONE} Short. {TWO} End."
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Page {n}</a></li>' for n in range(8))
    + "</ul>"
)
BOILERPLATE_HTML = "<div><div><span><i>Open daily</i></span></div></div>"
COMMENTS_HTML = "".join(
    f'<div class="k3"><b>Name</b><p>{generate_text(n, 45)}</p></div>' for n in range(9)
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Us</footer>",
        f"{BOILERPLATE_HTML}<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div>{BOILERPLATE_HTML}",
        f"{BOILERPLATE_HTML}{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}{BOILERPLATE_HTML}",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}{BOILERPLATE_HTML}</table>",
        f'<main>{ARTICLE_HTML}<div id="readerComments"><p>{generate_text(3, 900)}</p></div></main>',
        f'<form><div class="with-sidebar"><article>{ARTICLE_HTML}</article></div></form>',
        f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><form>Mail</form><p hidden>x</p></article>',
        f"<article><header><h1>Title</h1></header>{BODY_HTML}</article>",
        f"{MENU_HTML}<h1>Title</h1><div>{BODY_HTML}</div>{MENU_HTML}{BOILERPLATE_HTML}",
        f'<title>T</title><script>x="</p>"</script><style>p{{}}</style><!-- c --><![x]>{ARTICLE_HTML}',
        f'<div><div class="k1">{ARTICLE_HTML}</div><div class="k2"><h3>Said</h3>{COMMENTS_HTML}</div></div>',
        f"<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
        f"{MENU_HTML}<section>{ARTICLE_HTML.replace('<p>', '</section><section><p>')}</section>{BOILERPLATE_HTML}",
        f'<div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div>',
        f'<header><h1>Site</h1></header><div class="sidebar-left"><div>{ARTICLE_HTML}</div>{MENU_HTML}</div>',
        f"<form><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></form>",
        f"<article>{ARTICLE_HTML}<article><p>{ONE}</p></article><article>{COMMENTS_HTML}</article></article>",
        f"<article><h1>Title</h1><article>{BODY_HTML}</article></article>",
        f'<div><div class="post-header"><h1>Title</h1></div><div>{BODY_HTML}</div></div>',
        f"<main><header><h1>Title</h1></header>{BODY_HTML}</main>",
        f'<div role="main">{ARTICLE_HTML}</div><div><p>{generate_text(3, 200)}</p></div>',
    ],
    ids=range(22),
)
def test_extracts_article_across_layouts(page):
    assert extract(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "furniture",
    [
        f'<h3>3 Comments</h3><div class="comment"><p>{ONE}</p></div>',
        f"<section><h3>Comentarios (9)</h3>{COMMENTS_HTML}</section>",
        f"<div><h3>Comments</h3><div><p>{generate_text(3, 900)}</p></div></div>",
        f"<div><h3>Read more</h3>{MENU_HTML}</div>",
        f'<ol class="commentlist"><li><p>{ONE}</p></li></ol>',
        '<ins class="adsbygoogle">Buy</ins><div aria-label="Advertisement">Buy now</div>',
        '<div aria-hidden="true">x</div><div role="alertdialog">We use cookies</div>',
        f'<div id="gdpr"><p>{generate_text(3, 300)}</p></div>',
    ],
    ids=range(8),
)
@pytest.mark.parametrize(
    "layout", ["<article>{}{}</article>", "<div>{}{}", "<div>{}</div>{}"]
)
def test_removes_boilerplate_inside_and_after_article(layout, furniture):
    assert extract(layout.format(ARTICLE_HTML, furniture)) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="post category-social tag-cookies"><h2>Title</h2>{BODY_HTML}</div>',
        f'<article class="post category-social"><h2>Title</h2>{BODY_HTML}</article>',
        f'<article><h1 id="social-media">Title</h1>{BODY_HTML}</article>',
        f"<article>{ARTICLE_HTML.replace('Short.', '<a href=x id=cookie-recipe>Short.</a>')}</article>",
        f"<form><article><h2>Title</h2>{BODY_HTML}</article>{MENU_HTML}</form>",
        f"{MENU_HTML}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div>{BOILERPLATE_HTML}",
        f'<div><h1>Title</h1><div class="lead"><p>{ONE}</p></div><div class="ad">Buy</div>'
        f'<div class="rest"><p>Short.</p><p>{TWO}</p></div><p>End.</p></div>{BOILERPLATE_HTML}',
        f"<div><p>{generate_text(3, 200)}</p></div>{MENU_HTML}<div>{ARTICLE_HTML}</div>",
        f'<div itemprop="articleBody">{ARTICLE_HTML}</div><div><p>{generate_text(3, 900)}</p></div>',
    ],
    ids=range(9),
)
def test_article_content_is_not_misclassified_as_boilerplate(page):
    assert extract(page) == ARTICLE_TEXT


def test_extraction_resumes_at_next_heading_after_link_list():
    links = f"<h2>Related posts</h2><h3>Older</h3>{MENU_HTML}"
    page = f"<article>{ARTICLE_HTML}{links}<h2>Comments on the draft</h2><p>More.</p></article>"
    assert extract(page) == f"{ARTICLE_TEXT} Comments on the draft More."


def test_ignores_site_name_and_tagline():
    assert (
        extract(f'<div class="header"><h1>Site</h1><p>{TWO}</p></div>{MENU_HTML}') == ""
    )


def test_block_tags_separate_words_but_inline_tags_do_not():
    page = "<article><p> a<b>b</b>\n\t c &amp;&#233;&lt;<br>d<p><a href=x>e</a><ul><li>f<li>g</ul>"
    assert extract(page) == "ab c &é< d e f g"


def test_smoothing_retains_short_line_between_long_lines():
    ratios = np.array([0, 0, 2, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0], float)
    is_dense = smooth(ratios) >= two_means_threshold(smooth(ratios))
    assert np.flatnonzero(is_dense & (ratios > 0)).tolist() == [6, 7, 8, 9, 10]


_MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <nav> <article> <h1> <a <!-- <![ <script> &# & < > word".split()
_MALFORMED_HTML_FRAGMENTS += [
    "<a href=x>",
    "&#" + "9" * 5000,
    "<h2>Comments</h2>",
    "</h1>",
    "<form>",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(_MALFORMED_HTML_FRAGMENTS)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = extract(page)
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_case_pages(spark):
    long_text = generate_text(4, 200_000)
    nested_html = "<div>" * 20_000 + "deep"
    rows = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (4, f"<p>{long_text}"),
        (None, ARTICLE_HTML),
        (6, nested_html),
        (6, nested_html),
    ]
    pages_df = create_corpus_df(spark, rows, "page_id BIGINT, html STRING")
    texts_df = pages_df.select("page_id", extract_main_text("html"))
    assert_rows(
        texts_df,
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (None, ARTICLE_TEXT),
        (6, "deep"),
        (6, "deep"),
    )
    assert_rows(pages_df.limit(0).select(extract_main_text("html")))


def test_extracts_exact_article_text_from_crawled_pages(spark, realistic_dataset):
    expected = []
    for page_id, url, page in collect_tuples(
        read_table(spark, realistic_dataset, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, realistic_dataset), *expected)
