"""Tests for main text extraction. All pages and sites are synthetic."""

import html
import re

import pytest

from tests.frames import make_df, rows
from tests.llm.corpus import random_text, read_column_by_id, with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.site_templates import extract_main_text, find_templates

PAGES_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("<html><head><title>T</title></head><body> </body>", ""),
    ("plain  text", "plain text"),
    (
        "<P>a &amp; b&#33; &lt;p&gt;&nbsp;c\n\td 😀<BR>e<p>un<b>bro</b>ken",
        "a & b! <p> c d 😀 e\n\nunbroken",
    ),
    (
        '<p>a<script>var t="</p><p>no";</script><!-- <p>no</p> --><style>p{}</style> b',
        "a b",
    ),
    ('<p title="a > b">1 < 2</p></div></span>after<hr>rule', "1 < 2\n\nafter\n\nrule"),
    (
        "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
        "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    ),
    (
        "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><form>no</form><footer>no",
        "yes",
    ),
    (
        '<div class="cookie-notice">no</div><p>yes<div id=ad>no</div><p hidden>no<div role="banner">no</div>',
        "yes",
    ),
    (
        '<p>no<article><header><h1>T</h1></header><p>a<div class="share">no</div><p>b</article>no',
        "T\n\na\n\nb",
    ),
    (
        '<main><article>a</article><section id="comments"><article>no</article></section></main>',
        "a",
    ),
    ('<form><div class="sidebar-layout"><main>a</main></div></form>', "a"),
    (
        '<article class="post tag-cookies"><h2 id="menu">Menu</h2><p><a href="/">link</a></article>',
        "Menu\n\nlink",
    ),
    (
        '<div><a href="/">Home</a> <a href="/b">Blog</a></div><div>See <a href="/">this</a> too.</div>',
        "See this too.",
    ),
    ("<p>same<p>same<p>cut off <a href='", "same\n\nsame\n\ncut off"),
    ("<p>a<script>never closed<p>no", "a"),
    (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd"),
    ("<div>" * 30_000 + "deep", "deep"),
    ("<p>long " * 60_000, "\n\n".join(["long"] * 60_000)),
]


def make_non_semantic_page(article, notice="Free delivery this week"):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return f"<div><div>{notice}</div><div>About us</div></div><div>{article}</div><div>All rights reserved</div>"


def extract_texts(spark, *pages):
    pages_df = make_df(
        spark, PAGES_SCHEMA, *((page_id, *page) for page_id, page in enumerate(pages))
    )
    return [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]


def test_extracts_main_text_from_single_pages(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        *((page_id, None, page) for page_id, (page, _) in enumerate(SINGLE_PAGE_CASES)),
    )
    extracted = rows(extract_main_text(pages_df), "page_id", "text", "n_chars")
    assert extracted == [
        (page_id, text, len(text))
        for page_id, (_, text) in enumerate(SINGLE_PAGE_CASES)
    ]


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_detects_templates_by_frequency_per_host(spark, configured, broadcast_limit):
    urls = [
        "http://a.example/1",
        "HTTPS://A.example:8080/2",
        "//user@a.example?3",
        "http://b.example/",
        "junk",
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        texts = extract_texts(
            spark,
            *(
                (url, make_non_semantic_page(f"Story {i}"))
                for i, url in enumerate(urls)
            ),
        )
    assert texts[:3] == ["Story 0", "Story 1", "Story 2"]
    assert all(text.startswith("Free delivery") for text in texts[3:])


def test_keeps_blocks_shared_by_few_pages_of_a_large_host(spark):
    articles = [f"<p>Story {i}" + "<p>A quotation" * (i < 4) for i in range(20)]
    texts = extract_texts(
        spark,
        *(
            ("http://a.example/", make_non_semantic_page(article))
            for article in articles
        ),
    )
    assert texts[3:5] == ["Story 3\n\nA quotation", "Story 4"]


def test_removes_article_blocks_only_when_on_nearly_all_pages(spark):
    pages = [
        f"<article><p>Story {i}{'<p>A saying' * (i < 6)}<p>Follow us</article>"
        for i in range(10)
    ]
    assert extract_texts(spark, *(("http://a.example/", page) for page in pages))[
        5:7
    ] == ["Story 5\n\nA saying", "Story 6"]


def test_duplicate_articles_are_not_treated_as_templates(spark):
    story = random_text(1, 30)
    pages = [
        ("http://a.example/", f'<div class="ad">Offer {i}</div><p>{story}')
        for i in range(12)
    ]
    assert extract_texts(spark, *pages) == [story] * 12


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark, as_if_large):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, *[(None, "http://a.example/", "<p>a")] * 2)
    )
    assert (
        rows(extract_main_text(pages_df), "text", "template", "part")
        == [("a", "extra", "extra")] * 2
    )
    assert (
        extract_main_text(pages_df.limit(0)).count()
        == find_templates(pages_df).count()
        == 0
    )


def test_query_returns_only_article_text(spark, medium_dir):
    def extract_article(page):
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = sorted(
        (page_id, extract_article(page))
        for page_id, page in read_column_by_id(medium_dir, "pages", "html").items()
    )
    assert (
        rows(queries.html_extraction(spark, medium_dir), "page_id", "text") == expected
    )
