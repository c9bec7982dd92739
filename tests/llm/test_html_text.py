"""Tests for HTML main text extraction. All pages, ads and user comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import query_table, create_dataframe
from tillbook.llm.html_text import extract_main_text, extract_page_text
from tillbook.llm.queries import page_texts

FIRST_PARAGRAPH = (
    "The mill on the river was built in a year of floods, and it is said that the miller never slept. "
    * 3
    + "One."
)
SECOND_PARAGRAPH = (
    "It was sold to a baker who had no use for the wheel but was fond of the sound that it made. "
    * 3
    + "Two."
)
USER_COMMENT = (
    "I think that this is one of the best things that I have read on the site in all of my life. "
    * 3
)
KEYWORDS = "cheap flights hotels deals casino bonus loans credit insurance watches pills crypto coupons"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_PARAGRAPHS = [FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]

PAGES = {
    "semantic furniture": (
        f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1><p>By A. Writer</header>{ARTICLE_HTML}"
        f"<aside>{USER_COMMENT}</aside><form><p>{USER_COMMENT}</form><footer>Filed under mills</footer></article>"
        f"<section id=comments><article><p>{USER_COMMENT}</article></section></main><footer>{USER_COMMENT}</footer>",
        ["Title", *ARTICLE_PARAGRAPHS],
    ),
    "named furniture": (
        f"<body class='has-sidebar'><div class=cookieBanner>{USER_COMMENT}</div><div class=content-sidebar-wrap>"
        f"<div class='post tag-ads'><h1>Title</h1><p class=ad>Buy<p>{FIRST_PARAGRAPH}<div role=alert>{USER_COMMENT}</div></div>"
        f"<div id=sidebar>{USER_COMMENT}</div></div>",
        ["Title", FIRST_PARAGRAPH],
    ),
    "no hints at all": (
        f"{MENU}<div>Sign in</div><div><h2>Title</h2><p>Lead.</p>{ARTICLE_HTML}<p>End.</p></div><div>Advert</div>"
        f"<div>{KEYWORDS}</div>{MENU}<p>Top</p>{MENU}<div>© Acme. {USER_COMMENT}</div>",
        ["Title", "Lead.", *ARTICLE_PARAGRAPHS, "End."],
    ),
    "keywords between paragraphs": (
        f"<p>{FIRST_PARAGRAPH}</p><div>{KEYWORDS}</div><p>{SECOND_PARAGRAPH}</p>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "only a middling paragraph": (
        f"{MENU}<p>{FIRST_PARAGRAPH[:96]}</p>{MENU}",
        [FIRST_PARAGRAPH[:96]],
    ),
    "unmarked comments": (
        f"<article><h1>T</h1><p>Brief.</article><div>{USER_COMMENT}</div>",
        ["T", "Brief."],
    ),
    "comments under a heading": (
        f"<article>{ARTICLE_HTML}<h3>2 Comments</h3><p>{USER_COMMENT}</article>",
        ARTICLE_PARAGRAPHS,
    ),
    "a link list in the article": (
        f"<article>{ARTICLE_HTML}<h2>See also</h2>{MENU}</article>",
        ARTICLE_PARAGRAPHS,
    ),
    "a bare wrapper around everything": (
        f"<div><div>Sign in</div>{MENU}<h1>Title</h1>{ARTICLE_HTML}<div>Advert</div><div>© Acme. {USER_COMMENT}</div></div>",
        ["Title", *ARTICLE_PARAGRAPHS],
    ),
    "paragraphs as boxes": (
        f"{MENU}<div><div>Lead.</div><div>{FIRST_PARAGRAPH}</div></div><p>Top",
        ["Lead.", FIRST_PARAGRAPH],
    ),
    "a title above the article": (
        f"{MENU}<h1>Title</h1><article>{ARTICLE_HTML}</article>",
        ["Title", *ARTICLE_PARAGRAPHS],
    ),
    "a teaser marked as an article": (
        f"<div>{ARTICLE_HTML}</div>{MENU}<article><p>Next week</article>",
        ARTICLE_PARAGRAPHS,
    ),
    "a form around the page": (
        f"<form>{MENU}<div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
        ["Title", *ARTICLE_PARAGRAPHS],
    ),
    "an article without prose": (
        f"<nav>x</nav><article><p>{KEYWORDS}<p>東京<p>1</article>",
        [KEYWORDS, "東京", "1"],
    ),
    "references, spacing and inline markup": (
        "<article><p> a&amp;b&nbsp;&lt;p&gt;\n\t&#233;<b>c</b><i>d</i> <a href=x>e</a><br>f<br> <br>g</article>",
        ["a&b <p> écd e f", "g"],
    ),
    "unseen text": (
        "<title>t</title><article>a<script>x='</article>'</script><style>p{}</style><!-- c --><span hidden>h</span>"
        "<span style='display: none'>s</span><button>b</button><![if x]><![odd[ y ]]>z</article>",
        ["az"],
    ),
    "highlighted code": (
        "<article><pre>x <span class=comment># why</span></pre></article>",
        ["x # why"],
    ),
    "cut short in a tag": ("<article><p>one<p>two <a href='x", ["one", "two"]),
    "cut short in text": ("<article><p>salt &amp", ["salt &"]),
    "all furniture": (f"<nav>{MENU}</nav><footer>{USER_COMMENT}</footer>", []),
    "very deep and very long": (
        "<article>" + "<div><b>" * 3000 + "<p>x" * 20_000,
        ["x"] * 20_000,
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_main_text(name):
    page, expected_blocks = PAGES[name]
    assert extract_page_text(page) == "\n".join(expected_blocks)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from(
            re.findall(
                r"<[^<>]*>|[<>&]|\w+ ",
                " ".join(PAGES["semantic furniture"][:1]) + "<>&",
            )
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, "old"),
        (1, "", None),
        *[(2, "﻿<article>🛒</article>", "old")] * 2,
    ]
    schema = "page_id long, html string, text string"
    expected = [(None, ""), (1, ""), (2, "🛒"), (2, "🛒")]
    assert_same_rows(
        collect_rows(extract_main_text(create_dataframe(spark, rows, schema))), expected
    )
    assert extract_main_text(create_dataframe(spark, [], schema)).isEmpty()


def test_extracts_complete_articles_from_sample(spark, generated):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = query_table(
        generated("sf0.1"), "pages", "SELECT page_id, url, html FROM pages"
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(collect_rows(page_texts(spark, generated("sf0.1"))), expected)
