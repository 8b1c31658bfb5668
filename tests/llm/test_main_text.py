"""Main-text extraction, on the sample pages and on pages made up for the test."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hailstone.llm.html_tokens import TEXT
from hailstone.llm.main_text import (
    TokenWeights,
    max_subarray,
    fit_token_weights,
    extract_main_text,
)
from hailstone.llm.queries import extract_page_texts
from hailstone.sources.inputs import read_input
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.llm.texts import generate_text

PAGES_SCHEMA = "page_id bigint, html string"
STORY = generate_text(1, 60)
MORE = generate_text(2, 40)
ASIDE = generate_text(3, 80)
MENU_HTML = "<ul>" + "<li><a href='/x?a>b'>some link</a>" * 6 + "</ul>"
CASES = {
    None: "",
    "": "",
    "<html><head><title>only a title</title></head></html>": "",
    f"<nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>": "",
    "no markup, 1 < 2 &amp;amp; 3 &gt; 2": "no markup, 1 < 2 &amp; 3 > 2",
    "<P> caf&eacute;&#32;\n&#x41;<b>B</b>c&nbsp;d<BR>e<p><p>f</div></b>": "café ABc d\ne\nf",
    "<p>a<script>if (1<2) '</p>'</script><style>p{}</style><!-- <p>b -->c<script>d": "ac",
    f"<body class='has-sidebar'><header>{MENU_HTML}</header><div id=cookie-notice>{ASIDE}</div><main>"
    f"<article><header><h1>Title</h1></header><p>{STORY} <a href=x>a link</a><div class='ad'>buy"
    f"</div><form>{ASIDE}</form><table><tr><td>1<td>2</table><p>End.</article><section><p>{ASIDE}"
    f"</section></main><aside>{ASIDE}</aside>": f"Title\n{STORY} a link\n1\n2\nEnd.",
    f"<div>{MENU_HTML}</div><div><h1>Title</h1><p>{STORY}</p><p>{MORE}</p></div><div>{MENU_HTML}</div>"
    f"<div class=readerComments><article><p>{ASIDE}</p></article></div>": f"Title\n{STORY}\n{MORE}",
    "<article>" + f"<p>{STORY}" * 5000: "\n".join([STORY] * 5000),
    "<p>kept</p>" + "<a x='" * 50_000: "kept",
    "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_token_weights(read_input(spark, sample_dir, "pages"))


def extract_texts(pages, weights) -> list[str]:
    rows = pages.select("page_id", extract_main_text(col("html"), weights)).collect()
    return [text for _, text in sorted(rows)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_has_largest_sum(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_max_subarray_returns_first_on_tie():
    assert max_subarray([-1, 2, -9, 2]) == slice(1, 2)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split("</?(?:p|br|h1)>", re.split("</?article>", page)[1])
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = fetch_sql_rows("SELECT page_id, url, html FROM pages", sample_dir)
    expected = [
        (*key, extract_article(page), len(extract_article(page)))
        for *key, page in pages
    ]
    assert_rows_equal(extract_page_texts(spark, sample_dir), expected)


def test_words_score_positive_and_tags_negative(learned):
    assert learned.counts
    assert all((learned.of(kind) > 0) == (kind.name == TEXT) for kind in learned.counts)


def test_handles_edge_case_pages_with_learned_and_default_weights(frame, learned):
    for weights in (learned, TokenWeights()):
        assert extract_texts(frame(enumerate(CASES), PAGES_SCHEMA), weights) == list(
            CASES.values()
        )


def test_learned_weights_find_content_boundaries_in_unlabelled_pages(frame):
    def make_page(seed, tag):
        content = f"<{tag}><p>{generate_text(seed, 50)}</p><p>{MORE}</p></{tag}>"
        return (
            seed,
            f"<table><tr><td>{generate_text(-seed, 12)}</td></tr></table>{content}",
        )

    weights = fit_token_weights(
        frame([make_page(seed, "article") for seed in range(10, 300)], PAGES_SCHEMA)
    )
    held_out = frame(
        [make_page(seed, "span") for seed in range(400, 420)], PAGES_SCHEMA
    )
    expected = [f"{generate_text(seed, 50)}\n{MORE}" for seed in range(400, 420)]
    assert extract_texts(held_out, weights) == expected
    assert extract_texts(held_out, TokenWeights()) != expected


def test_null_duplicate_and_unlabelled_pages_yield_default_weights(frame):
    rows = [(None, None, 1), (1, "<p>a", 1), (1, "<p>a", 1)]
    for pages in (frame(rows, f"{PAGES_SCHEMA}, name int"), frame([], PAGES_SCHEMA)):
        assert fit_token_weights(pages) == TokenWeights()
