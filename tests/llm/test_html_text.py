"""Test that HTML extraction returns the full article without boilerplate. Pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, table
from tests.support.compare import assert_rows_equal, get_physical_plan
from tierhouse.llm import jobs
from tierhouse.llm.html_text import (
    extract_main_text,
    extract_article,
    gaussian_smooth,
    upper_cluster_mask,
)

ONE = random_text(90, 1)
TWO = random_text(70, 2)
OTHER = random_text(25, 3)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>a</li><li>b</ul><p>End.</p>"
EXPECTED = f"Title\n{ONE}\nPart\n{TWO}\na\nb\nEnd."
MENU = "<ul>" + "<li><a href='/'>Home</a></li>" * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>",
    "named": f"<div class='cookie-banner'><p>{OTHER}</p></div><div id=content>{ARTICLE}"
    f"<div class='commentList'>{f'<div><p>{OTHER}</p></div>' * 30}</div></div>",
    "nameless": f"<div>{MENU}</div><div><div class=a>{ARTICLE}</div><div class=b><p>{OTHER}</p>"
    f"{MENU}</div></div><div class=c>{f'<div><b>Ann</b><p>{OTHER}</p></div>' * 4}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><a href=x>Buy now</a></table>",
    "flat": f"{MENU}{ARTICLE}{MENU}<div>© someone</div>",
    "in_a_form": f"<form><div class='has-sidebar'>{MENU}<div>{ARTICLE}</div></div></form>",
    "interrupted": "<article>"
    + ARTICLE.replace(
        "<h2>", f"<div class=ad>{OTHER}</div><form>Join<input></form>{MENU}<h2>"
    )
    + f"<p hidden>{OTHER}</p><script>var t='</p><p>x';</script><!-- {OTHER} --></article>",
    "own_header": "<article>"
    + ARTICLE.replace("<h1>Title</h1>", "<header><h1>Title</h1><p>By Ann</p></header>")
    + "</article>",
    "named_header": "<div class=post>"
    + ARTICLE.replace(
        "<h1>Title</h1>", "<div class=post-header><h1>Title</h1>By Ann</div><div>"
    ),
    "described": f"<article class='post has-comments category-social tag-ads'>{ARTICLE}</article>"
    f"<div id=comments>{f'<p>{OTHER}</p>' * 30}</div>",
    "announced": f"<main>{ARTICLE}<section><h2>3 Comments</h2>{f'<p>{OTHER}</p>' * 3}</section>"
    f"<div><h3>Related articles</h3><p>{OTHER}</p></div></main>",
    "sections": "<div><section>"
    + ARTICLE.replace("<h2>", "</section><section><h2>")
    + "</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_article(page) == EXPECTED


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> caf&eacute;\n &amp;&#x20;<b>bo</b>ld&nbsp; <a href=x>link</a> &lt;p&gt; </p>"
    assert extract_article(page) == "café & bold link <p>"


def test_keeps_article_titled_comments():
    page = (
        f"<article><h1>Comments</h1><p>{ONE}</p><h2>Comments</h2><p>{TWO}</p></article>"
    )
    assert extract_article(page) == f"Comments\n{ONE}\nComments\n{TWO}"


def test_prefers_short_article_over_long_ad():
    page = f"<div class=ad>{ONE}</div><article><h1>Hi</h1><p><b>Hi<br></article><div>{TWO}</div>"
    assert extract_article(page) == "Hi\nHi"


def test_prefers_text_with_headline_over_longer_unlabeled_comments():
    comments = f"<div>{f'<p>{TWO}</p>' * 3}</div>"
    page = f"<title>News | Site</title><div><h2>News</h2><p>{OTHER}</p></div>{comments}"
    assert extract_article(page) == f"News\n{OTHER}"


def test_keeps_individually_wrapped_paragraphs_together():
    wrapped = "".join(
        f"<div class=c{n}>{text}</div>" for n, text in enumerate([ONE, TWO, "End."])
    )
    assert (
        extract_article(f"{MENU}<div><h1>Title</h1>{wrapped}</div>")
        == f"Title\n{ONE}\n{TWO}\nEnd."
    )


def test_returns_top_level_text_when_only_dense_line_is_an_isolated_heading():
    assert extract_article(f"word<div><h2>{OTHER}</h2></div>") == "word"


def test_smoothing_and_clustering_identify_dense_lines():
    ratios = np.array([2.0, 3, 2, 2, 2, 200, 1, 300, 2, 2, 3, 2])
    is_dense = upper_cluster_mask(np.log1p(gaussian_smooth(ratios, 1.0)))
    assert is_dense[5:8].all() and not is_dense[:3].any() and not is_dense[-2:].any()


MALFORMED_HTML = [
    "<![foo]>",
    "<![ x",
    "<a " * 50_000,
    f"<i x='&#{'9' * 5000};'>",
    "<div>" * 50_000,
]


@pytest.mark.parametrize("damage", MALFORMED_HTML, ids=lambda markup: markup[:8])
def test_malformed_html_does_not_raise_or_hang(damage):
    assert extract_article(f"<p>{ONE}</p>{damage}") == ONE


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> </article> <nav> </nav> <h1> </h1> <a> </a> <b> </b> "
            "<li> <td> <br> </br> <header> <svg> </svg> <body> </body> <main> word &amp < >".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    def extract_expected_text(page):
        inner_html = re.search(
            r"(?s)<article>(.*)</article>", page or "<article></article>"
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (p["page_id"], p["url"], extract_expected_text(p["html"]))
        for p in table(corpus_dir, "pages")
    ]
    assert_rows_equal(
        jobs.page_texts(spark, corpus_dir), [(*row, len(row[2])) for row in expected]
    )


def test_extracts_text_from_edge_case_rows_without_shuffle(spark):
    long_text = random_text(200_000, "long")
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, f"<p>{long_text}", None),
        *[(3, "<p>a", "x")] * 2,
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    extracted_df = extract_main_text(pages_df).drop("html")
    assert_rows_equal(
        extracted_df, [(1, ""), (2, ""), (None, long_text), (3, "a"), (3, "a")]
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
