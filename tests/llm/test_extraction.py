"""Tests for main-text extraction. All pages defined in this module are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, read_sample_rows, write_table
from tierflow.llm.extraction import (
    high_cluster_mask,
    extract_main_text,
    gaussian_smooth,
)
from tierflow.llm.queries import main_texts

LONG_PARAGRAPH = " ".join(
    ["A sentence of the article, long enough to count as prose."] * 4
)
BLOCKS = [
    "The title",
    f"First. {LONG_PARAGRAPH}",
    "Short.",
    "A heading",
    f"Last. {LONG_PARAGRAPH}",
    "End.",
]
ARTICLE_HTML = "".join(
    f"<{tag}>{text}</{tag}>" for tag, text in zip("h1 p p h2 p p".split(), BLOCKS)
)
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some link</a>" * 6 + "</ul>"
COMMENTS_HTML = f"<p>A reader writes. {LONG_PARAGRAPH}</p>" * 6
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{LONG_PARAGRAPH}</p></aside></main><footer>{LONG_PARAGRAPH}</footer>",
    "named": f"<div id=cookieBar>{LONG_PARAGRAPH}</div><div class='page has-sidebar'>"
    f"<div class=post>{ARTICLE_HTML}</div><div class=sidebar>Also</div></div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div>"
    f"<div>{LINKS_HTML}</div><div>© Us</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy <b>now</b><tr><td>© Us</table>",
    "comments": f"<article>{ARTICLE_HTML}</article><div id=comments><article>{COMMENTS_HTML}</article></div>",
    "form around all": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
    "flat": f"<div>We use cookies. {LONG_PARAGRAPH}</div>{LINKS_HTML}{ARTICLE_HTML}<div>{LINKS_HTML}</div><div>© Us</div>",
    "unnamed comments": f"<div class=x1>{LONG_PARAGRAPH}</div><div class=x2>{ARTICLE_HTML}<div class=x3>"
    + f"<div class=x4><b>Ann</b><p>{LONG_PARAGRAPH}</p><a>Reply</a></div>" * 5,
    "in parts": f"<div>{LINKS_HTML}</div><div class=x1>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div class=x2>").replace(
        "<h2>", "</div><div class=x3><a>Buy now</a></div><div class=x2><h2>"
    )
    + "</div><div class=x4>© Us</div>",
    "plain boxes of prose": f"<div><p>We use cookies. {LONG_PARAGRAPH}</p></div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>About us</h3><p>{LONG_PARAGRAPH}</p>{LINKS_HTML}</div><div><p>© Us. {LONG_PARAGRAPH}</p></div>",
    "a long plain thread": f"<div>{ARTICLE_HTML}</div><div><h3>Views</h3>"
    + f"<div><b>Ann</b><p>{LONG_PARAGRAPH}</p><a>Reply</a></div>" * 40,
    "a thread of bare lines": f"<div class=x1>{ARTICLE_HTML}</div><div class=x2>"
    + f"<div class=x3><p><b>Ann</b> {LONG_PARAGRAPH}</p></div>" * 40,
    "in sections": f"<div>{LINKS_HTML}</div><div><section>"
    + ARTICLE_HTML.replace("<h2>", "</section><section><h2>")
    + f"</section></div><div><p>© Us. {LONG_PARAGRAPH}</p></div>",
    "a site with a motto": f"<div><h1>Site</h1><p>{LONG_PARAGRAPH}</p></div>{LINKS_HTML}<div>{ARTICLE_HTML}</div>",
    "line breaks": f"<div class=x1>{LINKS_HTML}</div><div class=x2>{'<br><br>'.join(BLOCKS)}</div>© Us",
    "a box for each": "<div class=x1>"
    + "".join(f"<div>{text}</div>" for text in BLOCKS),
    "interrupted": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>").replace(
        "<h2>",
        f"<div class=ad>{LONG_PARAGRAPH}</div><form>Sign up <input></form>{LINKS_HTML}<p hidden>x</p><h2>",
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>T</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div class=x3><p>{}</p></div>"])
def test_includes_body_when_title_and_lead_are_in_separate_container(paragraph):
    blocks = [
        "The title",
        f"Lead. {LONG_PARAGRAPH}",
        *(f"{n}. {LONG_PARAGRAPH}" for n in range(3)),
    ]
    page = f"<div class=x1><h1>{blocks[0]}</h1><p>{blocks[1]}</p></div><div class=x2>"
    assert (
        extract_main_text(page + "".join(map(paragraph.format, blocks[2:]))).split("\n")
        == blocks
    )


def test_prefers_single_paragraph_article_over_longer_comments():
    comments_html = (
        f"<div><b>Ann</b><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p><a>Reply</a></div>" * 9
    )
    page = f"{LINKS_HTML}<div><h1>The title</h1><p>{LONG_PARAGRAPH}</p></div><div>{comments_html}</div>"
    assert extract_main_text(page) == f"The title\n{LONG_PARAGRAPH}"


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> a&amp;lt;\n\t<b>b</b>c <script>x='</p>'</script><!-- no -->"
    page += "&#233;&copy; <p><a>d</a> e<br>f"
    assert extract_main_text(page) == "a&lt; bc é©\nd e\nf"


def test_extracts_sample_and_edge_case_pages(spark, tmp_path, data_root):
    def extract_expected_text(page: str | None) -> str:
        article_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    long_page = f"<article>{f'<p>{LONG_PARAGRAPH}𝔘' * 5_000}</article>"
    edge_case_rows = [
        (900, None, None),
        (901, "u", ""),
        (None, "u", f"<nav>{LINKS_HTML}</nav><footer>Us</footer>"),
    ]
    rows = [
        *read_sample_rows(data_root, "pages"),
        *edge_case_rows,
        *edge_case_rows,
        (902, "u", long_page),
    ]
    expected = Counter(
        (*row[:2], extract_expected_text(row[2]), len(extract_expected_text(row[2])))
        for row in rows
    )
    assert (
        to_multiset(main_texts(spark, write_table(tmp_path, "pages", rows))) == expected
    )


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <article> <main> <nav> <h1> <li> <td> <br/>".split()
)
HTML_FRAGMENTS += [
    "<script>",
    "</script>",
    "<![x",
    "<!--",
    "<",
    ">",
    "&#",
    "<p hidden>",
    "a ",
    "\n",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_deep_nesting_and_oversized_numeric_entities():
    assert (
        extract_main_text("<div>" * 20_000 + f"deep &#{'9' * 5_000};") == "deep \ufffd"
    )


def test_smoothing_assigns_short_line_between_long_lines_to_high_cluster():
    ratios = np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 1, 0, 0.0])
    assert np.flatnonzero(high_cluster_mask(gaussian_smooth(ratios, 1.0))).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]
