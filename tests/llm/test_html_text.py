"""Tests for main-text extraction on synthetic HTML pages with different layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortroom.llm.html_text import extract_main_text, main_text, smooth, split_threshold
from tests.llm.corpus import create_corpus_df
from tests.support import values

LONG_PARAGRAPH = " ".join(
    ["The harbour was rebuilt after the storm, and the ferries now run twice a day."]
    * 3
)
SECOND_PARAGRAPH = " ".join(
    ["Timetables are posted at the pier and change with the season."] * 3
)
BODY = f"<h1>Ferries</h1><p>{LONG_PARAGRAPH}</p><p>Yes.</p><h2>Times</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = f"Ferries {LONG_PARAGRAPH} Yes. Times {SECOND_PARAGRAPH} End."
MENU = "<ul>" + "<li><a href='/x'>Section</a></li>" * 8 + "</ul>"
COMMENT_TEXT = (
    "I disagree with all of this, and I am going to explain why at great length. " * 12
)
LAYOUTS = {
    "tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>
        <aside><p>{COMMENT_TEXT}</p></aside></main><form><p>Sign up</p></form><footer>Legal</footer>""",
    "classes": f"""<div id="topNav">{MENU}</div><div class="cookie-notice">{COMMENT_TEXT}</div>
        <div class="post">{BODY}<div class="ad_slot">Buy now</div></div>
        <div id="comments"><article><p>{COMMENT_TEXT}</p></article></div>""",
    "no hints": f"""<div class="k1">{MENU}</div><div class="k2"><div class="k3">{BODY}</div>
        <div class="k4"><b>Weather</b>: <i>sun</i>{MENU}</div></div>
        <div class="k5"><b>Legal</b></div>""",
    "title outside": f"{MENU}<h1>Ferries</h1><div>{BODY.removeprefix('<h1>Ferries</h1>')}</div>",
    "comments inside": f"""<article class="post comments-open">{BODY}
        <section class="comments"><p>{COMMENT_TEXT}</p></section></article>""",
    "nested comments": f"<article>{BODY}{f'<article><p>{COMMENT_TEXT}</p></article>' * 2}</article>",
    "wrapped article": f"<p>Welcome</p><article><article>{BODY}</article></article>",
    "roles and labels": f"""<main><div role="alertdialog"><p>{COMMENT_TEXT}</p></div>
        <div role="search">Search this site</div>{BODY}<div aria-label="Advertisement">Buy</div>
        <div itemprop="comment">{COMMENT_TEXT}</div><ol class="commentlist"><li>No.</ol></main>""",
    "short lead": f"""{MENU}<main><header><h1>Ferries</h1></header><div><p>{LONG_PARAGRAPH}</p><p>Yes.</p>
        <h2>Times</h2><p>{SECOND_PARAGRAPH}</p></div><section><p>End.</p></section></main>""",
    "wordy neighbour": f"<div><div>{BODY}</div><div><b>A reader</b><p>{COMMENT_TEXT}</p></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><b>Offers</b><br><i>today</i></table>",
    "flat": f"<div><b>Welcome</b></div>{MENU}{BODY}{MENU}<div><i>Legal</i></div>",
    "page-wide form": f"<form><div class='menu'>{MENU}</div><div>{BODY}</div></form>",
    "misleading name": f"<div class='sidebar-left'><main>{BODY}</main><aside>x</aside></div>",
    "never closed": f"<head><title>Site</title><nav>{MENU}<article>{BODY.replace('</p>', '')}",
    "sections": f"""{MENU}<section><h1>Ferries</h1><p>{LONG_PARAGRAPH}</p><p>Yes.</p></section>
        <section><h2 id="related-times">Times</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p></section>{MENU}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<p>a &amp; b&nbsp;&#x1F600; &lt;p&gt; &amp;amp;</p>", "a & b 😀 <p> &amp;"),
        (
            "<p> un<b>bro</b>ken\n\t words<br>next</p><p></p><p>last",
            "unbroken words next last",
        ),
        ("<p>a<script>x = '</p>'</script><!-- b --><style>p {}</style>c</p>", "ac"),
        (
            "<p>a <span class=ad><span>b</span> c</span>d <span hidden>e</span></p>",
            "a d",
        ),
        ("<header><h1>Title</h1><p>By someone</p></header><p>Text</p>", "Title Text"),
        (
            "<p>See:</p><p><a href=x>a paragraph that is a link</a></p>",
            "See: a paragraph that is a link",
        ),
        ("<p>a <span class=ad>never closed<p>b<p>c", "a b c"),
        ("<p>a <button><div>Like</div></button> b</p>", "a b"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<ul><li>See <a href=x>the report</a><li>Ask</ul>", "See the report Ask"),
        (
            "<table><tr><td><a href=x>Pier</a><td>twice a day</table>",
            "Pier twice a day",
        ),
        (f"<p>Text</p>{MENU}", "Text"),
        ("<b><p>mis</b>nested</p></div></span><![odd]><p>1 < 2</p>", "misnested 1 < 2"),
    ],
)
def test_strips_markup_and_normalizes_whitespace(inside, expected):
    assert main_text(f"<article>{inside}</article>") == expected


def test_heading_derived_section_id_does_not_imply_boilerplate():
    def build_section(title, text):
        return f"<section id={title.lower().replace(' ', '-')}><h2>{title}</h2>{text}</section>"

    content = build_section("Overview", LONG_PARAGRAPH) + build_section(
        "Related work", SECOND_PARAGRAPH
    )
    page = (
        f"<article>{content}{build_section('Reader comments', COMMENT_TEXT)}</article>"
    )
    assert (
        main_text(page) == f"Overview {LONG_PARAGRAPH} Related work {SECOND_PARAGRAPH}"
    )
    assert (
        main_text(
            f"<article>{BODY}{build_section('Related posts', COMMENT_TEXT)}</article>"
        )
        == EXPECTED_TEXT
    )


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    assert smooth(np.array([0, 0, 0, 6.0, 0, 0, 0]), 1.0).sum() == pytest.approx(6)
    assert split_threshold(np.array([1, 40, 0, 3, 55, 2.0])) == 40


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- & &# x <p> </p> <a> <nav> <li> <h1> <svg> <main>".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<article>" + "<div><p>Deep and long." * 20_000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (4, "u", deeply_nested_html),
    ]
    pages += [(None, "u", "plain text")] * 2 + [
        (5, "u", "<p>a&#" + "9" * 5_000 + ";b</p>")
    ]
    result_df = extract_main_text(
        create_corpus_df(spark, "pages", pages).selectExpr("*", "'old' AS text")
    )
    assert values(result_df, "page_id", "text") == [
        *[(None, "plain text")] * 2,
        *[(1, ""), (2, ""), (3, "")],
        (4, " ".join(["Deep and long."] * 20_000)),
        (5, "a\ufffdb"),
    ]
