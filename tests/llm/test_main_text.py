"""Main-text extraction on small pages made up for the test."""

from __future__ import annotations

import html
import random

import pytest

from shelfprice.llm.main_text import extract_main_text, main_text

from .conftest import prose

LONG = "The harbour was quiet that winter, and the river carried ladders of copper light past every stone."


def page(*parts: str) -> str:
    return "<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body>" + "".join(parts) + "</body></html>"


def test_everything_around_the_article_goes_and_every_line_of_it_stays():
    got = main_text(page(
        '<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>',
        '<div id="sidebar-left"><p>', LONG, "</p></div>",
        "<article><header><h1>Title &amp; more</h1></header><p>Short.</p><script>var a = '<p>x</p>';</script>",
        f"<p>{LONG}\n  <b>Bold</b>ly&nbsp;said.<br>Next</p><ul><li>one</li><li>two</li></ul>",
        "<form><p>Your address</p><input><button>Send</button></form><div class='ad'>Buy now.</div>",
        "<table><tr><td>a</td><td>b</td></tr></table><!-- gone --><p>End.</p>",
        f"<section id='comments'><article class='comment'><p>{LONG}</p></article></section></article>",
        "<footer>&copy; site</footer>"))
    assert got.split("\n") == ["Title & more", "Short.", f"{LONG} Boldly said. Next", "one", "two", "a b", "End."]


def test_page_without_an_article_element():
    links = "".join(f'<li><a href="/{k}">Place {k}</a></li>' for k in range(9))
    got = main_text(page(f"<div><ul>{links}</ul></div><div id=c><h1>Head</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"))
    assert got.split("\n") == ["Head", LONG, "Short.", LONG]


@pytest.mark.parametrize("wrapper", ["<form id=aspnet>%s</form>", '<div class="has-sidebar">%s</div>',
                                     '<div class="page header">%s</div>', "<nav>%s", "%s"])
def test_wrappers_around_the_whole_page_hide_nothing(wrapper):
    assert main_text(page(wrapper % f"<article><p>{LONG}</p></article>")) == LONG


def test_form_around_a_page_without_an_article_element():
    assert main_text(page(f"<form><p>{LONG}</p><input></form>")) == LONG


@pytest.mark.parametrize("body, want", [
    (None, ""), ("", ""), ("  ", ""), ("plain", "plain"), ("<p>a<![foo bar]>b", "ab"), ("<p>one<p>two", "one\ntwo"),
    ("<p>cut <a hre", "cut"), ("<p>cut <!-- note > x", "cut"), ("<p>1 < 2 &am", "1 < 2 &am"), ("<nav>x</nav>", ""),
    ("<p>a</b></i></p></div>b", "a\nb"), ("&#xD800;&#0;é", "��é")])
def test_odd_markup(body, want):
    assert main_text(body) == want


def test_articles_written_as_html_are_read_back_whole():
    rng = random.Random(3)
    for _ in range(60):
        blocks = [prose(rng, rng.choice([1, 2, 5, 40, 90])) + rng.choice(["", " & <x>", " é"]) for _ in range(rng.randrange(1, 12))]
        marked = [f"<{t}>{html.escape(b)}</{t}>" for b in blocks for t in [rng.choice(["p", "h2", "div", "li", "blockquote"])]]
        around = f"<nav><ul><li><a href='#'>{prose(rng, 2)}</a></li></ul></nav><div class='ad'>{prose(rng, 30)}</div>"
        assert main_text(page(around, "<article>", *marked, "</article>", f"<footer>{prose(rng, 9)}</footer>")) == "\n".join(blocks)


def test_all_pages_keep_their_row(spark):
    rows = [(1, "u", f"<p>{LONG}", "old", 7), (1, "u", f"<p>{LONG}", "old", 7), (None, None, None, None, None),
            (2, "v", "<p>" + "word " * 200_000, "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = extract_main_text(pages).select("page_id", "url", "text", "n_chars").collect()
    assert sorted((r["page_id"] or 0, r["n_chars"]) for r in got) == [(0, 0), (1, len(LONG)), (1, len(LONG)), (2, 999_999)]
    assert extract_main_text(pages.limit(0)).count() == 0
