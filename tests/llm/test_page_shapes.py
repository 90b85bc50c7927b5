"""Main text of pages with links, comments and headers in odd places. All pages are made up."""

from __future__ import annotations

import pytest

from sensorframe.llm import html_text

LONG = " ".join(["Plain words of a long paragraph that belongs to the article itself."] * 4)
MENU = "<nav><a href='/'>Home</a><a href='/x'>News of today</a></nav>"
TREE = html_text.grow(list(html_text.LABELLED))


def _text(body):
    return html_text.main_text(f"<html><body>{MENU}{body}<footer>About us</footer></body></html>", TREE)


@pytest.mark.parametrize(
    "linked",
    [
        "<h1><a href='/a'>A headline that links to itself</a></h1>",
        "<p><a href='/a'>A whole paragraph of the article may well be a single long link to some other place.</a></p>",
        "<ul><li><a href='/1'>First source of the article, page 3</a></li><li><a href='/2'>Second source of it, page 7</a></li></ul>",
    ],
)
def test_linked_blocks_of_an_article_are_kept(linked):
    plain = "\n".join(html_text.blocks(linked)[i].text for i in range(len(html_text.blocks(linked))))
    assert _text(f"<article>{linked}<p>{LONG}</p></article>") == f"{plain}\n{LONG}"
    assert _text(f"<article><p>{LONG}</p>{linked}</article>") == f"{LONG}\n{plain}"
    assert _text(f"<article><p>{LONG}</p>{linked}<p>{LONG}</p></article>") == f"{LONG}\n{plain}\n{LONG}"


@pytest.mark.parametrize("name", ["comment-list", "post-comments", "site-header", "comments", "page-footer"])
def test_comments_and_headers_inside_an_article_are_left_out(name):
    assert _text(f"<article><p>{LONG}</p><div class='{name}'><p>{LONG} I disagree.</p></div></article>") == LONG


@pytest.mark.parametrize("name", ["has-comments", "with-header", "comments-open", "entry-header", "post-header"])
def test_names_that_only_mention_furniture_hide_nothing(name):
    assert _text(f"<article><div class='{name}'><p>{LONG}</p></div></article>") == LONG


def test_links_around_blocks_make_teasers():
    teasers = "".join(f"<a href='/{k}'><div><h3>Another story</h3><p>Read on about it here</p></div></a>" for k in range(4))
    assert _text(f"<article><p>{LONG}</p></article><section>{teasers}</section>") == LONG
    unclosed = "<ul><li><a href='/'>Start<li><a href='/b'>Other</ul>"
    assert [b.link_share for b in html_text.blocks(f"{unclosed}<p>{LONG}</p>")] == [1.0, 1.0, 0.0]


def test_a_page_of_one_sentence_is_kept():
    assert _text("<h1>Closed</h1><p>We open again on Monday.</p>") == "Closed\nWe open again on Monday."
    assert _text("") == "" and html_text.main_text("x" * 3_000_000, TREE) == "x" * 3_000_000
