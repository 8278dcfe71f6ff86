"""Markup that once hid articles or left tags in the text, on pages made up for the tests."""

import time

import pytest

from bramble.llm.page_text import page_lines

STORY = "<p>The story.</p>"


@pytest.mark.parametrize("page", [
    f'<body class="no-sidebar"><article>{STORY}</article></body>',
    f'<html class="js cookies"><body id=comments><article>{STORY}</article></body></html>',
    f'<article class="post comments-open">{STORY}</article>',
    f'<article><div class="has-sidebar">{STORY}</div><div class="ad_box">Buy</div><div class="site-footer">End</div></article>',
    f"<article><p title=don't>The story.</p><ul id='main-nav'><li>Home</ul></article>",
    f'<article><a title="a > b" href=x></a>{STORY}</article><p unfinished',
])
def test_articles_are_kept_and_named_parts_dropped(page):
    assert page_lines(page) == ["+The story."]


def test_text_with_lone_signs_stays():
    assert page_lines("<article>1 < 2 and a=b \"c' </article>") == ["+1 < 2 and a=b \"c'"]
    assert page_lines("x < 3 <") == ["?x < 3 <"]


@pytest.mark.parametrize("part", ["<p ", "<b>", "<i></b>", "<!x ", "<a b='", '<a b="x', "<", "</p", "<a =="])
def test_long_broken_markup_ends_soon(part):
    start = time.process_time()
    page_lines(STORY + part * (300_000 // len(part)))
    assert time.process_time() - start < 4
