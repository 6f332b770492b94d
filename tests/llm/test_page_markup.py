"""Markup that must not cost text, and pages on which only the template tells furniture."""

import time

import pytest

from stratus.llm.page_text import extract_pages, main_text


@pytest.mark.parametrize("html,text", [
    ('<div style="overflow:hidden"><p>kept</p></div>', "kept"),
    ('<p aria-hidden="false">kept</p>', "kept"),
    ("<p hidden>gone</p><p>kept</p>", "kept"),
    ('<h2 id="related-work">Related work</h2><p>kept</p>', "Related work\n\nkept"),
    ('<section id="social-impact"><p>kept</p></section>', "kept"),
    ('<div id="site-footer">gone</div><p>kept</p>', "kept"),
    ("<p>a<svg/>b</p><p>c</p>", "ab\n\nc"),
    ("<p>1 < 2 and <b>3 > 2</b></p>", "1 < 2 and 3 > 2"),
    ("<p>kept <a hre", "kept"),
    ("<p>kept</p><script>if (a > b) gone", "kept"),
    ('<p title="a > b < c">kept</p>', "kept"),
])
def test_markup(html, text):
    assert main_text(html, [], [], [], []) == text


@pytest.mark.parametrize("html", ["<a " * 50_000, '<a "' * 50_000 + ">", "<button>" * 50_000])
def test_unclosed_tags_take_no_longer(html):
    start = time.perf_counter()
    main_text(html, [], [], [], [])
    assert time.perf_counter() - start < 5


def test_the_template_finds_furniture_without_telling_names(spark):
    """Made-up pages of one site: a box that never changes, and a body that always does."""
    page = "<div class=x1><p class=x2>Call us now for offers</p></div><div class=x3><p class=x4>Story {0} of day {0}</p></div>"
    rows = [(i, f"http://site.example/{i}", page.format(i)) for i in range(30)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} of day {i}" for i in range(30)}
    assert main_text(rows[3][2], [], [], [], []) == "Call us now for offers\n\nStory 3 of day 3"
