import gc
import os
import time

import pyarrow.parquet as pq
import pytest

from reelhouse import schemas as S
from reelhouse.functions import html as reader
from reelhouse.functions.html import parse_html, read_listing_page, read_review_page
from tests import independent_html as ref


def _pages(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["html"]).column("html").to_pylist()


@pytest.mark.parametrize("which", ["odd", "small"])
def test_review_pages_match_independent_reader(which, request):
    folder = request.getfixturevalue(which)
    for html in _pages(folder, "review_pages"):
        assert read_review_page(html) == ref.review_page(html)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_listing_pages_match_independent_reader(which, request):
    folder = request.getfixturevalue(which)
    for html in _pages(folder, "listing_pages"):
        assert read_listing_page(html, S.LISTING_TOTAL_PATH) == ref.listing_page(html, S.LISTING_TOTAL_PATH)


# The pages below are made up for the tests.

MODERN = """<section><div data-testid="tturv-total-reviews">2,310 reviews</div>
<article class="x user-review-item"><span class="ipc-rating-star--rating">8</span>
<h3 class="ipc-title__text"> Good &amp; bad </h3>
<div class="ipc-html-content-inner-div">Good <b>cast</b><br>weak plot</div>
<a data-testid="author-link" href="/u/1">ann</a><li class="review-date">Mar 5, 2024</li>
<span class="ipc-voting__label__count--up">1.2K</span></article>
<div class="lister-item mode-detail imdb-user-review"><a class="title">stray</a></div>
<article class="user-review-item"><h3 class="ipc-title__text"></h3></article></section>"""

LEGACY = """<div class="header"><div><span>1,234 Reviews</span></div></div>
<div class="lister-item mode-detail imdb-user-review collapsable"><a class="title">No rating here</a>
<span class="display-name-link"><a>bob</a></span><span class="review-date">5 March 2024</span>
<div class="text show-more__control">x<br/>y</div>
<div class="actions text-muted"> 7 out of 10 found this helpful. <span>Was this review helpful?</span></div></div>"""


def test_modern_blocks_win_and_fields_are_stripped_and_joined():
    modern_total, legacy_total, blocks = read_review_page(MODERN)
    assert modern_total == "2,310 reviews" and legacy_total is None
    assert [b["layout"] for b in blocks] == ["modern", "modern"]
    first, second = blocks
    assert first["summary"] == "Good & bad"
    assert first["text"] == "Goodcastweak plot"
    assert first["rating"] == "8" and first["up"] == "1.2K" and first["down"] is None
    assert second["summary"] == "" and second["rating"] is None and second["author"] is None


def test_legacy_block_without_rating_is_read_as_legacy():
    _, legacy_total, blocks = read_review_page(LEGACY)
    assert legacy_total == "1,234 Reviews"
    (block,) = blocks
    assert block["layout"] == "legacy" and block["rating"] is None
    assert block["author"] == "bob" and block["text"] == "xy"
    assert block["sentence"].startswith("7 out of 10 found this helpful.")


def test_unclosed_void_and_stray_tags():
    root = parse_html("<div><p>a<br>b</span></p><img src=x>c</div></div><i>")
    div = root.elements()[0]
    assert div.tag == "div" and div.stripped_text() == "abc"
    assert [e.tag for e in root.elements()] == ["div", "p", "br", "img", "i"]


def test_listing_entries_and_header_path():
    html = ("<div id='__next'><main><div></div><div><div></div><div></div><div><section><section><div><section>"
            "<section><div></div><div><div><section><div></div><div><div></div><div><div><div>1-50 of 1,234"
            "</div></div></div></div></section></div></div></section></section></div></section></section>"
            "</div></div></main></div><ul><li class='ipc-metadata-list-summary-item'>"
            "<a class='ipc-title-link-wrapper' href='/title/tt0000042/?ref_=x'><h3 class='ipc-title__text'>"
            "12. Paper Moons</h3></a></li><li class='ipc-metadata-list-summary-item'><h3 class='ipc-title__text'>"
            "3. 2001. Again</h3></li></ul>")
    header, entries = read_listing_page(html, S.LISTING_TOTAL_PATH)
    assert header == "1-50 of 1,234"
    assert entries == [("/title/tt0000042/?ref_=x", "12. Paper Moons"), (None, "3. 2001. Again")]


REVIEW = '<article class="user-review-item"><h3 class="ipc-title__text">Real</h3></article>'


@pytest.mark.parametrize("script", [
    "for (i=0; i<n; i++) { /* don't */ }",
    "var s = '<article class=\"user-review-item\">false</article>';",
    "if (a<b) x = \"</div>\" + '<li'",
])
@pytest.mark.parametrize("tag", ["script", "style", "SCRIPT"])
def test_script_content_is_text(tag, script):
    html = f"<div><{tag} type=x>{script}</{tag}>{REVIEW}</div>"
    assert read_review_page(html) == ref.review_page(html)
    assert [b["summary"] for b in read_review_page(html)[2]] == ["Real"]


@pytest.mark.parametrize("broken", ['<a b="x>', "<a b='x ", "<a it's>", "<p title=don't ", '<a "', "<!-- x", "<a =\"'>"])
def test_broken_tags_take_linear_time(broken):
    start = time.perf_counter()
    parse_html(broken * 8000)
    assert time.perf_counter() - start < 0.5


def test_a_quote_inside_a_value_hides_no_tags():
    blocks = read_review_page(f"<p title=don't>x</p>{REVIEW}<p>it's</p>")[2]
    assert [b["summary"] for b in blocks] == ["Real"]


def test_pages_leave_no_garbage():
    """A page's elements are freed as soon as it is read, without waiting for the garbage collector."""
    page = "<div class='lister-item mode-detail imdb-user-review'><div class='text show-more__control'>a<br>b</div></div>" * 50
    gc.collect()
    gc.disable()
    try:
        assert len(read_review_page(page)[2]) == 50
        assert gc.collect() < 50
    finally:
        gc.enable()


def test_class_lists_that_elements_share_are_parsed_once(monkeypatch):
    """Pages repeat few class lists over and over; parsing each one anew took most of the time."""
    parsed = []
    real = reader._attrs
    monkeypatch.setattr(reader, "_attrs", lambda raw: parsed.append(raw) or real(raw))
    assert len(read_review_page(REVIEW.replace("user-review-item", "user-review-item shared") * 40)[2]) == 40
    assert sum("shared" in raw for raw in parsed) <= 1
