"""Main text of web pages, on pages made up here."""

from __future__ import annotations

import pytest

from staylens.llm import pages

LONG = "A sentence of the article that is long enough to surge. " * 3
LONG = LONG.strip()
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About this site</a></li></ul></nav>"
OTHER = "Something that another reader wrote below the article. " * 20


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>", "<div class='content has-sidebar'>{}</div>",
                                   "<form id='page'><div class='header-fixed'>{}</div></form>"])
def test_text_is_kept_and_everything_beside_it_left_out(frame):
    cases = {
        f"<p>{LONG}</p>": LONG,
        f"<header class='entry-header'><h1>Title</h1></header><p>{LONG}</p>": f"Title\n{LONG}" if "<article>" in frame else LONG,
        f"<div class='article-header'><h1>Title</h1></div><p>{LONG}</p>": f"Title\n{LONG}",
        f"<h1><a href='#'>Linked</a></h1><p>{LONG}</p>": f"Linked\n{LONG}",
        f"<p>{LONG}</p><section id='comments'><h2>2 comments</h2><p>{OTHER}</p></section>": LONG,
        f"<p>{LONG}</p><ol class='comment-list'><li><article>{OTHER}</article></li></ol>": LONG,
        f"<p>{LONG}</p><nav>{OTHER}</nav>": LONG,
        f"<p>{LONG}</p><p class='related-work'>Short.</p>": f"{LONG}\nShort.",
        f"<p>{LONG}</p>{'<div class=ad>Buy now</div>' * 3}<p>The end.</p>": f"{LONG}\nThe end.",
        f"<p>{LONG}</p><div class='adSlot'>Buy</div><aside>More</aside><div class='site-footer'>(c)</div>": LONG,
    }
    for body, expected in cases.items():
        page = f"<html><head><title>T</title></head><body>{MENU}{frame.format(body)}<footer>Imprint</footer></body></html>"
        assert pages.main_text(page) == expected, body[:60]


def test_surge_and_dive_find_the_text_of_a_page_without_hints():
    links = "".join(f"<div><a href='/{i}'>Another page of this site, number {i}</a></div>" for i in range(9))
    page = f"<div>12 May</div>{links}<p>{LONG}</p><p>Short.</p><p>{LONG}</p>{links}<div>Imprint</div>"
    assert pages.main_text(page) == f"{LONG}\nShort.\n{LONG}"


def test_null_pages_extra_columns_and_empty_tables(spark):
    columns = "page_id long, html string, text int, n_chars string"
    rows = spark.createDataFrame([(1, None, 1, "x"), (2, "", 1, "x"), (3, "<p>a &amp;\n b", 1, "x")], columns)
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_main_text(rows).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("a & b", 5)}
    assert pages.extract_main_text(rows.limit(0)).isEmpty()
