import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries
from linkrank.llm.html_text import extract_main_text, main_text
from tests.llm.support import (
    preserves_extra_columns,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic HTML pages.
BLOCKS = [
    "A headline",
    make_random_text(1, 60),
    "Short.",
    make_random_text(2, 80),
    make_random_text(3, 40),
    "End.",
]
FIRST_HALF = (
    f'<h1 id="social-life">{BLOCKS[0]}</h1>\n  <p>{BLOCKS[1]}</p><p>{BLOCKS[2]}'
)
SECOND_HALF = "".join(f"\n  <p>{block}</p>" for block in BLOCKS[3:])
ARTICLE = FIRST_HALF + SECOND_HALF
COMMENT_HTML = f'<div class="k7"><div><a href="/u">reader</a> <i>wrote</i></div><p>{make_random_text(6, 40)}</p></div>'
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(8)) + "</ul>"
FILLER_HTML = f"<p>{make_random_text(4, 300)}</p>"
HTML_FRAGMENTS = "< > </ <! <![ <? ]]> <p> </p> <a> <div> </div> <td> <h1> <article> <svg/> &# & ; x 9 '".split()
LAYOUTS = {
    "semantic": f"<header>Site{MENU}</header><article>{ARTICLE}</article><aside>{FILLER_HTML}</aside><footer>c</footer>",
    "ratios alone": f"<div>Welcome!{MENU}</div><div>{ARTICLE}</div><div>{MENU}<b>Buy</b> <i>now</i></div><div>c</div>",
    "table": f"<table><tr><td>{MENU}Log in<td>{ARTICLE}<td>{MENU}Weather</table>",
    "named": f'<div class="has-sidebar"><div id="cookieBar">{FILLER_HTML}</div><div class="post tag-ads">{ARTICLE}</div>',
    "comments": f'<main><article>{ARTICLE}</article><section id="comments"><article>{FILLER_HTML}</article></section>',
    "unnamed comments": f"<article>{ARTICLE}</article><div><div>{FILLER_HTML}</div></div>",
    "inserts": f'<article>{ARTICLE}<div class="ad">Buy</div>{MENU}<form>Sign up</form><p hidden>x</p></article>',
    "wrapped in a form": f"<form>{MENU}<article>{ARTICLE}</article></form>",
    "wrapped with a sidebar": f'<div class="content-sidebar"><article>{ARTICLE}</article><div>{FILLER_HTML}</div></div>',
    "unnamed thread": f"<div><div>{ARTICLE}</div><div><h3>Readers</h3>{COMMENT_HTML * 5}</div></div>",
    "chapters": f'<div>{MENU}</div><div><div class="c">{FIRST_HALF}</div><div class="c">{SECOND_HALF}</div></div>',
    "flat": f"Welcome{MENU}{ARTICLE}{MENU}<small>Imprint</small>",
    "unnamed notices": f"<div>{make_random_text(7, 40)}</div><div>{ARTICLE}</div><div>{make_random_text(8, 50)}</div>",
    "flat with notices": f"<p>{make_random_text(7, 30)}</p>{ARTICLE}<div>{make_random_text(8, 30)}</div>",
    "only divisions": f"<div>{MENU}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "lead and body": f"<div><div>{FIRST_HALF}</div><div>{SECOND_HALF}</div><div>{COMMENT_HTML * 3}</div></div>",
    "flat with a thread": f"{MENU}{ARTICLE}<div>{COMMENT_HTML * 2}</div><div><p>{make_random_text(9, 20)}</p></div>",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<title>Site</title><body>{LAYOUTS[layout]}").split("\n") == BLOCKS
    )


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("layout", ["{story}{teaser}", "{teaser}{story}"])
def test_prefers_main_content_over_teaser_in_article_tag(layout, heading):
    teaser = f"<article><{heading}>Read next</{heading}><p>{make_random_text(10, 60)}</p></article>"
    assert (
        main_text(
            MENU + layout.format(story=f"<div>{ARTICLE}</div>", teaser=teaser)
        ).split("\n")
        == BLOCKS
    )


def test_strips_inline_markup_and_decodes_entities():
    page = "<p>Caf&eacute; <b>&amp;lt;</b>\n\t&#x1F600;<script>'</p>'</script> un<a>link</a>ed<!-- no --><br>Next"
    assert main_text(page) == "Café &lt; 😀 unlinked\nNext"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(5, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("x", "x"),
        ("x", "x"),
        ("<div>" * 5_000 + long_text, long_text),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(page, None) for page, _ in cases], "html string, text int"
        )
    )
    rows = extract_main_text(pages).collect()
    assert [(row.html, row.text) for row in rows] == cases and preserves_extra_columns(
        rows
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_blocks_from_corpus_pages(spark, medium_data):
    expected = {}
    for page in read_table_rows(medium_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    assert {
        row.page_id: row.text
        for row in queries.page_texts(spark, medium_data).collect()
    } == expected
