"""Test main-text extraction on HTML pages with known article content. All pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    collect_checked_rows,
    assert_rows_equal,
    text,
)
from tillhouse.llm import queries
from tillhouse.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_article,
)
from tillhouse.llm.html_tree import Node

BLOCKS = [text(seed, n_words) for seed, n_words in enumerate([60, 3, 45, 80, 50, 55])]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS]
BODY = "".join(PARAGRAPHS)
ARTICLE = "\n".join(["Title", *BLOCKS])
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{i}'>{text(i, 2)}</a>" for i in range(8)) + "</ul>"
)
COMMENTS_HTML = f"<p>{text(20, 300)}</p>" * 3

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{BODY}"
    f"<aside>{text(9, 40)}</aside><footer>Filed today</footer></article></main><footer>{text(8, 30)}</footer>",
    "bare": f"<div>{LINKS}</div><div>We bake biscuits.</div><div><h1>Title</h1>{BODY}</div><div>All rights kept</div>",
    "title outside": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div><div>{LINKS}</div>",
    "two parts": f"<div>{LINKS}</div><div><div><h1>Title</h1>{''.join(PARAGRAPHS[:4])}</div>"
    f"<div><a href=/>Buy now</a></div><div>{''.join(PARAGRAPHS[4:])}</div></div>",
    "wrapped paragraphs": f"<div>{LINKS}</div><div><h1>Title</h1>{''.join(f'<div>{p}</div>' for p in PARAGRAPHS)}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{'<br>'.join(BLOCKS)}<tr><td>Imprint</table>",
    "long comments": f"<div class='post has-sidebar'><h1>Title</h1>{BODY}</div><div id=readerComments>{COMMENTS_HTML}</div>",
    "page in a form": f"<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}<div class=ad-slot>Buy</div>{LINKS}</div></form>",
    "unclosed": f"<div>{LINKS}</div><div><h1>Title</h2><p><b>{'<p>'.join(BLOCKS)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head><body>'
    assert extract_article(head + LAYOUTS[layout]) == ARTICLE


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &#233;\n\t&lt;i&gt; <a href=x>li</a><b>nk</b> <!-- no --><span hidden>no</span>z</p>tail"
    assert extract_article(page) == "a&b é <i> link z\ntail"


def test_composite_density_matches_manual_calculation():
    node = Node("div", None, 0)
    node.chars, node.link_chars, node.tags, node.link_tags = 100, 20, 4, 2
    assert composite_density(node, 0.1) == pytest.approx(
        25 * math.log(10) / math.log(math.log(25 + 10 + math.e))
    )


FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a>",
    "</a>",
    "<h1>",
    "<header>",
    "<article>",
    "<li>",
    "<td>",
    "<svg>",
]
FRAGMENTS += [
    "<br/>",
    "<script>",
    "<!--",
    "<![x[",
    "<?",
    "&#x110000;",
    "&#xD800;",
    "<",
    ">",
    '"',
    "word",
    " ",
    "\0",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_normalized_lines(page):
    actual = extract_article(page).encode().decode()
    assert not actual or all(
        line and line == " ".join(line.split()) for line in actual.split("\n")
    )


def test_edge_case_pages(spark):
    text_by_page = {
        None: "",
        "": "",
        "plain": "plain",
        f"<nav>{LINKS}</nav>": "",
        "<div>" * 20_000 + "deep 😀": "deep 😀",
    }
    text_by_page |= {
        "<p>line" * 30_000: "\n".join(["line"] * 30_000),
        f"&#{'9' * 5000};": "�",
    }
    input_rows = [(1, page) for page in text_by_page] * 2
    actual = collect_checked_rows(
        extract_main_text(
            create_documents_df(spark, input_rows, "page_id long, html string")
        )
    )
    expected = [
        {
            "page_id": 1,
            "html": page,
            "text": text_by_page[page],
            "n_chars": len(text_by_page[page]),
        }
        for _, page in input_rows
    ]
    assert_rows_equal(actual, expected)
    assert (
        collect_checked_rows(
            extract_main_text(create_documents_df(spark, [], "html string"))
        )
        == []
    )


def test_query_extracts_articles_from_sample_pages(spark, larger_dir):
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, larger_dir).collect()
    }
    for page in queries.read_corpus_table(spark, larger_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert actual[page.page_id] == "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
