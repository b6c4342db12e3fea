import re
from html import unescape

import pytest

from siftgate.llm.corpus import read_table
from siftgate.llm.html_text import (
    NodeStats,
    composite_density,
    extract_main_text,
    extract_page_text,
)
from siftgate.llm.queries import html_main_text
from tests.llm.texts import documents, prose, sorted_tuples

# The pages below are synthetic test data.
FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 150)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Ok.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nOk.\n{SECOND}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
ADVERT = "<div class='ad-slot'>Buy</div>"
SCRIPT = f"<script>a='</p>{OTHER}'</SCRIPT>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "bare divs": f"<div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}</div></div><div><a href=/c>Mail</a> us</div>",
    "unmarked notices": f"<div><p>{prose(4, 12)}<div><div>{ARTICLE_HTML}</div><div>{prose(5, 20)}</div></div>{LINKS}</div>",
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><section><p>{OTHER}<p>{OTHER}</section>",
    "split story": f"{LINKS}<div><h1>Title</h1></div><div><p>{FIRST}<p>Ok.</div>{LINKS}<div><p>{SECOND}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
    "no wrapper": f"{LINKS}{ARTICLE_HTML}<form>Search <input></form>",
    "longer comments": f'<div id="story">{ARTICLE_HTML}</div><div class="readerComments"><p>{OTHER}<p>{OTHER}</div>',
    "advert inside": f"<main><h1>Title</h1><p>{FIRST}{ADVERT}<p>Ok.<p>{SECOND}<div>{LINKS}</div></main>",
    "header": f"<article><header><h1>Title</h1></header><div><p>{FIRST}<p>Ok.</div><div><p>{SECOND}</div></article>",
    "in a form": f"<form><div class='has-sidebar'><main>{ARTICLE_HTML}</main><aside>{OTHER}</aside></div></form>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{FIRST}<br><br>Ok.<br/>{SECOND}</div>",
    "scripts": f"<title>T</title>{SCRIPT}<div>{ARTICLE_HTML}<!-- <p>{OTHER} --><style>p{{}}</style></div>",
    "hidden": f"<div>{ARTICLE_HTML}<p hidden>{OTHER}</p><div style='display: none'>{OTHER}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("wrapper", ["main", "div", "body"])
@pytest.mark.parametrize(
    "part",
    ["<section>{}</section>", "<div>{}</div>", "<section><div>{}</div></section>"],
)
def test_keeps_short_sibling_sections_of_article(wrapper, part):
    sections = [
        [prose(20, 50)],
        [prose(seed, 70) for seed in range(21, 27)],
        [prose(27, 35), prose(28, 35)],
    ]
    article_html = "".join(
        part.format("".join(f"<p>{text}</p>" for text in texts)) for texts in sections
    )
    page = f"<div>{LINKS}</div><{wrapper}><h1>Title</h1>{article_html}<div>{LINKS}</div>{ADVERT}</{wrapper}>"
    assert extract_page_text(page).split("\n") == [
        "Title",
        *(text for texts in sections for text in texts),
    ]


def test_keeps_short_block_in_main_regardless_of_markup():
    texts = [prose(seed, 70) for seed in range(21, 27)]
    article_html = "".join(f"<p>{text}</p>" for text in texts)
    assert extract_page_text(
        f"{LINKS}<main><section>{article_html}</section><div>{FIRST}</div></main>"
    ).split("\n") == [*texts, FIRST]


def test_decodes_entities_and_normalizes_whitespace_within_blocks():
    block = " x &lt; y &amp;amp;\n\t<b>bo</b>ld&nbsp;<a href=/>li</a>nk &#x1F642; 1 < 2"
    page = f'<article><p title="a>b">{block}</p><li>item'
    assert extract_page_text(page) == "x < y &amp; bold link 🙂 1 < 2\nitem"


def test_links_reduce_composite_density():
    body = NodeStats(chars=1_000, link_chars=200, tags=40, link_tags=10)
    plain = NodeStats(chars=300, tags=3)
    mixed = NodeStats(chars=300, link_chars=100, tags=3, link_tags=1)
    assert composite_density(plain, body) == pytest.approx(478.9, abs=0.1)
    assert composite_density(plain, body) > 3 * composite_density(mixed, body) > 0
    assert (
        composite_density(
            NodeStats(chars=300, link_chars=300, tags=3, link_tags=3), body
        )
        == 0
    )


def test_extracts_full_text_from_deeply_nested_long_and_malformed_pages():
    assert (
        extract_page_text("<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000)
        == ARTICLE_TEXT
    )
    assert extract_page_text("<article>" + ARTICLE_HTML * 3_000) == "\n".join(
        [ARTICLE_TEXT] * 3_000
    )
    assert (
        extract_page_text(ARTICLE_HTML + '<a href="' + "<a x=" * 50_000) == ARTICLE_TEXT
    )


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (1, ARTICLE_HTML),
        (1, ARTICLE_HTML),
        (None, "plain words"),
        (2, None),
        (3, ""),
        (4, f"<nav>{LINKS}</nav>"),
    ]
    pages_df = documents(spark, rows, "page_id long, html string").withColumnRenamed(
        "words", "text"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    expected = [
        (1, ARTICLE_TEXT),
        (1, ARTICLE_TEXT),
        (None, "plain words"),
        (2, ""),
        (3, ""),
        (4, ""),
    ]
    assert sorted_tuples(
        result_df.select("page_id", "text").collect()
    ) == sorted_tuples(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def article(html):
    blocks = re.split(
        r"</?(?:p|h1|br)>", html.partition("<article>")[2].partition("</article>")[0]
    )
    return "\n".join(
        filter(
            None,
            (" ".join(unescape(block.replace("<b>", "")).split()) for block in blocks),
        )
    )


def test_extracts_article_by_density_without_semantic_markup(spark, sample_dir):
    pages = [page.html for page in read_table(spark, sample_dir, "pages").collect()]
    unmarked_pages = (
        re.sub(r"<(/?)(article|nav|footer|div class=.ad.)>", r"<\1div>", html)
        for html in pages
    )
    assert sum(
        extract_page_text(unmarked) == article(html)
        for unmarked, html in zip(unmarked_pages, pages)
    ) > 0.9 * len(pages)


def test_extracts_article_from_every_sample_page(spark, large_sample_dir):
    pages = read_table(spark, large_sample_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, article(page.html), len(article(page.html)))
        for page in pages
    ]
    assert sorted_tuples(
        html_main_text(spark, large_sample_dir).collect()
    ) == sorted_tuples(expected)
