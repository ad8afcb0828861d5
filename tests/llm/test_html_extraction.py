"""Tests for main text extraction from HTML pages with known article text. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classmill.llm.html_extraction import extract_main_text
from classmill.llm.page_layout import page_layout
from classmill.runtime.frames import create_local_dataframe
from tests.llm.corpora import collect_sorted_by_id, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"

# No tag or class name in this markup distinguishes boilerplate from the article.
NON_SEMANTIC_TEMPLATE = """<body><div class="c1"><div>The Daily Nothing</div><div>All the news, all the time</div></div>
<div class="c2"><div class="c3"><h2>{title}</h2>{paragraphs}<div class="c4">Tell your friends about us</div></div>
<div class="c5"><p>Weather: {weather}</p></div></div><div>Printed on recycled pixels</div>"""

SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{noise}</title><style>p > b {{}}</style></head>
<body class="has-sidebar"><form id="page"><header><h1>{noise}</h1></header><nav><a href="/">{noise}</a></nav>
<div class="cookieNotice">{noise}</div><main><article><header><h1>{title}</h1><p>{noise}</p></header>{paragraphs}
<div class="ad-slot">{noise}</div><script>if (a < b) write("</p>{noise}")</script><form><label>{noise}</label></form>
<section id="comments"><article><p>{noise}</p></article></section></article><div>{noise}</div></main>
<aside>{noise}</aside><footer>{noise}</footer></form></body></html>"""


def generate_page_and_article(template: str, seed: int) -> tuple[str, str]:
    title, *body = [
        generate_text(f"{seed} {i}", 6 + 20 * i) for i in range(2 + seed % 4)
    ]
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in body)
    page = template.format(
        title=title,
        paragraphs=paragraphs,
        noise=generate_text(-seed, 9),
        weather=["sun", "rain"][seed % 2],
    )
    return page, "\n".join([title, *body])


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = create_local_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [row.text for row in collect_sorted_by_id(extract_main_text(pages_df))]


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy 1 < 2", ["<p> &amp; éé © 1 < 2"]),
        ("<P title='>' lang=\">\">a<!-- <p>b -->c</P></div></span>", ["ac"]),
        (
            "a<SCRIPT>'</p>'</SCRIPT >b<button>c</button><span hidden><span>d</span>e</span><svg/>f",
            ["abf"],
        ),
        ("<div><button>a</div>b<script>never closed", ["b"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [text for _, text in page_layout("host", source)["blocks"]] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;!-x",
                "p",
                "li",
                "a href",
                "article",
                "script",
                "<!--",
                "hidden",
            ]
        )
    )
)
def test_arbitrary_input_parses_to_normalized_non_empty_blocks(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for _, text in page_layout("", "".join(fragments))["blocks"]
    )


def test_removes_boilerplate_by_entropy_across_pages_and_by_markup_on_single_page(
    spark,
):
    site_pages = [
        generate_page_and_article(NON_SEMANTIC_TEMPLATE, seed) for seed in range(30)
    ]
    site_pages += [site_pages[0]] * 60
    (semantic_page, semantic_article), (non_semantic_page, _) = (
        generate_page_and_article(SEMANTIC_TEMPLATE, 3),
        site_pages[1],
    )
    pages = [("https://daily.example/a", page) for page, _ in site_pages]
    pages += [
        ("https://a.example/", semantic_page),
        ("https://b.example/", non_semantic_page),
    ]
    *site_texts, semantic_text, non_semantic_text = extract_texts(spark, pages)
    assert (
        site_texts == [article for _, article in site_pages]
        and semantic_text == semantic_article
    )
    assert "Tell your friends" in non_semantic_text


@pytest.mark.parametrize(
    "template",
    [
        "<article><h1>{}</h1><p>{}</article>",
        "<div><h1>{}</h1><p>{}</div><div>elsewhere</div>",
        "<div class='post-header'><h1>{}</h1>by us</div><div class='words'><p>{}</div>",
    ],
    ids=["marked", "unmarked", "title apart"],
)
def test_preserves_title_shared_by_many_articles(spark, template):
    articles = [f"Same opening.\n{generate_text(seed, 30)}" for seed in range(12)]
    pages = [
        ("http://x.example/", template.format(*text.split("\n"))) for text in articles
    ]
    assert extract_texts(spark, pages) == articles


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 10) for seed in range(20_000)]
    pages = [
        (None, None),
        (None, ""),
        ("no host", "plain"),
        ("http://long.example", "<p>".join(paragraphs)),
    ]
    assert extract_texts(spark, pages) == ["", "", "plain", "\n".join(paragraphs)]
    assert extract_texts(spark, []) == []


def test_other_columns_pass_through(spark):
    conflicting_cols = dict.fromkeys(["host", "nodes", "shape", "text"], F.lit("own"))
    [row] = extract_main_text(
        create_local_dataframe(spark, [(None, None, "<p>a")], PAGE_SCHEMA).withColumns(
            conflicting_cols
        )
    ).collect()
    assert row.asDict() == {
        "page_id": None,
        "url": None,
        "host": "own",
        "nodes": "own",
        "shape": "own",
        "text": "a",
    }
