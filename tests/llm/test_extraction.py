"""Tests for main text extraction from synthetic pages, with and without markup heuristics."""

import html
import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.html_tree import Page
from shelfcast.llm.style_tree import (
    ExtractionSettings,
    extract_main_text,
    parse_pages,
    site_style_tree,
)
from tests.helpers import make_df, read_pandas, values
from tests.llm.corpus import text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>b<i>o</b>ld<br>c<P>d&amp;e &lt;p&gt;&nbsp;&#x13000;\n f</p>",
            ["a bold c", "d&e <p> 𓀀 f"],
        ),
        (
            '<script>s = "</p>"</script><style>p {}</style><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        (
            '<ul><li>1 < 2<li><a title="a > b" href=x/>link</a></ul>after<hr>rule',
            ["1 < 2", "link", "after", "rule"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>d", ["a", "b", "c", "d"]),
        (
            '<p>a<span class="ad">x</span><button>y</button><svg/>b</p><div hidden><p>z</div>c',
            ["ab", "c"],
        ),
        (f"a&#{'9' * 5000};&#xD800;b", ["a" + 2 * "\N{REPLACEMENT CHARACTER}" + "b"]),
        ("text<script>never closed", ["text"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "raw", "list", "table", "silent", "numbers", "unclosed", "deep"],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [block for _, block in Page("host", source).blocks] == blocks


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        words = [html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks]
        return "\n\n".join(map(" ".join, filter(None, words)))

    pdf = (
        queries.page_main_texts(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "pages"), how="outer")
    )
    assert pdf["text"].tolist() == pdf["html"].map(extract_article).tolist()
    assert (pdf["n_chars"] == pdf["text"].map(len)).all()


def test_node_importance_equals_entropy_across_pages(spark):
    # Each style and each text appears on two of the four pages, so both importances are log(2) / log(4).
    bodies = ["<p>one</p>", "<p>one</p>", "<h2>two</h2>", "<h2>two</h2>"]
    pages_df = make_df(
        spark,
        [(0, "http://a.example/", f"<div>{body}</div>") for body in bodies],
        PAGE_SCHEMA,
    )
    nodes_df = site_style_tree(parse_pages(pages_df)).drop("key").orderBy("styles")
    assert nodes_df.collect() == [(4, 1, 0, 0, 0), (4, 2, 3, 0.5, 0.5)]


@pytest.mark.parametrize("use_markup", [False, True])
def test_entropy_removes_boilerplate_without_markup_hints(
    spark, split_groups_above, use_markup
):
    # The long notice is boilerplate on one site but main content on the other. Pages alternate between two adverts.
    notice = text(300, "notice")
    pages = []
    articles = []
    for page_id in range(40):
        articles.append(
            [text(5, page_id), text(40, -page_id - 1), "A line that every article has."]
        )
        body = "<h1>{}</h1><p>{}<p>{}".format(*articles[-1])
        advert = text(9, f"ad{page_id % 2}")
        source = f"<div>{notice}</div><div><div class=x>{advert}</div><div class=y>{body}</div></div>bye"
        pages.append(
            (
                page_id,
                f"https://{'A' if page_id % 2 else 'a'}.example:80/{page_id}",
                source,
            )
        )
    pages.append((40, "https://b.example/", f"<div>{notice}</div>"))

    split_groups_above(10)
    result_df = extract_main_text(
        make_df(spark, pages, PAGE_SCHEMA), ExtractionSettings(use_markup=use_markup)
    )
    assert values(result_df, "text", "page_id") == [*map("\n\n".join, articles), notice]


def test_markup_heuristics_remove_boilerplate_and_edge_case_rows_are_preserved(spark):
    comments = f'<section id="comments"><article><p>{text(200, 0)}</article></section>'
    semantic_html = (
        '<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We bake.</div>'
        '<div class="sidebar-layout"><main><article><header><h1>Title</h1></header><p>First</p>'
        '<div class="ad">Buy</div><table><tr><td>Cell</table><form>Join</form><p>Last</p><footer>Tags</footer>'
        f"</article>{comments}<div>Unmarked teaser</div></main><aside>More</aside></div><footer>Legal</footer>"
    )
    menu = '<a href="/">Home</a> | <a href="/all">All articles</a>'
    non_semantic_html = f"<form><div>{menu}</div><div><h1>T</h1>The whole story, told."
    long_text = text(200_000, 1)
    cases = [
        ("http://a.example/", semantic_html, "Title\n\nFirst\n\nCell\n\nLast"),
        ("http://b.example/", non_semantic_html, "T\n\nThe whole story, told."),
        (
            "http://c.example/",
            "<nav>Menu</nav><article></article><footer>Legal</footer>",
            "",
        ),
        *[
            (
                "http://d.example/",
                "<div>All pages</div><div>are copies</div>",
                "All pages\n\nare copies",
            )
        ]
        * 3,
        ("http://e.example/", f"<p>{long_text}", long_text),
        (None, "<p>no address", "no address"),
        ("", "plain", "plain"),
        ("http://a.example/", None, ""),
        (None, "", ""),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, url, source) for url, source, _ in cases], PAGE_SCHEMA)
    )
    expected = [(None, url, main_text, len(main_text)) for url, _, main_text in cases]
    assert sorted(
        map(tuple, extract_main_text(pages_df).collect()), key=repr
    ) == sorted(expected, key=repr)
