"""Tests for main text extraction, using synthetic pages built around known articles."""

import html
import re

import pytest

from tablewright.llm.boilerplate import extract_main_text
from tablewright.llm.markup import extract_text_blocks
from tablewright.llm.queries import main_texts
from tests.llm.support import make_corpus_df, generate_text, read_stored_rows
from tests.support import assert_same_rows, get_executed_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_paragraphs(seed):
    return [generate_text(f"{seed}.{i}", 20 + 9 * i) for i in range(3)]


def make_non_semantic_page(site, texts):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    menu, notice, footer = (
        f"<p>{generate_text(f'{site} {part}', 12)}</p>"
        for part in ("menu", "notice", "footer")
    )
    return f"<body>{menu}<p>{texts[0]}</p>{notice}{''.join(f'<p>{text}' for text in texts[1:])}{footer}"


def extract_text_by_page(spark, pages, **options):
    return {
        row.page_id: row.text
        for row in extract_main_text(
            make_corpus_df(spark, pages, PAGES_SCHEMA), **options
        ).collect()
    }


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        (
            "<p>a<b>b</b> <i>c</i>\n d<br>e<p>&lt;p&gt; &amp;lt; &#233;&nbsp;",
            ["ab c d", "e", "<p> &lt; é"],
        ),
        (
            "<title>t</title><script>a('</p>')</script><STYLE>p{}</style>x<!-- <p> -->y",
            ["xy"],
        ),
        (
            '<p title="a>b">1 < 2</p><a href=/x/>and</a> <span>so</span> on<script>cut off',
            ["1 < 2", "and so on"],
        ),
        ("<!DOCTYPE html></div></p>text<p class='cut off", ["text"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=["inline", "unseen", "angles", "broken", "huge"],
)
def test_extracts_text_blocks_from_edge_case_markup(source, texts):
    assert [block.text for block in extract_text_blocks(source)] == texts


@pytest.mark.parametrize("sharding", [{}, {"shard_bytes": 30_000}, {"shard_pages": 40}])
def test_detects_host_templates_from_repeated_blocks_alone(spark, sharding):
    sites = {n: "large" if n < 200 else "small" for n in range(205)}
    pages = [
        (
            n,
            f"https://{site}.example/{n}",
            make_non_semantic_page(site, make_paragraphs(n)),
        )
        for n, site in sites.items()
    ]
    # The same template cannot be detected on a host with only one page.
    single_page = make_non_semantic_page("large", make_paragraphs("lone"))
    actual = extract_text_by_page(
        spark, [*pages, (-1, "https://lone.example/", single_page)], **sharding
    )
    assert actual.pop(-1) == " ".join(
        block.text for block in extract_text_blocks(single_page)
    )
    assert actual == {n: " ".join(make_paragraphs(n)) for n in sites}


@pytest.mark.parametrize("shard_pages", [1000, 120, 25])
def test_counts_repeated_blocks_across_host_shards(spark, shard_pages):
    # A block on just 2 of 500 pages counts as repeated, regardless of sharding. Only the unique ending is kept.
    endings = [
        generate_text(f"ending {n_pages}", 12)
        for n_pages in (1, 2, 3, 9, 10)
        for _ in range(n_pages)
    ] + [""] * 475
    pages = [
        (
            n,
            "https://site.example/",
            make_non_semantic_page("site", [*make_paragraphs(n), ending]),
        )
        for n, ending in enumerate(endings)
    ]
    expected = {
        n: " ".join(make_paragraphs(n) + [ending] * (n == 0))
        for n, ending in enumerate(endings)
    }
    assert extract_text_by_page(spark, pages, shard_pages=shard_pages) == expected


def test_removes_small_section_footers_on_large_host(spark):
    sources = [
        make_non_semantic_page(
            "site", [*make_paragraphs(n), generate_text(f"section {n // 2}", 12)]
        )
        for n in range(1200)
    ]
    pages = [
        (n, f"https://site.example/{n}", source) for n, source in enumerate(sources)
    ]
    assert extract_text_by_page(spark, pages) == {
        n: " ".join(make_paragraphs(n)) for n in range(1200)
    }


def test_preserves_text_of_duplicate_pages_and_quotations(spark):
    articles = [make_paragraphs(n) for n in range(8)] + [make_paragraphs(0)] * 20
    articles += [
        [make_paragraphs(20)[0], make_paragraphs(1)[1], make_paragraphs(20)[2]]
    ]
    articles += [[*make_paragraphs(2)[:2], make_paragraphs(2)[2] + " more"]]
    pages = [
        (n, f"https://site.example/{n}", make_non_semantic_page("site", texts))
        for n, texts in enumerate(articles)
    ]
    assert extract_text_by_page(spark, pages) == {
        n: " ".join(texts) for n, texts in enumerate(articles)
    }


def test_removes_non_repeating_boilerplate(spark):
    layouts = [
        "<header><h1>{x}</h1></header><nav>{x}</nav><article><header><h1>{0}</h1><p>{x}</header><p>{1}"
        "<aside>{x}</aside><p>{2}<form>{x}</form><article>{x}</article></article><div>{x}</div><footer>{x}",
        '<body class="sidebar"><form><div id="cookie-notice">{x}</div><main class="x"><h1>{0}</h1>'
        '<div class="has-sidebar"><p>{1}<span hidden>{x}</span><p>{2}</div><ol class="comments"><li>{x}</ol></main>',
        "<div><ul><li><a href=a>{x}</a><li><a href=b>{x}</a></ul></div><div class=k1><h1>{0}</h1><p>{1}</p>"
        "<div class=ad>{x}</div><p>{2}</p></div>"
        "<div class=k2><div class=k3><p>{x}</p></div><div class=k3><p>{x}</div></div>",
        '<a name=top><div class="layout sidebar-left"><article><div class="post-header"><h1>{0}</h1></div>'
        "<p><a href=x>{1}</a></span><p>{2}</article><div>{x}</div></div>",
        "<div class=k1><h1>{0}</h1><p>{1}<p>{2}</div><section><article>{x}</article><article>{x}</article></section>",
        "<main><h1>{0}</h1><p>{1}<p>{2}</p><article><h2>{x}</h2></article><article><h2>{x}</h2></article></main>",
        "<div><p>{x}</div><article><h1>{0}</h1><p>{1}<p>{2}</article><article>{x}</article><article>{x}</article>",
        '<article class="post ad-free comments-open"><h1>{0}</h1><p>{1}<p>{2}<div class="comments">{x}</div></article>',
    ]
    pages = [
        (
            n,
            f"https://{n}.example/",
            layout.format(*make_paragraphs(n), x=generate_text(n, 9)),
        )
        for n, layout in enumerate(layouts)
    ]
    assert extract_text_by_page(spark, pages) == {
        n: " ".join(make_paragraphs(n)) for n in range(len(layouts))
    }


def test_extracts_main_text_from_misleading_markup(spark):
    body = "<h1>{0}</h1><p>{1}<p>{2}"
    layouts = [
        "<article>BODY</article><section><h3>Comments</h3><article><p>{long}</article></section>",
        "<div class=siteHeader>{x}</div><div>BODY<div class=adSlot>{x}</div></div><div id=commentList><p>{long}</div>",
        "<div>BODY<ins class=adsbygoogle>{x}</ins></div><div id=disqus_thread><p>{long}</div>",
        "<article class=page><article class=post>BODY</article><article>{long}</article></article><div>{x}</div>",
        "<main>BODY</main><div><article><a href=x>{x}</a></article></div>",
        "<article>BODY<div aria-hidden=true>{x}</div></article>",
        "<a href=#top>Skip</a><div class='layout sidebar-left'><article>BODY</article></div>",
        "<form><div>{x}</div><div id=content>BODY<form>{x}</form></div></form>",
        "<table><tr><td><a href=a>{x}</a><br><a href=b>{x}</a></td><td>BODY</td></tr></table>",
        "<div class=nav>{x}</div><div class=story>{0}<br><br>{1}<br><br>{2}</div><div class=footer>{x}</div>",
    ]
    boilerplate = {"x": generate_text("short", 9), "long": generate_text("long", 200)}
    sources = [
        layout.replace("BODY", body).format(*make_paragraphs(n), **boilerplate)
        for n, layout in enumerate(layouts)
    ]
    pages = [(n, f"https://{n}.example/", source) for n, source in enumerate(sources)]
    assert extract_text_by_page(spark, pages) == {
        n: " ".join(make_paragraphs(n)) for n in range(len(layouts))
    }


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    long_text = generate_text("long", 100_000)
    cases = [
        (1, None, None, ""),
        (2, "x", "", ""),
        (3, "a://b", "<nav>menu</nav>", ""),
        (None, None, "plain", "plain"),
    ]
    cases += [(4, "a://c", f"<article>{long_text}</article>", long_text)] * 2 + [
        (5, "a://d", "&#" + "9" * 5000, "�")
    ]
    pages_df = make_corpus_df(
        spark,
        [(*case[:3], 1, 2, 3) for case in cases],
        f"{PAGES_SCHEMA}, host int, text int, blocks int",
    )
    assert_same_rows(
        [row[:3] for row in extract_main_text(pages_df).collect()],
        [(*case[:2], case[3]) for case in cases],
    )
    assert extract_text_by_page(spark, []) == {}


def test_query_extracts_stored_articles_in_one_scan(spark, tables):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_stored_rows(tables, "pages", "page_id", "url", "html")
    texts_df = main_texts(spark, tables)
    rows = texts_df.collect()
    assert (
        get_executed_plan(texts_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (n, url, extract_article_text(page), len(extract_article_text(page)))
            for n, url, page in pages
        ],
    )
    assert sum(row.n_repeated_blocks for row in rows) > 0
