"""Tests for main-text extraction by removing template boilerplate. All pages are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import queries
from cartcast.llm.alignment import find_lcs_indices
from cartcast.llm.html_lines import extract_text_lines
from cartcast.llm.page_differencing import extract_main_text
from cartcast.operators.ordering import SLICE_ROWS_SETTING
from tests.llm.support import (
    make_df,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.shop import create_spark_session


def collect_main_texts(spark, pages):
    rows = ((page_id, *page) for page_id, page in enumerate(pages))
    pages_df = make_df(spark, rows, page_id="BIGINT", url="STRING", html="STRING")
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def make_page_without_semantic_markup(site, *paragraphs):
    """Build a page that uses plain divs for both boilerplate and article text."""
    lines = [
        f"Welcome to {site}",
        "Today's offers",
        *paragraphs,
        f"All rights with {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        if left[a - 1] == right[b - 1]:
            return lcs_length(a - 1, b - 1) + 1
        return max(lcs_length(a - 1, b), lcs_length(a, b - 1))

    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)
    assert len(indices) == lcs_length(len(left), len(right))


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<P>a <b>b</b>c\n\t d<p>e<br/>f", ["a bc d", "e", "f"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x20ac;&nbsp;&am", ["<p> &amp; é€ &am"]),
        (
            "<script>x='</p><p>no'</script>1 < 2<!-- <p>no -->.<style>p{}</style>",
            ["1 < 2."],
        ),
        ("<p title='a>b'>text</span></div>more<p", ["text", "more"]),
        ("<p>keep <button>Share</button>this</p><script>never closed", ["keep this"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_lines_from_malformed_html(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


@given(st.text(st.sampled_from([*"<>/!-='\" &#;pab1", "\u017f", "\x00"]), max_size=40))
def test_extracted_lines_are_non_empty_and_whitespace_normalized(page):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in extract_text_lines(page)
    )


def test_infers_template_from_nearest_path_on_same_host(session):
    urls = [
        "a.org/news/1",
        "a.org/news/2",
        "a.org/shop/1",
        "a.org/shop/2",
        "b.org/x",
        "B.org/y",
    ]
    sites = ["news", "news", "shop", "shop", "b", "b"]
    pages = [
        (f"http://{url}", make_page_without_semantic_markup(site, url, "x" + url))
        for url, site in zip(urls, sites, strict=True)
    ]
    assert collect_main_texts(session, pages) == [f"{url}\nx{url}" for url in urls]


def test_preserves_template_line_repeated_in_article(session):
    page_html = make_page_without_semantic_markup("a", "one", "Welcome to a")
    pages = [
        ("http://a/1", page_html),
        ("http://a/2", make_page_without_semantic_markup("a", "2")),
    ]
    assert collect_main_texts(session, pages) == ["one\nWelcome to a", "2"]


def test_duplicate_pages_keep_their_main_text(session):
    article = prose(30, 1)
    other_article = prose(30, 2)
    duplicates = [
        (url, make_page_without_semantic_markup("a", article))
        for url in ("http://a/2", "http://a/2", "http://a/2?x")
    ]
    neighbours = [
        (url, make_page_without_semantic_markup("a", other_article + url))
        for url in ("http://a/1", "http://a/3")
    ]
    assert collect_main_texts(session, duplicates + neighbours)[:3] == [article] * 3


def test_skips_near_duplicate_and_diffs_against_other_neighbour(session):
    article = prose(60, 1)
    pages = [
        (
            f"http://a/story{n}",
            make_page_without_semantic_markup("a", article, f"{n} views"),
        )
        for n in (1, 2)
    ]
    assert (
        collect_main_texts(
            session,
            [*pages, ("http://a/", make_page_without_semantic_markup("a", "Hi"))],
        )[0]
        == f"{article}\n1 views"
    )


def test_uses_markup_to_drop_unique_boilerplate_and_keep_shared_paragraphs(session):
    def make_page(n):
        return f"""<body class="has-sidebar"><header>Site {n}</header>
            <div id="cookie-notice">{n}</div><nav><a href=/>Home {n}</a></nav><div>Offer {n}</div>
            <article><header><h1>Title {n}</h1></header><div class="ad">Buy {n}</div><p>Body {n}
            <p>Licensed freely<div>Print this page</div><form>Mail {n}</form><p hidden>{n}</p>
            <article>Reply {n}</article></article><aside>{n}</aside>
            <section class="comments"><article>Nice {n}</article></section><footer>{n}</footer>"""

    expected = [f"Title {n}\nBody {n}\nLicensed freely" for n in range(2)]
    assert (
        collect_main_texts(session, [(f"http://a/{n}", make_page(n)) for n in range(2)])
        == expected
    )


def test_drops_unmarked_comments_outside_headline_container(session):
    def make_page(n):
        return f"""<div class=a>Offer {n}</div><div class=b><div class=c><h1>Title {n}</h1></div>
            <div class=d><p>{prose(20, n)}<p>Tell a friend</div><div class=e>Note {n}</div></div>
            <div class=f><p>First! {n}</div>"""

    expected = [f"Title {n}\n{prose(20, n)}\nNote {n}" for n in range(2)]
    assert (
        collect_main_texts(session, [(f"http://a/{n}", make_page(n)) for n in range(2)])
        == expected
    )


def test_finds_neighbours_across_slices_of_skewed_host(spark):
    sliced_session = create_spark_session(spark, {SLICE_ROWS_SETTING: "1250"})
    pages = [
        (
            f"http://a/{n // 2:02}/{n % 2}",
            make_page_without_semantic_markup(n // 2, f"own {n}"),
        )
        for n in range(80)
    ]
    assert collect_main_texts(sliced_session, pages) == [f"own {n}" for n in range(80)]


def test_long_pages_are_not_truncated(session):
    lines = [
        [f"line {page_id} {line_number}" for line_number in range(30_000)]
        for page_id in range(2)
    ]
    pages = [
        (f"http://a/{page_id}", make_page_without_semantic_markup("a", *lines[page_id]))
        for page_id in range(2)
    ]
    assert collect_main_texts(session, pages) == [
        "\n".join(page_lines) for page_lines in lines
    ]


def test_handles_edge_case_rows_and_conflicting_columns(session):
    rows = [
        (None, "<p>x<p>y"),
        ("no host", "<p>x<p>z"),
        ("http://a", None),
        ("http://a/b", ""),
    ] * 2
    pages_df = with_conflicting_columns(
        make_df(session, rows, url="STRING", html="STRING"), "text", "host", "row"
    )
    expected = [
        (None, "x\ny"),
        ("no host", "x\nz"),
        ("http://a", ""),
        ("http://a/b", ""),
    ] * 2
    assert collect_sorted_tuples(extract_main_text(pages_df)) == sort_rows(
        (*row, "host", "row", 0) for row in expected
    )
    assert collect_main_texts(session, []) == []


def test_query_extracts_sample_articles(spark, corpus):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page_html, re.S)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in table(corpus, "pages")
    }
    rows = queries.page_texts(spark, str(corpus)).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
    assert any(row.n_shared_lines for row in rows)
