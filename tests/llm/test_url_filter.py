"""Tests for URL rules, word segmentation and naive Bayes. All URLs are synthetic."""

from collections import Counter
from itertools import combinations, pairwise
from math import prod

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartcast.llm import queries
from cartcast.llm.segmentation import count_words, viterbi_segment, segment_names
from cartcast.llm.url_filter import UrlRule, classify_urls, fit_predict_naive_bayes
from tests.llm.support import (
    make_df,
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LEXICON = "best bonus big roads news daily garden town org net the the the"


def make_word_counts_df(spark):
    return count_words(make_df(spark, [(LEXICON,), (None,)], text="STRING"), "text")


def run_url_filter(spark, urls, rules=queries.URL_RULES):
    return classify_urls(
        make_df(spark, zip(urls), url="STRING"), rules, make_word_counts_df(spark)
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_viterbi_finds_most_probable_segmentation(name, counts):
    total = sum(counts.values()) + 1

    def probability(words):
        return prod(counts.get(word, 0.1 ** len(word)) / total for word in words)

    positions = range(1, len(name))
    boundary_sets = (
        boundaries
        for size in range(len(name))
        for boundaries in combinations(positions, size)
    )
    splits = (
        [name[a:b] for a, b in pairwise([0, *boundaries, len(name)])]
        for boundaries in boundary_sets
    )
    actual = viterbi_segment(name, counts, total)
    assert "".join(actual) == name
    assert probability(actual) == pytest.approx(
        max(map(probability, splits)), rel=1e-9, abs=0
    )


def test_segments_names_using_word_counts(session):
    names_df = make_df(
        session, zip(["dailyroadsnews", "qqxzbest", "qqxzbest"]), name="STRING"
    )
    assert collect_sorted_tuples(
        segment_names(names_df, make_word_counts_df(session))
    ) == [
        ("dailyroadsnews", ["daily", "roads", "news"]),
        ("qqxzbest", ["qqxz", "best"]),
    ]


def test_naive_bayes_matches_reference_formula(session):
    rows = [
        (0, "a a b", True),
        (1, "b c", False),
        (2, "c c d a", False),
        (3, "a z", None),
    ]
    word_counts = {label: Counter() for label in (True, False, None)}
    for _, text, label in rows:
        word_counts[label].update(text.split())

    def joint_likelihood(text, label, prior):
        known_words = (word for word in text.split() if word != "z")
        return prior * prod(
            (word_counts[label][word] + 1) / (word_counts[label].total() + 4)
            for word in known_words
        )

    tokenized_rows = [(key, text.split(), label) for key, text, label in rows]
    examples_df = make_df(
        session, tokenized_rows, id="INT", words="ARRAY<STRING>", label="BOOLEAN"
    )
    actual = [
        row.probability
        for row in sorted(fit_predict_naive_bayes(examples_df, ["id"]).collect())
    ]
    odds = [
        joint_likelihood(text, True, 2) / joint_likelihood(text, False, 3)
        for _, text, _ in rows
    ]
    assert actual == pytest.approx([value / (1 + value) for value in odds])


def test_falls_back_to_classifier_when_no_rule_matches(session):
    blocked_urls = [f"http://bestcasinobonus.org/{n}" for n in range(8)]
    allowed_urls = [
        f"http://{name}.org/{n}"
        for name in ("townnews", "dailygarden")
        for n in range(8)
    ]
    unseen_urls = [
        "http://bigbonus.org/",
        "http://townroads.org/",
        "http://x.org/casino-bonus",
    ]
    verdicts = {
        row.url: row.verdict
        for row in run_url_filter(
            session, blocked_urls + allowed_urls + unseen_urls
        ).collect()
    }
    assert [verdicts[url] for url in blocked_urls + allowed_urls] == ["block"] * 8 + [
        "allow"
    ] * 16
    assert [verdicts[url] for url in unseen_urls] == ["block", "allow", "block"]


def test_longest_matching_rule_takes_precedence(session):
    expected = [
        (
            "http://A.Example.COM/en/x?q",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/#/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    result_df = run_url_filter(session, [row[0] for row in expected])
    assert collect_sorted_tuples(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)


def test_handles_tied_rules_long_urls_and_conflicting_columns(session):
    pages_df = make_df(session, [("http://a.org/" + "news" * 5_000,)], url="STRING")
    pages_df = with_conflicting_columns(pages_df, "host", "word", "name", "row")
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/ne")]
    [row] = classify_urls(pages_df, rules, make_word_counts_df(session)).collect()
    assert (row.host, row.word, row.name, row.row) == ("a.org", "word", "name", "row")
    assert (row.rule, row.verdict) == ("org/ne", "block")
    assert "".join(row.words) == "aorg" + "news" * 5_000


def test_empty_table(session):
    assert collect_sorted_tuples(run_url_filter(session, [], rules=[])) == []


def test_query_blocks_suspicious_hosts_without_matching_rule(spark, corpus):
    rows = queries.url_verdicts(spark, str(corpus)).collect()
    assert sorted(row.page_id for row in rows) == [
        p["page_id"] for p in table(corpus, "pages")
    ]
    unmatched_verdicts = {
        (row.verdict, "-" in row.host) for row in rows if row.rule is None
    }
    assert unmatched_verdicts == {("allow", False), ("block", True)}
