"""Tests that secrets are detected at exact offsets. All keys and passwords are fake."""

import hashlib
import random
import re
from collections import Counter
from math import log2

from pyspark.sql import functions as F

from cartcast.llm import queries
from cartcast.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    meets_entropy_threshold,
    redact,
    find_secret_spans,
)
from tests.llm.support import (
    make_documents_df,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zp2LxV9mKd4TbW8sRc1YhN"
SECRET_PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("AKIA[A-Z0-9]+", 0, 18),
    ("[0-9a-f]+", 0, 16),
]
SECRET_KINDS = ["assign", "access", "hex", "entropy"]


def max_window_entropy(run, window_size):
    window_counts = (
        Counter(run[start : start + window_size])
        for start in range(len(run) - window_size + 1)
    )
    return max(
        -sum(n / window_size * log2(n / window_size) for n in counts.values())
        for counts in window_counts
    )


def plain_spans(text):
    spans = {
        (match.start(), rank, match.end())
        for rank, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    }
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            is_allowed = any(re.search(pattern, run[0]) for pattern in ALLOW_LIST)
            if (
                not is_allowed
                and max_window_entropy(run[0], char_class.window) >= char_class.bits
            ):
                spans.add((run.start(), 3, run.end()))
    return [(SECRET_KINDS[rank], start, end) for start, rank, end in sorted(spans)]


def evaluate_column(spark, texts, column):
    rows = make_documents_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def collect_secret_spans(spark, texts):
    return [
        list(map(tuple, spans))
        for spans in evaluate_column(spark, texts, find_secret_spans("text"))
    ]


def test_sliding_window_entropy_matches_brute_force(session):
    rng = random.Random(1)
    for char_class in CHARACTER_CLASSES:
        alphabet_sizes = [rng.randint(1, len(char_class.alphabet)) for _ in range(150)]
        runs = [
            "".join(
                rng.choices(
                    char_class.alphabet[-size:], k=char_class.window + size % 40
                )
            )
            for size in alphabet_sizes
        ]
        expected = [
            max_window_entropy(run, char_class.window) >= char_class.bits
            for run in runs
        ]
        assert 20 < sum(expected) < 130
        assert (
            evaluate_column(
                session, runs, meets_entropy_threshold(F.col("text"), char_class)
            )
            == expected
        )


def test_spans_match_reference_on_random_texts(session):
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "\u017fecret",
        "'",
        '"',
        " ",
        "=",
        ":",
        "😀",
        "\n",
        "é",
    ]
    fragments += [
        "AKIA",
        "Q7ZP2LX",
        "deadbeef",
        "90c4e1f7",
        "token=",
        "secret: ",
        RANDOM_KEY,
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(SECRET_KINDS)
    assert collect_secret_spans(session, texts) == expected


def test_rejected_match_still_consumes_input(session):
    assert collect_secret_spans(session, ["token=secret: zzzzzzzzzzzzzzzz"]) == [[]]


def test_detects_high_entropy_window_in_low_entropy_string(session):
    assert collect_secret_spans(session, ["é " + "x" * 500 + RANDOM_KEY]) == [
        [("entropy", 2, 526)]
    ]


def test_allow_list_applies_only_to_entropy_matches(session):
    benign_texts = [
        f"{RANDOM_KEY}EXAMPLE",
        "how-to-fix-jumpy-quartz-gizmo-v2-by-hand-19",
        prose(99, 1),
    ]
    benign_texts.append("3f2b8c1e-9a7d-4e60-b5c4-d18f06a2e793")
    assert collect_secret_spans(session, benign_texts) == [[]] * 4
    assert collect_secret_spans(session, ["token=EXAMPLE_123456"]) == [
        [("assign", 0, 20)]
    ]


def test_handles_null_empty_and_long_texts(session):
    long_text = "ü😀 token = aaaaaaaaaaaaaaaa1 " * 20_000
    assert collect_secret_spans(session, [None, "", "", long_text]) == [
        [],
        [],
        [],
        plain_spans(long_text),
    ]
    assert collect_secret_spans(session, []) == []


def test_handles_columns_conflicting_with_span_fields(session):
    docs_df = with_conflicting_columns(
        make_documents_df(session, [(None, RANDOM_KEY)]), "start", "end", "kind", "x"
    )
    assert collect_sorted_tuples(
        docs_df.select(F.inline(find_secret_spans("text")))
    ) == [("entropy", 0, 24)]


def test_redaction_masks_overlapping_spans_once(session):
    hex_secret = "a1" * 8 + "-" + "b2" * 8
    texts = [
        f"😀 token={hex_secret}.z and {RANDOM_KEY}",
        f"{RANDOM_KEY} é",
        "clean",
        "",
        None,
    ]
    expected = ["😀 [SECRET] and [SECRET]", "[SECRET] é", "clean", "", None]
    assert (
        evaluate_column(
            session, texts, redact(F.col("text"), find_secret_spans("text"))
        )
        == expected
    )


def test_query_matches_reference_without_python_udfs(spark, corpus):
    def summarize_spans(text):
        formatted_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)
        ]
        pattern_spans = ",".join(
            span for span in formatted_spans if not span.startswith("entropy")
        )
        digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
        return (
            *(pattern_spans.count(kind) for kind in SECRET_KINDS[:3]),
            digest,
            ",".join(formatted_spans),
        )

    result_df = queries.document_secrets(spark, str(corpus))
    expected = [
        (doc["doc_id"], *summarize_spans(doc["text"]))
        for doc in table(corpus, "documents")
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
