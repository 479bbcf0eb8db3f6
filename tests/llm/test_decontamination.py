"""Tests that benchmark leaks are reported exactly where they satisfy the leak rule."""

import numpy as np
import pyarrow as pa
import pytest

from cartcast.llm import decontamination, queries
from cartcast.llm.decontamination import (
    HammingIndex,
    LeakRule,
    drop_contaminated,
    find_leaks,
    build_weighted_shingles,
)
from cartcast.llm.words import TokenizedTexts, hash_shingles
from cartcast.runtime import materialize
from tests.llm.support import (
    make_documents_df,
    make_df,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = [
    (item_id, prose(length, item_id))
    for item_id, length in enumerate([3, 14, 14, 37, 90])
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, item_id="BIGINT", text="STRING")


def collect_leaks(spark, texts, items=BENCHMARK_ITEMS, **options):
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        **options,
    )
    return [[tuple(leak) for leak in row.leaks] for row in sorted(leaks_df.collect())]


def compute_reference_simhash(shingles):
    votes = np.zeros(64)
    for shingle, weight in shingles.items():
        hashes = TokenizedTexts.between_blanks(pa.array([b" ".join(shingle)])).hashes()
        bits = np.unpackbits(hash_shingles(hashes, len(shingle)).view(np.uint8))
        votes += np.where(bits, weight, -weight)
    return votes > 0


def compute_reference_leaks(text, rule):
    """Return the best match for each leaked item by checking every sliding window."""
    leaks, doc_tokens = [], text.encode().split()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens = item_text.encode().split()
        matches = []
        shingle_size = min(rule.shingle_words, len(item_tokens))
        item_shingles = build_weighted_shingles(item_tokens, shingle_size)
        for start in range(len(doc_tokens) - len(item_tokens) + 1):
            window = build_weighted_shingles(
                doc_tokens[start : start + len(item_tokens)], shingle_size
            )
            similarity = (window & item_shingles).total() / (
                window | item_shingles
            ).total()
            if similarity >= rule.similarity:
                distance = (
                    compute_reference_simhash(window)
                    != compute_reference_simhash(item_shingles)
                ).sum()
                matches += [(-similarity, start)] if distance <= rule.radius else []
        leaks += [(item_id, -min(matches)[0], min(matches)[1])] if matches else []
    return leaks


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 19])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((2_000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = np.resize(fingerprints, 2_000) ^ flip_masks
    groups = np.arange(40) % 2
    is_match = (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius) & (
        groups == 1
    )
    expected = set(map(tuple, np.argwhere(is_match).tolist()))
    assert len(expected) > 300
    assert HammingIndex(fingerprints, groups, radius).search(probes, 1) == expected


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(shingle_words=2, similarity=0.6, radius=14)]
)
def test_near_duplicate_leaks_match_reference(session, rule):
    texts = []
    for seed in range(30):
        tokens = BENCHMARK_ITEMS[seed % 5][1].split()
        tokens[seed * 7 % len(tokens)] = "edited"
        texts.append(
            " ".join(
                [*words(seed * 4, 100 + seed), *tokens, *words(seed % 3, seed + 50)]
            )
        )
    expected = [compute_reference_leaks(text, rule) for text in texts]
    assert 3 < sum(map(bool, expected)) < len(texts)
    assert collect_leaks(session, texts, rule=rule) == expected


def test_recall_is_high_just_above_similarity_threshold(session):
    items = [(seed, prose(55, seed)) for seed in range(300)]
    texts = []
    for seed, item_text in items:
        tokens = item_text.encode().split()
        tokens[10 + seed % 30] = b"edited"
        edited = build_weighted_shingles(tokens, 5)
        original = build_weighted_shingles(item_text.encode().split(), 5)
        assert 0.8 <= (edited & original).total() / (edited | original).total() < 0.86
        texts.append(f"{prose(20, 1_000 + seed)} {b' '.join(tokens).decode()}")
    assert sum(map(bool, collect_leaks(session, texts, items))) >= 0.99 * len(texts)


def test_ignores_case_and_punctuation(session):
    reformatted = "“" + BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\u00a0—\n") + "”"
    assert collect_leaks(session, [f"one two {reformatted}"]) == [[(1, 1.0, 2)]]


def test_scans_long_texts_fully_and_reports_first_occurrence(session):
    repeated_item = f"{BENCHMARK_ITEMS[1][1]} " * 700
    texts = [
        f"{prose(200_000, 9)} {BENCHMARK_ITEMS[3][1]}",
        repeated_item + BENCHMARK_ITEMS[4][1],
    ]
    assert collect_leaks(session, texts) == [
        [(3, 1.0, 200_000)],
        [(1, 1.0, 0), (4, 1.0, 9_800)],
    ]


def test_windows_do_not_cross_document_boundaries(session):
    tokens = BENCHMARK_ITEMS[3][1].split()
    assert (
        collect_leaks(session, [" ".join(tokens[:20]), " ".join(tokens[20:])] * 2)
        == [[]] * 4
    )


def test_multi_pass_matches_single_pass(session):
    texts = [" ".join(text for _, text in BENCHMARK_ITEMS), prose(50, 77)]
    assert collect_leaks(session, texts, pass_bytes=700) == collect_leaks(
        session, texts
    )


def test_multi_pass_materializes_only_matches(session, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    texts = [BENCHMARK_ITEMS[3][1]] * 20 + [prose(50, seed) for seed in range(50, 80)]
    assert (
        collect_leaks(session, texts, pass_bytes=700)
        == [[(3, 1.0, 0)]] * 20 + [[]] * 30
    )
    assert len(materialized_dfs) > 1
    assert sum(df.count() for df in materialized_dfs) == 1


@pytest.mark.parametrize("pass_bytes", [300, decontamination.PASS_BYTES])
def test_handles_null_empty_and_duplicate_documents_and_items(session, pass_bytes):
    text = BENCHMARK_ITEMS[1][1]
    items = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    leaks = collect_leaks(
        session, [None, "", " ", text, text], items, pass_bytes=pass_bytes
    )
    assert leaks == [[]] * 3 + [[(None, 1.0, 0), (1, 1.0, 0), (2, 1.0, 0)]] * 2


def test_handles_empty_inputs(session):
    assert collect_leaks(session, []) == []
    assert collect_leaks(session, ["some text"], items=[]) == [[]]


def test_drop_contaminated_preserves_conflicting_columns(session):
    docs_df = with_conflicting_columns(
        make_documents_df(session, [(None, "clean"), (2, BENCHMARK_ITEMS[2][1])]),
        "leaks",
        "row",
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, make_benchmark_df(session))
    ) == [(None, "clean", "leaks", "row")]


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    items = [item["text"].upper() for item in table(corpus, "benchmark")]
    texts = {doc["doc_id"]: doc["text"].upper() for doc in table(corpus, "documents")}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    rows = queries.benchmark_leaks(spark, str(corpus)).collect()
    assert any(expected.values())
    assert {row.doc_id: row.contaminated for row in rows} == expected
