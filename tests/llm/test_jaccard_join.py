"""Tests that the prefix-tree Jaccard join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import definitions, jaccard_join, queries
from cartcast.llm.components import connected_components
from cartcast.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from cartcast.llm.prefix_tree import find_similar_sets
from tests.llm.support import (
    run_reference_sql,
    make_documents_df,
    make_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_join(rows, size, percent):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - size + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[start : start + size]) for start in starts})
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = (
        min({rows[m][0] for m in members} - {None}, default=None)
        for members in components
    )
    return sort_rows(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate chains around the threshold, many sharing one long passage."""
    rng, texts = random.Random(seed), []
    for group in range(12):
        variants = [words(rng.choice([3, 20, 90]), group) + words(60, 99) * (group % 2)]
        for _ in range(rng.choice([1, 4, 40])):
            tokens = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                index = rng.randrange(len(tokens))
                tokens[index : index + 1] = words(rng.randrange(1, 3), rng.randrange(4))
            variants.append(tokens)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from(range(0, 200, 23)), min_size=1), min_size=2),
    st.data(),
)
def test_prefix_tree_reports_each_similar_pair_once(sets, data):
    percent = data.draw(st.sampled_from([30, 50, 75, 100]))
    all_ids = np.arange(len(sets))
    indexed_ids, probe_ids = data.draw(
        st.sampled_from([(all_ids,) * 2, np.array_split(all_ids, 2)])
    )
    paths = [np.array(sorted(s)) for s in sets]
    sizes = np.array(list(map(len, sets)))
    matches = find_similar_sets(paths, sizes, indexed_ids, probe_ids, percent)
    candidate_pairs = {
        (min(a, b), max(a, b)) for a in indexed_ids for b in probe_ids if a != b
    }
    assert sorted(
        (min(a, b), max(a, b)) for a, neighbours in matches for b in neighbours
    ) == sorted(
        pair
        for pair in candidate_pairs
        if meets_jaccard_threshold(sets[pair[0]], sets[pair[1]], percent)
    )


@pytest.mark.parametrize(
    ("size", "percent", "tile_tokens"),
    [(4, 85, 1 << 20), (5, 80, 5_000), (1, 60, 9_000)],
)
def test_clusters_and_link_counts_match_brute_force(
    session, size, percent, tile_tokens
):
    rows = generate_near_duplicates(size)
    result_df = cluster_by_jaccard(
        make_documents_df(session, rows), size, percent, tile_tokens
    )
    assert collect_sorted_tuples(
        result_df.select(RESULT_COLUMNS)
    ) == brute_force_jaccard_join(rows, size, percent)


def test_clusters_match_brute_force_without_link_counts(session):
    rows = generate_near_duplicates(6)
    result_df = cluster_by_jaccard(
        make_documents_df(session, rows), 5, 90, tile_tokens=2_000, count_links=False
    )
    assert collect_sorted_tuples(result_df.select(RESULT_COLUMNS[:3])) == sort_rows(
        row[:3] for row in brute_force_jaccard_join(rows, 5, 90)
    )


def test_template_variants_are_duplicates_only_when_threshold_is_met(session):
    # Variants with up to two unique words match each other; up to five, only the bare template.
    variants = [(length, n) for length in range(7) for n in range(4)]
    texts = [
        " ".join(
            [
                *(f"t{index}" for index in range(20)),
                *(f"u{k}-{n}-{p}" for p in range(k)),
            ]
        )
        for k, n in variants
    ]
    unmatched_texts = [f"{prose(20, 5)} x{n} y{n} z{n}" for n in range(3)]
    rows = list(enumerate([*texts, texts[0].upper(), texts[5], *unmatched_texts]))
    result_df = cluster_by_jaccard(make_documents_df(session, rows), 1, 80)
    assert collect_sorted_tuples(
        result_df.select(RESULT_COLUMNS)
    ) == brute_force_jaccard_join(rows, 1, 80)


@pytest.fixture
def compared(monkeypatch):
    """Capture the DataFrames of tiled sets passed to the prefix-tree join."""
    tiled_dfs = []
    original_links = jaccard_join._links

    def links_spy(tiled_df, *args):
        tiled_dfs.append(tiled_df)
        return original_links(tiled_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return tiled_dfs


def test_higher_parallelism_splits_skewed_block_into_smaller_tiles(
    session, monkeypatch, compared
):
    tokens = words(200, 1)
    rows = [
        (n, " ".join([*tokens[:n], "edited", *tokens[n + 1 :]])) for n in range(200)
    ]
    for cores in (1, 50):
        monkeypatch.setattr(jaccard_join, "shuffle_width", lambda _, cores=cores: cores)
        result_df = cluster_by_jaccard(make_documents_df(session, rows))
        assert collect_sorted_tuples(
            result_df.select(RESULT_COLUMNS)
        ) == brute_force_jaccard_join(rows, 5, 80)
    serial_max_df, parallel_max_df = (
        df.groupBy("block", "tile").count().agg({"count": "max"}) for df in compared
    )
    assert 3 * parallel_max_df.first()[0] < serial_max_df.first()[0]


def test_template_with_serial_numbers_is_compared_as_one_set(session, compared):
    rows = [(n, f"{prose(60, 1)} order-{n} {prose(60, 2)}") for n in range(2_000)]
    result_df = cluster_by_jaccard(make_documents_df(session, rows))
    assert collect_sorted_tuples(result_df.select(RESULT_COLUMNS)) == sort_rows(
        (n, 117, 0, 1_999) for n in range(2_000)
    )
    assert [df.select("set_id").distinct().count() for df in compared] == [1]


def test_handles_edge_case_rows(session):
    long_text = prose(120_000, 1)
    boundary_tokens = [f"w{index}" for index in range(23)]
    texts = [
        None,
        "",
        " \t",
        "",
        "A b",
        "a\x0bB ",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "x" * 99,
        long_text,
    ]
    texts += [
        f"{long_text} more",
        " ".join(boundary_tokens),
        " ".join(boundary_tokens[:20]),
        "repeated",
        "x" * 98 + "y",
    ]
    rows = [
        *enumerate(texts),
        (15, "repeated"),
        (None, "repeated"),
        (None, "alone"),
        (4, "other"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(session, rows), "digest", "size", "component_id", "chunk"
    )
    actual = collect_sorted_tuples(
        cluster_by_jaccard(docs_df, 4, 85).select(RESULT_COLUMNS)
    )
    assert actual == brute_force_jaccard_join(rows, 4, 85)
    assert (14, 17, 13, 1) in actual


def test_handles_empty_input(session):
    assert (
        collect_sorted_tuples(cluster_by_jaccard(make_documents_df(session, []))) == []
    )
    assert (
        collect_sorted_tuples(drop_near_duplicates(make_documents_df(session, [])))
        == []
    )


@pytest.mark.parametrize("broadcast_texts", [0, 100])
def test_deduplication_keeps_one_row_per_cluster(session, broadcast_texts):
    a, b, c = (prose(100, seed) for seed in range(3))
    expected = [
        (1, f"{a} end"),
        (3, b),
        (None, c),
        (5, None),
        (6, ""),
        (7, ""),
        (3, "same id"),
    ]
    docs_df = make_documents_df(
        session, [(2, a), (None, a), (3, b), (None, c), *expected]
    )
    docs_df = with_conflicting_columns(docs_df, "row", "digest", "first")
    result_df = drop_near_duplicates(docs_df, broadcast_texts=broadcast_texts)
    assert collect_sorted_tuples(result_df) == sort_rows(
        (*row, "row", "digest", "first") for row in expected
    )


def test_connected_components_of_path_and_star_graphs(session):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path_nodes),
        *((200, leaf) for leaf in range(100, 140)),
        (7, None),
        (300, 300),
    ]
    result_df = connected_components(
        make_df(session, edges, node="BIGINT", neighbour="BIGINT")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 200]
    ]
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_query_matches_reference_sql(spark, corpus):
    expected = run_reference_sql(corpus, "documents", definitions.SIMILAR_DOCUMENTS)
    assert (
        collect_sorted_tuples(queries.similar_documents(spark, str(corpus))) == expected
    )
