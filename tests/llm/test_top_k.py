"""Tests that dual-tree top-k search matches brute-force scoring of all pairs."""

import numpy as np
import pytest

from cartcast.llm import definitions, queries
from cartcast.llm.cover_tree import CoverTree, DualTreeSearch
from cartcast.llm.top_k import quantize, top_inner_products
from tests.llm.support import (
    run_reference_sql,
    make_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=True)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_matches = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_matches
        ]
    return sort_rows(results)


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id="BIGINT", vector="ARRAY<BIGINT>")


def generate_clustered_vectors(rng, count):
    centres = rng.normal(size=(30, 16))
    centres *= 256 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(30, size=count)] + rng.normal(0, 3, (count, 16))
    ).astype(int)


def search(points, k=4):
    ids = np.random.default_rng(0).permutation(len(points))
    query_tree = CoverTree(ids[::5], points[::5], leaf_points=4)
    return (
        ids,
        query_tree,
        DualTreeSearch(query_tree, CoverTree(ids, points, leaf_points=6), k),
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda rng: generate_clustered_vectors(rng, 400),
        lambda rng: rng.integers(-1, 2, (400, 3)),
        lambda rng: rng.integers(-9, 9, (300, 2)) * rng.integers(0, 99, (300, 1)),
        lambda rng: rng.integers(10**9, 10**9 + 3, (200, 4)),
    ],
    ids=["clusters", "ties", "lengths", "beyond floats"],
)
def test_dual_tree_search_matches_brute_force(make):
    points = make(np.random.default_rng(1))
    ids, query_tree, result = search(points)
    rows = list(zip(ids.tolist(), points.tolist(), strict=True))
    columns = np.broadcast_arrays(
        query_tree.ids[:, None], np.arange(1, 5), result.ids, result.scores
    )
    actual = np.stack(columns, axis=-1).reshape(-1, 4).tolist()
    assert sort_rows(map(tuple, actual)) == brute_force_top_k(rows[::5], rows, 4)


def test_prunes_most_pairs_on_clustered_data():
    *_, result = search(generate_clustered_vectors(np.random.default_rng(2), 1_500))
    assert result.scored_pairs < 0.15 * 300 * 1_500


def test_results_are_independent_of_block_partitioning(session):
    points = generate_clustered_vectors(np.random.default_rng(3), 300)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        make_vectors_df(session, rows[::4]), make_vectors_df(session, rows), 5, 1_000
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(rows[::4], rows, 5)


def test_handles_edge_case_and_invalid_vectors(session):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5, 0.5]),
        (3, [0.0, 0.0]),
        (4, [1.0]),
        (5, []),
        (6, []),
    ]
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    invalid_vectors += [[1e30, 1.0], [1e9, 0.0]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [0.1, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=7),
    ]
    raw_df = make_df(session, rows, vec_id="BIGINT", raw="ARRAY<DOUBLE>")
    vectors_df = with_conflicting_columns(
        raw_df.withColumn("vector", quantize("raw", 256)), "score", "rank", "asks"
    )
    quantized_rows = [
        (vec_id, [int(256 * x // 1) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(quantized_rows, quantized_rows, 5)


def test_handles_empty_inputs(session):
    empty_df = make_vectors_df(session, [])
    single_row_df = make_vectors_df(session, [(1, [1])])
    assert collect_sorted_tuples(top_inner_products(empty_df, single_row_df, 5)) == []
    assert collect_sorted_tuples(top_inner_products(single_row_df, empty_df, 5)) == []


def test_query_matches_reference_sql(spark, corpus):
    expected = run_reference_sql(corpus, "embeddings", definitions.NEAREST_EMBEDDINGS)
    assert (
        collect_sorted_tuples(queries.nearest_embeddings(spark, str(corpus)))
        == expected
    )
