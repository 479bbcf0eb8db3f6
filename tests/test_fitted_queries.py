"""Tests that model-fitting and approximate queries meet their accuracy guarantees."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from cartcast.names import CART_STAGES, CLIENT, DAY, SESSION_KEY, STAGES
from cartcast.queries import learning, monitoring, shoppers
from tests.support.brute_force import fit_isotonic, select_columns, get_session_key
from tests.support.compare import assert_same_rows
from tests.support.shop import parametrize_queries


def assert_estimates(
    rows: list[dict], exact_rows: list[dict], *approx_columns: str
) -> None:
    """Assert that ``approx_columns`` match within 5% or 2, and all other columns match exactly."""

    def index_by_exact_columns(records: list[dict]) -> dict[frozenset, dict]:
        return {
            frozenset(item for item in r.items() if item[0] not in approx_columns): r
            for r in records
        }

    actual = index_by_exact_columns(rows)
    expected = index_by_exact_columns(exact_rows)
    assert len(rows) == len(exact_rows) and actual.keys() == expected.keys()
    for key in expected:
        for name in approx_columns:
            assert actual[key][name] == pytest.approx(
                expected[key][name], rel=0.05, abs=2
            )


def log_loss(targets: np.ndarray, probabilities: np.ndarray) -> float:
    clipped = np.clip(probabilities, 1e-6, 1 - 1e-6)
    return -np.mean(np.log(np.where(targets, clipped, 1 - clipped)))


def one_hot_encode_stages(rows: list[dict]) -> np.ndarray:
    return np.array([[row["stage_name"] == stage for stage in STAGES] for row in rows])


@parametrize_queries(learning.train_stage_model)
def test_stage_model_beats_class_prior_baseline_on_holdout(shop, rows):
    train_rows = shop.scorable_sessions(date(2025, 1, 1), date(2025, 3, 1))
    test_rows = shop.scorable_sessions(date(2025, 3, 2), date(2025, 4, 30))
    assert_same_rows(select_columns(rows, *SESSION_KEY, "stage_name"), test_rows)
    probabilities = np.array([[row[stage] for stage in STAGES] for row in rows])
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    if len(train_rows) >= 500:
        baseline = log_loss(
            one_hot_encode_stages(rows), one_hot_encode_stages(train_rows).mean(axis=0)
        )
        assert log_loss(one_hot_encode_stages(rows), probabilities) <= 0.9 * baseline


@parametrize_queries(learning.tune_stage_model)
def test_tuning_evaluates_every_model_config_on_holdout(shop, rows):
    test_rows = shop.scorable_sessions(date(2025, 3, 2), date(2025, 4, 30))
    session_count = len(test_rows)
    assert len(rows) == (len(learning.MODEL_CONFIGS) if session_count else 0)
    no_lookahead = sorted(
        (r for r in rows if r["lookahead"] == 0), key=lambda r: r["log_loss"]
    )
    for rank, row in enumerate(no_lookahead, start=1):
        assert (row["loss_rank"], row["test_sessions"]) == (rank, session_count)
        assert session_count < 500 or row["log_loss"] <= 0.9 * row["baseline_log_loss"]
    count_with_successor = session_count - len({row[CLIENT] for row in test_rows})
    assert all(
        row["test_sessions"] == count_with_successor
        for row in rows
        if row["lookahead"] == 1
    )


@parametrize_queries(learning.calibrate_stored_scores)
def test_calibration_matches_isotonic_regression(shop, rows):
    labeled_scores = shop.expected("judged_scores")
    rates = {
        stage: fit_isotonic(
            (r["score"], r["positive"])
            for r in labeled_scores
            if r["stage_name"] == stage
        )
        for stage in STAGES
    }
    expected = (
        r | {"calibrated": rates[r["stage_name"]][r["score"]]} for r in labeled_scores
    )
    assert_same_rows(
        rows, select_columns(expected, "stage_name", CLIENT, "score", "calibrated")
    )


@parametrize_queries(learning.next_session_cart_model)
def test_cart_model_auc_beats_chance_on_holdout(shop, rows):
    expected = [
        step | {"label": int(step["next_stage"] in CART_STAGES)}
        for step in shop.expected("session_steps")
        if step["next_stage"] and step[DAY] >= date(2025, 4, 1)
    ]
    assert_same_rows(
        select_columns(rows, *SESSION_KEY, "label"),
        select_columns(expected, *SESSION_KEY, "label"),
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(rows) >= 200:
        positives, negatives = (
            [r["probability"] for r in rows if r["label"] == n] for n in (1, 0)
        )
        area_under_curve = (
            np.sign(np.subtract.outer(positives, negatives)).mean() + 1
        ) / 2
        assert area_under_curve >= 0.6


@parametrize_queries(learning.cluster_clients)
def test_clustering_converges_to_compact_segments(shop, rows):
    vectors = defaultdict(list)
    for session in sorted(shop.expected("session_vectors"), key=get_session_key):
        vectors[session[CLIENT]].append(
            session["session_features"] + session["stage_vector"]
        )
    expected = (
        {CLIENT: c, "profile": np.mean(v, axis=0).tolist()} for c, v in vectors.items()
    )
    assert_same_rows(select_columns(rows, CLIENT, "profile"), expected)
    distinct_profiles = {tuple(row["profile"]) for row in rows}
    assert len({(*row["profile"], row["segment"]) for row in rows}) == len(
        distinct_profiles
    )
    assert {row["segment"] for row in rows} <= set(range(8))
    if len(distinct_profiles) >= 100:
        points, segments = (
            np.array([r[name] for r in rows]) for name in ("profile", "segment")
        )
        assert set(segments) == set(range(8))
        centroids = np.array([points[segments == n].mean(axis=0) for n in range(8)])
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
        assert (
            assigned_sq_distances.sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 2
        )


@parametrize_queries(shoppers.purchase_absorption_odds)
def test_absorption_odds_match_iterated_markov_chain(shop, rows):
    transitions = defaultdict(list)
    for row in shop.expected("stage_transitions"):
        transitions[row["from_stage"]] += [(row["to_stage"], row["share"])] * (
            row["to_stage"] != "exit"
        )
    odds, remaining_sessions = dict.fromkeys(transitions, 0.0), dict.fromkeys(
        transitions, 0.0
    )
    for _ in range(5_000):
        target_odds = odds | {"transaction": 1.0}
        odds = {
            s: sum((p * target_odds[t] for t, p in transitions[s]), 0.0)
            for s in transitions
        }
        remaining_sessions = {
            s: sum((p * (1 + remaining_sessions[t]) for t, p in transitions[s]), 0.0)
            for s in transitions
        }
    expected = (
        {
            "stage_name": s,
            "purchase_odds": odds[s],
            "further_sessions": remaining_sessions[s],
        }
        for s in transitions
    )
    assert_same_rows(rows, expected)


@parametrize_queries(monitoring.approx_daily_clients)
def test_approx_daily_clients_are_within_tolerance(shop, rows):
    assert_estimates(rows, shop.expected("exact_daily_clients"), "clients")


@parametrize_queries(monitoring.approx_window_reach)
def test_approx_window_reach_is_within_tolerance(shop, rows):
    assert_estimates(rows, shop.expected("exact_window_reach"), "clients", "sessions")


@parametrize_queries(monitoring.approx_feature_quantiles)
def test_approx_quantiles_have_bounded_rank_error(shop, rows):
    values_by_feature = defaultdict(list)
    for entity in ("session", "hit", "product"):
        for row in shop.expected(f"parse_{entity}_features"):
            for name in (name for name in row if isinstance(row[name], float)):
                values_by_feature[name].append(row[name])
    estimates = {(row["feature"], row["percent"]): row for row in rows}
    assert len(estimates) == len(rows) == 6 * len(values_by_feature)
    for feature, values in values_by_feature.items():
        count, previous_estimate = len(values), -np.inf
        for percent in (1, 25, 50, 75, 95, 99):
            row, quantile = estimates[feature, percent], percent / 100
            assert (
                row["value_count"] == count
                and previous_estimate <= row["estimate"] in values
            )
            assert (
                np.less(values, row["estimate"]).sum() <= (quantile + 0.002) * count + 1
            )
            assert (
                np.less_equal(values, row["estimate"]).sum()
                >= (quantile - 0.002) * count - 1
            )
            previous_estimate = row["estimate"]


@parametrize_queries(monitoring.approx_heavy_clients)
def test_approx_heavy_clients_match_exact_result(shop, rows):
    assert_same_rows(rows, shop.expected("exact_heavy_clients"))
