"""Tests that compare the scoring queries with a row-by-row reference implementation."""

from collections import Counter

import numpy as np

from cartcast.names import CART_STAGES, CLIENT, SESSION, SESSION_KEY, STAGES
from cartcast.queries import learning, nightly, scoring, streams
from cartcast.queries.defaults import LAST_WEEK, NIGHTLY_SCHEDULE
from tests.support.brute_force import (
    compute_decision,
    select_columns,
    get_session_key,
    sigmoid,
)
from tests.support.compare import assert_same_rows
from tests.support.shop import parametrize_queries


@parametrize_queries(scoring.encode_sessions)
def test_session_encodings_match_reference(shop, rows):
    hit_counts = Counter(map(get_session_key, shop.scorer.hits))
    expected = (
        dict(
            zip(SESSION_KEY, key, strict=True),
            hits=hit_counts[key],
            encoding=encoding.tolist(),
        )
        for key, encoding in shop.scorer.encodings().items()
    )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.score_all_sessions)
def test_session_scores_match_reference(shop, rows):
    assert_same_rows(
        rows,
        select_columns(shop.scorer.scores, *SESSION_KEY, "session_position", *STAGES),
    )


@parametrize_queries(nightly.score_day_clients)
def test_visitor_predictions_use_latest_session_score(shop, rows):
    assert_same_rows(rows, shop.scorer.predictions(NIGHTLY_SCHEDULE.prediction_day))


@parametrize_queries(nightly.daily_prediction_run)
def test_nightly_job_upserts_client_predictions(shop, rows):
    existing_rows = (
        row | {"refreshed": False} for row in shop.sql("FROM stored_predictions")
    )
    new_rows = (
        row | {"refreshed": True}
        for row in shop.scorer.predictions(NIGHTLY_SCHEDULE.prediction_day)
    )
    assert_same_rows(
        rows, {row[CLIENT]: row for row in (*existing_rows, *new_rows)}.values()
    )


@parametrize_queries(nightly.catch_up_predictions)
def test_backfill_returns_statistics_for_every_day(shop, rows):
    assert_same_rows(rows, map(shop.scorer.statistics, LAST_WEEK))


@parametrize_queries(streams.stream_client_scores)
def test_streaming_scores_match_reference(shop, rows):
    latest_scores = shop.scorer.last_scores.values()
    expected = (
        r | {"sessions": r["session_position"], "last_session_id": r[SESSION]}
        for r in latest_scores
    )
    assert_same_rows(
        rows, select_columns(expected, CLIENT, "sessions", "last_session_id", *STAGES)
    )


@parametrize_queries(scoring.stage_confusion_matrix)
def test_confusion_matrix(shop, rows):
    totals = Counter(row["stage_name"] for row in shop.scorer.scores)
    pair_counts = Counter(
        (row["stage_name"], max(STAGES, key=row.get)) for row in shop.scorer.scores
    )
    expected = (
        {
            "actual_stage": actual,
            "predicted_stage": predicted,
            "sessions": pair_counts[actual, predicted],
            "share": (
                pair_counts[actual, predicted] / totals[actual]
                if totals[actual]
                else None
            ),
        }
        for actual in STAGES
        for predicted in STAGES
    )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.hit_feature_importance)
def test_feature_importance_matches_zero_ablation(shop, rows):
    baseline, expected = shop.scorer.last_scores, []
    for feature_index in range(1, 9):
        ablated = {
            row[CLIENT]: row for row in shop.scorer.score(zeroed_slot=feature_index)
        }
        for stage in STAGES:
            changes = [
                abs(ablated[client][stage] - baseline[client][stage])
                for client in baseline
            ]
            expected.append(
                {
                    "slot": feature_index,
                    "stage_name": stage,
                    "clients": len(changes),
                    "mean_absolute_change": (
                        float(np.mean(changes)) if changes else None
                    ),
                }
            )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.point_in_time_scores)
def test_backtest_matches_scoring_tables_as_of_each_day(shop, rows):
    assert_same_rows(rows, shop.backtest)


@parametrize_queries(scoring.decision_changes)
def test_decision_changes(shop, rows):
    stored_decisions = {
        row[CLIENT]: row["decision"] for row in shop.expected("client_stage_decisions")
    }
    predictions = shop.scorer.predictions(NIGHTLY_SCHEDULE.prediction_day)
    transition_counts = Counter(
        (stored_decisions.get(row[CLIENT], "none"), compute_decision(row))
        for row in predictions
    )
    expected = (
        {
            "old_decision": old,
            "new_decision": new,
            "clients": client_count,
            "message_changes": (old in CART_STAGES) != (new in CART_STAGES),
        }
        for (old, new), client_count in transition_counts.items()
    )
    assert_same_rows(rows, expected)


@parametrize_queries(learning.refit_output_layer)
def test_refitted_output_layer_has_zero_gradient(shop, rows):
    sessions = sorted(shop.scorer.scores, key=get_session_key)
    rows.sort(key=get_session_key)
    assert list(map(get_session_key, rows)) == list(map(get_session_key, sessions))
    if rows:
        inputs = np.array([[*row["hidden"], 1.0] for row in sessions])
        targets = np.array(
            [[row["stage_name"] == stage for stage in STAGES] for row in sessions]
        )
        fitted = np.array([[row[stage] for stage in STAGES] for row in rows])
        weights_at_minimum = inputs.T @ (targets - fitted) / len(rows) / (2 * 0.005)
        np.testing.assert_allclose(
            sigmoid(inputs @ weights_at_minimum), fitted, atol=1e-6
        )
