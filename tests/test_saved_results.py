"""Tests that saved query outputs can be read back and are consistent with the returned rows."""

import numpy as np
import pytest

from cartcast.model import adaptation, behaviour
from cartcast.model.lstm import sigmoid
from cartcast.names import DAY, SESSION_KEY, STAGES
from cartcast.operators import completeness, vectors
from cartcast.plans.maintenance import get_window_table_spec
from cartcast.queries import ingestion, learning, scoring
from cartcast.queries.defaults import FEATURE_DAYS, NIGHTLY_SCHEDULE
from cartcast.sources.catalog import MODEL_WEIGHTS, STAGE_REPORTS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.report_types import REPORT_TABLES
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (learning.train_stage_model, NIGHTLY_SCHEDULE.prediction_window),
        (learning.refit_output_layer, FEATURE_DAYS),
    ],
)
def test_saved_network_reproduces_scores(warehouse, source, tmp_path, query, days):
    result_df = query(source.spark, source.root, warehouse=warehouse).select(
        *SESSION_KEY, *STAGES
    )
    weights_df = warehouse.read(MODEL_WEIGHTS)
    layout_columns = ("tensor_name", "shape")
    assert collect_sorted_values(weights_df, *layout_columns) == collect_sorted_values(
        source.read(MODEL_WEIGHTS), *layout_columns
    )

    InputFolder(source.spark, str(tmp_path)).append(MODEL_WEIGHTS, weights_df)
    for spec in REPORT_TABLES:
        (tmp_path / f"{spec.name}.parquet").symlink_to(source.path(spec))
    rescored_df = scoring.score_all_sessions(source.spark, str(tmp_path), days=days)
    assert_same_rows(rescored_df.drop("session_position"), result_df, tolerance=1e-5)


def test_saved_calibration_reproduces_calibrated_scores(warehouse, source):
    rows = collect_rows(
        learning.calibrate_stored_scores(source.spark, source.root, warehouse=warehouse)
    )
    knots = collect_sorted_values(
        warehouse.read(adaptation.CALIBRATION), *adaptation.CALIBRATION.columns
    )
    assert rows
    for row in rows:
        curve = np.array(
            [knot for stage, *knot in knots if stage == row["stage_name"]]
        ).T
        assert row["calibrated"] == pytest.approx(np.interp(row["score"], *curve))


def test_saved_cart_model_reproduces_probabilities(warehouse, source):
    result_df = learning.next_session_cart_model(
        source.spark, source.root, warehouse=warehouse
    )
    weights = dict(
        collect_sorted_values(warehouse.read(behaviour.CART_MODEL), "input", "weight")
    )
    stages_df = source.read(STAGE_REPORTS)
    labels_df = completeness.build_stage_labels(stages_df)
    examples_df = behaviour.build_cart_examples(
        labels_df, vectors.build_history_ordering(stages_df)
    )
    rows = collect_rows(result_df.drop("label").join(examples_df, list(SESSION_KEY)))
    coefficients = [weights[name] for name in behaviour.CART_INPUTS]
    logits = np.array([row["inputs"] for row in rows]) @ coefficients
    assert [row["probability"] for row in rows] == pytest.approx(
        sigmoid(logits + weights["bias"])
    )


def test_clients_are_assigned_to_nearest_saved_centroid(warehouse, source):
    rows = collect_rows(
        learning.cluster_clients(source.spark, source.root, warehouse=warehouse)
    )
    centroid_rows = collect_sorted_values(
        warehouse.read(behaviour.SEGMENT_CENTRES), "segment", "centre"
    )
    centroids = np.array([c for _, c in centroid_rows])
    profiles = np.array([r["profile"] for r in rows])
    nearest_segments = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert [row["segment"] for row in rows] == nearest_segments.tolist()


def test_each_report_window_is_written_to_separate_table(warehouse, source):
    ingestion.split_history_windows(source.spark, source.root, warehouse=warehouse)
    for spec in REPORT_TABLES:
        rows = collect_rows(source.read(spec))
        for name, days in NIGHTLY_SCHEDULE.windows.items():
            expected = [row for row in rows if row[DAY] in days]
            assert expected
            assert_same_rows(
                warehouse.read(get_window_table_spec(spec, name)), expected
            )
