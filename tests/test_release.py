"""Tests that a release updates config, weights and bounds together and scores with the saved model."""

from collections import Counter

import numpy as np
import pytest

from cartcast.model.network import Network
from cartcast.names import CLIENT, STAGES
from cartcast.plans import retraining, stages
from cartcast.queries import learning
from cartcast.queries.defaults import FEATURE_DAYS, NIGHTLY_SCHEDULE
from cartcast.queries.learning import RELEASED_MODEL_CONFIG
from cartcast.sources.catalog import MODEL_WEIGHTS, PREDICTION_STATISTICS, PREDICTIONS
from cartcast.sources.warehouse import Warehouse
from tests.support.brute_force import select_columns
from tests.support.compare import assert_same_rows
from tests.support.failures import FaultInjectingWarehouse, SimulatedCrash
from tests.support.shop import parametrize_queries

PREDICTION_DAY = NIGHTLY_SCHEDULE.prediction_day


def log_loss(labels, probabilities):
    clipped = np.clip(probabilities, 1e-6, 1 - 1e-6)
    return -np.mean(np.where(labels, np.log(clipped), np.log1p(-clipped)))


@parametrize_queries(learning.release_retrained_model)
def test_release_scores_daily_visitors_with_new_model_version(shop, rows):
    visitor_scores = (
        shop.scorer.last_scores[row[CLIENT]]
        for row in shop.scorer.predictions(PREDICTION_DAY)
    )
    metadata = {"model_version": 2, "hidden_size": 16, "previous_stage": False}
    expected = select_columns(
        visitor_scores, CLIENT, "stage_name", prediction_date=PREDICTION_DAY, **metadata
    )
    assert_same_rows(
        select_columns(rows, CLIENT, "stage_name", "prediction_date", *metadata),
        expected,
    )
    assert all(0 <= row[stage] <= 1 for row in rows for stage in STAGES)

    training_sessions = shop.scorable_sessions(
        NIGHTLY_SCHEDULE.training_window.first, NIGHTLY_SCHEDULE.training_window.last
    )
    if len(training_sessions) >= 500:
        stage_counts = Counter(row["stage_name"] for row in training_sessions)
        labels = [[row["stage_name"] == stage for stage in STAGES] for row in rows]
        loss = log_loss(labels, [[row[stage] for stage in STAGES] for row in rows])
        assert loss <= 0.9 * log_loss(
            labels, [stage_counts[stage] / len(training_sessions) for stage in STAGES]
        )


def test_interrupted_release_resumes_with_stored_version(warehouse, source, awkward):
    faulty_warehouse = FaultInjectingWarehouse(warehouse, [PREDICTIONS])
    with pytest.raises(SimulatedCrash):
        learning.release_retrained_model(
            source.spark, source.root, warehouse=faulty_warehouse
        )
    result_df = learning.release_retrained_model(
        source.spark, source.root, warehouse=faulty_warehouse
    )

    version, network = retraining.load_current_release(warehouse)
    assert (version, network.design) == (2, RELEASED_MODEL_CONFIG)
    expected_bounds = awkward.expected("refit_scaling_bounds")
    assert network.refitted_bounds == {
        r["feature"]: (r["low"], r["high"]) for r in expected_bounds
    }
    scratch_warehouse = Warehouse.scratch(source.spark)
    stages.prepare_scoring(scratch_warehouse, source, FEATURE_DAYS, network.bounds)
    scores_df = stages.score_visitors(scratch_warehouse, network, [PREDICTION_DAY])
    assert_same_rows(result_df.select(*PREDICTIONS.columns), scores_df, tolerance=1e-12)
    for spec in (PREDICTIONS, PREDICTION_STATISTICS):
        assert_same_rows(warehouse.read(spec), scratch_warehouse.read(spec))


def test_diverged_network_is_not_released(warehouse, source, monkeypatch):
    warehouse.copy_from(source, [MODEL_WEIGHTS])
    initial_network = retraining.load_current_release(warehouse).network
    monkeypatch.setattr(
        retraining, "train", lambda *_: [Network(initial_network.weights * np.nan)]
    )
    with pytest.raises(ValueError, match="not finite"):
        retraining.release(warehouse, source, PREDICTION_DAY, initial_network.design)
    version, network = retraining.load_current_release(warehouse)
    assert (version, network.checksum) == (1, initial_network.checksum)
    assert warehouse.read(PREDICTIONS).isEmpty()


def test_rejects_weights_inconsistent_with_stored_config(warehouse, source):
    config_df = source.spark.sql("SELECT 'design.hidden_size', array(1), array(16F)")
    warehouse.table(MODEL_WEIGHTS).overwrite(
        source.read(MODEL_WEIGHTS).union(config_df)
    )
    with pytest.raises(ValueError, match="must have shape"):
        retraining.load_current_release(warehouse)
