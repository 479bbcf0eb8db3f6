"""Tests for the network's numerical computations and weight validation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartcast.model import lstm
from cartcast.model.network import (
    OUTCOME_WIDTH,
    Design,
    Network,
    SessionBatch,
    compute_gradients,
    tensor_shapes,
)
from cartcast.operators.frames import literal_frame
from cartcast.sources.catalog import MODEL_WEIGHTS
from tests.support.awkward import generate_model_weights

NETWORK = Network(
    np.concatenate([weights for _, _, weights in generate_model_weights()])
)
LAYER = NETWORK.layer("lstm1")


@settings(deadline=None)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=8))
def test_batched_sequences_are_independent(lengths):
    rng = np.random.default_rng(sum(lengths))
    inputs = rng.random((sum(lengths), 8))
    initial_states = rng.random((len(lengths), 60))
    batched = lstm.run(LAYER, inputs, np.array(lengths), initial_states)
    unbatched = [
        lstm.run(LAYER, sequence, np.array([len(sequence)]), state[None])
        for sequence, state in zip(
            np.split(inputs, np.cumsum(lengths)[:-1]), initial_states, strict=True
        )
    ]
    np.testing.assert_allclose(
        batched.outputs, np.vstack([trace.outputs for trace in unbatched])
    )
    np.testing.assert_allclose(
        batched.end_states, np.vstack([t.end_states for t in unbatched])
    )


def test_lstm_step_matches_manual_calculation():
    layer = lstm.LstmLayer(
        np.array([[0.0], [0], [1], [0]]), np.zeros((4, 1)), *np.zeros((2, 4))
    )
    trace = lstm.run(
        layer, np.array([[2.0]]), np.array([1]), start=np.array([[0.0, 3.0]])
    )
    cell = 0.5 * 3 + 0.5 * np.tanh(2)
    np.testing.assert_allclose(trace.end_states, [[0.5 * np.tanh(cell), cell]])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    hit_counts = np.array([2, 1, 4, 3, 1, 2])
    targets = np.eye(6)
    targets[3] = np.nan
    batch = SessionBatch(
        np.array([1, 3, 2]),
        rng.random((hit_counts.sum(), 8)),
        hit_counts,
        rng.random((6, OUTCOME_WIDTH)),
        rng.random((6, 8)),
        rng.random((6, 60)),
        rng.random((3, 60)),
    )

    def compute_loss(network):
        hit_trace = lstm.run(
            network.layer("lstm1"), batch.hits, hit_counts, batch.hit_starts
        )
        inputs = np.hstack([batch.previous_outcomes, hit_trace.end_states[:, :30]])
        history_args = batch.history_lengths, batch.history_starts
        session_trace = lstm.run(network.layer("lstm2"), inputs, *history_args)
        probs = network.probabilities(batch.users, session_trace.outputs)
        return -np.nansum(targets * np.log(probs) + (1 - targets) * np.log1p(-probs))

    gradients = Network(NETWORK.gradient(batch, targets)).tensors()
    for name, tensor in NETWORK.tensors().items():
        delta = 1e-6 * rng.normal(size=tensor.shape)
        loss_plus, loss_minus = (
            compute_loss(NETWORK.changed({name: tensor + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradients[name] * delta), rel=1e-5
        ), name


def test_batched_networks_share_schedules_and_match_individual_gradients(monkeypatch):
    rng = np.random.default_rng(2)
    hit_counts = np.array([2, 1, 9, 3, 1, 2])
    hits = rng.random((hit_counts.sum(), 8))
    shared_inputs = (
        hits,
        hit_counts,
        rng.random((6, OUTCOME_WIDTH)),
        rng.random((6, 8)),
    )
    networks, batches, targets = [], [], []
    for hidden_size, lengths in [
        (4, [5, 1]),
        (4, [2, 2, 1, 1]),
        (7, [5, 1]),
        (1, [6]),
        (4, [3, 2, 1]),
    ]:
        weights = rng.normal(
            size=sum(map(np.prod, tensor_shapes(hidden_size).values()))
        )
        initial_states = rng.random((6, 2 * hidden_size)), rng.random(
            (len(lengths), 2 * hidden_size)
        )
        networks.append(Network(weights, Design(hidden_size)))
        batches.append(SessionBatch(np.array(lengths), *shared_inputs, *initial_states))
        targets.append(rng.permutation(np.eye(6)))
    unbatched = list(map(Network.gradient, networks, batches, targets))

    original_schedule, calls = lstm.schedule, []
    monkeypatch.setattr(
        lstm,
        "schedule",
        lambda lengths: calls.append(lengths) or original_schedule(lengths),
    )
    batched = compute_gradients(networks, batches, targets)
    assert len(calls) == 2, "one over the hits and one over the sessions"
    np.testing.assert_allclose(
        np.concatenate(batched), np.concatenate(unbatched), atol=1e-12
    )


@pytest.mark.filterwarnings("error")
def test_saturated_gates_and_cells_give_exact_states():
    layer = lstm.LstmLayer(
        np.array([[1.0], [1], [-1], [1]]), np.zeros((4, 1)), *np.zeros((2, 4))
    )
    trace = lstm.run(
        layer, np.array([[1e4]]), np.array([1]), start=np.array([[0.0, -999.0]])
    )
    assert trace.end_states.tolist() == [[-1.0, -1000.0]]


def test_weights_round_trip_through_table(warehouse):
    table = warehouse.table(MODEL_WEIGHTS)
    table.overwrite(NETWORK.to_table(warehouse.spark))
    assert np.array_equal(
        Network.load(table.read()).weights, NETWORK.weights.astype(np.float32)
    )


def test_config_and_bounds_are_stored_with_weights_and_validated(quick_spark):
    num_weights = sum(map(np.prod, tensor_shapes(4).values()))
    network = Network(
        np.ones(num_weights), Design(4, False, 2, 3), {"time_on_page": (1.5, 90.0)}
    )
    weights_df = network.to_table(quick_spark)
    loaded = Network.load(weights_df)
    assert (loaded.design, loaded.bounds) == (network.design, network.bounds)
    with pytest.raises(ValueError, match="must have shape"):
        Network.load(weights_df.where("tensor_name != 'design.hidden_size'"))


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.where("tensor_name != 'fc1.bias'"), "Expected the tensors"),
        (lambda df: df.union(df), "Expected the tensors"),
        (lambda df: df.withColumn("shape", F.reverse("shape")), "must have shape"),
        (
            lambda df: df.withColumn("weights", F.slice("weights", 1, 100)),
            "must have shape",
        ),
        (
            lambda df: df.withColumn(
                "weights", F.expr("transform(weights, w -> w + NULL)")
            ),
            "finite",
        ),
    ],
)
def test_load_rejects_invalid_weights(quick_spark, spoil, complaint):
    with pytest.raises(ValueError, match=complaint):
        Network.load(
            spoil(
                literal_frame(
                    quick_spark, generate_model_weights(), MODEL_WEIGHTS.columns
                )
            )
        )
