"""Training uses complete histories and sessions regardless of how the data is partitioned."""

import subprocess
import sys
from datetime import date

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS
from cartcast.functions.stages import stage_name
from cartcast.model import scoring, training
from cartcast.model.examples import TrainingExamples, iter_chunk_inputs, target_column
from cartcast.model.network import Design, Network
from cartcast.names import CLIENT, MINUTE, SESSION, STAGES
from cartcast.operators.completeness import Features
from cartcast.operators.frames import empty_frame, literal_frame
from cartcast.operators.ordering import SLICE_ROWS_SETTING
from cartcast.runtime import SHUFFLE_PARTITIONS_SETTING
from cartcast.sources import catalog
from tests.conftest import FAST_SPARK_CONF
from tests.support.awkward import generate_model_weights
from tests.support.shop import create_spark_session

# One client has 100 sessions, and one session has 4,500 hits.
HISTORIES = {"long": [1, 2, 3, 2] * 25, "busy": [2, 4_500, 1], "single": [3]}
REACHED_STAGES = ("ALL_VISITS", "PRODUCT_VIEW", "TRANSACTION")


class SyntheticTables:
    """Feature and report tables for ``HISTORIES``, with values derived from key hashes."""

    def __init__(self, spark) -> None:
        self.spark = spark
        rows = (
            (
                client,
                date(2025, 3, 3),
                f"{index:03}",
                index + 1,
                hit_count,
                REACHED_STAGES[index**2 % 7 % 3],
            )
            for client, history in HISTORIES.items()
            for index, hit_count in enumerate(history)
        )
        columns = {"session_index": "INT", "hits": "INT", "shopping_stage": "STRING"}
        self._sessions = literal_frame(
            spark, rows, catalog.SESSION_COLUMNS | columns
        ).coalesce(1)

    def read(self, spec, days=ALL_DAYS):
        if spec in (catalog.PRODUCT_REPORTS, catalog.PRODUCT_FEATURES):
            return empty_frame(self.spark, spec.columns)
        df = (
            self._sessions
            if SESSION in spec.key
            else self._sessions.where("session_index = 1")
        )
        if MINUTE in spec.key:
            df = df.withColumn(MINUTE, F.expr("explode(sequence(1001, 1000 + hits))"))
        fill_expr = f"pmod(hash({', '.join(spec.key)}), 900) / 9"
        filled_df = df.withColumns(
            dict.fromkeys(spec.columns.keys() - df.columns, F.expr(fill_expr))
        )
        return filled_df.select(
            *(F.col(name).cast(data_type) for name, data_type in spec.columns.items())
        )

    def features(self) -> Features:
        return Features(self, ALL_DAYS, lambda entity: self.read(entity.features))


def make_long_memory_network(config: Design) -> Network:
    """Build a network whose LSTM gates retain nearly all state, exposing any history truncation."""
    network = Network(
        np.concatenate([weights for _, _, weights in generate_model_weights()]), config
    )
    gate_biases = {"lstm1.bias_hh": [-8, 10, 0, 0], "lstm2.bias_hh": [-4, 6, 0, 0]}
    return network.changed(
        {name: np.repeat(biases, 30) for name, biases in gate_biases.items()}
    )


NETWORKS = [
    make_long_memory_network(c)
    for c in (Design(), Design(history_length=7), Design(lookahead=1))
]


@pytest.fixture(scope="module")
def features(quick_spark):
    return SyntheticTables(quick_spark).features()


@pytest.fixture(scope="module")
def examples(features):
    return TrainingExamples.build(features, lookahead=2)


@pytest.fixture(scope="module")
def scored(features):
    """Return all sessions, sorted, with their stage and each network's scores."""
    sessions = scoring.build_encoded_inputs(features, NETWORKS).joined()
    ordering = scoring.build_scoring_ordering(features.window_indexes)
    scores = scoring.run_networks(
        sessions, NETWORKS, ordering, [SESSION, "shopping_stage"]
    )
    return sorted(
        scores.select(CLIENT, SESSION, stage_name().alias("stage"), "output").collect()
    )


def test_training_forward_pass_matches_scoring(examples, scored):
    shards = training.assign_shards(examples.with_states(NETWORKS), 5).toArrow()
    [batch] = shards.combine_chunks().to_batches()
    outputs = np.hstack(
        [
            network.probabilities(inputs.users, network.walk(inputs)[-1].outputs)
            for network, inputs in zip(
                NETWORKS, iter_chunk_inputs(batch, NETWORKS), strict=True
            )
        ]
    )
    sort_indices = np.lexsort([batch[name].to_pylist() for name in (SESSION, CLIENT)])
    np.testing.assert_allclose(
        outputs[sort_indices], [row.output for row in scored], atol=1e-12
    )


def test_limited_history_diverges_from_full_history_after_limit(scored):
    outputs = np.array([row.output for row in scored if row[CLIENT] == "long"])
    differs = np.abs(outputs[:, :6] - outputs[:, 6:12]).max(axis=1) > 1e-9
    assert differs.tolist() == [False] * 7 + [True] * 93


def test_builds_one_example_per_session_with_lookahead_targets(examples, scored):
    stages = {
        (row[CLIENT], int(row[SESSION])): STAGES.index(row.stage) for row in scored
    }
    rows = examples.sessions.collect()
    assert len(rows) == len(stages) == sum(map(len, HISTORIES.values()))
    for row in rows:
        expected_targets = [
            stages.get((row[CLIENT], int(row[SESSION]) + offset)) for offset in range(3)
        ]
        assert [row[target_column(offset)] for offset in range(3)] == expected_targets


def test_each_network_is_evaluated_with_its_history_length_and_lookahead(
    features, scored
):
    stages = {(row[CLIENT], int(row[SESSION])): row.stage for row in scored}
    results = training.evaluate_networks(NETWORKS, features).collect()
    losses = {(row.history_length, row.lookahead): row.log_loss for row in results}
    for index, config in enumerate(network.design for network in NETWORKS):
        likelihoods = [
            probability if stage == target else 1 - probability
            for row in scored
            if (
                target := stages.get(
                    (row[CLIENT], int(row[SESSION]) + config.lookahead)
                )
            )
            for stage, probability in zip(STAGES, row.output[6 * index :], strict=False)
        ]
        expected = pytest.approx(-np.log(likelihoods).mean(), rel=1e-9)
        assert losses[config.history_length, config.lookahead] == expected


def test_training_tasks_deserialize_without_package_installed(examples, monkeypatch):
    dataframe_cls, tasks = type(examples.sessions), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, task, schema):
        tasks.append(task)
        return original_map_in_arrow(df, task, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    training.train(examples, [Design(6)], training.TrainingConfig(epochs=1, passes=1))
    script = "import pickle, sys; sys.modules['cartcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tasks[:]), check=True
    )


def test_weights_are_independent_of_slicing_partitioning_and_arrow_batch_size(
    spark, examples
):
    conf_overrides = {
        SLICE_ROWS_SETTING: "160",
        SHUFFLE_PARTITIONS_SETTING: "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    repartitioned = TrainingExamples.build(
        SyntheticTables(
            create_spark_session(spark, FAST_SPARK_CONF | conf_overrides)
        ).features()
    )
    config = training.TrainingConfig(
        epochs=2, shard_sessions=30, batch_sessions=10, passes=1
    )
    [baseline_network] = training.train(examples, [Design(6)], config)
    [repartitioned_network] = training.train(repartitioned, [Design(6)], config)
    np.testing.assert_allclose(
        baseline_network.weights, repartitioned_network.weights, atol=1e-9
    )
