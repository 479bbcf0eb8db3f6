"""Distributed training of one or more variants of the stage network.

Uses data-parallel training with periodic weight averaging (McMahan et al., 2017). Chunks of session
histories are hashed into fixed-size shards. In each epoch every shard starts from the same weights
and runs Adam over its own sessions, and Spark averages the results. Only weights leave the
executors, and up to rounding they depend only on the data and the ``TrainingConfig``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.model.examples import (
    POSITION,
    SESSIONS_PER_CHUNK,
    TrainingExamples,
    iter_chunk_inputs,
    find_chunk_starts,
    target_column,
    add_targets,
)
from cartcast.model.network import (
    Design,
    Network,
    SessionBatch,
    compute_gradients,
    tensor_shapes,
)
from cartcast.model.scoring import (
    build_encoded_inputs,
    run_networks,
    build_scoring_ordering,
)
from cartcast.names import CLIENT, STAGES
from cartcast.operators.arrays import sum_over_partitions
from cartcast.operators.completeness import Features
from cartcast.operators.vectors import STAGE_DIM
from cartcast.runtime import SHUFFLE_PARTITIONS_SETTING

# The log loss clips probabilities to [LOSS_CLIP, 1 - LOSS_CLIP].
LOSS_CLIP = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        shard_sessions: approximate number of sessions per shard. Larger shards take more steps per
            epoch, but diverge further before they are averaged.
        batch_sessions: approximate number of sessions per minibatch.
        passes: number of passes over each shard per epoch.
        decay: factor applied to the learning rate after each epoch.
    """

    epochs: int = 4
    shard_sessions: int = 1_000
    batch_sessions: int = 96
    passes: int = 3
    learning_rate: float = 0.02
    decay: float = 0.7
    seed: int = 0


def train(
    examples: TrainingExamples,
    configs: Sequence[Design],
    regimen: TrainingConfig = TrainingConfig(),
) -> list[Network]:
    """Train a new network for each config, sharing passes over the examples."""
    session_count, target_counts = _count_targets(examples.sessions, configs)
    networks = list(map(partial(_init_network, regimen.seed), configs, target_counts))
    offsets = np.cumsum([network.weights.size for network in networks])
    num_shards = math.ceil(session_count / regimen.shard_sessions)
    for epoch in range(regimen.epochs if session_count else 0):
        shards = assign_shards(examples.with_states(networks), num_shards)
        learning_rate = regimen.learning_rate * regimen.decay**epoch
        train_fn = partial(_train_shards, networks, regimen, learning_rate)
        avg_weights = np.split(
            sum_over_partitions(shards, train_fn, offsets[-1]) / session_count,
            offsets[:-1],
        )
        networks = list(map(Network, avg_weights, configs))
    return networks


def assign_shards(sessions: DataFrame, num_shards: int) -> DataFrame:
    """Hash each chunk to a ``shard``, even for hot clients, then partition and sort by shard."""
    chunk_hash = F.expr(
        f"xxhash64({CLIENT}, ({POSITION} - 1) DIV {SESSIONS_PER_CHUNK})"
    )
    sharded = sessions.withColumn(
        "shard", F.pmod(chunk_hash, F.lit(num_shards)).cast("int")
    )
    # Shards are small but compute-heavy, so the partition count must not be based on data size.
    num_partitions = min(
        num_shards, int(sessions.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    )
    return sharded.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", chunk_hash, CLIENT, POSITION
    )


def compare_model_configs(
    train_features: Features,
    test_features: Features,
    configs: Sequence[Design],
    regimen: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a network per config and return one row of ``evaluate_networks`` metrics for each."""
    examples = TrainingExamples.build(
        train_features, max(config.lookahead for config in configs)
    )
    return evaluate_networks(train(examples, configs, regimen), test_features)


def evaluate_networks(
    networks: Sequence[Network], test_features: Features
) -> DataFrame:
    """Return each network's config and mean binary log loss at its lookahead and history length.

    ``baseline_log_loss`` is the loss of the best constant prediction on the same sessions. Losses
    are not comparable across lookaheads, so ``loss_rank`` ranks within each lookahead.
    """
    configs = [network.design for network in networks]
    ordering = build_scoring_ordering(test_features.window_indexes)
    max_lookahead = max(config.lookahead for config in configs)
    sessions = add_targets(
        build_encoded_inputs(test_features, networks).joined(), ordering, max_lookahead
    )
    target_cols = list(map(target_column, range(max_lookahead + 1)))
    scored = run_networks(sessions, networks, ordering, keep=target_cols)

    num_stages = len(STAGES)
    predictions = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in asdict(config).items()),
            F.col(target_column(config.lookahead)).alias("target"),
            F.slice("output", i * num_stages + 1, num_stages).alias("probabilities"),
        )
        for i, config in enumerate(configs)
    )
    labels = [F.expr(f"double(target = {i})") for i in range(num_stages)]
    loss = sum(
        _log_loss(label, F.col("probabilities")[i]) for i, label in enumerate(labels)
    )
    baseline_loss = sum(_log_loss(F.avg(label), F.avg(label)) for label in labels)
    metrics = (
        scored.select(F.inline(F.array(*predictions)))
        .where("target IS NOT NULL")
        .withColumn("history_length", F.col("history_length").cast("int"))
        .groupBy(*asdict(configs[0]))
        .agg(
            F.count("*").alias("test_sessions"),
            F.avg(loss / num_stages).alias("log_loss"),
            (baseline_loss / num_stages).alias("baseline_log_loss"),
            F.expr(
                "avg(double(probabilities[target] = array_max(probabilities))) AS accuracy"
            ),
        )
    )
    rank_window = Window.partitionBy("lookahead").orderBy("log_loss")
    return metrics.withColumn("loss_rank", F.rank().over(rank_window))


def _log_loss(label: Column, probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(LOSS_CLIP)), F.lit(1 - LOSS_CLIP))
    return -(label * F.log(clipped) + (1 - label) * F.log1p(-clipped))


def _count_targets(
    sessions: DataFrame, configs: Sequence[Design]
) -> tuple[int, np.ndarray]:
    """Return the session count and, for each config, the number of targets per stage."""
    targets = (F.col(target_column(config.lookahead)) for config in configs)
    count_exprs = (
        F.count_if(target == i) for target in targets for i in range(len(STAGES))
    )
    session_count, *stage_counts = sessions.agg(F.count("*"), *count_exprs).first()
    return session_count, np.reshape(stage_counts, (len(configs), -1))


def _init_network(seed: int, design: Design, stage_counts: np.ndarray) -> Network:
    """Initialize random weights and set the output biases to each stage's prior log-odds."""
    rng = np.random.default_rng(seed)
    tensors = [
        (
            rng.normal(0, shape[1] ** -0.5, shape).ravel()
            if len(shape) == 2
            else np.zeros(shape)
        )
        for shape in tensor_shapes(design.hidden_size).values()
    ]
    network = Network(np.concatenate(tensors) * _trainable(design), design)
    odds = (stage_counts + 1) / (stage_counts.sum() - stage_counts + 1)
    network.tensors()["fc2.bias"][:] = np.log(odds)
    return network


def _trainable(design: Design) -> np.ndarray:
    """Return a weight mask: 0 for weights of inputs that the config disables, 1 otherwise."""
    size = sum(math.prod(shape) for shape in tensor_shapes(design.hidden_size).values())
    mask = Network(np.ones(size), design)
    mask.tensors()["lstm2.weight_ih"][:, :STAGE_DIM] = design.use_previous_stage
    return mask.weights


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) for one network on one shard."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-3

    def __init__(self, network: Network, rate: float) -> None:
        self.network = replace(network, weights=network.weights.copy())
        self._rate = rate
        self._trainable = _trainable(network.design)
        self._steps = 0
        self._mean, self._square = np.zeros((2, network.weights.size))

    def learn(self, gradient: np.ndarray) -> None:
        gradient = gradient * self._trainable
        self._steps += 1
        self._mean *= self.MEAN_DECAY
        self._mean += gradient
        self._square *= self.SQUARE_DECAY
        self._square += np.square(gradient, out=gradient)

        # Both moments are decayed sums. Dividing by their total weight gives unbiased averages.
        mean_correction = (1 - self.MEAN_DECAY**self._steps) / (1 - self.MEAN_DECAY)
        rms_correction = math.sqrt(
            (1 - self.SQUARE_DECAY**self._steps) / (1 - self.SQUARE_DECAY)
        )
        denominator = np.sqrt(self._square, out=gradient)
        denominator += self.EPSILON * rms_correction
        update = np.divide(self._mean, denominator, out=denominator)
        update *= self._rate * rms_correction / mean_correction
        self.network.weights[:] -= update


def _train_shards(
    networks: Sequence[Network],
    regimen: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on each shard in a partition and sum the resulting weights, scaled by session count."""
    weighted_sum = np.zeros(sum(network.weights.size for network in networks))
    size_order = sorted(range(len(networks)), key=lambda i: networks[i].hidden_size)

    def build_minibatch(
        batch: pa.RecordBatch,
    ) -> tuple[list[SessionBatch], list[np.ndarray]]:
        inputs = list(iter_chunk_inputs(batch, networks))
        return [inputs[i] for i in size_order], [
            _one_hot_targets(batch, networks[i].design) for i in size_order
        ]

    for shard in _rebatch_by_shard(batches):
        optimizers = [_AdamOptimizer(network, rate) for network in networks]
        local_networks = [optimizers[i].network for i in size_order]
        chunk_starts = find_chunk_starts(shard)
        num_steps = math.ceil(len(shard) / regimen.batch_sessions)
        batch_starts = chunk_starts[
            np.unique(chunk_starts * num_steps // len(shard), return_index=True)[1]
        ]
        minibatches = [
            build_minibatch(shard[start:stop])
            for start, stop in pairwise([*batch_starts, len(shard)])
        ]
        for inputs, targets in minibatches * regimen.passes:
            for i, gradient in zip(
                size_order,
                compute_gradients(local_networks, inputs, targets),
                strict=True,
            ):
                optimizers[i].learn(gradient)
        weighted_sum += np.concatenate(
            [optimizer.network.weights for optimizer in optimizers]
        ) * len(shard)
    return weighted_sum


def _one_hot_targets(batch: pa.RecordBatch, design: Design) -> np.ndarray:
    stages = batch[target_column(design.lookahead)].fill_null(-1).to_numpy()[:, None]
    return np.where(stages < 0, np.nan, stages == np.arange(len(STAGES)))


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
        return (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )

    sub_batches = (
        sub_batch for batch in batches for sub_batch in split_by_shard(batch)
    )
    for _, shard_batches in groupby(
        sub_batches, key=lambda sub_batch: sub_batch["shard"][0]
    ):
        yield pa.concat_batches(list(shard_batches))
