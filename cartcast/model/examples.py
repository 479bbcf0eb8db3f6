"""Session-level training examples for truncated backpropagation through time.

Gradients flow only through a session's last hits and one chunk of the client's sessions, so no
task holds an unbounded history. The forward pass is not truncated: before each epoch both LSTMs
run over all earlier data, and each chunk is initialised with the resulting states. Training and
scoring therefore produce the same probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scaling import Bounds
from cartcast.functions.stages import stage_index
from cartcast.model.network import Network, SessionBatch
from cartcast.model.scoring import (
    MAX_HIT_BYTES,
    build_hit_recurrence,
    split_by_network,
    build_scoring_ordering,
    state_size,
)
from cartcast.names import SESSION_KEY
from cartcast.operators import vectors
from cartcast.operators.arrays import to_matrix, flatten_sequences, to_state_matrix
from cartcast.operators.completeness import Features
from cartcast.operators.ordering import Ordering, next_non_null, position, total
from cartcast.operators.packing import (
    HITS_PER_CHUNK,
    CHUNK,
    ModelInputs,
    collect_chunks,
)
from cartcast.operators.recurrence import STEP_COST, Recurrence, scan
from cartcast.operators.vectors import BOUNDS
from cartcast.runtime import materialize

SESSIONS_PER_CHUNK = 16
POSITION = "session_position"


def target_column(lookahead: int) -> str:
    return f"target_{lookahead}"


def add_targets(sessions: DataFrame, ordering: Ordering, lookahead: int) -> DataFrame:
    """Add a target stage index per offset up to ``lookahead``; null past the last session."""
    sessions = sessions.withColumn(target_column(0), stage_index())
    for offset in range(lookahead):
        next_target = {target_column(offset + 1): next_non_null(target_column(offset))}
        sessions = ordering.annotate(sessions, **next_target)
    return sessions


@dataclass(frozen=True)
class TrainingExamples:
    """Training data for a date window.

    Attributes:
        sessions: one row per session, with its inputs, its last ``hits`` and its targets.
        earlier_hits: the chunks preceding those hits; only rare, very long sessions have any.
    """

    sessions: DataFrame
    earlier_hits: DataFrame

    @classmethod
    def build(
        cls, features: Features, lookahead: int = 0, bounds: Bounds = BOUNDS
    ) -> Self:
        hits = vectors.hit_vectors(features.product_hits, bounds)
        hit_ordering = vectors.hit_order(hits, features.hit_keys)
        hits = hit_ordering.annotate(hits, position=position(), last=total("1"))
        # Number chunks backwards from the end, so chunk 0 holds the last hits and is filled first.
        hit_chunks = collect_chunks(hits, f"(position - last) DIV {HITS_PER_CHUNK}")
        inputs = ModelInputs.build(features, hit_chunks, bounds)
        ordering = vectors.build_history_ordering(features.window_indexes)
        labelled = add_targets(
            inputs.joined().where(f"{CHUNK} = 0"), ordering, lookahead
        )
        sessions = vectors.with_previous_session(
            labelled, ordering, history_size=total("1")
        ).select(
            *SESSION_KEY,
            POSITION,
            "hits",
            "user_features",
            F.concat("previous_stage", "previous_features").alias("previous_outcome"),
            (F.col("history_size") > SESSIONS_PER_CHUNK).alias("is_long"),
            *map(target_column, range(lookahead + 1)),
        )
        earlier_hits = inputs.sessions.where(f"{CHUNK} < 0").select(
            *SESSION_KEY, CHUNK, "hits"
        )
        return cls(materialize(sessions), earlier_hits)

    def with_states(self, networks: Sequence[Network]) -> DataFrame:
        """Return ``sessions`` with the initial LSTM states ``hit_start`` and ``history_start``.

        An empty array means a zero state. Only a chunk's first session has a ``history_start``.
        """
        zero_state = F.array().cast("array<double>")
        sessions = self.sessions.withColumn("hit_start", zero_state)
        if self._piece_order:
            recurrence = build_hit_recurrence(networks)
            last_chunks = scan(
                self.earlier_hits, self._piece_order, recurrence, last_only=True
            )
            states = last_chunks.select(*SESSION_KEY, "state")
            sessions = self.sessions.join(states, list(SESSION_KEY), "left")
            sessions = sessions.withColumn(
                "hit_start", F.coalesce("state", zero_state)
            ).drop("state")

        long_histories = sessions.where("is_long")
        scanned = scan(
            long_histories,
            self._history_order,
            _build_prior_state_recurrence(networks),
            long_histories.columns,
        )
        is_chunk_start = (F.col(POSITION) - 1) % SESSIONS_PER_CHUNK == 0
        history_start = (
            F.when(is_chunk_start, F.col("output"))
            .otherwise(zero_state)
            .alias("history_start")
        )
        short_histories = sessions.where("NOT is_long").withColumn(
            "history_start", zero_state
        )
        return short_histories.unionByName(
            scanned.select(*long_histories.columns, history_start)
        )

    @cached_property
    def _piece_order(self) -> Ordering | None:
        if self.earlier_hits.isEmpty():
            return None
        return Ordering.fit(
            self.earlier_hits, SESSION_KEY, [CHUNK], STEP_COST * HITS_PER_CHUNK
        )

    @cached_property
    def _history_order(self) -> Ordering:
        return build_scoring_ordering(self.sessions.where("is_long"), order=[POSITION])


def find_chunk_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero((batch[POSITION].to_numpy() - 1) % SESSIONS_PER_CHUNK == 0)


def iter_chunk_inputs(
    batch: pa.RecordBatch, networks: Sequence[Network]
) -> Iterator[SessionBatch]:
    """Yield each network's inputs from ``with_states`` rows that form complete, sorted chunks."""
    offsets = find_chunk_starts(batch)
    initial_states = to_state_matrix(
        batch["history_start"].take(offsets), state_size(networks)
    )
    return _iter_network_inputs(
        batch, networks, np.diff(offsets, append=len(batch)), initial_states
    )


def _iter_network_inputs(
    batch: pa.RecordBatch,
    networks: Sequence[Network],
    lengths: np.ndarray,
    initial_states: np.ndarray,
) -> Iterator[SessionBatch]:
    outcomes = to_matrix(batch["previous_outcome"])
    users = to_matrix(batch["user_features"])
    shared_inputs = (*flatten_sequences(batch["hits"]), outcomes, users)
    states = (to_state_matrix(batch["hit_start"], state_size(networks)), initial_states)
    network_states = (split_by_network(matrix, networks, 2) for matrix in states)
    for network, hit_states, history_states in zip(
        networks, *network_states, strict=True
    ):
        seq_lengths, seq_states = network.design.remembered(
            lengths, history_states, batch[POSITION].to_numpy()
        )
        yield SessionBatch(seq_lengths, *shared_inputs, hit_states, seq_states)


def _build_prior_state_recurrence(networks: Sequence[Network]) -> Recurrence:
    """Build a recurrence that emits every network's ``lstm2`` state before each client session."""

    def advance(
        batch: pa.RecordBatch, lengths: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        forward_passes = map(
            Network.walk,
            networks,
            _iter_network_inputs(batch, networks, lengths, initial_states),
        )
        states = np.hstack(
            [
                state
                for *_, trace in forward_passes
                for state in (trace.outputs, trace.cells)
            ]
        )
        end_offsets = np.cumsum(lengths)
        prior_states = np.roll(states, 1, axis=0)
        prior_states[end_offsets - lengths] = initial_states
        return prior_states, states[end_offsets - 1]

    input_columns = (POSITION, "hits", "hit_start", "previous_outcome", "user_features")
    return Recurrence(input_columns, state_size(networks), advance, MAX_HIT_BYTES)
