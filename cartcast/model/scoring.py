"""Stage model inference: one recurrence over each session's hits, one over a client's sessions.

Networks with the same input scaling can run together. They share every shuffle, and their outputs
are concatenated into one array.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.model import lstm
from cartcast.model.network import OUTCOME_WIDTH, Network
from cartcast.names import CLIENT, SESSION_KEY, SESSION_ORDER, STAGES
from cartcast.operators import completeness, parsing, vectors
from cartcast.operators.arrays import to_matrix, flatten_sequences
from cartcast.operators.completeness import Features
from cartcast.operators.ordering import Ordering, position
from cartcast.operators.packing import (
    HITS_PER_CHUNK,
    CHUNK,
    ModelInputs,
    build_session_inputs,
)
from cartcast.operators.recurrence import STEP_COST, Recurrence, scan
from cartcast.runtime import materialize

# Limit the input size per batch, because encoding uses about 30 times the memory of the hits.
MAX_HIT_BYTES = 4 * 1024**2

Readout = Callable[[Network, np.ndarray, np.ndarray], np.ndarray]


def build_hit_recurrence(networks: Sequence[Network]) -> Recurrence:
    """Build a recurrence that runs each network's ``lstm1`` over chunks of a session's ``hits``."""

    def forward(
        batch: pa.RecordBatch, lengths: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hits, chunk_lengths = flatten_sequences(batch["hits"])
        session_lengths = np.add.reduceat(chunk_lengths, np.cumsum(lengths) - lengths)
        outputs, final_states = [], []
        for network, state in zip(
            networks, split_by_network(initial_states, networks, 2), strict=True
        ):
            trace = lstm.run(network.layer("lstm1"), hits, session_lengths, state)
            outputs.append(trace.outputs[np.cumsum(chunk_lengths) - 1])
            final_states.append(trace.end_states)
        return np.hstack(outputs), np.hstack(final_states)

    return Recurrence(["hits"], state_size(networks), forward, MAX_HIT_BYTES)


def encode_pieces(
    pieces: DataFrame, networks: Sequence[Network], ordering: Ordering
) -> DataFrame:
    """Return one row per session with the ``encoding`` of the ``hits`` in all its chunks.

    ``piece_count`` is the number of chunks. Other columns are passed through and must be constant
    within a session.
    """
    passthrough_cols = pieces.drop("hits", *ordering.order).columns
    encoded = scan(
        pieces,
        ordering,
        build_hit_recurrence(networks),
        passthrough_cols,
        last_only=True,
    )
    return encoded.selectExpr(
        *passthrough_cols, "step AS piece_count", "output AS encoding"
    )


def encode_hits(features: Features, networks: Sequence[Network]) -> DataFrame:
    """Return the ``hit_count`` and ``encoding`` of each session that has hits.

    Each hit is treated as its own chunk, so no packing is needed.
    """
    hits = vectors.hit_vectors(features.product_hits, networks[0].bounds)
    chunks = hits.selectExpr("* EXCEPT (hit_features)", "array(hit_features) AS hits")
    ordering = vectors.hit_order(chunks, features.hit_keys, STEP_COST, vector="hits")
    encoded = encode_pieces(
        chunks.select(*SESSION_KEY, *ordering.order), networks, ordering
    )
    return encoded.withColumnRenamed("piece_count", "hit_count")


def build_encoded_inputs(
    features: Features, networks: Sequence[Network]
) -> ModelInputs:
    """Build model inputs for the scoring functions, with an encoding for each session."""
    return ModelInputs.build(
        features, encode_hits(features, networks), networks[0].bounds
    )


def build_encoded_inputs_for_clients(
    clients: DataFrame, features: Features, network: Network
) -> ModelInputs:
    """Like ``build_encoded_inputs``, but encode only the hits of the given clients.

    Brand and browser rates are still computed over all clients, which only requires knowing which
    sessions have hits.
    """
    features = features.computed_once(parsing.HITS)
    sessions_with_hits = materialize(completeness.get_sessions_with_hits(features))
    sales = vectors.aggregate_client_sales(features.profiles, sessions_with_hits)
    encoded = encode_hits(features.of_clients(clients), [network])
    return ModelInputs(
        vectors.user_vectors(sales, bounds=network.bounds),
        build_session_inputs(sessions_with_hits, encoded, network.bounds),
    )


def build_chunk_ordering(
    pieces: DataFrame, session: Sequence[str] = SESSION_KEY
) -> Ordering:
    """Build the ordering of each session's chunks, costing every chunk after the first as full."""
    later_chunks = pieces.where(f"{CHUNK} > 0")
    return Ordering.fit(later_chunks, session, [CHUNK], STEP_COST * HITS_PER_CHUNK)


def build_scoring_ordering(
    sessions: DataFrame,
    group: Sequence[str] = (CLIENT,),
    order: Sequence[str] = SESSION_ORDER,
) -> Ordering:
    """Build the ordering of session histories, with slices sized for the cost of inference."""
    return Ordering.fit(sessions, group, order, STEP_COST)


def score_sessions(
    sessions: DataFrame,
    network: Network,
    ordering: Ordering,
    keep: Sequence[str] = (),
    last_only: bool = False,
) -> DataFrame:
    """Call ``run_networks`` for one network and return one probability column per stage."""
    scores = run_networks(sessions, [network], ordering, keep, last_only)
    stage_exprs = (f"output[{i}] AS {stage}" for i, stage in enumerate(STAGES))
    return scores.selectExpr("* EXCEPT (output)", *stage_exprs)


def score_clients(
    sessions: DataFrame, network: Network, ordering: Ordering
) -> DataFrame:
    """Return the stage probabilities for the latest session of each history."""
    scores = score_sessions(sessions, network, ordering, last_only=True)
    return scores.selectExpr(*ordering.group, *STAGES)


def run_networks(
    sessions: DataFrame,
    networks: Sequence[Network],
    ordering: Ordering,
    keep: Sequence[str] = (),
    last_only: bool = False,
    readout: Readout = Network.probabilities,
) -> DataFrame:
    """Run the networks over the same histories. See ``recurrence.scan`` for the output schema.

    ``sessions`` must have ``user_features``, ``stage_vector``, ``session_features`` and the
    networks' ``encoding``. Each step takes the previous session's stage and features as input, so
    they are part of the recurrent state. Histories that resume from an initial state also have
    ``sessions_before``.
    """
    input_cols = ["user_features", "stage_vector", "session_features", "encoding"]
    if any(network.design.history_length for network in networks):
        offset_expr = (
            "sessions_before" if "sessions_before" in sessions.columns else "0"
        )
        numbered = ordering.annotate(sessions, number=position())
        sessions = numbered.selectExpr(
            "*", f"{offset_expr} + number AS place_in_history"
        )
        input_cols.append("place_in_history")

    def forward(
        batch: pa.RecordBatch, lengths: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        user_features = to_matrix(batch["user_features"])
        outcomes = np.hstack(
            [to_matrix(batch["stage_vector"]), to_matrix(batch["session_features"])]
        )
        last_indices = np.cumsum(lengths) - 1
        prev_outcomes = np.roll(outcomes, 1, axis=0)
        prev_outcomes[last_indices - lengths + 1] = initial_states[:, :OUTCOME_WIDTH]
        positions = (
            batch["place_in_history"].to_numpy()
            if "place_in_history" in input_cols
            else None
        )

        encodings = split_by_network(to_matrix(batch["encoding"]), networks, 1)
        network_states = split_by_network(
            initial_states[:, OUTCOME_WIDTH:], networks, 2
        )
        outputs = []
        final_states = [outcomes[last_indices]]
        for network, encoding, state in zip(
            networks, encodings, network_states, strict=True
        ):
            sequence_args = network.design.remembered(lengths, state, positions)
            trace = lstm.run(
                network.layer("lstm2"),
                np.hstack([prev_outcomes, encoding]),
                *sequence_args,
            )
            outputs.append(readout(network, user_features, trace.outputs))
            final_states += [trace.outputs[last_indices], trace.cells[last_indices]]
        return np.hstack(outputs), np.hstack(final_states)

    recurrence = Recurrence(input_cols, OUTCOME_WIDTH + state_size(networks), forward)
    return scan(sessions, ordering, recurrence, keep, last_only)


def state_size(networks: Sequence[Network]) -> int:
    return sum(2 * network.hidden_size for network in networks)


def split_by_network(
    matrix: np.ndarray, networks: Sequence[Network], num_vectors: int
) -> list[np.ndarray]:
    """Split a matrix by column into one block of ``num_vectors`` hidden vectors per network."""
    offsets = np.cumsum([num_vectors * network.hidden_size for network in networks])
    return np.split(matrix, offsets[:-1], axis=1)
