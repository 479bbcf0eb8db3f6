"""Hierarchical LSTM for stage prediction: weights and per-batch forward and backward passes.

``lstm1`` encodes a session's hits. ``lstm2`` runs over a client's sessions; each input is the
previous session's stage and features followed by the current session's encoding. Two dense layers
map the client's feature vector and the output of ``lstm2`` to six independent probabilities.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cartcast.functions.scaling import Bounds
from cartcast.model import lstm
from cartcast.model.lockstep import FusedLstmPass, sizes_to_slices
from cartcast.names import STAGES
from cartcast.operators.frames import literal_frame
from cartcast.operators.vectors import BOUNDS, HIT_DIM, SESSION_DIM, STAGE_DIM, USER_DIM
from cartcast.sources.catalog import MODEL_WEIGHTS

HIDDEN_SIZE = 30
# Width of the previous-session input: its stage vector followed by its features.
OUTCOME_WIDTH = STAGE_DIM + SESSION_DIM


def tensor_shapes(hidden_size: int = HIDDEN_SIZE) -> dict[str, tuple[int, ...]]:
    """Return each tensor's shape by name. Weight matrices have shape (outputs, inputs)."""
    gate_dim = 4 * hidden_size
    shapes = {}
    for name, input_dim in (("lstm1", HIT_DIM), ("lstm2", OUTCOME_WIDTH + hidden_size)):
        layer = lstm.LstmLayer(
            (gate_dim, input_dim), (gate_dim, hidden_size), (gate_dim,), (gate_dim,)
        )
        shapes |= {f"{name}.{param}": shape for param, shape in layer._asdict().items()}
    return shapes | {
        "fc1.weight": (hidden_size, USER_DIM + hidden_size),
        "fc1.bias": (hidden_size,),
        "fc2.weight": (len(STAGES), hidden_size),
        "fc2.bias": (len(STAGES),),
    }


@dataclass(frozen=True)
class Design:
    """Network hyperparameters.

    Attributes:
        use_previous_stage: whether the previous session's stage is an input.
        lookahead: prediction horizon in sessions; 0 predicts the current session's stage.
        history_length: reset the ``lstm2`` state after this many sessions; None means never.
    """

    hidden_size: int = HIDDEN_SIZE
    use_previous_stage: bool = True
    lookahead: int = 0
    history_length: int | None = None

    def remembered(
        self, lengths: np.ndarray, initial_states: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split session sequences at ``lstm2`` resets and return lengths and initial states."""
        if not self.history_length:
            return lengths, initial_states
        reset_mask = (positions - 1) % self.history_length == 0
        offsets = np.union1d(np.cumsum(lengths) - lengths, np.flatnonzero(reset_mask))
        seq_indices = np.repeat(np.arange(len(lengths)), lengths)[offsets]
        return (
            np.diff(offsets, append=len(positions)),
            initial_states[seq_indices] * ~reset_mask[offsets, None],
        )


# Optional config rows stored alongside the tensors in a weights table.
_DESIGN, _BOUNDS = "design.", "bounds."
_CONFIG_SHAPES = {_DESIGN + name: (1,) for name in asdict(Design())}
_CONFIG_SHAPES |= {_BOUNDS + name: (2,) for name in BOUNDS}


class SessionBatch(NamedTuple):
    """Network inputs for concatenated sequences of consecutive sessions.

    Attributes:
        hit_starts: the initial ``lstm1`` state for each session's ``hits``; None means zeros.
        history_starts: the initial ``lstm2`` state for each sequence; None means zeros.
    """

    history_lengths: np.ndarray
    hits: np.ndarray
    hit_counts: np.ndarray
    previous_outcomes: np.ndarray
    users: np.ndarray
    hit_starts: np.ndarray | None = None
    history_starts: np.ndarray | None = None


@dataclass(frozen=True)
class Network:
    """A network's weights, config and feature scaling bounds.

    Attributes:
        weights: a flat float64 vector, in the order of ``tensor_shapes``.
        refitted_bounds: scaling bounds used in training that override the default ``BOUNDS``.
    """

    weights: np.ndarray
    design: Design = Design()
    refitted_bounds: Bounds = field(default_factory=dict)

    @property
    def hidden_size(self) -> int:
        return self.design.hidden_size

    @property
    def bounds(self) -> Bounds:
        return {**BOUNDS, **self.refitted_bounds}

    @property
    def checksum(self) -> int:
        return zlib.crc32(self.weights.tobytes())

    @classmethod
    def load(cls, weights_df: DataFrame) -> Self:
        """Load a weights table; raises ``ValueError`` unless its tensors match its config."""
        rows = weights_df.take(len(tensor_shapes()) + len(_CONFIG_SHAPES) + 1)
        settings = {
            row.tensor_name: _validate_tensor_values(
                row, _CONFIG_SHAPES[row.tensor_name]
            ).tolist()
            for row in rows
            if row.tensor_name in _CONFIG_SHAPES
        }

        def get_settings(prefix: str) -> dict[str, list[float]]:
            return {
                n.removeprefix(prefix): v
                for n, v in settings.items()
                if n.startswith(prefix)
            }

        config = Design(
            **{name: int(value) for name, [value] in get_settings(_DESIGN).items()}
        )
        shapes = tensor_shapes(config.hidden_size)
        names = sorted(str(row.tensor_name) for row in rows)
        if names != sorted([*shapes, *settings]):
            raise ValueError(
                f"Expected the tensors {sorted(shapes)}, but found {names}"
            )
        rows_by_name = {row.tensor_name: row for row in rows}
        weights = np.concatenate(
            [
                _validate_tensor_values(rows_by_name[name], shapes[name])
                for name in shapes
            ]
        )
        return cls(
            weights,
            config,
            {name: tuple(pair) for name, pair in get_settings(_BOUNDS).items()},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to the table format that ``load`` reads, with a row per non-default setting."""
        overrides = asdict(self.design).items() - asdict(Design()).items()
        settings = {_DESIGN + name: np.array([value]) for name, value in overrides}
        settings |= {
            _BOUNDS + name: np.array(pair)
            for name, pair in self.refitted_bounds.items()
        }
        rows = (
            (name, list(tensor.shape), tensor.ravel().astype(np.float32))
            for name, tensor in (self.tensors() | settings).items()
        )
        return literal_frame(spark, rows, MODEL_WEIGHTS.columns).coalesce(1)

    def tensors(self) -> dict[str, np.ndarray]:
        """Return each tensor by name, as a view of the flat weights."""
        tensors, offset = {}, 0
        for name, shape in tensor_shapes(self.hidden_size).items():
            tensors[name] = self.weights[offset : offset + math.prod(shape)].reshape(
                shape
            )
            offset += math.prod(shape)
        return tensors

    def changed(self, tensors: dict[str, np.ndarray]) -> Self:
        """Return a copy with the given tensors replaced."""
        flat_tensors = [
            tensor.ravel() for tensor in (self.tensors() | tensors).values()
        ]
        return replace(self, weights=np.concatenate(flat_tensors))

    def layer(self, name: str) -> lstm.LstmLayer:
        return _get_lstm_layer(self.tensors(), name)

    def hidden_values(
        self, user_features: np.ndarray, history_outputs: np.ndarray
    ) -> np.ndarray:
        """Apply the first dense layer to the user features and ``lstm2`` outputs."""
        return _hidden_activations(
            self.tensors(), np.hstack([user_features, history_outputs])
        )

    def probabilities(
        self, user_features: np.ndarray, history_outputs: np.ndarray
    ) -> np.ndarray:
        """Apply both dense layers and return the stage probabilities."""
        return _output_probabilities(
            self.tensors(), self.hidden_values(user_features, history_outputs)
        )

    def walk(
        self, batch: SessionBatch
    ) -> tuple[lstm.ForwardTrace, np.ndarray, lstm.ForwardTrace]:
        """Run both LSTMs and return the ``lstm1`` trace, ``lstm2`` inputs and ``lstm2`` trace."""
        hit_trace = lstm.run(
            self.layer("lstm1"), batch.hits, batch.hit_counts, batch.hit_starts
        )
        inputs = np.hstack(
            [batch.previous_outcomes, hit_trace.end_states[:, : self.hidden_size]]
        )
        history_args = batch.history_lengths, batch.history_starts
        return hit_trace, inputs, lstm.run(self.layer("lstm2"), inputs, *history_args)

    def gradient(self, batch: SessionBatch, targets: np.ndarray) -> np.ndarray:
        """Return the flat gradient of the summed binary log loss, ignoring NaN targets."""
        return compute_gradients([self], [batch], [targets])[0]


def compute_gradients(
    networks: Sequence[Network],
    batches: Sequence[SessionBatch],
    targets: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Compute each network's ``gradient`` in one fused pass over the same sessions.

    The networks' ``batches`` may differ only in their initial states and ``history_lengths``.
    """
    tensors = [network.tensors() for network in networks]
    batch = batches[0]
    column_slices = sizes_to_slices([network.hidden_size for network in networks])
    num_sessions = len(batch.hit_counts)
    fused_dim = column_slices[-1].stop
    hit_states, history_states = np.zeros((2, 2, num_sessions, fused_dim))
    carry_mask = np.ones((num_sessions, fused_dim))
    for cols, network_batch in zip(column_slices, batches, strict=True):
        start_offsets = (
            np.cumsum(network_batch.history_lengths) - network_batch.history_lengths
        )
        carry_mask[start_offsets, cols] = 0.0
        hit_states[:, :, cols] = _stack_hidden_and_cell(network_batch.hit_starts)
        history_states[:, start_offsets, cols] = _stack_hidden_and_cell(
            network_batch.history_starts
        )

    lstm1, lstm2 = (
        [_get_lstm_layer(params, name) for params in tensors]
        for name in ("lstm1", "lstm2")
    )
    end_offsets = np.cumsum(batch.hit_counts)
    hit_pass = FusedLstmPass(
        lstm1, batch.hits, batch.hit_counts, end_offsets - batch.hit_counts, hit_states
    )
    lengths = np.diff(np.flatnonzero(~carry_mask.any(axis=1)), append=num_sessions)
    history_args = (
        lengths,
        np.arange(num_sessions),
        history_states,
        hit_pass.outputs[end_offsets - 1],
        carry_mask,
    )
    session_pass = FusedLstmPass(lstm2, batch.previous_outcomes, *history_args)

    grad_sessions = np.empty((num_sessions, fused_dim))
    grad_dense = []
    for cols, weights, network_targets in zip(
        column_slices, tensors, targets, strict=True
    ):
        inputs = np.hstack([batch.users, session_pass.outputs[:, cols]])
        hidden = _hidden_activations(weights, inputs)
        grad_logits = _output_probabilities(weights, hidden) - network_targets
        grad_logits[np.isnan(grad_logits)] = 0.0
        grad_hidden = (grad_logits @ weights["fc2.weight"]) * (hidden > 0)
        grad_sessions[:, cols] = grad_hidden @ weights["fc1.weight"][:, USER_DIM:]
        grad_fc1 = (grad_hidden.T @ inputs, grad_hidden.sum(axis=0))
        grad_dense.append((*grad_fc1, grad_logits.T @ hidden, grad_logits.sum(axis=0)))

    grad_hits = np.zeros_like(hit_pass.outputs)
    grad_hits[end_offsets - 1], grad_lstm2 = session_pass.backpropagate(grad_sessions)
    _, grad_lstm1 = hit_pass.backpropagate(grad_hits)
    return [
        np.concatenate(
            [grad.ravel() for layer_grads in network_grads for grad in layer_grads]
        )
        for network_grads in zip(grad_lstm1, grad_lstm2, grad_dense, strict=True)
    ]


def _get_lstm_layer(tensors: dict[str, np.ndarray], name: str) -> lstm.LstmLayer:
    return lstm.LstmLayer(
        *(tensors[f"{name}.{param}"] for param in lstm.LstmLayer._fields)
    )


def _hidden_activations(
    tensors: dict[str, np.ndarray], inputs: np.ndarray
) -> np.ndarray:
    return np.maximum(inputs @ tensors["fc1.weight"].T + tensors["fc1.bias"], 0.0)


def _output_probabilities(
    tensors: dict[str, np.ndarray], hidden: np.ndarray
) -> np.ndarray:
    return lstm.sigmoid(hidden @ tensors["fc2.weight"].T + tensors["fc2.bias"])


def _stack_hidden_and_cell(states: np.ndarray | None) -> np.ndarray | float:
    """Stack the hidden and cell states along a new first axis, or return 0.0 for None."""
    return 0.0 if states is None else states.reshape(len(states), 2, -1).swapaxes(0, 1)


def _validate_tensor_values(row: Row, shape: tuple[int, ...]) -> np.ndarray:
    values = np.array(row.weights or [], dtype=np.float64)
    if tuple(row.shape or ()) != shape or values.size != math.prod(shape):
        raise ValueError(
            f"{row.tensor_name} must have shape {shape},"
            f" but has shape {row.shape} and {values.size} numbers"
        )
    if not np.isfinite(values).all():
        raise ValueError(
            f"{row.tensor_name} holds numbers that are missing or not finite"
        )
    return values
