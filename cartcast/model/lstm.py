"""Vectorised LSTM forward pass over the variable-length sequences in one Arrow batch.

Sequences are concatenated in a matrix without padding. Time step t advances all sequences longer
than t with one matrix multiplication. The sequences remain independent.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# These scales let a single exp, which is cheaper than tanh, compute all four gate activations.
GATE_EXPONENT_SCALES = (-1.0, -1.0, -2.0, -1.0)


class LstmLayer(NamedTuple):
    """Weights with four blocks of rows: input gate, forget gate, candidate and output gate."""

    weight_ih: np.ndarray
    weight_hh: np.ndarray
    bias_ih: np.ndarray
    bias_hh: np.ndarray


class ForwardTrace(NamedTuple):
    """The states computed by a layer's forward pass.

    Attributes:
        outputs, cells: the hidden and cell states after each input row.
        end_states: the final hidden and cell states of each sequence, concatenated.
    """

    outputs: np.ndarray
    cells: np.ndarray
    end_states: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def tanh(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute tanh using exp. The result is correct even if exp overflows."""
    out = np.multiply(values, -2.0, out=out)
    np.exp(out, out=out)
    out += 1.0
    np.divide(2.0, out, out=out)
    out -= 1.0
    return out


def schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the row indices in time-major order and the slice for each time step."""
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    # Sort longest first, so the active sequences are always a prefix of the previous step's.
    row_order = np.lexsort((-np.repeat(lengths, lengths), positions))
    end_offsets = np.cumsum(np.bincount(positions)).tolist()
    return row_order, [
        slice(start, stop) for start, stop in pairwise([0, *end_offsets])
    ]


def run(
    layer: LstmLayer,
    inputs: np.ndarray,
    lengths: np.ndarray,
    start: np.ndarray | None = None,
) -> ForwardTrace:
    """Run the forward pass. ``start`` holds the initial states, which default to zeros."""
    hidden_size = layer.weight_hh.shape[1]
    end_offsets = np.cumsum(lengths)
    row_order, steps = schedule(lengths)

    exponent_scales = np.repeat(GATE_EXPONENT_SCALES, hidden_size)
    numerators = -exponent_scales
    recurrent_weights = layer.weight_hh.T * exponent_scales
    gates = inputs[row_order] @ (layer.weight_ih.T * exponent_scales)
    gates += (layer.bias_ih + layer.bias_hh) * exponent_scales
    input_gate, forget_gate, candidate_plus_one, output_gate = np.split(
        gates, 4, axis=1
    )

    initial_states = (
        np.zeros((len(lengths), 2 * hidden_size)) if start is None else start
    )
    output, cell = np.split(
        initial_states[np.argsort(-lengths, kind="stable")], 2, axis=1
    )
    step_outputs, step_cells = [], []
    with np.errstate(over="ignore"):
        for step in steps:
            step_gates, num_active = gates[step], step.stop - step.start
            step_gates += output[:num_active] @ recurrent_weights
            np.exp(step_gates, out=step_gates)
            step_gates += 1.0
            np.divide(numerators, step_gates, out=step_gates)
            cell = forget_gate[step] * cell[:num_active] + input_gate[step] * (
                candidate_plus_one[step] - 1.0
            )
            output = output_gate[step] * tanh(cell)
            step_outputs.append(output)
            step_cells.append(cell)

    outputs, cells = np.empty((2, len(inputs), hidden_size))
    outputs[row_order], cells[row_order] = np.concatenate(step_outputs), np.concatenate(
        step_cells
    )
    return ForwardTrace(
        outputs, cells, np.hstack([outputs[end_offsets - 1], cells[end_offsets - 1]])
    )
