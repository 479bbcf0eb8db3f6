"""Fused forward and backward passes for the same LSTM layer of several networks on one batch.

Training batches are small, so a single network's runtime is dominated by NumPy call overhead.
Concatenating the states of all networks column-wise lets each call process them together. The
networks remain independent.
"""

from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np

from cartcast.model import lstm
from cartcast.model.lstm import LstmLayer

_EXPONENTS = np.reshape(lstm.GATE_EXPONENT_SCALES, (4, 1, 1))


class FusedLstmPass:
    """A fused pass over several LSTM layers. Fastest when layers of equal size are adjacent.

    Args:
        shared_inputs: leading inputs of every layer, as concatenated sequences of ``lengths``.
        initial_states: hidden and cell states before ``start_rows``, where none are carried over.
        layer_inputs: additional per-layer inputs, as wide as each layer's hidden size.
        carry_mask: per row and hidden unit, whether to keep the previous state; None means always.

    Attributes:
        columns: each layer's column slice in the fused matrices.
        outputs: the hidden states of all layers after each input row.
    """

    def __init__(
        self,
        layers: Sequence[LstmLayer],
        shared_inputs: np.ndarray,
        lengths: np.ndarray,
        start_rows: np.ndarray,
        initial_states: np.ndarray,
        layer_inputs: np.ndarray | None = None,
        carry_mask: np.ndarray | None = None,
    ) -> None:
        sizes = [layer.weight_hh.shape[1] for layer in layers]
        self.columns = sizes_to_slices(sizes)
        self._groups = [(len(list(group)), size) for size, group in groupby(sizes)]
        self._rows, self._steps = lstm.schedule(lengths)
        self._places = np.argsort(self._rows)

        shared_dim = shared_inputs.shape[1]
        self._shared = np.column_stack(
            [shared_inputs[self._rows], np.ones(len(shared_inputs))]
        )
        self._own = None if layer_inputs is None else layer_inputs[self._rows]
        self._carried = None if carry_mask is None else carry_mask[self._rows]
        shared_input_weights = np.empty((4, sum(sizes), shared_dim + 1))
        for layer, cols in zip(layers, self.columns, strict=True):
            shared_input_weights[:, cols, :shared_dim] = layer.weight_ih[
                :, :shared_dim
            ].reshape(4, -1, shared_dim)
            shared_input_weights[:, cols, shared_dim] = (
                layer.bias_ih + layer.bias_hh
            ).reshape(4, -1)
        self._gates = self._shared @ (shared_input_weights * _EXPONENTS).mT
        self._from_output = self._stacked([layer.weight_hh for layer in layers])
        if layer_inputs is not None:
            self._from_own = self._stacked(
                [layer.weight_ih[:, shared_dim:] for layer in layers]
            )
            self._gates += self._product(self._own, _scale_gate_weights(self._from_own))

        self._before = np.zeros((2, len(shared_inputs), sum(sizes)))
        self._before[:, self._places[start_rows]] = initial_states
        self._squashed = np.empty_like(self._before[0])
        with np.errstate(over="ignore"):
            self.outputs = self._forwards()[self._places]

    def backpropagate(
        self, grad_outputs: np.ndarray
    ) -> tuple[np.ndarray | None, list[LstmLayer]]:
        """Return gradients for ``layer_inputs`` and layer weights, holding initial states fixed."""
        grad_gates = self._backwards(grad_outputs[self._rows])
        grad_shared = (self._shared.T @ grad_gates).mT
        grad_shared = [
            grad_shared[:, cols].reshape(-1, grad_shared.shape[2])
            for cols in self.columns
        ]
        grad_weight_ih = [m[:, :-1] for m in grad_shared]
        grad_bias = [m[:, -1] for m in grad_shared]
        grad_layer_inputs = None
        if self._own is not None:
            grad_layer_inputs = self._product(grad_gates, self._from_own).sum(axis=0)[
                self._places
            ]
            pairs = zip(
                grad_weight_ih,
                self._weight_gradients(grad_gates, self._own),
                strict=True,
            )
            grad_weight_ih = [np.concatenate(pair, axis=1) for pair in pairs]
        grad_weight_hh = self._weight_gradients(grad_gates, self._before[0])
        return grad_layer_inputs, list(
            map(LstmLayer, grad_weight_ih, grad_weight_hh, grad_bias, grad_bias)
        )

    def _forwards(self) -> np.ndarray:
        prev_outputs, prev_cells = self._before
        outputs = np.empty_like(prev_cells)
        recurrent = self._gates[:, self._steps[0]].copy()
        weights = _scale_gate_weights(self._from_output)
        matmul_args = list(
            zip(self._split(prev_outputs), weights, self._split(recurrent))
        )
        for step, next_step in pairwise([*self._steps, slice(0, 0)]):
            gates = self._gates[:, step]
            num_active = step.stop - step.start
            for states, matrices, out in matmul_args:
                np.matmul(states[:, step], matrices, out=out[:, :, :num_active])
            gates += recurrent[:, :num_active]
            np.exp(gates, out=gates)
            gates += 1.0
            input_gate, forget_gate, candidate, output_gate = np.divide(
                1.0, gates, out=gates
            )
            candidate += candidate
            candidate -= 1.0
            cell = forget_gate * prev_cells[step]
            cell += input_gate * candidate
            output = np.multiply(
                output_gate, lstm.tanh(cell, self._squashed[step]), out=outputs[step]
            )

            num_continuing = next_step.stop - next_step.start
            if self._carried is None:
                prev_outputs[next_step], prev_cells[next_step] = (
                    output[:num_continuing],
                    cell[:num_continuing],
                )
            else:
                prev_outputs[next_step] += (
                    output[:num_continuing] * self._carried[next_step]
                )
                prev_cells[next_step] += (
                    cell[:num_continuing] * self._carried[next_step]
                )
        return outputs

    def _backwards(self, grad_outputs: np.ndarray) -> np.ndarray:
        input_gate, forget_gate, candidate, output_gate = self._gates
        # Start with local derivatives: cell w.r.t. the first three gates, output w.r.t. the fourth.
        grad_gates = 1.0 - self._gates
        grad_gates[:2] *= self._gates[:2]
        grad_gates[2] *= 1.0 + candidate
        grad_gates[3] *= output_gate
        for derivative, factor in zip(
            grad_gates, (candidate, self._before[1], input_gate, self._squashed)
        ):
            derivative *= factor
        grad_cells = np.square(self._squashed)
        np.subtract(1.0, grad_cells, out=grad_cells)
        grad_cells *= output_gate

        grad_recurrent = np.empty_like(grad_gates[:, self._steps[0]])
        matmul_args = list(
            zip(self._split(grad_gates), self._from_output, self._split(grad_recurrent))
        )
        grad_output_next = grad_cell_next = grad_outputs[:0]
        for step in reversed(self._steps):
            grad_output = grad_outputs[step]
            grad_cell = grad_cells[step]
            num_continuing = len(grad_cell_next)
            grad_output[:num_continuing] += grad_output_next
            grad_cell *= grad_output
            grad_cell[:num_continuing] += grad_cell_next
            grad_gates[:3, step] *= grad_cell
            grad_gates[3, step] *= grad_output
            if not step.start:
                break
            for group_grads, matrices, out in matmul_args:
                np.matmul(
                    group_grads[:, :, step], matrices, out=out[:, :, : len(grad_cell)]
                )
            grad_output_next = grad_recurrent[:, : len(grad_cell)].sum(axis=0)
            grad_cell_next = grad_cell * forget_gate[step]
            if self._carried is not None:
                grad_output_next *= self._carried[step]
                grad_cell_next *= self._carried[step]
        return grad_gates

    def _stacked(self, matrices: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Stack the matrices of each group of equal-sized layers as (gate, layer, output, input)."""
        group_slices = sizes_to_slices([count for count, _ in self._groups])
        return [
            np.array(matrices[group_slice]).reshape(count, 4, size, size).swapaxes(0, 1)
            for group_slice, (count, size) in zip(
                group_slices, self._groups, strict=True
            )
        ]

    def _split(self, values: np.ndarray) -> list[np.ndarray]:
        """Return a view of each group's columns with shape (..., layer, row, output)."""
        column_slices = sizes_to_slices([count * size for count, size in self._groups])
        return [
            values[..., cols].reshape(*values.shape[:-1], *shape).swapaxes(-2, -3)
            for cols, shape in zip(column_slices, self._groups, strict=True)
        ]

    def _product(self, values: np.ndarray, weights: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply each layer's columns of ``values`` by its weight matrix for each gate."""
        product = np.empty_like(self._gates)
        for group_values, matrices, out in zip(
            self._split(values), weights, self._split(product)
        ):
            np.matmul(group_values, matrices, out=out)
        return product

    def _weight_gradients(
        self, grad_gates: np.ndarray, inputs: np.ndarray
    ) -> list[np.ndarray]:
        return [
            matrix.reshape(-1, matrix.shape[-1])
            for group_grads, group_inputs in zip(
                self._split(grad_gates), self._split(inputs), strict=True
            )
            for matrix in (group_grads.mT @ group_inputs).swapaxes(0, 1)
        ]


def sizes_to_slices(sizes: Sequence[int]) -> list[slice]:
    """Return contiguous slices of the given sizes, starting at zero."""
    return [slice(*offsets) for offsets in pairwise(accumulate(sizes, initial=0))]


def _scale_gate_weights(stacked_weights: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [
        np.multiply(weights.mT, _EXPONENTS[:, None], order="C")
        for weights in stacked_weights
    ]
