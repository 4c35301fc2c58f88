"""A small bidirectional LSTM in NumPy for batched sequence labeling.

Sequences are concatenated row-wise in one matrix. They are packed by time step, longest first, so
there is no padding or truncation and one very long sequence adds only the cost of its own steps.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from topicsieve.llm.supervision import sigmoid
from topicsieve.llm.words import counts_to_offsets, positions_in_segments


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed row indices for each direction, and a slice into them per time step."""
    steps = positions_in_segments(lengths)
    seq_lengths = np.repeat(lengths, lengths)
    forward = np.lexsort((-seq_lengths, steps))
    backward = forward + (seq_lengths - 1 - 2 * steps)[forward]
    bounds = counts_to_offsets(np.bincount(steps)).tolist()
    return np.stack((forward, backward)), list(map(slice, bounds, bounds[1:]))


class BiLstm(NamedTuple):
    """BiLSTM weights. Axis 0 is the direction; gate order is input, forget, output, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_units: int, rng: np.random.Generator) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal((2, *shape), np.float32) * 0.5 / shape[0] ** 0.5

        gate_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), n_units), (2, 1, 1))
        gate_params = (
            init_weights(n_inputs, 4 * n_units),
            init_weights(n_units, 4 * n_units),
            gate_bias,
        )
        return cls(*gate_params, init_weights(n_units, 1), np.zeros(1, np.float32))

    def logits(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the logit of label 1 for each row. ``tape`` records activations for backprop."""
        rows, step_slices = _pack_sequences(lengths)
        n_units = self.readout.shape[1]
        hidden = cell = np.zeros((2, len(lengths), n_units), inputs.dtype)
        direction_logits = np.zeros(rows.shape, inputs.dtype)
        for step_slice in step_slices:
            n_active = step_slice.stop - step_slice.start
            step_inputs = inputs[rows[:, step_slice]]
            hidden = hidden[:, :n_active]
            cell = cell[:, :n_active]
            preact = (
                step_inputs @ self.from_input
                + hidden @ self.from_state
                + self.gate_bias
            )
            preact = np.moveaxis(preact.reshape(2, n_active, 4, n_units), 2, 0)
            gates = sigmoid(preact[:3])
            candidate = np.tanh(preact[3])
            prev_state = (hidden, cell)
            cell = gates[0] * candidate + gates[1] * cell
            tanh_cell = np.tanh(cell)
            hidden = gates[2] * tanh_cell
            direction_logits[:, step_slice] = (hidden @ self.readout)[..., 0]
            if tape is not None:
                tape.append(
                    (rows[:, step_slice], *prev_state, gates, candidate, tanh_cell)
                )
        return (
            np.bincount(rows.ravel(), direction_logits.ravel(), len(inputs))
            + self.readout_bias
        )

    def gradient(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean cross-entropy by backpropagation through time."""
        tape: list[tuple] = []
        d_logits = (sigmoid(self.logits(inputs, lengths, tape)) - labels) / len(labels)
        d_logits = d_logits.astype(inputs.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.readout.shape[1]), inputs.dtype
        )
        d_preact_steps = []
        d_readout = np.zeros_like(self.readout)
        for rows, _, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            n_active = rows.shape[1]
            d_step_logits = d_logits[rows][..., None]
            d_readout += (gates[2] * tanh_cell).mT @ d_step_logits
            d_hidden = d_hidden_next[:, :n_active] + d_step_logits * self.readout.mT
            d_cell = d_cell_next[:, :n_active] + d_hidden * gates[2] * (
                1 - tanh_cell * tanh_cell
            )
            d_gates = np.stack(
                (d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell)
            )
            d_preact_parts = (
                *(d_gates * gates * (1 - gates)),
                d_cell * gates[0] * (1 - candidate * candidate),
            )
            d_preact_steps.append(np.concatenate(d_preact_parts, axis=2))
            d_hidden_next[:, :n_active] = d_preact_steps[-1] @ self.from_state.mT
            d_cell_next[:, :n_active] = d_cell * gates[1]
        d_preact = np.concatenate(d_preact_steps[::-1], axis=1)
        rows, prev_hidden = (
            np.concatenate([step[n] for step in tape], axis=1) for n in (0, 1)
        )
        d_gate_params = (
            inputs[rows].mT @ d_preact,
            prev_hidden.mT @ d_preact,
            d_preact.sum(1, keepdims=True),
        )
        return BiLstm(*d_gate_params, d_readout, d_logits.sum(keepdims=True))

    def trained(
        self, batches: Iterable[tuple], learning_rates: Iterable[float]
    ) -> "BiLstm":
        """Return a copy trained with one Adam step per (inputs, lengths, labels) batch and rate."""
        network = BiLstm(*(weights.copy() for weights in self))
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            grads = network.gradient(*batch)
            for weights, grad, m, v in zip(
                network, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-7)
        return network
