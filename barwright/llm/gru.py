"""A small bidirectional gated recurrent unit (GRU) network that labels each byte of a text window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Arrays use the axis order (step, gate, direction, window, unit), omitting axes that do not apply, so
that each operation is vectorized over both directions and a batch of windows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It pads windows, leaves the state unchanged and gets no label.
PADDING = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """Weights of the byte-level GRU.

    `inputs` has one row per gate and byte: 256 for the forward direction, then 256 for backward.
    `recurrent` has one matrix per gate and direction, and `outputs` has one per direction.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(cls, units: int, n_labels: int, rng: np.random.Generator) -> ByteGru:
        """Initialize small random weights, biasing update gates to retain state for a few bytes."""
        inputs = rng.normal(0, 0.3, (3, 512, units))
        inputs[_UPDATE] -= 0.5
        inputs[_UPDATE, PADDING::256] = -1000
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        outputs = rng.normal(0, 0.1, (2, n_labels, units))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes (step, window) to label probabilities (step, label, window), 0 at padding."""
        state = self._blank_state(windows)
        shape = (len(windows), 2, self.outputs.shape[1], windows.shape[1])
        logits = np.empty(shape, state.dtype)
        for step, rows in enumerate(_input_row_indexes(windows)):
            state = self._advance(state, rows)[0]
            np.matmul(self.outputs, state.swapaxes(1, 2), out=logits[step])
        return _label_probabilities(logits, windows)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Return mean per-byte cross-entropy and its gradients by backpropagation through time."""
        rows = _input_row_indexes(windows)
        states = [self._blank_state(windows)]
        activations = []
        for step_rows in rows:
            state, gates, hidden_proj = self._advance(states[-1], step_rows)
            states.append(state)
            activations.append((gates, hidden_proj))
        states = np.stack(states)

        mask = windows != PADDING
        window_indexes = np.arange(len(labels))
        errors = _label_probabilities(self.outputs @ states[1:].swapaxes(2, 3), windows)
        loss = -np.log(errors[:, labels, window_indexes][mask] + 1e-30).mean()
        errors[:, labels, window_indexes] -= mask
        errors = np.stack([errors, errors[::-1]], axis=1) / float(mask.sum())
        grad_from_outputs = errors.swapaxes(2, 3) @ self.outputs

        grad_input_proj = np.empty((len(rows), 3, *states.shape[1:]), states.dtype)
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_from_next = np.zeros_like(states[0])
        for step in reversed(range(len(rows))):
            (update, reset, candidate), hidden_proj = activations[step]
            grad_state = grad_from_next + grad_from_outputs[step]
            grad_gates = grad_input_proj[step]
            grad_gates[_CANDIDATE] = grad_state * update * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_hidden_proj[step] = grad_gates
            grad_hidden_proj[step, _CANDIDATE] *= reset
            grad_from_gates = grad_hidden_proj[step] @ self.recurrent.swapaxes(2, 3)
            grad_from_next = grad_state * (1 - update) + grad_from_gates.sum(axis=0)

        return float(loss), ByteGru(
            _sum_gradients_by_row(grad_input_proj, rows, self.inputs.shape),
            (states[:-1, None].swapaxes(3, 4) @ grad_hidden_proj).sum(axis=0),
            (errors @ states[1:]).sum(axis=0),
        )

    def _blank_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)

    def _advance(self, state: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next state, the three gates, and the candidate's hidden-state projection."""
        gates = self.inputs.take(rows, axis=1)
        hidden_proj = state @ self.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, because tanh is faster than exp.
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[_UPDATE]
        next_state += state
        return next_state, gates, hidden_proj[_CANDIDATE]


def train(
    network: ByteGru,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.04,
) -> ByteGru:
    """Train a copy of the network using Adam, gradient clipping and linear learning rate decay."""
    network = ByteGru(*(weights.copy() for weights in network))
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1):
        gradients = network.gradients(*next_batch())[1]
        norm = max(1.0, np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _input_row_indexes(windows: np.ndarray) -> np.ndarray:
    """Return the row index into `inputs` for each (step, direction, window)."""
    byte_values = windows.astype(np.intp)
    return np.stack([byte_values, byte_values[::-1] + 256], axis=1)


def _label_probabilities(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the softmax of the summed forward and backward logits at each byte."""
    probs = logits[:, 0] + logits[::-1, 1]
    probs -= probs.max(axis=1, keepdims=True)
    np.exp(probs, out=probs)
    probs *= (windows != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def _sum_gradients_by_row(
    gradients: np.ndarray, rows: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Scatter-add each step's gradients into the rows of `inputs` that the step read."""
    flat_indexes = np.arange(np.prod(shape)).reshape(shape).take(rows, axis=1)
    sums = np.bincount(
        flat_indexes.ravel(), gradients.swapaxes(0, 1).ravel(), np.prod(shape)
    )
    return sums.reshape(shape)
