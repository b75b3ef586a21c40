"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Both directions are vectorized along an array axis of length two. The activation is softsign, which
is much cheaper than tanh, and the gate biases are folded into the byte embeddings.
"""

from typing import NamedTuple

import numpy as np

# Right-pads a window. Its embedding stays zero, so a zero hidden state remains zero over padding.
PAD_TOKEN_ID = 256

_VOCAB_SIZE = PAD_TOKEN_ID + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights, or their gradients, which have the same shapes."""

    embedding: np.ndarray  # (gate, direction * token, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class,)

    @classmethod
    def initial(
        cls, units: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        embedding = rng.normal(0, 0.5, (3, 2 * _VOCAB_SIZE, units))
        embedding[
            _UPDATE
        ] -= 1.5  # Bias the update gate low to retain long-range context.
        embedding[:, PAD_TOKEN_ID::_VOCAB_SIZE] = 0
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        output = rng.normal(0, 1 / np.sqrt(units), (2, num_classes, units))
        weights = embedding, recurrent, output, np.zeros(num_classes)
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return (class, position, window) probabilities for rows of token ids; 0 on padding."""
        states = self._states(_build_bidirectional_indices(windows))
        return self._classify(states) * (windows.T != PAD_TOKEN_ID)

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the mean per-byte cross-entropy and backpropagate it through time."""
        indices = _build_bidirectional_indices(windows)
        cache = []
        states = self._states(indices, cache)
        error = self._classify(states)
        loss_weights = (windows.T != PAD_TOKEN_ID).astype(error.dtype)
        loss_weights /= loss_weights.sum()
        target_idx = labels, slice(None), np.arange(len(labels))
        loss = -float((np.log(error[target_idx] + 1e-30) * loss_weights.T).sum())
        error[target_idx] -= 1
        error *= loss_weights

        errors = np.stack((error, error[:, ::-1])).reshape(2, len(self.bias), -1)
        flat_states = states.reshape(2, -1, states.shape[-1])
        d_states = (errors.transpose(0, 2, 1) @ self.output).reshape(states.shape)
        d_inputs, d_recurrent = self._back_through_time(cache, d_states)
        d_embedding = _sum_by_symbol(d_inputs, indices)
        d_embedding[:, PAD_TOKEN_ID::_VOCAB_SIZE] = 0
        return loss, Network(
            d_embedding, d_recurrent, errors @ flat_states, error.sum(axis=(1, 2))
        )

    def _states(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states of shape (direction, step, window, unit).

        If ``cache`` is given, append each step's activations to it for the backward pass.
        """
        steps, _, batch_size = indices.shape
        states = np.empty(
            (2, steps, batch_size, self.recurrent.shape[-1]), self.recurrent.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(steps):
            gates = self.embedding.take(indices[step], axis=1)
            hidden_proj = state @ self.recurrent
            update_reset_gates = gates[:_CANDIDATE]
            update_reset_gates += hidden_proj[:_CANDIDATE]
            _softsign(update_reset_gates)
            update_reset_gates *= 0.5
            update_reset_gates += 0.5
            gates[_CANDIDATE] += gates[_RESET] * hidden_proj[_CANDIDATE]
            _softsign(gates[_CANDIDATE])
            if cache is not None:
                cache.append((state, gates, hidden_proj[_CANDIDATE]))
            delta = gates[_CANDIDATE] - state
            delta *= gates[_UPDATE]
            states[:, step] = state = state + delta
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, steps, batch_size, units = states.shape
        direction_logits = self.output @ states.reshape(2, -1, units).transpose(0, 2, 1)
        forward, backward = direction_logits.reshape(2, -1, steps, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def _back_through_time(
        self, cache: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of each step's gate inputs and of the recurrent weights."""
        d_inputs = np.empty((3, len(cache), *d_states[:, 0].shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        recurrent_transposed = self.recurrent.swapaxes(-1, -2)
        d_hidden = np.zeros_like(d_states[:, 0])
        for step in reversed(range(len(cache))):
            state, (update, reset, candidate), hidden_proj = cache[step]
            d_hidden = d_hidden + d_states[:, step]
            d_gates = d_inputs[:, step]
            d_gates[_CANDIDATE] = d_hidden * update * (1 - np.abs(candidate)) ** 2
            d_gates[_UPDATE] = d_hidden * (candidate - state) * _gate_derivative(update)
            d_gates[_RESET] = (
                d_gates[_CANDIDATE] * hidden_proj * _gate_derivative(reset)
            )
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += state.swapaxes(-1, -2) @ d_hidden_proj
            d_hidden = d_hidden * (1 - update) + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        return d_inputs, d_recurrent


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.05,
) -> Network:
    """Train deterministically with Adam to predict each window's label at every position."""
    rng = np.random.default_rng(0)
    network = Network.initial(units, labels.max() + 1, rng)
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=batch_size)
        _, grads = network.loss_and_gradient(windows[batch], labels[batch])
        norm = max(1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads))))
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _build_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return (step, direction, window) embedding indices, with the second direction reversed."""
    forward = windows.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack((forward, forward[::-1] + _VOCAB_SIZE), axis=1)
    )


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _sum_by_symbol(d_inputs: np.ndarray, indices: np.ndarray) -> np.ndarray:
    units = d_inputs.shape[-1]
    flat_idx = (indices[..., None] * units + np.arange(units)).ravel()
    sums = [
        np.bincount(flat_idx, d_gate.ravel(), 2 * _VOCAB_SIZE * units)
        for d_gate in d_inputs
    ]
    return np.array(sums, d_inputs.dtype).reshape(3, -1, units)
