"""Training and inference for a bidirectional GRU that classifies every byte.

Inputs are arrays of byte values with shape (time, window). Short windows end in `PADDING`.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
UPDATE, RESET, CANDIDATE = range(3)
# Time-axis slices for the forward and backward directions.
DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    embedding: np.ndarray  # direction, gate, byte, unit
    recurrence: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def random(cls, units: int, labels: int, rng: np.random.Generator) -> "Weights":
        shapes = (
            (2, 3, PADDING + 1, units),
            (2, 3, units, units),
            (2, labels, units),
            (labels, 1),
        )
        stddevs = 0.1, units**-0.5, units**-0.5, 0
        return cls(
            *(rng.normal(0, *args).astype(np.float32) for args in zip(stddevs, shapes))
        )


def predict_probabilities(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the label probabilities at each position, with shape (label, time, window)."""
    states = [
        _read(weights, direction, inputs[order])[order]
        for direction, order in enumerate(DIRECTIONS)
    ]
    return _classify(weights, states)


def loss_and_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean per-byte cross-entropy against each window's label, and its gradients."""
    tapes = [], []
    states = [
        _read(weights, direction, inputs[order], tapes[direction])[order]
        for direction, order in enumerate(DIRECTIONS)
    ]
    probabilities = _classify(weights, states)
    is_byte = inputs != PADDING
    loss_weights = (is_byte / is_byte.sum()).astype(probabilities.dtype)
    one_hot = (np.arange(len(probabilities))[:, None] == labels)[:, None, :]
    loss = -(loss_weights * np.log((probabilities * one_hot).sum(axis=0) + 1e-30)).sum()

    d_logits = (probabilities - one_hot) * loss_weights
    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = d_logits.sum(axis=(1, 2))
    for direction, order in enumerate(DIRECTIONS):
        grads.output[direction] = np.tensordot(d_logits, states[direction], axes=2)
        d_states = np.tensordot(d_logits, weights.output[direction], axes=(0, 0))[order]
        d_embedded, grads.recurrence[direction] = _backprop_through_time(
            weights.recurrence[direction], tapes[direction], d_states
        )
        tokens = inputs[order].reshape(-1)
        for gate, unit in np.ndindex(3, d_embedded.shape[-1]):
            d_unit = d_embedded[:, gate, :, unit].reshape(-1)
            grads.embedding[direction, gate, :, unit] = np.bincount(
                tokens, d_unit, PADDING + 1
            )
    return float(loss), grads


def train(
    inputs: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    peak_lr: float = 0.05,
) -> Weights:
    """Train a network using Adam with linear learning rate decay and gradient clipping.

    Sampling is class-balanced: each label is equally likely regardless of its number of windows.
    """
    rng = np.random.default_rng(seed)
    weights = Weights.random(units, labels.max() + 1, rng)
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        _, grads = loss_and_gradients(weights, inputs[:, batch], labels[batch])
        grad_norm = float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        lr = (
            peak_lr
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad /= max(grad_norm, 1.0)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-7)
    return weights


def _read(
    weights: Weights, direction: int, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return one direction's hidden states, recording activations in `tape` for backpropagation."""
    embedding = weights.embedding[direction]
    recurrence = weights.recurrence[direction]
    states = np.empty((*inputs.shape, recurrence.shape[-1]), recurrence.dtype)
    state = np.zeros_like(states[0])
    for t, tokens in enumerate(inputs):
        embedded = embedding.take(tokens, axis=1)
        hidden_proj = state @ recurrence
        gates = _sigmoid(embedded[:CANDIDATE] + hidden_proj[:CANDIDATE])
        candidate = np.tanh(embedded[CANDIDATE] + gates[RESET] * hidden_proj[CANDIDATE])
        if tape is not None:
            tape.append((state, gates, hidden_proj[CANDIDATE], candidate))
        state = np.add(candidate, gates[UPDATE] * (state - candidate), out=states[t])
    return states


def _backprop_through_time(
    recurrence: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for each time step's embedded input and for the recurrent weights."""
    d_embedded = np.empty((len(tape), 3, *d_states.shape[1:]), d_states.dtype)
    d_recurrence = np.zeros_like(recurrence)
    recurrence_transposed = np.ascontiguousarray(recurrence.transpose(0, 2, 1))
    d_state = np.zeros_like(d_states[0])
    for t in reversed(range(len(tape))):
        prev_state, gates, hidden_proj, candidate = tape[t]
        d_state = d_state + d_states[t]
        d_step = d_embedded[t]
        d_step[CANDIDATE] = d_state * (1 - gates[UPDATE]) * (1 - candidate**2)
        d_step[UPDATE] = d_state * (prev_state - candidate)
        d_step[RESET] = d_step[CANDIDATE] * hidden_proj
        d_step[:CANDIDATE] *= gates * (1 - gates)
        d_hidden_proj = d_step.copy()
        d_hidden_proj[CANDIDATE] *= gates[RESET]
        d_recurrence += prev_state.T @ d_hidden_proj
        d_state = d_state * gates[UPDATE] + (d_hidden_proj @ recurrence_transposed).sum(
            axis=0
        )
    return d_embedded, d_recurrence


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _classify(weights: Weights, states: list[np.ndarray]) -> np.ndarray:
    forward, backward = (
        w @ hidden.transpose(0, 2, 1) for w, hidden in zip(weights.output, states)
    )
    logits = forward + backward + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).transpose(1, 0, 2)
