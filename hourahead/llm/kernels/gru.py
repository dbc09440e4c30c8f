"""A bidirectional GRU that classifies each byte of a text.

Texts are split into consecutive windows, as in training, so that thousands of windows can be
vectorized and a very long text needs no more memory than a short one. Both directions are computed
together: arrays are indexed by (time,) (gate,) direction, window and unit.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hourahead.llm.kernels.arrays import lengths_to_offsets, positions_within_runs

WINDOW = 128
# Pads a window past the end of its text. It saturates the update gate, leaving the state unchanged.
PAD = 256

_VOCAB_SIZE = PAD + 1
_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_SATURATION = 1e4
_WINDOWS_PER_BATCH = 384


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray  # gate, direction and symbol, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Return a randomly initialized network."""
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, n_units))
        inputs[_UPDATE, PAD::_VOCAB_SIZE] = _GATE_SATURATION
        recurrent = rng.normal(0, 0.5 / n_units**0.5, (3, 2, n_units, n_units))
        outputs = rng.normal(0, 0.5 / n_units**0.5, (2, n_classes, n_units))
        weights = (inputs, recurrent, outputs, np.zeros(n_classes))
        return cls(*(array.astype(np.float32) for array in weights))


def pooled_probabilities(
    net: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's class probabilities, mean-pooled over its bytes (zero if it is empty)."""
    totals = np.zeros((len(offsets) - 1, len(net.bias)))
    for text_indices, symbols, probabilities in _read(net, data, offsets):
        np.add.at(
            totals, text_indices, (probabilities * (symbols != PAD)).sum(axis=1).T
        )
    return totals / np.maximum(np.diff(offsets), 1)[:, None]


def predict_byte_classes(
    net: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the most likely class for each byte."""
    predictions = [
        p.argmax(axis=0).T[symbols.T != PAD]
        for _, symbols, p in _read(net, data, offsets)
    ]
    return np.concatenate([np.empty(0, np.intp), *predictions])


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    n_units: int,
    steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Network:
    """Train a network with Adam on random windows of the texts, which must not be empty.

    Sampling is class-balanced. A quarter of the windows are truncated to simulate short texts.
    """
    rng = np.random.default_rng(seed)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths)
    class_bytes = np.bincount(labels, lengths)
    sampling_probs = lengths / class_bytes[labels] / len(class_bytes)

    net = Network.random(n_units, len(class_bytes), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in net] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled = rng.choice(len(texts), batch_size, p=sampling_probs)
        sizes = np.minimum(
            rng.integers(1, 4 * WINDOW, batch_size).clip(max=WINDOW), lengths[sampled]
        )
        starts = offsets[sampled] + rng.integers(0, lengths[sampled] - sizes + 1)
        _, grads = loss_and_gradients(
            net, _build_windows(data, starts, starts + sizes), labels[sampled]
        )

        lr = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        clip_scale = 1 / max(
            1, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        for weights, grad, m, v in zip(net, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def loss_and_gradients(
    net: Network, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean per-byte cross-entropy and its gradients by backpropagation through time."""
    tape = []
    rows = _input_rows(symbols)
    states = _forward_pass(net, rows, tape)
    probabilities = _classify(net, states)
    n_classes, n_units = net.outputs.shape[1:]

    loss_weights = ((symbols != PAD) / (symbols != PAD).sum()).astype(states.dtype)
    targets = np.arange(n_classes)[:, None, None] == labels
    loss = -(loss_weights * np.log((probabilities * targets).sum(axis=0) + 1e-30)).sum()
    d_logits = (probabilities - targets) * loss_weights
    d_direction_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(2, 0, 3, 1)
    d_outputs = (d_direction_logits.swapaxes(2, 3) @ states[1:]).sum(axis=0)
    d_states = d_direction_logits @ net.outputs

    d_input_proj = np.empty((3, *d_states.shape), states.dtype)
    d_recurrent = np.zeros_like(net.recurrent)
    d_state = 0
    recurrent_transposed = net.recurrent.swapaxes(2, 3).copy()
    for t in reversed(range(len(tape))):
        (update, reset, candidate), gated_hidden = tape[t]
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update)
        d_input_proj[_CANDIDATE, t] = d_candidate * (1 - candidate * candidate)
        d_input_proj[_UPDATE, t] = d_candidate * (states[t] - candidate) * 2 * update
        d_input_proj[_RESET, t] = (
            d_input_proj[_CANDIDATE, t] * gated_hidden * 2 * (1 - reset)
        )
        d_hidden_proj = d_input_proj[:, t].copy()
        d_hidden_proj[_CANDIDATE] *= reset
        d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)

    unique_rows, inverse = np.unique(rows.ravel(), return_inverse=True)
    d_inputs = np.zeros_like(net.inputs)
    one_hot = np.eye(len(unique_rows), dtype=states.dtype)[inverse]
    d_inputs[:, unique_rows] = one_hot.T @ d_input_proj.reshape(3, -1, n_units)
    return float(loss), Network(
        d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(1, 2))
    )


def _read(net: Network, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield the text indices, symbols and class probabilities for each batch of windows."""
    n_windows = -(-np.diff(offsets) // WINDOW)
    text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = offsets[text_indices] + WINDOW * positions_within_runs(n_windows)
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        symbols = _build_windows(data, starts[batch], offsets[text_indices[batch] + 1])
        yield text_indices[batch], symbols, _classify(
            net, _forward_pass(net, _input_rows(symbols))
        )


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.intp(PAD))


def _input_rows(symbols: np.ndarray) -> np.ndarray:
    """Return the row index into `Network.inputs` for each time step and direction."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1)


def _forward_pass(
    net: Network, rows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the initial and per-step hidden states. Gates use (1 + tanh) / 2, a steeper sigmoid."""
    states = np.empty(
        (len(rows) + 1, *rows.shape[1:], net.inputs.shape[-1]), net.inputs.dtype
    )
    states[0] = 0
    for t, row in enumerate(rows):
        activations = net.inputs.take(row, axis=1)
        hidden_proj = states[t] @ net.recurrent
        gates = activations[:_CANDIDATE]
        candidate = activations[_CANDIDATE]
        gated_hidden = hidden_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        gated_hidden *= gates[_RESET]
        candidate += gated_hidden
        np.tanh(candidate, out=candidate)
        state = np.subtract(states[t], candidate, out=states[t + 1])
        state *= gates[_UPDATE]
        state += candidate
        if tape is not None:
            tape.append((activations, gated_hidden))
    return states


def _classify(net: Network, states: np.ndarray) -> np.ndarray:
    """Return softmax probabilities indexed by class, position and window."""
    direction_logits = net.outputs @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + net.bias[:, None]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).swapaxes(0, 1)
