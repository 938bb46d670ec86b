"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element."""

from collections.abc import Iterable

import numpy as np

from thinfile.llm.arrays import Ragged

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, embedding_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize a dense layer, one LSTM per direction and a linear output layer, with a forget gate bias of 1."""

    def init_matrix(num_rows: int, num_cols: int) -> np.ndarray:
        return rng.normal(0, num_rows**-0.5, (num_rows, num_cols)).astype(np.float32)

    weights = {
        "embed": init_matrix(input_size, embedding_size),
        "embed_bias": np.zeros(embedding_size, np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"], weights[f"{direction}_state"] = init_matrix(
            embedding_size, 4 * hidden_size
        ), init_matrix(hidden_size, 4 * hidden_size)
        weights[f"{direction}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden_size)
        weights[f"{direction}_output"] = init_matrix(hidden_size, 1).ravel()
    return weights


def _time_steps(sequences: Ragged, direction: str) -> list[np.ndarray]:
    """Return the row indices for each time step, longest sequence first so that active sequences form a prefix."""
    order = np.argsort(-sequences.sizes, kind="stable")
    lengths = sequences.sizes[order]
    starts = sequences.offsets[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    first_rows, stride = (
        (starts, 1) if direction == "forward" else (starts + lengths - 1, -1)
    )
    return [
        first_rows[:batch_size] + stride * t
        for t, batch_size in enumerate(batch_sizes.tolist())
    ]


def _lstm_forward(
    gate_inputs: np.ndarray, recurrent_weights: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, list]:
    """Run the forward pass and return each row's hidden state and an activation cache for ``_lstm_backward``."""
    hidden_size = len(recurrent_weights)
    hidden_states = np.zeros((len(gate_inputs), hidden_size), recurrent_weights.dtype)
    cache = []
    hidden = cell = np.zeros_like(hidden_states)
    for rows in steps:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        preacts = gate_inputs[rows] + prev_hidden @ recurrent_weights
        gates = _sigmoid(preacts[:, : 3 * hidden_size])
        candidate = np.tanh(preacts[:, 3 * hidden_size :])
        cell = (
            gates[:, :hidden_size] * candidate
            + gates[:, hidden_size : 2 * hidden_size] * prev_cell
        )
        tanh_cell = np.tanh(cell)
        hidden_states[rows] = hidden = gates[:, 2 * hidden_size :] * tanh_cell
        cache.append((rows, prev_hidden, prev_cell, gates, candidate, tanh_cell))
    return hidden_states, cache


def _lstm_backward(
    d_states: np.ndarray, recurrent_weights: np.ndarray, cache: list
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients with respect to the gate inputs and recurrent weights."""
    hidden_size = len(recurrent_weights)
    d_gate_inputs = np.zeros((len(d_states), 4 * hidden_size), recurrent_weights.dtype)
    prev_states = np.zeros_like(d_states)
    d_hidden_next = np.zeros_like(d_states)
    d_cell_next = np.zeros_like(d_states)
    for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(cache):
        d_hidden = d_states[rows] + d_hidden_next[: len(rows)]
        d_cell = d_cell_next[: len(rows)] + d_hidden * gates[:, 2 * hidden_size :] * (
            1 - tanh_cell**2
        )
        d_gates = (
            np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell], axis=1
            )
            * gates
            * (1 - gates)
        )
        d_gate_inputs[rows] = d_preacts = np.concatenate(
            [d_gates, d_cell * gates[:, :hidden_size] * (1 - candidate**2)], axis=1
        )
        d_hidden_next[: len(rows)] = d_preacts @ recurrent_weights.T
        d_cell_next[: len(rows)] = d_cell * gates[:, hidden_size : 2 * hidden_size]
        prev_states[rows] = prev_hidden
    return d_gate_inputs, prev_states.T @ d_gate_inputs


def _forward(
    weights: Weights, sequences: Ragged
) -> tuple[np.ndarray, np.ndarray, dict]:
    embedded = np.maximum(
        sequences.values @ weights["embed"] + weights["embed_bias"], 0
    )
    lstm_outputs = {}
    for direction in _DIRECTIONS:
        gate_inputs = (
            embedded @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
        )
        lstm_outputs[direction] = _lstm_forward(
            gate_inputs,
            weights[f"{direction}_state"],
            _time_steps(sequences, direction),
        )
    return (
        sum(
            lstm_outputs[direction][0] @ weights[f"{direction}_output"]
            for direction in _DIRECTIONS
        ),
        embedded,
        lstm_outputs,
    )


def logits(weights: Weights, sequences: Ragged) -> np.ndarray:
    """Return one logit per feature row, conditioned on the row's entire sequence."""
    return _forward(weights, sequences)[0]


def gradients(weights: Weights, sequences: Ragged, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean binary cross-entropy between the logits and the 0/1 labels."""
    outputs, embedded, lstm_outputs = _forward(weights, sequences)
    d_outputs = (_sigmoid(outputs) - labels) / len(labels)
    d_embedded = 0
    grads = {}
    for direction, (hidden_states, cache) in lstm_outputs.items():
        d_states = np.outer(d_outputs, weights[f"{direction}_output"])
        d_gate_inputs, grads[f"{direction}_state"] = _lstm_backward(
            d_states, weights[f"{direction}_state"], cache
        )
        grads[f"{direction}_output"] = d_outputs @ hidden_states
        grads[f"{direction}_input"], grads[f"{direction}_bias"] = (
            embedded.T @ d_gate_inputs,
            d_gate_inputs.sum(axis=0),
        )
        d_embedded = d_embedded + d_gate_inputs @ weights[f"{direction}_input"].T * (
            embedded > 0
        )
    return {
        **grads,
        "embed": sequences.values.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
    }


def train(
    weights: Weights,
    batches: Iterable[tuple[Ragged, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per (sequences, labels) batch at its learning rate and return the updated weights."""
    weights, exp_avg, exp_avg_sq = (
        dict(weights),
        dict.fromkeys(weights, 0.0),
        dict.fromkeys(weights, 0.0),
    )
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        for name, grad in gradients(weights, *batch).items():
            exp_avg[name], exp_avg_sq[name] = (
                0.9 * exp_avg[name] + 0.1 * grad,
                0.99 * exp_avg_sq[name] + 0.01 * grad**2,
            )
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
            weights[name] = (
                weights[name] - learning_rate / (1 - 0.9**step) * exp_avg[name] / denom
            )
    return weights
