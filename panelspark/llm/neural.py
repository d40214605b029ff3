"""NumPy implementations of recurrent layers and the Adam optimizer.

Sequences are arrays of shape (steps, features, batch), so each gate is contiguous in memory within
a time step. A ``mask`` of shape (steps, 1, batch) is 1 at valid positions; trailing padding does
not affect the hidden states at those positions. Weights are plain dictionaries of arrays, and each
layer returns its output together with a function that runs its backward pass.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# The output of a forward pass and its backward function.
Pass = tuple[np.ndarray, Callable]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_weight_matrix(
    rng: np.random.Generator, n_rows: int, n_cols: int
) -> np.ndarray:
    """Initialize a random weight matrix, scaled to preserve the input variance."""
    return rng.normal(0, n_cols**-0.5, (n_rows, n_cols)).astype(np.float32)


def init_recurrent_weights(
    rng: np.random.Generator, n_inputs: int, n_hidden: int, gates: int
) -> Weights:
    """Initialize weights for both directions. ``gates`` is 3 for a GRU and 4 for an LSTM."""
    weights = {}
    for direction in ("forward", "reverse"):
        weights[f"{direction}.input"] = init_weight_matrix(
            rng, gates * n_hidden, n_inputs
        )
        weights[f"{direction}.state"] = init_weight_matrix(
            rng, gates * n_hidden, n_hidden
        )
        weights[f"{direction}.bias"] = np.zeros((gates * n_hidden, 1), np.float32)
    return weights


def bidirectional(
    cell: Callable, weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> Pass:
    """Run :func:`gru` or :func:`lstm` in both directions and concatenate the hidden states."""
    passes = []
    for name, order in (("forward", slice(None)), ("reverse", slice(None, None, -1))):
        projected = weights[f"{name}.input"] @ inputs
        projected += weights[f"{name}.bias"]
        states, cell_backward = cell(
            weights[f"{name}.state"], projected[order], mask[order]
        )
        passes.append((name, order, states[order], cell_backward))

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_inputs, gradients = 0, {}
        for (name, order, _, cell_backward), d_output in zip(
            passes, np.split(d_states, 2, axis=1)
        ):
            d_projected, gradients[f"{name}.state"] = cell_backward(d_output[order])
            gradients[f"{name}.input"] = outer_sum(d_projected[order], inputs)
            gradients[f"{name}.bias"] = d_projected.sum(axis=(0, 2))[:, None]
            d_inputs = d_inputs + weights[f"{name}.input"].T @ d_projected[order]
        return d_inputs, gradients

    return np.concatenate([states for _, _, states, _ in passes], axis=1), backward


def gru(recurrence: np.ndarray, driven: np.ndarray, mask: np.ndarray) -> Pass:
    """Run a GRU layer (Cho et al., 2014).

    ``driven`` holds the input projections and is overwritten with the gate activations.
    """
    size = recurrence.shape[1]
    states = np.zeros((len(driven) + 1, size, driven.shape[2]), driven.dtype)
    reset, update, candidate = np.split(driven, 3, axis=1)
    for step, gates in enumerate(driven[:, : 2 * size]):
        h_proj = recurrence @ states[step]
        gates[:] = sigmoid(gates + h_proj[: 2 * size])
        update[step] *= mask[step]
        np.tanh(candidate[step] + reset[step] * h_proj[2 * size :], out=candidate[step])
        np.add(
            states[step],
            update[step] * (candidate[step] - states[step]),
            out=states[step + 1],
        )

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidate_grad = update * (1 - candidate**2)
        reset_grad = (
            candidate_grad
            * (recurrence[2 * size :] @ states[:-1])
            * reset
            * (1 - reset)
        )
        update_grad = (candidate - states[:-1]) * update * (1 - update)
        d_h_proj = np.stack([reset_grad, update_grad, candidate_grad * reset], axis=1)
        d_state, carry = 0, 1 - update
        for step in reversed(range(len(driven))):
            d_state = d_state + d_states[step]
            d_h_proj[step] *= d_state
            candidate_grad[step] *= d_state
            d_state = d_state * carry[step] + recurrence.T @ d_h_proj[step].reshape(
                3 * size, -1
            )
        d_h_proj = d_h_proj.reshape(driven.shape)
        d_projected = np.concatenate([d_h_proj[:, : 2 * size], candidate_grad], axis=1)
        return d_projected, outer_sum(d_h_proj, states[:-1])

    return states[1:], backward


def lstm(recurrence: np.ndarray, driven: np.ndarray, mask: np.ndarray) -> Pass:
    """Run an LSTM layer with forget gates.

    ``driven`` holds the input projections and is overwritten with the gate activations.
    """
    size = recurrence.shape[1]
    states, cells = np.zeros((2, len(driven) + 1, size, driven.shape[2]), driven.dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(driven, 4, axis=1)
    for step, gates in enumerate(driven):
        gates += recurrence @ states[step]
        gates[: 3 * size] = sigmoid(gates[: 3 * size]) * mask[step]
        np.tanh(candidate[step], out=candidate[step])
        cells[step + 1] = (
            forget_gate[step] * cells[step] + input_gate[step] * candidate[step]
        )
        states[step + 1] = output_gate[step] * np.tanh(cells[step + 1])

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tanh_cells = np.tanh(cells[1:])
        d_projected = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                cells[:-1] * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=1,
        )
        d_state = 0
        d_cell = 0
        cell_grad = output_gate * (1 - tanh_cells**2)
        for step in reversed(range(len(driven))):
            d_state = d_state + d_states[step]
            d_cell = d_cell + d_state * cell_grad[step]
            d_projected[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell])
            d_state = recurrence.T @ d_projected[step]
            d_cell = d_cell * forget_gate[step]
        return d_projected, outer_sum(d_projected, states[:-1])

    return states[1:], backward


def outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two sequences' feature vectors over the time and batch axes."""
    return (left @ right.swapaxes(1, 2)).sum(axis=0)


def embedding_gradients(
    indices: np.ndarray, d_vectors: np.ndarray, n_rows: int
) -> np.ndarray:
    """Accumulate the gradients of the vectors at ``indices`` into an embedding table gradient."""
    columns = [np.bincount(indices, column, n_rows) for column in d_vectors.T]
    return np.stack(columns, axis=1).astype(d_vectors.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update to each weight that has a gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
