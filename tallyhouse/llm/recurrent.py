"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays use the axis order [step, direction, feature, window], omitting any axes that don't apply. Both
directions run in a single loop, with the second processing the time steps in reverse.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class BiGRUNetwork(NamedTuple):
    """Model parameters, stacked as update gate, reset gate, candidate. `heads` holds the attention head, then the value head."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    heads: np.ndarray
    bias: np.ndarray


class _GRUStep(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> BiGRUNetwork:
    def init_weights(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)

    gate_bias = np.zeros((2, 3 * hidden_size, 1), np.float32)
    return BiGRUNetwork(
        init_weights(2, 3 * hidden_size, input_size),
        init_weights(2, 3 * hidden_size, hidden_size),
        gate_bias,
        init_weights(2, 2 * hidden_size),
        np.float32([0]),
    )


def compute_logits(
    network: BiGRUNetwork, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. `mask[step, window]` is false for padding, which does not affect the result."""
    states = (
        step.state
        for step in _run_gru(
            network, _stack_directions(inputs), _stack_directions(mask[:, None])
        )
    )
    attention, values = _compute_attention(network, states, mask)
    return (attention * values).sum(axis=0) + network.bias


def compute_gradients(
    network: BiGRUNetwork, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
) -> tuple[BiGRUNetwork, np.ndarray]:
    """Return the gradients of the summed cross-entropy loss with respect to the network parameters and the inputs."""
    inputs = _stack_directions(inputs)
    step_masks = _stack_directions(mask[:, None])
    steps = list(_run_gru(network, inputs, step_masks))
    prev_states, gates, candidate_state_proj, candidate, states = map(
        np.stack, zip(*steps, strict=True)
    )
    attention, values = _compute_attention(network, states, mask)
    pooled = (attention * values).sum(axis=0)
    grad_logits = sigmoid(pooled + network.bias) - targets

    grad_head_outputs = _stack_directions(
        np.stack(
            [grad_logits * attention * (values - pooled), grad_logits * attention],
            axis=1,
        )
    )
    grad_states = _heads_by_direction(network).mT @ grad_head_outputs
    update, reset = np.split(gates, 2, axis=2)
    masked_update = update * step_masks
    candidate_deriv = masked_update * (1 - candidate**2)
    gate_derivs = [
        masked_update * (1 - update) * (candidate - prev_states),
        candidate_deriv * candidate_state_proj * reset * (1 - reset),
    ]
    grad_input_proj = np.concatenate([*gate_derivs, candidate_deriv], axis=2)
    grad_state_proj = np.concatenate([*gate_derivs, candidate_deriv * reset], axis=2)

    grad_recurrent = 0
    for step in reversed(range(len(steps))):
        grad_state = grad_states[step] + grad_recurrent
        grad_state_tiled = np.concatenate([grad_state] * 3, axis=1)
        grad_input_proj[step] *= grad_state_tiled
        grad_state_proj[step] *= grad_state_tiled
        grad_recurrent = (
            grad_state * (1 - masked_update[step])
            + network.state_weights.mT @ grad_state_proj[step]
        )

    grad_inputs = network.input_weights.mT @ grad_input_proj
    grad_network = BiGRUNetwork(
        (grad_input_proj @ inputs.mT).sum(axis=0),
        (grad_state_proj @ prev_states.mT).sum(axis=0),
        grad_input_proj.sum(axis=(0, 3))[..., None],
        np.concatenate((grad_head_outputs @ states.mT).sum(axis=0), axis=1),
        grad_logits.sum(keepdims=True),
    )
    return grad_network, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimiser that updates a network's parameters in place."""

    def __init__(self, network: BiGRUNetwork):
        self._network, self._updates = network, 0
        self._moments = [np.zeros((2, *weights.shape)) for weights in network]

    def update(self, gradient: BiGRUNetwork, learning_rate: float) -> None:
        self._updates += 1
        step_size = (
            learning_rate * np.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            self._network, gradient, self._moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _heads_by_direction(network: BiGRUNetwork) -> np.ndarray:
    return np.stack(np.split(network.heads, 2, axis=1))


def _run_gru(
    network: BiGRUNetwork, inputs: np.ndarray, step_masks: np.ndarray
) -> Iterator[_GRUStep]:
    hidden_size = network.state_weights.shape[-1]
    state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
    for features, mask in zip(inputs, step_masks.astype(inputs.dtype), strict=True):
        input_proj = network.input_weights @ features
        state_proj = network.state_weights @ state
        input_proj += network.gate_bias
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        candidate_state_proj = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :]
            + gates[:, hidden_size:] * candidate_state_proj
        )
        prev_state = state
        state = state + gates[:, :hidden_size] * mask * (candidate - state)
        yield _GRUStep(prev_state, gates, candidate_state_proj, candidate, state)


def _compute_attention(
    network: BiGRUNetwork, states: Iterator[np.ndarray], mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's attention weight and value. Pooling the values is equivalent to a linear layer on the pooled states."""
    heads = _heads_by_direction(network)
    projected = np.stack([heads @ state for state in states])
    scores, values = (projected[:, 0] + projected[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), values
