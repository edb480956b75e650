"""NumPy implementation of a bidirectional GRU with attention pooling, including its backward pass.

Arrays have shape (step, direction, feature, batch), so a single matrix multiplication advances both directions for
the whole batch.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Row order in ``input``, ``bias`` and ``state``: reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
    }
    shapes["output"] = shapes["attention"]
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "intercept": np.zeros(1, np.float32),
    }


def _reverse_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's time axis, converting between sequence order and processing order."""
    return np.stack([values[:, 0], values[::-1, -1]], axis=1)


@dataclass(frozen=True)
class ForwardCache:
    """Logits from a forward pass, plus the activations needed for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, for_training: bool = False
) -> ForwardCache:
    """Compute one logit per sequence from (step, feature, batch) ``inputs``, attending only where ``mask`` is true."""
    (seq_len, _, batch_size), hidden_size = inputs.shape, weights["state"].shape[-1]
    inputs = _reverse_backward_direction(inputs[:, None])
    steps = []
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step]
        input_proj += weights["bias"]
        state_proj = weights["state"] @ states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :]
            + gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
        )
        np.add(
            candidate,
            gates[:, hidden_size:] * (states[step] - candidate),
            out=states[step + 1],
        )
        if for_training:
            steps.append((gates, candidate, state_proj[:, 2 * hidden_size :]))
    outputs = _reverse_backward_direction(states[1:]).reshape(
        seq_len, 2 * hidden_size, batch_size
    )
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights[
        "intercept"
    ]
    return ForwardCache(logits, inputs, steps, states, outputs, attention)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients by backpropagation through time."""
    (seq_len, _, batch_size), hidden_size = (
        cache.outputs.shape,
        weights["state"].shape[-1],
    )
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        weights["output"] @ cache.outputs - (cache.logits - weights["intercept"])
    )
    d_outputs = (
        d_step_logits[:, None] * weights["output"][:, None]
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_outputs = _reverse_backward_direction(
        d_outputs.reshape(seq_len, 2, hidden_size, batch_size)
    )

    d_input_proj, d_state_proj = np.empty(
        (2, seq_len, 2, 3 * hidden_size, batch_size), d_outputs.dtype
    )
    d_state = np.zeros_like(d_outputs[0])
    for step in reversed(range(seq_len)):
        gates, candidate, state_proj = cache.steps[step]
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_candidate * state_proj, d_state * (cache.states[step] - candidate)],
            axis=1,
        )
        d_gates *= gates * (1 - gates)
        d_input_proj[step] = np.concatenate([d_gates, d_candidate], axis=1)
        d_state_proj[step] = np.concatenate([d_gates, d_candidate * reset], axis=1)
        d_state = d_state * update + weights["state"].mT @ d_state_proj[step]

    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "state": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tb,tfb->f", d_scores, cache.outputs),
        "output": np.einsum("tb,tfb->f", d_step_logits, cache.outputs),
        "intercept": d_logits.sum(keepdims=True),
    }
    return gradients, _reverse_backward_direction(
        weights["input"].mT @ d_input_proj
    ).sum(axis=1)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
