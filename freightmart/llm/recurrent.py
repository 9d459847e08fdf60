"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays have shape (step, direction, unit, window), so each operation is vectorised across all windows in a batch and
both directions share one loop.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights, stacked per direction in the order reset gate, update gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class Pass:
    """A forward pass over ``inputs`` (step, input, window), where ``mask`` (step, window) marks non-padding steps.

    ``logits`` holds the log-odds of each window. Set ``remember`` to cache the gate activations that ``gradients``
    requires.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        remember: bool = False,
    ):
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        units = weights["recurrent"].shape[2]
        step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        self._states = np.zeros(
            (len(inputs) + 1, 2, units, inputs.shape[2]), inputs.dtype
        )
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
            reset = gates[:, :units]
            update = gates[:, units:] * step_mask[step]
            candidate = np.tanh(
                input_proj[:, 2 * units :] + reset * hidden_proj[:, 2 * units :]
            )
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            if remember:
                self._steps.append(
                    (reset, update, candidate, hidden_proj[:, 2 * units :])
                )

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["attention"] @ self._both, -np.inf)
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._both
        self.logits = (self._attention * self._votes).sum(axis=0) + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the gradients with respect to the weights and inputs."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - (self.logits - weights["bias"]))
        d_concat = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_forward, d_backward = np.split(d_concat, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        # Compute each state's derivatives with respect to its three pre-activations, for all steps at once.
        reset, update, candidate, hidden_proj = map(np.stack, zip(*self._steps))
        prev_states = self._states[:-1]
        candidate_grad = update * (1 - candidate**2)
        gate_grads = [
            candidate_grad * hidden_proj * reset * (1 - reset),
            (candidate - prev_states) * update * (1 - update),
        ]
        d_hidden_proj = np.stack([*gate_grads, candidate_grad * reset], axis=2)
        proj_shape = (2, -1, d_logits.size)
        d_prev_state = 0
        recurrent_t = weights["recurrent"].swapaxes(1, 2)
        for step in range(len(d_states) - 1, -1, -1):
            d_states[step] += d_prev_state
            d_hidden_proj[step] *= d_states[step, :, None]
            d_prev_state = d_states[step] * (
                1 - update[step]
            ) + recurrent_t @ d_hidden_proj[step].reshape(proj_shape)
        d_hidden_proj = d_hidden_proj.reshape(len(d_states), *proj_shape)
        d_input_proj = (
            np.stack([*gate_grads, candidate_grad], axis=2) * d_states[:, :, None]
        ).reshape(d_hidden_proj.shape)

        d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
        return {
            "input": (d_input_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (d_hidden_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("suw,sw->u", self._both, d_attn_scores),
            "output": np.einsum("suw,sw->u", self._both, d_step_logits),
            "bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._count = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._count += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._count))
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (1 - 0.9**self._count)
                / (rms + 1e-6)
            )
