"""A bidirectional GRU that classifies each byte in a window, trained with backpropagation through time.

Array axes are time ``t``, gate ``g`` (update, reset, candidate), direction ``d``, window ``w``, hidden unit ``h``
and class ``c``. Operations are vectorized across both directions, and the gate activation is ``(1 + tanh) / 2``.
"""

from typing import NamedTuple

import numpy as np

# Right-pads short windows. This byte never occurs in valid UTF-8.
PAD = 0xFF
_ADAM_BETAS = (0.9, 0.99)


class ByteGru(NamedTuple):
    """Weights of the bidirectional GRU.

    Shapes: ``inputs`` (g, d * 256 + byte, h), ``recurrent`` (g, d, h, h), ``head`` (d, c, h) and ``bias`` (c, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_dim: int, rng: np.random.Generator
    ) -> "ByteGru":
        shapes = [
            (3, 512, hidden_dim),
            (3, 2, hidden_dim, hidden_dim),
            (2, num_classes, hidden_dim),
            (num_classes, 1),
        ]
        model = cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))
        # Bias the update gate to retain most of the state. Saturate it on padding so the state is unchanged.
        model.inputs[0] += 1
        model.inputs[0, PAD::256] = 1000
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities (t, c, w) for input bytes (w, t). Probabilities are zero at padded positions."""
        return self._classify(self._states(_bidirectional_indices(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Return gradients of the mean per-byte cross-entropy loss, using each window's label for all its bytes."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._states(input_ids, cache)
        d_logits = self._classify(states, windows)
        valid_mask = windows.T != PAD
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= np.count_nonzero(valid_mask)
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_direction_logits.swapaxes(2, 3) @ self.head

        d_input_proj = np.empty((len(input_ids), *cache[0][0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next_state = 0
        for t in reversed(range(len(input_ids))):
            (update, reset, candidate), hidden_proj = cache[t]
            d_state = d_outputs[t] + d_next_state
            d_candidate = d_state * (1 - update)
            d_gates = d_input_proj[t]
            d_gates[2] = d_candidate * (1 - candidate * candidate)
            d_gates[0] = d_candidate * (states[t] - candidate) * 2 * update
            d_gates[1] = d_gates[2] * hidden_proj * 2 * reset * (1 - reset)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
            d_next_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)
            .take(input_ids, axis=1)
            .swapaxes(0, 1)
        )
        d_inputs = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        d_head = (d_direction_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return ByteGru(d_inputs, d_recurrent, d_head, d_bias)

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return the hidden states (t + 1, d, w, h), including the initial state.

        If ``cache`` is given, the activations needed by the backward pass are appended to it.
        """
        states = np.zeros(
            (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[2]),
            self.inputs.dtype,
        )
        for step_ids, prev_state, next_state in zip(input_ids, states, states[1:]):
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.head @ states[1:].swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows.T != PAD) / exp_logits.sum(axis=1))[:, None]


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_dim: int,
    num_steps: int,
    batch_size: int = 64,
    lr: float = 0.02,
) -> ByteGru:
    """Train a model with Adam, decaying the learning rate linearly to zero. Rare classes are oversampled."""
    rng = np.random.default_rng(0)
    model = ByteGru.untrained(labels.max() + 1, hidden_dim, rng)
    weights = np.bincount(labels)[labels] ** -0.5
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in _ADAM_BETAS
    )
    beta1, beta2 = _ADAM_BETAS
    for step, indices in enumerate(
        rng.choice(len(windows), (num_steps, batch_size), p=weights / weights.sum()), 1
    ):
        step_size = (
            lr
            * (1 - (step - 1) / num_steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        grads = model.gradients(windows[indices], labels[indices])
        for param, first_moment, second_moment, grad in zip(
            model, first_moments, second_moments, grads
        ):
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices (t, d, w) into ``inputs`` for the forward and backward directions."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + 256], axis=1)
