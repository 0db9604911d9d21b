"""Recurrent layers over concatenated variable-length sequences, without padding or truncation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from gradframe.kernels.layers import (
    Backward,
    Layer,
    Weights,
    init_affine_weights,
    bias_key,
    sigmoid,
)

StepBackward = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | float]]

# Upper bound on the spectral norm of a trained linear RNN's recurrent weights.
MAX_GAIN = 0.99


def last_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each sequence's last row. Sequences must be non-empty."""
    return np.cumsum(lengths) - 1


class _TimeMajor:
    """Time-major row layout, longest sequence first, so that each time step is a single slice."""

    def __init__(self, lengths: np.ndarray):
        self.by_length = np.argsort(-lengths, kind="stable")
        time_steps = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        offsets = np.append(0, np.cumsum(np.bincount(time_steps)))
        self.steps = list(pairwise(offsets.tolist()))
        self.place = offsets[time_steps] + np.repeat(
            np.argsort(self.by_length), lengths
        )

    def gather(self, rows: np.ndarray) -> np.ndarray:
        reordered = np.empty_like(rows)
        reordered[self.place] = rows
        return reordered


@dataclass(frozen=True)
class Recurrent:
    """Base RNN cell over an affine map of ``[x, h]``; ``h`` is the first ``units`` state values."""

    name: str
    inputs: int
    units: int

    gates = 1
    state_parts = 1

    def initial(self, rng: np.random.Generator) -> Weights:
        """Return the layer's initial weights."""
        n_outputs = self.gates * self.units
        n_inputs = self.inputs + self.units
        return init_affine_weights(
            rng, self.name, n_outputs, n_inputs, self.units**-0.5
        )

    def step(self, z: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, StepBackward]:
        """Return the next state and a backward function.

        The backward function maps the next state's gradient to the gradients of ``z`` and of the
        previous state excluding ``h``.
        """
        raise NotImplementedError

    def __call__(
        self,
        weights: Weights,
        x: np.ndarray,
        lengths: np.ndarray,
        start: np.ndarray | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """Return the state after every row and a backward function.

        The backward function takes the gradient of every ``h`` and writes the initial state's
        gradient to ``grad_start``, if given.
        """
        units, layout = self.units, _TimeMajor(lengths)
        w_x, w_h = np.hsplit(weights[self.name], [self.inputs])
        x = layout.gather(x)
        x_proj = x @ w_x.T + weights[bias_key(self.name)]
        if start is None:
            start = np.zeros((len(lengths), self.state_parts * units), x_proj.dtype)
        states = np.empty((len(x), start.shape[1]), x_proj.dtype)
        state, tape = start[layout.by_length], []
        for low, high in layout.steps:
            h = state[: high - low, :units]
            state, step_backward = self.step(
                x_proj[low:high] + h @ w_h.T, state[: high - low]
            )
            states[low:high] = state
            tape.append((low, high, h, step_backward))

        def backward(grad, param_grads, grad_start=None):
            grad = layout.gather(grad)
            grad_z = np.empty_like(x_proj)
            grad_state = np.zeros_like(start)
            for low, high, _, step_backward in reversed(tape):
                grad_active = grad_state[: high - low]
                grad_active[:, :units] += grad[low:high]
                grad_z[low:high], grad_active[:, units:] = step_backward(grad_active)
                grad_active[:, :units] = grad_z[low:high] @ w_h
            param_grads[self.name] = grad_z.T @ np.hstack(
                [x, np.vstack([h for _, _, h, _ in tape])]
            )
            param_grads[bias_key(self.name)] = grad_z.sum(axis=0)
            if grad_start is not None:
                grad_start[layout.by_length] = grad_state
            return (grad_z @ w_x)[layout.place]

        return states[layout.place], backward

    def read_out(
        self,
        head: Layer,
        weights: Weights,
        x: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        start: np.ndarray | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """Run from ``start`` or zeros and apply ``head`` to the hidden states at ``rows``."""
        states, rnn_backward = self(weights, x, lengths, start)
        outputs, head_backward = head(weights, states[rows, : self.units])

        def backward(grad, param_grads):
            grad_h = np.zeros((len(states), self.units), grad.dtype)
            grad_h[rows] = head_backward(grad, param_grads)
            return rnn_backward(grad_h, param_grads)

        return outputs, backward


class LinearRecurrent(Recurrent):
    """Linear cell, ``h = z``. With no activation, stability depends on constraining the weights."""

    def initial(self, rng):
        weights = super().initial(rng)
        self.contract(weights)
        return weights

    def step(self, z, state):
        return z, lambda grad: (grad, 0.0)

    def contract(self, weights: Weights) -> None:
        """Clip the recurrent weights' singular values in place so that the state cannot diverge."""
        w_h = weights[self.name][:, self.inputs :]
        eigvals, eigvecs = np.linalg.eigh(w_h.T @ w_h)
        exceeds_max = eigvals > MAX_GAIN**2
        shrinkage = 1 - MAX_GAIN / np.sqrt(eigvals[exceeds_max])
        eigvecs = eigvecs[:, exceeds_max]
        w_h -= (w_h @ eigvecs * shrinkage) @ eigvecs.T


class TanhRecurrent(Recurrent):
    """``h = tanh(z)`` (Elman 1990)."""

    def step(self, z, state):
        h = np.tanh(z)
        return h, lambda grad: (grad * (1 - h * h), 0.0)


class Lstm(Recurrent):
    """Long short-term memory with a forget gate (Gers et al. 2000); the state is ``[h, c]``."""

    gates = 4
    state_parts = 2

    def initial(self, rng):
        weights = super().initial(rng)
        weights[bias_key(self.name)][self.units : 2 * self.units] = 1.0
        return weights

    def step(self, z, state):
        n = self.units
        i = sigmoid(z[:, :n])
        f = sigmoid(z[:, n : 2 * n])
        o = sigmoid(z[:, 3 * n :])
        g = np.tanh(z[:, 2 * n : 3 * n])
        c_prev = state[:, n:]
        c = f * c_prev + i * g
        tanh_c = np.tanh(c)

        def backward(grad):
            grad_h = grad[:, :n]
            grad_c = grad[:, n:] + grad_h * o * (1 - tanh_c * tanh_c)
            grad_gates = [
                grad_c * g * i * (1 - i),
                grad_c * c_prev * f * (1 - f),
                grad_c * i * (1 - g * g),
                grad_h * tanh_c * o * (1 - o),
            ]
            return np.concatenate(grad_gates, axis=1), grad_c * f

        return np.concatenate([o * tanh_c, c], axis=1), backward
