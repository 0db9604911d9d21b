"""Loss functions that return the per-row loss and its gradient with respect to the outputs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax probabilities and log-sum-exp of each row."""
    row_max = scores.max(axis=1, keepdims=True)
    probs = scores - row_max
    np.exp(probs, out=probs)
    sum_exp = probs.sum(axis=1, keepdims=True)
    probs *= 1 / sum_exp
    return probs, (row_max + np.log(sum_exp))[:, 0]


def cross_entropy(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute softmax cross-entropy against one class id per row."""
    if labels.min() < 0:
        raise ValueError("class ids count from 0")
    label_idx = np.arange(len(scores)), labels.astype(np.int64)
    grad, log_sum_exp = softmax(scores)
    grad[label_idx] -= 1
    return log_sum_exp - scores[label_idx], grad


def weighted_cross_entropy(
    scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's total cross-entropy, weighted by its per-class example ``counts``."""
    probs, log_sum_exp = softmax(scores)
    n = counts.sum(axis=1)
    return n * log_sum_exp - (counts * scores).sum(axis=1), n[:, None] * probs - counts


def squared_error(
    outputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's sum of squared errors against a scalar or vector target."""
    error = outputs - targets.reshape(outputs.shape).astype(outputs.dtype)
    return (error * error).sum(axis=1), 2 * error
