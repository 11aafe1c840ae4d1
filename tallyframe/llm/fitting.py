"""Gradient descent and probability calibration for small classifiers trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

BATCH_ROWS = 128
TEMPERATURES = np.geomspace(0.1, 10, 81)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return class probabilities for each row of `logits`."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logit_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the logits."""
    return (softmax(logits) - np.eye(logits.shape[1])[labels]) / len(labels)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    train_rows: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam (Kingma and Ba, 2015), using mini-batches of `train_rows`."""
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = gradient_fn(rng.choice(train_rows, BATCH_ROWS))
        for param, grad, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def calibration_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute cross-entropy with label smoothing of 1 / (class size + 2).

    Without smoothing, a perfectly classified sample would push the probabilities to 0 and 1 (Platt, 1999).
    """
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.where(
        np.eye(logits.shape[1], dtype=bool)[labels],
        1 - smoothing,
        smoothing / (logits.shape[1] - 1),
    )
    return -float((targets * np.log(softmax(logits) + 1e-300)).sum())


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature on held-out rows to calibrate the probabilities (Guo et al., 2017)."""
    if not len(labels):
        return 1.0
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: calibration_loss(logits / temperature, labels),
        )
    )
