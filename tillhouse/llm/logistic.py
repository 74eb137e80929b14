"""Ridge logistic regression on a training sample of bounded size, fitted with L-BFGS (Nocedal 1980)."""

from collections import deque

import numpy as np

_MEMORY, _MAX_STEPS, _TOLERANCE = 10, 200, 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept that minimise the summed log loss plus ``l2_penalty / 2 * sum(weights ** 2)``.

    The intercept is ``inf`` if all labels are 1, and ``-inf`` if there are no positive labels.
    """
    if not 0 < labels.sum() < len(labels):
        return np.zeros(features.shape[1]), np.inf if labels.any() else -np.inf
    # Centring stops frequent features from acting as a proxy for the intercept, which would slow convergence.
    feature_means = features.mean(axis=0)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = features @ weights.astype(features.dtype) + (
            params[-1] - feature_means @ weights
        )
        errors = sigmoid(logits) - labels
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * weights @ weights
        )
        weight_gradient = (
            errors.astype(features.dtype) @ features
            - feature_means * errors.sum()
            + l2_penalty * weights
        )
        return loss, np.append(weight_gradient, errors.sum())

    params, history = np.zeros(features.shape[1] + 1), deque(maxlen=_MEMORY)
    loss, gradient = compute_loss_and_gradient(params)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        loss_decrease = loss - trial[0]
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if step @ gradient_delta <= 0 or (
            len(history) == _MEMORY and loss_decrease < _TOLERANCE * loss
        ):
            break
        history.append((step, gradient_delta))
    return params[:-1], params[-1] - feature_means @ params[:-1]


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
