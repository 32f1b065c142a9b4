"""L-BFGS optimizer for fitting this package's small models on bounded training samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    tolerance: float = 1e-5,
    history_size: int = 12,
) -> np.ndarray:
    """Minimize a smooth, convex, positive loss with L-BFGS. ``objective`` returns the loss and its gradient.

    Returns the parameters once the relative improvement in the loss falls below ``tolerance``.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    while gradient.any():
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if not improvement > tolerance * loss:
            break
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
