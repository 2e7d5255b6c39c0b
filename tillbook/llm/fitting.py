"""Adam optimizer for training small models."""

from collections.abc import Callable, Sequence

import numpy as np


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place by gradient descent with Adam (Kingma and Ba, 2015)."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, num_steps + 1):
        step_size = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
