"""The Adam optimiser (Kingma and Ba, 2015), for models that are fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update the parameters in place, decaying the learning rate linearly from ``rate`` to 0."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, num_steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - (step - 1) / num_steps)
        for param, grad, (m, v) in zip(parameters, gradient_fn(), moments, strict=True):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + _EPSILON)
