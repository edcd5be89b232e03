"""Adam optimizer used to train the models in this package."""

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a flat weight vector in place."""

    _MOMENTUM, _MEMORY, _EPSILON = 0.9, 0.99, 1e-6

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self.steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        # Keep the moments of unused embeddings from decaying into subnormal floats, which are slow.
        gradient = gradient + 1e-15
        self._mean += (1 - self._MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self._MEMORY) * (np.square(gradient) - self._square)
        bias_correction = (1 - self._MEMORY**self.steps) ** 0.5 / (
            1 - self._MOMENTUM**self.steps
        )
        denominator = np.sqrt(self._square) + self._EPSILON
        self._weights -= self._rate * bias_correction * self._mean / denominator
