"""The Adam optimiser (Kingma and Ba, 2015)."""

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimiser that updates a weight array in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.n_steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most roughly ``learning_rate``."""
        self.n_steps += 1
        # The offset stops the moments of zero-gradient weights from decaying into slow subnormals.
        gradient = gradient + 1e-12
        self._mean += (1 - _BETA1) * (gradient - self._mean)
        self._square += (1 - _BETA2) * (gradient * gradient - self._square)
        bias_correction = (1 - _BETA2**self.n_steps) ** 0.5 / (1 - _BETA1**self.n_steps)
        self.weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-7)
        )
