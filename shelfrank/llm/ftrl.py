"""Sparse logistic regression with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013)."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def sigmoid(margin: float) -> float:
    """Convert a log-odds ``margin`` to a probability without overflowing on large values."""
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Hyperparameters and update rule for follow-the-regularised-leader (FTRL).

    The optimizer state has one column per feature and two rows: the adjusted gradient sum (``z``)
    and the sum of squared gradients (``n``). Weights are derived from these in closed form.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. They are exactly zero where ``|z| <= l1``."""
        z, n = state
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, examples: Iterable[tuple[SparseVector, int]]
    ) -> int:
        """Update ``state`` in place for each example and return the count. Feature indices must be unique per vector."""
        z, n = state
        count = 0
        for (features, values), label in examples:
            prev_state = z[features], n[features]
            weights = self.weights(prev_state)
            gradient = (sigmoid(weights @ values) - label) * values
            new_n = prev_state[1] + gradient**2
            z[features] = (
                prev_state[0]
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_state[1])) / self.rate * weights
            )
            n[features] = new_n
            count += 1
        return count
