"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows.

Each feature has a linear weight and a short latent vector, and each feature pair in a row adds the
inner product of their vectors. This captures interactions, such as two words that are predictive
only when they occur together.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from muster.llm.kernels.adam import Adam
from muster.llm.support.arrays import lengths_to_offsets, concat_ranges, segment_sums


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has the features and values at ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def select(self, rows: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters for a factorization machine.

    Args:
        n_factors: Latent vector dimension; 0 reduces the model to logistic regression.
        n_steps: Number of optimiser steps, over which the learning rate decays to zero.
        batch_size: Number of rows per step.
        rate: Initial learning rate.
        factor_spread: Standard deviation of the Gaussian prior on the latent vectors.
    """

    n_factors: int = 4
    n_steps: int = 600
    batch_size: int = 256
    rate: float = 0.2
    factor_spread: float = 0.7


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one row per feature (weight, then latent vector) and a final bias row."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        weight_stds: np.ndarray,
        fitting: FitConfig,
    ) -> "FactorizationMachine":
        """Fit a model by minimising the class-balanced log loss. The result is deterministic.

        ``weight_stds`` holds the standard deviation of the prior on each feature's weight.
        """
        rng = np.random.default_rng(0)
        n_features = len(weight_stds)
        model = cls(np.zeros((n_features + 1, 1 + fitting.n_factors)))
        if not len(labels):
            return model
        model.parameters[:-1, 1:] = rng.normal(0, 0.05, (n_features, fitting.n_factors))
        prior_stds = np.full_like(model.parameters, fitting.factor_spread)
        prior_stds[:, 0] = np.append(weight_stds, np.inf)
        sample_weight = len(labels) / 2 / np.bincount(labels)[labels]
        optimiser = Adam(model.parameters)
        for step in range(fitting.n_steps):
            batch = rng.choice(
                len(labels), min(len(labels), fitting.batch_size), replace=False
            )
            gradient = model.gradient(
                rows.select(batch), labels[batch], sample_weight[batch]
            )
            gradient += model.parameters / prior_stds**2 / len(labels)
            optimiser.step(gradient, fitting.rate * (1 - step / fitting.n_steps))
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray, sample_weight: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean weighted log loss."""
        probs, terms, totals = self._forward(rows)
        errors = (probs - labels) * sample_weight / len(labels)
        lengths = np.diff(rows.offsets)
        entry_grads = np.repeat(totals, lengths, axis=0) - terms
        entry_grads[:, 0] = 1
        entry_grads *= (np.repeat(errors, lengths) * rows.values)[:, None]
        gradient = np.zeros_like(self.parameters)
        for column, values in enumerate(entry_grads.T):
            gradient[:, column] = np.bincount(rows.features, values, len(gradient))
        gradient[-1, 0] = errors.sum()
        return gradient

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        totals = segment_sums(terms, rows.offsets)
        # The pairwise interactions sum to (square of the sum - sum of the squares) / 2.
        sum_squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        interactions = ((totals[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2
        logits = self.parameters[-1, 0] + totals[:, 0] + interactions
        return np.exp(-np.logaddexp(0, -logits)), terms, totals
