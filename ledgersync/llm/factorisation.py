"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent factor vector. Pairwise interactions are the dot
products of those vectors. Their total equals (square of sums - sum of squares) / 2, so scoring a
row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgersync.llm import arrays
from ledgersync.llm.adam import minimise

_BATCH_ROWS = 128


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Feature indices are unique within each row."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = arrays.sizes_to_offsets(sizes)
        indices = np.repeat(
            self.offsets[row_indices], sizes
        ) + arrays.positions_in_list(offsets)
        return SparseRows(offsets, self.features[indices], self.values[indices])


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier whose latent ``factors`` have shape ``(rank, n_features)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        steps: int = 400,
        reg_param: float = 3e-4,
    ) -> "FactorisationMachine":
        """Minimise the L2-regularised log loss using seeded mini-batches.

        With no training rows, the model always predicts 0.5.
        """
        model = cls(np.zeros(1), np.zeros(n_features), np.zeros((rank, n_features)))
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        model.factors[:] = rng.normal(scale=0.01, size=model.factors.shape)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            bias_grad, weight_grad, factor_grad = model.gradients(
                rows.take(batch), labels[batch]
            )
            return [
                bias_grad,
                weight_grad + reg_param * model.weights,
                factor_grad + reg_param * model.factors,
            ]

        minimise(
            [model.bias, model.weights, model.factors],
            compute_gradients,
            steps,
            rate=0.03,
        )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._probabilities(rows, self._factor_sums(rows))

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        factor_sums = self._factor_sums(rows)
        row_indices = arrays.parent_indices(rows.offsets)
        errors = (self._probabilities(rows, factor_sums) - labels) / len(labels)
        entry_grads = errors[row_indices] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, len(self.weights))

        all_terms = np.stack(
            [sum_by_feature(entry_grads * sums[row_indices]) for sums in factor_sums]
        )
        self_terms = self.factors * sum_by_feature(entry_grads * rows.values)
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            all_terms - self_terms,
        ]

    def _factor_sums(self, rows: SparseRows) -> np.ndarray:
        return np.stack([_dot(rows, factor, rows.values) for factor in self.factors])

    def _probabilities(self, rows: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        sum_of_squares = _dot(rows, (self.factors**2).sum(axis=0), rows.values**2)
        interactions = ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        logits = self.bias + _dot(rows, self.weights, rows.values) + interactions
        return (1 + np.tanh(logits / 2)) / 2


def _dot(rows: SparseRows, coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
    return arrays.list_sums(rows.offsets, coefficients.take(rows.features) * values)
