"""A factorization machine over sparse rows (Rendle, "Factorization machines", 2010).

Each pairwise feature interaction is the inner product of two factor vectors. Their total is computed in time linear in
the number of features, as half the difference between the square of the sum and the sum of squares.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from feedlake.llm.arrays import (
    reduce_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """Rows in CSR format: row ``i`` has the ``features`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with linear weights in ``parameters[0]`` and one latent factor in each remaining row."""

    parameters: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        logits, terms, sums = self._forward(rows)
        row_indices = get_parent_indices(np.diff(rows.offsets))
        entry_grads = sums[:, row_indices] - terms
        entry_grads[0] = 1
        entry_grads *= (
            (_sigmoid(logits) - labels)[row_indices] * rows.values / len(labels)
        )
        return np.array(
            [
                np.bincount(rows.features, grad, self.parameters.shape[1])
                for grad in entry_grads
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.array([reduce_lists(term, rows.offsets) for term in terms])
        sum_of_squares = reduce_lists(np.square(terms[1:]).sum(axis=0), rows.offsets)
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            terms,
            sums,
        )


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int = 600,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    l2: float = 3e-4,
) -> FactorizationMachine:
    """Minimize the logistic loss with Adam, using a fixed seed. With no training rows, the model predicts 0.5."""
    model = FactorizationMachine(np.zeros((1 + rank, n_features)))
    if not len(labels):
        return model
    rng = np.random.default_rng(0)
    parameters = model.parameters
    parameters[1:] = rng.normal(0, 0.01, (rank, n_features))
    epochs = max(2, -(-steps * batch_size // len(labels)))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(epochs)]
    )
    batches = np.array_split(
        shuffled_indices, max(1, len(shuffled_indices) // batch_size)
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, batch in enumerate(batches, start=1):
        gradient = model.gradient(rows.take(batch), labels[batch]) + l2 * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
