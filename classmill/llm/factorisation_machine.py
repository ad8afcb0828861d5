"""A second-order factorisation machine for binary classification on sparse features."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from classmill.llm.buffers import lengths_to_offsets, reduce_segments, expand_ranges

_BATCH_ROWS = 256
# Minimum number of optimiser steps. Small training sets run extra epochs to reach it.
_MIN_STEPS = 120
_LEARNING_RATE = 0.1


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has ``values[j]`` in column ``slots[j]``, for ``offsets[i] <= j < offsets[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = expand_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.slots[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(sizes),
        )

    def extended(self, slots: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with ``slots`` and ``values``, two matrices of the same shape, appended row by row."""
        width = slots.shape[1]
        ends = np.repeat(self.offsets[1:], width)
        offsets = self.offsets + width * np.arange(len(self.offsets))
        return SparseRows(
            np.insert(self.slots, ends, slots.ravel()),
            np.insert(self.values, ends, values.ravel()),
            offsets,
        )


@dataclass
class FactorisationMachine:
    """``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``, with ``w`` and ``v`` stacked in ``weights``.

    Row 0 of ``weights`` holds the linear weights ``w``, and each remaining row is one latent factor of ``v``.
    """

    bias: float
    weights: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1, in time linear in the number of stored entries."""
        return self._forward(rows)[0]

    def loss(
        self, rows: SparseRows, labels: np.ndarray, row_indices: np.ndarray
    ) -> float:
        """Return the total logistic loss over the rows in ``row_indices``."""
        total = 0.0
        for start in range(0, len(row_indices), _BATCH_ROWS):
            batch = row_indices[start : start + _BATCH_ROWS]
            probabilities = self.probabilities(rows.take(batch)).clip(1e-9, 1 - 1e-9)
            total -= labels[batch] @ np.log(probabilities) + (
                1 - labels[batch]
            ) @ np.log1p(-probabilities)
        return total

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.slots, axis=1) * rows.values
        sums = reduce_segments(np.add, terms, rows.offsets)
        # Sum of pairwise interactions = (square of the sum - sum of the squares) / 2.
        pairwise = (
            sums[1:] ** 2 - reduce_segments(np.add, terms[1:] ** 2, rows.offsets)
        ).astype(float).sum(axis=0) / 2
        return (1 + np.tanh((self.bias + sums[0] + pairwise) / 2)) / 2, terms, sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias and the weights."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        sizes = np.diff(rows.offsets)
        partials = np.repeat(sums, sizes, axis=1) - terms
        partials[0] = 1
        scale = np.repeat(errors, sizes) * rows.values
        n_features = self.weights.shape[1]
        weight_grads = [
            np.bincount(rows.slots, partial * scale, n_features) for partial in partials
        ]
        return float(errors.sum()), np.array(weight_grads, self.weights.dtype)


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    train_indices: np.ndarray,
    penalties: np.ndarray,
    scales: np.ndarray,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorisationMachine:
    """Minimise the logistic loss over ``train_indices`` plus a per-feature L2 penalty, using proximal AdaGrad.

    The penalty and step size for a feature's linear weight are measured in units of its ``scales`` entry.
    """
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 0.05, (rank + 1, len(penalties))).astype(np.float32)
    weights[0] = 0
    n_positive = labels[train_indices].sum()
    model = FactorisationMachine(
        math.log((n_positive + 1) / (len(train_indices) - n_positive + 1)), weights
    )

    n_batches = math.ceil(len(train_indices) / _BATCH_ROWS)
    weight_scales = np.vstack([scales, np.ones_like(weights[1:])], dtype=np.float32)
    weight_decay = (penalties / len(train_indices) / weight_scales**2).astype(
        np.float32
    )
    sum_squared_grads = np.full_like(weights, 1e-4)
    for _ in range(max(epochs, math.ceil(_MIN_STEPS / n_batches))):
        for batch in np.array_split(rng.permutation(train_indices), n_batches):
            bias_grad, weight_grads = model.gradients(rows.take(batch), labels[batch])
            sum_squared_grads += weight_grads**2
            step_sizes = _LEARNING_RATE * weight_scales / np.sqrt(sum_squared_grads)
            model.weights = (model.weights - step_sizes * weight_grads) / (
                1 + step_sizes * weight_decay
            )
            model.bias -= bias_grad
    return model
