"""NumPy reference implementations of the library's Spark computations, for inputs that fit in memory."""

from dataclasses import dataclass

import numpy as np

from tests.helpers import run_duckdb


@dataclass
class Examples:
    ids: np.ndarray
    labels: np.ndarray
    features: np.ndarray

    @classmethod
    def load(cls, data_dir: str, subquery: str, id_col: str) -> "Examples":
        table = run_duckdb(
            data_dir,
            f"SELECT {id_col}, label, features FROM {subquery} ORDER BY {id_col}",
        )
        return cls(*(np.array(column.to_pylist()) for column in table.columns))

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(self.ids[mask], self.labels[mask], self.features[mask])


def count_at_or_above(scores: np.ndarray, thresholds) -> np.ndarray:
    return len(scores) - np.searchsorted(np.sort(scores), thresholds, side="left")


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(negatives) * len(positives))


def f1_at_thresholds(labels: np.ndarray, scores: np.ndarray, thresholds) -> np.ndarray:
    n_true_positive = count_at_or_above(scores[labels == 1], thresholds)
    return 2 * n_true_positive / (count_at_or_above(scores, thresholds) + labels.sum())


def probabilities(features: np.ndarray, weights, intercept: float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features @ np.asarray(weights) + intercept)))


def logistic_objective(
    examples: Examples, weights, intercept: float, reg_param: float
) -> float:
    margins = examples.features @ np.asarray(weights) + intercept
    scaled_weights = np.asarray(weights) * examples.features.std(axis=0, ddof=1)
    log_loss = np.mean(np.logaddexp(0, margins) - examples.labels * margins)
    return log_loss + reg_param * (
        0.8 * np.abs(scaled_weights).sum() + 0.1 * (scaled_weights**2).sum()
    )


def min_logistic_objective(examples: Examples, reg_param: float) -> float:
    """Return the minimum of the logistic objective, using proximal gradient descent on standardised features."""
    means = examples.features.mean(axis=0)
    stddevs = examples.features.std(axis=0, ddof=1)
    stddevs[stddevs < 1e-12] = np.inf
    standardised = (examples.features - means) / stddevs
    step_size = 1 / (
        np.linalg.norm(standardised, 2) ** 2 / len(standardised) / 4 + reg_param
    )
    scaled_weights = np.zeros(len(means))
    intercept = 0.0
    for _ in range(3000):
        errors = (
            probabilities(standardised, scaled_weights, intercept) - examples.labels
        )
        updated = scaled_weights - step_size * (
            standardised.T @ errors / len(errors) + 0.2 * reg_param * scaled_weights
        )
        scaled_weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * 0.8 * reg_param, 0
        )
        intercept -= step_size * errors.mean()
    weights = scaled_weights / stddevs
    return logistic_objective(examples, weights, intercept - weights @ means, reg_param)


def compute_node_masks(nodes: list, features: np.ndarray) -> dict[int, np.ndarray]:
    """Map each exported node of a tree to a boolean mask of the rows that reach it."""
    masks = {1: np.ones(len(features), bool)}
    for node in sorted(nodes, key=lambda node: node.node_no):
        if node.slot is not None:
            values = features[:, node.slot]
            left_mask = (
                np.isin(values, node.left_values)
                if node.threshold is None
                else values <= node.threshold
            )
            masks[2 * node.node_no] = masks[node.node_no] & left_mask
            masks[2 * node.node_no + 1] = masks[node.node_no] & ~left_mask
    return masks
