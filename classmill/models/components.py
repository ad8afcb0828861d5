"""Principal component analysis (PCA), computed in a single pass over uncached examples."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIVOT_ROWS = 15


@dataclass(frozen=True)
class Component:
    """A principal component: a unit vector of ``loadings``, and the variance it explains."""

    loadings: tuple[float, ...]
    eigenvalue: float
    explained_share: float


def feature_covariance(examples: DataFrame) -> np.ndarray | None:
    """Return the sample covariance matrix of ``features``, or None if there are fewer than two examples.

    Appending a 1 to each row lets a single Gram matrix hold the count, sums and cross products. Each feature is
    first shifted by its median over a small sample. This leaves the covariance unchanged, but avoids catastrophic
    cancellation when the mean is large relative to the variance, and makes constant features exactly 0.
    """
    sample_rows = [
        row.features for row in examples.select("features").take(_PIVOT_ROWS)
    ]
    if len(sample_rows) < 2:
        return None
    medians = np.quantile(sample_rows, 0.5, axis=0, method="lower").tolist()
    shifted = F.zip_with(
        "features", F.lit(medians), lambda value, median: value - median
    )
    vectors = examples.select(
        array_to_vector(F.array_append(shifted, 1.0)).alias("row")
    )
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(vectors), numCols=len(medians) + 1
    )
    gram = matrix.computeGramianMatrix().toArray()
    products = gram[:-1, :-1]
    sums = gram[-1, :-1]
    n_rows = gram[-1, -1]
    return (products - np.outer(sums, sums / n_rows)) / (n_rows - 1)


def principal_components(
    examples: DataFrame, n_components: int, scale_first: bool = False
) -> list[Component]:
    """Return the top components, optionally scaling features to unit variance first; empty if all are constant."""
    covariance = feature_covariance(examples)
    if covariance is None or not covariance.any():
        return []
    has_variance = covariance.diagonal() > 0
    if scale_first:
        stddevs = np.sqrt(np.where(has_variance, covariance.diagonal(), 1.0))
        covariance = covariance / np.outer(stddevs, stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_eigenpairs = list(zip(eigenvalues.clip(min=0).tolist(), eigenvectors.T))[::-1][
        :n_components
    ]
    return [
        Component(
            tuple(np.where(has_variance, _normalise_sign(vector), 0.0).tolist()),
            value,
            value / float(covariance.trace()),
        )
        for value, vector in top_eigenpairs
    ]


def _normalise_sign(vector: np.ndarray) -> np.ndarray:
    """Resolve an eigenvector's arbitrary sign by making its largest-magnitude entry positive (the first on ties)."""
    magnitudes = np.abs(vector)
    return vector * np.sign(
        vector[np.isclose(magnitudes, magnitudes.max(), rtol=1e-12, atol=0).argmax()]
    )
