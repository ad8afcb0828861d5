"""Label encoding and score thresholding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.numbers import is_finite

DEFAULT_THRESHOLD = 0.5


def multiclass_label(token: Column, classes: Sequence[str]) -> Column:
    """Encode a token as its index in ``classes`` by exact match; all other tokens map to ``len(classes)``."""
    matches = [F.when(token == name, index) for index, name in enumerate(classes)]
    return F.coalesce(*matches, F.lit(len(classes)))


def binary_label(token: Column, negative: str = "normal") -> Column:
    """Encode a token as 0 if it exactly matches ``negative`` and 1 otherwise."""
    return multiclass_label(token, [negative])


def predict_at_threshold(
    score: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 if ``score >= threshold`` (as in the score curves), else 0. Null and non-finite scores yield null."""
    return F.when(is_finite(score), (score >= threshold).cast("int"))
