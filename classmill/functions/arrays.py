"""Column expressions for feature arrays. A *slot* is a feature's zero-based index in the array.

Expressions with one term per feature are built as SQL strings, so they need only one JVM call.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, brackets or spaces."""
    return "`" + name.replace("`", "``") + "`"


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles, in the given order."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def elements_are_finite(numbers: Column) -> Column:
    """Return true if the array contains no NaN or infinite values."""
    return F.coalesce(
        (F.array_min(numbers) > -math.inf) & (F.array_max(numbers) < math.inf),
        F.lit(True),
    )


def dot_product(features: str, weights: Sequence[float]) -> Column:
    """Compute the weighted sum of an array column, skipping features with zero weight."""
    terms = [
        f"get({quoted(features)}, {i}) * {float(weight)!r}D"
        for i, weight in enumerate(weights)
        if weight
    ]
    return F.expr(" + ".join(terms) or "0D")
