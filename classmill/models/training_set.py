"""Cached training data for MLlib's iterative algorithms."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.numbers import without_negative_zero
from classmill.runtime.frames import persisted
from classmill.runtime.session import WIDE_ROW_SETTINGS, session_defaults

VECTOR = "vector"

OVERLAP_SETTING = "spark.classmill.maxOverlapBytes"
DEFAULT_OVERLAP_BYTES = 256 * 1024 * 1024


class NoTrainingRowsError(ValueError):
    """Raised when the training data is empty."""

    def __init__(self) -> None:
        super().__init__("there are no rows to train on")


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``rows`` with ``label`` and ``vector`` columns, plus the row count per label."""

    rows: DataFrame
    label_counts: dict[int, int]
    n_features: int

    @property
    def n_rows(self) -> int:
        """Number of examples."""
        return sum(self.label_counts.values())

    @property
    def labels(self) -> list[int]:
        """Distinct labels by descending frequency, with ties broken by ascending label."""
        return sorted(
            self.label_counts, key=lambda label: (-self.label_counts[label], label)
        )

    @property
    def majority_share(self) -> float | None:
        """Baseline accuracy of always predicting the majority class."""
        return (
            max(self.label_counts.values()) / self.n_rows if self.label_counts else None
        )

    @property
    def max_overlap(self) -> int:
        """Maximum concurrent fits. MLlib caches a copy of the data per fit, so large sets are fitted sequentially."""
        budget_bytes = int(
            self.rows.sparkSession.conf.get(OVERLAP_SETTING, str(DEFAULT_OVERLAP_BYTES))
        )
        return 1 + budget_bytes // max(8 * self.n_rows * self.n_features, 1)

    @contextmanager
    def transformed(self, transformer: Transformer) -> Iterator["TrainingSet"]:
        """Cache the transformer's output in place of ``vector`` to avoid recomputing it on each training pass."""
        with persisted(transformer.transform(self.rows).drop(VECTOR)) as transformed_df:
            transformed_df.count()
            self.rows.unpersist()
            yield replace(self, rows=transformed_df)


def with_vector(examples: DataFrame) -> DataFrame:
    """Add an MLlib ``vector`` from ``features``. Normalize -0.0 to 0.0, as mixing them breaks category indexing."""
    return examples.withColumn(
        VECTOR, array_to_vector(F.transform("features", without_negative_zero))
    )


def require_rows(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``NoTrainingRowsError`` if it is empty."""
    if df.isEmpty():
        raise NoTrainingRowsError
    return df


@contextmanager
def training_set(
    examples: DataFrame, key: str, *keep: str, cached: DataFrame | None = None
) -> Iterator[TrainingSet]:
    """Parse and cache examples once for all fits in the block, retaining the ``key`` and ``keep`` columns.

    MLlib's bins and bootstrap samples depend on partitioning, so rows are repartitioned and sorted by key to make
    seeded fits reproducible across file layouts and clusters. Only that copy stays cached. If the examples derive
    from an already cached DataFrame, pass it as ``cached`` to avoid an intermediate copy; it is unpersisted after use.
    """
    parsed = examples.select(key, *keep, "label", "features")
    with session_defaults(
        examples.sparkSession, WIDE_ROW_SETTINGS
    ), ExitStack() as cache_stack:
        with persisted(parsed if cached is None else cached):
            label_stats = (
                parsed.groupBy("label")
                .agg(F.count("*"), F.max(F.size("features")))
                .collect()
            )
            label_counts = {label: n_rows for label, n_rows, _ in label_stats}
            repartitioned = parsed.repartition(
                _n_partitions(sum(label_counts.values())), key
            ).sortWithinPartitions(key)
            train_df = cache_stack.enter_context(
                persisted(with_vector(repartitioned).drop("features"))
            )
            train_df.count()
        yield TrainingSet(
            train_df,
            label_counts,
            max((n_features for _, _, n_features in label_stats), default=0),
        )


def _n_partitions(n_rows: int) -> int:
    """Choose a partition count, using a square root to balance per-task overhead against task duration.

    The linear term keeps cached partitions below two million rows.
    """
    return 1 + math.isqrt(n_rows) // 64 + n_rows // 2_000_000
