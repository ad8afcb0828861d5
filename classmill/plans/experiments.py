"""Training and evaluation for the three holdout experiments: decision tree, random forest and logistic regression."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import Any, ClassVar

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.labels import DEFAULT_THRESHOLD, predict_at_threshold
from classmill.models.logistic import (
    L1_RATIO,
    MAX_ITERATIONS,
    PENALTY,
    LogisticModel,
    fit_logistic,
)
from classmill.models.training_set import VECTOR
from classmill.models.transforms import (
    FOREST_MAX_CATEGORIES,
    TREE_MAX_CATEGORIES,
    fit_category_indexer,
    fit_feature_set,
)
from classmill.models.trees import (
    MAX_DEPTH,
    TreeClassifier,
    fit_decision_tree,
    fit_random_forest,
)
from classmill.operators.curves import curve_summary, roc_points, threshold_counts
from classmill.operators.metrics import collect_metrics
from classmill.operators.splits import TRAIN, side, split_name
from classmill.runtime.frames import create_local_dataframe, persisted
from classmill.sources.training_files import (
    CONNECTION_LAYOUT,
    SEVERITY_LAYOUT,
    TrainingLayout,
)

Metrics = dict[str, Any]
Model = TreeClassifier | LogisticModel
# Receives a title and a small DataFrame to display during a run.
PreviewCallback = Callable[[str, DataFrame], None]

_PREVIEW_ROC_POINTS = 20


@dataclass(frozen=True)
class SplitDataset:
    """Cached examples with a ``split_name`` column, plus the labels, seed and transform needed for training."""

    rows: DataFrame
    labels: list[int]
    seed: int
    transform: Transformer | None

    @property
    def train(self) -> DataFrame:
        """The rows in the training split."""
        return side(self.rows, TRAIN)


class Experiment(ABC):
    """Base class that defines a model, its hyperparameters, its training file layout and its result schema."""

    report_layout: ClassVar[str]
    result_schema: ClassVar[str]
    # Whether it is more efficient to fit the models for all seeds first, then evaluate them in shared passes.
    measures_together: ClassVar[bool] = False
    layout: TrainingLayout

    def fit_transform(self, df: DataFrame) -> Transformer | None:
        """Fit and return the model's feature transformer on ``df``, or return None if it does not need one."""
        return None

    @abstractmethod
    def fit(self, dataset: SplitDataset) -> Model:
        """Fit the model on the training split."""

    def measure(
        self,
        df: DataFrame,
        key: str,
        models: Mapping[int, Model],
        on_preview: PreviewCallback | None = None,
    ) -> dict[int, Metrics]:
        """Evaluate each seed's model on that seed's train and test splits of ``df``."""
        metrics = {}
        for seed, model in models.items():
            split_df = df.withColumns(
                {"seed": F.lit(seed), "split_name": split_name(key, seed)}
            )
            metrics |= _evaluate_splits(model.predict(split_df, self.layout.n_labels))
        return metrics

    def predict(self, df: DataFrame, model: Model, metrics: Metrics) -> DataFrame:
        """Add ``predicted_label`` and ``probabilities``, scoring rows the same way as the test split in ``metrics``."""
        return model.predict(df, self.layout.n_labels)


@dataclass(frozen=True)
class TreeExperiment(Experiment):
    """A single decision tree that treats low-cardinality features as unordered categories."""

    report_layout = "tree"
    result_schema = """seed bigint, n_rows bigint, n_rejected bigint, n_train bigint, n_test bigint,
        test_accuracy double, test_error double, train_accuracy double, train_error double"""

    layout: TrainingLayout = CONNECTION_LAYOUT
    max_categories: int = TREE_MAX_CATEGORIES
    max_depth: int = MAX_DEPTH

    def fit_transform(self, df: DataFrame) -> Transformer:
        return fit_category_indexer(df, self.max_categories)

    def fit(self, dataset: SplitDataset) -> TreeClassifier:
        return fit_decision_tree(
            dataset.train,
            dataset.labels,
            dataset.seed,
            dataset.transform,
            self.max_depth,
        )


@dataclass(frozen=True)
class ForestExperiment(Experiment):
    """A random forest trained on the first principal component, or on all features (``scaled`` or ``indexed``)."""

    report_layout = "forest"
    result_schema = """seed bigint, n_rows bigint, n_rejected bigint, majority_share double,
        n_train bigint, n_test bigint,
        test_accuracy double, test_error double, test_recall double, test_precision double,
        train_accuracy double, train_error double, train_recall double, train_precision double"""

    layout: TrainingLayout = SEVERITY_LAYOUT
    feature_set: str = "pca"
    max_categories: int = FOREST_MAX_CATEGORIES

    def fit_transform(self, df: DataFrame) -> Transformer:
        return fit_feature_set(df, self.feature_set, self.max_categories)

    def fit(self, dataset: SplitDataset) -> TreeClassifier:
        return fit_random_forest(
            dataset.train, dataset.labels, dataset.seed, dataset.transform
        )


@dataclass(frozen=True)
class LogisticExperiment(Experiment):
    """Elastic-net logistic regression with a decision threshold tuned for F1 on the training split.

    Train accuracy uses the default threshold of 0.5; test accuracy uses the tuned threshold.
    """

    report_layout = "logistic"
    measures_together = True
    result_schema = """seed bigint, n_rows bigint, n_train bigint, n_test bigint,
        coefficients array<double>, intercept double, train_auc double, threshold double,
        train_accuracy double, train_error double, test_accuracy double, test_error double"""

    layout: TrainingLayout = CONNECTION_LAYOUT
    penalty: float = PENALTY
    l1_ratio: float = L1_RATIO
    max_iterations: int = MAX_ITERATIONS

    def fit(self, dataset: SplitDataset) -> LogisticModel:
        return fit_logistic(
            dataset.train, self.penalty, self.l1_ratio, self.max_iterations
        )

    def measure(
        self,
        df: DataFrame,
        key: str,
        models: Mapping[int, LogisticModel],
        on_preview: PreviewCallback | None = None,
    ) -> dict[int, Metrics]:
        """Evaluate all seeds with a single curve job and a single confusion matrix aggregation.

        Scores are cheap to recompute, so they are not cached.
        """
        seed_structs = [
            F.struct(F.lit(seed).cast("long"), split_name(key, seed), model.margin())
            for seed, model in models.items()
        ]
        scores = (
            df.withColumn("features", vector_to_array(VECTOR))
            .select(
                "label",
                F.inline(F.array(*seed_structs)).alias("seed", "split_name", "margin"),
            )
            .withColumn("score", F.expr("1 / (1 + exp(-margin))"))
        )
        counts = threshold_counts(side(scores, TRAIN), ["seed"])
        with persisted(counts) if on_preview else nullcontext():
            curves = {
                curve.seed: curve for curve in curve_summary(counts, ["seed"]).collect()
            }
            if on_preview:
                losses = [
                    step
                    for model in models.values()
                    for step in enumerate(model.loss_history)
                ]
                on_preview(
                    "Loss per iteration",
                    create_local_dataframe(
                        df.sparkSession, losses, "iteration int, loss double"
                    ),
                )
                on_preview(
                    "First ROC points",
                    roc_points(counts).orderBy("point_no").limit(_PREVIEW_ROC_POINTS),
                )

        threshold = F.when(F.col("split_name") == TRAIN, DEFAULT_THRESHOLD)
        for seed, curve in curves.items():
            threshold = threshold.when(F.col("seed") == seed, curve.threshold)
        split_metrics = _evaluate_splits(
            scores.withColumn(
                "predicted_label", predict_at_threshold(F.col("score"), threshold)
            )
        )
        return {
            seed: {
                "coefficients": list(model.weights),
                "intercept": model.intercept,
                "train_auc": curves[seed].auc,
                "threshold": curves[seed].threshold,
                **split_metrics[seed],
            }
            for seed, model in models.items()
        }

    def predict(
        self, df: DataFrame, model: LogisticModel, metrics: Metrics
    ) -> DataFrame:
        predictions = replace(model, threshold=metrics["threshold"]).classify(df)
        return predictions.withColumn(
            "probabilities", F.expr("array(1 - probability, probability)")
        )


def _evaluate_splits(predictions: DataFrame) -> dict[int, Metrics]:
    """Return the row count, accuracy, error, weighted recall and weighted precision per seed and non-empty split."""
    metrics = {}
    for row in collect_metrics(predictions, ["seed", "split_name"]):
        metrics[row.seed] = metrics.get(row.seed, {}) | {
            f"n_{row.split_name}": row.n_rows,
            f"{row.split_name}_accuracy": row.accuracy,
            f"{row.split_name}_error": row.error_rate,
            f"{row.split_name}_recall": row.weighted_recall,
            f"{row.split_name}_precision": row.weighted_precision,
        }
    return metrics
