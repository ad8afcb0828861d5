"""Fit, save and apply models and feature transforms for batch scoring.

A model directory contains everything needed for scoring: ``layout.json`` with the feature count and label tokens,
and either the ``tree`` with its category maps or ``logistic.json`` with its tuned threshold.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.logistic import LogisticModel, fit_logistic
from classmill.models.training_set import TrainingSet, training_set, with_vector
from classmill.models.transforms import (
    TREE_MAX_CATEGORIES,
    count_unseen_categories,
    fit_category_indexer,
    fit_scaler,
)
from classmill.models.trees import TreeClassifier, fit_decision_tree
from classmill.runtime import files
from classmill.sources.lines import LineSource
from classmill.sources.tables import QUARANTINE
from classmill.sources.training_files import (
    InvalidLinesError,
    TrainingLayout,
    scan_labeled_points,
)

MODEL_KINDS = ("tree", "logistic")

_LAYOUT_FILE = "layout.json"
_MODEL_ENTRIES = {TreeClassifier: "tree", LogisticModel: "logistic.json"}


@dataclass(frozen=True)
class LineModel:
    """A fitted classifier and the layout of the files it was trained on."""

    layout: TrainingLayout
    classifier: TreeClassifier | LogisticModel

    @classmethod
    def fit(
        cls, examples: TrainingSet, layout: TrainingLayout, kind: str, seed: int
    ) -> "LineModel":
        """Fit one of ``MODEL_KINDS`` on all examples. A logistic model's threshold is tuned for F1 on the same data."""
        if kind == "tree":
            indexer = fit_category_indexer(examples.rows, TREE_MAX_CATEGORIES)
            return cls(
                layout, fit_decision_tree(examples.rows, examples.labels, seed, indexer)
            )
        if kind != "logistic":
            raise ValueError(f"kind must be one of {MODEL_KINDS}, not {kind!r}")
        if layout.n_labels != 2:
            raise InvalidLinesError(
                f"a logistic model tells 2 classes apart, not {layout.n_labels}"
            )
        return cls(layout, fit_logistic(examples.rows).tuned(examples.rows))

    def classify(self, examples: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_label`` and a ``probabilities`` array indexed by label."""
        if isinstance(self.classifier, TreeClassifier):
            predictions = self.classifier.predict(
                with_vector(examples), self.layout.n_labels
            )
        else:
            class_probabilities = F.expr("array(1 - probability, probability)")
            predictions = self.classifier.classify(examples).withColumn(
                "probabilities", class_probabilities
            )
        return predictions.select(
            *examples.drop("features").columns, "predicted_label", "probabilities"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        with files.publishing(spark, path) as staging_dir:
            self.write_into(spark, staging_dir)

    def write_into(self, spark: SparkSession, staging_dir: str) -> None:
        """Write the layout and classifier to a staging directory."""
        files.write_text(
            spark, f"{staging_dir}/{_LAYOUT_FILE}", json.dumps(asdict(self.layout))
        )
        self.classifier.save(
            spark, f"{staging_dir}/{_MODEL_ENTRIES[type(self.classifier)]}"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineModel":
        """Load a model written by ``save``."""
        for classifier_cls, artifact_name in _MODEL_ENTRIES.items():
            if files.exists(spark, f"{path}/{artifact_name}"):
                metadata = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
                layout = TrainingLayout(
                    metadata["n_features"], tuple(metadata["classes"])
                )
                return cls(
                    layout, classifier_cls.load(spark, f"{path}/{artifact_name}")
                )
        raise FileNotFoundError(f"{path} holds no model")


def train_on_files(
    spark: SparkSession,
    source: LineSource,
    layout: TrainingLayout,
    model_path: str,
    kind: str,
    seed: int,
    strict: bool = False,
) -> None:
    """Fit a model on all valid lines and save it to a new directory, writing invalid lines to ``quarantine``."""
    with (
        files.publishing(spark, model_path) as staging_dir,
        scan_labeled_points(
            spark, source, layout, f"{staging_dir}/{QUARANTINE}", strict
        ) as points,
        training_set(points.examples, "line_id", cached=points.cached) as examples,
    ):
        LineModel.fit(examples, layout, kind, seed).write_into(spark, staging_dir)


def score_files(
    spark: SparkSession,
    model_path: str,
    source: LineSource,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Score training-file lines with a saved model, writing ``predictions`` and ``quarantine`` to a new directory.

    Lines with unseen categories are also scored.
    """
    with files.publishing(spark, output_path) as staging_dir:
        model = LineModel.load(spark, model_path)
        with scan_labeled_points(
            spark, source, model.layout, f"{staging_dir}/{QUARANTINE}", strict
        ) as points:
            model.classify(points.examples).write.parquet(f"{staging_dir}/predictions")
    return spark.read.parquet(f"{output_path}/predictions")


def fit_and_save_transforms(examples: DataFrame, path: str) -> None:
    """Fit a category indexer and a scaler, and save them as a single MLlib pipeline."""
    spark = examples.sparkSession
    vectorized_df = with_vector(examples)
    with files.publishing(spark, path) as staging_dir:
        pipeline = PipelineModel(
            [
                fit_category_indexer(vectorized_df, TREE_MAX_CATEGORIES),
                fit_scaler(vectorized_df),
            ]
        )
        pipeline.write().session(spark).save(staging_dir)


def apply_saved_transforms(examples: DataFrame, path: str) -> DataFrame:
    """Add the ``indexed`` and ``scaled`` arrays, and ``n_unseen``, the number of features with an unseen category."""
    pipeline = PipelineModel.read().session(examples.sparkSession).load(path)
    indexer = pipeline.stages[0]
    return (
        pipeline.transform(with_vector(examples))
        .select(
            *examples.columns,
            *[vector_to_array(name).alias(name) for name in ("indexed", "scaled")],
        )
        .withColumn("n_unseen", count_unseen_categories(indexer, "indexed"))
    )
