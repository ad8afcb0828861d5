"""Decision trees and random forests, packaged with their feature transformer and label decoder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.training_set import VECTOR, NoTrainingRowsError
from classmill.runtime import files

MAX_DEPTH = 5
MAX_BINS = 32
FOREST_SIZE = 20

TreeModel = DecisionTreeClassificationModel | RandomForestClassificationModel


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted MLlib pipeline: label indexer, optional feature transformer, tree or forest, and label decoder."""

    pipeline: PipelineModel

    @property
    def model(self) -> TreeModel:
        """The underlying decision tree or random forest model."""
        return self._stages(TreeModel)[0]

    @property
    def labels(self) -> list[int]:
        """Original labels, ordered by class index."""
        return [int(name) for name in self._stages(StringIndexerModel)[0].labels]

    @property
    def category_maps(self) -> dict[int, dict[float, int]]:
        """Mapping from value to category index for each categorical feature."""
        indexers = self._stages(VectorIndexerModel)
        return indexers[0].categoryMaps if indexers else {}

    def predict(self, df: DataFrame, n_labels: int) -> DataFrame:
        """Score ``vector``, adding ``predicted_label`` and a ``probabilities`` array indexed by original label."""
        scored = _apply_missing_stages(self.pipeline.stages[1:], df)
        class_indices = {label: index for index, label in enumerate(self.labels)}
        probs = [
            f"_shares[{class_indices[label]}]" if label in class_indices else "0D"
            for label in range(n_labels)
        ]
        return scored.withColumn("_shares", vector_to_array("probability")).selectExpr(
            *df.columns,
            "int(decoded_label) AS predicted_label",
            f"array({', '.join(probs)}) AS probabilities",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline in MLlib format. ``path`` must not already exist."""
        with files.publishing(spark, path) as staging_path:
            self.pipeline.write().session(spark).save(staging_path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeClassifier":
        """Load a classifier written by ``save``."""
        return cls(PipelineModel.read().session(spark).load(path))

    def _stages(self, stage_type: type) -> list:
        return [
            stage for stage in self.pipeline.stages if isinstance(stage, stage_type)
        ]


def fit_decision_tree(
    df: DataFrame,
    labels: Sequence[int],
    seed: int,
    transformer: Transformer | None = None,
    max_depth: int = MAX_DEPTH,
) -> TreeClassifier:
    """Fit a decision tree with Gini impurity on the output of a fitted ``transformer``, or on the raw ``vector``.

    ``labels`` defines the class index order and must include every label in ``df``.
    """
    tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=MAX_BINS, seed=seed)
    return fit_pipeline(df, labels, tree, transformer)


def fit_random_forest(
    df: DataFrame,
    labels: Sequence[int],
    seed: int,
    transformer: Transformer | None = None,
) -> TreeClassifier:
    """Fit a random forest with bootstrap sampling and sqrt(n_features) features per split; see ``fit_decision_tree``."""
    forest = RandomForestClassifier(
        numTrees=FOREST_SIZE, maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=seed
    )
    return fit_pipeline(df, labels, forest, transformer)


def fit_pipeline(
    df: DataFrame,
    labels: Sequence[int],
    estimator: Estimator,
    transformer: Transformer | None = None,
) -> TreeClassifier:
    """Fit a tree estimator and combine it with pre-fitted stages, so that only the estimator scans ``df``."""
    label_names = [str(label) for label in labels]
    label_indexer = StringIndexerModel.from_labels(
        label_names, inputCol="label", outputCol="label_index"
    )
    encoders = [label_indexer, transformer] if transformer else [label_indexer]
    features_col = transformer.getOutputCol() if transformer else VECTOR
    estimator.setParams(
        labelCol="label_index", featuresCol=features_col, weightCol="weight"
    )
    model = estimator.fit(
        _pad_for_max_bins(
            _apply_missing_stages(encoders, df).select("label_index", features_col)
        )
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="decoded_label", labels=label_names
    )
    return TreeClassifier(PipelineModel([*encoders, model, decoder]))


def _pad_for_max_bins(examples: DataFrame) -> DataFrame:
    """Assign weight 1 to each (label, vector) row and append ``MAX_BINS`` zero-weight padding rows.

    MLlib caps the number of bins at the row count and rejects features with more categories than bins. Zero-weight
    rows raise that cap without affecting counts, impurities or bootstrap samples.
    """
    first_row = examples.first()
    if first_row is None:
        raise NoTrainingRowsError
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(first_row[1])))
    padding = examples.sparkSession.range(MAX_BINS, numPartitions=1).select(
        F.lit(0.0), zero_vector, F.lit(0.0)
    )
    return examples.withColumn("weight", F.lit(1.0)).union(padding)


def _apply_missing_stages(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    """Apply the stages, skipping any whose output column already exists (e.g. after ``TrainingSet.transformed``)."""
    for stage in stages:
        if not (isinstance(stage, HasOutputCol) and stage.getOutputCol() in df.columns):
            df = stage.transform(df)
    return df
